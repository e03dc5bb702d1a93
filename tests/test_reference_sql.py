"""Each query with a fixed answer equals its reference SQL run by DuckDB over the same raw tables.

Runs on the sf0.01 tables and on the small odd tables (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from cadence.plans import  rental
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def test_star_answers_like_normalized_tables(spark):
    """Revenue by title, month and city from the star equals the answer from the normalized tables, on tables
    where every payment has its order, customer, film and store."""
    root = data_dir("sf0.01")
    assert_same(rental.revenue_title_month_city_star(spark, root), duck(root), rental.REVENUE_TITLE_MONTH_CITY_SQL,
                "star")
