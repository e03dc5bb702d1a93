"""User-function surface, for logic a user brings that built-in expressions cannot state.

The library's own operators use native expressions; these wrappers run user code through Arrow batches
(``pandas_udf`` / Arrow-optimized ``udf``), never row-at-a-time pickling.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_scalar_udf(df: DataFrame, fn: Callable, cols: list[str], dtype, out: str, vectorized_fn: bool = False
                     ) -> DataFrame:
    """Add column ``out`` computed by a user function of ``cols``.

    ``vectorized_fn=True``: ``fn`` takes and returns pandas Series. Otherwise ``fn`` is a plain per-value function,
    run as an Arrow-optimized Python UDF.
    """
    if vectorized_fn:
        udf = F.pandas_udf(fn, returnType=dtype)
    else:
        udf = F.udf(fn, returnType=dtype, useArrow=True)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))


def register_sql_udf(spark: SparkSession, name: str, fn: Callable, dtype, vectorized_fn: bool = False) -> None:
    """Make a user function callable from SQL under ``name``."""
    if vectorized_fn:
        spark.udf.register(name, F.pandas_udf(fn, returnType=dtype))
    else:
        spark.udf.register(name, F.udf(fn, returnType=dtype, useArrow=True))


def apply_map_udf(df: DataFrame, fn: Callable[[str], dict | None], col: str, out: str = "fields") -> DataFrame:
    """Add a string-to-string map column computed per value by a user parser (NULL for unparseable input)."""
    dtype = T.MapType(T.StringType(), T.StringType())

    def parse_batch(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else fn(v))

    udf = F.pandas_udf(parse_batch, returnType=dtype)
    return df.withColumn(out, udf(F.col(col)))
