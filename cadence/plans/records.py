"""Record store and album library: normal forms of purchases, join-free reporting tables, and keyed album tables
with one copy per access path.

Purchases (``album_orders``) are normalized step by step: first normal form explodes the album lists; second splits
transactions from keyed album items; third moves cashier names into a lookup table with dense ids. Rejoining the
tables rebuilds the wide rows. The album library (``album_library``) is a stream of writes where the latest write
per key wins; each access path is written clustered by its partition key and sorted by its clustering columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.cleaning import key_lookup
from cadence.operators.keys import number_rows
from cadence.operators.normalize import rejoin, to_1nf, to_2nf, to_3nf
from cadence.session import scratch_path
from cadence.sinks.merge import upsert_last_write
from cadence.sinks.tables import write_parquet, write_query_table
from cadence.tables import read_table

TRANSACTION_COLS = ("transaction_id", "customer_name", "cashier_name", "year")
ITEM_COLS = ("transaction_id", "position", "album_name")


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "album_orders")


def first_normal_form(orders: DataFrame) -> DataFrame:
    """One row per album of each purchase, with its 0-based position in the list."""
    return to_1nf(orders, "albums_purchased", list(TRANSACTION_COLS), "position", "album_name")


def albums_first_normal_form(spark: SparkSession, root: str) -> DataFrame:
    """First normal form of purchases: one row per album in each purchase, with its position."""
    return first_normal_form(_orders(spark, root))


def second_normal_form(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(transactions, items): distinct transaction rows, and distinct (transaction_id, position, album) items."""
    transactions = orders.select(*TRANSACTION_COLS).distinct()
    _, items = to_2nf(first_normal_form(orders), TRANSACTION_COLS, ITEM_COLS)
    return transactions, items


def transactions_second_normal_form(spark: SparkSession, root: str) -> DataFrame:
    """Write the keyed items table (clustered by transaction and position); return the transactions table."""
    transactions, items = second_normal_form(_orders(spark, root))
    out = scratch_path(spark, "records-2nf")
    write_query_table(items, f"{out}/items", ["transaction_id"], ["position"])
    write_parquet(transactions, f"{out}/transactions")
    return spark.read.parquet(f"{out}/transactions")


def third_normal_form(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cashiers, transactions): cashier lookup with ids 1..n, and transactions carrying cashier_id instead."""
    transactions, _ = second_normal_form(orders)
    return to_3nf(transactions, "cashier_name", "cashier_id")


def cashiers_third_normal_form(spark: SparkSession, root: str) -> DataFrame:
    """Write transactions with cashier ids; return the cashier lookup table."""
    cashiers, transactions = third_normal_form(_orders(spark, root))
    out = scratch_path(spark, "records-3nf")
    write_parquet(cashiers, f"{out}/cashiers")
    write_parquet(transactions, f"{out}/transactions")
    return spark.read.parquet(f"{out}/cashiers")


def rejoined(orders: DataFrame) -> DataFrame:
    """The wide purchase rows rebuilt from the 3NF transactions, the cashier lookup and the items."""
    cashiers, transactions = third_normal_form(orders)
    _, items = second_normal_form(orders)
    wide = rejoin(transactions, [(cashiers, "cashier_id"), (items, "transaction_id")])
    return wide.select("transaction_id", "customer_name", "cashier_name", "year", "position", "album_name")


def albums_rejoined(spark: SparkSession, root: str) -> DataFrame:
    """Wide purchase rows rebuilt by joining the normalized tables."""
    return rejoined(_orders(spark, root))


def amounts(orders: DataFrame) -> DataFrame:
    """Join-free amount per purchase: distinct full rows, projected (a reused id gives one row per purchase)."""
    return orders.distinct().select(*TRANSACTION_COLS, "amount_spent")


def transaction_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Join-free amount per purchase (distinct purchases)."""
    return amounts(_orders(spark, root))


def cashier_sales(spark: SparkSession, root: str) -> DataFrame:
    """Total amount per cashier over the purchase amounts table (exact decimal sum)."""
    return (amounts(_orders(spark, root)).groupBy("cashier_name")
            .agg(F.sum("amount_spent").cast("decimal(20,2)").alias("total")))


# ---------------------------------------------------------------------------------------------- album library

def _library(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "album_library")


def latest_by_year(library: DataFrame) -> DataFrame:
    """Keyed by year alone: every later write for a year replaces the previous one."""
    writes = library.select("year", "artist_name", "album_name", "city", "written_at")
    return upsert_last_write(None, writes, ["year"], "written_at").select("year", "artist_name", "album_name", "city")


def latest_by_album(library: DataFrame) -> DataFrame:
    """Keyed by (year, artist, album): a rewrite changes only that album's city."""
    writes = library.select("year", "artist_name", "album_name", "city", "written_at")
    keyed = upsert_last_write(None, writes, ["year", "artist_name", "album_name"], "written_at")
    return keyed.select("year", "artist_name", "album_name", "city")


def album_latest_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Album table keyed by year alone: the latest write for each year."""
    return latest_by_year(_library(spark, root))


def album_latest_by_album(spark: SparkSession, root: str) -> DataFrame:
    """Written clustered by year and sorted by artist and album; returned as read back."""
    out = scratch_path(spark, "albums-by-album")
    write_query_table(latest_by_album(_library(spark, root)), out, ["year"], ["artist_name", "album_name"])
    return spark.read.parquet(out)


def albums_by_artist_table(spark: SparkSession, root: str) -> DataFrame:
    """The same rows as a second access path: clustered by artist, sorted by year and album."""
    out = scratch_path(spark, "albums-by-artist")
    table = latest_by_album(_library(spark, root)).select("artist_name", "year", "album_name", "city")
    write_query_table(table, out, ["artist_name"], ["year", "album_name"])
    return spark.read.parquet(out)


def albums_of_year_lookup(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Key lookup on the album table: one year's albums, numbered in clustering order (artist, then album)."""
    out = scratch_path(spark, "albums-lookup")
    write_query_table(latest_by_album(_library(spark, root)), out, ["year"], ["artist_name", "album_name"])
    found = key_lookup(spark.read.parquet(out), year=year)
    numbered = number_rows(found, ["artist_name", "album_name", "city"], col="pos")
    return numbered.select("pos", "year", "artist_name", "album_name", "city")


# ---------------------------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state the same answers, used by the tests.

ALBUMS_FIRST_NORMAL_FORM_SQL = """
SELECT transaction_id, customer_name, cashier_name, year, CAST(pos - 1 AS INTEGER) AS position, album_name
FROM (SELECT transaction_id, customer_name, cashier_name, year,
             generate_subscripts(albums_purchased, 1) AS pos, unnest(albums_purchased) AS album_name
      FROM album_orders)"""
TRANSACTIONS_SECOND_NORMAL_FORM_SQL = """
SELECT DISTINCT transaction_id, customer_name, cashier_name, year FROM album_orders"""
ALBUMS_REJOINED_SQL = f"""
SELECT t.transaction_id, t.customer_name, t.cashier_name, t.year, i.position, i.album_name
FROM ({TRANSACTIONS_SECOND_NORMAL_FORM_SQL}) t
JOIN (SELECT DISTINCT transaction_id, position, album_name FROM ({ALBUMS_FIRST_NORMAL_FORM_SQL})) i
  ON t.transaction_id = i.transaction_id"""
TRANSACTION_AMOUNTS_SQL = """
SELECT transaction_id, customer_name, cashier_name, year, amount_spent FROM (SELECT DISTINCT * FROM album_orders)"""
CASHIER_SALES_SQL = f"""
SELECT cashier_name, CAST(sum(amount_spent) AS DECIMAL(20,2)) AS total FROM ({TRANSACTION_AMOUNTS_SQL})
GROUP BY cashier_name"""
