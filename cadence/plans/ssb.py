"""Star Schema Benchmark style queries over the order tables.

Line order facts are line items joined to their order: price in whole cents (half away from zero), discount as
a whole percent, revenue sums as 64-bit integers. Filters on dates, part category and quantities are written on the
raw columns so that they reach the Parquet scan; derived-value filters are kept as well, exactly.

``daily_revenue`` lays line items and orders out bucketed and sorted on the order key with equal bucket counts,
the Spark form of a shared distribution key, so their join runs without an exchange on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import ensure_utc, scratch_path
from cadence.sinks.tables import write_colocated
from cadence.tables import read_table


def price_cents(c: str = "l_extendedprice"):
    return F.round(F.col(c) * F.lit(100), 0).cast("bigint")


def discount_pct(c: str = "l_discount"):
    return F.round(F.col(c) * F.lit(100), 0).cast("int")


def _year_range(col: str, year: int, month: int | None = None):
    if month is None:
        lo, hi = f"{year}-01-01", f"{year + 1}-01-01"
    else:
        nxt = (year + 1, 1) if month == 12 else (year, month + 1)
        lo, hi = f"{year}-{month:02d}-01", f"{nxt[0]}-{nxt[1]:02d}-01"
    return (F.col(col) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(col) < F.lit(hi).cast("timestamp_ntz"))


def _lines(spark: SparkSession, root: str, where=None) -> DataFrame:
    li = read_table(spark, root, "lineitem", where=where,
                    columns=["l_orderkey", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount"])
    return li.select("l_orderkey", "l_partkey", "l_suppkey", "l_quantity", price_cents().alias("price"),
                     discount_pct().alias("discount"))


def _orders(spark: SparkSession, root: str, where=None) -> DataFrame:
    return read_table(spark, root, "orders", where=where, columns=["o_orderkey", "o_custkey", "o_orderdate"])


def discount_revenue(spark: SparkSession, root: str, year: int = 1997, min_discount: int = 1, max_discount: int = 3,
                     max_quantity: int = 24) -> DataFrame:
    """Sum of price x discount for one order year, a discount band and quantities below a bound."""
    ensure_utc(spark)
    # A slightly wider band on the raw column lets Parquet skip row groups; the exact test follows.
    raw_band = (F.col("l_discount") >= (min_discount - 0.6) / 100) & (F.col("l_discount") <= (max_discount + 0.6) / 100)
    li = _lines(spark, root, where=raw_band & (F.col("l_quantity") < max_quantity))
    li = li.filter(F.col("discount").between(min_discount, max_discount) & (F.col("l_quantity") < max_quantity))
    orders = _orders(spark, root, where=_year_range("o_orderdate", year))
    joined = li.join(orders, li.l_orderkey == orders.o_orderkey)
    return joined.agg(F.sum(F.col("price") * F.col("discount")).cast("bigint").alias("revenue"))


def brand_revenue(spark: SparkSession, root: str, category: str = "ECONOMY", region: str = "AMERICA") -> DataFrame:
    """Revenue per (order year, brand) for one part category and supplier region."""
    ensure_utc(spark)
    li = _lines(spark, root)
    orders = _orders(spark, root)
    part = read_table(spark, root, "part", where=F.col("p_type") == category, columns=["p_partkey", "p_brand"])
    sup = read_table(spark, root, "supplier", columns=["s_suppkey", "s_nationkey"])
    nation = read_table(spark, root, "nation", columns=["n_nationkey", "n_regionkey"])
    reg = read_table(spark, root, "region", where=F.col("r_name") == region, columns=["r_regionkey"])
    suppliers = (sup.join(nation, sup.s_nationkey == nation.n_nationkey)
                 .join(reg, F.col("n_regionkey") == reg.r_regionkey).select("s_suppkey"))
    joined = (li.join(part, li.l_partkey == part.p_partkey)
              .join(suppliers, li.l_suppkey == suppliers.s_suppkey)
              .join(orders, li.l_orderkey == orders.o_orderkey))
    return (joined.groupBy(F.year("o_orderdate").cast("int").alias("year"), "p_brand")
            .agg(F.sum(F.col("price") * (F.lit(100) - F.col("discount"))).cast("bigint").alias("revenue")))


def city_revenue(spark: SparkSession, root: str, year: int = 1997, month: int = 12, nations=range(0, 10)
                 ) -> DataFrame:
    """Revenue per (customer city, supplier city, year) for one month and chosen nations on both sides."""
    ensure_utc(spark)
    nations = list(nations)
    li = _lines(spark, root)
    orders = _orders(spark, root, where=_year_range("o_orderdate", year, month))
    nation = read_table(spark, root, "nation", columns=["n_nationkey", "n_name"])
    cust = read_table(spark, root, "customer", where=F.col("c_nationkey").isin(nations),
                      columns=["c_custkey", "c_nationkey"])
    sup = read_table(spark, root, "supplier", where=F.col("s_nationkey").isin(nations),
                     columns=["s_suppkey", "s_nationkey"])
    cust_city = cust.join(nation.select(F.col("n_nationkey").alias("c_nationkey"),
                                        F.col("n_name").alias("customer_city")), "c_nationkey")
    sup_city = sup.join(nation.select(F.col("n_nationkey").alias("s_nationkey"),
                                      F.col("n_name").alias("supplier_city")), "s_nationkey")
    joined = (li.join(orders, li.l_orderkey == orders.o_orderkey)
              .join(cust_city, F.col("o_custkey") == cust_city.c_custkey)
              .join(sup_city, li.l_suppkey == sup_city.s_suppkey))
    return (joined.groupBy("customer_city", "supplier_city", F.year("o_orderdate").cast("int").alias("year"))
            .agg(F.sum(F.col("price") * (F.lit(100) - F.col("discount"))).cast("bigint").alias("revenue")))


def colocate_lineorder(spark: SparkSession, root: str, out: str, buckets: int | None = None,
                       prefix: str = "cadence_ssb") -> tuple[str, str]:
    """Write line items and orders bucketed and sorted by order key with the same bucket count.

    Returns the two catalog table names. Bucket count defaults to the shuffle partition count; on a cluster pick
    one that keeps each bucket file in the hundreds of megabytes.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    li = read_table(spark, root, "lineitem", columns=["l_orderkey", "l_extendedprice", "l_discount"])
    orders = read_table(spark, root, "orders", columns=["o_orderkey", "o_orderdate"])
    li_table, orders_table = f"{prefix}_lineorder", f"{prefix}_orders"
    write_colocated(li, li_table, f"{out}/lineorder", n, ["l_orderkey"], ["l_orderkey"])
    write_colocated(orders, orders_table, f"{out}/orders", n, ["o_orderkey"], ["o_orderkey"])
    return li_table, orders_table


def daily_revenue_from(spark: SparkSession, lineorder_table: str, orders_table: str) -> DataFrame:
    """Price x discount per order date over two co-located tables (sort-merge join, no exchange below it)."""
    li = spark.table(lineorder_table)
    orders = spark.table(orders_table)
    joined = li.join(orders, li.l_orderkey == orders.o_orderkey)
    return (joined.groupBy(F.to_date("o_orderdate").alias("order_date"))
            .agg(F.sum(price_cents() * discount_pct()).cast("bigint").alias("revenue")))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Discount revenue per order date over line items and orders laid out co-located on the order key."""
    ensure_utc(spark)
    tables = colocate_lineorder(spark, root, scratch_path(spark, "ssb"))
    return daily_revenue_from(spark, *tables)


# ---------------------------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state the same answers, used by the tests.

_LINEORDER = """
    SELECT l.*, o.*, CAST(round(l.l_extendedprice * 100) AS BIGINT) AS price,
           CAST(round(l.l_discount * 100) AS INTEGER) AS discount
    FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey"""
SSB_DISCOUNT_REVENUE_SQL = f"""
SELECT CAST(sum(price * discount) AS BIGINT) AS revenue FROM ({_LINEORDER})
WHERE year(o_orderdate) = 1997 AND discount BETWEEN 1 AND 3 AND l_quantity < 24"""
SSB_BRAND_REVENUE_SQL = f"""
SELECT CAST(year(lo.o_orderdate) AS INTEGER) AS year, p.p_brand, CAST(sum(lo.price * (100 - lo.discount)) AS BIGINT)
       AS revenue
FROM ({_LINEORDER}) lo JOIN part p ON lo.l_partkey = p.p_partkey JOIN supplier s ON lo.l_suppkey = s.s_suppkey
JOIN nation n ON s.s_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE p.p_type = 'ECONOMY' AND r.r_name = 'AMERICA' GROUP BY 1, 2"""
SSB_CITY_REVENUE_SQL = f"""
SELECT cn.n_name AS customer_city, sn.n_name AS supplier_city, CAST(year(lo.o_orderdate) AS INTEGER) AS year,
       CAST(sum(lo.price * (100 - lo.discount)) AS BIGINT) AS revenue
FROM ({_LINEORDER}) lo JOIN customer c ON lo.o_custkey = c.c_custkey JOIN supplier s ON lo.l_suppkey = s.s_suppkey
JOIN nation cn ON c.c_nationkey = cn.n_nationkey JOIN nation sn ON s.s_nationkey = sn.n_nationkey
WHERE year(lo.o_orderdate) = 1997 AND month(lo.o_orderdate) = 12 AND c.c_nationkey BETWEEN 0 AND 9
  AND s.s_nationkey BETWEEN 0 AND 9
GROUP BY 1, 2, 3"""
SSB_DAILY_REVENUE_SQL = f"""
SELECT CAST(o_orderdate AS DATE) AS order_date, CAST(sum(price * discount) AS BIGINT) AS revenue FROM ({_LINEORDER})
GROUP BY 1"""
