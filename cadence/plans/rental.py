"""The rental sales star and OLAP over it: fact and dimensions, revenue cuboids, roll-up, drill-down, slice, dice,
grouping sets, cube and the same levels as a union; top grossing films and cities; source checks.

Sales mapping over the order tables: a payment is a line item; its amount is the extended price as
decimal(18,2); its date is the ship date; the film is the part; the customer is the order's customer, whose nation
gives the city (and, with the market segment, the district) and whose region gives the country; the store is the
supplier.

Joins only bring in the tables a question needs. Where grouping columns allow, line items are summed per order
before meeting the order and customer tables, so the big join moves a fraction of the rows. Nation and region
are small fixed reference tables that adaptive execution broadcasts from their measured size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.time import date_key
from cadence.operators.olap import cube, cuboid, cuboid_top, grouping_sets, table_counts, union_levels, value_range
from cadence.operators.quality import check_foreign_keys
from cadence.operators.topk import top_by_sum
from cadence.session import run_concurrently, scratch_path
from cadence.sinks.tables import write_parquet
from cadence.tables import read_table

SOURCE_TABLES = ("lineitem", "orders", "customer", "part", "supplier", "nation", "region")

# Grouping-set labels of the revenue report: which columns each level groups by.
REVENUE_LEVELS = {(): "total", ("month",): "month", ("country",): "country", ("month", "country"): "month_country"}

AS_OF = dt.date(2026, 1, 1)

# Revenue sums of decimal(18,2) amounts: 10 more digits of headroom, the type of a plain SQL sum.
REVENUE_TYPE = "decimal(28,2)"


def payments(spark: SparkSession, root: str, customer: bool = False, city: bool = False, country: bool = False,
             film: bool = False, store: bool = False) -> DataFrame:
    """Line items as payments with amount and payment_date, joined to the attributes asked for."""
    li = read_table(spark, root, "lineitem", columns=["l_orderkey", "l_partkey", "l_suppkey", "l_extendedprice",
                                                      "l_shipdate"])
    pay = li.select("l_orderkey", "l_partkey", "l_suppkey",
                    F.col("l_extendedprice").cast("decimal(18,2)").alias("amount"),
                    F.to_date("l_shipdate").alias("payment_date"))
    if customer or city or country:
        pay = _with_customer(spark, root, pay, city or country, country)
    if film:
        part = read_table(spark, root, "part", columns=["p_partkey", "p_name", "p_type"])
        pay = pay.join(part.select(F.col("p_partkey").alias("l_partkey"), F.col("p_name").alias("title"),
                                   F.col("p_type").alias("rating")), "l_partkey")
    if store:
        sup = read_table(spark, root, "supplier", columns=["s_suppkey"])
        pay = pay.join(sup.select(F.col("s_suppkey").alias("l_suppkey")), "l_suppkey")
    return pay


def order_customers(spark: SparkSession, root: str, geo: bool, country: bool) -> DataFrame:
    """One row per order with its customer attributes (and nation / region when asked): orders-sized.

    Built before line items join in, so the line-item side is shuffled once, on the order key, instead of once
    for the order join and again for the customer join.
    """
    orders = read_table(spark, root, "orders", columns=["o_orderkey", "o_custkey"])
    cust = read_table(spark, root, "customer", columns=["c_custkey", "c_nationkey", "c_mktsegment"])
    out = orders.join(cust.withColumnRenamed("c_custkey", "o_custkey"), "o_custkey")
    if geo:
        nation = read_table(spark, root, "nation", columns=["n_nationkey", "n_name", "n_regionkey"])
        out = out.join(nation.withColumnRenamed("n_nationkey", "c_nationkey"), "c_nationkey").withColumns({
            "city": F.col("n_name"), "district": F.concat(F.col("n_name"), F.lit(" "), F.col("c_mktsegment"))})
        if country:
            region = read_table(spark, root, "region", columns=["r_regionkey", "r_name"])
            out = out.join(region.withColumnRenamed("r_regionkey", "n_regionkey"), "n_regionkey").withColumn(
                "country", F.col("r_name"))
    return out.withColumnRenamed("o_orderkey", "l_orderkey")


def _with_customer(spark: SparkSession, root: str, pay: DataFrame, geo: bool, country: bool) -> DataFrame:
    return pay.join(order_customers(spark, root, geo, country), "l_orderkey")


def _month_country_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per (payment month, country), the finest level of the cube.

    Line items are shuffled once, for the join on the order key; what follows carries partial sums of few groups.
    """
    li = read_table(spark, root, "lineitem", columns=["l_orderkey", "l_extendedprice", "l_shipdate"]).select(
        "l_orderkey", F.month("l_shipdate").cast("int").alias("month"),
        F.col("l_extendedprice").cast("decimal(18,2)").alias("amount"))
    return _with_customer(spark, root, li, True, True).groupBy("month", "country").agg(F.sum("amount").alias("amount"))


# ---------------------------------------------------------------------------------------------- star tables

def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """One row per payment with date, customer, movie and store keys and the amount."""
    pay = payments(spark, root, customer=True, film=True, store=True)
    return pay.select(date_key("payment_date").alias("date_key"), F.col("o_custkey").alias("customer_key"),
                      F.col("l_partkey").alias("movie_key"), F.col("l_suppkey").alias("store_key"),
                      F.col("amount").alias("sales_amount"))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """One row per payment date: integer key, date parts as smallint, ISO week and weekend flag."""
    days = read_table(spark, root, "lineitem", columns=["l_shipdate"]).select(
        F.to_date("l_shipdate").alias("date")).where(F.col("date").isNotNull()).distinct()
    return days.select(
        date_key("date").alias("date_key"), "date",
        F.year("date").cast("smallint").alias("year"), F.quarter("date").cast("smallint").alias("quarter"),
        F.month("date").cast("smallint").alias("month"), F.dayofmonth("date").cast("smallint").alias("day"),
        F.weekofyear("date").cast("smallint").alias("week"), F.dayofweek("date").isin(1, 7).alias("is_weekend"))


def dim_customer(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers with the address hierarchy (nation, region) flattened, valid from and to ``as_of``."""
    cust = read_table(spark, root, "customer", columns=["c_custkey", "c_name", "c_nationkey", "c_mktsegment"])
    nation = read_table(spark, root, "nation", columns=["n_nationkey", "n_name", "n_regionkey"])
    region = read_table(spark, root, "region", columns=["r_regionkey", "r_name"])
    flat = (cust.join(nation, cust.c_nationkey == nation.n_nationkey)
            .join(region, F.col("n_regionkey") == region.r_regionkey))
    return flat.select(F.col("c_custkey").alias("customer_key"), F.col("c_custkey").alias("customer_id"),
                       F.col("c_name").alias("name"),
                       F.concat(F.col("n_name"), F.lit(" "), F.col("c_mktsegment")).alias("district"),
                       F.col("n_name").alias("city"), F.col("r_name").alias("country"),
                       F.lit(as_of).alias("start_date"), F.lit(as_of).alias("end_date"))


def dim_movie(spark: SparkSession, root: str) -> DataFrame:
    """Films with a required language and an optional original language (one lookup joined twice)."""
    part = read_table(spark, root, "part", columns=["p_partkey", "p_name", "p_type", "p_size"])
    nation = read_table(spark, root, "nation", columns=["n_nationkey", "n_name"])
    lang = nation.select(F.col("n_nationkey").alias("_lang_key"), F.col("n_name").alias("language"))
    orig = nation.select(F.col("n_nationkey").alias("_orig_key"), F.col("n_name").alias("original_language"))
    out = (part.join(lang, F.pmod(F.col("p_size"), F.lit(25)) == F.col("_lang_key"))
           .join(orig, F.col("p_size") == F.col("_orig_key"), "left"))
    return out.select(F.col("p_partkey").alias("movie_key"), F.col("p_partkey").alias("film_id"),
                      F.col("p_name").alias("title"), F.col("p_type").alias("rating"), "language",
                      "original_language")


def dim_store(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Stores (suppliers) with manager name and location, valid from and to ``as_of``."""
    sup = read_table(spark, root, "supplier", columns=["s_suppkey", "s_name", "s_nationkey"])
    nation = read_table(spark, root, "nation", columns=["n_nationkey", "n_name", "n_regionkey"])
    region = read_table(spark, root, "region", columns=["r_regionkey", "r_name"])
    flat = sup.join(nation, sup.s_nationkey == nation.n_nationkey).join(
        region, F.col("n_regionkey") == region.r_regionkey)
    return flat.select(F.col("s_suppkey").alias("store_key"), F.col("s_suppkey").alias("store_id"),
                       F.col("s_name").alias("manager_name"), F.col("n_name").alias("city"),
                       F.col("r_name").alias("country"), F.lit(as_of).alias("start_date"),
                       F.lit(as_of).alias("end_date"))


# ---------------------------------------------------------------------------------------------- revenue queries

def revenue_title_month_city(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per (title, month, city) straight from the normalized tables."""
    pay = payments(spark, root, city=True, film=True).withColumn("month", F.month("payment_date").cast("int"))
    return cuboid(pay, ["title", "month", "city"], "amount")


STAR_BUILDERS = {"dim_date": dim_date, "dim_customer": dim_customer, "dim_movie": dim_movie, "dim_store": dim_store,
                 "fact_sales": fact_sales}


def build_star(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Write the sales fact and its four dimensions below ``out``, replacing earlier ones; returns the written tables."""
    run_concurrently([lambda name=name, build=build: write_parquet(build(spark, root), f"{out}/{name}")
                      for name, build in STAR_BUILDERS.items()])
    return {name: spark.read.parquet(f"{out}/{name}") for name in STAR_BUILDERS}


def revenue_title_month_city_star(spark: SparkSession, root: str) -> DataFrame:
    """Build the star, then answer revenue per (title, month, city) from its written tables alone."""
    star = build_star(spark, root, scratch_path(spark, "rental-star"))
    dates = star["dim_date"].select("date_key", F.col("month").cast("int").alias("month"))
    sales = (star["fact_sales"].join(star["dim_movie"].select("movie_key", "title"), "movie_key")
             .join(star["dim_customer"].select("customer_key", "city"), "customer_key").join(dates, "date_key"))
    return cuboid(sales, ["title", "month", "city"], "sales_amount")


def _daily(spark: SparkSession, root: str, country: bool = False) -> DataFrame:
    pay = payments(spark, root, city=True, country=country, film=True)
    return pay.withColumn("day", F.dayofmonth("payment_date").cast("int"))


def revenue_day_rating_city_top20(spark: SparkSession, root: str) -> DataFrame:
    """Base cuboid: revenue by day of month, rating and city, top 20."""
    return cuboid_top(_daily(spark, root), ["day", "rating", "city"], "amount", 20)


def revenue_roll_up_country(spark: SparkSession, root: str) -> DataFrame:
    """Roll-up: city replaced by the coarser country."""
    return cuboid_top(_daily(spark, root, country=True), ["day", "rating", "country"], "amount", 20)


def revenue_drill_down_district(spark: SparkSession, root: str) -> DataFrame:
    """Drill-down: city replaced by the finer district."""
    return cuboid_top(_daily(spark, root), ["day", "rating", "district"], "amount", 20)


def revenue_slice_rating(spark: SparkSession, root: str, rating: str = "STANDARD") -> DataFrame:
    """Slice: one rating fixed; the rating column stays in the output."""
    return cuboid_top(_daily(spark, root), ["day", "rating", "city"], "amount", 20,
                      where=F.col("rating") == rating)


def revenue_dice(spark: SparkSession, root: str, ratings=("STANDARD", "PROMO"), cities=("NATION_1", "NATION_2"),
                 days=(1, 15, 30)) -> DataFrame:
    """Dice: ratings, cities and days each restricted to a set of members."""
    where = F.col("rating").isin(list(ratings)) & F.col("city").isin(list(cities)) & F.col("day").isin(list(days))
    return cuboid_top(_daily(spark, root), ["day", "rating", "city"], "amount", 20, where=where)


def revenue_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    """Total, by month, by country and by both, in one aggregate pass with a level label."""
    return grouping_sets(_month_country_revenue(spark, root), ["month", "country"], list(REVENUE_LEVELS), "amount",
                         level_names=REVENUE_LEVELS, out_type=REVENUE_TYPE)


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Cube over (month, country); NULL marks a sub-total."""
    return cube(_month_country_revenue(spark, root), ["month", "country"], "amount", out_type=REVENUE_TYPE)


def revenue_union_levels(spark: SparkSession, root: str) -> DataFrame:
    """The cube's four levels as a union of four aggregates, month as text."""
    return union_levels(_month_country_revenue(spark, root), list(REVENUE_LEVELS), "amount",
                        casts={"month": "string"}, out_type=REVENUE_TYPE)


def top_grossing_films(spark: SparkSession, root: str) -> DataFrame:
    """The ten films with the highest revenue; line items are summed per part before meeting the part table."""
    li = read_table(spark, root, "lineitem", columns=["l_partkey", "l_extendedprice"])
    per_part = li.groupBy(F.col("l_partkey").alias("movie_key")).agg(
        F.sum(F.col("l_extendedprice").cast("decimal(18,2)")).alias("amount"))
    part = read_table(spark, root, "part", columns=["p_partkey", "p_name"]).select(
        F.col("p_partkey").alias("movie_key"), F.col("p_name").alias("title"))
    films = per_part.join(part, "movie_key")
    top = top_by_sum(films, ["movie_key", "title"], "amount", 10)
    return top.withColumn("revenue", F.col("revenue").cast(REVENUE_TYPE))


def top_grossing_cities(spark: SparkSession, root: str) -> DataFrame:
    """The ten customer cities with the highest revenue; line items are summed per order first."""
    li = read_table(spark, root, "lineitem", columns=["l_orderkey", "l_extendedprice"])
    per_order = li.groupBy("l_orderkey").agg(F.sum(F.col("l_extendedprice").cast("decimal(18,2)")).alias("amount"))
    cities = _with_customer(spark, root, per_order, True, False)
    top = top_by_sum(cities, ["city"], "amount", 10)
    return top.withColumn("revenue", F.col("revenue").cast(REVENUE_TYPE))


def source_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each source table of the sales star."""
    return table_counts({name: read_table(spark, root, name) for name in SOURCE_TABLES})


def payment_period(spark: SparkSession, root: str) -> DataFrame:
    """First and last payment date."""
    li = read_table(spark, root, "lineitem", columns=["l_shipdate"])
    return value_range(li, F.to_date("l_shipdate"), ("first_date", "last_date"))


def orphan_sales_check(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose order, order's customer, or film has no row in its table."""
    li = read_table(spark, root, "lineitem", columns=["l_orderkey", "l_partkey"])
    orders = read_table(spark, root, "orders", columns=["o_orderkey", "o_custkey"])
    customer = read_table(spark, root, "customer", columns=["c_custkey"])
    part = read_table(spark, root, "part", columns=["p_partkey"])
    with_order = li.join(orders, li.l_orderkey == orders.o_orderkey, "inner")
    checks = check_foreign_keys(li, {"order": ("l_orderkey", orders, "o_orderkey"),
                                     "movie": ("l_partkey", part, "p_partkey")})
    cust = check_foreign_keys(with_order, {"customer": ("o_custkey", customer, "c_custkey")})
    return checks.unionByName(cust).select("reference", "orphans")


# ---------------------------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state the same answers, used by the tests.

_PAY = """
    SELECT CAST(l.l_extendedprice AS DECIMAL(18,2)) AS amount, CAST(l.l_shipdate AS DATE) AS payment_date,
           l.l_partkey, l.l_suppkey, o.o_custkey, c.c_mktsegment, n.n_name AS city, n.n_regionkey,
           n.n_name || ' ' || c.c_mktsegment AS district
    FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN customer c ON o.o_custkey = c.c_custkey
    JOIN nation n ON c.c_nationkey = n.n_nationkey"""
_DAILY = f"""
    SELECT p.*, CAST(day(p.payment_date) AS INTEGER) AS day, pt.p_type AS rating, pt.p_name AS title,
           r.r_name AS country
    FROM ({_PAY}) p JOIN part pt ON p.l_partkey = pt.p_partkey JOIN region r ON p.n_regionkey = r.r_regionkey"""


def _top20_sql(dim: str, where: str = "TRUE") -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, day, rating, {dim}) AS INTEGER) AS rank, day, rating, {dim},
       revenue
FROM (SELECT day, rating, {dim}, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue FROM ({_DAILY}) WHERE {where}
      GROUP BY day, rating, {dim})
ORDER BY revenue DESC, day, rating, {dim} LIMIT 20"""


REVENUE_DAY_RATING_CITY_TOP20_SQL = _top20_sql("city")
REVENUE_ROLL_UP_COUNTRY_SQL = _top20_sql("country")
REVENUE_DRILL_DOWN_DISTRICT_SQL = _top20_sql("district")
REVENUE_SLICE_RATING_SQL = _top20_sql("city", "rating = 'STANDARD'")
REVENUE_DICE_SQL = _top20_sql("city", "rating IN ('STANDARD', 'PROMO') AND city IN ('NATION_1', 'NATION_2') "
                                      "AND day IN (1, 15, 30)")
REVENUE_TITLE_MONTH_CITY_SQL = f"""
SELECT title, CAST(month(payment_date) AS INTEGER) AS month, city, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM ({_DAILY}) GROUP BY title, month, city"""
_MONTH_COUNTRY = f"""
    SELECT CAST(month(p.payment_date) AS INTEGER) AS month, r.r_name AS country, p.amount
    FROM ({_PAY}) p JOIN region r ON p.n_regionkey = r.r_regionkey"""
REVENUE_GROUPING_SETS_SQL = f"""
SELECT CASE grouping(month, country) WHEN 3 THEN 'total' WHEN 1 THEN 'month' WHEN 2 THEN 'country'
       ELSE 'month_country' END AS level, month, country, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM ({_MONTH_COUNTRY}) GROUP BY GROUPING SETS ((), (month), (country), (month, country))"""
REVENUE_CUBE_SQL = f"""
SELECT month, country, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue FROM ({_MONTH_COUNTRY})
GROUP BY CUBE (month, country)"""
REVENUE_UNION_LEVELS_SQL = f"""
SELECT CAST(month AS VARCHAR) AS month, country, revenue FROM ({REVENUE_CUBE_SQL})"""
RENTAL_FACT_SALES_SQL = """
SELECT CAST(year(l.l_shipdate) * 10000 + month(l.l_shipdate) * 100 + day(l.l_shipdate) AS INTEGER) AS date_key,
       c.c_custkey AS customer_key, p.p_partkey AS movie_key, s.s_suppkey AS store_key,
       CAST(l.l_extendedprice AS DECIMAL(18,2)) AS sales_amount
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN customer c ON o.o_custkey = c.c_custkey
JOIN part p ON l.l_partkey = p.p_partkey JOIN supplier s ON l.l_suppkey = s.s_suppkey"""
RENTAL_DIM_DATE_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date,
       CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter,
       CAST(month(d) AS SMALLINT) AS month, CAST(day(d) AS SMALLINT) AS day,
       CAST(weekofyear(d) AS SMALLINT) AS week, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT CAST(l_shipdate AS DATE) AS d FROM lineitem WHERE l_shipdate IS NOT NULL)"""
RENTAL_DIM_CUSTOMER_SQL = """
SELECT c.c_custkey AS customer_key, c.c_custkey AS customer_id, c.c_name AS name,
       n.n_name || ' ' || c.c_mktsegment AS district, n.n_name AS city, r.r_name AS country,
       DATE '2026-01-01' AS start_date, DATE '2026-01-01' AS end_date
FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey"""
RENTAL_DIM_MOVIE_SQL = """
SELECT p.p_partkey AS movie_key, p.p_partkey AS film_id, p.p_name AS title, p.p_type AS rating,
       l.n_name AS language, o.n_name AS original_language
FROM part p JOIN nation l ON l.n_nationkey = p.p_size % 25 LEFT JOIN nation o ON o.n_nationkey = p.p_size"""
RENTAL_DIM_STORE_SQL = """
SELECT s.s_suppkey AS store_key, s.s_suppkey AS store_id, s.s_name AS manager_name, n.n_name AS city,
       r.r_name AS country, DATE '2026-01-01' AS start_date, DATE '2026-01-01' AS end_date
FROM supplier s JOIN nation n ON s.s_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey"""
TOP_GROSSING_FILMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, movie_key) AS INTEGER) AS rank, movie_key, title, revenue
FROM (SELECT p.p_partkey AS movie_key, p.p_name AS title,
             CAST(sum(CAST(l.l_extendedprice AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
      FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey GROUP BY p.p_partkey, p.p_name)
ORDER BY revenue DESC, movie_key LIMIT 10"""
TOP_GROSSING_CITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, city) AS INTEGER) AS rank, city, revenue
FROM (SELECT city, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue FROM ({_PAY}) GROUP BY city)
ORDER BY revenue DESC, city LIMIT 10"""
SOURCE_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_TABLES)
PAYMENT_PERIOD_SQL = """
SELECT min(CAST(l_shipdate AS DATE)) AS first_date, max(CAST(l_shipdate AS DATE)) AS last_date FROM lineitem"""
ORPHAN_SALES_CHECK_SQL = """
SELECT 'order' AS reference, count(*) AS orphans FROM lineitem l
WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_orderkey = l.l_orderkey)
UNION ALL
SELECT 'customer', count(*) FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
WHERE NOT EXISTS (SELECT 1 FROM customer c WHERE c.c_custkey = o.o_custkey)
UNION ALL
SELECT 'movie', count(*) FROM lineitem l WHERE NOT EXISTS (SELECT 1 FROM part p WHERE p.p_partkey = l.l_partkey)"""
