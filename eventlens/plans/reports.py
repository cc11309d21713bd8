"""Reports over the stored rollups: API views and dashboard panels.

Every trailing report keeps rows with window_start >= as_of - minutes: the
bound is inclusive, there is no upper bound, and a window straddling the
start is left out whole. Reports read the small rollup tables, never the log.
Ties in orderings are broken by the dimension, ascending.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import config as C
from eventlens import schema as S
from eventlens.functions.money import average_cents
from eventlens.functions.timecols import check_range, floor_to, instant, seconds_between, trailing, ts_lit
from eventlens.sources.tables import read_table


def _period(spark, root, table, minutes, as_of) -> DataFrame:
    check_range("minutes", minutes, C.MIN_MINUTES, C.MAX_MINUTES)
    return trailing(read_table(spark, root, table), "window_start", minutes, as_of)


def _money_sum(col: str) -> Column:
    return F.sum(col).cast(S.MONEY_SUM)


def _windows(spark, root, table, dim, minutes, as_of) -> DataFrame:
    df = _period(spark, root, table, minutes, as_of)
    return (df.select("window_start", "window_end", dim, "total_revenue", "order_count", "avg_order_value")
            .orderBy(F.desc("window_start"), F.desc("total_revenue"), F.asc(dim)))


def category_windows(spark: SparkSession, root: str, minutes: int = C.DEFAULT_MINUTES,
                     as_of=C.REPORT_AS_OF) -> DataFrame:
    """Stored category revenue windows of the trailing period, newest first."""
    return _windows(spark, root, "sales_by_category", "category", minutes, as_of)


def country_windows(spark: SparkSession, root: str, minutes: int = C.DEFAULT_MINUTES,
                    as_of=C.REPORT_AS_OF) -> DataFrame:
    """Stored country revenue windows of the trailing period, newest first."""
    return _windows(spark, root, "sales_by_country", "country", minutes, as_of)


def device_windows(spark: SparkSession, root: str, minutes: int = C.DEFAULT_MINUTES,
                   as_of=C.REPORT_AS_OF) -> DataFrame:
    """Stored device activity windows of the trailing period, newest first.

    unique_sessions is approximate per window and is never summed across windows.
    """
    df = _period(spark, root, "device_stats", minutes, as_of)
    return (df.select("window_start", "window_end", "device", "event_count", "unique_sessions")
            .orderBy(F.desc("window_start"), F.asc("device")))


def event_funnel(spark: SparkSession, root: str, minutes: int = C.DEFAULT_MINUTES,
                 as_of=C.REPORT_AS_OF) -> DataFrame:
    """Events per exact event type over the period, largest first (counts, not a step funnel)."""
    df = _period(spark, root, "event_type_counts", minutes, as_of)
    return (df.groupBy("event_type").agg(F.sum("event_count").cast("long").alias("event_count"))
            .orderBy(F.desc("event_count"), F.asc("event_type")))


def _dimension_sums(spark, root, table, dim, minutes, as_of) -> DataFrame:
    df = _period(spark, root, table, minutes, as_of)
    return df.groupBy(dim).agg(_money_sum("total_revenue").alias("total_revenue"),
                               F.sum("order_count").cast("long").alias("order_count"))


def _leader(dim: str, keep: Column | None = None) -> Column:
    """The (dim, total_revenue) struct with the largest revenue; ties go to the first name.

    min_by over the ordering (-revenue, name); rows whose ordering is null are ignored.
    """
    value = F.struct(F.col("dim").alias(dim), F.col("total_revenue"))
    order = F.struct((-F.col("total_revenue")).alias("neg"), F.col("dim"))
    if keep is not None:
        value, order = F.when(keep, value), F.when(keep, order)
    return F.min_by(value, order)


def _top(spark, root, table, dim, minutes, as_of) -> DataFrame:
    sums = _dimension_sums(spark, root, table, dim, minutes, as_of).withColumnRenamed(dim, "dim")
    return (sums.agg(_leader(dim).alias("top")).filter(F.col("top").isNotNull()).select("top.*"))


def top_category(spark: SparkSession, root: str, minutes: int = C.DEFAULT_MINUTES,
                 as_of=C.REPORT_AS_OF) -> DataFrame:
    """The category with the highest revenue in the period; no row when it is empty."""
    return _top(spark, root, "sales_by_category", "category", minutes, as_of)


def top_country(spark: SparkSession, root: str, minutes: int = C.DEFAULT_MINUTES,
                as_of=C.REPORT_AS_OF) -> DataFrame:
    """The country with the highest revenue in the period; no row when it is empty."""
    return _top(spark, root, "sales_by_country", "country", minutes, as_of)


def sales_totals(spark: SparkSession, root: str, minutes: int = C.DEFAULT_MINUTES,
                 as_of=C.REPORT_AS_OF) -> DataFrame:
    """One row: revenue and orders of the period from the category rollup; zeros when empty."""
    df = _period(spark, root, "sales_by_category", minutes, as_of)
    return df.agg(F.coalesce(_money_sum("total_revenue"), F.lit(0).cast(S.MONEY_SUM)).alias("total_revenue"),
                  F.coalesce(F.sum("order_count").cast("long"), F.lit(0).cast("long")).alias("total_orders"))


def sales_summary(spark: SparkSession, root: str, minutes: int = C.DEFAULT_MINUTES,
                  as_of=C.REPORT_AS_OF) -> DataFrame:
    """Always one row: window_minutes, totals (category rollup) and the two leaders.

    Both tables are reduced per dimension, unioned with a side tag and folded
    by a single global aggregate, so the three results combine without a join.
    """
    cat = (_dimension_sums(spark, root, "sales_by_category", "category", minutes, as_of)
           .select(F.lit(True).alias("is_cat"), F.col("category").alias("dim"), "total_revenue", "order_count"))
    cty = (_dimension_sums(spark, root, "sales_by_country", "country", minutes, as_of)
           .select(F.lit(False).alias("is_cat"), F.col("country").alias("dim"), "total_revenue", "order_count"))
    is_cat = F.col("is_cat")
    both = cat.unionByName(cty)
    return both.agg(
        F.lit(minutes).cast("int").alias("window_minutes"),
        F.coalesce(F.sum(F.when(is_cat, F.col("total_revenue"))).cast(S.MONEY_SUM),
                   F.lit(0).cast(S.MONEY_SUM)).alias("total_revenue"),
        F.coalesce(F.sum(F.when(is_cat, F.col("order_count"))).cast("long"),
                   F.lit(0).cast("long")).alias("total_orders"),
        _leader("category", is_cat).alias("top_category"),
        _leader("country", ~is_cat).alias("top_country"),
    )


def dashboard_total_revenue(spark: SparkSession, root: str, as_of=C.REPORT_AS_OF,
                            minutes: int = 60) -> DataFrame:
    """Tile: revenue of the last hour from the category rollup; 0 when empty."""
    return sales_totals(spark, root, minutes, as_of).select(F.col("total_revenue").alias("revenue"))


def dashboard_total_orders(spark: SparkSession, root: str, as_of=C.REPORT_AS_OF,
                           minutes: int = 60) -> DataFrame:
    """Tile: orders of the last hour from the category rollup; 0 when empty."""
    return sales_totals(spark, root, minutes, as_of).select(F.col("total_orders").alias("orders"))


def _revenue_by(spark, root, table, dim, minutes, as_of) -> DataFrame:
    df = _period(spark, root, table, minutes, as_of)
    return (df.groupBy(dim).agg(_money_sum("total_revenue").alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc(dim)))


def revenue_by_category(spark: SparkSession, root: str, as_of=C.REPORT_AS_OF,
                        minutes: int = 60) -> DataFrame:
    """Chart: revenue per category over the last hour, largest first."""
    return _revenue_by(spark, root, "sales_by_category", "category", minutes, as_of)


def revenue_by_country(spark: SparkSession, root: str, as_of=C.REPORT_AS_OF,
                       minutes: int = 60) -> DataFrame:
    """Chart: revenue per country over the last hour, largest first."""
    return _revenue_by(spark, root, "sales_by_country", "country", minutes, as_of)


def revenue_over_time(spark: SparkSession, root: str, as_of=C.REPORT_AS_OF, minutes: int = 360,
                      bucket_seconds: int | None = None) -> DataFrame:
    """Chart: revenue per stored window_start across categories, ascending; gaps stay gaps.

    With bucket_seconds, each row goes to the epoch-aligned bucket holding its window_start.
    """
    df = _period(spark, root, "sales_by_category", minutes, as_of)
    time = F.col("window_start") if bucket_seconds is None else floor_to(F.col("window_start"), bucket_seconds)
    return (df.groupBy(time.alias("time")).agg(_money_sum("total_revenue").alias("revenue"))
            .orderBy("time"))


def revenue_five_minute_buckets(spark: SparkSession, root: str, as_of=C.REPORT_AS_OF,
                                minutes: int = 360) -> DataFrame:
    """Chart: revenue across categories in 5-minute buckets over the last six hours."""
    return revenue_over_time(spark, root, as_of, minutes, bucket_seconds=300)


def daily_revenue_from_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and orders per category re-aggregated from the stored 1-minute rollup.

    A window counts whole on the UTC date it starts; stored averages are not
    reused, the average is recomputed from the sums.
    """
    df = read_table(spark, root, "sales_by_category")
    g = (df.groupBy(F.to_date("window_start").alias("day"), "category")
         .agg(_money_sum("total_revenue").alias("total_revenue"),
              F.sum("order_count").cast("long").alias("order_count"),
              F.count(F.lit(1)).alias("windows")))
    return g.select("day", "category", "total_revenue", "order_count",
                    average_cents(F.col("total_revenue"), F.col("order_count")).alias("avg_order_value"),
                    "windows")


def rollup_freshness(spark: SparkSession, root: str, as_of=C.REPORT_AS_OF,
                     max_age_seconds: float = C.FRESHNESS_MAX_AGE_SECONDS) -> DataFrame:
    """Per rollup table: the newest window and last update, their ages at as_of, and whether fresh.

    A rollup is fresh when its newest window ended less than max_age_seconds
    before as_of; a stalled streaming query shows as one stale table while the
    others stay fresh. Empty tables give nulls and fresh = false.
    """
    now = ts_lit(instant(as_of))
    parts = []
    for name in S.ROLLUP_TABLES:
        agg = read_table(spark, root, name).agg(F.max("window_end").alias("newest_window_end"),
                                                F.max("updated_at").alias("last_updated_at"))
        age = seconds_between(now, F.col("newest_window_end"))
        parts.append(agg.select(F.lit(name).alias("table_name"), "newest_window_end", "last_updated_at",
                                age.alias("window_age_seconds"),
                                seconds_between(now, F.col("last_updated_at")).alias("update_age_seconds"),
                                F.coalesce(age < F.lit(float(max_age_seconds)), F.lit(False)).alias("fresh")))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB, tables registered as views under their names) for the
# default parameters, used by the tests to check the jobs above.
_REPORT_CUTOFF = "TIMESTAMPTZ '2026-12-06 00:00:00+00' - INTERVAL {m} MINUTE"


def _windows_sql(table: str, dim: str) -> str:
    return f"""
SELECT window_start, window_end, {dim}, total_revenue, order_count, avg_order_value
FROM {table} WHERE window_start >= {_REPORT_CUTOFF.format(m=60)}
ORDER BY window_start DESC, total_revenue DESC, {dim}"""


CATEGORY_WINDOWS_SQL = _windows_sql("sales_by_category", "category")
COUNTRY_WINDOWS_SQL = _windows_sql("sales_by_country", "country")
DEVICE_WINDOWS_SQL = f"""
SELECT window_start, window_end, device, event_count, unique_sessions
FROM device_stats WHERE window_start >= {_REPORT_CUTOFF.format(m=60)}
ORDER BY window_start DESC, device"""
EVENT_FUNNEL_SQL = f"""
SELECT event_type, CAST(SUM(event_count) AS BIGINT) AS event_count
FROM event_type_counts WHERE window_start >= {_REPORT_CUTOFF.format(m=60)}
GROUP BY event_type ORDER BY event_count DESC, event_type"""
SALES_TOTALS_SQL = f"""
SELECT CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(COALESCE(SUM(order_count), 0) AS BIGINT) AS total_orders
FROM sales_by_category WHERE window_start >= {_REPORT_CUTOFF.format(m=60)}"""


def _top_sql(table: str, dim: str) -> str:
    return f"""
SELECT {dim}, CAST(SUM(total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM {table} WHERE window_start >= {_REPORT_CUTOFF.format(m=60)}
GROUP BY {dim} ORDER BY total_revenue DESC, {dim} LIMIT 1"""


TOP_CATEGORY_SQL = _top_sql("sales_by_category", "category")
TOP_COUNTRY_SQL = _top_sql("sales_by_country", "country")
SALES_SUMMARY_SQL = f"""
WITH c AS ({_top_sql("sales_by_category", "category")}),
     k AS ({_top_sql("sales_by_country", "country")}),
     t AS ({SALES_TOTALS_SQL})
SELECT CAST(60 AS INTEGER) AS window_minutes, t.total_revenue, t.total_orders,
       (SELECT {{'category': category, 'total_revenue': total_revenue}} FROM c) AS top_category,
       (SELECT {{'country': country, 'total_revenue': total_revenue}} FROM k) AS top_country
FROM t"""
DASHBOARD_TOTAL_REVENUE_SQL = f"""
SELECT CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM sales_by_category WHERE window_start >= {_REPORT_CUTOFF.format(m=60)}"""
DASHBOARD_TOTAL_ORDERS_SQL = f"""
SELECT CAST(COALESCE(SUM(order_count), 0) AS BIGINT) AS orders
FROM sales_by_category WHERE window_start >= {_REPORT_CUTOFF.format(m=60)}"""


def _revenue_by_sql(table: str, dim: str) -> str:
    return f"""
SELECT {dim}, CAST(SUM(total_revenue) AS DECIMAL(18,2)) AS revenue
FROM {table} WHERE window_start >= {_REPORT_CUTOFF.format(m=60)}
GROUP BY {dim} ORDER BY revenue DESC, {dim}"""


REVENUE_BY_CATEGORY_SQL = _revenue_by_sql("sales_by_category", "category")
REVENUE_BY_COUNTRY_SQL = _revenue_by_sql("sales_by_country", "country")
REVENUE_OVER_TIME_SQL = f"""
SELECT window_start AS time, CAST(SUM(total_revenue) AS DECIMAL(18,2)) AS revenue
FROM sales_by_category WHERE window_start >= {_REPORT_CUTOFF.format(m=360)}
GROUP BY 1 ORDER BY 1"""
REVENUE_FIVE_MINUTE_BUCKETS_SQL = f"""
SELECT to_timestamp((epoch_us(window_start) // 300000000) * 300) AS time,
       CAST(SUM(total_revenue) AS DECIMAL(18,2)) AS revenue
FROM sales_by_category WHERE window_start >= {_REPORT_CUTOFF.format(m=360)}
GROUP BY 1 ORDER BY 1"""
DAILY_REVENUE_FROM_ROLLUPS_SQL = """
WITH g AS (
  SELECT CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day, category,
         SUM(total_revenue) AS total, SUM(order_count) AS n, COUNT(*) AS windows,
         CAST(SUM(total_revenue) * 100 AS HUGEINT) AS c
  FROM sales_by_category GROUP BY 1, 2)
SELECT day, category, CAST(total AS DECIMAL(18,2)) AS total_revenue, CAST(n AS BIGINT) AS order_count,
       CAST(CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2))
         AS avg_order_value,
       CAST(windows AS BIGINT) AS windows
FROM g"""
ROLLUP_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, MAX(window_end) AS newest_window_end, MAX(updated_at) AS last_updated_at,
       (epoch_us(TIMESTAMPTZ '2026-12-06 00:00:00+00') - epoch_us(MAX(window_end))) / 1e6 AS window_age_seconds,
       (epoch_us(TIMESTAMPTZ '2026-12-06 00:00:00+00') - epoch_us(MAX(updated_at))) / 1e6 AS update_age_seconds,
       COALESCE((epoch_us(TIMESTAMPTZ '2026-12-06 00:00:00+00') - epoch_us(MAX(window_end))) / 1e6 < 120, false)
         AS fresh
FROM {name}""" for name in S.ROLLUP_TABLES)
