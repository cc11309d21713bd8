"""Consistency checks of the stored rollups, against their own rules, each other and the log.

Each check folds its inputs with one grouped aggregation over a tagged union
instead of a full outer join, so both sides share a single shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import config as C
from eventlens import schema as S
from eventlens.functions.money import average_cents
from eventlens.functions.timecols import between, floor_to, since
from eventlens.operators.rollups import sales_by_category
from eventlens.sources.tables import read_table

DOMAINS = {
    "sales_by_category": ("category", C.CATEGORIES),
    "sales_by_country": ("country", C.COUNTRIES),
    "device_stats": ("device", C.DEVICES),
    "event_type_counts": ("event_type", C.EVENT_TYPES),
}

def cross_rollup_totals_check(spark: SparkSession, root: str) -> DataFrame:
    """Windows where the category and country rollups disagree on revenue or orders."""
    def side(table, is_cat):
        return read_table(spark, root, table).select(
            "window_start", F.lit(is_cat).alias("is_cat"), "total_revenue", "order_count")

    both = side("sales_by_category", True).unionByName(side("sales_by_country", False))
    is_cat = F.col("is_cat")
    zero = F.lit(0).cast(S.MONEY_SUM)

    def total(c, cond, dtype, z):
        return F.coalesce(F.sum(F.when(cond, F.col(c))).cast(dtype), z)

    g = both.groupBy("window_start").agg(
        total("total_revenue", is_cat, S.MONEY_SUM, zero).alias("category_revenue"),
        total("total_revenue", ~is_cat, S.MONEY_SUM, zero).alias("country_revenue"),
        total("order_count", is_cat, "long", F.lit(0).cast("long")).alias("category_orders"),
        total("order_count", ~is_cat, "long", F.lit(0).cast("long")).alias("country_orders"))
    return g.filter((F.col("category_revenue") != F.col("country_revenue"))
                    | (F.col("category_orders") != F.col("country_orders")))


def log_rollup_reconciliation(spark: SparkSession, root: str, start=C.LOG_FROM, end=C.LOG_AS_OF) -> DataFrame:
    """1-minute (window_start, event_type) keys where stored counts and log counts differ.

    stored_count comes from event_type_counts rows lasting exactly one minute;
    log_count from the log (reduced per minute and type before the shuffle). A
    stored window that doesn't start on a whole minute is compared with the events
    of its own 60 seconds. A missing side is null and counts as a difference;
    difference treats nulls as 0.
    """
    stored = between(read_table(spark, root, "event_type_counts"), "window_start", start, end)
    one_minute = (F.unix_micros("window_end") - F.unix_micros("window_start")) == F.lit(60_000_000)
    stored = stored.select("window_start", "event_type", F.lit(True).alias("is_stored"),
                           F.when(one_minute, F.col("event_count").cast("long")).alias("n"))
    log = between(read_table(spark, root, "event_log"), "event_time", start, end)
    counted = (log.groupBy(floor_to(F.col("event_time"), 60).alias("window_start"), "event_type")
               .agg(F.count(F.lit(1)).alias("n"))
               .select("window_start", "event_type", F.lit(False).alias("is_stored"), "n"))
    minute = F.expr("INTERVAL 1 MINUTE")
    own_start = floor_to(F.col("window_start"), 60)
    shifted = (stored.filter(own_start != F.col("window_start")).select("window_start", "event_type").distinct()
               .withColumn("minute", F.explode(F.array(own_start, own_start + minute))))
    near = since(read_table(spark, root, "event_log"), "event_time", start).select(
        "event_type", "event_time", floor_to(F.col("event_time"), 60).alias("minute"))
    within = (F.col("event_time") >= F.col("window_start")) & (F.col("event_time") < F.col("window_start") + minute)
    moved = (near.join(shifted, ["minute", "event_type"]).filter(within).groupBy("window_start", "event_type")
             .agg(F.count(F.lit(1)).alias("n")).select("window_start", "event_type", F.lit(False).alias("is_stored"), "n"))
    g = (stored.unionByName(counted).unionByName(moved).groupBy("window_start", "event_type")
         .agg(F.max(F.when(F.col("is_stored"), F.col("n"))).alias("stored_count"),
              F.max(F.when(~F.col("is_stored"), F.col("n"))).alias("log_count")))
    diff = F.coalesce(F.col("stored_count"), F.lit(0)) - F.coalesce(F.col("log_count"), F.lit(0))
    return (g.filter(~F.col("stored_count").eqNullSafe(F.col("log_count")))
            .select("window_start", "event_type", "stored_count", "log_count", diff.cast("long").alias("difference")))


def category_window_mismatches(spark: SparkSession, root: str, start=C.LOG_FROM, end=C.LOG_AS_OF) -> DataFrame:
    """Stored 1-minute category windows that a backfill from the log would add or change.

    Keys (window_start, category) with window_start in [start, end). The log
    side is the purchase rollup rebuilt from event_log; the stored side is
    sales_by_category. issue is missing_in_rollup (only the log has it),
    missing_in_log (only the rollup has it) or measures_differ (revenue or
    orders differ). Both sides are folded by one grouped aggregation.
    """
    stored = between(read_table(spark, root, "sales_by_category"), "window_start", start, end).select(
        "window_start", "category", F.lit(True).alias("is_stored"),
        F.col("total_revenue").cast(S.MONEY), F.col("order_count").cast("long"))
    log = between(read_table(spark, root, "event_log"), "event_time", start, end)
    rebuilt = sales_by_category(log).select(
        "window_start", "category", F.lit(False).alias("is_stored"),
        F.col("total_revenue").cast(S.MONEY), F.col("order_count").cast("long"))
    side = F.col("is_stored")
    g = (stored.unionByName(rebuilt).groupBy("window_start", "category")
         .agg(F.max(F.when(side, F.col("total_revenue"))).alias("stored_revenue"),
              F.max(F.when(~side, F.col("total_revenue"))).alias("log_revenue"),
              F.max(F.when(side, F.col("order_count"))).alias("stored_orders"),
              F.max(F.when(~side, F.col("order_count"))).alias("log_orders"),
              F.count(F.when(side, 1)).alias("n_stored"), F.count(F.when(~side, 1)).alias("n_log")))
    issue = (F.when(F.col("n_stored") == 0, F.lit("missing_in_rollup"))
             .when(F.col("n_log") == 0, F.lit("missing_in_log"))
             .when((F.col("stored_revenue") != F.col("log_revenue"))
                   | (F.col("stored_orders") != F.col("log_orders")), F.lit("measures_differ")))
    return (g.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("window_start", "category", "stored_revenue", "log_revenue", "stored_orders", "log_orders",
                    "issue"))


def _broken_rules(df: DataFrame, table: str) -> DataFrame:
    dim, domain = DOMAINS[table]
    length = F.unix_micros("window_end") - F.unix_micros("window_start")
    rules = [
        F.when(length != F.lit(60_000_000), F.lit("window_length")),
        F.when(F.pmod(F.unix_micros("window_start"), F.lit(60_000_000)) != 0, F.lit("unaligned")),
        F.when(F.col("updated_at") < F.col("window_start"), F.lit("stale_update")),
        F.when(~F.col(dim).isin(*domain), F.lit("off_domain")),
    ]
    if table.startswith("sales_"):
        expected = average_cents(F.col("total_revenue"), F.col("order_count"))
        rules.append(F.when(~F.col("avg_order_value").eqNullSafe(expected), F.lit("avg_mismatch")))
    if table == "device_stats":
        rules.append(F.when(F.col("unique_sessions") > F.col("event_count"), F.lit("sessions_exceed_events")))
    return df.select(F.lit(table).alias("table_name"), "window_start", F.col(dim).alias("dimension"),
                     F.explode(F.array_compact(F.array(*rules))).alias("rule"))


def rollup_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored rollup rows that break the rollups' own rules; one row per row and broken rule."""
    parts = [_broken_rules(read_table(spark, root, t), t) for t in S.ROLLUP_TABLES]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB, tables registered as views under their names) for the
# default parameters, used by the tests to check the jobs above.
CROSS_ROLLUP_TOTALS_CHECK_SQL = """
WITH c AS (SELECT window_start, SUM(total_revenue) AS r, SUM(order_count) AS o FROM sales_by_category GROUP BY 1),
     k AS (SELECT window_start, SUM(total_revenue) AS r, SUM(order_count) AS o FROM sales_by_country GROUP BY 1),
     j AS (SELECT COALESCE(c.window_start, k.window_start) AS window_start,
                  CAST(COALESCE(c.r, 0) AS DECIMAL(18,2)) AS category_revenue,
                  CAST(COALESCE(k.r, 0) AS DECIMAL(18,2)) AS country_revenue,
                  CAST(COALESCE(c.o, 0) AS BIGINT) AS category_orders,
                  CAST(COALESCE(k.o, 0) AS BIGINT) AS country_orders
           FROM c FULL OUTER JOIN k ON c.window_start = k.window_start)
SELECT * FROM j WHERE category_revenue <> country_revenue OR category_orders <> country_orders"""
LOG_ROLLUP_RECONCILIATION_SQL = """
WITH s AS (
  SELECT window_start, event_type,
         CASE WHEN window_end - window_start = INTERVAL 1 MINUTE THEN CAST(event_count AS BIGINT) END AS n
  FROM event_type_counts
  WHERE window_start >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-12-01 00:00:00+00'),
l AS (
  SELECT to_timestamp((epoch_us(event_time) // 60000000) * 60) AS window_start, event_type, COUNT(*) AS n
  FROM event_log
  WHERE event_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-12-01 00:00:00+00'
  GROUP BY 1, 2
  UNION ALL
  SELECT w.window_start, w.event_type, COUNT(*) AS n
  FROM (SELECT DISTINCT window_start, event_type FROM s WHERE epoch_us(window_start) % 60000000 <> 0) AS w
  JOIN event_log AS e ON e.event_type = w.event_type AND e.event_time >= w.window_start
    AND e.event_time < w.window_start + INTERVAL 1 MINUTE
  GROUP BY 1, 2)
SELECT COALESCE(s.window_start, l.window_start) AS window_start, COALESCE(s.event_type, l.event_type) AS event_type,
       s.n AS stored_count, CAST(l.n AS BIGINT) AS log_count,
       CAST(COALESCE(s.n, 0) - COALESCE(l.n, 0) AS BIGINT) AS difference
FROM s FULL OUTER JOIN l ON s.window_start = l.window_start AND s.event_type = l.event_type
WHERE s.n IS DISTINCT FROM l.n"""


def _integrity_sql(table: str) -> str:
    dim, domain = DOMAINS[table]
    values = ", ".join(f"'{x}'" for x in domain)
    parts = [
        "SELECT '{t}' AS table_name, window_start, {d} AS dimension, 'window_length' AS rule FROM {t} "
        "WHERE window_end - window_start <> INTERVAL 1 MINUTE",
        "SELECT '{t}', window_start, {d}, 'unaligned' FROM {t} WHERE epoch_us(window_start) % 60000000 <> 0",
        "SELECT '{t}', window_start, {d}, 'stale_update' FROM {t} WHERE updated_at < window_start",
        "SELECT '{t}', window_start, {d}, 'off_domain' FROM {t} WHERE {d} NOT IN (" + values + ")",
    ]
    if table.startswith("sales_"):
        parts.append(
            "SELECT '{t}', window_start, {d}, 'avg_mismatch' FROM {t} WHERE avg_order_value IS DISTINCT FROM "
            "CASE WHEN order_count > 0 THEN CAST(CAST(sign(CAST(total_revenue * 100 AS HUGEINT)) * "
            "((2 * abs(CAST(total_revenue * 100 AS HUGEINT)) + order_count) // (2 * order_count)) "
            "AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END")
    if table == "device_stats":
        parts.append("SELECT '{t}', window_start, {d}, 'sessions_exceed_events' FROM {t} "
                     "WHERE unique_sessions > event_count")
    return "\nUNION ALL\n".join(p.format(t=table, d=dim) for p in parts)


ROLLUP_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join(_integrity_sql(t) for t in S.ROLLUP_TABLES)
CATEGORY_WINDOW_MISMATCHES_SQL = """
WITH s AS (
  SELECT window_start, category, total_revenue AS r, CAST(order_count AS BIGINT) AS o FROM sales_by_category
  WHERE window_start >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-12-01 00:00:00+00'),
l AS (
  SELECT to_timestamp((epoch_us(event_time) // 60000000) * 60) AS window_start, category,
         CAST(SUM(price * quantity) AS DECIMAL(14,2)) AS r, CAST(COUNT(*) AS BIGINT) AS o
  FROM event_log
  WHERE event_type = 'purchase'
    AND event_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-12-01 00:00:00+00'
  GROUP BY 1, 2)
SELECT COALESCE(s.window_start, l.window_start) AS window_start, COALESCE(s.category, l.category) AS category,
       s.r AS stored_revenue, l.r AS log_revenue, s.o AS stored_orders, l.o AS log_orders,
       CASE WHEN s.window_start IS NULL THEN 'missing_in_rollup' WHEN l.window_start IS NULL THEN 'missing_in_log'
            ELSE 'measures_differ' END AS issue
FROM s FULL OUTER JOIN l ON s.window_start = l.window_start AND s.category = l.category
WHERE s.window_start IS NULL OR l.window_start IS NULL OR s.r <> l.r OR s.o <> l.o"""
