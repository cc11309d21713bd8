"""Batch backfills of the rollups from the stored event log.

The log holds each event once, so these are the exact values the
streaming rollups (which count repeated messages) can be checked against.
Hourly and daily variants answer longer-range questions directly from the
log; distinct sessions are recounted per window because minute counts of
distinct sessions cannot be summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import rollups as R
from eventlens.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_log")


def _sales(spark, root, dim, window) -> DataFrame:
    out = R.sales_by(_log(spark, root), dim, window)
    return out.withColumn("order_count", F.col("order_count").cast("long"))


def rebuild_sales_by_category(spark: SparkSession, root: str, window: str = "1 minute") -> DataFrame:
    """1-minute purchase revenue, orders and average order value per category."""
    return _sales(spark, root, "category", window)


def rebuild_sales_by_country(spark: SparkSession, root: str, window: str = "1 minute") -> DataFrame:
    """1-minute purchase revenue, orders and average order value per country."""
    return _sales(spark, root, "country", window)


def hourly_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Hourly purchase revenue, orders and average order value per category."""
    return _sales(spark, root, "category", "1 hour")


def daily_sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Daily (UTC) purchase revenue, orders and average order value per country."""
    return _sales(spark, root, "country", "1 day")


def rebuild_device_stats_exact(spark: SparkSession, root: str, window: str = "1 minute") -> DataFrame:
    """1-minute events and exact distinct sessions per device."""
    return R.device_stats(_log(spark, root), window, exact=True)


def rebuild_device_stats_approx(spark: SparkSession, root: str, window: str = "1 minute") -> DataFrame:
    """1-minute events and HyperLogLog distinct sessions per device, as the stream computes them."""
    return R.device_stats(_log(spark, root), window, exact=False)


def hourly_device_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Hourly events and exact distinct sessions per device."""
    return R.device_stats(_log(spark, root), "1 hour", exact=True)


def rebuild_event_type_counts(spark: SparkSession, root: str, window: str = "1 minute") -> DataFrame:
    """1-minute event counts per exact event type."""
    return R.event_type_counts(_log(spark, root), window)


def hourly_event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly event counts per exact event type."""
    return R.event_type_counts(_log(spark, root), "1 hour")


# Reference SQL (DuckDB, tables registered as views under their names) for the
# default parameters, used by the tests to check the jobs above.
_BUCKET = "to_timestamp((epoch_us(event_time) // {us}) * {s})"
_AVG = ("CAST(CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2))")


def _sales_sql(dim: str, seconds: int) -> str:
    bucket = _BUCKET.format(us=seconds * 1_000_000, s=seconds)
    return f"""
WITH g AS (
  SELECT {bucket} AS window_start, {dim},
         SUM(price * quantity) AS total, COUNT(*) AS n,
         CAST(SUM(price * quantity) * 100 AS HUGEINT) AS c
  FROM event_log WHERE event_type = 'purchase' GROUP BY 1, 2)
SELECT window_start, window_start + INTERVAL {seconds} SECOND AS window_end, {dim},
       CAST(total AS DECIMAL(14,2)) AS total_revenue, CAST(n AS BIGINT) AS order_count,
       {_AVG} AS avg_order_value
FROM g"""


REBUILD_SALES_BY_CATEGORY_SQL = _sales_sql("category", 60)
REBUILD_SALES_BY_COUNTRY_SQL = _sales_sql("country", 60)
HOURLY_SALES_BY_CATEGORY_SQL = _sales_sql("category", 3600)
DAILY_SALES_BY_COUNTRY_SQL = _sales_sql("country", 86400)


def _device_sql(seconds: int) -> str:
    bucket = _BUCKET.format(us=seconds * 1_000_000, s=seconds)
    return f"""
SELECT {bucket} AS window_start, {bucket} + INTERVAL {seconds} SECOND AS window_end, device,
       CAST(COUNT(*) AS BIGINT) AS event_count, CAST(COUNT(DISTINCT session_id) AS BIGINT) AS unique_sessions
FROM event_log GROUP BY 1, 2, 3"""


def _types_sql(seconds: int) -> str:
    bucket = _BUCKET.format(us=seconds * 1_000_000, s=seconds)
    return f"""
SELECT {bucket} AS window_start, {bucket} + INTERVAL {seconds} SECOND AS window_end, event_type,
       CAST(COUNT(*) AS BIGINT) AS event_count
FROM event_log GROUP BY 1, 2, 3"""


REBUILD_DEVICE_STATS_EXACT_SQL = _device_sql(60)
HOURLY_DEVICE_SESSIONS_SQL = _device_sql(3600)
REBUILD_EVENT_TYPE_COUNTS_SQL = _types_sql(60)
HOURLY_EVENT_TYPE_COUNTS_SQL = _types_sql(3600)
