"""Backfill of a stored rollup from the stored log.

Recomputes the 1-minute category windows of a time range from the log and
merges them into sales_by_category: a recomputed key replaces the stored
window_end and measures and gets a new updated_at; stored keys not
recomputed, inside or outside the range, stay exactly as they were. Only the
dates the range touches are rewritten, and running it twice gives the same
table (apart from updated_at). A table that another job is writing is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import config as C
from eventlens.functions.timecols import between
from eventlens.operators import rollups as R
from eventlens.sources import tables as TB


def backfill_rollup(spark: SparkSession, root: str, table: str, start=C.LOG_FROM, end=C.LOG_AS_OF,
                    window: str = C.WINDOW) -> DataFrame:
    """Recompute one rollup table over [start, end) from the log and upsert it; returns the table."""
    log = between(TB.read_table(spark, root, "event_log"), "event_time", start, end)
    rows = R.ROLLUPS[table](log, window).withColumn("updated_at", F.current_timestamp())
    TB.upsert(spark, rows, root, table)
    return TB.stored_columns(TB.read_table(spark, root, table), table)


def backfill_sales_by_category(spark: SparkSession, root: str, start=C.LOG_FROM, end=C.LOG_AS_OF) -> DataFrame:
    """Refill missing or wrong category windows of [start, end) from the log; returns the merged table."""
    return backfill_rollup(spark, root, "sales_by_category", start, end)
