"""Age-based retention of the event log and the four rollups.

One cutoff (as_of minus retention_days) applies to every table: log rows
expire when event_time < cutoff, rollup rows when window_start < cutoff, so
a window straddling the cutoff goes whole and a row exactly at the cutoff
stays. Counts are taken before anything is deleted, and deletion happens only
through Spark's own overwrite of date partitions.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import config as C
from eventlens.functions.timecols import instant, ts_lit
from eventlens.schema import DATE_PARTITION, STORED_TABLES, TABLE_TIME_COLUMN
from eventlens.sources.tables import delete_rows, is_partitioned, only_writer, read_table, table_path


def cutoff_of(retention_days: int, as_of) -> dt.datetime:
    if not isinstance(retention_days, int) or retention_days < 0:
        raise ValueError(f"retention_days must be a non-negative integer, got {retention_days!r}")
    return instant(as_of) - dt.timedelta(days=retention_days)


def retention_preview(spark: SparkSession, root: str, retention_days: int = C.RETENTION_DAYS,
                      as_of=C.REPORT_AS_OF) -> DataFrame:
    """Per table: the cutoff and how many rows would expire and stay. Nothing is changed."""
    cutoff = cutoff_of(retention_days, as_of)
    parts = []
    for name in STORED_TABLES:
        t = F.col(TABLE_TIME_COLUMN[name])
        parts.append(read_table(spark, root, name).agg(
            F.lit(name).alias("table_name"), ts_lit(cutoff).alias("cutoff"),
            F.count(F.when(t < ts_lit(cutoff), 1)).alias("expired_rows"),
            F.count(F.when(t >= ts_lit(cutoff), 1)).alias("kept_rows")))
    return reduce(DataFrame.unionByName, parts)


def purge_expired(spark: SparkSession, root: str, retention_days: int = C.RETENTION_DAYS,
                  as_of=C.REPORT_AS_OF) -> DataFrame:
    """Delete expired rows from all five tables; returns (table_name, deleted_rows), zeros included.

    Only dates with expired rows are touched: the one of the cutoff is rewritten with its kept rows, older
    ones go whole, and an emptied table still reads. Running it again deletes nothing more. Tables must
    be in the date-partitioned layout eventlens writes.
    """
    cutoff, counts = cutoff_of(retention_days, as_of), {}
    for name in STORED_TABLES:
        with only_writer(spark, root, name):
            old = read_table(spark, root, name).withColumn("gone", F.col(TABLE_TIME_COLUMN[name]) < ts_lit(cutoff))
            if not is_partitioned(spark, table_path(root, name)):
                raise ValueError(f"{table_path(root, name)} is not a date-partitioned table")
            counts[name] = delete_rows(old.filter(F.col(DATE_PARTITION) <= F.lit(cutoff.date())), root, name)[0]
    rows = [(name, int(counts[name])) for name in STORED_TABLES]
    return spark.createDataFrame(rows, "table_name string, deleted_rows bigint")


# Reference SQL (DuckDB, tables registered as views under their names) for the
# default parameters, used by the tests to check the preview.
RETENTION_PREVIEW_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, TIMESTAMPTZ '2026-11-06 00:00:00+00' AS cutoff,
       CAST(COUNT(*) FILTER (WHERE {TABLE_TIME_COLUMN[name]} < TIMESTAMPTZ '2026-11-06 00:00:00+00') AS BIGINT)
         AS expired_rows,
       CAST(COUNT(*) FILTER (WHERE {TABLE_TIME_COLUMN[name]} >= TIMESTAMPTZ '2026-11-06 00:00:00+00') AS BIGINT)
         AS kept_rows
FROM {name}""" for name in STORED_TABLES)
