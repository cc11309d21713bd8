"""Making good an outage of the ingest: missed events go into the log, and their rollup windows are put right.

The windows to correct are stored beside the log before any event is appended, and ticked off once all
rollups hold them. A job that dies in between leaves them open, and the next run corrects them too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import floor_to
from eventlens.operators import parse as P
from eventlens.operators import rollups as R
from eventlens.plans import feed, rebuild
from eventlens.schema import DATE_PARTITION, TABLE_KEYS, TABLE_SCHEMAS
from eventlens.sources import tables as TB
from eventlens.streaming.ingest import REJECTS_TABLE, new_events, new_rejects


def catch_up_after_outage(spark: SparkSession, root: str) -> DataFrame:
    """Append the feed's missed events to the log and correct each 1-minute rollup window they fall in.

    Invalid messages go to the rejects table with their errors. The windows are computed from the whole
    log; stored rows of other keys stay as they were. Returns the rows added, corrected and unchanged per
    table. A second run changes nothing. Tables must be partitioned by date; a table that another job is
    writing is refused.
    """
    open_windows = f"{TB.table_path(root, 'event_log')}.catch-ups"
    checked = P.check_records(P.distinct_messages(TB.read_table(spark, root, "event_records"))).persist()
    try:
        with TB.only_writer(spark, root, REJECTS_TABLE):
            TB.write_table(new_rejects(spark, checked, root), root, REJECTS_TABLE, mode="append")
        with TB.only_writer(spark, root, "event_log"):
            TB.require_partitioned(spark, TB.table_path(root, "event_log"))
            missed = new_events(spark, checked, root, events=P.parsed_events(checked)).withColumn("ingested_at", F.current_timestamp())
            missed = TB.conform(missed, "event_log").checkpoint()
            added = missed.count()
            if added:
                missed.select(floor_to(F.col("event_time"), 60).alias("window_start")).distinct().write.parquet(f"{open_windows}/{uuid.uuid4().hex}")
                TB.write_table(missed, root, "event_log", mode="append")
            counts = [("event_log", added, 0, TB.read_table(spark, root, "event_log").count() - added)]
    finally:
        checked.unpersist()
    parts = [f"{open_windows}/{p}" for p in TB.finished_parts(spark, open_windows) if not TB.table_exists(spark, f"{open_windows}/{p}/{TB.DONE}")]
    windows = spark.read.schema("window_start timestamp").parquet(*parts).distinct() if parts else None
    for table in R.ROLLUPS:
        counts.append((table, *_correct(spark, root, table, windows)))
    for part in parts:
        TB.mark_done(spark, part)
    return spark.createDataFrame(counts, "table_name string, added_rows bigint, corrected_rows bigint, unchanged_rows bigint")


def _correct(spark: SparkSession, root: str, table: str, windows: DataFrame | None) -> tuple[int, int, int]:
    """Put the given windows of a rollup right; returns the rows added, corrected and left as they were."""
    with TB.only_writer(spark, root, table):
        added = corrected = 0
        if windows is not None:
            days = [r.day for r in windows.select(F.to_date("window_start").alias("day")).distinct().collect()]
            log = TB.read_table(spark, root, "event_log").filter(F.col(DATE_PARTITION).isin(days))
            events = log.withColumn("window_start", floor_to(F.col("event_time"), 60)).join(windows, "window_start", "left_semi")
            rows = R.device_stats(events, exact=True) if table == "device_stats" else R.ROLLUPS[table](events)
            keys = list(TABLE_KEYS[table])
            figures = F.struct(*(f.name for f in TABLE_SCHEMAS[table] if f.name not in (*keys, "updated_at")))
            stored = TB.read_table(spark, root, table).filter(F.col(DATE_PARTITION).isin(days)).select(*keys, figures.alias("before"))
            rows = TB.conform(rows.withColumn("updated_at", F.current_timestamp()), table).join(stored, keys, "left")
            changed = rows.filter(~figures.eqNullSafe(F.col("before"))).checkpoint()
            added, corrected = changed.agg(F.count_if(F.col("before").isNull()), F.count_if(F.col("before").isNotNull())).first()
            TB.upsert(spark, changed, root, table)
        return added, corrected, TB.read_table(spark, root, table).count() - added - corrected


def _counts_sql(table: str, rebuilt: str) -> str:
    """Counts of one rollup, from the log with the missed events (whole) and the minutes they fall in."""
    keys = TABLE_KEYS[table]
    figures = [f.name for f in TABLE_SCHEMAS[table] if f.name not in (*keys, "updated_at")]
    differs = " OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in figures)
    return f"""
SELECT '{table}', count(*) FILTER (WHERE o.window_start IS NULL), count(*) FILTER (WHERE o.window_start IS NOT NULL AND ({differs})),
       (SELECT count(*) FROM {table}) - count(*) FILTER (WHERE o.window_start IS NOT NULL AND ({differs}))
FROM ({rebuilt.replace("FROM event_log", "FROM whole")}) n LEFT JOIN {table} o ON {" AND ".join(f"n.{k} = o.{k}" for k in keys)}
WHERE n.window_start IN (SELECT date_trunc('minute', event_time) FROM missed)"""


# Reference SQL (DuckDB, tables as they were before the run, registered as views under their names), used by the tests.
_COLUMNS = "event_type, customer_id, session_id, category, price, quantity, country, device, event_time"
CATCH_UP_AFTER_OUTAGE_SQL = f"""
WITH missed AS (SELECT * FROM ({feed.DISTINCT_EVENTS_FROM_RECORDS_SQL}) WHERE event_id NOT IN (SELECT event_id FROM event_log)),
whole AS (SELECT {_COLUMNS} FROM event_log UNION ALL SELECT {_COLUMNS} FROM missed)
SELECT 'event_log' AS table_name, (SELECT count(*) FROM missed) AS added_rows, 0 AS corrected_rows, count(*) AS unchanged_rows FROM event_log
UNION ALL""" + " UNION ALL".join(_counts_sql(table, sql) for table, sql in {
    "sales_by_category": rebuild.REBUILD_SALES_BY_CATEGORY_SQL, "sales_by_country": rebuild.REBUILD_SALES_BY_COUNTRY_SQL,
    "device_stats": rebuild.REBUILD_DEVICE_STATS_EXACT_SQL, "event_type_counts": rebuild.REBUILD_EVENT_TYPE_COUNTS_SQL}.items())
