"""Live alerts: both alert rules, watched while samples and events arrive.

Each rule is one streaming query. Its state holds one row per minute (the latest sample, or the number
of events), so it grows with time only, and late rows correct it however late they are. After each
micro-batch the rule's timeline is worked out anew and two tables are kept:

* ``alert_incidents``: when each incident began, fired and was resolved, as the data now tell;
* ``alert_notices``: each firing and each resolution, reported once, also across restarts.

A clock stream runs along, so that missing data raises an alert too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import floor_to, instant, instants
from eventlens.operators import alerts as A
from eventlens.plans import monitoring as M
from eventlens.sources import tables as TB
from eventlens.streaming.ingest import checkpoint_location, wait_for, with_trigger

INCIDENTS_TABLE = "alert_incidents"
NOTICES_TABLE = "alert_notices"
INCIDENT = "rule string, breach_start timestamp, firing_at timestamp, resolved_at timestamp, severity string"
NOTICE = "rule string, tick timestamp, transition string, severity string"


def _folder(root: str, table: str, rule: str) -> str:
    return f"{TB.table_path(root, table)}/{rule}"


def read_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The incidents of both rules as last stored; resolved_at is null while one lasts."""
    found = spark.createDataFrame([], INCIDENT)
    for rule in (M.API_DOWN[0], M.NO_NEW_EVENTS[0]):
        found = found.union(_stored_incidents(spark, root, rule))
    return found


def _stored_incidents(spark: SparkSession, root: str, rule: str) -> DataFrame:
    versions = TB.finished_parts(spark, _folder(root, INCIDENTS_TABLE, rule))
    if not versions:
        return spark.createDataFrame([], INCIDENT)
    return spark.read.schema(INCIDENT).parquet(f"{_folder(root, INCIDENTS_TABLE, rule)}/{versions[-1]}")


def read_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every firing and resolution reported so far. One that late data took back stays here."""
    paths = [_folder(root, NOTICES_TABLE, rule) for rule in (M.API_DOWN[0], M.NO_NEW_EVENTS[0])]
    paths = [p for p in paths if TB.table_exists(spark, p)]
    return spark.read.schema(NOTICE).parquet(*paths) if paths else spark.createDataFrame([], NOTICE)


def store_alerts(timeline: DataFrame, root: str, rule: str, hold_seconds: int) -> None:
    """Store the incidents of a rule's timeline if they changed, and report what hasn't been reported.

    Readers see the old incidents until the new ones are written whole. Doing it again changes nothing.
    """
    spark = timeline.sparkSession
    changes = A.transitions(timeline, rule).persist()
    try:
        found = A.incidents(changes, hold_seconds)
        if _content(found) != _content(_stored_incidents(spark, root, rule)):
            path = _folder(root, INCIDENTS_TABLE, rule)
            version = int((TB.finished_parts(spark, path) or ["0"])[-1]) + 1
            found.coalesce(1).write.mode("overwrite").parquet(f"{path}/{version:012d}")
        path = _folder(root, NOTICES_TABLE, rule)
        if TB.table_exists(spark, path):
            told = spark.read.schema(NOTICE).parquet(path)
            changes = changes.join(told, ["rule", "tick", "transition"], "left_anti")
        if not changes.isEmpty():
            changes.select("rule", "tick", "transition", "severity").coalesce(1).write.mode("append").parquet(path)
    finally:
        changes.unpersist()


def _content(df: DataFrame):
    return df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))).first()


def _clock(spark: SparkSession, like: DataFrame) -> DataFrame:
    """A stream of one row of nulls a second, with the columns of another stream."""
    beat = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return beat.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema])


def _start(rule: tuple, per_minute: Callable[[DataFrame], DataFrame], rows: DataFrame, ticks: Callable[..., DataFrame],
           span: Callable[[DataFrame], tuple], root: str, checkpoint_root: str, live: bool, trigger: str | None):
    name, _, hold = rule
    stream = rows.union(_clock(rows.sparkSession, rows)) if live else rows

    def evaluate(minutes: DataFrame, batch_id: int) -> None:
        minutes = minutes.filter("minute IS NOT NULL").persist()
        try:
            start, end = span(minutes)
            if start is not None and start <= end:
                store_alerts(ticks(minutes, start, end), root, name, hold)
        finally:
            minutes.unpersist()

    writer = (per_minute(stream).writeStream.outputMode("complete").queryName(f"alert_{name}")
              .option("checkpointLocation", checkpoint_location(checkpoint_root, name)).foreachBatch(evaluate))
    return with_trigger(writer, trigger).start()


def start_alerts(samples: DataFrame, events: DataFrame, root: str, checkpoint_root: str, since=None,
                 trigger: str | None = None) -> list:
    """Start watching streams of metric samples and of stored events; returns the two queries.

    With ``since`` the rules are watched from that instant to the present, and having no data counts
    against them. Without it, what arrives is judged over the same minutes as in the batch jobs
    availability_alert and event_stall_alert: a replay of stored data.
    """
    live = since is not None
    first = A.whole_minutes(instant(since), up=True) if live else None

    def to_now(minutes: DataFrame) -> tuple:
        return first, A.whole_minutes(instant(None), up=False)

    def sampled(minutes: DataFrame) -> tuple:
        low, high = instants(minutes, F.min("first"), F.max("s.ts"))
        return (None, None) if low is None else (A.whole_minutes(low, up=True), A.whole_minutes(high, up=False))

    up = M.up_samples(samples).select("ts", "value")
    times = events.select("event_time")
    return [
        _start(M.API_DOWN, lambda rows: rows.groupBy(floor_to(F.col("ts"), 60).alias("minute")).agg(
            F.min("ts").alias("first"), M.latest_sample().alias("s")),
            up, M.availability_ticks, to_now if live else sampled, root, checkpoint_root, live, trigger),
        _start(M.NO_NEW_EVENTS, lambda rows: rows.groupBy(floor_to(F.col("event_time"), 60).alias("minute")).agg(
            F.count("*").alias("n")),
            times, M.stall_ticks, to_now if live else lambda minutes: (M.STALL_START, M.STALL_END),
            root, checkpoint_root, live, trigger)]


def run_alerts(samples: DataFrame, events: DataFrame, root: str, checkpoint_root: str, since=None,
               trigger: str | None = None) -> list:
    """Watch both rules until a query ends; with trigger="availableNow", until the stored data are judged."""
    return wait_for(start_alerts(samples, events, root, checkpoint_root, since, trigger), trigger == "availableNow")
