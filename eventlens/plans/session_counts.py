"""Distinct sessions per device over any trailing period, from stored summaries instead of the event log.

Counts of distinct sessions can't be added up: a session spans many minutes. So a mergeable sketch is
stored per device and minute, hour and day. A period is covered by whole days, with hours and minutes at
its ends, so even a long one reads few rows. New events add a part to the table; parts are merged on reading.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import config as C
from eventlens.functions.timecols import floor_to, instant, instants, ts_lit
from eventlens.sources import tables as TB

SUMMARIES_TABLE = "session_summaries"
SUMMARY = "span int, start timestamp, device string, events long, sessions binary"
#: Seconds of the spans that sessions are summarised over, longest first.
SPANS = (86400, 3600, 60)
#: Each sketch has up to 2^14 registers: a standard error of 0.8%.
SKETCH_BITS = 14
#: Parts after which an update merges all of them into one.
MERGE_AFTER = 100


def update_session_summaries(spark: SparkSession, root: str, merge_after: int = MERGE_AFTER) -> int:
    """Add the events stored since the last update to the summaries; returns how many there were.

    Events are told apart by ingested_at, so rewriting log files counts none twice. No event is being
    appended meanwhile: the log's lock is held. A part left by a crashed update is written again.
    """
    path = TB.table_path(root, SUMMARIES_TABLE)
    with TB.only_writer(spark, root, SUMMARIES_TABLE), TB.only_writer(spark, root, "event_log"):
        parts = _parts(spark, path)
        log = TB.read_table(spark, root, "event_log")
        if parts:
            log = log.filter(F.unix_micros("ingested_at") > int(parts[-1].split("-")[1]))
        newest, = instants(log, F.max("ingested_at"))
        if newest is None:
            return 0
        added = summarize_sessions(log)
        until = (newest - dt.datetime(1970, 1, 1, tzinfo=C.UTC)) // dt.timedelta(microseconds=1)
        after = int(parts[-1].split("-")[1]) if parts else 0
        part = f"{after:020d}-{until:020d}"
        added.repartitionByRange("span", "start").write.mode("overwrite").parquet(f"{path}/{part}")
        if len(parts) >= merge_after:
            merged = _merge(_read(spark, path, [*parts, part]), "span", "start", "device")
            merged.repartitionByRange("span", "start").write.mode("overwrite").parquet(f"{path}/{0:020d}-{until:020d}")
        return spark.read.schema(SUMMARY).parquet(f"{path}/{part}").filter(F.col("span") == SPANS[0]).agg(F.sum("events")).first()[0]


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Events and a sketch of the sessions per device and minute, hour and day."""
    minutes = events.groupBy(floor_to(F.col("event_time"), SPANS[-1]).alias("start"), "device").agg(
        F.count("*").alias("events"), F.hll_sketch_agg("session_id", SKETCH_BITS).alias("sessions"))
    span = F.explode(F.array(*map(F.lit, SPANS))).alias("span")
    each = minutes.select(span, "*").withColumn("start", F.timestamp_seconds(
        F.unix_seconds("start") - F.pmod(F.unix_seconds("start"), F.col("span"))))
    return _merge(each, "span", "start", "device")


def _merge(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(F.sum("events").alias("events"), F.hll_union_agg("sessions").alias("sessions"))


def _parts(spark: SparkSession, path: str) -> list[str]:
    """The parts that make up the table, in order: the last merged one and those after it."""
    spans = sorted(((int(until), -int(after), name) for name in TB.finished_parts(spark, path) for after, until in [name.split("-")]))
    parts: list[str] = []
    for _, after, name in spans:
        parts = [*parts, name] if after else [name]  # one that starts at 0 holds all before it
    return parts


def _read(spark: SparkSession, path: str, parts: Sequence[str]) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(*[f"{path}/{p}" for p in parts]) if parts else spark.createDataFrame([], SUMMARY)


def _cover(start: dt.datetime, end: dt.datetime, spans: Sequence[int] = SPANS) -> Iterator[tuple[int, dt.datetime, dt.datetime]]:
    """(span, from, to) that fill [start, end), whole minutes, with the longest spans that fit."""
    if start >= end:
        return
    epoch, step = dt.datetime(1970, 1, 1, tzinfo=C.UTC), dt.timedelta(seconds=spans[0])
    first, last = start + (epoch - start) % step, end - (end - epoch) % step
    if first >= last:
        yield from _cover(start, end, spans[1:])
        return
    yield spans[0], first, last
    yield from _cover(start, first, spans[1:])
    yield from _cover(last, end, spans[1:])


def unique_sessions_by_period(spark: SparkSession, root: str, as_of=C.LOG_AS_OF,
                              periods: Sequence[int] = (60, 1440, 10080, 43200)) -> DataFrame:
    """Events and distinct sessions per device in the given minutes before as_of, from the stored summaries.

    all_sessions counts a session on several devices once. Session counts are estimates: in 99.99% of
    cases within 4% (small ones nearly exact). as_of and periods are whole minutes.
    """
    periods = [periods] if isinstance(periods, int) else list(periods)
    end = instant(as_of)
    if end.second or end.microsecond or not periods or any(not isinstance(p, int) or p < 1 for p in periods):
        raise ValueError("as_of must be a whole minute, and periods whole numbers of minutes from 1")
    within = []
    for minutes in sorted(set(periods)):
        inside = F.lit(False)
        for span, low, high in _cover(end - dt.timedelta(minutes=minutes), end):
            inside |= (F.col("span") == span) & (F.col("start") >= ts_lit(low)) & (F.col("start") < ts_lit(high))
        within.append((minutes, inside))
    path = TB.table_path(root, SUMMARIES_TABLE)
    rows = _read(spark, path, _parts(spark, path))
    used = within[0][1]
    for _, inside in within[1:]:
        used |= inside
    each = rows.filter(used).withColumn("minutes", F.explode(F.array_compact(F.array(*[F.when(i, F.lit(m)) for m, i in within]))))
    found = _merge(each, "minutes", "device")
    total = found.groupBy("minutes").agg(F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("all_sessions"))
    return found.join(total, "minutes").select(
        "minutes", "device", F.col("events").alias("event_count"), F.hll_sketch_estimate("sessions").alias("unique_sessions"), "all_sessions")
