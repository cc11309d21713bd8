"""Distinct sessions per period from stored summaries, against exact counts; all events are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlens.plans import session_counts as SC
from eventlens.plans import upkeep
from eventlens.sources import tables as TB
from tests.helpers import UTC, fresh_dir

AS_OF = dt.datetime(2026, 5, 4, 7, 23, tzinfo=UTC)


def add_events(spark, root, ids, ingested):
    """Two events per id, up to four days before AS_OF; sessions span devices and many minutes."""
    n = F.col("id")
    ago = F.pmod(n * 7919, F.lit(4 * 86400 - 60)) + 1
    rows = spark.range(*ids).select(
        F.concat(F.lit("e"), n).alias("event_id"), F.concat(F.lit("s"), F.pmod(n * 31, F.lit(9001))).alias("session_id"),
        F.element_at(F.array(F.lit("Phone"), F.lit("phone"), F.lit("Tablet")), (n % 3 + 1).cast("int")).alias("device"),
        F.timestamp_seconds(F.lit(int(AS_OF.timestamp())) - ago).alias("event_time"),
        F.timestamp_seconds(F.lit(int(AS_OF.timestamp()) + ingested)).alias("ingested_at"),
        *[F.lit("x").alias(c) for c in ("event_type", "customer_id", "product_id", "category", "country", "payment_method", "kafka_topic")],
        F.lit(1).alias("price"), F.lit(1).alias("quantity"))
    TB.write_table(rows, root, "event_log", mode="append")


def compare(spark, root, as_of, periods):
    log = TB.read_table(spark, root, "event_log").select("event_time", "device", "session_id").toPandas()
    got = {(r.minutes, r.device): r for r in SC.unique_sessions_by_period(spark, root, as_of, periods).collect()}
    expected = set()
    for minutes in periods:
        times = log.event_time.dt.tz_localize("UTC")
        part = log[(times >= as_of - dt.timedelta(minutes=minutes)) & (times < as_of)]
        for device, rows in part.groupby("device"):
            expected.add((minutes, device))
            row = got[minutes, device]
            assert row.event_count == len(rows)
            for estimate, exact in ((row.unique_sessions, rows.session_id.nunique()), (row.all_sessions, part.session_id.nunique())):
                assert abs(estimate - exact) <= max(1, 0.05 * exact)
    assert set(got) == expected


def test_every_period_is_answered_and_new_events_are_added(spark):
    root = fresh_dir()
    add_events(spark, root, (0, 20000), 10)
    assert SC.update_session_summaries(spark, root) == 20000
    periods = [1, 7, 60, 83, 1440, 2903, 5760]
    compare(spark, root, AS_OF, periods)
    add_events(spark, root, (20000, 26000), 20)
    assert SC.update_session_summaries(spark, root) == 6000
    upkeep.compact_event_log(spark, root)
    assert SC.update_session_summaries(spark, root) == 0  # rewritten files hold no new events
    compare(spark, root, AS_OF - dt.timedelta(hours=31, minutes=12), periods)
    add_events(spark, root, (26000, 26010), 30)
    assert SC.update_session_summaries(spark, root, merge_after=2) == 10
    assert len(SC._parts(spark, TB.table_path(root, SC.SUMMARIES_TABLE))) == 1
    compare(spark, root, AS_OF, periods)


def test_no_summaries_and_wrong_periods(spark):
    assert SC.unique_sessions_by_period(spark, fresh_dir()).count() == 0
    for wrong in ({"periods": [0]}, {"as_of": "2026-05-04T07:23:10Z"}, {"periods": []}):
        with pytest.raises(ValueError):
            SC.unique_sessions_by_period(spark, fresh_dir(), **wrong)
