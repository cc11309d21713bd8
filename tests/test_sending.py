"""Sending stored events: retries, refusals and restarts; all events are made up for the tests."""

import os

import pytest

from eventlens.operators import parse as P
from eventlens.plans import publish
from eventlens.sources import tables as TB
from tests.helpers import fresh_dir, message, records_df


def store(spark, root, *events):
    rows = P.parse_records(records_df(spark, [message(i, kind, "2026-05-01T10:00:00Z") for i, kind in events]))
    TB.write_table(rows.withColumn("ingested_at", rows.event_time), root, "event_log", mode="append")


class Target:
    """A topic store that fails at first."""

    def __init__(self, failures=0):
        self.folder, self.failures = os.path.join(fresh_dir(), "topics"), failures

    def __call__(self, messages):
        if self.failures:
            self.failures -= 1
            raise OSError("not reachable")
        messages.write.mode("append").partitionBy("topic").parquet(self.folder)

    def ids(self, spark):
        return sorted((r.topic, r.event_id) for r in spark.read.parquet(self.folder).collect())


def report(found):
    return sorted((r.event_type, r.topic, r.sent, r.refused) for r in found.collect())


def test_every_message_arrives_once_after_four_failures(spark):
    root, target = fresh_dir(), Target(failures=4)
    store(spark, root, ("a", "login"), ("b", "purchase"), ("c", "purchase "), ("d", "login"))
    assert report(publish.send_events(spark, root, target)) == [
        ("login", "user-events", 2, 0), ("purchase", "orders", 1, 0), ("purchase ", None, 0, 1)]
    assert target.ids(spark) == [("orders", "b"), ("user-events", "a"), ("user-events", "d")]
    assert [(r.event_id, r.reason) for r in publish.refused_events(spark, root).collect()] == [("c", "no topic for event type purchase ")]
    with pytest.raises(OSError):
        publish.send_events(spark, root, Target(failures=3), retries=2)


def test_a_restarted_stream_sends_only_what_is_new(spark):
    root, target, checkpoints = fresh_dir(), Target(), fresh_dir()
    store(spark, root, ("a", "login"), ("x", "unknown"))
    assert len(report(publish.send_events(spark, root, target, checkpoints))) == 2
    assert report(publish.send_events(spark, root, target, checkpoints)) == []
    store(spark, root, ("b", "login"))
    assert report(publish.send_events(spark, root, target, checkpoints)) == [("login", "user-events", 1, 0)]
    assert [i for _, i in target.ids(spark)] == ["a", "b"]


def test_a_batch_that_was_delivered_before_a_crash_is_not_sent_again(spark, monkeypatch):
    root, target, checkpoints = fresh_dir(), Target(), fresh_dir()
    store(spark, root, ("a", "login"))

    class Crash(list):
        def append(self, path):  # after the delivery, before the stream notes the batch as done
            raise OSError("job killed")

    events = TB.stream_table(spark, root, "event_log")
    with pytest.raises(Exception, match="job killed"):
        publish.start_sending(spark, events, root, target, checkpoints, "availableNow", done=Crash()).awaitTermination()
    publish.start_sending(spark, events, root, target, checkpoints, "availableNow").awaitTermination()
    assert target.ids(spark) == [("user-events", "a")]
