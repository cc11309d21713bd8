"""Live alerts against the batch jobs' timelines; all samples and events are made up for the tests."""

import datetime as dt
import time

from eventlens import schema as S
from eventlens.streaming import alerting
from tests.helpers import UTC, fresh_dir

START = dt.datetime(2026, 3, 1, 10, 0, tzinfo=UTC)


def minute(n: float) -> dt.datetime:
    return START + dt.timedelta(minutes=n)


def add_samples(spark, folder, values):
    rows = [("up", "api", "api-1", None, None, None, minute(m), float(v)) for m, v in values]
    spark.createDataFrame(rows, S.METRIC_SAMPLES).coalesce(1).write.mode("append").parquet(folder)


def streams(spark, samples, events):
    return (spark.readStream.schema(S.METRIC_SAMPLES).parquet(samples), spark.readStream.schema(S.EVENT_LOG).parquet(events))


def found(spark, root, rule="api-down"):
    rows = alerting.read_incidents(spark, root).filter(f"rule = '{rule}'").orderBy("breach_start").collect()
    return [tuple(None if t is None else round((t.replace(tzinfo=UTC) - START).total_seconds() / 60) for t in r[1:4]) for r in rows]


def reported(spark, root):
    rows = alerting.read_notices(spark, root).filter("rule = 'api-down'").orderBy("tick").collect()
    return [r.transition for r in rows]


def test_incidents_are_completed_corrected_and_reported_once(spark):
    folder = fresh_dir()
    samples, events, root = f"{folder}/samples", f"{folder}/events", f"{folder}/tables"
    spark.createDataFrame([], S.EVENT_LOG).write.parquet(events)

    def run():
        alerting.run_alerts(*streams(spark, samples, events), root, f"{folder}/checkpoints", trigger="availableNow")
        return found(spark, root)

    add_samples(spark, samples, [(m + 0.5, m not in (3, 4, 5, 6, 7)) for m in range(8)])
    assert run() == [(4, 6, None)]  # down since the tick after minute 3
    add_samples(spark, samples, [(m + 0.5, 1) for m in range(8, 12)] + [(20.5, 1), (21.5, 1)])
    # Up again; then no samples at all: minute 11's sample counts up to tick 16.
    assert run() == [(4, 6, 9), (17, 19, 21)]
    assert reported(spark, root) == ["firing", "resolved"] * 2
    assert run() == [(4, 6, 9), (17, 19, 21)]  # nothing new
    add_samples(spark, samples, [(15.5, 1)])  # a late sample ends the second breach before it fires
    assert run() == [(4, 6, 9)]
    assert len(reported(spark, root)) == 4
    # The same samples with new checkpoints give the same incidents, and no second report.
    alerting.run_alerts(*streams(spark, samples, events), root, f"{folder}/again", trigger="availableNow")
    assert found(spark, root) == [(4, 6, 9)] and len(reported(spark, root)) == 4


def test_missing_data_raises_both_alerts(spark):
    folder = fresh_dir()
    for name, schema in (("samples", S.METRIC_SAMPLES), ("events", S.EVENT_LOG)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}")
    since = dt.datetime.now(UTC) - dt.timedelta(minutes=30)
    queries = alerting.start_alerts(*streams(spark, f"{folder}/samples", f"{folder}/events"), folder, f"{folder}/checkpoints",
                                    since=since, trigger="1 second")
    try:
        deadline = time.time() + 90
        while time.time() < deadline and alerting.read_notices(spark, folder).count() < 2:
            assert all(q.isActive for q in queries)
            time.sleep(1)
    finally:
        for q in queries:
            q.stop()
    assert sorted((r.rule, r.resolved_at) for r in alerting.read_incidents(spark, folder).collect()) == [
        ("api-down", None), ("no-new-events", None)]
