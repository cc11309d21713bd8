"""Several writers of one table, and jobs that die while they rewrite it; all messages are made up for the tests."""

import os
import threading
import time

import pytest

from eventlens.operators import parse as P
from eventlens.plans import backfill, retention, upkeep
from eventlens.sources import tables as TB
from eventlens.sources.locks import only_one
from tests.helpers import fresh_dir, message, records_df


@pytest.fixture
def root(spark):
    root = fresh_dir()
    for day in (1, 2, 3):
        for n in range(2):
            rows = P.parse_records(records_df(spark, [message(f"{day}-{n}", "purchase", f"2026-05-0{day}T10:00:00Z")]))
            TB.write_table(rows.withColumn("ingested_at", rows.event_time), root, "event_log", mode="append")
    return root


def ids(spark, root):
    return sorted(r.event_id for r in TB.read_table(spark, root, "event_log").select("event_id").collect())


def elsewhere(job):
    """Runs a job in another thread, as another writer; returns what it raised."""
    raised = []

    def run():
        try:
            job()
        except Exception as error:
            raised.append(error)

    thread = threading.Thread(target=run)
    thread.start()
    return thread, raised


def test_batch_writers_are_refused_while_another_one_works(spark, root):
    jobs = {"event_log": [lambda: upkeep.compact_event_log(spark, root), lambda: upkeep.erase_customer_data(spark, root, "x"),
                          lambda: retention.purge_expired(spark, root)],
            "sales_by_category": [lambda: backfill.backfill_sales_by_category(spark, root, "2026-05-01", "2026-05-04")]}
    for table, refused in jobs.items():
        with TB.only_writer(spark, root, table):
            for job in refused:
                thread, raised = elsewhere(job)
                thread.join()
                assert "another job is writing" in str(raised[0])


def test_a_crashed_writer_frees_the_table_by_itself(spark):
    folder = fresh_dir()
    with open(os.path.join(folder, "4"), "w"):
        pass  # the claim of a job that renews it no more
    with pytest.raises(RuntimeError), only_one(spark, folder, expiry=60):
        pass
    time.sleep(1.1)
    with only_one(spark, folder, expiry=1) as first:
        time.sleep(1.5)  # our own claim is renewed meanwhile
        thread, raised = elsewhere(lambda: only_one(spark, folder, expiry=1).__enter__())
        thread.join()
        assert first and raised
    assert [f for f in os.listdir(folder) if f.isdigit()] == ["4"]


@pytest.mark.parametrize("job", ["compaction", "erasure", "upsert"])
def test_a_rewrite_that_dies_halfway_is_completed_by_the_next_writer(spark, root, monkeypatch, job):
    def die(spark, staging, name, path):
        day = os.path.join(path, "date=2026-05-02")  # old files are gone, new ones aren't there yet
        for file in os.listdir(day):
            os.remove(os.path.join(day, file))
        os.rmdir(day)
        raise KeyboardInterrupt

    again = P.parse_records(records_df(spark, [message("2-0", "purchase", "2026-05-02T10:00:00Z")]))
    again = again.withColumn("ingested_at", again.event_time)
    jobs = {"compaction": lambda: upkeep.compact_event_log(spark, root),
            "erasure": lambda: TB.delete_rows(TB.read_table(spark, root, "event_log").selectExpr("*", "event_id LIKE '%-1' AS gone"), root, "event_log"),
            "upsert": lambda: TB.upsert(spark, again, root, "event_log")}
    with monkeypatch.context() as patch:
        patch.setattr(TB, "_put_dates", die)
        with pytest.raises(KeyboardInterrupt), TB.only_writer(spark, root, "event_log"):
            jobs[job]()
    assert "2-0" not in ids(spark, root)
    with TB.only_writer(spark, root, "event_log"):
        jobs[job]()
    left = ["1-0", "2-0", "3-0"] if job == "erasure" else ["1-0", "1-1", "2-0", "2-1", "3-0", "3-1"]
    assert ids(spark, root) == left
    with TB.only_writer(spark, root, "event_log"):
        assert TB.finish_rewrites(spark, root, "event_log") == 0
