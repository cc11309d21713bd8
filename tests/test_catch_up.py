"""Catching up after an outage; all messages are made up for the tests."""

import os

import pytest

from eventlens.operators import parse as P
from eventlens.operators.rollups import ROLLUPS
from eventlens.plans import catch_up, rebuild
from eventlens.schema import STORED_TABLES
from eventlens.sources import tables as TB
from tests.compare import assert_same, duck, spark_rows
from tests.helpers import fresh_dir, message, records_df

REBUILT = {"sales_by_category": rebuild.rebuild_sales_by_category, "sales_by_country": rebuild.rebuild_sales_by_country,
           "device_stats": rebuild.rebuild_device_stats_exact, "event_type_counts": rebuild.rebuild_event_type_counts}


def _counts(df):
    return {r.table_name: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, tables):
    folder, root = os.path.join(data_dir, tables), fresh_dir()
    for name in (*STORED_TABLES, "event_records"):
        TB.write_table(TB.read_table(spark, folder, name), root, name)
    assert_same(catch_up.catch_up_after_outage(spark, root), duck(folder), catch_up.CATCH_UP_AFTER_OUTAGE_SQL)
    again = _counts(catch_up.catch_up_after_outage(spark, root))
    assert all(counts[:2] == (0, 0) for counts in again.values())


@pytest.fixture
def root(spark):
    """One stored purchase with its rollups, and a feed that holds it, two later events and a broken message."""
    root = fresh_dir()
    known = message("known", "purchase", "2026-05-01T10:00:10Z")
    stored = P.parse_records(records_df(spark, [known]))
    TB.write_table(stored.withColumn("ingested_at", stored.event_time), root, "event_log")
    for table, rebuilt in REBUILT.items():
        rows = rebuilt(spark, root)
        TB.write_table(rows.withColumn("updated_at", rows.window_end), root, table)
    feed = [known, message("same minute", "purchase", "2026-05-01T10:00:50Z"), message("next day", "login", "2026-05-02T00:00:00Z"), b"{"]
    TB.write_table(records_df(spark, feed), root, "event_records")
    return root


def _is_whole(spark, root):
    for table, rebuilt in REBUILT.items():
        stored = TB.stored_columns(TB.read_table(spark, root, table), table).drop("updated_at")
        assert sorted(spark_rows(stored)) == sorted(spark_rows(rebuilt(spark, root).select(*stored.columns)))


def test_corrects_the_windows_of_missed_events(spark, root):
    assert _counts(catch_up.catch_up_after_outage(spark, root)) == {
        "event_log": (2, 0, 1), "sales_by_category": (0, 1, 0), "sales_by_country": (0, 1, 0), "device_stats": (1, 1, 0),
        "event_type_counts": (1, 1, 0)}
    _is_whole(spark, root)
    assert TB.read_table(spark, root, "event_rejects").count() == 1


def test_a_run_cut_off_before_the_rollups_is_completed(spark, root, monkeypatch):
    def fail(*args):
        raise OSError("executors lost")

    with monkeypatch.context() as patched:
        patched.setattr(TB, "upsert", fail)
        with pytest.raises(OSError):
            catch_up.catch_up_after_outage(spark, root)
    counts = _counts(catch_up.catch_up_after_outage(spark, root))
    assert counts["event_log"] == (0, 0, 3) and counts["device_stats"] == (1, 1, 0)
    _is_whole(spark, root)
    assert set(counts) == {"event_log", *ROLLUPS}
