"""Jobs that change stored tables: retention and backfill, on copies written by the tests."""

import datetime as dt

from pyspark.sql import functions as F

from eventlens.plans import backfill, rebuild, retention
from eventlens.schema import STORED_TABLES, TABLE_TIME_COLUMN
from eventlens.sources import tables as TB
from tests.helpers import fresh_dir

UTC = dt.timezone.utc


def _copy(spark, src, names):
    root = fresh_dir()
    for n in names:
        TB.write_table(TB.read_table(spark, src, n), root, n)
    return root


def test_purge_keeps_exactly_the_unexpired_rows(spark, sf0001):
    root = _copy(spark, sf0001, STORED_TABLES)
    as_of = dt.datetime(2026, 12, 6, 7, 30, tzinfo=UTC)          # cutoff inside a day
    before = {n: TB.read_table(spark, root, n).count() for n in STORED_TABLES}
    preview = {r.table_name: r for r in retention.retention_preview(spark, root, 7, as_of).collect()}
    deleted = {r.table_name: r.deleted_rows for r in retention.purge_expired(spark, root, 7, as_of).collect()}
    assert list(deleted) == list(STORED_TABLES)
    cutoff = as_of - dt.timedelta(days=7)
    for n in STORED_TABLES:
        assert deleted[n] == preview[n].expired_rows
        assert preview[n].expired_rows + preview[n].kept_rows == before[n]
        t = TB.read_table(spark, root, n)
        assert t.count() == preview[n].kept_rows
        assert t.filter(F.col(TABLE_TIME_COLUMN[n]) < F.lit(cutoff)).count() == 0
    again = {r.table_name: r.deleted_rows for r in retention.purge_expired(spark, root, 7, as_of).collect()}
    assert set(again.values()) == {0}


def test_purge_can_empty_a_table_and_it_still_reads(spark, sf0001):
    root = _copy(spark, sf0001, ["event_log"] + ["sales_by_category"])
    for n in ("device_stats", "event_type_counts", "sales_by_country"):
        TB.write_table(TB.read_table(spark, sf0001, n).limit(5), root, n)
    retention.purge_expired(spark, root, 0, dt.datetime(2030, 1, 1, tzinfo=UTC))
    for n in STORED_TABLES:
        assert TB.read_table(spark, root, n).count() == 0


def test_backfill_replaces_computed_keys_only_and_is_repeatable(spark, sf0001):
    root = _copy(spark, sf0001, ["event_log", "sales_by_category"])
    start, end = dt.datetime(2026, 11, 10, tzinfo=UTC), dt.datetime(2026, 11, 12, tzinfo=UTC)
    stored = TB.stored_columns(TB.read_table(spark, root, "sales_by_category"), "sales_by_category")
    computed = rebuild.rebuild_sales_by_category(spark, root).filter(
        (F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end)))
    keys = ["window_start", "category"]
    untouched = sorted(tuple(r) for r in stored.join(computed.select(*keys), keys, "left_anti").collect())
    out = backfill.backfill_sales_by_category(spark, root, start, end)
    measures = ["window_start", "category", "window_end", "total_revenue", "order_count", "avg_order_value"]
    got = sorted(tuple(r) for r in out.join(computed.select(*keys), keys, "left_semi").select(*measures).collect())
    want = sorted(tuple(r) for r in computed.select(*measures).collect())
    assert got == want
    assert sorted(tuple(r) for r in out.join(computed.select(*keys), keys, "left_anti").collect()) == untouched
    first = sorted(tuple(r) for r in out.drop("updated_at").collect())
    second = backfill.backfill_sales_by_category(spark, root, start, end)
    assert sorted(tuple(r) for r in second.drop("updated_at").collect()) == first


def test_purge_removes_emptied_date_partitions(spark, sf0001):
    import os

    root = _copy(spark, sf0001, ["event_log"] + ["sales_by_category", "sales_by_country", "device_stats",
                                                  "event_type_counts"])
    as_of = dt.datetime(2026, 12, 6, tzinfo=UTC)
    retention.purge_expired(spark, root, 10, as_of)
    cutoff_day = (as_of - dt.timedelta(days=10)).date()
    for n in STORED_TABLES:
        days = [d for d in os.listdir(TB.table_path(root, n)) if d.startswith("date=")]
        assert all(dt.date.fromisoformat(d[5:]) >= cutoff_day for d in days), n


def test_compact_folds_small_files_and_keeps_rows(spark, sf0001):
    import os

    root = fresh_dir()
    log = TB.read_table(spark, sf0001, "event_log")
    for i in range(6):                                   # six small appends, as micro-batches leave them
        part = log.filter(F.abs(F.xxhash64("event_id")) % 6 == i)
        TB.with_date(TB.conform(part, "event_log"), "event_log").write.mode("append") \
            .partitionBy("date").parquet(TB.table_path(root, "event_log"))
    day = sorted(r[0] for r in TB.read_table(spark, root, "event_log").select("date").distinct().collect())[0]
    folder = os.path.join(TB.table_path(root, "event_log"), f"date={day.isoformat()}")
    before = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    rows_before = sorted(TB.read_table(spark, root, "event_log").collect())
    assert TB.compact(spark, root, "event_log", [day]) == 1
    after = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert len(after) < len(before)
    assert sorted(TB.read_table(spark, root, "event_log").collect()) == rows_before
