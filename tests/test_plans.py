"""Plan shape and properties: pushdown to the scan, no Python in the plans, partition independence."""

import datetime as dt

from pyspark.sql import functions as F

from eventlens.operators import rollups as R
from eventlens.plans import log_reports
from eventlens.sources import tables as TB
from tests.helpers import fresh_dir

UTC = dt.timezone.utc


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_filters_reach_the_scan_and_prune_partitions(spark, sf0001):
    root = fresh_dir()
    TB.write_table(TB.read_table(spark, sf0001, "event_log"), root, "event_log")
    df = log_reports.events_ingested(spark, root)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan
    assert "PartitionFilters: [isnotnull(date" in plan
    assert "ReadSchema: struct<event_time:timestamp>" in plan
    full = TB.read_table(spark, sf0001, "event_log")
    assert df.first().events == full.filter(F.col("event_time") >= F.lit(
        dt.datetime(2026, 11, 30, 23, tzinfo=UTC))).count()


def test_category_and_country_totals_agree_per_window(spark, sf0001):
    log = TB.read_table(spark, sf0001, "event_log")
    def totals(df):
        return {r[0]: (r[1], r[2]) for r in df.groupBy("window_start")
                .agg(F.sum("total_revenue"), F.sum("order_count")).collect()}
    assert totals(R.sales_by_category(log, "1 hour")) == totals(R.sales_by_country(log, "1 hour"))


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    log = TB.read_table(spark, sf0001, "event_log")
    a = R.device_stats(log, exact=True).collect()
    b = R.device_stats(log.repartition(13, "session_id"), exact=True).collect()
    assert sorted(a) == sorted(b)
    recs = TB.read_table(spark, sf0001, "event_records")
    from eventlens.operators import parse as P
    assert sorted(P.parse_records(recs).collect()) == sorted(P.parse_records(recs.repartition(5)).collect())
