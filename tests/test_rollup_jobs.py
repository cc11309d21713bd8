"""Jobs over the stored log and rollups, checked against reference SQL at sf0.01."""

import pytest

from eventlens.plans import rebuild, reports
from tests.compare import assert_same

CASES = [
    (rebuild.rebuild_sales_by_category, rebuild.REBUILD_SALES_BY_CATEGORY_SQL, False),
    (rebuild.rebuild_sales_by_country, rebuild.REBUILD_SALES_BY_COUNTRY_SQL, False),
    (rebuild.hourly_sales_by_category, rebuild.HOURLY_SALES_BY_CATEGORY_SQL, False),
    (rebuild.daily_sales_by_country, rebuild.DAILY_SALES_BY_COUNTRY_SQL, False),
    (rebuild.rebuild_device_stats_exact, rebuild.REBUILD_DEVICE_STATS_EXACT_SQL, False),
    (rebuild.hourly_device_sessions, rebuild.HOURLY_DEVICE_SESSIONS_SQL, False),
    (rebuild.rebuild_event_type_counts, rebuild.REBUILD_EVENT_TYPE_COUNTS_SQL, False),
    (rebuild.hourly_event_type_counts, rebuild.HOURLY_EVENT_TYPE_COUNTS_SQL, False),
    (reports.category_windows, reports.CATEGORY_WINDOWS_SQL, True),
    (reports.country_windows, reports.COUNTRY_WINDOWS_SQL, True),
    (reports.device_windows, reports.DEVICE_WINDOWS_SQL, True),
    (reports.event_funnel, reports.EVENT_FUNNEL_SQL, True),
    (reports.sales_totals, reports.SALES_TOTALS_SQL, False),
    (reports.top_category, reports.TOP_CATEGORY_SQL, False),
    (reports.top_country, reports.TOP_COUNTRY_SQL, False),
    (reports.sales_summary, reports.SALES_SUMMARY_SQL, False),
    (reports.dashboard_total_revenue, reports.DASHBOARD_TOTAL_REVENUE_SQL, False),
    (reports.dashboard_total_orders, reports.DASHBOARD_TOTAL_ORDERS_SQL, False),
    (reports.revenue_by_category, reports.REVENUE_BY_CATEGORY_SQL, True),
    (reports.revenue_by_country, reports.REVENUE_BY_COUNTRY_SQL, True),
    (reports.revenue_over_time, reports.REVENUE_OVER_TIME_SQL, True),
    (reports.revenue_five_minute_buckets, reports.REVENUE_FIVE_MINUTE_BUCKETS_SQL, True),
    (reports.daily_revenue_from_rollups, reports.DAILY_REVENUE_FROM_ROLLUPS_SQL, False),
    (reports.rollup_freshness, reports.ROLLUP_FRESHNESS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, con001, job, sql, ordered):
    assert_same(job(spark, sf001), con001, sql, ordered=ordered)
