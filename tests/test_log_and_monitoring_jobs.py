"""Jobs over the log, the rollup checks and the metric/alert jobs, against reference SQL at sf0.01."""

import pytest

from eventlens.plans import checks, log_reports, monitoring
from tests.compare import assert_same

CASES = [
    (log_reports.recent_events, log_reports.RECENT_EVENTS_SQL, True),
    (log_reports.events_ingested, log_reports.EVENTS_INGESTED_SQL, False),
    (log_reports.events_per_minute, log_reports.EVENTS_PER_MINUTE_SQL, True),
    (log_reports.log_freshness, log_reports.LOG_FRESHNESS_SQL, False),
    (log_reports.ingest_delay_by_hour, log_reports.INGEST_DELAY_BY_HOUR_SQL, False),
    (log_reports.session_funnel_by_hour, log_reports.SESSION_FUNNEL_BY_HOUR_SQL, False),
    (log_reports.event_gaps, log_reports.EVENT_GAPS_SQL, False),
    (checks.cross_rollup_totals_check, checks.CROSS_ROLLUP_TOTALS_CHECK_SQL, False),
    (checks.log_rollup_reconciliation, checks.LOG_ROLLUP_RECONCILIATION_SQL, False),
    (checks.rollup_integrity_check, checks.ROLLUP_INTEGRITY_CHECK_SQL, False),
    (checks.category_window_mismatches, checks.CATEGORY_WINDOW_MISMATCHES_SQL, False),
    (monitoring.counter_resets, monitoring.COUNTER_RESETS_SQL, False),
    (monitoring.daily_requests_by_handler, monitoring.DAILY_REQUESTS_BY_HANDLER_SQL, False),
    (monitoring.request_rate_by_handler, monitoring.REQUEST_RATE_BY_HANDLER_SQL, False),
    (monitoring.availability_by_instance_day, monitoring.AVAILABILITY_BY_INSTANCE_DAY_SQL, False),
    (monitoring.availability_alert, monitoring.AVAILABILITY_ALERT_SQL, False),
    (monitoring.event_stall_alert, monitoring.EVENT_STALL_ALERT_SQL, False),
    (monitoring.alert_transitions, monitoring.ALERT_TRANSITIONS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, con001, job, sql, ordered):
    assert_same(job(spark, sf001), con001, sql, ordered=ordered)
