"""Edge cases on tiny tables written by the tests (values made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from eventlens.plans import reports
from eventlens.plans.checks import LOG_ROLLUP_RECONCILIATION_SQL, log_rollup_reconciliation
from eventlens.plans.publish import encode_events, send_events
from eventlens.schema import EVENT_LOG, EVENT_TYPE_COUNTS, SALES_BY_CATEGORY, SALES_BY_COUNTRY
from eventlens.sources import tables as TB
from tests.compare import assert_same, duck
from tests.helpers import fresh_dir

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 12, 6, tzinfo=UTC)


def _sales(spark, root, name, schema, rows):
    spark.createDataFrame(rows, schema).write.parquet(TB.table_path(root, name))


def _row(minute, dim, revenue, orders):
    start = AS_OF - dt.timedelta(minutes=minute)
    return (start, start + dt.timedelta(minutes=1), dim, Decimal(revenue), orders, Decimal(revenue) / orders, start)


def test_summary_of_an_empty_period_and_tied_leaders(spark):
    root = fresh_dir()
    _sales(spark, root, "sales_by_category", SALES_BY_CATEGORY,
           [_row(30, "Books", "10.00", 1), _row(20, "Beauty", "10.00", 2), _row(61, "Health", "99.00", 1)])
    _sales(spark, root, "sales_by_country", SALES_BY_COUNTRY, [_row(5, "Spain", "7.50", 1)])
    s = reports.sales_summary(spark, root, 60, AS_OF).collect()[0]
    assert (s.total_revenue, s.total_orders) == (Decimal("20.00"), 3)
    assert s.top_category.category == "Beauty" and s.top_country.country == "Spain"
    empty = reports.sales_summary(spark, root, 1, AS_OF + dt.timedelta(days=1)).collect()
    assert len(empty) == 1
    e = empty[0]
    assert (e.window_minutes, e.total_revenue, e.total_orders, e.top_category, e.top_country) == \
        (1, Decimal("0.00"), 0, None, None)
    assert reports.top_category(spark, root, 1, AS_OF + dt.timedelta(days=1)).count() == 0
    with pytest.raises(ValueError):
        reports.sales_summary(spark, root, 1441, AS_OF)


def test_unrouted_events_get_no_topic_and_are_never_sent(spark):
    events = spark.createDataFrame(
        [("e1", "purchase", "c", "s", "p", "Books", Decimal("1.00"), 1, "Spain", "Mobile", "PayPal",
          dt.datetime(2026, 1, 1, tzinfo=UTC)),
         ("e2", "Purchase", "c", "s", "p", "Books", Decimal("1.00"), 1, "Spain", "Mobile", "PayPal",
          dt.datetime(2026, 1, 1, tzinfo=UTC))],
        "event_id string, event_type string, customer_id string, session_id string, product_id string, "
        "category string, price decimal(10,2), quantity int, country string, device string, "
        "payment_method string, event_time timestamp")
    msgs = {r.event_id: r.topic for r in encode_events(events).collect()}
    assert msgs == {"e1": "orders", "e2": None}


def test_unrouted_events_do_not_stop_the_others(spark):
    root, out = fresh_dir(), fresh_dir() + "/sent"
    log = spark.createDataFrame(
        [(f"{t}-{i}", t, "c", "s", "p", "Health", Decimal("2.25"), 1, "Italy", "Tablet", "PayPal", "orders",
          AS_OF, AS_OF) for t, n in (("review", 2), ("checkout", 1), ("wishlist", 3)) for i in range(n)], EVENT_LOG)
    TB.write_table(log, root, "event_log")
    report = send_events(spark, root, lambda m: m.write.partitionBy("topic").parquet(out))
    assert {(r.event_type, r.topic, r.sent, r.refused) for r in report.collect()} == {
        ("review", "notifications", 2, 0), ("checkout", "orders", 1, 0), ("wishlist", None, 0, 3)}
    assert {r.event_id for r in spark.read.parquet(out).collect()} == {"review-0", "review-1", "checkout-0"}


def test_reconciliation_counts_the_events_of_a_window_that_starts_within_a_minute(spark):
    root = fresh_dir()
    start = dt.datetime(2026, 11, 10, 9, 0, 30, tzinfo=UTC)
    event = dict.fromkeys(EVENT_LOG.names, "x") | {"event_type": "login", "price": Decimal(1), "quantity": 1}
    times = [start + dt.timedelta(seconds=s) for s in (-1, 0, 29, 30, 59, 60)]
    spark.createDataFrame([tuple((event | {"event_time": t, "ingested_at": t})[c] for c in EVENT_LOG.names) for t in times],
                          EVENT_LOG).write.parquet(TB.table_path(root, "event_log"))
    spark.createDataFrame([(start, start + dt.timedelta(minutes=1), "login", 5, start)],
                          EVENT_TYPE_COUNTS).write.parquet(TB.table_path(root, "event_type_counts"))
    found = log_rollup_reconciliation(spark, root)
    rows = {(r.stored_count, r.log_count, r.difference) for r in found.collect()}
    assert rows == {(5, 4, 1), (None, 3, -3)}  # the shifted window, and two whole minutes that aren't stored
    assert_same(found, duck(root, ("event_log", "event_type_counts"), "*.parquet"), LOG_ROLLUP_RECONCILIATION_SQL)
