"""Rollup rules on small invented events: what counts, into which window, and how money rounds."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventlens import config as C
from eventlens.functions.routing import topic_for
from eventlens.operators import parse as P
from eventlens.operators import rollups as R
from tests.helpers import message, records_df


@pytest.fixture(scope="module")
def events(spark):
    at = "2026-11-09T23:{}Z".format
    return P.parse_records(records_df(spark, [
        message("lamp", "purchase", at("58:59.999999"), "Furniture", 0.05, 1, country="Italy"),
        message("desk", "purchase", at("59:00"), "Furniture", 0.01, 3, country="Spain"),
        message("desk", "purchase", at("59:30"), "Furniture", 0.02, 1, country="Italy"),  # a repeated id is another order
        message("sofa", "Purchase", at("59:31"), "Furniture", 900, 1),
        message("bill", "payment", at("59:32"), "Furniture", 900, 1),
        message("gift", "purchase", at("59:33"), "furniture", -1.5, 2, country="Spain"),
        message("look", "search", at("59:40"), session="visit-b2", device="Mobile"),
        message("look2", "search", at("59:41"), session="visit-b3", device="Mobile"),
        message("look3", "logout", at("59:42"), session="visit-b2", device="Mobile"),
    ])).cache()


def test_sales_count_exact_purchases_in_half_open_minutes(events):
    rows = {(r.window_start.minute, r.category): (r.total_revenue, r.order_count, r.avg_order_value)
            for r in R.sales_by_category(events).collect()}
    assert rows == {(58, "Furniture"): (Decimal("0.05"), 1, Decimal("0.05")),
                    (59, "Furniture"): (Decimal("0.05"), 2, Decimal("0.03")),  # 2.5 cents round up
                    (59, "furniture"): (Decimal("-3.00"), 1, Decimal("-3.00"))}


def test_both_sales_rollups_hold_the_same_money(events):
    totals = [rollup(events, "5 minutes").agg(F.sum("total_revenue"), F.sum("order_count")).first()
              for rollup in (R.sales_by_category, R.sales_by_country)]
    assert totals[0] == totals[1] == (Decimal("-2.90"), 4)


def test_activity_counts_all_events_and_distinct_sessions(events):
    for exact in (True, False):
        rows = {r.device: (r.event_count, r.unique_sessions) for r in R.device_stats(events, "1 day", exact=exact).collect()}
        assert rows == {"Tablet": (6, 1), "Mobile": (3, 2)}
    rows = {r.event_type: r.event_count for r in R.event_type_counts(events, "1 day").collect()}
    assert rows == {"purchase": 4, "Purchase": 1, "payment": 1, "search": 2, "logout": 1}


def test_only_listed_types_have_a_topic(spark):
    types = spark.createDataFrame([(t,) for t in (*C.EVENT_TYPES, "Login", "wishlist", None)], "event_type string")
    assert types.filter(topic_for(F.col("event_type")).isNull()).count() == 3
