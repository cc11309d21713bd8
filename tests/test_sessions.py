"""Jobs over sessions, baskets and customers: against reference SQL, and on visits made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from eventlens import schema as S
from eventlens.plans import sessions
from eventlens.sources.tables import write_table
from tests.helpers import UTC, fresh_dir


def _log(spark, events) -> str:
    """Folder with an event log of (session, type, product, minute) rows; event ids count up, each costs 2.50."""
    start, root = dt.datetime(2026, 3, 2, 23, 50, tzinfo=UTC), fresh_dir()
    rows = [(f"e{i:03d}", kind, f"C-{session}", session, product, "Toys", Decimal("2.50"), 2, "Chile", "Phone", "Card",
             "t", start + dt.timedelta(minutes=minute), start) for i, (session, kind, product, minute) in enumerate(events)]
    write_table(spark.createDataFrame(rows, S.EVENT_LOG), root, "event_log")
    return root


def test_carts_emptied_paid_or_left(spark):
    root = _log(spark, [
        ("left", "add_to_cart", "p1", 0), ("left", "add_to_cart", "p2", 1), ("left", "remove_from_cart", "p1", 1), ("left", "checkout", "p2", 30),
        ("emptied", "add_to_cart", "p1", 0), ("emptied", "remove_from_cart", "p1", 0),
        ("paid", "add_to_cart", "p1", 5), ("paid", "purchase", "p9", 5),
        ("paid before", "purchase", "p1", 4), ("paid before", "add_to_cart", "p1", 5),
        ("added again", "add_to_cart", "p1", 0), ("added again", "remove_from_cart", "p1", 1), ("added again", "add_to_cart", "p1", 2)])
    found = {r.session_id: (r.products, r.cart_value) for r in sessions.abandoned_carts(spark, root).collect()}
    assert found == {"left": (1, 5), "paid before": (1, 5), "added again": (1, 5)}


def test_session_over_midnight_is_one(spark):
    root = _log(spark, [("a", "login", "p1", 0), ("a", "purchase", "p1", 20), ("a", "search", "p2", 20)])
    (row,) = sessions.build_sessions(spark, root).collect()
    assert (row.entry_type, row.exit_type, row.events, row.products, row.orders, row.revenue) == ("login", "search", 3, 2, 1, 5)
