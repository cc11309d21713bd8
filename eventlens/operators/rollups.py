"""Tumbling-window rollups of shop events, for batch and streaming alike.

Windows are epoch-aligned [start, start + duration) on event_time; a window
with no events yields no row. Each rollup is one hash aggregation with a
partial (map-side) step, so a hot dimension value never lands whole in one
task. Dimensions compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens import config as C
from eventlens import schema as S
from eventlens.functions.money import average_cents, revenue


def purchases(events: DataFrame, types=C.PURCHASE_TYPES) -> DataFrame:
    """Sales only: exact, case-sensitive event types (checkout and payment are not sales)."""
    return events.filter(F.col("event_type").isin(*types))


def _window(events: DataFrame, window: str):
    """The tumbling window struct; a precomputed ``window`` column (streaming) is used as is."""
    return F.col("window") if "window" in events.columns else F.window("event_time", window)


def _flatten(grouped: DataFrame, *cols: str) -> DataFrame:
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *cols)


def sales_by(events: DataFrame, dim: str, window: str = C.WINDOW) -> DataFrame:
    """Purchases per window and dimension: total_revenue, order_count (rows), avg_order_value.

    avg_order_value is total_revenue / order_count rounded half-up to cents.
    """
    g = (purchases(events)
         .groupBy(_window(events, window).alias("w"), F.col(dim))
         .agg(F.sum(revenue(F.col("price"), F.col("quantity"))).alias("total"),
              F.count(F.lit(1)).alias("order_count")))
    return _flatten(g, dim,
                    F.col("total").cast(S.MONEY).alias("total_revenue"),
                    "order_count",
                    average_cents(F.col("total"), F.col("order_count")).alias("avg_order_value"))


def sales_by_category(events: DataFrame, window: str = C.WINDOW) -> DataFrame:
    return sales_by(events, "category", window)


def sales_by_country(events: DataFrame, window: str = C.WINDOW) -> DataFrame:
    return sales_by(events, "country", window)


def device_stats(events: DataFrame, window: str = C.WINDOW, exact: bool = False,
                 rsd: float = 0.02) -> DataFrame:
    """All events per window and device: event_count and distinct sessions.

    exact=False uses HyperLogLog++ (approx_count_distinct), which streaming
    supports and whose state has a fixed size (about 3 KB per group at the
    default 2% relative standard deviation, so a 15% error is a 7-sigma
    event); exact=True counts distinct session_id values (batch only), which
    Spark plans as a two-level aggregation keyed first by (window, device,
    session_id).
    """
    sessions = (F.count_distinct("session_id") if exact
                else F.approx_count_distinct("session_id", rsd))
    g = (events.groupBy(_window(events, window).alias("w"), F.col("device"))
         .agg(F.count(F.lit(1)).alias("event_count"), sessions.alias("unique_sessions")))
    return _flatten(g, "device", "event_count", F.col("unique_sessions").cast("long").alias("unique_sessions"))


def event_type_counts(events: DataFrame, window: str = C.WINDOW) -> DataFrame:
    """All events per window and event type: event_count."""
    g = (events.groupBy(_window(events, window).alias("w"), F.col("event_type"))
         .agg(F.count(F.lit(1)).alias("event_count")))
    return _flatten(g, "event_type", "event_count")


ROLLUPS = {
    "sales_by_category": sales_by_category,
    "sales_by_country": sales_by_country,
    "device_stats": device_stats,
    "event_type_counts": event_type_counts,
}
