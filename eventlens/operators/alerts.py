"""Alert evaluation over regular ticks: breach runs, hold, firing and resolution.

At each tick a rule either breaches or not. A breach run starts at a
breaching tick whose previous tick did not breach (or at the first tick).
The state is ``ok`` without a breach, ``firing`` once the tick is at least
``hold`` after its run start, else ``pending``. ``resolved`` marks the first
ok tick after a firing one. The only ordered step, "last ok tick before this
one", is a paged running maximum, so a long timeline never sits in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import instant, seconds_between, ts_lit
from eventlens.operators.sequence import page_of, running_max_before


def ticks(spark: SparkSession, start, end, interval_seconds: int = 60) -> DataFrame:
    """One row per tick from start to end inclusive, every interval (distributed by spark.range)."""
    start, end = instant(start), instant(end)
    n = int((end - start).total_seconds() // interval_seconds) + 1 if end >= start else 0
    return spark.range(n).select(
        F.timestamp_micros(F.lit(int(start.timestamp() * 1_000_000))
                           + F.col("id") * F.lit(interval_seconds * 1_000_000)).alias("tick"))


def trailing_minutes(per_minute: DataFrame, minute_col: str, lookback_minutes: int) -> DataFrame:
    """Spread each minute's row to the ticks whose lookback [t - lookback, t) covers it (t = m+1..m+lookback)."""
    k = F.explode(F.sequence(F.lit(1), F.lit(lookback_minutes)))
    spread = per_minute.select("*", k.alias("_k"))
    return spread.withColumn("tick", F.col(minute_col) + F.make_dt_interval(mins=F.col("_k"))).drop("_k")


def alert_states(df: DataFrame, breach: Column, start, hold_seconds: int, severity: str,
                 interval_seconds: int = 60, page_seconds: int = 86400) -> DataFrame:
    """Add breach, state, resolved, severity and firing_started to a frame of regular ticks."""
    start_ts = ts_lit(instant(start))
    interval = F.make_dt_interval(secs=F.lit(interval_seconds))
    df = df.withColumn("breach", F.coalesce(breach, F.lit(True))) \
           .withColumn("_page", page_of(F.col("tick"), page_seconds))
    df = running_max_before(df, ["tick"], F.when(~F.col("breach"), F.col("tick")), "_page", "_last_ok")
    run_start = F.coalesce(F.col("_last_ok") + interval, start_ts)
    prev_tick = F.col("tick") - interval
    prev_breach = (F.col("tick") > start_ts) & (F.col("_last_ok").isNull() | (F.col("_last_ok") < prev_tick))
    prev_firing = prev_breach & (seconds_between(prev_tick, run_start) >= F.lit(float(hold_seconds)))
    state = (F.when(~F.col("breach"), F.lit("ok"))
             .when(seconds_between(F.col("tick"), run_start) >= F.lit(float(hold_seconds)), F.lit("firing"))
             .otherwise(F.lit("pending")))
    return (df.withColumn("state", state)
            .withColumn("resolved", ~F.col("breach") & prev_firing)
            .withColumn("firing_started", (F.col("state") == "firing") & ~prev_firing)
            .withColumn("severity", F.lit(severity))
            .drop("_page", "_last_ok"))


def transitions(timeline: DataFrame, rule: str) -> DataFrame:
    """Notifications of one rule: each start of firing and each resolution."""
    return (timeline.filter(F.col("firing_started") | F.col("resolved"))
            .select(F.lit(rule).alias("rule"), "tick",
                    F.when(F.col("firing_started"), F.lit("firing")).otherwise(F.lit("resolved")).alias("transition"),
                    "severity"))


def incidents(changes: DataFrame, hold_seconds: int, interval_seconds: int = 60) -> DataFrame:
    """One row per breach that fired, from the notifications of one or more rules with the same hold.

    breach_start is its first breaching tick, resolved_at null while it lasts.
    """
    held = -(-hold_seconds // interval_seconds) * interval_seconds
    following = F.lead("tick").over(Window.partitionBy("rule").orderBy("tick"))  # firing and resolved take turns
    return (changes.withColumn("resolved_at", following).filter("transition = 'firing'")
            .select("rule", (F.col("tick") - F.make_dt_interval(secs=F.lit(held))).alias("breach_start"),
                    F.col("tick").alias("firing_at"), "resolved_at", "severity"))


def whole_minutes(value: dt.datetime, up: bool) -> dt.datetime:
    """Round an instant to a whole minute, up or down."""
    floor = value.replace(second=0, microsecond=0)
    return floor + dt.timedelta(minutes=1) if up and floor != value else floor
