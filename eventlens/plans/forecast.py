"""Sales forecast per category and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.money import revenue
from eventlens.functions.timecols import between, instant, instants, ts_lit
from eventlens.operators.rollups import purchases
from eventlens.schema import REVENUE
from eventlens.sources.tables import read_table

#: Weeks of sales that a forecast is learned from, at most.
WEEKS = 8
#: Orders added to each weekday and hour of the day, so that few sales don't make a profile of their own.
PRIOR = {"weekday": 100, "hour": 5}


def forecast_sales(spark: SparkSession, root: str, as_of="2026-11-24T00:00:00Z", days: int = 7) -> DataFrame:
    """Expected and real revenue per category and hour of the `days` after as_of.

    A category's mean revenue is spread over weekdays and hours as all orders are. Only sales before as_of
    count, from the last whole weeks of the log, WEEKS at most (all of it if it is shorter than a week).
    The real revenue is null for hours that start after the newest event.
    """
    log, as_of = read_table(spark, root, "event_log"), instant(as_of)
    end = as_of + dt.timedelta(days=days)
    oldest, newest = instants(log, F.min("event_time"), F.max("event_time"))
    sold = purchases(log).withColumn("revenue", revenue(F.col("price"), F.col("quantity")))
    week, known = dt.timedelta(weeks=1), max(as_of - (oldest or as_of), dt.timedelta(0))
    span = min(known // week, WEEKS) * week or max(known, dt.timedelta(hours=1))
    past = between(sold, "event_time", as_of - span, as_of)

    def shares(name: str, part, parts: int) -> DataFrame:
        """How many times the average of all parts each part has."""
        orders = past.groupBy(part.alias(name)).agg(F.count("*").alias("orders"))
        every = spark.range(parts).select(F.col("id").cast("int").alias(name)).join(orders, name, "left").fillna(0)
        total = every.agg(F.sum("orders") + parts * PRIOR[name]).scalar()
        return every.select(name, ((F.col("orders") + PRIOR[name]) * parts / total).alias(f"{name}_share"))

    level = past.groupBy("category").agg((F.sum("revenue").cast("double") / (span / dt.timedelta(hours=1))).alias("level"))
    categories = sold.filter(F.col("event_time") < ts_lit(as_of)).select("category").distinct().join(level, "category", "left")
    whole = dt.timedelta(hours=1)
    first = as_of + (-(as_of - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) % whole)
    hours = [first + i * whole for i in range(max(0, (end - first) // whole))]
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(len(hours) - 1)), lambda i: F.timestamp_seconds(
        F.lit(int(first.timestamp())) + i * 3600))) if hours else F.explode(F.array().cast("array<timestamp>"))
    actual = between(sold, "event_time", first, end).groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), "category").agg(
        F.sum("revenue").alias("sold"))
    weekday, hour = F.weekday("hour_start"), F.hour("hour_start")
    return (categories.withColumn("hour_start", ahead).withColumns({"weekday": weekday, "hour": hour})
            .join(shares("weekday", F.weekday("event_time"), 7), "weekday").join(shares("hour", F.hour("event_time"), 24), "hour")
            .join(actual, ["hour_start", "category"], "left")
            .select(F.col("hour_start").alias("hour"), "category",
                    F.greatest(F.lit(0.0), F.coalesce(F.col("level") * F.col("weekday_share") * F.col("hour_share"), F.lit(0.0))).alias("forecast"),
                    F.when(F.col("hour_start") <= (ts_lit(newest) if newest else F.lit(None)),
                           F.coalesce("sold", F.lit(0))).cast(REVENUE).alias("actual")))
