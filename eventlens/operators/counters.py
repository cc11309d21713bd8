"""Monotonic counters sampled over time: increases corrected for resets, and rates.

Within a group of samples in time order, the increase is the sum over
consecutive pairs of (v - previous v) when v >= previous v, else v (the
counter restarted from zero). A rate is the increase over the seconds between
the first and last sample; fewer than two samples give no rate, and nothing is
extrapolated to the edges of the group. Groups are (series, time block), so
each ordered step stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import floor_to, seconds_between


def reset_corrected_increase(value: Column, previous: Column) -> Column:
    """Increase from the previous sample: the difference, or the new value after a reset."""
    return F.when(previous.isNull(), F.lit(0.0)).when(value >= previous, value - previous).otherwise(value)


def increases(samples: DataFrame, series: Sequence[str], block: Column, ts: str = "ts",
              value: str = "value") -> DataFrame:
    """Add ``block`` and ``inc`` (reset-corrected increase within series and block) to samples."""
    s = samples.withColumn("block", block)
    w = Window.partitionBy(*series, "block").orderBy(ts)
    prev = F.lag(value).over(w)
    return s.withColumn("inc", reset_corrected_increase(F.col(value), prev))


def counter_rate(samples: DataFrame, series: Sequence[str], by: Sequence[str], window_seconds: int = 300,
                 ts: str = "ts", value: str = "value") -> DataFrame:
    """Per-second rate of each series in epoch-aligned windows, summed by the ``by`` labels.

    Returns (window_start, *by, rate); a window and label group appears when
    at least one of its series has a rate.
    """
    s = increases(samples, series, floor_to(F.col(ts), window_seconds), ts, value)
    per_series = (s.groupBy(*series, "block")
                  .agg(F.sum("inc").alias("increase"), F.count(F.lit(1)).alias("n"),
                       F.min(ts).alias("t0"), F.max(ts).alias("t1")))
    extra = [c for c in by if c not in series]
    if extra:
        raise ValueError(f"by labels must be series labels, got {extra}")
    rate = F.when(F.col("n") >= 2, F.col("increase") / seconds_between(F.col("t1"), F.col("t0")))
    return (per_series.withColumn("rate", rate).filter(F.col("rate").isNotNull())
            .groupBy(F.col("block").alias("window_start"), *by).agg(F.sum("rate").alias("rate")))
