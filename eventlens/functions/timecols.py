"""Time helpers: instants, trailing periods and epoch-aligned windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.config import UTC
from eventlens.schema import DATE_PARTITION


def instant(value) -> dt.datetime:
    """An aware UTC datetime from a datetime, ISO string or None (now)."""
    if value is None:
        return dt.datetime.now(UTC)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def instants(df: DataFrame, *values: Column) -> list[dt.datetime | None]:
    """Aggregated timestamps as aware UTC datetimes, whatever the driver's time zone."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    return [None if us is None else epoch + dt.timedelta(microseconds=us)
            for us in df.agg(*(F.unix_micros(v).alias(f"_{i}") for i, v in enumerate(values))).first()]


def ts_lit(value) -> Column:
    """A timestamp literal for an instant (session time zone must be UTC)."""
    return F.lit(instant(value)).cast("timestamp")


def since(df: DataFrame, time_col: str, start) -> DataFrame:
    """Rows with time_col >= start; no upper bound.

    On tables stored with a date partition the matching date predicate is
    added too, so that whole partitions before the start are never listed.
    """
    start = instant(start)
    out = df.filter(F.col(time_col) >= ts_lit(start))
    if DATE_PARTITION in df.columns:
        out = out.filter(F.col(DATE_PARTITION) >= F.lit(start.date()))
    return out


def between(df: DataFrame, time_col: str, start, end) -> DataFrame:
    """Rows with start <= time_col < end, with date-partition pruning."""
    start, end = instant(start), instant(end)
    out = df.filter((F.col(time_col) >= ts_lit(start)) & (F.col(time_col) < ts_lit(end)))
    if DATE_PARTITION in df.columns:
        out = out.filter((F.col(DATE_PARTITION) >= F.lit(start.date()))
                         & (F.col(DATE_PARTITION) <= F.lit(end.date())))
    return out


def trailing(df: DataFrame, time_col: str, minutes: int, as_of) -> DataFrame:
    """Rows of the trailing period: time_col >= as_of - minutes, inclusive, open above."""
    return since(df, time_col, instant(as_of) - dt.timedelta(minutes=minutes))


def check_range(name: str, value: int, low: int, high: int) -> int:
    if not isinstance(value, int) or not low <= value <= high:
        raise ValueError(f"{name} must be an integer from {low} to {high}, got {value!r}")
    return value


def floor_to(ts: Column, seconds: int) -> Column:
    """Epoch-aligned floor of a timestamp to a whole number of seconds, microsecond exact."""
    step = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, with microseconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
