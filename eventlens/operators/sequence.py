"""Ordered scans (previous row, running maximum) that stay distributed.

A window ordered over a whole table or a long series would move every row to
one task. These helpers split the order into pages (for example an hour or a
day of timestamps): the scan runs inside each page, in parallel, and a small
per-page summary (one row per page) carries the state across page borders.
The summary grows with the time span, not with the data volume.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_pages(rows: DataFrame, pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on keys that may be null; a null key matches a null key."""
    pages = pages.withColumnsRenamed({k: f"_seq_key_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_seq_key_{k}")) for k in keys]
    return rows.join(pages, same, "left").drop(*(f"_seq_key_{k}" for k in keys))


def page_of(ts: Column, seconds: int) -> Column:
    """Page number of a timestamp: epoch-aligned blocks of the given length."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def quantile_pages(df: DataFrame, key: Column, pages: int, page_col: str = "_page",
                   accuracy: int = 10000, bounds_from: Column | None = None,
                   source: DataFrame | None = None, ties: Sequence[Column] = ()) -> DataFrame:
    """Split rows into about ``pages`` ordered pages of similar size by quantiles of a numeric key.

    Boundaries come from ``percentile_approx`` (one small list on the driver),
    so pages stay balanced even when one time bucket holds a large share of
    the rows, and the page of a row is a deterministic function of its values:
    recomputation gives the same pages. Rows with equal keys share a page,
    unless there are enough of them to fill several: those are split by
    ``ties``, columns that must not decrease along the order of equal keys.
    The boundaries may be taken from a cheaper ``source`` frame holding the
    same key values (``bounds_from`` over ``source``), such as the raw input
    before an expensive parse.
    """
    probs = [i / pages for i in range(1, pages)]
    src, col = (source, bounds_from) if source is not None else (df, key)
    bounds = src.select(F.percentile_approx(col, probs, accuracy)).first()[0] if probs else None
    times = Counter(b for b in (bounds or []) if b is not None)
    if not times:
        return df.withColumn(page_col, F.lit(0).cast("long"))
    edges = F.array(*[F.lit(b) for b in sorted(times)])
    page = F.size(F.filter(edges, lambda b: b <= key)).cast("long")
    full = [b for b, n in times.items() if n > 1]
    if ties and full:
        split = key.isin(full)
        page = F.struct(page, ~split, *(F.when(split, t) for t in ties))
    return df.withColumn(page_col, page)


def previous_row(df: DataFrame, order_cols: Sequence[str], value_cols: Sequence[str], page_col: str,
                 partition_cols: Sequence[str] = (), prefix: str = "prev_") -> DataFrame:
    """Add prefix+col for each value column: its value on the previous row in order.

    Rows are ordered by order_cols within partition_cols; page_col must not
    decrease along that order. The first row of a partition gets nulls.
    """
    parts, order = list(partition_cols), list(order_cols)
    w = Window.partitionBy(*parts, page_col).orderBy(*order)
    lagged = df.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in value_cols],
                       F.row_number().over(w).alias("_seq_rn"))
    last = (df.groupBy(*parts, page_col)
            .agg(F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_seq_last")))
    carry = (last.withColumn("_seq_carry", F.lag("_seq_last").over(Window.partitionBy(*parts).orderBy(page_col)))
             .drop("_seq_last"))
    out = _with_pages(lagged, carry, [*parts, page_col])
    for c in value_cols:
        out = out.withColumn(prefix + c, F.when(F.col("_seq_rn") == 1, F.col(f"_seq_carry.{c}"))
                             .otherwise(F.col(prefix + c)))
    return out.drop("_seq_rn", "_seq_carry")


def running_max_before(df: DataFrame, order_cols: Sequence[str], value: Column, page_col: str,
                       out_col: str, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add out_col: the greatest value over the rows strictly before each row in order.

    Nulls are ignored; the result is null when no earlier row has a value. The
    page summary takes its maximum over whole rows, so both readers of df need
    the same columns and Spark computes and shuffles df once for the two.
    """
    parts = list(partition_cols)
    df = df.withColumn("_seq_v", value).repartition(*parts, page_col)
    rest = [c for c in df.columns if c != "_seq_v"]
    w_in = (Window.partitionBy(*parts, page_col).orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1))
    inner = df.withColumn("_seq_in", F.max("_seq_v").over(w_in))
    pages = df.groupBy(*parts, page_col).agg(F.max(F.struct("_seq_v", *rest))["_seq_v"].alias("_seq_pmax"))
    w_pg = Window.partitionBy(*parts).orderBy(page_col).rowsBetween(Window.unboundedPreceding, -1)
    pages = pages.withColumn("_seq_carry", F.max("_seq_pmax").over(w_pg)).drop("_seq_pmax")
    out = _with_pages(inner, pages, [*parts, page_col])
    return out.withColumn(out_col, F.greatest("_seq_in", "_seq_carry")).drop("_seq_v", "_seq_in", "_seq_carry")
