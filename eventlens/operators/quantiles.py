"""Exact order statistics per group without sorting a whole group in one task.

Values are first counted per (group, bin); a running sum over the bins of a
group (one row per non-empty bin) locates the bin holding each wanted rank;
inside those bins, rows are counted per distinct value and a running sum over
those counts gives the exact value at each rank; a bin whose values are all
equal answers directly. No step ranks individual rows: ordered work is
bounded by the number of distinct values in one bin (at most bin_width for
integer values), whatever the size of a group or a hot bin.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_of(n: Column, p: Decimal) -> Column:
    """ceil(p * n), computed in decimals so that 0.99 * 100 is exactly 99."""
    return F.ceil(n.cast("decimal(20,0)") * F.lit(Decimal(p))).cast("long")


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Mapping[str, Decimal], bin_width: int | Column,
                    extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Per group: n, the value at ascending rank ceil(p n) for each named p, and extra aggregates.

    value_col must be integral. bin_width may be a column that is equal within a group. extra_aggs are aggregates evaluated per
    (group, bin) in the same pass; those named ``max_*`` are folded per group
    by max and those named ``sum_*`` by sum.
    """
    g = list(group_cols)
    v = F.col(value_col)
    binned = df.withColumn("_bin", F.floor(v / F.lit(bin_width)).cast("long"))
    bins = binned.groupBy(*g, "_bin").agg(F.count(F.lit(1)).alias("_c"), F.min(v).alias("_bmin"),
                                          F.max(v).alias("_bmax"), *extra_aggs)
    w = Window.partitionBy(*g).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = bins.withColumn("_hi", F.sum("_c").over(w)).withColumn("_lo", F.col("_hi") - F.col("_c"))

    regroup = [F.sum("_c").alias("n")]
    for c in bins.columns:
        if c.startswith("max_"):
            regroup.append(F.max(c).alias(c))
        elif c.startswith("sum_"):
            regroup.append(F.sum(c).alias(c))
    totals = bins.groupBy(*g).agg(*regroup)

    targets = None
    for name, p in probs.items():
        t = totals.select(*g, F.lit(name).alias("_q"), rank_of(F.col("n"), p).alias("_rank"))
        targets = t if targets is None else targets.unionByName(t)
    located = (targets.join(bins.select(*g, "_bin", "_lo", "_hi", "_bmin", "_bmax"), g)
               .filter((F.col("_lo") < F.col("_rank")) & (F.col("_rank") <= F.col("_hi")))
               .select(*g, "_q", "_bin", (F.col("_rank") - F.col("_lo")).alias("_k"), "_bmin", "_bmax"))
    # A bin whose values are all equal answers any rank inside it directly; only
    # bins holding different values are ranked row by row.
    direct = located.filter(F.col("_bmin") == F.col("_bmax")).select(*g, "_q", F.col("_bmin").alias(value_col))
    # Within a located bin, integer values take at most bin_width distinct
    # values: count rows per value (partial aggregation, so a hot bin is
    # reduced before the shuffle) and run a sum over those few rows.
    mixed = located.filter(F.col("_bmin") < F.col("_bmax")).select(*g, "_q", "_bin", "_k")
    wanted = mixed.select(*g, "_bin").distinct()
    per_value = (binned.join(wanted, [*g, "_bin"], "left_semi")
                 .groupBy(*g, "_bin", v).agg(F.count(F.lit(1)).alias("_vc")))
    wv = Window.partitionBy(*g, "_bin").orderBy(v).rowsBetween(Window.unboundedPreceding, 0)
    per_value = per_value.withColumn("_vhi", F.sum("_vc").over(wv)).withColumn("_vlo", F.col("_vhi") - F.col("_vc"))
    picked = (mixed.join(per_value, [*g, "_bin"])
              .filter((F.col("_vlo") < F.col("_k")) & (F.col("_k") <= F.col("_vhi")))
              .select(*g, "_q", v).unionByName(direct))
    values = picked.groupBy(*g).agg(*[F.max(F.when(F.col("_q") == name, v)).alias(name) for name in probs])
    return totals.join(values, g, "left")
