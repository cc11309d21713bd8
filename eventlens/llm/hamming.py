"""Exact nearest neighbours of 64-bit binary codes by incremental multi-index hashing.

Codes are cut into segments, each with an index. A search takes in all codes whose segment lies
within radius r of the query's, for every segment, and raises r until the k-th verified distance is
below what the radii cover: codes further than r in each of m segments are m (r + 1) bits away.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.rows import cut

BITS = 64


def sign_code(vector: str) -> Column:
    """Bit i is set where component i is above zero; an error beyond 64 components."""
    bits = F.aggregate(F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))),
                       F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    return F.when(F.size(vector) > BITS, F.raise_error(F.lit("a code holds 64 components at most"))).otherwise(bits)


def nearest(rows: DataFrame, queries: DataFrame, k: int, id: str = "id", code: str = "code") -> DataFrame:
    """The k rows nearest to each query: query_id, rank (from 1), id, distance.

    Both inputs have the columns id and code. Equal distances rank by id. A query isn't its own
    neighbour; other rows with its code are. Null ids or codes take no part, and repeated ids count
    once. With k rows or fewer, all others are returned.
    """
    rows = rows.select(F.col(id).alias("id"), F.col(code).alias("code")).dropna().distinct()
    queries = queries.select(F.col(id).alias("query_id"), F.col(code).alias("query")).dropna().distinct()
    need = k + 1  # the query itself may be among them
    codes = cut(_first_ids(rows, need))
    found = _search(codes, queries.select("query").distinct(), need)
    pairs = queries.join(found, "query").join(codes, "code").select("query_id", "distance", F.explode("ids").alias("id"))
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return pairs.filter("id <> query_id").withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def _first_ids(rows: DataFrame, need: int) -> DataFrame:
    """Distinct codes with their smallest ids, `need` at most, reduced in each task before the shuffle."""

    def some(within: list[str]) -> Column:
        return F.row_number().over(Window.partitionBy(*within).orderBy("id"))

    # Copies of one code are dealt over parts first, so no task sorts all of them.
    parts = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)))
    firsts = parts.withColumn("n", some(["code", "part"])).filter(F.col("n") <= need)
    return firsts.groupBy("code").agg(F.slice(F.array_sort(F.collect_list("id")), 1, need).alias("ids")).withColumn(
        "first_id", F.col("ids")[0])


def _search(codes: DataFrame, queries: DataFrame, need: int) -> DataFrame:
    """(query, code, distance) of the `need` nearest codes of each query, by distance and smallest id."""
    n = codes.count()
    m = max(2, round(BITS / max(4.0, math.log2(max(2, n)))))
    borders = [round(i * BITS / m) for i in range(m + 1)]
    segments = [(a, b - a) for a, b in zip(borders, borders[1:])]
    index = codes.select("code", "first_id", F.posexplode(F.array(*(
        F.shiftrightunsigned("code", a).bitwiseAND(F.lit((1 << size) - 1)) for a, size in segments))).alias("segment", "value"))
    index = cut(index)
    order = Window.partitionBy("query").orderBy("distance", "first_id", "code")
    best = queries.select("query", F.lit(BITS).alias("bound"))
    known = done = None
    for radius in range(max(size for _, size in segments) + 1):
        probes = best.mapInArrow(_prober(segments, radius), "segment int, value long, query long, bound int")
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        new = probes.join(index, ["segment", "value"]).filter(distance <= F.col("bound")).select(
            "query", "code", "first_id", distance.alias("distance")).distinct()
        both = new if known is None else known.union(new).distinct()
        known = cut(both.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= need).drop("n"))
        state = known.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("far"))
        covered = len(segments) * (radius + 1) - 1
        open_ = best.select("query").join(state, "query", "left").filter(
            F.coalesce("n", F.lit(0)).__lt__(need) | (F.col("far") > covered))
        best = cut(open_.select("query", F.when(F.col("n") == need, F.col("far")).otherwise(BITS).cast("int").alias("bound")))
        ended = known.join(best, "query", "left_anti")
        done = ended if done is None else done.union(ended)
        if best.isEmpty():
            return done.select("query", "code", "distance")
        known = known.join(best, "query", "left_semi")
    return done.union(known).select("query", "code", "distance")


def _prober(segments: list[tuple[int, int]], radius: int):
    """Every segment value exactly `radius` bits from the query's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (start, size) in enumerate(segments):
                flips = np.array([sum(1 << b for b in c) for c in combinations(range(size), radius)], np.uint64)
                if not len(flips):
                    continue
                step = max(1, 200_000 // len(flips))
                for at in range(0, batch.num_rows, step):
                    some = batch.slice(at, step)
                    query, bound = some.column(0).to_numpy(), some.column(1).to_numpy()
                    own = (query.view(np.uint64) >> np.uint64(start)) & np.uint64((1 << size) - 1)
                    values = (own[:, None] ^ flips[None, :]).ravel().view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(values), i, np.int32)), pa.array(values), pa.array(query.repeat(len(flips))),
                         pa.array(bound.repeat(len(flips)))], ["segment", "value", "query", "bound"])

    return run
