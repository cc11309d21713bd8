"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints are searched by the general pigeonhole principle: if thresholds t_1..t_m over m
groups of bits add up to T - m + 1, two fingerprints within T bits agree to within t_i bits in
some group i. Groups hold correlated bits, and the thresholds come from a dynamic programme over
estimated work, so a larger corpus gets longer, more selective groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from eventlens.llm.components import connected
from eventlens.llm.rows import add_columns, cut, join_many

BITS = 64
SEED = 42
#: A bucket with more fingerprints than this is linked through midpoints, not by comparing pairs.
MAX_BUCKET = 2000
#: Cost of comparing one candidate pair, as a share of the cost of one shuffled probe row (measured).
PAIR_COST = 0.03


def fingerprint(text: str, words_per_shingle: int) -> int:
    """Unsigned SimHash of a text: bit b is 1 if set in over half the shingles' XXH64 values.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles count each time.
    A text with fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", words_per_shingle: int = 4) -> DataFrame:
    """docs with the column fingerprint (the 64 bits as a signed long). A null text counts as empty."""

    def prepare():
        def compute(values: pa.Array) -> list:
            found = [fingerprint(x or "", words_per_shingle) for x in values.to_pylist()]
            return [pa.array(np.array(found, np.uint64).view(np.int64))]

        return compute

    return add_columns(docs, text, [StructField("fingerprint", LongType())], prepare)


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words_per_shingle: int = 4,
                    max_bits: int = 4, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """One row per document: id, fingerprint and component_id, the smallest id reachable over links.

    Documents link when their fingerprints differ in at most max_bits bits. Equal fingerprints are
    one node, so copies are never paired with each other. Repeated ids keep one row each. A null id
    never names a component; a component with null ids only has a null component_id.
    """
    marked = cut(fingerprints(docs.select(id, text), text, words_per_shingle).select(id, "fingerprint"))
    return components(marked, id, max_bits, max_bucket)


def components(marked: DataFrame, id: str, max_bits: int, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """marked (id, fingerprint) with component_id; see near_duplicates."""
    nodes = cut(marked.groupBy("fingerprint").agg(F.min(id).alias("first_id")))
    labels = connected(links(nodes.select("fingerprint"), max_bits, max_bucket))
    named = cut(nodes.join(labels, nodes.fingerprint == labels.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = join_many(named, smallest, "component", "fingerprint").select("fingerprint", "component_id")
    return join_many(marked, named, "fingerprint", id).select(id, "fingerprint", "component_id")


def links(nodes: DataFrame, max_bits: int, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Edges (a, b) that connect the distinct fingerprints as all links of at most max_bits bits do.

    Fingerprints of a normal bucket are compared with each other and verified. In a bucket of over
    max_bucket members nearly all would link with all; its members, and those that probe it, are
    joined through midpoints instead: two fingerprints within T bits share a point within T/2
    bits of both, and any two within that distance of one point are within T bits of each other.
    So no link is lost and none is added, and rows grow with the members, not with their pairs.
    """
    groups = plan_groups(nodes, max_bits)
    if not groups:
        return nodes.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    index = nodes.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value"))
        for i, (mask, _) in enumerate(groups)))).alias("x")).select("x.*", F.col("fingerprint").alias("a"))
    probes = nodes.mapInArrow(_prober(groups), "part int, value long, b long")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # A probe with a larger value than its own finds each pair of unequal values once.
    one_way = near & ((F.col("a") < F.col("b")) | (F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(_mask(groups)) != 0))
    hot = cut(index.groupBy("part", "value").count().filter(F.col("count") > max_bucket).select("part", "value"))
    if hot.isEmpty():
        return index.join(probes, ["part", "value"]).filter(one_way).select("a", "b")
    normal = index.join(hot, ["part", "value"], "left_anti").join(probes, ["part", "value"]).filter(one_way)
    dense = probes.join(hot, ["part", "value"], "left_semi").select("b").union(
        index.join(hot, ["part", "value"], "left_semi").select("a")).distinct()
    return normal.select("a", "b").union(_midpoint_links(dense, max_bits))


def _mask(groups: list[tuple[int, int]]):
    """The bits of the group that a joined row belongs to."""
    return F.element_at(F.array(*(F.lit(mask) for mask, _ in groups)), F.col("part") + 1)


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _flips(mask: int, most: int) -> np.ndarray:
    """All values with at most `most` bits set, each within mask."""
    bits = [1 << b for b in range(BITS) if (mask >> b) & 1]
    return np.array([sum(c) for n in range(most + 1) for c in combinations(bits, n)], np.uint64)


def _prober(groups: list[tuple[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips = [(i, np.int64(mask), _flips(mask, t).view(np.int64)) for i, (mask, t) in enumerate(groups) if t >= 0]
        for batch in batches:
            own = batch.column(0).to_numpy()
            for start in range(0, len(own), 2000):
                b = own[start : start + 2000]
                for i, mask, flip in flips:
                    value = (b & mask)[:, None] ^ flip[None, :]
                    row, col = np.nonzero(value >= (b & mask)[:, None])
                    if len(row):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(row), i, np.int32)), pa.array(value[row, col]), pa.array(b[row])],
                            ["part", "value", "b"])

    return run


def _midpoint_links(members: DataFrame, max_bits: int) -> DataFrame:
    """Edges that connect members exactly as their links of at most max_bits bits do.

    Members within max_bits // 2 bits of one point link to the smallest of them. If max_bits is
    odd, links of just that length join members of different parity: those with an even number of
    ones reach one bit further, and link to the smallest odd member near the same point, and back.
    """

    def balls(these: DataFrame, radius: int) -> DataFrame:
        flips = _flips((1 << BITS) - 1, radius).view(np.int64)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = batch.column(0).to_numpy()
                for i in range(0, len(own), 50):
                    b = own[i : i + 50]
                    points = (b[:, None] ^ flips[None, :]).ravel()
                    yield pa.RecordBatch.from_arrays([pa.array(points), pa.array(b.repeat(len(flips)))], ["mid", "b"])

        return these.mapInArrow(run, "mid long, b long")

    # A ball holds a fixed number of values, so its list of members is bounded.
    stars = balls(members, max_bits // 2).groupBy("mid").agg(F.min("b").alias("a"), F.collect_set("b").alias("all"))
    found = stars.filter(F.size("all") > 1).select("a", F.explode("all").alias("b"))
    if max_bits % 2:
        even = F.bit_count("b") % 2 == 0
        members = members.select("b")
        mixed = balls(members.filter(even), max_bits // 2 + 1).union(balls(members.filter(~even), max_bits // 2))
        mixed = mixed.groupBy("mid").agg(F.min(F.when(even, F.col("b"))).alias("even"),
                                         F.min(F.when(~even, F.col("b"))).alias("odd"), F.collect_set("b").alias("all"))
        mixed = mixed.filter("even IS NOT NULL AND odd IS NOT NULL").select("even", "odd", F.explode("all").alias("b"))
        found = found.union(mixed.select(F.when(even, F.col("odd")).otherwise(F.col("even")), "b"))
    return found.filter("a <> b").distinct()


def plan_groups(nodes: DataFrame, max_bits: int) -> list[tuple[int, int]]:
    """Bit groups and their thresholds, as (mask as a signed long, threshold), cheapest for these nodes.

    Every fingerprint counts towards the bit statistics: 64 x 64 sums per task, added up by Spark.
    A threshold of -1 leaves a group unprobed.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            own = batch.column(0).to_numpy()
            for i in range(0, len(own), 1 << 14):
                x = _bits(own[i : i + (1 << 14)]).astype(np.float32)
                total += (x.T @ x).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS, dtype=np.int32)), pa.array(total.ravel())], ["cell", "n"])

    both = nodes.mapInArrow(sums, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    n = nodes.count()
    if n < 2:
        return []
    joint = np.zeros(BITS * BITS)
    joint[[r.cell for r in both]] = [r.n for r in both]
    joint = joint.reshape(BITS, BITS) / n
    best = min((_allocate(_group_bits(joint, m), np.diag(joint), n, max_bits) for m in range(2, max_bits + 2)),
               default=None, key=lambda x: x[0])
    if best is None:  # max_bits is 0: equal fingerprints are one node already
        return []
    return [(_signed(sum(1 << b for b in bits)), t) for bits, t in best[1] if t >= 0]


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _group_bits(joint: np.ndarray, m: int) -> list[list[int]]:
    """m groups of nearly equal size; each starts from a free bit and takes those most correlated with it."""
    p = np.diag(joint)
    spread_ = np.sqrt(np.maximum(np.outer(p * (1 - p), p * (1 - p)), 1e-12))
    related = np.abs(joint - np.outer(p, p)) / spread_
    free, groups = list(range(BITS)), []
    for i in range(m):
        size, own = len(free) // (m - i), [free.pop(0)]
        while len(own) < size:
            own.append(free.pop(int(np.argmax(related[np.ix_(own, free)].sum(0)))))
        groups.append(own)
    return groups


def _allocate(groups: list[list[int]], p: np.ndarray, n: int, max_bits: int) -> tuple[float, list]:
    """Thresholds that add up to max_bits - groups + 1 at the least estimated cost, by dynamic programming."""
    best: dict[int, tuple[float, list]] = {0: (0.0, [])}
    for bits in groups:
        apart = np.array([1.0])  # chances that 0, 1, ... bits of the group differ between two fingerprints
        for q in 2 * p[bits] * (1 - p[bits]):
            apart = np.convolve(apart, [1 - q, q])
        cost, probes = {-1: 0.0}, 0.0
        for t in range(max_bits + 1):
            probes += len(list(combinations(range(len(bits)), t))) / (1 if t == 0 else 2)
            cost[t] = n * (1 + probes) + PAIR_COST * n * n / 2 * apart[: t + 1].sum()
        step: dict[int, tuple[float, list]] = {}
        for used, (so_far, chosen) in best.items():
            for t, c in cost.items():
                if so_far + c < step.get(used + t, (np.inf,))[0]:
                    step[used + t] = (so_far + c, [*chosen, (bits, t)])
        best = step
    return best.get(max_bits - len(groups) + 1, (np.inf, []))
