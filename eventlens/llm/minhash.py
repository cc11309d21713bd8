"""Near-duplicate documents by the Jaccard similarity of their word shingles, found by min-max hashing.

Each hash function gives two values per set, its smallest and its largest hash, so a signature
takes half the hash evaluations. Values are banded; sets that agree in a band are candidates, and
every link is confirmed on the full sets.

Large groups of copies would make far too many pairs. Equal sets are one node, and sets of one
component needn't be compared. So each set is first compared with one of another component, that
which shares most bands with it, for as long as that links many. Candidates left over are paired by rare shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from eventlens.llm.components import connected
from eventlens.llm.rows import add_columns, chunks, cut, join_many

#: Bands, and values in each. Sets of similarity 0.8 miss each other in all bands with a chance of 5 in 10 million.
BANDS = 48
ROWS = 6
#: Share of compared sets with a link below which there are no further rounds.
FEW_LINKS = 0.1
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _MIX_2
    return x ^ x >> np.uint64(29)


def shingles(values: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit hashes of the shingles of each text, one text after another, and their numbers.

    A-Z are lower-cased; words end at ASCII white space. A text with fewer words is one shingle.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(values, "")))
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    owner = np.repeat(np.arange(len(values)), lists.value_lengths().to_numpy(zero_copy_only=False))[full.to_numpy(zero_copy_only=False)]
    coded = flat.filter(full).dictionary_encode()
    known = hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    own = known[coded.indices.to_numpy(zero_copy_only=False)]
    found = own.copy()
    for back in range(1, words):  # the first words of a text take fewer along
        same = np.flatnonzero(owner[back:] == owner[:-back]) + back
        found[same] = _mixed(found[same] + own[same - back] * np.uint64(2 * back + 3))
    lengths = np.bincount(owner, minlength=len(values))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole = place >= np.minimum(words, lengths[owner]) - 1
    found, owner = found[whole], owner[whole]
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    first = np.r_[True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])][: len(found)]
    return found[first], np.bincount(owner[first], minlength=len(values))


def _set_keys(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit key per set; 0 for an empty one."""
    starts = np.flatnonzero(sizes > 0)
    keys = np.zeros(len(sizes), np.uint64)
    if len(starts):
        keys[starts] = _mixed(np.add.reduceat(_mixed(found * _MIX), (np.cumsum(sizes) - sizes)[starts]))
    return keys


def bands(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The key of each band, per set that isn't empty: those of smallest and of largest values in turn."""
    sizes = sizes[sizes > 0]
    starts = np.cumsum(sizes) - sizes
    factors = np.random.default_rng(42).integers(0, 2**63, BANDS // 2 * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.full((len(sizes), BANDS), np.arange(BANDS, dtype=np.uint64) * _MIX)
    for i, factor in enumerate(factors):
        hashed = found * factor
        for side, value in enumerate((np.minimum, np.maximum)):
            at = i // ROWS * 2 + side
            keys[:, at] = _mixed(keys[:, at] * _MIX + value.reduceat(hashed, starts))
    return keys


def signatures(docs: DataFrame, id: str, text: str, words: int) -> DataFrame:
    """id, n_shingles, key of the set and keys of its bands."""

    def compute(values: pa.Array) -> list:
        found, sizes = shingles(values, words)
        made = bands(found, sizes) if len(found) else np.zeros((0, BANDS), np.uint64)
        ends = np.r_[0, np.cumsum((sizes > 0) * BANDS)].astype(np.int32)
        return [sizes, pa.array(_set_keys(found, sizes).view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(made.view(np.int64).ravel()))]

    fields = [StructField("n_shingles", LongType()), StructField("key", LongType()), StructField("bands", ArrayType(LongType()))]
    return add_columns(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "text", fields, lambda: compute).drop("text")


def full_sets(docs: DataFrame, text: str, words: int, wanted: DataFrame) -> DataFrame:
    """(key, shingles) of the sets with the wanted keys, once each."""
    size = 1 << 22  # bits that rule out most others before anything is shuffled
    slots = F.shiftrightunsigned("key", 42)
    bits = np.zeros(size, np.uint64)
    for r in wanted.groupBy(slots.alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 AS int)))").alias("bits")).toArrow().to_batches():
        bits[r.column(0).to_numpy()] = r.column(1).to_numpy().view(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, 0):
                found, sizes = shingles(part.column(0), words)
                keys = _set_keys(found, sizes)
                hit = (bits[keys >> np.uint64(42)] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)
                hit[hit] = np.isin(np.flatnonzero(hit), np.unique(keys, return_index=True)[1])
                ends = np.r_[0, np.cumsum(sizes[hit])].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[hit].view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(found[np.repeat(hit, sizes)].view(np.int64)))],
                    ["key", "shingles"])

    sets = docs.select(text).mapInArrow(run, "key long, shingles array<long>")
    return sets.join(wanted.select("key"), "key", "left_semi").dropDuplicates(["key"])


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 4, percent: int = 80) -> DataFrame:
    """One row per document: id, n_shingles, component_id and kept.

    Documents link when they share at least `percent` of the distinct shingles that either has, and
    component_id is the smallest id reachable over links. Texts without words link with nothing. A null
    id never names a component. kept marks the rows that bear their component's id; those with
    equal ids all do.
    """
    marked = cut(signatures(docs, id, text, words))
    nodes = cut(marked.filter("n_shingles > 0").groupBy("key").agg(
        F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.min("id").alias("first_id")))
    groups = connected_sets(docs, nodes.select("key", "n", "bands"), text, words, percent)
    named = nodes.select("key", "first_id").join(groups.withColumnRenamed("node", "key"), "key", "left")
    named = cut(named.select("key", "first_id", F.coalesce("component", "key").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = join_many(named, smallest, "component", "key").select("key", "component_id")
    own = marked.select("id", "n_shingles", "key")
    found = join_many(own.filter("n_shingles > 0"), named, "key", "id").select("id", "n_shingles", "component_id").union(
        own.filter("n_shingles = 0").select("id", "n_shingles", "id"))
    return found.select(F.col("id").alias(id), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def connected_sets(docs: DataFrame, nodes: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """(node, component) of all sets of nodes (key, n, bands) that have links."""
    buckets = nodes.select("key", "n", F.explode("bands").alias("bucket"))
    shared = cut(buckets.groupBy("bucket").count().filter("count > 1"))
    members = cut(join_many(buckets, shared.select("bucket"), "bucket", "key", shared)).withColumn("component", F.col("key"))
    sets = cut(full_sets(docs, text, words, members.select("key").distinct()))
    named, links = members, None
    while True:
        # Which sets speak for a bucket changes by round, but is the same in all buckets: so those alike meet in many.
        turn = F.lit(0 if links is None else links.count())
        one = F.struct(F.xxhash64("component", turn).alias("place"), "component", F.xxhash64("key", turn), "key", "n")
        mixed = cut(named.groupBy("bucket").agg(F.min(one).alias("low"), F.max(one).alias("high"), F.count("*").alias("count")).filter(
            "low.component <> high.component"))
        rest = cut(join_many(named, mixed.drop("count"), "bucket", "key", mixed))
        other = F.when(F.col("component") == F.col("low.component"), F.col("high")).otherwise(F.col("low"))
        best = F.mode(F.struct(other.key.alias("key"), other.n.alias("n")), True)
        pairs = cut(rest.groupBy(F.col("key").alias("a"), "n").agg(best.alias("other")))
        found = _confirmed(pairs.select("a", "n", F.col("other.key").alias("b"), F.col("other.n").alias("m")), sets, percent)
        links = found if links is None else cut(links.union(found))
        groups = cut(connected(links)).withColumnRenamed("node", "key")
        named = rest.select("bucket", "key", "n").join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
        if found.count() <= FEW_LINKS * pairs.count():
            break
    left = named.select("key", "n", "component").distinct().join(sets, "key")
    return connected(links.union(_confirmed(_rare_pairs(left, percent), sets, percent)))


def _rare_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets (key, n, component, shingles) that may be alike, but for those of one component.

    With its shingles in the order of how many sets hold them, a set must have one of its first in common
    with those of every set alike: it can miss no more than 100 - percent in 100. Where the first shingle
    in common stands also bounds how many can follow. So sets that share frequent passages only make no pair.
    """
    each = sets.select("key", "n", "component", F.explode("shingles").alias("shingle"))
    seen = cut(each.groupBy("shingle").count())
    ordered = join_many(each, seen, "shingle", "key", seen).groupBy("key", "n", "component").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("all"))
    first = F.slice("all", 1, F.expr(f"CAST(n - (n * {percent} + 99) DIV 100 + 1 AS int)"))
    rare = cut(ordered.select("key", "n", "component", F.posexplode(first).alias("at", "x")).filter("x.count > 1").select(
        "key", "n", "component", (F.col("n") - F.col("at")).alias("left"), "x.shingle"))
    enough = (100 + percent) * F.least("left", "left_2") >= percent * (F.col("n") + F.col("m"))
    both = rare.join(rare.toDF("b", "m", "component_2", "left_2", "shingle"), "shingle").filter(
        "key < b AND component <> component_2").filter(enough)
    return both.select(F.col("key").alias("a"), "n", "b", "m")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets, of n and m shingles, are alike enough."""
    pairs = cut(pairs.filter(100 * F.least("n", "m") >= percent * F.greatest("n", "m")).distinct())
    both = join_many(pairs, sets.toDF("b", "other"), "b", "a").join(sets.toDF("a", "own"), "a")
    common = F.size(F.array_intersect("own", "other"))
    return cut(both.filter(100 * common >= percent * (F.col("n") + F.col("m") - common)).select("a", "b"))
