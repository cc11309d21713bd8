"""Merkle manifest of a dataset: one root hash per group of rows and one for all, with a proof per row.

The tree is persistent: a changed row gives a new version that copies only the nodes above it and
shares all others. Nodes are kept in blocks of BLOCK, aligned to the tree. A task builds one block
and makes the versions of its rows there; each version goes on through the nodes above the block,
which are the same for all its rows and come from the blocks of the layer above.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.rows import cut, numbered

#: Nodes that share a parent, and levels and nodes of a block.
FAN = 8
DEPTH = 4
BLOCK = FAN**DEPTH

_NODE = "key string, at long, of long, hash string"
_PLACE = "key string, at long, path array<struct<before: string, after: string>>, subroot string, root string"


def record_hash(columns: list[str | Column]) -> Column:
    """SHA-256 of values, each written as its length in bytes, a colon and the value, or - for a null."""
    written = []
    for c in columns:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        written.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*written).cast("binary"), 256)


def digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def block_levels(hashes: list[str], of: int) -> list[list[str]]:
    """The nodes of a block by level, from its lowest to the one at its top; `of` is the size of the whole layer."""
    levels = [hashes]
    while of > 1 and len(levels) <= DEPTH:
        low = levels[-1]
        levels.append([digest("".join(low[i : i + FAN])) for i in range(0, len(low), FAN)])
        of = -(-of // FAN)
    return levels


def siblings(levels: list[list[str]], i: int) -> list[dict[str, str]]:
    """What stands before and after the ancestors of node i among those with the same parent, level by level."""
    path = []
    for level in levels[:-1]:
        first = i - i % FAN
        path.append({"before": "".join(level[first:i]), "after": "".join(level[i + 1 : first + FAN])})
        i //= FAN
    return path


def version(leaf: str, path: list[dict[str, str]]) -> list[str]:
    """The nodes that a version with this leaf copies: the leaf and all above it, up to the root."""
    copied = [leaf]
    for beside in path:
        copied.append(digest(beside["before"] + copied[-1] + beside["after"]))
    return copied


def build(leaves: DataFrame, id: str, group: str, leaf: str = "leaf", changed: str = "changed") -> DataFrame:
    """One row per leaf: id, leaf, subroot, root, proof and version.

    Leaves stand in the order of id within their group, groups in the order of their names (nulls
    first in both, equal ids by hash). Every FAN nodes in a row get one parent, until one is left:
    the subroot of the group; the same over all subroots gives the root. proof is the SHA-256 of all
    siblings on the way to the root. version holds the nodes that differ, leaf to root, once the leaf
    is replaced by `changed` (by itself where that is null). An empty table gives no rows.
    """
    named = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("key"), F.col(id).alias("id"),
                          F.col(leaf).alias("hash"), F.col(changed).alias("changed"))
    own = cut(numbered(cut(named), ["key"], ["id", "hash"]))
    layers = _layers(own.select("key", "at", "of", "hash"))
    tops = cut(numbered(layers[-1].select(F.lit("").alias("all"), "key", "hash"), ["all"], ["key"]))
    upper = _layers(tops.select(F.col("all").alias("key"), "at", "of", "hash"))
    places = upper[-1].select("key", "at", "hash").mapInArrow(_root, _PLACE)
    for layer in reversed(upper[:-1]):
        places = _blocks(layer).cogroup(_parents(places)).applyInArrow(_places, _PLACE)
    places = tops.join(places.select("at", "path", "root"), "at").select(
        "key", F.lit(0).cast("long").alias("at"), "path", F.col("hash").alias("subroot"), "root")
    for layer in reversed(layers[1:-1]):
        places = _blocks(layer).cogroup(_parents(places)).applyInArrow(_places, _PLACE)
    made = f"id {own.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, proof string, version array<string>"
    return _blocks(own).cogroup(_parents(places)).applyInArrow(_versions, made).withColumnRenamed("id", id)


def _blocks(nodes: DataFrame):
    return nodes.groupBy("key", F.floor(F.col("at") / BLOCK).alias("block"))


def _parents(places: DataFrame):
    """By node, with columns of their own, as the nodes may stem from the same table."""
    return places.select(*(F.col(c).alias(c) for c in places.columns)).groupBy("key", "at")


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of blocks of those, and so on, up to one node per key."""
    layers = [nodes]
    while not layers[-1].filter("of > 1").isEmpty():
        layers.append(cut(_blocks(layers[-1]).applyInArrow(_top, _NODE)))
    return layers


def _top(block: pa.Table) -> pa.Table:
    """The highest node of a block, as a node of the layer above."""
    block = block.sort_by("at")
    of, first = block["of"][0].as_py(), block["at"][0].as_py()
    top = block_levels(block["hash"].to_pylist(), of)[-1][0]
    return pa.table([block["key"][:1], pa.array([first // BLOCK]), pa.array([-(-of // BLOCK)]), pa.array([top])],
                    ["key", "at", "of", "hash"])


def _root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The root's own place: nothing stands beside or above it."""
    for batch in batches:
        key, at, root = batch.columns
        paths = pa.array([[] for _ in root], pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
        yield pa.RecordBatch.from_arrays([key, at, paths, root, root], ["key", "at", "path", "subroot", "root"])


def _places(block: pa.Table, parent: pa.Table) -> pa.Table:
    """What stands beside the way from each node of a block to the root."""
    block, above = block.sort_by("at"), parent["path"][0].as_py()
    levels = block_levels(block["hash"].to_pylist(), block["of"][0].as_py())
    paths = pa.array([siblings(levels, i) + above for i in range(len(block))], parent.schema.field("path").type)
    same = lambda c: pa.array(parent[c].to_pylist() * len(block), pa.string())
    return pa.table([block["key"], block["at"], paths, same("subroot"), same("root")], ["key", "at", "path", "subroot", "root"])


def _versions(block: pa.Table, parent: pa.Table) -> pa.Table:
    """Proof and version of each leaf of a block."""
    block, above = block.sort_by("at"), parent["path"][0].as_py()
    leaves, changed = block["hash"].to_pylist(), block["changed"].to_pylist()
    levels = block_levels(leaves, block["of"][0].as_py())
    paths = [siblings(levels, i) + above for i in range(len(leaves))]
    proofs = [digest("".join(x["before"] + x["after"] for x in path)) for path in paths]
    versions = [version(new or old, path) for old, new, path in zip(leaves, changed, paths)]
    same = lambda c: pa.array(parent[c].to_pylist() * len(leaves), pa.string())
    return pa.table([block["id"], block["hash"], same("subroot"), same("root"), pa.array(proofs), pa.array(versions, pa.list_(pa.string()))],
                    ["id", "leaf", "subroot", "root", "proof", "version"])
