"""The manifest against a tree built at once in plain Python."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from eventlens.llm import manifest

H = lambda text: sha256(text.encode()).hexdigest()


def way_up(nodes, i, leaf):
    """The top of the tree over nodes, the siblings of node i on the way there, and the top once node i is `leaf`."""
    siblings, size = "", len(nodes)
    while size > 1:
        first = i // 8 * 8
        before, after = "".join(nodes[first:i]), "".join(nodes[i + 1 : first + 8])
        siblings, leaf = siblings + before + after, H(before + leaf + after)
        nodes = [H("".join(nodes[k : k + 8])) for k in range(0, size, 8)]
        i, size = i // 8, len(nodes)
    return nodes[0], siblings, leaf


def check(spark, groups):
    """groups: rows (id, hash, changed hash) by name."""
    rows = [(i, name, leaf, new) for name, own in groups.items() for i, leaf, new in own]
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame(rows, "id long, part string, leaf string, changed string")
    found = {(r.id, r.leaf): r for r in manifest.build(leaves, "id", "part").collect()}
    assert len(found) == len(rows)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: [leaf for _, leaf, _ in sorted(groups[n], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))] for n in names}
    tops = [way_up(trees[n], 0, "")[0] for n in names]
    for place, n in enumerate(names):
        for i, leaf, new in groups[n]:
            top, low, changed = way_up(trees[n], trees[n].index(leaf), new or leaf)
            root, high, changed = way_up(tops, place, changed)
            r = found[i, leaf]
            assert (r.subroot, r.root, r.proof, r.version[0], r.version[-1]) == (top, root, H(low + high), new or leaf, changed)


def test_groups_of_all_sizes(spark, monkeypatch):
    leaf = lambda n, i: (i, H(f"{n}{i}"), H(f"new{n}{i}") if i % 3 == 0 else None)
    sizes = {None: 3, "": 1, "é": 8, "z": 9, "big": 4096 * 2 + 5}
    check(spark, {n: [leaf(n, i) for i in range(size)] for n, size in sizes.items()})
    check(spark, {"only": [leaf("x", 5)]})


def test_missing_and_repeated_ids_are_leaves_of_their_own(spark):
    check(spark, {"a": [(None, H("1"), None), (None, H("2"), H("3")), (4, H("4"), None), (4, H("5"), None)]})


def test_an_empty_table_gives_no_rows(spark):
    assert manifest.build(spark.createDataFrame([], "id long, part string, leaf string, changed string"), "id", "part").count() == 0


def test_record_hash_tells_nulls_empty_texts_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), ("", None), (None, ""), ("é", "-")], "x string, y string")
    found = [r.h for r in rows.select(manifest.record_hash(["x", F.col("y")]).alias("h")).collect()]
    assert found == [H("1:a2:bc"), H("2:ab1:c"), H("0:-"), H("-0:"), H("2:é1:-")]
