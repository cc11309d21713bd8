"""Near-duplicates by shingles against a comparison of all pairs."""

import random
import re

import pyarrow as pa
import pytest

from eventlens.llm import minhash


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def components(texts):
    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) > 0:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sets, group


@pytest.fixture(scope="module")
def texts():
    """Groups of copies with more and more changed words, so that links form chains; and odd texts."""
    rng = random.Random(8)
    made = [None, "", " \n", "three Words only", "THREE words\tonly", "three words", "日本 é ß x\x1cy", "same " * 900, "same " * 5]
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([12, 60, 300]))]
        for _ in range(12):
            made.append(" ".join(base))
            base = list(base)
            for _ in range(max(1, len(base) // 70)):
                base[rng.randrange(len(base))] = f"w{rng.randrange(500)}"
    return made


def test_groups_equal_a_comparison_of_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, Key int")
    sets, group = components(texts)
    rows = minhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))}
    assert len(rows) == len(texts) > len(set(group)) > 20


def test_a_large_group_of_near_copies_is_one_component(spark):
    base = " ".join(f"w{i}" for i in range(100))
    docs = spark.range(2500).selectExpr("id AS doc_id", f"concat('{base} ', CASE WHEN id % 2 = 0 THEN 'end' ELSE CAST(id AS string) END) AS text")
    found = minhash.near_duplicates(docs).groupBy("component_id").count().collect()
    assert [tuple(r) for r in found] == [(0, 2500)]


def test_missing_and_repeated_ids_and_an_empty_table(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (7, "a b c d e"), (7, "other words are here"), (None, "all alone in this place")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in minhash.near_duplicates(docs).collect())
    assert found == [("7", "7", True), ("7", "7", True), ("None", "7", False), ("None", "7", False), ("None", "None", True)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_smallest_and_largest_values_agree_as_often_as_the_sets_are_alike():
    words = [f"w{i}" for i in range(1200)]
    found, sizes = minhash.shingles(pa.array([" ".join(words[:1000]), " ".join(words[200:])]), 1)
    equal = (minhash.bands(found, sizes)[0] == minhash.bands(found, sizes)[1]).mean()
    assert sizes.tolist() == [1000, 1000] and equal == pytest.approx((2 / 3) ** minhash.ROWS, abs=0.12)
