"""Importance resampling against counts taken feature by feature."""

import math
import random
import re
import zlib
from hashlib import sha256

import numpy as np

from eventlens.llm import resample

ODD = [None, "", "\n\n", "one", "?!\n.", "a\n\nb\nc d\n", "x" * 5000 + " y", "日本 ß z\tÉTÉ it's", "word " * 3000]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def made_up(n):
    rng = random.Random(n)
    line = lambda: " ".join(rng.choice(["Tom", "ran", "été", "42", "far", "o'er"]) for _ in range(rng.randrange(6)))
    shared = [line() for _ in range(5)]
    return [*ODD, *("\n".join(rng.choice([line(), rng.choice(shared)]) for _ in range(rng.randrange(12))) for _ in range(n))]


def test_weights_and_the_draw_equal_a_plain_count(spark):
    texts, wanted = made_up(300), made_up(20)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, Weight string")
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    count = lambda rows: np.bincount(sum(map(features, rows), []), minlength=10_000)
    s, t = count(texts), count(wanted)
    assert (resample.feature_counts(docs) == s).all() and (resample.feature_counts(target) == t).all()
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + 10_000) / ((a + 1) * (t.sum() + 10_000)))) for a, b in zip(s.tolist(), t.tolist())]
    weights, scores, long = {}, {}, []
    for i, text in enumerate(texts):
        own = features(text)
        weights[i] = sum(gain[b] for b in own)
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = weights[i] + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        if len(own) >= 20 + 19 + 18:
            long.append(i)
    drawn = sorted(long, key=lambda i: (-scores[i], i))[: len(long) * 30 // 100]
    rows = resample.resample(docs, target, percent=30, seed=7).collect()
    assert len(rows) == len(texts) and len(drawn) > 20
    for r in rows:
        assert (r.weight, r.score) == (weights[r.doc_id], scores[r.doc_id])
        assert r["rank"] == (drawn.index(r.doc_id) + 1 if r.doc_id in drawn else None)


def test_missing_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "far " * 30), (1, "far " * 30), (1, "far " * 30), (2, None)], "doc_id long, text string")
    rows = resample.resample(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0, 1, 2, 3]
    assert resample.resample(docs.limit(0), docs).count() == 0


def test_joined_checksums_equal_those_of_the_joined_text():
    first, second = [b"", b"ab", b"x" * 70_000], [b"c", b"", b"yz" * 40_000]
    crc = lambda parts: np.array([zlib.crc32(x) for x in parts], np.uint32)
    joined = resample.join_crc(crc(first), crc(second), np.array([len(x) for x in second]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(first, second)]
