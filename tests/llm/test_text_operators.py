"""The text operators against brute-force versions and library results, on small invented rows."""

import os
import random
import re
from collections import Counter
from html import escape
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from eventlens.llm import bpe, decontaminate, hamming, html, language_model, quality, secrets, simhash, token_counts, toxicity
from eventlens.llm.rows import cut, smallest

#: Odd texts: null, empty, white space only, signs, other scripts, one endless word, repeated rows.
ODD = [None, "", " ", "\n\n", "a", "It's 12.5%  of\tit \r\n\r\n all ", "日本語 テスト １２３", "İstanbul ß 😀" * 20, "x" * 9000,
       "word " * 4000, "\x1c\x85\xa0 z", "same row", "same row"]


@pytest.fixture(scope="module")
def ranks():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()


@pytest.fixture(scope="module")
def odd(spark):
    """The odd texts with a repeated and a null id, and extra columns named like results."""
    rows = [(i if i < 11 else 3, t, "kept", 7) for i, t in enumerate(ODD)] + [(None, "no id", "kept", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, Token_Ids string, other int")


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


def test_bpe_equals_the_tokenizer_library_and_decodes(odd, empty, ranks):
    v = bpe.parse_ranks(ranks)
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=v.ranks, special_tokens={})
    rng = random.Random(3)
    noise = ["".join(rng.choice(" \n\tab'sén1.!\x1c\xa0日") for _ in range(rng.randrange(40))) for _ in range(3000)]
    ids, counts = bpe.Encoder(v)(noise)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode_ordinary(t) for t in noise]
    rows = bpe.decode(bpe.encode(odd, ranks), ranks).collect()
    assert len(rows) == len(ODD) + 1 and all(r.other == 7 for r in rows)
    assert all(bytes(r.decoded).decode() == (r.text or "") and r.token_ids == library.encode_ordinary(r.text or "") for r in rows)
    assert bpe.encode(empty, ranks).count() == 0


def test_section_tokens_add_up_and_crossing_tokens_count_once(odd, ranks):
    rows = token_counts.count_sections(bpe.encode(odd, ranks, to="ids"), ranks, section_end=r"[a.]| (?=\S)").collect()
    for r in rows:
        assert sum(s.n_tokens for s in r.sections) == len(r.ids)
        assert "".join(r.text[s.start : s.end] for s in r.sections) == r.text if r.text else r.sections == []
    tokens, crossing = token_counts.attribute(np.array([2, 6, 8]), np.array([3, 7, 8]))
    assert tokens.tolist() == [1, 2, 0] and crossing.tolist() == [0, 2, 0]  # 3 of 4 bytes; a tie goes to the first


def test_passages_equal_a_plain_window_search(spark, odd, empty):
    rng = random.Random(5)
    word = lambda: rng.choice(["Tom", "ran", "été", "42", "far"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate((14, 12, 3, 10, 1))] + [(9, "?!"), (10, None)]
    docs = [(i, "; ".join(word() for _ in range(60))) for i in range(40)] + [(99, "x, " + items[0][1].upper().replace("É", "é") + "!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for limit in (decontaminate.MAX_PATTERN_BYTES, 900):  # one automaton, then several
        for r in decontaminate.find_passages(rows, benchmark, max_pattern_bytes=limit).collect():
            own, hit, found = split(r.text), set(), set()
            for i, t in items:
                w = split(t)
                for k in range(max(1, len(w) - 9) if w else 0):
                    part = w[k : k + 10]
                    at = [a for a in range(len(own) - len(part) + 1) if own[a : a + len(part)] == part]
                    hit |= {a + j for a in at for j in range(len(part))}
                    found |= {str(i)} if at else set()
            assert (r.n_words, r.n_hit, list(r["items"])) == (len(own), len(hit), sorted(found))
            assert sum(len(split(r.text[p.start : p.end])) for p in r.passages) == len(hit)
    assert decontaminate.find_passages(odd, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontaminate.find_passages(empty, benchmark).count() == 0


def test_near_duplicates_equal_all_pairs(spark, odd, empty):
    rng = np.random.default_rng(1)
    prints = []
    for base in rng.integers(0, 2**62, 12):
        for _ in range(10):
            bits = rng.integers(0, 64, rng.integers(0, 7))
            prints.append(int(np.uint64(base) ^ np.bitwise_or.reduce(np.uint64(1) << bits.astype(np.uint64), initial=np.uint64(0))))
    signed = [p - 2**64 if p >= 2**63 else p for p in prints + [0, 0, 1, 2**64 - 1]]
    marked = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    for bits, bucket in ((4, 2000), (4, 2), (3, 2)):  # also with buckets too full for pairs
        group = list(range(len(signed)))
        for i, a in enumerate(signed):
            for j in range(i):
                if (a ^ signed[j]).__and__(2**64 - 1).bit_count() <= bits and group[i] != group[j]:
                    low, high = sorted((group[i], group[j]))
                    group = [low if g == high else g for g in group]
        assert {r.doc_id: r.component_id for r in simhash.components(marked, "doc_id", bits, bucket).collect()} == dict(enumerate(group))
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(odd).collect()}
    assert {(0, 0), (1, 0), (2, 0), (3, 0)} <= found  # texts without words are alike
    assert simhash.near_duplicates(empty).count() == 0


def test_nearest_codes_equal_a_full_scan(spark):
    rng = np.random.default_rng(2)
    codes = [*rng.integers(-(2**63), 2**63 - 1, 150).tolist(), *[5] * 40, 7]
    rows = spark.createDataFrame([*enumerate(codes), (None, 1), (999, None)], "id long, code long")
    found = {}
    for r in hamming.nearest(rows, rows.filter("id % 20 = 0"), 6).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.distance, r.id))
    for q in range(0, len(codes), 20):
        order = sorted(((codes[q] ^ c) & (2**64 - 1)).bit_count() * 1000 + i for i, c in enumerate(codes) if i != q)[:6]
        assert sorted(found[q]) == [(k + 1, x // 1000, x % 1000) for k, x in enumerate(order)]
    assert hamming.nearest(rows.limit(3), rows.limit(1), 6).count() == 2
    assert hamming.nearest(rows.limit(0), rows.limit(0), 6).count() == 0


def test_suffix_tree_chances_add_up_and_beat_single_words(spark, odd):
    line = "to be or not to be that is the question"
    texts = spark.createDataFrame([(f"{line} {'xyz'[i % 3]} {line}",) for i in range(300)] + [(None,), ("",)], "text string")
    counts = cut(language_model.word_counts(texts))
    tree = language_model.learn(texts, counts)
    vocabulary = [r.word for r in counts.filter("word <> ''").collect()]
    total = lambda start: sum(10**r.score for r in language_model.score(  # of every next word, an unknown one included
        spark.createDataFrame([(0, f"{start} {w}") for w in (*vocabulary, "unseen")], "doc_id int, text string"), tree).collect())
    scored = language_model.score(texts.withColumn("doc_id", F.lit(1)), tree).agg(F.sum("score"), F.sum("base_score")).first()
    assert scored[0] > 0.3 * scored[1] and all(level.count() for level in tree.levels[:2])
    for level in tree.levels:  # listed words and the rest share one
        assert level.groupBy("context").agg(F.sum("chance").alias("listed")).filter(F.col("listed") > 1 + 1e-9).count() == 0
    assert total("to be") < 1
    rows = language_model.score(odd, tree).collect()
    assert len(rows) == len(ODD) + 1 and min(r.n_tokens for r in rows) == 1 and all(r.score < 0 for r in rows)


def test_suffix_tree_lists_every_repeated_sequence(spark):
    sizes = []
    for n in (500, 4000):
        picks = np.random.default_rng(3).zipf(1.3, (n, 50)) % 500
        texts = spark.createDataFrame([(" ".join(f"w{x}" for x in row),) for row in picks], "text string")
        tree = language_model.learn(texts, cut(language_model.word_counts(texts)))
        lines = [(-1, *row, -1) for row in picks.tolist()]
        for length, level in enumerate(tree.levels, 2):
            seen = Counter(line[i : i + length] for line in lines for i in range(len(line) - length + 1))
            assert sorted(r.n for r in level.select("n").collect()) == sorted(c for c in seen.values() if c > 1)
        sizes.append(sum(level.count() for level in tree.levels))
    assert sizes[1] > 1.3 * sizes[0]


def test_packed_sequences_take_few_bytes_and_few_others_pass_their_marks():
    rng = np.random.default_rng(4)
    keys, n = np.sort(rng.integers(0, 2**64, 40_000, np.uint64)), rng.integers(1, 9, 40_000)
    packed = language_model._deal(keys, 3, {"key": keys, "n": n})
    assert (language_model._packed(packed["key"], np.uint64) == keys).all() and (language_model._packed(packed["n"], np.int64) == n).all()
    assert sum(len(pa.compress(x, "lz4", asbytes=True)) for x in packed["key"].to_pylist()) < 0.9 * keys.nbytes
    size = 12  # about 10 keys share a slot
    slots = language_model._slots(keys, size)
    marks = language_model._gathered(type("Rows", (), {"toArrow": lambda self: slots})(), size)
    others = rng.integers(0, 2**64, 100_000, np.uint64)
    assert language_model._marked(marks, keys).all() and language_model._marked(marks, others).mean() < 0.1


def test_repeated_passage_is_learned_however_large_the_corpus(spark):
    passage = spark.createDataFrame([(i, "eight bold cats drew fine green hats in june") for i in range(8)], "doc_id long, text string")
    for n in (10, 1200):
        texts = passage.select("text").union(spark.range(n).select(F.expr("repeat('some other words follow ', 250)")))
        tree = language_model.learn(texts, cut(language_model.word_counts(texts)))
        row = language_model.score(passage, tree).first()
        assert row.score > 0.3 * row.base_score


def test_secrets_by_form_and_by_entropy(odd):
    """Credentials here are made up for the test."""
    allow = re.compile("|".join(f"(?:{x})" for x in secrets.ALLOW))
    kinds = lambda t: [(secrets.KINDS[k], t[a:b]) for a, k, b in secrets.scan(t, allow)]
    assert kinds('é PassWord = "hunter42" secret=no') == [("assign", 'PassWord = "hunter42')]
    assert kinds("secret=token:abcdefgh") == []  # the first match takes the second name as its value
    assert kinds("AKIA" + "Q7" * 8) == [("access", "AKIA" + "Q7" * 8)] and kinds("AKIA" + "Q" * 15) == []
    assert [k for k, _ in kinds("id 9fK2mQ7xV4bT8nR3wZ6yL1pD")] == ["entropy"]
    assert kinds("internationalisation-of-everything 123e4567-e89b-12d3-a456-426614174000 zzzzzzzzzzzzzzzzzzzzzzzz1Z") == []
    for key in ("qzkfjxwmplbtvhgdrncsyeuoaikwqzjxbmtfhvpd", "qzkfjxwmplbtvhgdrncsyeuo1234", "ab12-cd34-ef56-gh78-ij90"):
        assert kinds(f"see {key} there") == [("entropy", key)]
    assert kinds("MAXIMUM_DEPTH_OF_NESTED_QUERIES python3-library-for-quick-jobs abcdefghijklmnopqrstuvwxyz") == []
    plain = "ab12cd" * 5
    window = [plain[i : i + 8] for i in range(len(plain) - 7)]
    entropy = lambda w: -sum(w.count(c) / 8 * np.log2(w.count(c) / 8) for c in set(w))
    assert secrets.peak_entropy(plain, 8) == pytest.approx(max(map(entropy, window)))
    dirty = odd.withColumn("text", F.concat(F.lit("é token: abc123xyz!"), "text")).withColumn("secrets", F.lit(1))
    assert {r.text[:11] for r in secrets.redact(dirty).collect() if r.text} == {"é [SECRET]!"}


def test_main_text_leaves_out_everything_around_the_article(spark):
    body = ["A title", "First, a paragraph with <signs> & more than enough words, to be counted.", "Short.", "One", "Two",
            "Another paragraph follows here, with commas, and an end."]
    extra = "<p>Extra words, many of them, that belong to something else, not to the article.</p>"
    for wrap in ("article", "div class='post'", "main", "div"):
        page = (f"<html><head><title>t</title><script>x='</p>'</script></head><body><nav>{extra}</nav><header>{extra}</header>"
                f"<div class='cookie-notice'>{extra}</div><{wrap}><h1>{body[0]}</h1><p>{escape(body[1])}<p><b>Short.<br></p>"
                f"<ul><li>One<li>Two</ul><p>{body[5]}</p><div id=comments>{extra}</div></{wrap.split()[0]}>"
                f"<aside>{extra}</aside><form>{extra}</form><div class=\"ad\">{extra}</div><footer>{extra}</foot")
        assert html.main_text(page) == "\n".join(body)
    pages = spark.createDataFrame([(None,), ("",), ("just text &amp; no tags",), ("<p>cut off <a href='",)], "html string")
    assert [r.main_text for r in html.extract(pages).collect()] == ["", "", "just text & no tags", "cut off"]


def test_toxicity_sees_through_disguises_and_spares_exceptions(spark):
    lexicon = toxicity.Lexicon({toxicity.fold("clown").strip(): 6.0}, ("clown fish",), -4.0, 4.0)
    texts = ["you clown", "you Сl0wn!", "clowns everywhere", "a clown fish", "a crown", "", None]
    rows = toxicity.score(spark.createDataFrame([(t,) for t in texts], "text string"), lexicon).collect()
    assert [r.toxicity > 0.5 for r in rows] == [True, True, True, False, False, False, False]


def labelled(spark, sf, fold):
    docs, labels = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "labels"))
    rows = docs.join(labels.withColumnRenamed("quality", "good"), "doc_id")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(fold)) == 0
    return rows.filter(~held), rows.filter(held)


def test_held_out_accuracy_of_both_classifiers(spark, data_dir):
    train, rest = labelled(spark, f"{data_dir}/sf0.1", 4)
    right = lambda df, score, label: df.agg(F.avg(((F.col(score) >= 0.5) == (F.col(label) == 1)).cast("int"))).first()[0]
    assert right(toxicity.score(rest, toxicity.learn(train)), "toxicity", "toxic") > 0.97
    assert right(quality.score(rest, quality.train(train, label="good")), "quality", "good") > 0.97
    assert toxicity.learn(train.limit(0)).weights == {}
    assert quality.score(rest.limit(2), quality.train(train.limit(0), label="good")).first().quality == 0.5


def test_pairwise_sum_equals_all_pairs():
    rng = np.random.default_rng(4)
    m = quality.Machine(0.3, rng.normal(size=9), rng.normal(size=(9, 3)))
    i, x = np.array([1, 4, 7, 8]), rng.normal(size=4)
    pairs = sum(m.factors[i[a]] @ m.factors[i[b]] * x[a] * x[b] for a in range(4) for b in range(a))
    assert m.margins(i, x, np.array([4]))[0] == pytest.approx(0.3 + m.linear[i] @ x + pairs)


def test_smallest_keeps_the_rows_with_the_smallest_hashes(spark):
    ids = spark.range(50)
    found = {r.id for r in smallest(ids, 7, "id").collect()}
    assert found == {r.id for r in ids.orderBy(F.xxhash64("id")).limit(7).collect()}
    assert smallest(ids.filter("id < 0"), 7, "id").count() == 0


def test_short_sections_beside_a_long_one_are_kept():
    long = "".join(f"<p>Part {i} of the story, told at length, with many turns, goes on and on until it ends.</p>" for i in range(12))
    for tag in ("section", "div"):
        page = (f"<body><{tag}><h2>First</h2>{long}</{tag}><{tag}><h2>Last</h2><p>In the end, all went home.</p></{tag}>"
                f"<{tag}><a href='/a'>More stories to read.</a> <a href='/b'>And more.</a></{tag}></body>")
        text = html.main_text(page).split("\n")
        assert text[0] == "First" and text[-2:] == ["Last", "In the end, all went home."]
