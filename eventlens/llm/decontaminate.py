"""Benchmark passages in documents, found by one automaton over all test questions and answers."""

from __future__ import annotations

import re
from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from eventlens.llm.rows import add_columns

#: Letters A-Z become lower case; ASCII signs and white space end a word.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Text of test items that one automaton may hold; more items are searched for in further passes.
MAX_PATTERN_BYTES = 16 << 20

SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(_FOLD).split()


def windows(item_words: list[bytes], size: int) -> list[list[bytes]]:
    """All runs of `size` words; a shorter item is one run, one without words has none."""
    if not item_words:
        return []
    return [item_words[i : i + size] for i in range(max(1, len(item_words) - size + 1))]


class Automaton:
    """Windows of items, matched on whole words: texts and windows have one space around each word."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        owners: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            for w in windows(words(text), size):
                owners[b" %b " % b" ".join(w)].add(item)
        self.found = ahocorasick.Automaton()
        self.items = [sorted(x) for x in owners.values()]
        self.lengths = np.array([w.count(b" ") - 1 for w in owners], np.int64)
        for i, w in enumerate(owners):
            self.found.add_word(w.decode("latin-1"), i)
        if owners:
            self.found.make_automaton()

    def search(self, text_words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurring window, and the items whose windows occur."""
        line = b" %b " % b" ".join(text_words)
        matches = list(self.found.iter(line.decode("latin-1"))) if self.items else []
        if not matches:
            return np.zeros(0, bool), set()
        ends, which = np.array(matches).T
        stop = np.searchsorted(np.flatnonzero(np.frombuffer(line, np.uint8) == 32), ends)
        edges = np.zeros(len(text_words) + 1, np.int64)
        np.add.at(edges, stop - self.lengths[which], 1)
        np.add.at(edges, stop, -1)
        return np.cumsum(edges)[:-1] > 0, {i for w in np.unique(which) for i in self.items[w]}


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = 10,
                  max_pattern_bytes: int = MAX_PATTERN_BYTES) -> DataFrame:
    """docs with n_words, n_hit, items (ids as sorted strings) and passages (start, end) in the text.

    A word is hit if it lies in any occurrence of `window` consecutive words of a test item, or of
    a whole shorter item. Passages are runs of hit words, in code points, end exclusive. A null or
    empty text, or an empty benchmark, has no hits; items with a null id are matched under "".
    Test items are read block by block: each block's size is bounded, and a benchmark larger than
    one block makes further passes over the documents.
    """
    source = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("i"), F.col(item_text).alias("t"))
    size = source.agg(F.coalesce(F.sum(F.octet_length("t")), F.lit(0))).first()[0] * window
    blocks = int(size // max_pattern_bytes) + 1
    out = docs
    for k in range(blocks):
        block = [(r.i, r.t) for r in source.filter(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == k).collect()]
        out = _scan(out, block, text, window, first=k == 0)
    return out


def _scan(docs: DataFrame, items: list[tuple[str, str]], text: str, window: int, first: bool) -> DataFrame:
    made = [StructField("n_words", LongType()), StructField("n_hit", LongType()),
            StructField("items", ArrayType(StringType())), StructField("passages", ArrayType(SPAN))]

    def prepare():
        automaton = Automaton(items, window)

        def compute(values: pa.Array) -> list:
            rows = [_passages(x or "", automaton) for x in values.to_pylist()]
            return [list(c) for c in zip(*rows)]

        return compute

    if first:
        return add_columns(docs, text, made, prepare)
    old = {f.name: f"__earlier_{f.name}" for f in made}
    both = add_columns(docs.withColumnsRenamed(old), text, made, prepare)
    merged = both.withColumns({
        "items": F.array_sort(F.array_union("items", old["items"])),
        "passages": _union("passages", old["passages"])}).drop(old["n_words"], old["items"], old["passages"])
    # Hit words are counted again over the joined passages, as blocks may hit the same words.
    return merged.withColumn("n_hit", F.when(F.size("passages") == 0, F.lit(0)).otherwise(
        F.expr(f"aggregate(passages, 0L, (n, p) -> n + regexp_count(substring(`{text}`, p.start + 1, p.end - p.start), "
               r"'[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+'))"))).drop(old["n_hit"])


def _union(a: str, b: str):
    """Overlapping spans of both columns become one."""
    return F.expr(f"""aggregate(array_sort(concat({a}, {b})), cast(array() AS array<struct<start:int,end:int>>),
        (done, p) -> CASE WHEN size(done) > 0 AND p.start <= element_at(done, -1).end
            THEN concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                 'end', greatest(element_at(done, -1).end, p.end))))
            ELSE concat(done, array(p)) END)""")


def _passages(text: str, automaton: Automaton) -> tuple[int, int, list[str], list[dict]]:
    own = words(text)
    hit, items = automaton.search(own)
    if not items:
        return len(own), 0, [], []
    spans = [m.span() for m in _WORD.finditer(text)]
    turns = np.flatnonzero(np.diff(np.r_[False, hit, False]))
    return len(own), int(hit.sum()), sorted(items), [
        {"start": spans[a][0], "end": spans[b - 1][1]} for a, b in zip(turns[::2], turns[1::2])]
