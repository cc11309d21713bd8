"""Importance resampling: draws the documents of a corpus that look most like a target set.

Texts are compared by hashed features: runs of 1 to 3 words. Texts repeat many lines, so a text is
cut at its newlines, the features inside a line are counted once per distinct line and multiplied
by how often the line occurs, and the features that run across lines are added separately.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from eventlens.llm.rows import add_columns, chunks, cut, numbered

BUCKETS = 10_000
#: Most words in one feature.
LONGEST = 3
MIN_WORDS = 20

#: Lower-cases A-Z and turns all ASCII signs but newlines and letters or digits into spaces.
_PLAIN = bytes(ord(chr(c).lower()) if chr(c).isalnum() or c > 127 or c == 10 else 32 for c in range(128)) + bytes(range(128, 256))


@cache
def _shifts() -> np.ndarray:
    """[j, k, b]: what byte k of a CRC-32, with value b, adds to it once 2**j zero bytes follow."""
    one = np.array([(zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0")) for b in range(256)], np.uint32)
    step = lambda c: c >> np.uint32(8) ^ one[c & np.uint32(255)]
    tables = [np.stack([step(np.arange(256, dtype=np.uint32) << np.uint32(8 * k)) for k in range(4)])]
    while len(tables) < 32:
        tables.append(_shifted(tables[-1], tables[-1]))
    return np.stack(tables)


def _shifted(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (table[0][crc & 255] ^ table[1][crc >> np.uint32(8) & 255] ^ table[2][crc >> np.uint32(16) & 255] ^ table[3][crc >> np.uint32(24)])


def join_crc(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of joined byte strings, from those of both parts and the length of the second."""
    first, tables, j = first.copy(), _shifts(), 0
    while (size >> j).any():
        at = np.flatnonzero(size >> j & 1)
        first[at] = _shifted(tables[j], first[at])
        j += 1
    return first ^ second


def plain(values: pa.Array) -> pa.Array:
    """The texts with words in lower case, parted by spaces and newlines only; nulls become empty."""
    values = pc.fill_null(values, "")
    if not len(values):
        return values
    ends = np.frombuffer(values.buffers()[1], np.int32)[values.offset :][: len(values) + 1]
    data = (values.buffers()[2] or pa.py_buffer(b""))[int(ends[0]) : int(ends[-1])].to_pybytes().translate(_PLAIN)
    return pa.StringArray.from_buffers(len(values), pa.py_buffer(ends - ends[0]), pa.py_buffer(data))


@dataclass
class Words:
    """The words of some texts in a row: CRC-32 with and without a space after it, length, and the text each is in."""

    crc: np.ndarray
    spaced: np.ndarray
    size: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        lists = pc.ascii_split_whitespace(texts)
        flat = lists.flatten()
        full = pc.greater(pc.binary_length(flat), 0)
        owner = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy(zero_copy_only=False))
        coded = flat.filter(full).dictionary_encode()
        codes, words = coded.indices.to_numpy(zero_copy_only=False), [w.encode() for w in coded.dictionary.to_pylist()]
        made = lambda f, kind: np.fromiter(map(f, words), kind, len(words))[codes]
        return cls(made(zlib.crc32, np.uint32), made(lambda w: zlib.crc32(w + b" "), np.uint32), made(len, np.int64),
                   owner[full.to_numpy(zero_copy_only=False)])

    def buckets(self, at: np.ndarray, words: int) -> np.ndarray:
        """Buckets of the features of so many words that end at the given places."""
        if words == 1:
            return self.crc[at] % BUCKETS
        so_far = self.spaced[at - words + 1]
        for back in range(words - 2, 0, -1):
            so_far = join_crc(so_far, self.spaced[at - back], self.size[at - back] + 1)
        return join_crc(so_far, self.crc[at], self.size[at]) % BUCKETS


def _inside(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, buckets) of the features inside one text each, by number of words."""
    for k in range(1, LONGEST + 1):
        at = np.flatnonzero(words.owner[k - 1 :] == words.owner[: len(words.owner) - k + 1]) + k - 1
        yield at, words.buckets(at, k)


def _across(words: Words, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same for features across lines, the owners of the words, within one text."""
    own = text[words.owner]
    for k in range(2, LONGEST + 1):
        a, b = slice(k - 1, None), slice(0, len(own) - k + 1)
        at = np.flatnonzero((words.owner[a] != words.owner[b]) & (own[a] == own[b])) + k - 1
        yield at, words.buckets(at, k)


def _lines(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of the texts, and the text each is in."""
    lists = pc.split_pattern(plain(values), "\n")
    return lists.flatten(), np.repeat(np.arange(len(values)), lists.value_lengths().to_numpy(zero_copy_only=False))


def feature_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Features per bucket over all texts."""

    def cut_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, 0):
                lines, own = _lines(part.column(0))
                crossing = np.zeros(BUCKETS, np.int64)
                for _, buckets in _across(Words.of(lines), own):
                    crossing += np.bincount(buckets, minlength=BUCKETS)
                found, seen = lines.value_counts(), np.flatnonzero(crossing)
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([found.field("values"), pa.nulls(len(seen), pa.string())]),
                     pa.concat_arrays([pa.nulls(len(found), pa.int64()), pa.array(seen)]),
                     pa.concat_arrays([found.field("counts"), pa.array(crossing[seen])])], ["line", "bucket", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in chunks(batch, 0):
                n, crossing = part.column(2).to_numpy(), part.column(1).is_valid().to_numpy(zero_copy_only=False)
                np.add.at(total, part.column(1).drop_null().to_numpy(), n[crossing])
                words = Words.of(pc.fill_null(part.column(0), ""))
                for at, buckets in _inside(words):
                    np.add.at(total, buckets, n[words.owner[at]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    lines = texts.select(text).mapInArrow(cut_lines, "line string, bucket long, n long").groupBy("line", "bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for r in lines.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the natural logarithm of how much more frequent it is in the target, rounded down."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """docs with n_words and weight, the sum of the gains of all features of a text; both 0 without words."""

    def compute(values: pa.Array) -> list:
        lines, own = _lines(values)
        coded = lines.dictionary_encode()
        words, codes = Words.of(coded.dictionary), coded.indices.to_numpy()
        worth = np.zeros(len(coded.dictionary), np.int64)
        for at, buckets in _inside(words):
            np.add.at(worth, words.owner[at], gains[buckets])
        size, total = np.bincount(words.owner, minlength=len(worth)), np.zeros(len(values), np.int64)
        count = total.copy()
        np.add.at(total, own, worth[codes])
        np.add.at(count, own, size[codes])
        every = Words.of(lines)
        for at, buckets in _across(every, own):
            np.add.at(total, own[every.owner[at]], gains[buckets])
        return [count, total]

    return add_columns(docs, text, [StructField("n_words", LongType()), StructField("weight", LongType())], lambda: compute)


def noise(id: str | Column, seed: int) -> Column:
    """1000 times a draw from the Gumbel distribution, rounded down; always the same for an id and a seed."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit("")))
    part = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((part + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, n_words, weight, score and rank; rank is null if it isn't drawn.

    Drawn without replacement are `percent` of the documents of MIN_WORDS words or more, with a chance
    that grows with weight: those of the highest score, weight plus noise; ties go to the smaller id.
    Null or empty texts have weight 0. Rows with equal ids are each scored and ranked.
    """
    worth = gains(feature_counts(docs, text), feature_counts(target, text))
    scored = weigh(docs.select(id, text), worth, text).select(id, "n_words", "weight")
    scored = cut(scored.withColumn("score", F.col("weight") + noise(id, seed)))
    long = F.col("n_words") >= MIN_WORDS
    ranked = numbered(scored.filter(long).withColumn("all", F.lit(0)), ["all"], [F.desc("score"), F.asc(id)])
    rank = F.when(F.col("at") < F.floor(F.col("of") * percent / 100), F.col("at") + 1)
    return ranked.select(*scored.columns, rank.alias("rank")).union(scored.filter(~long).select("*", F.lit(None).cast("long")))
