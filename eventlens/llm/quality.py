"""Document quality by a factorisation machine over hashed words, structure statistics and length.

Features interact in pairs through low-rank vectors; the sum over all pairs comes from the square
of sums less the sum of squares, so scoring takes time linear in a document's features.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField

from eventlens.llm.rows import add_columns, sample

WORD_BUCKETS = 1 << 13
#: Each statistic is a number from 0 to 1, spread over this many soft steps.
STEPS = 12
STATISTICS = ("upper", "digits", "signs", "bars", "marks", "repeated", "distinct", "word_length", "line_length",
              "words", "characters", "bytes_above_ascii")
FEATURES = WORD_BUCKETS + STEPS * len(STATISTICS)
#: Labelled documents that training reads at most.
MAX_ROWS = 8_000


@dataclass
class Machine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, index: np.ndarray, value: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log odds of documents whose features lie one after another; each document has some."""
        starts = np.r_[0, ends[:-1]]
        x = self.factors[index] * value[:, None]
        sums = np.add.reduceat(x, starts, axis=0)
        squares = np.add.reduceat((x * x).sum(1), starts)
        return self.bias + np.add.reduceat(self.linear[index] * value, starts) + 0.5 * ((sums**2).sum(1) - squares)


def statistics(data: bytes, words: list[bytes]) -> list[float]:
    """The numbers named in STATISTICS, of a whole text."""
    n, w = max(1, len(data)), max(1, len(words))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = lambda *codes: float(sum(counts[c] for c in codes)) / w
    return [
        float(counts[65:91].sum()) / n * 2, float(counts[48:58].sum()) / n * 5, share(*b"#$%&*") / 3, share(*b"|") * 2,
        share(*b"!?"), sum(map(eq, words, words[1:])) / w * 2, len(set(words)) / w, n / w / 20,
        np.log1p(n / (1 + counts[10])) / 10, np.log1p(len(words)) / 12, np.log1p(len(data)) / 14,
        float(counts[128:].sum()) / n * 3]


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values: distinct words share a length of 1; each statistic has weight on two steps."""
    data = text.encode("utf-8")
    words = data.split()
    hashed = np.fromiter(map(crc32, set(data.lower().split())), np.int64) % WORD_BUCKETS
    at = np.clip(np.array(statistics(data, words)), 0, 1) * (STEPS - 1)
    low = np.minimum(at.astype(np.int64), STEPS - 2)
    step = WORD_BUCKETS + np.arange(len(at)) * STEPS + low
    index = np.concatenate([step, step + 1, hashed])
    value = np.concatenate([1 - (at - low), at - low, np.full(len(hashed), 1 / np.sqrt(max(1, len(hashed))))])
    return index, value


def score(docs: DataFrame, machine: Machine, text: str = "text") -> DataFrame:
    """docs with quality, from 0 to 1. Null texts count as empty, which have their structure only."""

    def prepare():
        def compute(values: pa.Array) -> list:
            rows = [features(x or "") for x in values.to_pylist()]
            margins = machine.margins(np.concatenate([i for i, _ in rows]), np.concatenate([v for _, v in rows]),
                                      np.cumsum([len(i) for i, _ in rows]))
            return [pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))]

        return compute

    return add_columns(docs, text, [StructField("quality", DoubleType())], prepare)


def train(labelled: DataFrame, text: str = "text", label: str = "quality", rank: int = 4, epochs: int = 12,
          max_rows: int = MAX_ROWS, seed: int = 7, key: str = "doc_id") -> Machine:
    """Machine fitted to at most max_rows labelled documents, chosen by the hash of their key.

    Spark computes the features where the documents are; only they come to the driver, and max_rows
    bounds them. Rows without a label don't count; without any rows every score is 0.5.
    """
    rows = sample(labelled.filter(F.col(label).isNotNull()), max_rows, key).select(text, F.col(label).cast("int").alias("label"))

    def prepare():
        def compute(values: pa.Array) -> list:
            found = [features(x or "") for x in values.to_pylist()]
            return [[i for i, _ in found], [v for _, v in found]]

        return compute

    made = add_columns(rows, text, [StructField("at", ArrayType(IntegerType())), StructField("x", ArrayType(FloatType()))], prepare)
    data = made.select("label", "at", "x").toArrow()
    rng = np.random.default_rng(seed)
    machine = Machine(0.0, np.zeros(FEATURES), rng.normal(0, 0.05, (FEATURES, rank)))
    if not data.num_rows:
        return Machine(0.0, machine.linear, np.zeros((FEATURES, rank)))
    y = data["label"].to_numpy()
    lists = data["at"].combine_chunks()
    index, value = lists.flatten().to_numpy(), data["x"].combine_chunks().flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    _fit(machine, y, index, value, np.r_[0, np.cumsum(lengths)], epochs, rng)
    return machine


def _fit(m: Machine, y: np.ndarray, index: np.ndarray, value: np.ndarray, ends: np.ndarray, epochs: int, rng) -> None:
    """AdaGrad over small batches on the logistic loss, with words held closer to zero than structure."""
    held = np.where(np.arange(FEATURES) < WORD_BUCKETS, 1e-3, 1e-5)
    seen_w, seen_v, seen_b, rate = np.full(FEATURES, 1e-2), np.full(m.factors.shape, 1e-2), 1e-2, 0.1
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 64)):
            n = ends[rows + 1] - ends[rows]
            stop = np.cumsum(n)
            at = np.repeat(ends[rows] - (stop - n), n) + np.arange(stop[-1])
            i, x, doc = index[at], value[at], np.repeat(np.arange(len(rows)), n)
            error = (1 / (1 + np.exp(-np.clip(m.margins(i, x, stop), -30, 30))) - y[rows]) / len(rows)
            used, place = np.unique(i, return_inverse=True)
            vx = m.factors[i] * x[:, None]
            sums = np.add.reduceat(vx, np.r_[0, stop[:-1]], axis=0)
            step = (error[doc] * x)[:, None] * (sums[doc] - vx)
            gw = np.bincount(place, error[doc] * x, len(used)) + held[used] * m.linear[used]
            gv = np.stack([np.bincount(place, c, len(used)) for c in step.T], 1) + held[used][:, None] * m.factors[used]
            seen_w[used] += gw**2
            seen_v[used] += gv**2
            seen_b += error.sum() ** 2
            m.linear[used] -= rate * gw / np.sqrt(seen_w[used])
            m.factors[used] -= rate * gv / np.sqrt(seen_v[used])
            m.bias -= rate * error.sum() / np.sqrt(seen_b)
