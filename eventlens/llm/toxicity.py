"""Toxicity by a weighted lexicon, matched after look-alike letters and digits are folded.

Lexicon entries are word beginnings, so inflected forms count too. Weights, entries and the scale
of the score are learned from labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import category, normalize

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from eventlens.llm.rows import add_columns, sample, smallest

#: Letters that look like Latin ones: capitals by their own look, then small letters of other scripts, then
#: Latin letters with strokes. Digits are read as letters; one, capital i and l look alike, so all of
#: them become i, in the lexicon too.
CAPITALS = dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧАВЕКМНОРСТУХІЈЅ", "abezhikmnoptyxabekmhopctyxijs"))
HOMOGLYPHS = dict(zip("авекмнорстухіјѕԁԛԝһӏαβγεηικμνορστυχωıłøđħŧɡɑ", "abekmhopctyxijsdqwhiabyenikuvopotuxwiiodhtga"))
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "l": "i"}

#: Phrases in which a listed word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pathetic fallacy")

#: Lengths of the word beginnings considered, and bounds of what the lexicon may hold.
STEMS = range(3, 11)
MAX_CANDIDATES = 50_000
#: Labelled documents that the lexicon is learned from, and those used to fit the scale of the score.
MAX_ROWS = 20_000
MAX_CALIBRATION = 4_000


class _Fold(dict):
    """Translation table filled as characters occur; signs and white space become a space.

    Wide, bold and other styled letters become plain ones; accents and invisible characters go.
    """

    def __missing__(self, code: int) -> str:
        plain = normalize("NFKD", CAPITALS.get(chr(code), chr(code))).lower()
        kept = [HOMOGLYPHS.get(c, c) for c in plain if category(c) not in ("Mn", "Me", "Cf")]
        self[code] = out = "".join(DIGITS.get(c, c) if c.isalnum() else " " for c in kept)
        return out


_FOLD = _Fold()


def fold(text: str) -> str:
    """Folded words with one space around each."""
    return f" {' '.join(text.translate(_FOLD).split())} "


@dataclass
class Lexicon:
    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    offset: float = -4.0
    slope: float = 4.0


class Matcher:
    def __init__(self, lexicon: Lexicon):
        self.automaton = ahocorasick.Automaton()
        for stem, weight in lexicon.weights.items():
            self.automaton.add_word(f" {stem}", (len(stem), weight))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(fold(phrase), (len(fold(phrase)) - 1, 0.0))
        self.ready = len(self.automaton) > 0
        if self.ready:
            self.automaton.make_automaton()

    def density(self, text: str) -> float:
        """Weights of all listed words outside exception phrases, by the logarithm of the length.

        Of the entries that begin one word, only the longest counts.
        """
        folded = fold(text)
        best: dict[int, tuple[int, float]] = {}
        excepted = []
        for end, (size, weight) in self.automaton.iter(folded) if self.ready else ():
            start = end - size
            if weight == 0:
                excepted.append((start, end))
            else:
                best[start] = max(best.get(start, (0, 0.0)), (size, weight))
        excepted.sort(reverse=True)
        total, covered = 0.0, -1
        for start in sorted(best):
            while excepted and excepted[-1][0] <= start:
                covered = max(covered, excepted.pop()[1])
            total += best[start][1] * (start >= covered)
        return total / math.log(8 + folded.count(" "))


def score(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """docs with toxicity, from 0 to 1; a null or empty text gets the score of a text without listed words."""

    def prepare():
        matcher = Matcher(lexicon)

        def compute(values: pa.Array) -> list:
            x = np.array([matcher.density(t or "") for t in values.to_pylist()])
            return [pa.array(1 / (1 + np.exp(-(lexicon.offset + lexicon.slope * x))))]

        return compute

    return add_columns(docs, text, [StructField("toxicity", DoubleType())], prepare)


def learn(labelled: DataFrame, text: str = "text", label: str = "toxic",
          exceptions: tuple[str, ...] = EXCEPTIONS, key: str = "doc_id", max_rows: int = MAX_ROWS) -> Lexicon:
    """Lexicon from max_rows labelled documents, chosen by the hash of their key.

    Rows without a label don't count; a null text counts as empty.

    A word beginning enters if it occurs in 1% of the toxic texts at least and 20 times as often
    as in the others. Its weight is the logarithm of that ratio. Among beginnings of the same words, the
    longest one counts. Words that begin like an entry but occur in harmless texts are exceptions.
    """
    labelled = smallest(labelled.filter(F.col(label).isNotNull()), max_rows, key)
    rows = labelled.select(F.coalesce(text, F.lit("")).alias(text), F.col(label).cast("int").alias("label"), key)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            texts = [0, 0]
            for x, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[y > 0].update(set(fold(x).split()))
                texts[y > 0] += 1
            words = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array([*words, ""]), pa.array([*(seen[0][w] for w in words), texts[0]], pa.int64()),
                 pa.array([*(seen[1][w] for w in words), texts[1]], pa.int64())], ["word", "clean", "toxic"])

    words = rows.select(text, "label").mapInArrow(count, "word string, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).cache()
    try:
        totals = words.filter("word = ''").first()
        if not totals or not totals.toxic or not totals.clean:
            return Lexicon({}, exceptions)
        ratio = F.log((F.col("toxic") + 0.5) / (totals.toxic + 1)) - F.log((F.col("clean") + 0.5) / (totals.clean + 1))
        stems = words.filter("word <> ''").select(F.explode(F.array_distinct(F.array(
            *(F.substring("word", 1, n) for n in STEMS)))).alias("stem"), "clean", "toxic")
        stems = stems.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        listed = stems.filter((F.col("toxic") >= max(3.0, 0.01 * totals.toxic)) & (F.length("stem") >= STEMS[0])).select(
            "stem", "toxic", ratio.alias("weight")).filter(F.col("weight") >= math.log(20))
        found = {r.stem: (r.toxic, r.weight) for r in listed.orderBy(F.desc("toxic"), "stem").limit(MAX_CANDIDATES).collect()}
        weights = choose_stems(found)
        harmless: tuple[str, ...] = ()
        if weights:
            begins = F.substring("word", 1, STEMS[0]).isin(*{s[: STEMS[0]] for s in weights})
            usual = words.filter(begins & (F.col("clean") >= 3) & (ratio < 0)).orderBy(F.desc("clean"), "word")
            harmless = tuple(r.word for r in usual.limit(MAX_CANDIDATES).collect()
                             if any(r.word.startswith(s) for s in weights))
    finally:
        words.unpersist()
    return calibrate(sample(rows, MAX_CALIBRATION, key), text, Lexicon(weights, exceptions + harmless))


def choose_stems(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """One entry per family of beginnings: the shortest, lengthened while it keeps nearly all occurrences."""
    weights = {}
    for stem in sorted(found, key=lambda s: (len(s), s)):
        if any(stem[:n] in found for n in range(1, len(stem))):
            continue
        while longer := [s for s in found if len(s) == len(stem) + 1 and s.startswith(stem)
                         and found[s][0] >= 0.9 * found[stem][0]]:
            stem = longer[0]
        weights[stem] = found[stem][1]
    return weights


def calibrate(rows: DataFrame, text: str, lexicon: Lexicon) -> Lexicon:
    """The logistic scale that fits the labels of a bounded sample of documents."""
    plain = Lexicon(lexicon.weights, lexicon.exceptions, 0.0, 1.0)
    data = [(r.toxicity, r.label) for r in score(rows, plain, text).select("toxicity", "label").collect()]
    p, y = np.array(data).T if data else (np.zeros(0), np.zeros(0))
    x = np.log(np.clip(p, 1e-9, 1 - 1e-9) / (1 - np.clip(p, 1e-9, 1 - 1e-9)))
    if len(set(y)) < 2:
        return lexicon
    a, b = lexicon.offset, lexicon.slope
    design = np.c_[np.ones(len(x)), x]
    for _ in range(50):  # Newton steps on the log likelihood, slightly damped
        q = 1 / (1 + np.exp(-np.clip(a + b * x, -30, 30)))
        slope = design.T @ (y - q) - 0.01 * np.array([a, b])
        bend = (design * (q * (1 - q))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.clip(np.linalg.solve(bend, slope), -1, 1)
        a, b = a + step[0], b + step[1]
    return Lexicon(lexicon.weights, lexicon.exceptions, float(a), float(max(b, 0.0)))
