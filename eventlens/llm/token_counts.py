"""Token counts of the sections of documents, from one encoding of each whole document."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from eventlens.llm.bpe import PATTERN, parse_ranks
from eventlens.llm.rows import add_columns

SECTION = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()),
                      StructField("n_tokens", LongType()), StructField("n_crossing", LongType())])


@lru_cache(maxsize=1)
def _encoding(data: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    v = parse_ranks(data)
    return tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=v.ranks, special_tokens={}), v.lengths


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them cross one of its borders.

    A token that lies in several sections counts in the one that holds most of it, in the first of
    them on a tie. Each token counts once.
    """
    starts = np.r_[0, token_ends[:-1]]
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    crossing = np.flatnonzero(first != last)
    edges = np.r_[0, section_ends]
    for t in crossing:
        s = np.arange(first[t], last[t] + 1)
        held = np.minimum(edges[s + 1], token_ends[t]) - np.maximum(edges[s], starts[t])
        first[t] = s[np.argmax(held)]
    n = len(section_ends)
    return np.bincount(first, minlength=n), np.bincount(first[crossing], minlength=n)


def count_sections(docs: DataFrame, vocabulary: bytes, text: str = "text", section_end: str = r"\n",
                   to: str = "sections") -> DataFrame:
    """docs with the sections of each text: start and end in code points, n_tokens and n_crossing.

    A section ends after each match of section_end, and at the end of the text. The token counts
    add up to that of the whole text. A null or empty text has no sections.
    """
    ends = re.compile(section_end)

    def prepare():
        encoding, lengths = _encoding(vocabulary)

        def sections(text: str) -> list[dict]:
            cuts = [m.end() for m in ends.finditer(text) if 0 < m.end() < len(text)]
            cuts = np.array(sorted({*cuts, len(text)}), np.int64)
            data = np.frombuffer(text.encode("utf-8"), np.uint8)
            borders = cuts if len(data) == len(text) else np.r_[np.flatnonzero(data & 0xC0 != 0x80), len(data)][cuts]
            tokens, crossing = attribute(np.cumsum(lengths[encoding.encode_ordinary(text)]), borders)
            return [{"start": a, "end": b, "n_tokens": n, "n_crossing": x} for a, b, n, x in
                    zip([0, *cuts[:-1].tolist()], cuts.tolist(), tokens.tolist(), crossing.tolist())]

        return lambda values: [[sections(x) if x else [] for x in values.to_pylist()]]

    return add_columns(docs, text, [StructField(to, ArrayType(SECTION))], prepare)
