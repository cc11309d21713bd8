"""Byte-level BPE: texts to token ids by a file of ranked byte strings, and back.

A piece of text is merged with a segment tree over its byte positions. Each leaf holds the rank of
the pair that starts there (with the position, so ties go left), so the root is the next merge;
a merge changes three leaves and the nodes above them. All distinct pieces of one length class are
merged side by side in arrays.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from eventlens.llm.rows import Codes, add_columns, spread, text_or_empty

#: How a text is split before merging: contractions, then letters, digits or signs after one
#: optional space, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode white space. No match of PATTERN runs on from a visible character into white space, so
#: a text falls apart before each run of it, and each distinct unit is encoded once a chunk.
_SPACE = r"\t-\r \x85\xa0  -     　"
_UNIT = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_PIECE = regex.compile(PATTERN.replace(r"^\s", f"^{_SPACE}").replace(r"\s", f"[{_SPACE}]").replace(r"\S", f"[^{_SPACE}]"))

#: Distinct units remembered by an encoder, and array cells merged side by side.
MAX_UNITS = 700_000
CELLS = 1 << 16

_NONE = np.int64(1) << 62


class Vocabulary:
    """Ranked byte strings, whose ranks are the ids, with the table of pairs that merge."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        size = max(ranks.values()) + 1
        self.tokens: list[bytes] = [b""] * size
        for token, i in ranks.items():
            self.tokens[i] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pairs = np.array([p for p, _ in pairs] or [-2], np.int64)
        self.merged = np.array([r for _, r in pairs] or [0], np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair joined, _NONE where it is no token or a side is missing (-1)."""
        key = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], _NONE)


@lru_cache(maxsize=2)
def parse_ranks(data: bytes) -> Vocabulary:
    """From lines of base64 text and rank."""
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())})


def merge_pieces(pieces: list[bytes], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces one after another, and how many each piece has."""
    out: list = [None] * len(pieces)
    classes: dict[int, list[int]] = {}
    for i, piece in enumerate(pieces):
        if (whole := v.ranks.get(piece)) is not None:
            out[i] = (whole,)
        else:
            classes.setdefault(1 << len(piece).bit_length(), []).append(i)
    for width, members in classes.items():
        step = max(1, CELLS // width)
        for k in range(0, len(members), step):
            some = members[k : k + step]
            for i, ids in zip(some, _merge([pieces[i] for i in some], width, v)):
                out[i] = ids
    lengths = np.fromiter(map(len, out), np.int64, len(out))
    return np.fromiter((x for ids in out for x in ids), np.int64, int(lengths.sum())), lengths


def _merge(pieces: list[bytes], width: int, v: Vocabulary) -> list[list[int]]:
    """Merges pieces shorter than width (a power of two); the last position stays empty."""
    n, end = len(pieces), width - 1
    lengths = np.fromiter(map(len, pieces), np.int64, n)
    inside = np.arange(width) < lengths[:, None]
    token = np.full((n, width), -1, np.int64)
    token[inside] = v.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.where(np.arange(1, width + 1) < lengths[:, None], np.arange(1, width + 1), end)
    before = np.tile(np.r_[end, np.arange(width - 1)], (n, 1))
    tree = np.full((n, 2 * width), _NONE)
    rank = v.pair_ranks(token[:, :-1], token[:, 1:])
    tree[:, width:-1] = np.where(rank < _NONE, rank * width + np.arange(end), _NONE)
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    token, after, before, tree = token.ravel(), after.ravel(), before.ravel(), tree.ravel()
    live = np.flatnonzero(tree[1 :: 2 * width] < _NONE)
    while len(live):
        row, nodes = live * width, live * 2 * width
        top = tree[nodes + 1]
        at, joined = top % width, top // width
        gone = after[row + at]
        right, left = after[row + gone], before[row + at]
        token[row + at], token[row + gone] = joined, -1
        after[row + at], before[row + right] = right, at
        token[row + end] = -1
        own, prior = v.pair_ranks(joined, token[row + right]), v.pair_ranks(token[row + left], joined)
        leaf = np.concatenate([gone, at, left]) + width
        base = np.concatenate([nodes, nodes, nodes])
        # The empty last position is written last-but-harmlessly: its pair is never a token.
        tree[base + leaf] = np.concatenate([np.full(len(live), _NONE), np.where(own < _NONE, own * width + at, _NONE),
                                            np.where(prior < _NONE, prior * width + left, _NONE)])
        while leaf[0] > 1:
            leaf = leaf >> 1
            tree[base + leaf] = np.minimum(tree[base + 2 * leaf], tree[base + 2 * leaf + 1])
        live = live[tree[nodes + 1] < _NONE]
    kept = token >= 0
    counts = kept.reshape(n, width).sum(1)
    flat = token[kept].tolist()
    ends = np.cumsum(counts).tolist()
    return [flat[a:b] for a, b in zip([0, *ends[:-1]], ends)]


class Encoder:
    """Encodes texts, keeping the ids of the units met before (as many as MAX_UNITS at a time)."""

    def __init__(self, v: Vocabulary):
        self.v = v
        self.forget()

    def forget(self) -> None:
        self.units, self.ids, self.lengths = Codes(), np.empty(0, np.int64), np.empty(0, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has."""
        if len(self.units) > MAX_UNITS:
            self.forget()
        coded = [np.fromiter(map(self.units.__getitem__, _UNIT.findall(t)), np.int64) for t in texts]
        self.learn(list(islice(self.units, len(self.lengths), None)))
        counts = np.array([int(self.lengths[c].sum()) for c in coded], np.int64)
        starts = np.cumsum(self.lengths) - self.lengths
        return spread(np.concatenate([*coded, np.empty(0, np.int64)]), starts, self.lengths, self.ids), counts

    def learn(self, units: list[str]) -> None:
        pieces = Codes()
        split = [[pieces[p] for p in _PIECE.findall(u)] for u in units]
        ids, n_ids = merge_pieces([p.encode("utf-8") for p in pieces], self.v)
        of_units = np.fromiter(chain.from_iterable(split), np.int64)
        sums = np.r_[0, np.cumsum(n_ids[of_units])]
        ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
        self.ids = np.concatenate([self.ids, spread(of_units, np.cumsum(n_ids) - n_ids, n_ids, ids)])
        self.lengths = np.concatenate([self.lengths, np.diff(sums[np.r_[0, ends]])])


@lru_cache(maxsize=1)
def encoder(data: bytes) -> Encoder:
    """One for all tasks that a worker process runs with this vocabulary."""
    return Encoder(parse_ranks(data))


def encode(docs: DataFrame, vocabulary: bytes, text: str = "text", to: str = "token_ids") -> DataFrame:
    """docs with the ids of each whole text, as a list of integers.

    vocabulary: the content of a file of base64 byte strings and ranks; every single byte must be
    in it. Strings of special tokens are ordinary text. A null or empty text has no tokens.
    """

    def prepare():
        run = encoder(vocabulary)

        def compute(values: pa.Array) -> list:
            ids, counts = run(text_or_empty(values))
            return [pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)),
                                             pa.array(ids.astype(np.int32)))]

        return compute

    return add_columns(docs, text, [StructField(to, ArrayType(IntegerType()))], prepare)


def decode(docs: DataFrame, vocabulary: bytes, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """docs with the bytes that each list of ids stands for; none for an empty or null list."""

    def prepare():
        v = parse_ranks(vocabulary)

        def compute(values: pa.Array) -> list:
            flat = values.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(values.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            return [pa.array([spread(flat[a:b], v.starts, v.lengths, v.flat).tobytes()
                              for a, b in zip([0, *ends[:-1]], ends)], pa.binary())]

        return compute

    return add_columns(docs, ids, [StructField(to, BinaryType())], prepare)
