"""Language-model scores of texts by a probabilistic suffix tree over words.

The tree holds contexts of up to MAX_DEPTH words. A context is a state of its own only if the words
that follow it diverge enough from those that follow its shorter form. A word is scored by the
longest state that ends before it; words not listed there fall back to the next shorter state.

The tree is kept in tables, as it grows with the corpus. Words and sequences of words go by 64-bit
hashes. A score is a sum over all sequences in a text: each adds what it changes in the score that
its shorter forms give, so a single join of sequences with their weights scores all texts.

Sequences by far outnumber texts. They are shuffled as packed arrays, one per range of keys, and
counted or looked up in those, which takes far fewer bytes and less time than a row for each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventlens.llm.rows import chunks, cut, tidied

MAX_DEPTH = 3
#: Times a sequence has to occur to be listed after its context, whatever the size of the corpus.
LEAST = 2
#: Sequences with at least this share of all tokens are scored inside the tasks that read the texts,
#: all others by a join. So no key of the join is frequent, and each task gets 1 / share of each length at most.
HOT_SHARE = 2e-6
#: Taken off each count, for words not yet seen after a context.
DISCOUNT = 0.5

_END = hash_array(np.array([""], object), categorize=False)[0]
#: Text bytes counted at once; more of them leave fewer rows to shuffle.
_CHUNK = 8 << 20
#: Marks for keys take 2**_SLOT_BITS numbers of 64 bits at most.
_SLOT_BITS = 22
#: Lowest bits of a key that the first count of sequences leaves out.
_PART = 24
_SHORT = np.dtype(f"V{8 - _PART // 8}")
#: Sequences in a range of keys, about; one task counts them at once.
_RANGE = 1 << 20
#: Documents are scored in as many parts, one after another, so that less has to be shuffled at a time.
_TURNS = 2
#: Packed columns by which longer sequences are looked up. The chance of the last word is part / whole; these take fewer bytes.
_LAST = "range long, key binary, n binary, suffix binary, part binary, whole binary"


@dataclass
class Tree:
    total: int
    distinct: int
    #: For sequences of 2, 3, ... words: key, context (the key without the last word), n, and the chance
    #: of the last word after the others. Worked out when read.
    levels: list[DataFrame]
    #: What each sequence adds to the scores, packed by range: key, n, base and tree. Only words have a base.
    weights: DataFrame

    @property
    def rest(self) -> float:
        """log10 of what a count is divided by; one count goes to each known word, one to all unknown."""
        return math.log10(self.total + self.distinct + 1)


def stream(values: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word codes of all texts, in order, the number of words of each, and the distinct words.

    A-Z are lower-cased; words end at ASCII white space.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(values, "")))
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    owner = np.repeat(np.arange(len(values)), lists.value_lengths().to_numpy(zero_copy_only=False))
    lengths = np.bincount(owner[full.to_numpy(zero_copy_only=False)], minlength=len(values))
    coded = flat.filter(full).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), lengths, coded.dictionary


def word_keys(words: pa.Array) -> np.ndarray:
    return hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def _extended(keys: np.ndarray) -> np.ndarray:
    """What the keys of sequences add to the key of a word that follows them; 0 for none."""
    mixed = keys * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def sequences(values: pa.Array, longest: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For 1, 2, ... words: the key of the sequence that ends at each place, and whether there is one; and the texts' lengths.

    Places are the words of all texts with an end before the first text and after each. A sequence
    may start with the end before its text and close with the end after it, but holds none inside.
    """
    codes, lengths, words = stream(values)
    own = np.full(len(codes) + len(lengths) + 1, _END, np.uint64)
    inside = np.ones(len(own), bool)
    inside[np.r_[0, np.cumsum(lengths + 1)]] = False
    own[inside] = word_keys(words)[codes]
    there = np.arange(len(own)) > 0
    found = [(own, there)]
    for k in range(1, longest):
        if k > 1:
            there = there.copy()
            there[k - 1 :] &= inside[: len(own) - k + 1]
        found.append((np.r_[own[:1], _extended(found[-1][0][:-1]) + own[1:]], there))
    return found, lengths


def _long(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


def _range_bits(total: int) -> int:
    return max(3, (total // _RANGE).bit_length())


def _deal(keys: np.ndarray, bits: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Packed columns by range of the sorted keys; range is the highest bits of a key.

    All first bytes of a column stand together, then all second ones and so on, as they compress better so.
    """
    ranges, first = np.unique(keys >> np.uint64(64 - bits), return_index=True)
    arrays = [pa.array(ranges.astype(np.int64))]
    for x in columns.values():
        own = np.ascontiguousarray(x).view(np.uint8).reshape(len(x), x.itemsize)
        arrays.append(pa.array([own[a:b].T.tobytes() for a, b in zip(first, [*first[1:], len(x)])], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["range", *columns])


def _table(keys: np.ndarray, bits: int, columns: dict[str, np.ndarray], name: str = "key") -> pa.Table:
    return pa.Table.from_batches([_deal(keys, bits, {name: keys, **columns})])


def _packed(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The values of a packed column, row after row."""
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(x, np.uint8).reshape(width, -1) for x in column.drop_null().to_pylist()]
    return np.ascontiguousarray(np.concatenate([np.zeros((width, 0), np.uint8), *parts], axis=1).T).view(kind).ravel()


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of sorted ones begins."""
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])


def _found(listed: pa.Table, keys: np.ndarray, columns: dict[str, type]) -> list[np.ndarray]:
    """Packed columns of the rows that have the keys, all of which are listed."""
    known = _packed(listed["key"], np.uint64)
    order = np.argsort(known)
    at = order[np.searchsorted(known[order], keys)] if len(keys) else np.zeros(0, int)
    return [_packed(listed[c], kind)[at] for c, kind in columns.items()]


def _frequent(weights: DataFrame, least: float) -> DataFrame:
    """A row for each packed key that occurs `least` times: key, known, base and tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            often = _packed(batch["n"], np.int64) >= least
            keys, base, tree = (_packed(batch[c], kind)[often] for c, kind in (("key", np.int64), ("base", float), ("tree", float)))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, (base > 0).astype(np.int64), base, tree)], ["key", "known", "base", "tree"])

    return weights.mapInArrow(run, "key long, known long, base double, tree double")


def _unpacked(level: DataFrame) -> DataFrame:
    """A row for each sequence of packed ones: key, context, n and chance."""
    kinds = {"key": np.int64, "context": np.int64, "n": np.int64, "part": float, "whole": float}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *found, part, whole = (_packed(batch[c], kind) for c, kind in kinds.items())
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*found, part / whole)], ["key", "context", "n", "chance"])

    return level.select(*kinds).mapInArrow(run, "key long, context long, n long, chance double")


def _marks(packed: DataFrame, total: int, least: int) -> np.ndarray:
    """Bits that tell which keys can't be among those of packed (range, key, n) that occur `least` times.

    About one bit for each of all tokens, up to a fixed size; beyond it, fewer keys are ruled out.
    """
    size = _mark_bits(total)

    def mark(rows: pa.Table) -> pa.Table:
        return _slots(np.sort(_packed(rows["key"], np.uint64)[_packed(rows["n"], np.int64) >= least]), size)

    with tidied(packed.sparkSession):
        return _gathered(packed.select("range", "key", "n").groupBy("range").applyInArrow(mark, "slot long, bits long"), size)


def _mark_bits(total: int) -> int:
    return min(_SLOT_BITS, max(4, total.bit_length() - 6))


def _two_bits(keys: np.ndarray, low: int) -> np.ndarray:
    """The bits of a slot that stand for each key; two let far fewer others pass than one."""
    one, other = (np.uint64(1) << (keys >> np.uint64(low + more) & np.uint64(63)) for more in (0, 6))
    return one | other


def _slots(keys: np.ndarray, size: int, low: int = 0) -> pa.Table:
    """Rows of slot and bits that mark the sorted keys."""
    slots, first = np.unique(keys >> np.uint64(64 - size), return_index=True)
    bits = _two_bits(keys, low)
    return pa.table([pa.array(slots.astype(np.int64)), _long(np.bitwise_or.reduceat(bits, first) if len(first) else bits)], ["slot", "bits"])


def _gathered(slots: DataFrame, size: int) -> np.ndarray:
    """The marks that rows of slot and bits add up to."""
    marks, slots = np.zeros(1 << size, np.uint64), slots.toArrow()
    np.bitwise_or.at(marks, slots["slot"].to_numpy(), slots["bits"].to_numpy().astype(np.int64).view(np.uint64))
    return marks


def _marked(marks: np.ndarray, keys: np.ndarray, low: int = 0) -> np.ndarray:
    bits = _two_bits(keys, low)
    return marks[keys >> np.uint64(65 - len(marks).bit_length())] & bits == bits


def _each(values: DataFrame, compute: Callable[[pa.Array], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, 0, _CHUNK):
                yield compute(part.column(0))

    return values.mapInArrow(run, schema)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, key, n) over all texts; the empty word counts their ends."""

    def count(values: pa.Array) -> pa.RecordBatch:
        codes, lengths, words = stream(values)
        n = np.r_[len(lengths), np.bincount(codes, minlength=len(words))]
        words = pa.concat_arrays([pa.array([""]), words])
        return pa.RecordBatch.from_arrays([words, _long(word_keys(words)), pa.array(n)], ["word", "key", "n"])

    return _each(texts, count, "word string, key long, n long").groupBy("word", "key").agg(F.sum("n").alias("n"))


def learn(texts: DataFrame, counts: DataFrame, max_depth: int = MAX_DEPTH) -> Tree:
    """Tree over the one column of texts, whose word_counts are given.

    Every sequence that occurs LEAST times is counted, exactly; only the divergence of what follows
    them decides which contexts become states.
    """
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tree, bits = Tree(total, distinct, [], counts), _range_bits(total)
    all_counts = 10**tree.rest

    def pack(rows: pa.Table) -> pa.Table:
        n = rows["n"].to_numpy()
        order = np.argsort(rows["key"].to_numpy().view(np.uint64))
        single = np.log10(n[order] + 1.0)
        return _table(rows["key"].to_numpy().view(np.uint64)[order], bits, {
            "n": n[order], "suffix": np.zeros(len(n), np.uint64), "part": n[order] + 1.0, "whole": np.full(len(n), all_counts), "base": single, "tree": single})

    ranges = F.shiftrightunsigned("key", 64 - bits).alias("range")
    last = cut(counts.select(ranges, "key", "n").groupBy("range").applyInArrow(pack, f"{_LAST}, base binary, tree binary"))
    weights = last.select("range", "key", "n", "base", "tree")
    for length in range(2, max_depth + 2):
        level = _level(texts, length, last, total)
        tree.levels.append(_unpacked(level.filter("key IS NOT NULL")))
        # Of the longest sequences only the weights are needed.
        stored = cut(level.drop("context") if length <= max_depth else level.select("range", "changed", "seen", "change").filter("changed IS NOT NULL"))
        weights = weights.union(stored.filter("changed IS NOT NULL").select("range", "changed", "seen", F.lit(None).cast("binary"), "change"))
        last = stored.filter("key IS NOT NULL") if length <= max_depth else None

    def merge(rows: pa.Table) -> pa.Table:
        rows = pa.concat_tables([rows.filter(rows["base"].is_valid()), rows.filter(rows["base"].is_null())])
        keys, n, base, tree = (_packed(rows[c], kind) for c, kind in (("key", np.uint64), ("n", np.int64), ("base", float), ("tree", float)))
        base = np.r_[base, np.zeros(len(keys) - len(base))]
        order = np.argsort(keys)
        first = _firsts(keys[order])
        return _table(keys[order][first], bits, {"n": n[order][first], "base": np.add.reduceat(base[order], first),
                                                 "tree": np.add.reduceat(tree[order], first)})

    tree.weights = cut(weights.groupBy("range").applyInArrow(merge, "range long, key binary, n binary, base binary, tree binary"))
    return tree


def _level(texts: DataFrame, length: int, last: DataFrame, total: int) -> DataFrame:
    """Packed rows of all sequences of a length that occur LEAST times, and of what they change in scores.

    last has those one word shorter. Each sequence is looked up there twice: by its context, for how
    often that occurs, and by its suffix, for the chance that the shorter form gives.
    """
    bits, least_gain = _range_bits(total), 0.5 * math.log(max(2, total))

    def count(rows: pa.Table, shorter: pa.Table) -> pa.Table:
        keys = _packed(rows["key"], np.uint64)
        order = np.argsort(keys)
        first = _firsts(keys[order])
        n = np.add.reduceat(_packed(rows["n"], np.int32)[order], first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)
        at, n = order[first[n >= LEAST]], n[n >= LEAST]
        keys, context = keys[at], _packed(rows["context"], np.uint64)[at]
        seen, inner = _found(shorter, context, {"n": np.int64, "suffix": np.uint64})
        # Without its first word a sequence is the context without it, and the same last word.
        suffix = _extended(inner) + keys - _extended(context)
        order = np.argsort(suffix)
        return _table(suffix[order], bits, {"key": keys[order], "context": context[order], "n": n[order], "seen": seen[order]}, "suffix")

    def compare(rows: pa.Table, shorter: pa.Table) -> pa.Table:
        suffix, keys, context = (_packed(rows[c], np.uint64) for c in ("suffix", "key", "context"))
        part, whole = _found(shorter, suffix, {"part": float, "whole": float})
        order = np.argsort(context)
        return _table(context[order], bits, {"key": keys[order], "suffix": suffix[order], "part": part[order], "whole": whole[order], **{
            c: _packed(rows[c], np.int64)[order] for c in ("n", "seen")}}, "context")

    def choose(rows: pa.Table) -> pa.Table:
        context = _packed(rows["context"], np.uint64)
        order = np.argsort(context)
        first = _firsts(context[order])
        context, keys, suffix = context[order], *(_packed(rows[c], np.uint64)[order] for c in ("key", "suffix"))
        n, seen, part, whole = (_packed(rows[c], kind)[order] for c, kind in (("n", np.int64), ("seen", np.int64), ("part", float), ("whole", float)))
        shorter = part / whole
        listed = np.diff(first, append=len(n))
        followed, covered, gain = (np.add.reduceat(x, first) for x in (n, shorter, n * np.log((n - DISCOUNT) / shorter)))
        often = seen[first]
        left = np.maximum(1 - (followed - DISCOUNT * listed) / often, 1e-12)
        ratio = left / np.maximum(1 - covered, 1e-12)
        gain += (np.maximum(often - followed, 0) + DISCOUNT * listed) * np.log(ratio) - followed * np.log(often)
        state = gain > least_gain * (listed + 1)
        own, split = (n - DISCOUNT) / seen, np.repeat(state, listed)
        order = np.argsort(keys)
        level = _table(keys[order], bits, {"context": context[order], "n": n[order], "suffix": suffix[order],
                                           "part": np.where(split, n - DISCOUNT, part)[order], "whole": np.where(split, seen, whole)[order]})
        # A state changes the scores of the words listed there, and of all others by one factor.
        changed = np.r_[keys[split], context[first][state]]
        change = np.r_[(np.log10(own / shorter) - np.repeat(np.log10(ratio), listed))[split], np.log10(ratio)[state]]
        order = np.argsort(changed)
        changes = _table(changed[order], bits, {"seen": np.r_[n[split], often[state]][order], "change": change[order]}, "changed")
        return pa.concat_tables([level, changes], promote_options="default")

    packed = _count_longer(texts, length, texts.sparkSession.sparkContext.broadcast(_marks(last, total, LEAST)), total)
    known = last.select("range", "key", "n", "suffix")
    counted = packed.groupBy("range").cogroup(known.groupBy("range")).applyInArrow(
        count, "range long, suffix binary, key binary, context binary, n binary, seen binary")
    compared = counted.groupBy("range").cogroup(last.select("range", "key", "part", "whole").groupBy("range")).applyInArrow(
        compare, "range long, context binary, key binary, suffix binary, part binary, whole binary, n binary, seen binary")
    return compared.groupBy("range").applyInArrow(
        choose, "range long, key binary, context binary, n binary, suffix binary, part binary, whole binary, changed binary, seen binary, change binary")


def _count_longer(texts: DataFrame, length: int, marks: Broadcast, total: int) -> DataFrame:
    """Packed (range, context, key, n) of the sequences of a length, counted by part of the texts, by range of their contexts.

    Both parts one word shorter occur as often, so sequences with an unmarked part needn't be counted.
    Most others occur once: a first count by part of the key alone tells which to leave out, so few
    are shuffled whole.
    """

    def places(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        (shorter, _), (keys, there) = sequences(values, length)[0][-2:]
        frequent = _marked(marks.value, shorter)
        return keys, shorter, np.flatnonzero(there[1:] & frequent[1:] & frequent[:-1]) + 1

    bits, size = _range_bits(total), _mark_bits(total)

    def deal_parts(values: pa.Array) -> pa.RecordBatch:
        keys, _, at = places(values)
        part, n = np.unique(keys[at] >> np.uint64(_PART), return_counts=True)
        part = part.repeat(np.minimum(n, LEAST))
        return _deal(part << np.uint64(_PART), bits, {"parts": np.ascontiguousarray(part.view(np.uint8).reshape(-1, 8)[:, : 8 - _PART // 8]).view(_SHORT).ravel()})

    def repeated_parts(rows: pa.Table) -> pa.Table:
        own = _packed(rows["parts"], _SHORT).view(np.uint8).reshape(-1, 8 - _PART // 8)
        part = np.sort(np.pad(own, ((0, 0), (0, _PART // 8))).view(np.uint64).ravel())
        return _slots(part[LEAST - 1 :][part[LEAST - 1 :] == part[: len(part) - LEAST + 1]] << np.uint64(_PART), size, _PART)

    parts = _each(texts, deal_parts, "range long, parts binary")
    with tidied(texts.sparkSession):
        repeated = texts.sparkSession.sparkContext.broadcast(
            _gathered(parts.groupBy("range").applyInArrow(repeated_parts, "slot long, bits long"), size))

    def deal(values: pa.Array) -> pa.RecordBatch:
        keys, shorter, at = places(values)
        at = at[_marked(repeated.value, keys[at], _PART)]
        keys, first, n = np.unique(keys[at], return_index=True, return_counts=True)
        context = shorter[at[first] - 1]
        order = np.argsort(context, kind="stable")
        return _deal(context[order], bits, {"context": context[order], "key": keys[order], "n": n[order].astype(np.int32)})

    return _each(texts, deal, "range long, context binary, key binary, n binary")


def score(docs: DataFrame, tree: Tree, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, n_tokens, n_known, base_score and score.

    base_score adds up the log10 chances of single words, score those given by the tree; both share
    what is set aside for unknown words. A null or empty text is one end.
    """
    longest, marks, bits = len(tree.levels) + 1, _marks(tree.weights, tree.total, 1), _range_bits(tree.total)
    hot = _frequent(tree.weights, HOT_SHARE * tree.total).toArrow()
    hot_keys = hot["key"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(hot_keys)
    hot_keys = np.r_[hot_keys[order], np.uint64(2**64 - 1)]
    hot_weights = [np.r_[hot[c].to_numpy()[order], 0] for c in ("known", "base", "tree")]
    shared = docs.sparkSession.sparkContext.broadcast((marks, hot_keys, hot_weights))
    own_type = StructType([StructField("id", docs.schema[id].dataType), *StructType.fromDDL(
        "n_tokens long, known long, base double, tree double")])

    def measure(values: pa.Array, rows: pa.Array, names: pa.Array) -> pa.RecordBatch:
        marks, hot_keys, hot_weights = shared.value
        found, lengths = sequences(values, longest)
        sums, rare = [np.zeros(len(found[0][0])) for _ in hot_weights], []
        for keys, there in found:
            at = np.flatnonzero(there & _marked(marks, keys))
            place = np.searchsorted(hot_keys[:-1], keys[at])
            hit = hot_keys[place] == keys[at]
            for total, weight in zip(sums, hot_weights):
                total[at[hit]] += weight[place[hit]]
            rare.append((at[~hit], keys[at[~hit]]))
        at, keys = (np.concatenate(x) for x in zip(*rare))
        row, starts = rows.to_numpy(), np.r_[0, np.cumsum(lengths + 1)[:-1]]
        known, base, best = (np.add.reduceat(x[1:], starts) for x in sums)
        own = pa.StructArray.from_arrays([names, pa.array(lengths + 1), pa.array(known.astype(np.int64)), pa.array(base), pa.array(best)],
                                         ["id", "n_tokens", "known", "base", "tree"])
        order = np.argsort(keys)
        dealt = _deal(keys[order], bits, {"key": keys[order], "row": np.repeat(row, lengths + 1)[at[order] - 1]})
        # The documents' own rows are spread over the ranges by number.
        ranges = pa.concat_arrays([pa.array(row % (1 << bits)), dealt["range"]])
        packed = [pa.concat_arrays([pa.nulls(len(row), pa.binary()), dealt[c]]) for c in ("key", "row")]
        return pa.RecordBatch.from_arrays([ranges, *packed, pa.concat_arrays([rows, pa.nulls(len(dealt), rows.type)]),
                                           pa.concat_arrays([own, pa.nulls(len(dealt), own.type)])], ["range", "keys", "rows", "row", "own"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, 0):
                yield measure(*part.columns)

    def look_up(texts: pa.Table, weights: pa.Table) -> pa.Table:
        own = texts.select(["row", "own"]).filter(texts["row"].is_valid()).combine_chunks()
        keys, rows = _packed(texts["keys"], np.uint64), _packed(texts["rows"], np.int64)
        listed = np.r_[_packed(weights["key"], np.uint64), np.uint64(2**64 - 1)]  # in order, as a range is one row
        base, tree = (_packed(weights[c], float) for c in ("base", "tree"))
        place = np.searchsorted(listed[:-1], keys)
        hit = np.flatnonzero(listed[place] == keys)
        row, text = np.unique(rows[hit], return_inverse=True)
        known, base, tree = (np.bincount(text, x[place[hit]], len(row)) for x in (base > 0, base, tree))
        ids = own["own"].combine_chunks() if len(own) else pa.nulls(0, texts.schema.field("own").type)
        fields = dict(zip(("id", "n_tokens", "known", "base", "tree"), ids.flatten())) if len(own) else {}
        joined = lambda name, found: pa.concat_arrays([fields[name], found.cast(fields[name].type)]) if fields else found
        return pa.table([pa.concat_arrays([own["row"].combine_chunks(), pa.array(row)]) if fields else pa.array(row),
                         joined("id", pa.nulls(len(row), ids.type.field("id").type)), joined("n_tokens", pa.array(np.zeros(len(row), np.int64))),
                         joined("known", pa.array(known.astype(np.int64))), joined("base", pa.array(base.astype(float))), joined("tree", pa.array(tree.astype(float)))],
                        ["row", "id", "n_tokens", "known", "base", "tree"])

    def scored(part: DataFrame) -> DataFrame:
        numbered = part.select(F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"))
        dealt = numbered.mapInArrow(run, StructType([*StructType.fromDDL("range long, keys binary, rows binary, row long"), StructField("own", own_type)]))
        sums = dealt.groupBy("range").cogroup(tree.weights.groupBy("range")).applyInArrow(look_up, StructType([StructField("row", LongType()), *own_type]))
        spare = F.sum("n_tokens") * tree.rest
        return cut(sums.groupBy("row").agg(
            F.max("id").alias(id), F.sum("n_tokens").alias("n_tokens"), F.sum("known").alias("n_known"),
            (F.sum("base") - spare).alias("base_score"), (F.sum("tree") - spare).alias("score")).drop("row"))

    turn = F.pmod(F.xxhash64(id, text), F.lit(_TURNS))
    return reduce(DataFrame.union, [scored(docs.filter(turn == i)) for i in range(_TURNS)])
