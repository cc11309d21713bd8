"""Secrets in text: known forms by pattern, unknown ones by the entropy of a sliding window."""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from eventlens.llm.rows import add_columns

#: Kinds in the order that breaks ties between spans starting at one place.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Characters beside a known secret, in one string with it, that are judged on their own.
LEAST_REST = 8

#: Least bits per character over a window of 20, by the narrowest class that holds the candidate:
#: digits, hexadecimal, letters of one case, letters, and all signs of base 64.
WINDOW = 20
#: Above ordinary long words, below nearly all random strings of 40 letters.
ONE_CASE = 3.6
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0),
    (re.compile(r"[a-z_/-]+|[A-Z_/-]+|[A-Z][a-z]+"), ONE_CASE),
    (re.compile(r"[A-Za-z]+"), 4.0),
    (re.compile(r".+"), 3.6),
)

#: Strings that look random but aren't secret: UUIDs, dates and version paths, and placeholders.
ALLOW = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-9/_=+-]+",
    r"(?i:.*(example|placeholder|changeme|your[_-]|xxxx|abcdefghij).*)",
)
_JOINT = re.compile(r"[/_=+-]+")
_WORD = re.compile(r"[A-Za-z]?[a-z]*[0-9]{0,4}")
_CAPITALS = re.compile(r"[A-Z_/-]+")

SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                   StructField("end", IntegerType())])


def peak_entropy(text: str, window: int = WINDOW) -> float:
    """Highest Shannon entropy, in bits a character, of any `window` consecutive characters.

    Counts change by one character in and one out; the sum of c log c is kept along with them.
    """
    size, counts, total, best = min(window, len(text)), {}, 0.0, 0.0
    weigh = [0.0] + [c * math.log2(c) for c in range(1, size + 2)]
    for i, x in enumerate(text):
        n = counts.get(x, 0)
        total += weigh[n + 1] - weigh[n]
        counts[x] = n + 1
        if i >= size:
            n = counts[text[i - size]]
            total += weigh[n - 1] - weigh[n]
            counts[text[i - size]] = n - 1
        if i >= size - 1:
            best = max(best, math.log2(size) - total / size)
    return best


def joined_words(text: str) -> bool:
    """Whether a string reads like words joined by signs, each with a short number at most.

    Long parts must not look random themselves, and most parts must be without a number.
    """
    parts = [x for x in _JOINT.split(text.lower() if _CAPITALS.fullmatch(text) else text) if x]
    numbered = sum(x[-1].isdigit() and not x.isdigit() for x in parts)
    return (all(map(_WORD.fullmatch, parts)) and (numbered < 2 or 2 * numbered <= len(parts))
            and all(len(x) < WINDOW or peak_entropy(x) < ONE_CASE for x in parts))


def scan(text: str, allow: re.Pattern) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in a text, in code points, end exclusive."""
    found = []
    low = text.encode("utf-8").lower()
    if any(hint in low for hint in _ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known, at = sorted(found), 0
    for m in _CANDIDATE.finditer(text):
        while at < len(known) and known[at][2] <= m.start():
            at += 1
        # What known secrets leave of the string, from left to right.
        pieces, start, near = [], m.start(), at
        while near < len(known) and known[near][0] < m.end():
            pieces.append((start, known[near][0]))
            start, near = max(start, known[near][2]), near + 1
        pieces.append((start, m.end()))
        at = max(at, near - 1)
        found += [(a, 3, b) for a, b in pieces if b - a >= (LEAST_REST if len(pieces) > 1 else WINDOW) and _random(text[a:b], allow)]
    return sorted(found)


def _random(text: str, allow: re.Pattern) -> bool:
    """Whether a string is as random as its characters allow; shorter ones than a window need less in proportion."""
    if allow.fullmatch(text) or joined_words(text):
        return False
    least = next(bits for chars, bits in CLASSES if chars.fullmatch(text))
    return least < math.inf and peak_entropy(text) >= least * math.log2(min(len(text), WINDOW)) / math.log2(WINDOW)


def find_secrets(docs: DataFrame, text: str = "text", allow: tuple[str, ...] = ALLOW) -> DataFrame:
    """docs with the column secrets: spans (kind, start, end) by start, then kind; none for a null text.

    assign: a value of 6 characters or more given to a name such as password or token; access: cloud
    access key ids; hex: runs of 24 or more hexadecimal digits; entropy: other long strings as
    random as their characters allow, unless they are joined words or an `allow` pattern matches the whole string. Spans of
    different kinds may overlap, but entropy spans never overlap others.
    """

    def prepare():
        allowed = re.compile("|".join(f"(?:{x})" for x in allow) or r"(?!)")

        def compute(values: pa.Array) -> list:
            return [[[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in scan(x or "", allowed)]
                     for x in values.to_pylist()]]

        return compute

    return add_columns(docs, text, [StructField("secrets", ArrayType(SPAN))], prepare)


def redact(docs: DataFrame, text: str = "text", mark: str = "[SECRET]", allow: tuple[str, ...] = ALLOW) -> DataFrame:
    """docs with each secret in the text replaced by `mark`; overlapping or touching ones by a single mark."""

    def prepare():
        allowed = re.compile("|".join(f"(?:{x})" for x in allow) or r"(?!)")

        def clean(own: str | None) -> str | None:
            parts, at = [], 0
            for start, _, end in scan(own or "", allowed):
                if start > at or not parts:
                    parts += [own[at:start], mark]
                at = max(at, end)
            return "".join(parts) + own[at:] if parts else own

        return lambda values: [pa.array(map(clean, values.to_pylist()), pa.string())]

    return add_columns(docs, text, [StructField(text, StringType())], prepare).select(*docs.columns)
