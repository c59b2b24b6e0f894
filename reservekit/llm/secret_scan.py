"""Secrets in texts: known forms, and strings of high entropy.

Known forms are assignments to names like ``password`` or ``api_key``, access
keys and long lower-case hexadecimal strings. Beyond them, every string of 20
and more key characters is a candidate: a window slides over its stretches of
each character class, keeping the counts of its characters and from them its
Shannon entropy, and windows above the class's limit make a span. An allow-list
suppresses strings that are long but public by nature.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from reservekit.llm.textblocks import Block, map_texts, text_blocks

KINDS = ("assign", "access", "hex", "entropy")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24

WINDOW = 20
#: Stretches of one character class, and the entropy in bits from which a window of 20 is random.
CLASSES = ((re.compile(rb"[0-9A-Fa-f]{20,}"), 3.0), (re.compile(rb"[A-Za-z0-9+/_=-]{20,}"), 3.7))
#: Public by nature: identifiers in UUID form, placeholders, strings without digits or without letters
#: (long words, numbers, rules of dashes), and paths or slugs made of words. No quantifier gives back what
#: it took where words and separators alternate, so the time stays in proportion to the string.
ALLOWED = re.compile(
    rb"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?i:.*(example|placeholder|x{6}|abcdef|012345).*)"
    rb"|[^0-9]*|[^A-Za-z]*|([A-Za-z]++|[0-9]{1,4}+)?([/_=-]++([A-Za-z]++|[0-9]{1,4}+))*+[/_=-]*+",
    re.DOTALL,
)

_KEY = np.zeros(256, bool)
_KEY[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = True
_BITS = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_stretches(text: bytes, limit: float) -> list[tuple[int, int]]:
    """Stretches covered by windows whose entropy reaches ``limit``."""
    counts, total, found = Counter(), 0.0, []
    for at, new in enumerate(text):
        if at >= WINDOW:
            old = text[at - WINDOW]
            total += _BITS[counts[old] - 1] - _BITS[counts[old]]
            counts[old] -= 1
        total += _BITS[counts[new] + 1] - _BITS[counts[new]]
        counts[new] += 1
        if at >= WINDOW - 1 and log2(WINDOW) - total / WINDOW >= limit:
            start = at - WINDOW + 1
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], at + 1)
            else:
                found.append((start, at + 1))
    return found


def _assignments(text: bytes) -> list[tuple[int, int, int]]:
    lowered = text.lower()
    if not any(name in lowered for name in NAMES):
        return []
    return [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]


Spans = list[tuple[int, int, int]]  # start, kind, end


def clear_of(spans: Spans, taken: Spans) -> Spans:
    """Those of ``spans`` that overlap none of ``taken``."""
    taken = sorted(taken)
    starts = [start for start, _, _ in taken]
    reach = [0, *accumulate((end for _, _, end in taken), max)]  # how far the first ones go
    return [s for s in spans if reach[bisect_left(starts, s[2])] <= s[0]]


def _in_candidate(text: bytes, at: int) -> tuple[Spans, Spans]:
    known = [(at + m.start(), 1, at + m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    known += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= MIN_HEX]
    if ALLOWED.fullmatch(text):
        return known, []
    spans: Spans = []
    for stretch, limit in CLASSES:
        found = [(m, a, b) for m in stretch.finditer(text) for a, b in random_stretches(m[0], limit)]
        spans += clear_of([(at + m.start() + a, 3, at + m.start() + b) for m, a, b in found], spans)
    return known, spans


def _scan(block: Block) -> list[list[dict]]:
    """Spans of each text of the block, in code points, by start and kind."""
    inside = np.zeros(len(block.data) + 2, np.int8)
    inside[1:-1] = _KEY[block.data]
    inside = np.diff(inside)
    starts, ends = np.flatnonzero(inside == 1), np.flatnonzero(inside == -1)
    starts, ends = starts[ends - starts >= WINDOW], ends[ends - starts >= WINDOW]
    out = []
    for low, high in zip(block.offsets[:-1], block.offsets[1:]):
        text = block.data[low:high].tobytes()
        base, extra = _assignments(text), []
        for i in range(np.searchsorted(ends, low, "right"), np.searchsorted(starts, high)):
            a, b = max(starts[i], low) - low, min(ends[i], high) - low
            known, spans = _in_candidate(text[a:b], int(a))
            base += known
            extra += spans
        spans = sorted(base + clear_of(extra, base))
        if spans and not text.isascii():
            before = np.concatenate([[0], np.cumsum((block.data[low:high] & 0xC0) != 0x80)])
            spans = [(int(before[a]), kind, int(before[b])) for a, kind, b in spans]
        out.append([{"kind": KINDS[kind], "start": int(a), "end": int(b)} for a, kind, b in spans])
    return out


SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``: the spans (kind, start, end) of every text, in code points, end exclusive.

    They are ordered by start, then kind as in :data:`KINDS`. Known forms of
    different kinds may overlap; an entropy span is given only where no known
    form is. Null and empty texts have an empty list; repeated rows get equal
    lists; a column named ``secrets`` gives way to the new one.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([spans for _, block in text_blocks(texts) for spans in _scan(block)], kind)]

    return map_texts(docs, scan, [StructField("secrets", ArrayType(SPAN))], text, keep)


def span_text(spans, kinds=None):
    """``kind:start:end`` of the spans, comma-joined; only of ``kinds``, if given."""
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document: counts of the known forms, the digest of their spans, and all spans as text."""
    spans = F.col("secrets")

    def count(kind: str):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs, keep=["doc_id"]).select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        F.sha2(span_text(spans, KINDS[:3]), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
    )
