"""Whole texts as byte arrays: words, lines and rolling hashes in numpy.

Executors get texts in Arrow batches. :func:`text_blocks` hands them on as
plain byte arrays of about 256 KB (a longer text comes alone, whole), so
that the work arrays, eight bytes for each byte of text, stay small. Words are
runs of bytes other than space and ``\\t\\n\\v\\f\\r``.

A rolling hash is ``sum(value[i] * BASE**i)`` modulo 2**64 over a span, brought
to the span's start by the inverse power, so equal spans have equal hashes
wherever they stand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
BLOCK_BYTES = 1 << 18

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next block."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if len(have) <= 8 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class Block:
    """Consecutive texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Block:
        """The same texts with A-Z in lower case."""
        return Block(_LOWER[self.data], self.offsets)

    def prefix_hash(self) -> np.ndarray:
        """Sums of the rolling hash before each byte, and after the last."""
        n = len(self.data)
        out = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * powers(BASE, n), out=out[1:])
        return out

    def span_hash(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((prefix[ends] - prefix[starts]) * powers(BASE_INVERSE, len(self.data) + 1)[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word; no word spans two texts."""
        inside = ~_WHITE[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        first[edges] = inside[edges]
        ends = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        last[ends] = inside[ends]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def characters_before(self) -> np.ndarray:
        """Code points before each byte, and before the end."""
        out = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=out[1:])
        return out


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, Block]]:
    """The texts in order, as (index of the first one, block); a null text is an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        yield at, Block(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def ngram_hash(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on (also across texts: the caller masks those)."""
    count = max(0, len(word_hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out *= np.uint64(BASE)
        out += word_hashes[i : i + count]
    return mix(out + np.uint64(n))


def map_texts(
    df: DataFrame,
    function: Callable[[pa.Array], list[pa.Array]],
    fields: list[StructField],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns that ``function`` computes from the whole texts of a batch.

    ``keep`` names the columns to carry along (all by default). A carried
    column whose name is that of a new one gives way to it.
    """
    new = {f.name.lower() for f in fields}
    carried = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    source = df.select(*[F.col(f"`{c}`") for c in carried], F.col(f"`{text}`").alias("__text"))
    schema = StructType([*source.schema.fields[:-1], *fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = batch.columns
                yield pa.RecordBatch.from_arrays([*columns[:-1], *function(columns[-1])], names)

    return source.mapInArrow(run, schema)
