"""Exact removal of long strings that occur earlier in the corpus.

Every byte covered by a string of ``length`` bytes that also starts earlier
(in a document with a smaller id, or further up in the same one) is found and
removed. This is what a suffix array of the corpus tells by sorting; here the
sorting is spread over Spark in the manner of prefix doubling: positions get a
rank from a short prefix, positions with a unique rank drop out, and the rest
are ranked again by longer strings, until they are unique or reach ``length``.

Two things keep the sorted rows few. First, each string of ``length`` bytes is
filed under the position of its smallest 32-byte hash. Equal strings choose the
same place, so only one position in about thirty enters the sort, together with
the run of neighbouring strings filed there. Second, a run is ranked whole:
when its bytes occur earlier, all its strings do. Only first occurrences whose
shared core also stands in other surroundings are cut into smaller runs for the
next rank, the last of which are single strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservekit.llm.keyfilter import KeyFilter, key_filter
from reservekit.llm.storing import store
from reservekit.llm.textblocks import BASE_INVERSE, Block, powers, text_blocks

ANCHOR_BYTES = 32
RUN_SIZES = (8, 1)
SALTS = 256


def _runs(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, first start and last start of each run of strings filed under one anchor; and hash sums."""
    none = np.zeros(0, np.int64)
    prefix = block.prefix_hash()
    n, width = len(block.data), length - ANCHOR_BYTES + 1
    if n < length:
        return none, none, none, prefix
    short = (prefix[ANCHOR_BYTES:] - prefix[:-ANCHOR_BYTES]) * powers(BASE_INVERSE, n + 1)[: n + 1 - ANCHOR_BYTES]
    short ^= short >> np.uint64(32)
    short *= np.uint64(0xD6E8FEB86659FD93)
    short &= np.uint64(0xFFFFFFFF00000000)
    short |= np.arange(len(short), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        short = np.minimum(short[:-size], short[size:])
        size *= 2
    if width > size:
        short = np.minimum(short[: size - width], short[width - size :])
    anchors = (short & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(anchors), bool)
    for end in block.offsets[1:-1]:
        inside[max(0, end - length + 1) : end] = False
    change = np.ones(len(anchors), bool)
    change[1:] = (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    first = np.flatnonzero(change & inside)
    stop = np.ones(len(anchors), bool)
    stop[:-1] = change[1:] | ~inside[1:]
    return anchors[first], first, np.flatnonzero(stop & inside), prefix


def _cut(anchors, first, last, size: int):
    """Cut runs where the distance from anchor to start passes a multiple of ``size``."""
    top, bottom = (anchors - first) // size, (anchors - last) // size
    pieces = top - bottom + 1
    of = np.repeat(np.arange(len(anchors)), pieces)
    step = top[of] - (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    far, near = step * size + size - 1, step * size
    return of, np.maximum(first[of], anchors[of] - far), np.minimum(last[of], anchors[of] - near), step


def _spot(ids: np.ndarray, starts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return whole ^ ids.view(np.uint64) ^ (starts.astype(np.uint64) << np.uint64(9))


def _spot_column() -> Column:
    start = F.shiftright("place", 32)
    return F.col("whole").bitwiseXOR(F.col("doc_id")).bitwiseXOR(F.shiftleft(start, 9))


class _Ranker:
    """Ranks the runs of a batch: only those whose parents passed, cut to the wanted size."""

    def __init__(self, length: int, filters: list[tuple[int, KeyFilter, KeyFilter | None]], size: int):
        self.length, self.filters, self.size = length, filters, size

    def _hashes(self, block: Block, prefix, anchors, first, last, step, size):
        span = min(size, self.length - ANCHOR_BYTES + 1)
        core_start = anchors - step * size
        core = block.span_hash(prefix, core_start, core_start - span + 1 + self.length)
        return core, block.span_hash(prefix, first, last + self.length)

    def rank(self, ids: np.ndarray, block: Block) -> list[np.ndarray]:
        anchors, first, last, prefix = _runs(block, self.length)
        step = np.zeros(len(anchors), np.int64)
        of = np.searchsorted(block.offsets, first, "right") - 1
        for size, core_filter, first_filter in self.filters:
            if size < self.length:
                piece, first, last, step = _cut(anchors, first, last, size)
                anchors, of = anchors[piece], of[piece]
            core, whole = self._hashes(block, prefix, anchors, first, last, step, size)
            passed = core_filter.passes(core)
            if first_filter is not None:
                passed &= first_filter.passes(_spot(ids[of], first - block.offsets[of], whole))
            anchors, first, last, of, step = (x[passed] for x in (anchors, first, last, of, step))
        if self.size < self.length:
            piece, first, last, step = _cut(anchors, first, last, self.size)
            anchors, of = anchors[piece], of[piece]
        core, whole = self._hashes(block, prefix, anchors, first, last, step, self.size)
        marks = block.span_hash(prefix, block.offsets[:-1], block.offsets[1:]) & np.uint64(0xFFFFFF)
        place = ((first - block.offsets[of]) << 32) | ((last - first) << 24) | marks[of].astype(np.int64)
        return [core.view(np.int64), whole.view(np.int64), ids[of], place]


def _ranked(docs: DataFrame, ranker: _Ranker, columns: list[str]) -> DataFrame:
    names = ["core", "whole", "doc_id", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, block in text_blocks(batch.column(1)):
                found = dict(zip(names, ranker.rank(ids[at : at + len(block)], block)))
                yield pa.RecordBatch.from_pydict({c: pa.array(found[c]) for c in columns})

    return docs.mapInArrow(run, ", ".join(f"{c} bigint" for c in columns))


def repeated_places(docs: DataFrame, length: int = 100, filter_bits: int = 27) -> DataFrame:
    """(doc_id, place) of every run of repeated strings; the place packs start, run length and text mark.

    ``docs`` has doc_id (no nulls) and text. ``filter_bits`` sets the fixed
    size of the filters that reach every task (2**27 bits are 16 MB).
    """
    whole_run = length
    cores = _ranked(docs, _Ranker(length, [], whole_run), ["core"]).groupBy("core").count().where("count > 1")
    filters = [(whole_run, key_filter(cores, "core", filter_bits), None)]
    found = []
    for size in (whole_run, *RUN_SIZES):
        more_to_come = size > 1
        keys = ["core", "whole"] if more_to_come else ["whole"]
        rows = _ranked(docs, _Ranker(length, filters, size), [*keys, "doc_id", "place"])
        order = [F.col("doc_id"), F.shiftright("place", 32)]
        near = Window.partitionBy("whole", F.pmod("doc_id", F.lit(SALTS))).orderBy(*order)
        rows = rows.withColumn("near", F.rank().over(near))
        rows = store(rows.withColumns({c: F.when(F.col("near") == 1, F.col(c)) for c in keys}))  # others are done with
        found.append(rows.where("near > 1").select("doc_id", "place"))
        firsts = rows.where("near = 1").select("whole", "doc_id", "place")
        firsts = firsts.withColumn("far", F.rank().over(Window.partitionBy("whole").orderBy(*order)))
        if not more_to_come:
            found.append(store(firsts.where("far > 1").select("doc_id", "place")))
            break
        # A later place is stored as it is, a first one only by its mark for the next rank.
        later = {c: F.when(F.col("far") > 1, F.col(c)).alias(c) for c in ("doc_id", "place")}
        firsts = store(firsts.select(*later.values(), F.when(F.col("far") == 1, _spot_column()).alias("spot")))
        found.append(firsts.where("spot is null").select("doc_id", "place"))
        several = rows.where("near = 1").groupBy("core").agg(F.min("whole").alias("a"), F.max("whole").alias("b"))
        passing = (key_filter(several.where("a < b"), "core", filter_bits), key_filter(firsts, "spot", filter_bits))
        filters = [*filters, (size, *passing)]
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def remove_repeats(docs: DataFrame, length: int = 100, filter_bits: int = 27) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and the bytes kept.

    ``kept`` holds the remaining bytes in order, as binary: a cut can fall
    inside a character. A null text is an empty one. Rows without doc_id count
    as coming after all others. Rows with equal ids don't precede each other at
    equal starts, so exactly repeated rows keep what one of them would.
    """
    last = F.lit(2**63 - 1)
    rows = docs.select("doc_id", F.coalesce("doc_id", last).alias("at"), F.coalesce("text", F.lit("")).alias("text"))
    places = repeated_places(rows.select(F.col("at").alias("doc_id"), "text"), length, filter_bits)
    places = places.groupBy("doc_id").agg(F.collect_list("place").alias("places")).withColumnRenamed("doc_id", "at")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, out = batch.column(1).cast(pa.large_binary()), []
            for text, found in zip(texts, batch.column(2)):
                data = text.as_buffer() if text.is_valid else b""
                data = np.frombuffer(data, np.uint8) if len(data) else np.zeros(0, np.uint8)
                removed = np.zeros(len(data) + 2, np.int8)
                if found.is_valid:
                    block = Block(data, np.array([0, len(data)]))
                    mark = int(block.span_hash(block.prefix_hash(), np.array([0]), np.array([len(data)]))[0]) & 0xFFFFFF
                    at = found.values.to_numpy()
                    at = at[(at & 0xFFFFFF) == mark]
                    start = at >> 32
                    edge = np.bincount(start, minlength=len(data) + 1) - np.bincount(
                        start + ((at >> 24) & 0xFF) + length, minlength=len(data) + 1
                    )
                    removed[1:-1] = np.cumsum(edge[:-1]) > 0
                gone = removed[1:-1] > 0
                out.append((len(data), int(gone.sum()), int((np.diff(removed) > 0).sum()), data[~gone].tobytes()))
            columns = list(zip(*out)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return (
        rows.join(places, "at", "left")
        .select("doc_id", "text", "places")
        .mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )


def repeat_digests(docs: DataFrame, length: int = 100) -> DataFrame:
    """:func:`remove_repeats` with the SHA-256 of the kept bytes in their place."""
    return remove_repeats(docs, length).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
