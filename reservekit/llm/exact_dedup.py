"""Exact copies of whole documents, white space aside.

Each task counts the fingerprints of its documents in a counting quotient
filter: the top bits of a fingerprint, its quotient, name a run, in which the
other bits stand sorted with their counts. Filters keep every bit, so merging
their sorted runs loses nothing. Only documents whose fingerprint the merged
filters count twice or more send their text through a shuffle, where texts are
compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservekit.llm.keyfilter import key_filter
from reservekit.llm.storing import store

_WHITE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class CountingQuotientFilter:
    """Counts of 64-bit fingerprints: run lengths by quotient, remainders sorted in their runs, counts."""

    runs: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @property
    def remainder_bits(self) -> np.uint64:
        return np.uint64(64 - (len(self.runs).bit_length() - 1))

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> CountingQuotientFilter:
        """Filter of fingerprints in any order, each counted once or by ``counts``."""
        order = np.argsort(fingerprints, kind="stable")
        ordered = fingerprints[order].astype(np.uint64)
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
        each = np.ones(len(ordered), np.int64) if counts is None else counts[order]
        keys = ordered[first]
        bits = max(1, len(keys).bit_length())
        runs = np.bincount((keys >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        total = np.add.reduceat(each, first) if len(first) else each
        return cls(runs.astype(np.int32), keys & np.uint64((1 << (64 - bits)) - 1), total)

    @classmethod
    def merged(cls, filters: list[CountingQuotientFilter]) -> CountingQuotientFilter:
        """One filter that counts what ``filters`` count together; the sort merges their sorted runs."""
        return cls.of(np.concatenate([f.fingerprints() for f in filters]), np.concatenate([f.counts for f in filters]))

    def fingerprints(self) -> np.ndarray:
        quotients = np.repeat(np.arange(len(self.runs), dtype=np.uint64), self.runs)
        return (quotients << self.remainder_bits) | self.remainders


def one_spaced(text: bytes) -> bytes:
    """The text with every run of white space as one space."""
    words = b" ".join(text.split())
    if not words:
        return b" " if text else b""
    return (b" " if text[:1] in _WHITE else b"") + words + (b" " if text[-1:] in _WHITE else b"")


def _texts(column: pa.Array) -> Iterator[bytes]:
    for text in column.cast(pa.large_binary()):
        yield one_spaced(text.as_py() or b"")


def _fingerprint(digest: bytes, bits: int) -> int:
    return int.from_bytes(digest[:8], "big", signed=True) >> (64 - bits) << (64 - bits)


def _digests(docs: DataFrame, bits: int) -> DataFrame:
    """(row, doc_id, digest, fingerprint) of every document; row tells repeated rows apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [hashlib.sha256(text).digest() for text in _texts(batch.column(1))]
            prints = pa.array([_fingerprint(d, bits) for d in digests], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), prints], ["doc_id", "digest", "fingerprint"]
            )

    found = docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, digest binary, fingerprint bigint")
    return found.withColumn("row", F.monotonically_increasing_id())


def repeated_fingerprints(marked: DataFrame, region_size: int = 1 << 18) -> DataFrame:
    """(fingerprint, count) of the values of ``fingerprint`` that occur more than once.

    Every task sends its filter in pieces, one for each region of fingerprints; a region is
    merged in one task and holds about ``region_size`` of them, however many there are in all.
    """
    region_bits = max(1, (marked.count() // region_size).bit_length())
    schema = "region int, runs binary, remainders binary, counts binary"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [CountingQuotientFilter.of(b.column(0).to_numpy().view(np.uint64)) for b in batches if b.num_rows]
        if not seen:
            return
        whole = CountingQuotientFilter.merged(seen)
        keys = whole.fingerprints()
        regions = (keys >> np.uint64(64 - region_bits)).astype(np.int64)
        edges = np.flatnonzero(np.append(True, regions[1:] != regions[:-1])).tolist() + [len(keys)]
        rows = []
        for a, b in zip(edges[:-1], edges[1:]):
            piece = CountingQuotientFilter.of(keys[a:b] << np.uint64(region_bits), whole.counts[a:b])
            parts = [x.tobytes() for x in (piece.runs, piece.remainders, piece.counts)]
            rows.append(dict(zip(("region", "runs", "remainders", "counts"), (int(regions[a]), *parts))))
        for at in range(0, len(rows), 1024):
            kinds = [("region", pa.int32()), ("runs", pa.binary()), ("remainders", pa.binary()), ("counts", pa.binary())]
            yield pa.RecordBatch.from_pylist(rows[at : at + 1024], pa.schema(kinds))

    def merge(pieces: pa.Table) -> pa.Table:
        kinds = (np.int32, np.uint64, np.int64)
        columns = [[np.frombuffer(x.as_py(), k) for x in pieces.column(i + 1)] for i, k in enumerate(kinds)]
        whole = CountingQuotientFilter.merged([CountingQuotientFilter(*parts) for parts in zip(*columns)])
        again = whole.counts > 1
        region = np.uint64(pieces.column(0)[0].as_py()) << np.uint64(64 - region_bits)
        keys = region | (whole.fingerprints()[again] >> np.uint64(region_bits))
        return pa.table({"fingerprint": keys.view(np.int64), "count": whole.counts[again]})

    filters = marked.select("fingerprint").mapInArrow(build, schema)
    return filters.groupBy("region").applyInArrow(merge, "fingerprint bigint, count bigint")


def equal_texts(docs: DataFrame, repeated: DataFrame, bits: int) -> DataFrame:
    """(digest, keep_id, group_size) of the texts that several documents share, compared whole.

    Copies meet in Spark's own aggregation, keyed by the text itself: each task first makes one
    row of the copies it holds, so a text that a third of all documents share is no burden.
    """
    wanted = key_filter(repeated, "fingerprint", 27)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(_texts(batch.column(1)))
            prints = [_fingerprint(hashlib.sha256(text).digest(), bits) for text in texts]
            found = np.flatnonzero(wanted.passes(np.array(prints, np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(found)), pa.array([texts[i] for i in found], pa.binary())],
                ["doc_id", "text"],
            )

    texts = docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, text binary")
    groups = texts.groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return groups.where("group_size > 1").select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")


def exact_copies(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the document that stays of its equals.

    Texts are equal when identical with each run of white space as one space; a null text is an
    empty one. Returns doc_id, keep_id (smallest id of the equal texts), group_size (rows, itself
    included), kept and text_sha256 (of the text with single spaces). A null id comes after all
    others; of rows that repeat both id and text one is kept. Other columns are ignored.
    """
    marked = store(_digests(docs, fingerprint_bits))
    groups = store(equal_texts(docs, store(repeated_fingerprints(marked)), fingerprint_bits))
    same = (F.col("m.digest") == F.col("g.digest")) & F.col("m.doc_id").eqNullSafe(F.col("g.keep_id"))
    firsts = groups.alias("g").join(marked.alias("m"), same)
    firsts = firsts.groupBy("g.digest", "keep_id", "group_size").agg(F.min("row").alias("kept_row"))
    alone = F.col("group_size").isNull()
    return marked.join(firsts, "digest", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("kept_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
