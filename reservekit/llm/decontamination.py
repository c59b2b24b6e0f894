"""Benchmark passages inside training documents, found by spaced seeds.

A seed is a fixed mask over consecutive words that hashes only some of them, so
a passage is still found when words at ignored positions were replaced. Seeds of
all benchmark items and of all documents are joined; every hit fixes how an item
would lie over a document, and that alignment is then compared word by word,
letting substitutions pass as long as equal words around them outweigh them.
Items shorter than a mask are found where all their words stand in a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservekit.llm.keyfilter import key_filter
from reservekit.llm.storing import store
from reservekit.llm.textblocks import BASE, Block, mix, text_blocks

MASKS = ("110101110011", "101110011101", "111001101011")


@dataclass(frozen=True)
class OverlapSettings:
    """An overlap counts from ``min_words`` equal words, or ``min_share`` of a shorter item's words.

    ``penalty`` is how many equal words one replaced word must be made up by. A document is
    dropped from ``drop_words`` equal words on: shorter items, down to a single word, are
    reported wherever they stand, but so short a match says nothing about a document.
    A document is sent to a task once for every ``items_at_once`` items that it may hold.
    """

    masks: tuple[str, ...] = MASKS
    min_words: int = 13
    min_share: float = 0.8
    penalty: int = 3
    drop_words: int = 8
    items_at_once: int = 64


def _one_case(text: str) -> Column:
    """``text`` in upper case, where ß and its rare capital both become SS."""
    return F.upper(F.replace(F.col(text), F.lit("ẞ"), F.lit("ß")))


def _word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each text's first word in them."""
    starts, ends = block.words()
    return block.span_hash(block.prefix_hash(), starts, ends), np.searchsorted(starts, block.offsets)


def _seeds(hashes: np.ndarray, edges: np.ndarray, masks: tuple[str, ...]) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, word position, hash) of every seed, mask by mask."""
    for mask in masks:
        count = len(hashes) - len(mask) + 1
        if count <= 0:
            continue
        seed = np.full(count, int(mask, 2) % 2**64, np.uint64)
        for i in (i for i, bit in enumerate(mask) if bit == "1"):
            seed *= np.uint64(BASE)
            seed += hashes[i : i + count]
        text = np.searchsorted(edges, np.arange(count), "right") - 1
        inside = np.arange(count) + len(mask) <= edges[text + 1]
        at = np.flatnonzero(inside)
        yield text[at], at - edges[text[at]], mix(seed[at])


def _seed_rows(rows: DataFrame, masks: tuple[str, ...], passing=None) -> DataFrame:
    """(seed, key, position) of ``rows`` (key bigint, text in one case)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for first, block in text_blocks(batch.column(1)):
                for text, at, seed in _seeds(*_word_hashes(block), masks):
                    if passing is not None:
                        ok = passing.passes(seed)
                        text, at, seed = text[ok], at[ok], seed[ok]
                    columns = [seed.view(np.int64), keys[first + text], at.astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["seed", "key", "position"])

    return rows.mapInArrow(run, "seed bigint, key bigint, position bigint")


def row_key(*columns: str) -> Column:
    """A key that tells rows apart by content, whatever their ids."""
    return F.xxhash64(*[F.col(c) for c in columns])


def _overlap(document: np.ndarray, item: np.ndarray, shift: int, penalty: int) -> tuple[int, int, int]:
    """Best stretch of the item laid over the document at ``shift``: start in the document, words, equal words."""
    start, end = max(0, shift), min(len(document), shift + len(item))
    equal = document[start:end] == item[start - shift : end - shift]
    score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -penalty))])
    lowest = np.minimum.accumulate(score)
    to = int(np.argmax(score - lowest))
    since = int(np.argmin(score[: to + 1]))
    return start + since, to - since, int(equal[since:to].sum())


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Overlaps of ``docs`` (doc_id, text) with ``benchmark`` (item_id, text).

    One row per document and item: doc_key, doc_id, item_id, first_word,
    n_words (length of the best stretch) and n_equal (equal words in it). Documents without an
    overlap have no row. Null and empty texts overlap with nothing. Rows are told
    apart by id and text, so repeated rows are reported once, and a null id is
    reported as null.
    """
    items = store(
        benchmark.where("text is not null").select("item_id", _one_case("text").alias("item_text")).distinct()
        .withColumn("item_key", row_key("item_id", "item_text"))
    )
    n_words = F.size(F.regexp_extract_all("item_text", F.lit(r"[^ \t\n\x0B\f\r]+"), F.lit(0)))
    short = n_words.between(1, min(map(len, settings.masks)) - 1)
    lengths = [n for (n,) in items.where(short).select(n_words).distinct().collect()]  # fewer than a mask has places
    seeds = _seed_rows(items.select("item_key", "item_text"), settings.masks)
    for n in lengths:
        seeds = seeds.unionByName(_seed_rows(items.where(n_words == n).select("item_key", "item_text"), ("1" * n,)))
    wanted = store(seeds.toDF("seed", "item_key", "item_at"))
    masks = (*settings.masks, *("1" * n for n in lengths))
    keyed = docs.select(row_key("doc_id", "text").alias("doc_key"), "doc_id", "text")
    hits = _seed_rows(keyed.select("doc_key", _one_case("text")), masks, key_filter(wanted, "seed"))
    met = store(
        hits.join(wanted, "seed")
        .select(F.col("key").alias("doc_key"), "item_key", (F.col("position") - F.col("item_at")).alias("shift"))
        .groupBy("doc_key", "item_key")
        .agg(F.collect_set("shift").alias("shifts"))
    )
    flagged = key_filter(met, "doc_key")

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(flagged.passes(batch.column(0).to_numpy(zero_copy_only=False))))

    texts = keyed.mapInArrow(chosen, keyed.schema).distinct().withColumn("text", _one_case("text"))
    parts = met.groupBy("doc_key").agg(F.ceil(F.count("*") / settings.items_at_once).alias("parts"))
    laid = (
        met.join(parts, "doc_key")
        .join(items, "item_key")
        .groupBy("doc_key", F.pmod(F.xxhash64("item_key"), "parts").alias("part"))
        .agg(F.collect_list(F.struct("item_id", "item_text", "shifts")).alias("laid"))
    )
    rows = texts.join(laid, "doc_key").select("doc_key", "doc_id", "text", "laid")

    def words(column: pa.Array) -> list[np.ndarray]:
        hashed = [_word_hashes(block) for _, block in text_blocks(column)]
        return [hashes[a:b] for hashes, edges in hashed for a, b in zip(edges[:-1], edges[1:])]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents, owners = words(batch.column(2)), pc.list_parent_indices(batch.column(3))
            item_ids, item_texts, shifts = batch.column(3).flatten().flatten()
            found, enough = [], []
            for owner, item, places in zip(owners.to_pylist(), words(item_texts), shifts):
                laid_over = (_overlap(documents[owner], item, shift, settings.penalty) for shift in places.as_py())
                found.append(max(laid_over, key=lambda f: (f[2], f[1], -f[0])))
                enough.append(found[-1][2] >= min(settings.min_words, settings.min_share * len(item)))
            columns = [batch.column(0).take(owners), batch.column(1).take(owners), item_ids]
            columns += [pa.array([f[k] for f in found], pa.int64()) for k in range(3)]
            names = ["doc_key", "doc_id", "item_id", "first_word", "n_words", "n_equal"]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(enough, pa.bool_()))

    kinds = {"doc_id": docs.schema["doc_id"].dataType, "item_id": benchmark.schema["item_id"].dataType}
    ids = ", ".join(f"{name} {kind.simpleString()}" for name, kind in kinds.items())
    schema = f"doc_key bigint, {ids}, first_word bigint, n_words bigint, n_equal bigint"
    best = F.max(F.struct("n_equal", "n_words", (-F.col("first_word")).alias("back"))).alias("best")
    return (
        rows.mapInArrow(compare, schema)
        .groupBy("doc_key", "doc_id", "item_id")
        .agg(best)
        .select("doc_key", "doc_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.n_words", "best.n_equal")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """The documents without an overlap of ``drop_words`` equal words or more, with their own columns."""
    found = benchmark_overlaps(docs, benchmark, settings).where(F.col("n_equal") >= settings.drop_words)
    found = found.select("doc_key").distinct()
    return docs.join(found, row_key("doc_id", "text") == found["doc_key"], "left_anti")
