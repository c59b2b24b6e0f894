"""Mixing sources to target weights, in packed blocks of fixed length.

The words of each source are packed end to end into blocks. Every source takes
as many slots of the mix as its target asks for, and each slot is thrown into an
output shard, so a shard's counts of the sources are a multinomial draw. Slot
numbers run through a pseudorandom permutation of the source's block numbers
(another one for each further pass over the source), and slots join blocks by
number. Only DataFrame operations are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservekit.llm.storing import store

WORD = r"[^\x20\x09-\x0D]+"
#: Parts into which each source's documents are dealt to number their words.
PARTS = 4096
SLOTS_PER_ROW = 4096
SLOTS_PER_TASK = 1 << 16


@dataclass(frozen=True)
class MixSettings:
    """``weights`` go to the sources in order of name, over and over; null comes last.

    The mix takes ``total`` times all words, from no source more than ``most``
    times its own words.
    """

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    total: float = 1.5
    most: float = 2.0
    block_words: int = 256
    shard_blocks: int = 8192
    seed: int = 20240229
    rounds: int = 24


def source_targets(sized: DataFrame, settings: MixSettings) -> DataFrame:
    """source, source_no, source_size and target of every source of ``sized`` (source, size).

    Sources are filled by weight up to their limit: taken in order of limit
    per weight, one is full where the share left for it passes its limit.
    """
    weights = F.array(*[F.lit(float(w)) for w in settings.weights])
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("source_no", F.row_number().over(order)).withColumns(
        {
            "weight": F.element_at(weights, (F.col("source_no") - 1) % len(settings.weights) + 1),
            "limit": F.lit(settings.most) * F.col("source_size"),
        }
    )
    all_rows = Window.partitionBy(F.lit(0))
    by_fill = all_rows.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, onward = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    wanted = F.lit(settings.total) * F.sum("source_size").over(all_rows)
    left = wanted - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    full = left * F.col("weight") >= F.col("limit") * F.sum("weight").over(onward)
    sources = sources.withColumns({"full": full, "wanted": wanted})
    taken = F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(all_rows)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(all_rows)
    share = F.when(F.col("full"), F.col("limit")).otherwise((F.col("wanted") - taken) * F.col("weight") / open_weight)
    return sources.select("source", "source_no", "source_size", share.alias("target"))


def permuted(index: Column, size: Column, key: Column, rounds: int) -> Column:
    """Where ``index`` goes in a pseudorandom permutation of ``0 .. size - 1`` chosen by ``key``.

    Every round pairs the numbers around a random centre and swaps a pair or
    not by the hash of its larger member, so each round, and all together,
    map no two numbers to one, for any size.
    """

    def swap(now: Column, number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, number), size) - now, size)
        return F.when(F.xxhash64(key, number, F.greatest(now, partner)) % 2 == 0, partner).otherwise(now)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), swap)


@dataclass(frozen=True)
class Mix:
    """The packed documents and what the mix takes from them.

    ``documents``: doc_id, size, source, source_no, source_size, target and
    ``first``, the number of the document's first word in its source.
    ``slots``: source_no, block, shard and slot_key, whose order is that of the
    shard's slots.
    """

    documents: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self, *columns: str) -> DataFrame:
        """Each block's stretch of each document: source_no, first, block, from_word and n_words."""
        width = self.block_words
        last = F.floor((F.col("first") + F.col("size") - 1) / width)
        spread = self.documents.where("size > 0").select(
            "source_no", "first", "size", *columns, F.explode(F.sequence(F.floor(F.col("first") / width), last)).alias("block")
        )
        start = F.greatest(F.col("first"), F.col("block") * width)
        end = F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * width)
        return spread.select(
            "source_no", "first", *columns, "block", (start - F.col("first")).alias("from_word"), (end - start).alias("n_words")
        )


def plan_mix(docs: DataFrame, settings: MixSettings = MixSettings()) -> Mix:
    """Plan the mix of ``docs`` (doc_id, text, source).

    A null text has no words; documents without words are taken from nowhere.
    A null source is a source of its own. Repeated rows are documents of their
    own. The plan depends on rows and settings only, not on their order.
    """
    sized = store(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id", "text").alias("text_key"),
        )
    )
    targets = store(source_targets(sized, settings))
    named = targets.withColumnRenamed("source", "source_name")
    sized = sized.join(named, F.col("source").eqNullSafe(F.col("source_name"))).drop("source_name")
    sized = sized.withColumn("part", F.pmod("text_key", F.lit(PARTS)))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sized.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    parts = parts.select("source_no", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_first"))
    within = Window.partitionBy("source_no", "part").orderBy("text_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    documents = store(
        sized.join(parts, ["source_no", "part"])
        .withColumn("first", F.col("part_first") + F.sum("size").over(within) - F.col("size"))
        .drop("part", "part_first")
    )

    blocks = F.ceil(F.col("source_size") / settings.block_words)
    wanted = F.round(F.col("target") / F.col("source_size") * blocks).cast("long")
    counts = targets.where("source_size > 0").select("source_no", blocks.alias("blocks"), wanted.alias("wanted"))
    total = counts.agg(F.sum("wanted")).first()[0] or 0
    shards = max(1, -(-total // settings.shard_blocks))
    step = SLOTS_PER_ROW
    slots = (
        counts.where("wanted > 0")
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("wanted") - 1, F.lit(step).cast("long"))).alias("at"))
        .repartition(max(1, total // SLOTS_PER_TASK + 1), "source_no", "at")
        .select("*", F.explode(F.sequence("at", F.least(F.col("at") + step, F.col("wanted")) - 1)).alias("slot"))
    )
    seed = F.lit(settings.seed)
    turn = F.xxhash64(seed, "source_no", F.floor(F.col("slot") / F.col("blocks")))
    slots = slots.select(
        "source_no",
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), turn, settings.rounds).alias("block"),
        F.pmod(F.xxhash64(seed + 1, "source_no", "slot"), F.lit(shards)).alias("shard"),
        F.xxhash64(seed + 2, "source_no", "slot").alias("slot_key"),
    )
    return Mix(documents, slots, settings.block_words)


def words_taken(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Per row of ``docs``: doc_id, size, source_size, target and ``taken``, the words the mix takes from it."""
    mix = plan_mix(docs, settings)
    times = mix.slots.groupBy("source_no", "block").agg(F.count("*").alias("times"))
    taken = (
        mix.pieces()
        .join(times, ["source_no", "block"])
        .groupBy("source_no", "first")
        .agg(F.sum(F.col("n_words") * F.col("times")).alias("taken"))
    )
    keys = [F.when(F.col("size") > 0, F.col("first")).alias("first")]  # empty documents share a place
    rows = mix.documents.select("doc_id", "size", "source_size", "target", "source_no", *keys)
    return rows.join(taken, ["source_no", "first"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_blocks(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The mix itself: shard, slot_key, source, doc_id, from_word, n_words and text of every stretch.

    Blocks stand in their shard by slot_key, stretches in their block by
    block_word. The text's words are joined by single spaces.
    """
    mix = plan_mix(docs, settings)
    width = settings.block_words
    texts = docs.select(F.xxhash64("doc_id", "text").alias("text_key"), F.col("text")).where("text is not null").distinct()
    packed = mix.documents.where("size > 0").join(texts, "text_key")
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    first_block = F.floor(F.col("first") / width)
    last_block = F.floor((F.col("first") + F.col("size") - 1) / width)

    def stretch(block: Column) -> Column:
        start = F.greatest(block * width - F.col("first"), F.lit(0))
        end = F.least((block + 1) * width - F.col("first"), F.col("size"))
        text = F.array_join(F.slice("words", (start + 1).cast("int"), (end - start).cast("int")), " ")
        at = F.col("first") + start - block * width
        return F.struct(block.alias("block"), at.alias("block_word"), start.alias("from_word"), (end - start).alias("n_words"), text.alias("text"))

    pieces = packed.withColumn("words", words).select(
        "source_no", "source", "doc_id", F.inline(F.transform(F.sequence(first_block, last_block), stretch))
    )
    return mix.slots.join(pieces, ["source_no", "block"]).select(
        "shard", "slot_key", "source", "doc_id", "block_word", "from_word", "n_words", "text"
    )
