"""Near-duplicate documents: MinHash banding, verified links, connected components.

A document is its set of distinct five-word shingles (A-Z lowered; words are
runs of characters other than space and ``\\t\\n\\v\\f\\r``); a shorter text is
one shingle, and a text without words is linked with nothing. Two documents
are linked where their sets' Jaccard similarity reaches the threshold.

1. Documents with equal sets form a class, and its smallest id stands for it
   from here on, so copies by the million cost one aggregation.
2. Universal hash functions give each set its minima. Bands of minima deal the
   sets into buckets; two sets at the threshold miss each other in every band
   with a probability below one in a million.
3. In each bucket, every member is compared with the member that has most
   company over all bands (the likely original of a family): first by the
   minima themselves (one byte each, six standard deviations below the
   threshold), then by the full sets.
4. Buckets that these links leave in several components have their members'
   full sets compared in blocks, so no two components that a link joins stay
   apart, while no pairs are ever listed. Buckets with the same members are
   compared once.
5. Alternating large-star and small-star steps find the components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from reservekit.llm.components import connected_components
from reservekit.llm.keyfilter import key_filter
from reservekit.llm.storing import store
from reservekit.llm.textblocks import Block, map_texts, mix, ngram_hash, text_blocks


@dataclass(frozen=True)
class NearDuplicateSettings:
    """``threshold`` in hundredths; ``bands`` bands of ``rows`` minima each.

    ``block_shingles`` bounds what is compared at once where a bucket holds
    several components.
    """

    threshold: int = 85
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    block_shingles: int = 32768

    @property
    def least_equal_minima(self) -> int:
        """Equal minima below which a pair is surely under the threshold."""
        n, s = self.bands * self.rows, self.threshold / 100
        return int(n * s - 6 * (n * s * (1 - s)) ** 0.5)


def _shingle_sets(block: Block, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    block = block.lowered()
    starts, ends = block.words()
    hashes = block.span_hash(block.prefix_hash(), starts, ends)
    shingles = ngram_hash(hashes, size)
    edges = np.searchsorted(starts, block.offsets)
    sets = []
    for a, b in zip(edges[:-1], edges[1:]):
        if b - a >= size:
            sets.append(np.unique(shingles[a : b - size + 1]))
        else:
            sets.append(ngram_hash(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return sets


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def shingle_profiles(docs: DataFrame, settings: NearDuplicateSettings, keep: list[str]) -> DataFrame:
    """Per document: set size, 128-bit identity of the set, band keys and the minima's low bytes."""
    count = settings.bands * settings.rows
    draw = np.random.default_rng(7)
    factors = draw.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 2**32, count, dtype=np.uint32)
    band_salts = mix(np.arange(1, settings.bands + 1, dtype=np.uint64))

    def minima(shingles: np.ndarray) -> np.ndarray:
        low = (shingles >> np.uint64(32)).astype(np.uint32)
        out = np.full(count, 0xFFFFFFFF, np.uint32)
        for at in range(0, len(low), 4096):
            part = low[None, at : at + 4096] * factors[:, None]
            part += shifts[:, None]
            np.minimum(out, part.min(axis=1), out=out)
        return out

    def profile(texts: pa.Array) -> list[pa.Array]:
        sets = [x for _, block in text_blocks(texts) for x in _shingle_sets(block, settings.shingle_words)]
        sizes = np.array([len(x) for x in sets], np.int64)
        sums = np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64)
        folds = np.array([np.bitwise_xor.reduce(mix(x)) if len(x) else 0 for x in sets], np.uint64)
        least = np.stack([minima(x) for x in sets])
        bands = np.repeat(band_salts[None, :], len(sets), axis=0)
        for row in range(settings.rows):
            bands = mix(bands + least[:, row :: settings.rows])
        low_bytes = mix(least.astype(np.uint64)).astype(np.uint8)
        return [
            pa.array(sizes),
            pa.array(sums.view(np.int64)),
            pa.array(folds.view(np.int64)),
            _lists([b if n else b[:0] for b, n in zip(bands, sizes)]),
            pa.array([x.tobytes() for x in low_bytes], pa.binary()),
        ]

    fields = [
        StructField("n_shingles", LongType()),
        StructField("set_sum", LongType()),
        StructField("set_fold", LongType()),
        StructField("bands", ArrayType(LongType())),
        StructField("minima", BinaryType()),
    ]
    return map_texts(docs, profile, fields, keep=keep)


def _alike(pairs: DataFrame, sets: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """The pairs (u, v) whose minima agree often enough to be worth a full comparison."""
    side = sets.select("node", "minima")
    both = pairs.join(side.toDF("u", "minima_u"), "u").join(side.toDF("v", "minima_v"), "v")
    width, least = settings.bands * settings.rows, settings.least_equal_minima

    def agree(batches):
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, width) for i in (2, 3)
            )
            yield batch.select([0, 1]).filter(pa.array((a == b).sum(axis=1) >= least))

    return both.select("u", "v", "minima_u", "minima_v").mapInArrow(agree, "u bigint, v bigint")


def _full_sets(nodes: DataFrame, docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """(node, shingles) of the documents in ``nodes``, from their whole texts."""
    nodes = store(nodes.select("node").distinct())
    wanted = key_filter(nodes, "node")

    def sets(batches):
        for batch in batches:
            batch = batch.filter(pa.array(wanted.passes(batch.column(0).to_numpy(zero_copy_only=False))))
            if batch.num_rows:
                found = [x for _, b in text_blocks(batch.column(1)) for x in _shingle_sets(b, settings.shingle_words)]
                yield pa.RecordBatch.from_arrays([batch.column(0), _lists(found)], ["node", "shingles"])

    known = docs.where("doc_id is not null").select("doc_id", "text")
    return store(known.mapInArrow(sets, "node bigint, shingles array<bigint>").join(nodes, "node", "left_semi"))


def _confirmed(pairs: DataFrame, docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    full = _full_sets(pairs.select(F.explode(F.array("u", "v")).alias("node")), docs, settings)
    shared = F.size(F.array_intersect("a", "b"))
    return (
        pairs.join(full.toDF("u", "a"), "u")
        .join(full.toDF("v", "b"), "v")
        .where(100 * shared >= settings.threshold * (F.size("a") + F.size("b") - shared))
        .select("u", "v")
    )


def _shared_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every set on the left with every one on the right."""
    def flat(sets):
        return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])

    (a, of_a), (b, of_b) = flat(left), flat(right)
    common = np.intersect1d(a, b)
    shared = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(common), 4096):
        part, sides = common[at : at + 4096], []
        for values, of, sets in ((a, of_a, left), (b, of_b, right)):
            column = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[column] == values
            side = np.zeros((len(sets), len(part)), np.float32)
            side[of[hit], column[hit]] = 1
            sides.append(side)
        shared += sides[0] @ sides[1].T
    return shared


def _links_between(split: DataFrame, docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Links (u, v) between members of one bucket that lie in different components, one for each two components.

    ``split``: bucket, node, n_shingles and component. A bucket's members are
    dealt into blocks of bounded size, and full sets are compared block by block
    inside the tasks, so only links leave them, never pairs.
    """
    size = F.ceil(F.sum("n_shingles") / settings.block_shingles).alias("blocks")
    dealt = split.join(split.groupBy("bucket").agg(size), "bucket")
    dealt = dealt.select("bucket", "node", "component", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"))
    full = _full_sets(split, docs, settings)
    blocks = store(
        dealt.join(full, "node")
        .groupBy("bucket", "block")
        .agg(F.collect_list(F.struct("node", "component", "shingles")).alias("members"))
    )
    pairs = blocks.toDF("bucket", "block", "a").join(blocks.toDF("bucket", "other", "b"), "bucket").where("block <= other")

    def compare(batches):
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                sides = []
                for column in (0, 1):
                    nodes, components, shingles = batch.column(column)[i].values.flatten()
                    sets = np.split(shingles.flatten().to_numpy(), np.cumsum(shingles.value_lengths().to_numpy())[:-1])
                    sides.append((nodes.to_numpy(), components.to_numpy(), sets))
                (u, cu, a), (v, cv, b) = sides
                if cu.min() == cu.max() == cv.min() == cv.max():
                    continue
                shared = _shared_sizes(a, b).astype(np.int64)
                union = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b]) - shared
                row, column = np.nonzero((100 * shared >= settings.threshold * union) & (cu[:, None] != cv))
                # one link joins two components, however many there are between them
                _, one = np.unique(np.stack([cu[row], cv[column]]), axis=1, return_index=True)
                found.append((u[row[one]], v[column[one]]))
            u, v = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

    return store(pairs.select("a", "b").mapInArrow(compare, "u bigint, v bigint"), arrow_rows=64)


def near_duplicates(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id reachable over links, itself
    included, and ``kept`` says that it is the row's own. Rows that share a
    doc_id count as one document that holds each of their texts. A row without
    doc_id is linked with nothing: its component_id is null and it is kept. An
    empty table gives an empty result; other columns are not read.
    """
    identity = ["set_sum", "set_fold", "n_shingles"]
    profiles = store(shingle_profiles(docs, settings, ["doc_id"]))
    classes = store(
        profiles.where("n_shingles > 0 and doc_id is not null").groupBy(identity).agg(F.min("doc_id").alias("node"))
    )
    sets = store(
        profiles.withColumn("node", F.col("doc_id"))
        .join(classes, [*identity, "node"])
        .dropDuplicates([*identity, "node"])
        .select("node", "n_shingles", "bands", "minima")
    )
    members = sets.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = store(members.join(shared, "bucket"))
    company = members.groupBy("node").agg(F.sum("n").alias("company"))
    members = members.select("bucket", "node", "n_shingles").join(company, "node")
    centre = members.groupBy("bucket").agg(
        F.max(F.struct("company", (-F.col("node")).alias("node"), "n_shingles")).alias("c")
    )
    reach = settings.threshold / 100

    def near_size(a: str, b: str):
        return F.least(a, b) >= reach * F.greatest(a, b)

    first = (
        members.join(centre, "bucket")
        .select("node", "n_shingles", (-F.col("c.node")).alias("other"), F.col("c.n_shingles").alias("other_n"))
        .where((F.col("node") != F.col("other")) & near_size("n_shingles", "other_n"))
        .select(F.least("node", "other").alias("u"), F.greatest("node", "other").alias("v"))
        .distinct()
    )
    links = _confirmed(store(_alike(first, sets, settings)), docs, settings)
    found = store(connected_components(links))

    placed = members.select("bucket", "node", "n_shingles").join(found, "node", "left")
    placed = store(placed.withColumn("component", F.coalesce("component", "node")))
    # documents that are alike share many buckets; of buckets with the same members, one is enough
    identities = [F.bit_xor(F.xxhash64("node", F.lit(salt))).alias(f"fold_{salt}") for salt in (1, 2)]
    split = placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("n"), *identities)
    split = split.where("a < b").groupBy("a", "b", "n", "fold_1", "fold_2").agg(F.min("bucket").alias("bucket"))
    more = _links_between(store(placed.join(split.select("bucket"), "bucket")), docs, settings)
    placed = store(profiles.select("doc_id", *identity).join(classes, identity, "left"))
    texts = placed.where("node is not null").groupBy("doc_id").agg(F.min("node").alias("v"), F.max("node").alias("u"))
    several = texts.where("u > v").select("doc_id", "v")
    without = placed.where("node is null").drop("node")  # a row without words belongs where its document's other rows do
    without = without.join(texts.select("doc_id", F.col("v").alias("node")), "doc_id", "left")
    rows = placed.where("node is not null").unionByName(without)
    joined = placed.join(several, "doc_id").select(F.col("node").alias("u"), "v")
    same = connected_components(found.toDF("u", "v").unionByName(more).unionByName(joined))
    return (
        rows.join(same, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def keep_first_of_each_group(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """The documents whose own id is that of their group, each row once, with their own columns only."""
    kept = near_duplicates(docs, settings).where("kept").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi").distinct()
