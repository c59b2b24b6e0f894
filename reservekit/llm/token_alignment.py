"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
a group of corresponding tokens ends. The bytes where one tokenizer's tokens end
are marked, and the other's ends are looked up among the marks, all of a chunk of
documents at once.

A pair of tokens that share a group is linked. How telling a link is depends on
the number of documents that have it, so documents are read in chunks: a chunk
keeps its documents' links as places in its own list of different pairs, only
these lists are counted over the corpus, and the counts come back to the chunk.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reservekit.llm.storing import store

#: How the byte-level vocabulary splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE, PIECES_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
CHUNK_BYTES = 1 << 20
CHUNKS_AT_ONCE = 16  # a chunk's arrays take some megabytes
PAIR_SHIFT = 20  # a pair of ids is one number: first id << 20 | second id
_SPREAD = 64  # groups with more links than this are counted by different ids


class Tokenizers:
    """Both tokenizers of a folder, with the bytes of each token."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES_FILE))
        self.bytes_first = sorted(ranks, key=ranks.get)
        self.bytes_second = []
        for i in range(self.second.vocab_size()):
            piece = self.second.id_to_piece(i)
            one_byte = self.second.is_byte(i)
            self.bytes_second.append(bytes([int(piece[3:-1], 16)]) if one_byte else piece.replace("▁", " ").encode())
        self.lengths = [np.array([len(t) for t in each]) for each in (self.bytes_first, self.bytes_second)]
        ids = np.arange(max(map(len, self.lengths)))
        self.written = np.stack([np.char.add(ids.astype("S6"), sign) for sign in (b",", b"|", b";")]).astype("S8")

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids by both tokenizers of a space and the text; none where the second's bytes are not those.

        The first one is byte-level and gives every text back.
        """
        second = self.second.encode(text) if text else []
        if not text or b"".join(map(self.bytes_second.__getitem__, second)) != b" " + text.encode():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return self.first.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64), np.array(second, np.int64)


@cache
def tokenizers(folder: str) -> Tokenizers:
    """Loaded once per Python process."""
    return Tokenizers(folder)


def align(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of first and second tokens in each group, for ascending ends with equal last ones."""
    both = [np.asarray(ends, np.int64) for ends in (first_ends, second_ends)]
    sizes = []
    for ends, others in (both, both[::-1]):
        ends_there = np.zeros(others[-1] + 1 if len(others) else 0, bool)
        ends_there[others] = True
        sizes.append(np.diff(np.flatnonzero(ends_there[ends]), prepend=-1))
    return sizes[0], sizes[1]


Groups = tuple[np.ndarray, np.ndarray]


def _digests(tools: Tokenizers, ids: Groups, groups: Groups, edges: np.ndarray) -> list[str]:
    """SHA-256 of each document's groups, written ``a1,a2|b1;a3|b2,b3``; '' for one without tokens.

    ``edges`` are the documents' first places among the tokens of both sides together.
    """
    written = np.empty(len(ids[0]) + len(ids[1]), "S8")
    before = [np.cumsum(n) - n for n in groups]
    for side in (0, 1):
        sign = np.zeros(len(ids[side]), np.int8)
        sign[before[side] + groups[side] - 1] = side + 1
        place = np.arange(len(sign)) + np.repeat(before[1 - side] + side * groups[0], groups[side])
        written[place] = tools.written[sign, ids[side]]
    letters = written.view(np.uint8)
    used = letters != 0
    at = np.append(0, np.cumsum(used.reshape(-1, 8).sum(axis=1)))[edges]
    text = letters[used].tobytes()
    return [hashlib.sha256(text[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(at[:-1], at[1:])]


def _links(ids: Groups, groups: Groups, document: np.ndarray) -> Groups:
    """Different linked pairs of each document (number << 2 * PAIR_SHIFT | pair), ascending, and how often each is linked."""
    (first, second), (n, m) = ids, groups
    starts, others = np.cumsum(n) - n, np.cumsum(m) - m
    small = n * m <= _SPREAD
    size = (n * m)[small]
    of = np.repeat(np.flatnonzero(small), size)
    within = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
    own = document << 2 * PAIR_SHIFT
    pairs = [own[of] | (first[starts[of] + within // m[of]] << PAIR_SHIFT) | second[others[of] + within % m[of]]]
    times = [np.ones(len(of), np.int64)]
    for g in np.flatnonzero(~small):  # long groups repeat few ids: one entry for equal pairs
        a, count_a = np.unique(first[starts[g] : starts[g] + n[g]], return_counts=True)
        b, count_b = np.unique(second[others[g] : others[g] + m[g]], return_counts=True)
        pairs.append((own[g] | (a[:, None] << PAIR_SHIFT) | b).ravel())
        times.append((count_a[:, None] * count_b).ravel())
    pairs, times = np.concatenate(pairs), np.concatenate(times)
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    different = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
    return pairs[different], np.add.reduceat(times[order], different) if len(pairs) else times


_CHUNK = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64()}
_CHUNK |= {"groups_sha256": pa.string(), "n_pairs": pa.int32(), "place": pa.int32(), "times": pa.int64()}
_CHUNK |= {"pairs": pa.int64(), "documents": pa.int32()}


def _chunk(tools: Tokenizers, doc_ids: list[int | None], texts: list[str | None]) -> pa.RecordBatch:
    """One row: facts of the documents, their links as places in the list of different pairs, and that list."""
    encoded = [tools.encode(text) for text in texts]
    tokens = tuple(np.array([len(pair[side]) for pair in encoded]) for side in (0, 1))
    ids = tuple(np.concatenate([pair[side] for pair in encoded]) for side in (0, 1))
    # Both sides cut the same bytes of each document, so no group spans two of them.
    groups = align(*[np.cumsum(tools.lengths[side][ids[side]]) for side in (0, 1)])
    document = np.repeat(np.arange(len(texts)), tokens[0])[np.cumsum(groups[0]) - groups[0]]
    linked, times = _links(ids, groups, document)
    pairs, place = np.unique(linked & ((1 << 2 * PAIR_SHIFT) - 1), return_inverse=True)

    def per_document(of: np.ndarray, amount: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(of, amount, minlength=len(texts)).astype(np.int64)

    values = {
        "doc_id": doc_ids,
        "n_a": tokens[0],
        "n_b": tokens[1],
        "n_groups": per_document(document),
        "n_links": per_document(document, groups[0] * groups[1]),
        "groups_sha256": _digests(tools, ids, groups, np.append(0, np.cumsum(tokens[0] + tokens[1]))),
        "n_pairs": per_document(linked >> 2 * PAIR_SHIFT).astype(np.int32),
        "place": place.astype(np.int32),
        "times": times,
        "pairs": pairs,
        "documents": np.bincount(place, minlength=len(pairs)).astype(np.int32),
    }
    arrays = [pa.array(values[name], kind) for name, kind in _CHUNK.items()]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in arrays]
    return pa.RecordBatch.from_arrays(lists, list(_CHUNK))


def aligned_chunks(docs: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Tokenize and align every document; one row per chunk of about ``chunk_bytes`` of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = tokenizers(folder)
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1] or "") + 64
                if size >= chunk_bytes:
                    yield _chunk(tools, doc_ids, texts)
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield _chunk(tools, doc_ids, texts)

    kinds = {pa.int64(): "bigint", pa.int32(): "int", pa.string(): "string"}
    schema = ", ".join(f"{name} array<{kinds[kind]}>" for name, kind in _CHUNK.items())
    chunks = docs.select("doc_id", "text").mapInArrow(run, schema)
    return chunks.withColumn("chunk", F.monotonically_increasing_id())


def pair_counts(chunks: DataFrame) -> DataFrame:
    """(pair, documents, is_best): documents that hold each pair linked; best pairs of their first id."""
    pairs = chunks.select(F.explode(F.arrays_zip("pairs", "documents")).alias("p")).select("p.*")
    counts = pairs.groupBy(F.col("pairs").alias("pair")).agg(F.sum("documents").alias("documents"))
    of_first = Window.partitionBy(F.shiftright("pair", PAIR_SHIFT))  # at most one row per second id
    return counts.withColumn("is_best", F.col("documents") == F.max("documents").over(of_first))


def token_alignment(docs: DataFrame, folder: str | None = None, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): how its tokens by two tokenizers correspond.

    ``folder`` holds the vocabulary files on every executor (by default the environment's
    TOKENIZER_DIR). Returns doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens that
    share a group), n_best (links whose pair is in as many documents as any pair of its first id),
    count_sum (documents of the pair, summed over links) and groups_sha256 (digest of the ids in
    groups). A null or empty text, and one that a tokenizer does not give back byte by byte, has
    zeros and an empty digest. Repeated rows each count as a document; other columns are ignored.
    """
    chunks = store(
        aligned_chunks(docs, folder or os.environ["TOKENIZER_DIR"], chunk_bytes), group_rows=CHUNKS_AT_ONCE
    )
    counts = store(pair_counts(chunks))
    wanted = chunks.select("chunk", F.explode("pairs").alias("pair"))
    known = wanted.join(counts, "pair").groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("pair", "documents", "is_best"))).alias("known")
    )
    known = known.select("chunk", F.col("known.documents").alias("total"), F.col("known.is_best").alias("is_best"))
    columns = list(_CHUNK)[:-2]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].values for name in [*columns, "total", "is_best"]}
                total, best = (
                    np.zeros(0, np.int64) if row[name] is None else row[name].to_numpy(zero_copy_only=False)
                    for name in ("total", "is_best")
                )
                place, times = row["place"].to_numpy(), row["times"].to_numpy()
                edges = np.append(0, np.cumsum(row["n_pairs"].to_numpy()))
                sums = [np.append(0, np.cumsum(times * by[place])) for by in (best, total)]
                made = {"n_best": sums[0], "count_sum": sums[1]}
                made = {name: pa.array(np.diff(at[edges]).astype(np.int64)) for name, at in made.items()}
                yield pa.RecordBatch.from_arrays([made.get(name, row.get(name)) for name in names], names)

    schema = ", ".join(f"{name} {'string' if name == 'groups_sha256' else 'bigint'}" for name in names)
    return chunks.select("chunk", *columns).join(known, "chunk", "left").mapInArrow(run, schema)
