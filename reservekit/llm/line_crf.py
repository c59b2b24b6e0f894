"""Document quality from lines: a linear-chain conditional random field.

Every line gets features of its own and those of the lines beside it. The field
has two labels, good and bad, and learns how features speak for a label and how
labels follow each other. A document's score is the mean probability of its lines
to be good, by forward-backward marginals, weighted by the lines' lengths.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField

from reservekit.llm.storing import store
from reservekit.llm.textblocks import Block, map_texts, ngram_hash, text_blocks

_CLASSES = np.zeros((6, 256), bool)
_CLASSES[0, list(b"#*$%&|<>~^=@{}[]\\/_")] = True
_CLASSES[1, list(b"!?")] = True
_CLASSES[2, list(range(65, 91))] = True
_CLASSES[3, list(range(48, 58))] = True
_CLASSES[4, list(b".,;:")] = True
_CLASSES[5, list(range(97, 123)) + list(range(128, 256))] = True
OWN_FEATURES = 13


@dataclass(frozen=True)
class TrainingSettings:
    """Bounds and course of the fit, which runs on the Spark driver.

    At most ``max_documents`` labelled documents are taken, those with the
    smallest hash of their id, with all their lines. A long document is learnt
    in consecutive stretches of ``stretch`` lines.
    """

    max_documents: int = 2000
    stretch: int = 32
    steps: int = 250
    rate: float = 0.05
    ridge: float = 2e-3


@dataclass(frozen=True)
class LineField:
    """Weights of the field; positive weights speak for good lines."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    steps: np.ndarray  # [from label, to label]; 1 is good


def line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, lengths in bytes and text index of every line that has a word."""
    starts, ends = block.words()
    of = np.searchsorted(block.offsets, starts, "right") - 1
    breaks = np.concatenate([np.flatnonzero(block.data == 10) + 1, block.offsets])
    line_of_word = np.searchsorted(np.unique(breaks), starts, "right")
    if not len(starts):
        return np.zeros((0, 3 * OWN_FEATURES)), np.zeros(0), np.zeros(0, np.int64)
    first = np.flatnonzero(np.diff(line_of_word, prepend=-1))
    text = of[first]
    last = np.append(first[1:], len(starts)) - 1
    length = (ends[last] - starts[first]).astype(float)
    words = np.diff(np.append(first, len(starts))).astype(float)
    hashes = block.lowered().span_hash(block.lowered().prefix_hash(), starts, ends)
    salt = of.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)

    def share_again(keys: np.ndarray, width: int) -> np.ndarray:
        """Share of a line's windows of words that its text holds more than once."""
        keys = keys + salt[: len(keys)]
        _, back, count = np.unique(keys, return_inverse=True, return_counts=True)
        again = np.zeros(len(starts))
        again[: len(keys)] = count[back] > 1
        again[: len(keys)] *= of[: len(keys)] == of[width - 1 : width - 1 + len(keys)]
        return np.add.reduceat(again, first) / words

    doubled = np.zeros(len(starts))
    doubled[1:] = (hashes[1:] == hashes[:-1]) & (line_of_word[1:] == line_of_word[:-1])
    own = [np.log1p(words), length / words / 10, share_again(hashes, 1), share_again(ngram_hash(hashes, 3), 3)]
    own += [np.add.reduceat(doubled, first) / words, np.minimum(1, np.diff(block.offsets)[text] / 400)]
    for members in _CLASSES:
        before = np.concatenate([[0], np.cumsum(members[block.data])])
        own.append((before[ends[last]] - before[starts[first]]) / length)
    one = np.add.reduceat((ends - starts == 1).astype(float), first) / words
    own = np.stack([*own, one], axis=1)
    above, below = np.zeros_like(own), np.zeros_like(own)
    same = (text[1:] == text[:-1])[:, None]
    above[1:], below[:-1] = own[:-1] * same, own[1:] * same
    return np.hstack([own, above, below]), length, text


def _forward_backward(emit: np.ndarray, steps: np.ndarray, real: np.ndarray):
    """Marginals of good, of label pairs, for padded sequences: emit [docs, lines], real the same."""
    docs, lines = emit.shape
    factor = np.stack([np.ones_like(emit), np.exp(np.clip(emit, -30, 30))], axis=2)
    moves = np.exp(steps)
    ahead, behind = np.zeros((docs, lines, 2)), np.ones((docs, lines, 2))
    now = factor[:, 0]
    ahead[:, 0] = now / now.sum(1, keepdims=True)
    for t in range(1, lines):
        now = (ahead[:, t - 1] @ moves) * factor[:, t]
        now = np.where(real[:, t, None], now, ahead[:, t - 1])
        ahead[:, t] = now / now.sum(1, keepdims=True)
    for t in range(lines - 2, -1, -1):
        now = (behind[:, t + 1] * factor[:, t + 1]) @ moves.T
        now = np.where(real[:, t + 1, None], now, 1.0)
        behind[:, t] = now / now.sum(1, keepdims=True)
    both = ahead * behind
    good = both[:, :, 1] / both.sum(2)
    pairs = ahead[:, :-1, :, None] * moves * (factor[:, 1:] * behind[:, 1:])[:, :, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    return good, pairs * real[:, 1:, None, None]


def fit(features: list[np.ndarray], labels: np.ndarray, settings: TrainingSettings = TrainingSettings()) -> LineField:
    """Fit the field to documents whose lines all carry the document's label (0 or 1)."""
    every = np.vstack(features) if features else np.zeros((0, 3 * OWN_FEATURES))
    width = every.shape[1]
    if not len(every):
        return LineField(np.zeros(width), np.ones(width), np.zeros(width), 0.0, np.zeros((2, 2)))
    mean, scale = every.mean(0), every.std(0) + 1e-6
    pieces = [(i, x[a : a + settings.stretch]) for i, x in enumerate(features) for a in range(0, len(x), settings.stretch)]
    lines = max(len(x) for _, x in pieces)
    x, real = np.zeros((len(pieces), lines, width)), np.zeros((len(pieces), lines), bool)
    for row, (_, piece) in enumerate(pieces):
        x[row, : len(piece)], real[row, : len(piece)] = (piece - mean) / scale, True
    # both labels weigh the same, however rare one is, and so do documents, however long one is
    balance = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    balance = balance / np.array([max(1, len(x)) for x in features])
    of = np.array([i for i, _ in pieces])
    labels, balance = labels[of], balance[of]
    y = labels[:, None] * real
    theta = np.zeros(width + 5)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, settings.steps + 1):
        emit = np.where(real, x @ theta[:width] + theta[width], 0.0)
        good, pairs = _forward_backward(emit, theta[width + 1 :].reshape(2, 2), real)
        miss = (y - good * real) * balance[:, None]
        seen = np.zeros((len(labels), 2, 2))
        seen[np.arange(len(labels)), labels, labels] = real[:, 1:].sum(1)
        moved = ((seen - pairs.sum(1)) * balance[:, None, None]).sum(0)
        slope = np.concatenate([np.einsum("dl,dlf->f", miss, x), [miss.sum()], moved.ravel()]) - settings.ridge * theta
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta += settings.rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return LineField(mean, scale, theta[:width], float(theta[width]), theta[width + 1 :].reshape(2, 2))


def training_documents(docs: DataFrame, marks: DataFrame, max_documents: int) -> DataFrame:
    """(text, label) of at most ``max_documents`` documents of ``marks`` (doc_id, label 0 or 1).

    They are chosen by ids alone; texts are read only of the chosen ones, and none is shuffled.
    """
    known = marks.where("label in (0, 1)").join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = store(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def learn_quality(
    docs: DataFrame, marks: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LineField:
    """Fit the field to the documents that ``marks`` labels; texts without words are left out."""

    def lines(texts: pa.Array) -> list[pa.Array]:
        out = []
        for _, block in text_blocks(texts):
            features, _, text = line_features(block)
            edges = np.searchsorted(text, np.arange(len(block) + 1))
            out += [features[a:b].ravel().tolist() for a, b in zip(edges[:-1], edges[1:])]
        return [pa.array(out, pa.list_(pa.float32()))]

    field = StructField("features", ArrayType(FloatType()))
    chosen = training_documents(docs, marks, settings.max_documents)
    rows = map_texts(chosen, lines, [field], keep=["label"]).where(F.size("features") > 0)
    rows = rows.orderBy("label", F.hash("features")).toArrow()  # sums come out alike wherever the rows lay
    labels = rows.column("label").to_numpy().astype(np.int64)
    features = [np.array(x.values, np.float64).reshape(-1, 3 * OWN_FEATURES) for x in rows.column("features")]
    return fit(features, labels, settings)


def _marginals(emit: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Probability of good for each line of one document."""
    (bb, bg), (gb, gg) = np.exp(steps).tolist()
    odds = np.exp(np.clip(emit, -30, 30)).tolist()
    ahead, share = [], None
    for factor in odds:  # share: probability of good, given the lines so far
        if share is None:
            good, bad = factor, 1.0
        else:
            good, bad = (share * gg + (1 - share) * bg) * factor, share * gb + (1 - share) * bb
        share = good / (good + bad)
        ahead.append(share)
    out, good, bad = np.empty(len(odds)), 1.0, 1.0
    for i in range(len(odds) - 1, -1, -1):
        up, down = ahead[i] * good, (1 - ahead[i]) * bad
        out[i] = up / (up + down)
        good, bad = gg * odds[i] * good + gb * bad, bg * odds[i] * good + bb * bad
        total = good + bad
        good, bad = good / total, bad / total
    return out


def score_documents(docs: DataFrame, field: LineField, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the length-weighted mean probability of a document's lines to be good.

    A null text and one without words score 0. Repeated rows score alike. A column
    named ``score`` gives way to the new one.
    """

    def score(texts: pa.Array) -> list[pa.Array]:
        out = []
        for _, block in text_blocks(texts):
            features, length, of = line_features(block)
            emit = ((features - field.mean) / field.scale) @ field.weights + field.bias
            edges = np.searchsorted(of, np.arange(len(block) + 1))
            for a, b in zip(edges[:-1], edges[1:]):
                good = _marginals(emit[a:b], field.steps)
                out.append(float(good @ length[a:b] / length[a:b].sum()) if b > a else 0.0)
        return [pa.array(out, pa.float64())]

    return map_texts(docs, score, [StructField("score", DoubleType())], text, keep)


def held_out_scores(docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()) -> DataFrame:
    """Score every document; one in five, by a checksum of its id, is held out of the fit.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.3 on). A null id
    is not held out and never trained on.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    field = learn_quality(docs, marks.where(~held_out), settings)
    return score_documents(docs, field, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
