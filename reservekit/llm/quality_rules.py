"""Quality rules from repetition: how much of a text lies in repeated n-grams and lines.

Rolling word hashes find every n-gram that a text holds twice or more, for
several lengths. The characters of the words that such n-grams cover, and
those of lines seen earlier in the text, are measured against all characters
in words. Boilerplate loops, spun text and doubled words cover most of a text;
ordinary prose covers little.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from reservekit.llm.textblocks import Block, map_texts, ngram_hash, text_blocks

SYMBOLS = b"#*$%&|<>"
NGRAMS = (3, 5, 7, 10)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_doubled_words", "dup_line_chars"]
FIELDS = [StructField(c, LongType()) for c in [*COUNTS, *[f"repeat_chars_{n}" for n in NGRAMS[1:]]]]

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True


@dataclass(frozen=True)
class QualityLimits:
    """A text fails where a share passes its limit; shares are of the characters in words.

    The base limits hold for every text: at least ``min_words`` words, and at
    most ``max_repeat_words`` of them in repeated three-word windows.
    """

    min_words: int = 50
    max_repeat_words: float = 0.5
    max_repeat_chars: dict[int, float] = field(default_factory=lambda: {5: 0.4, 7: 0.35, 10: 0.3})
    max_dup_line_chars: float = 0.4
    max_doubled_words: float = 0.2
    max_symbols_per_word: float = 0.3


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """Which keys also occur at a smaller index."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    out = np.zeros(len(keys), bool)
    out[order[1:][ordered[1:] == ordered[:-1]]] = True
    return out


def _per_text(of: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(of, weights, n).astype(np.int64)


def _measure(block: Block) -> np.ndarray:
    n, prefix, chars = len(block), block.prefix_hash(), block.characters_before()
    starts, ends = block.words()
    of = np.searchsorted(block.offsets, starts, "right") - 1
    salt = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    hashes, length = block.span_hash(prefix, starts, ends), chars[ends] - chars[starts]
    covered = {}
    candidates = np.arange(max(0, len(starts) - NGRAMS[0] + 1))
    for size in NGRAMS:  # a repeated n-gram starts where a shorter one is repeated
        candidates = candidates[candidates + size <= len(starts)]
        candidates = candidates[of[candidates] == of[candidates + size - 1]]
        keys = ngram_hash(hashes, size)[candidates] + salt[of[candidates]]
        candidates = candidates[_repeated(keys)]
        cover = np.zeros(len(starts), bool)
        for i in range(size):
            cover[candidates + i] = True
        covered[size] = cover
    doubled = np.zeros(len(starts), bool)
    doubled[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])

    breaks = np.flatnonzero(block.data == 10)
    filled = np.diff(block.offsets) > 0
    after = breaks[~np.isin(breaks + 1, block.offsets)] + 1
    line_starts = np.sort(np.concatenate([block.offsets[:-1][filled], after]))
    line_of = np.searchsorted(block.offsets, line_starts, "right") - 1
    line_ends = np.append(breaks, len(block.data))[np.searchsorted(breaks, line_starts)]
    line_ends = np.minimum(line_ends, block.offsets[line_of + 1])
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_of = line_starts[has_word], line_ends[has_word], line_of[has_word]
    again = _seen_before(block.span_hash(prefix, line_starts, line_ends) + salt[line_of])
    word_chars = np.concatenate([[0], np.cumsum(length)])
    line_chars = word_chars[np.searchsorted(starts, line_ends)] - word_chars[np.searchsorted(starts, line_starts)]

    symbols = np.searchsorted(block.offsets, np.flatnonzero(_SYMBOL[block.data]), "right") - 1
    return np.stack(
        [
            _per_text(of, n),
            _per_text(of, n, length),
            _per_text(symbols, n),
            _per_text(line_of[again], n),
            _per_text(of[covered[3]], n),
            _per_text(of[doubled], n),
            _per_text(line_of[again], n, line_chars[again]),
            *[_per_text(of, n, length * covered[size]) for size in NGRAMS[1:]],
        ]
    )


def measure_repetition(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the counts of :data:`FIELDS` to every document.

    A null or empty text, or one without words, has zero for all counts but
    its symbols. Repeated rows are measured each on its own. A column of
    ``docs`` named like a count gives way to it.
    """

    def measure(texts: pa.Array) -> list[pa.Array]:
        parts = [_measure(block) for _, block in text_blocks(texts)]
        return [pa.array(x, pa.int64()) for x in np.concatenate(parts, axis=1)]

    return map_texts(docs, measure, FIELDS, text, keep)


def base_failed(limits: QualityLimits = QualityLimits()) -> Column:
    """Whether measured counts break the base limits."""
    return (F.col("n_words") < limits.min_words) | (
        F.col("n_repeat_words") > F.lit(limits.max_repeat_words) * F.col("n_words")
    )


def passes_quality(limits: QualityLimits = QualityLimits()) -> Column:
    """Whether measured counts keep every limit."""
    chars = F.col("word_chars")
    verdict = ~base_failed(limits)
    for size, most in limits.max_repeat_chars.items():
        verdict &= F.col(f"repeat_chars_{size}") <= F.lit(most) * chars
    return (
        verdict
        & (F.col("dup_line_chars") <= F.lit(limits.max_dup_line_chars) * chars)
        & (F.col("n_doubled_words") <= F.lit(limits.max_doubled_words) * F.col("n_words"))
        & (F.col("n_symbols") <= F.lit(limits.max_symbols_per_word) * F.col("n_words"))
    )


def keep_good_documents(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that keep every limit, with their own columns only."""
    names = [f.name for f in FIELDS]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("text"))
    measured = measure_repetition(packed, keep=["doc"])
    assert set(names) <= set(measured.columns)
    return measured.where(passes_quality(limits)).select("doc.*")
