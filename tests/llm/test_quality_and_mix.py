"""Quality rules and scores, benchmark overlaps and source mixing."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from reservekit.llm.decontamination import OverlapSettings, benchmark_overlaps, drop_contaminated
from reservekit.llm.line_crf import _forward_backward, _marginals, held_out_scores, training_documents
from reservekit.llm.quality_rules import keep_good_documents, measure_repetition
from reservekit.llm.source_mixing import MixSettings, mixed_blocks, words_taken
from tests.llm.conftest import prose


def test_repetition_counts_match_a_plain_count(odd_docs):
    for row in measure_repetition(odd_docs, keep=["doc_id", "text", "N_Words"]).collect():
        text = row["text"] or ""
        words = text.encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(len(w.decode()) for w in words)
        assert row["n_repeat_words"] == len(covered)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))


def test_prose_stays_and_loops_go(odd_docs, no_docs):
    kept = keep_good_documents(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 3, 4, None, 10, 11}
    assert keep_good_documents(no_docs).count() == 0


def test_marginals_match_sums_over_all_labellings():
    draw = np.random.default_rng(3)
    emit, steps = draw.normal(size=5), draw.normal(size=(2, 2))
    weights = np.zeros((5, 2))
    for code in range(32):
        labels = [(code >> i) & 1 for i in range(5)]
        score = sum(emit[i] for i in range(5) if labels[i]) + sum(steps[a, b] for a, b in zip(labels, labels[1:]))
        for i, label in enumerate(labels):
            weights[i, label] += np.exp(score)
    expected = weights[:, 1] / weights.sum(1)
    assert np.allclose(_marginals(emit, steps), expected)
    assert np.allclose(_forward_backward(emit[None], steps, np.ones((1, 5), bool))[0][0], expected)


def test_training_reads_only_the_texts_it_has_chosen(spark, odd_docs, capsys):
    marks = spark.createDataFrame([(i, i % 2) for i in range(1, 14)] + [(99, 1), (3, None)], "doc_id long, label int")
    chosen = training_documents(odd_docs, marks, 5)
    assert chosen.count() == 5
    chosen.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan


def test_bad_lines_far_down_are_learnt_from(spark):
    # made-up junk: good lines first, then three times as many of symbols
    texts = [(i, prose(i, 480) + "\n" + "\n".join(["### $$$ ###"] * 120) * (i % 2)) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in texts], "doc_id long, quality int")
    found = held_out_scores(docs, labels).where("held_out").collect()
    assert found and all(r["predicted"] == 1 - r["doc_id"] % 2 for r in found)


def test_scores_tell_held_out_junk_from_prose(spark, odd_docs, no_docs):
    # made-up junk: words with symbols between them
    texts = [(i, prose(i, 80) if i % 3 else prose(i, 80).replace(" ", " ### ")) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in texts], "doc_id long, quality int")
    found = held_out_scores(docs, labels).collect()
    assert 20 < sum(r["held_out"] for r in found) < 100
    assert all(r["predicted"] == (r["doc_id"] % 3 > 0) for r in found if r["held_out"])
    scored = held_out_scores(odd_docs, labels).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in scored)
    assert held_out_scores(no_docs, labels).count() == 0


def test_benchmark_passages_are_found_despite_replaced_words(spark, odd_docs, no_docs):
    item = prose(40, 40, 99).replace("é", "e").split()
    altered = [*item]
    altered[8], altered[21] = "other", "words"
    around = prose(41, 60)
    docs = [
        (1, f"{around} {' '.join(item)} {around}"),
        (2, " ".join(altered).upper()),
        (3, " ".join(item[:8])),
        (4, around),
        (5, None),
        (None, " ".join(item)),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = [(7, " ".join(item)), (8, "too short an item"), (9, None), (7, " ".join(item))]
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    found = {r["doc_id"]: (r["item_id"], r["first_word"], r["n_words"], r["n_equal"]) for r in benchmark_overlaps(docs, benchmark).collect()}
    assert found == {1: (7, 60, 40, 40), 2: (7, 0, 40, 38), None: (7, 0, 40, 40)}
    assert {r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()} == {3, 4, 5}
    assert drop_contaminated(odd_docs, benchmark).count() == odd_docs.count()
    assert benchmark_overlaps(no_docs, benchmark).count() == 0


def test_upper_case_passages_with_accents_are_found(spark):
    item = "später größere Straße été déjà où señor año über schöne Grüße naïve élève mañana façade"
    docs = spark.createDataFrame([(1, item.upper()), (2, item.upper().replace("SS", "ẞ"))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert sorted((r["doc_id"], r["n_equal"]) for r in benchmark_overlaps(docs, benchmark).collect()) == [(1, 15), (2, 15)]


def test_short_items_are_found_word_for_word(spark):
    docs = [(1, "so\twho wrote\nthe Iliad? Homer"), (2, "who wrote the Odyssey?"), (3, "wrote the Iliad?")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "Who wrote the Iliad?"), (8, ""), (9, "the Iliad? Who")], "item_id long, text string")
    assert [tuple(r)[1:] for r in benchmark_overlaps(docs, benchmark).collect()] == [(1, 7, 1, 4, 4)]


def test_very_short_items_are_reported_but_drop_no_document(spark):
    texts = [(i, f"yes indeed {prose(i, 20)}") for i in range(4)] + [(9, f"{prose(77, 9)} and more")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes"), (2, prose(77, 9))], "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"]) for r in benchmark_overlaps(docs, benchmark).collect())
    assert found == [(0, 1), (1, 1), (2, 1), (3, 1), (9, 2)]
    assert {r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()} == {0, 1, 2, 3}


def test_overlaps_match_a_comparison_at_every_place(spark):
    """One replaced word never hides a passage; two can, where every mask needs one of them."""
    items = {i: prose(500 + i, 30).split() for i in range(12)}
    draw = np.random.default_rng(2)
    texts = {}
    for doc in range(60):
        words, part = prose(600 + doc, 40).split(), list(items[doc % 12])[: int(draw.integers(8, 31))]
        for at in draw.choice(len(part), doc % 3, replace=False):
            part[at] = "replaced"
        texts[doc] = words[:15] + part + words[15:]
    docs = spark.createDataFrame([(d, " ".join(w)) for d, w in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")

    def best_score(document, item):
        best = 0
        for shift in range(-len(item) + 1, len(document)):
            score = 0
            for k in range(max(0, -shift), min(len(item), len(document) - shift)):
                score = max(0, score + (1 if document[k + shift] == item[k] else -3))
                best = max(best, score)
        return best

    expected = {(d, i): best_score(w, item) for d, w in texts.items() for i, item in items.items()}
    found = {(r["doc_id"], r["item_id"]): r for r in benchmark_overlaps(docs, benchmark).collect()}
    for pair, r in found.items():
        assert r["n_equal"] - 3 * (r["n_words"] - r["n_equal"]) == expected[pair]
    wanted = {pair for pair, score in expected.items() if score >= 13}
    assert {(d, i) for d, i in wanted if d % 3 < 2} <= set(found)
    assert len(wanted - set(found)) <= len(wanted) / 10


def test_a_document_may_hold_more_items_than_are_compared_at_once(spark):
    items = [(i, prose(700 + i, 20)) for i in range(9)]
    docs = spark.createDataFrame([(1, " ".join(text for _, text in items * 2)), (2, prose(720, 50))], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (3, prose(730, 20))], "item_id long, text string")
    found = [benchmark_overlaps(docs, benchmark, OverlapSettings(items_at_once=n)) for n in (2, 64)]
    for rows in found:
        assert sorted(tuple(r)[1:] for r in rows.collect()) == [(1, i, 20 * i, 20, 20) for i in range(9)]


def test_mix_meets_its_targets(odd_docs, no_docs):
    settings = MixSettings(block_words=16, shard_blocks=64)
    found = words_taken(odd_docs, settings).collect()
    assert len(found) == odd_docs.count()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, words_taken(odd_docs.repartition(5), settings).collect()), key=str)
    assert all(r["taken"] <= 2 * r["size"] for r in found)
    targets = {r["source_size"]: r["target"] for r in found}
    total = sum(r["size"] for r in found)
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for size, target in targets.items():
        assert target <= 2 * size
        assert sum(r["taken"] for r in found if r["source_size"] == size) == pytest.approx(target, abs=16)
    blocks = mixed_blocks(odd_docs.distinct(), settings).collect()
    assert all(len(r["text"].split(" ")) == r["n_words"] <= 16 for r in blocks)
    assert words_taken(no_docs).count() == mixed_blocks(no_docs).count() == 0
