"""Near-duplicates, repeated spans and repeated lines against brute-force versions."""

from __future__ import annotations

import hashlib
from itertools import combinations

from reservekit.llm.components import connected_components
from reservekit.llm.line_dedup import deduplicate_lines
from reservekit.llm.near_duplicates import NearDuplicateSettings, keep_first_of_each_group, near_duplicates
from reservekit.llm.repeated_spans import repeat_digests
from tests.llm.conftest import prose


def rows_of(df):
    return [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = spark.createDataFrame([*chain, (7, 3), (7, 9), (9, 3), (5, 5), (None, 1)], "u long, v long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, 3: 3, 7: 3, 9: 3}


def test_groups_match_all_pairs(odd_docs):
    docs = rows_of(odd_docs)
    group = {i: i for i, _ in docs if i is not None}
    for _ in docs:
        for (i, a), (j, b) in combinations([d for d in docs if d[0] is not None], 2):
            a, b = shingles(a), shingles(b)
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates(odd_docs).collect()
    assert len(found) == len(docs)
    for row in found:
        assert row["component_id"] == group.get(row["doc_id"])
        assert row["kept"] == (row["doc_id"] == row["component_id"])
    assert sorted((r["doc_id"] or 0, r["n_shingles"]) for r in found) == sorted((i or 0, len(shingles(t))) for i, t in docs)


def test_a_family_of_unlinked_near_copies_is_held_together_by_its_original(spark):
    words = [f"w{i}" for i in range(100)]
    copies = [(i, " ".join(words[: 5 * i] + [f"new{i}"] + words[5 * i :])) for i in range(1, 19)]
    docs = spark.createDataFrame([*copies, (50, " ".join(words))], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates(docs).collect()} == {1}
    assert keep_first_of_each_group(docs).count() == 1


def test_chains_of_sliding_texts_join_only_where_a_link_does(spark):
    """Each text is linked with the next alone; a jump between the tenth and the eleventh leaves two chains."""
    words = [f"w{i}" for i in range(500)]
    starts = [8 * i + (32 if i >= 10 else 0) for i in range(20)]
    docs = [(i + 1, " ".join(words[at : at + 200])) for i, at in enumerate(starts)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    for block in (400, 32768):
        found = near_duplicates(docs, NearDuplicateSettings(block_shingles=block)).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == {i: 1 if i <= 10 else 11 for i in range(1, 21)}


def test_repeated_spans_match_a_search_of_every_string(odd_docs, no_docs):
    seen, expected = {}, []
    ordered = sorted(rows_of(odd_docs), key=lambda d: (d[0] is None, d[0]))
    for doc_id, text in ordered:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if seen.setdefault(data[at : at + 100], (doc_id, at)) != (doc_id, at):
                gone[at : at + 100] = b"\1" * 100
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        expected.append((doc_id or 0, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    found = [(r[0] or 0, *r[1:]) for r in repeat_digests(odd_docs).collect()]
    assert sorted(found) == sorted(expected)
    assert repeat_digests(no_docs).count() == 0


def test_lines_within_one_word_of_an_earlier_one_go(spark):
    line = "this line has just about ten words in it now"
    docs = spark.createDataFrame(
        [
            (1, f"{line}\nshort line", 1),
            (2, f"short line\n  {line} \nkept line that nobody else has written so far today", 2),
            (3, line.replace("just", "only"), 3),
            (4, line.replace("just ", ""), 4),
            (5, line.replace("ten", "ten or"), 5),
            (6, line.replace("just", "only").replace("now", "then"), 6),
            (7, " ".join(reversed(line.split(" "))), 7),
            (8, None, 8),
            (9, "", 9),
        ],
        "doc_id long, text string, n_lines long",
    )
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in deduplicate_lines(docs).collect()}
    assert found[1] == (f"{line}\nshort line", 2, 0)
    assert found[2] == ("kept line that nobody else has written so far today", 3, 2)
    assert found[3] == found[4] == found[5] == ("", 1, 1)
    assert found[6][2] == 1  # one word from document 3's line, though two from the first
    assert found[7][2] == 0
    assert found[8] == (None, 0, 0) and found[9] == ("", 1, 0)


def test_short_lines_go_only_when_equal_and_long_ones_whatever_parts_their_words(spark):
    tabbed = "\t".join("name street town country phone mail born since".split())
    chinese = "这条新闻昨天已经在网站的首页上发表过了"
    texts = [
        f"MIT License.\n{tabbed}\n{chinese}\n短句子\n \t\n",
        "\tMIT License.\r\nBSD License.\n短句子\n短句了\n \t\n",
        f"{tabbed.replace('born', 'age')}\n{chinese.replace('昨', '今')}\n{chinese[:9]}",
        f"{tabbed.replace(chr(9), '  ')}\n{chinese[:8]}\nMIT Licence.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in deduplicate_lines(docs).collect()}
    assert found == {0: texts[0], 1: "BSD License.\n短句了\n \t\n", 2: chinese[:9], 3: f"{chinese[:8]}\nMIT Licence."}


def test_lines_of_odd_rows(odd_docs, no_docs):
    found = deduplicate_lines(odd_docs)
    assert found.count() == odd_docs.count() and found.columns[:4] == odd_docs.columns
    assert deduplicate_lines(no_docs).count() == 0
    assert near_duplicates(no_docs).count() == 0


def test_an_empty_row_follows_its_documents_other_text(spark):
    base = prose(1, 60)
    docs = spark.createDataFrame([(1, base), (2, base), (2, ""), (3, ""), (3, None)], "doc_id long, text string")
    found = sorted((r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect())
    assert found == [(1, 1, True), (2, 1, False), (2, 1, False), (3, 3, True), (3, 3, True)]
    assert {r["doc_id"] for r in keep_first_of_each_group(docs).collect()} == {1, 3}
