"""Exact copies, token alignment and vector clusters against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reservekit.llm.centroids import cluster_vectors
from reservekit.llm.exact_dedup import CountingQuotientFilter, exact_copies, one_spaced
from reservekit.llm.token_alignment import align, token_alignment, tokenizers


@pytest.mark.parametrize("bits", [64, 2])  # two bits make nearly all fingerprints collide
def test_equal_texts_keep_their_smallest_id(spark, odd_docs, bits):
    made_up = [(20, "same  text\there", "a", ""), (21, "same text here", "a", ""), (22, " same text here", "a", "")]
    docs = odd_docs.unionByName(spark.createDataFrame(made_up, odd_docs.schema))
    rows = docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    found = exact_copies(docs, fingerprint_bits=bits).collect()
    assert len(found) == len(rows)
    expected = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update((doc_id, keep, len(ids), digest) for doc_id in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert sorted(r.text_sha256 for r in kept) == sorted({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_no_documents_have_no_copies(no_docs):
    assert exact_copies(no_docs).count() == 0


def test_quotient_filters_merge_without_loss():
    draw = np.random.default_rng(5)
    parts = [draw.integers(0, 2**64, 300, dtype=np.uint64) >> np.uint64(shift) for shift in (0, 0, 50, 58)]
    merged = CountingQuotientFilter.merged([CountingQuotientFilter.of(p) for p in parts])
    expected = Counter(np.concatenate(parts).tolist())
    assert dict(zip(merged.fingerprints().tolist(), merged.counts.tolist())) == expected
    assert merged.fingerprints().tolist() == sorted(expected)


def test_runs_of_white_space_become_one_space():
    for text in (b"", b" ", b"\n\t", b"a", b" a  b\r\nc ", b"a\x0bb", "a  b ".encode()):
        assert one_spaced(text) == re.sub(rb"[\x20\x09-\x0D]+", b" ", text)


def test_align_closes_a_group_where_both_lists_end():
    draw = random.Random(3)
    for _ in range(300):
        total = draw.randint(1, 60)
        first, second = (sorted({*draw.sample(range(1, total + 1), draw.randint(0, total)), total}) for _ in "ab")
        shared = [0, *sorted(set(first) & set(second))]
        spans = list(zip(shared[:-1], shared[1:]))
        expected = tuple([sum(a < end <= b for end in ends) for a, b in spans] for ends in (first, second))
        assert tuple(sizes.tolist() for sizes in align(first, second)) == expected


def test_align_takes_the_ends_of_many_texts_as_arrays():
    first, second = np.arange(1, 600_001), np.arange(3, 600_001, 3)
    sizes = align(first, second)
    assert [each.tolist() for each in sizes] == [[3] * 200_000, [1] * 200_000]


def _links_by_hand(texts):
    """Groups and links of each text, token by token, with the other library's form of the first vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    tools = tokenizers(folder)
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    out = []
    for text in texts:
        sides = [first.encode(" " + (text or ""), add_special_tokens=False).ids, tools.second.encode(text or "")]
        tokens = [[table[i] for i in ids] for table, ids in zip((tools.bytes_first, tools.bytes_second), sides)]
        if not text or any(b"".join(t) != (" " + text).encode() for t in tokens):
            out.append(([], [], []))
            continue
        groups, used, at = [], [0, 0], [0, 0]
        open_ids = ([], [])
        while used[0] < len(sides[0]) or used[1] < len(sides[1]):
            side = 0 if at[0] <= at[1] and used[0] < len(sides[0]) else 1
            at[side] += len(tokens[side][used[side]])
            open_ids[side].append(sides[side][used[side]])
            used[side] += 1
            if at[0] == at[1]:
                groups.append(open_ids)
                open_ids = ([], [])
        out.append((sides, groups, [pair for group in groups for pair in product(*group)]))
    return out


def test_token_alignment_matches_plain_counting(spark, odd_docs):
    odd = ["<|endoftext|> and <s>", "naïve 東京タワー 🎉🎉", "=" * 3000 + "x" * 777, "a▁b", "don't  stop\n\n\tnow", "\x00 zero"]
    docs = odd_docs.where("doc_id is null or doc_id <> 10").unionByName(
        spark.createDataFrame([(30 + i, text, "a", "") for i, text in enumerate(odd)], odd_docs.schema)
    )
    rows = docs.select("doc_id", "text").collect()
    by_hand = _links_by_hand([text for _, text in rows])
    documents = Counter(pair for _, _, links in by_hand for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    expected = Counter()
    for (doc_id, _), (sides, groups, links) in zip(rows, by_hand):
        joined = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        digest = hashlib.sha256(joined.encode()).hexdigest() if groups else ""
        n_best = sum(documents[p] == best[p[0]] for p in links)
        sizes = [len(s) for s in sides] or [0, 0]
        expected[doc_id, *sizes, len(groups), len(links), n_best, sum(documents[p] for p in links), digest] += 1
    for chunk_bytes in (1 << 20, 500):
        assert Counter(map(tuple, token_alignment(docs, chunk_bytes=chunk_bytes).collect())) == expected


def test_few_stored_chunks_are_decoded_at_once(spark, odd_docs):
    made_up = spark.createDataFrame([(i, f"made up {i}", "a", "") for i in range(50)], odd_docs.schema)
    aligned = token_alignment(made_up.coalesce(1), chunk_bytes=1)  # a chunk per document, all in one file
    files = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in aligned.inputFiles()]
    assert sum(f.num_rows for f in files if "groups_sha256" in str(f.schema)) == 50
    assert max(f.row_group(i).num_rows for f in files if "groups_sha256" in str(f.schema) for i in range(f.num_row_groups)) <= 16


def test_no_documents_have_no_tokens(no_docs):
    assert token_alignment(no_docs).count() == 0


def _clusters_by_hand(vectors, clusters, rounds):
    whole = {i: [int(np.floor(256.0 * x)) for x in v] for i, v in vectors}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [whole[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in whole.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(x) for x in zip(*members[k])] if k in members else c for k, c in enumerate(centroids)]
    found = {i: nearest(v) for i, v in whole.items()}
    inertia = Counter()
    for distance, k in found.values():
        inertia[k] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, k, d, inertia[k], sum(inertia.values()), digests[k]) for i, (d, k) in found.items()}


def test_clusters_match_plain_integers(spark):
    draw = np.random.default_rng(8)
    centres = draw.normal(0, 0.3, (6, 8))
    good = [(i, (centres[i % 6] + draw.normal(0, 0.1, 8)).astype("float32").tolist()) for i in range(150)]
    good += [(200 + i, good[3][1]) for i in range(40)] + [(300, [300000.0] * 8)]
    bad = [(400, None), (401, [1.0] * 7), (402, [float("nan")] * 8), (403, [None] * 8), (404, [float("inf")] * 8), (405, [])]
    schema = "vec_id long, embedding array<float>, cluster string"
    vectors = spark.createDataFrame([(*row, "own") for row in good + bad], schema)
    found = cluster_vectors(vectors, clusters=7, rounds=3, dimensions=8)
    assert set(map(tuple, found.collect())) == _clusters_by_hand(good, 7, 3)
    assert cluster_vectors(vectors.where("vec_id > 400"), dimensions=8).count() == 0


def test_components_beyond_exact_distances_are_an_error(spark):
    vectors = spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="component too large"):
        cluster_vectors(vectors)
