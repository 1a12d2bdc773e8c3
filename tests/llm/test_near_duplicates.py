"""Test MinHash signatures, and check near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from reviewlake.llm.minhash import MinHash
from reviewlake.llm.near_duplicates import find_near_duplicate_groups
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    block,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def cluster_duplicates_brute_force(rows: list[tuple], size: int) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, size)) for doc_id, text in rows]
    root_by_id = {doc_id: doc_id for doc_id, _ in shingle_sets}
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if shingle_set and doc_id is not None
    ]
    for (left_id, left_set), (right_id, right_set) in combinations(candidates, 2):
        if 5 * min(len(left_set), len(right_set)) >= 4 * max(
            len(left_set), len(right_set)
        ):
            if 9 * len(left_set & right_set) >= 4 * (len(left_set) + len(right_set)):
                min_root, max_root = sorted([root_by_id[left_id], root_by_id[right_id]])
                root_by_id = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in root_by_id.items()
                }
    return sort_rows(
        (doc_id, len(shingle_set), root_by_id[doc_id], root_by_id[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets
    )


@pytest.mark.parametrize("words", [10, 60, 2000])
def test_signatures_estimate_jaccard_similarity_despite_empty_bins(words):
    minhash, texts = MinHash(shingle_words=1), []
    for pair_id in range(200):
        vocabulary = [f"{pair_id}-{i}" for i in range(words)]
        texts += [" ".join(vocabulary), " ".join(vocabulary[: words * 8 // 10])]
    signatures = minhash.signatures(*minhash.shingle_sets(block(texts)))
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.015)


def test_handles_edge_case_rows_and_pairs_at_similarity_threshold(spark):
    words = generate_text(9, 14).split()
    rows = [
        *EDGE_CASE_ROWS,
        (10, " ".join(words)),
        (11, " ".join(words[:12])),
        (12, " ".join(words[3:])),
    ]
    rows += [
        (13, "Two  WORDS"),
        (14, "two\nwords"),
        (15, "words two"),
        (16, ""),
        (17, LONG_TEXT[900:]),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "node", "n_shingles", "buckets"
    )
    actual = collect_sorted_rows(find_near_duplicate_groups(docs))
    assert actual == cluster_duplicates_brute_force(rows, 5)
    assert [row[2] for row in actual if row[0] in range(10, 17)] == [
        10,
        10,
        12,
        13,
        13,
        15,
        16,
    ]


def test_finds_all_duplicates_when_bucket_representatives_are_dissimilar(
    spark, like_a_cluster
):
    """With one bin per band, the smallest IDs represent most LSH buckets but have no duplicates."""
    rng = random.Random(2)
    shared_words = generate_text(1, 60).split()
    chain_words = generate_text(2, 200).split()
    rows = [
        (i, " ".join([*shared_words, generate_text(100 + i, 20)])) for i in range(30)
    ]
    rows += [(100 + i, " ".join(rng.sample(shared_words, 50))) for i in range(40)]
    rows += [(200 + i, " ".join(chain_words[4 * i :][:50])) for i in range(25)]
    rows += [(300 + i, generate_text(3, 30)) for i in range(60)]
    minhash = MinHash(shingle_words=1, bands=12, band_size=1)
    expected = cluster_duplicates_brute_force(rows, 1)
    assert (
        sum(not is_kept for doc_id, *_, is_kept in expected if 100 <= doc_id < 200) >= 3
    )
    assert (
        collect_sorted_rows(find_near_duplicate_groups(documents(spark, rows), minhash))
        == expected
    )
