"""Test suffix arrays and repeated-passage removal against brute-force implementations."""

import random
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewlake.llm.anchors import window_anchors
from reviewlake.llm.repeats import _find_hot_anchor_repeats, remove_repeats
from reviewlake.llm.suffix_arrays import WindowIndex, compute_lcp_array, suffix_array
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    many_examples,
    generate_text,
    with_conflicting_columns,
)

repetitive_bytes = st.lists(st.sampled_from([b"\0", b"a", b"ab", b"\xff" * 9])).map(
    b"".join
)


def as_array(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8)


def remove_repeats_brute_force(rows: list[tuple], length: int) -> list[tuple]:
    """Return the document ID, removed spans and remaining bytes for each row."""
    first_doc_by_window, result = {}, []
    for doc_id, text in sort_rows(rows):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window.setdefault(data[start : start + length], doc_id)
                < doc_id
            ):
                removed_mask[start : start + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.item)
            if is_removed
        ]
        spans = [(run[0], run[-1] + 1) for run in runs]
        result.append((doc_id, spans, as_array(data)[~removed_mask].tobytes()))
    return sort_rows(result)


@many_examples
@given(repetitive_bytes, st.integers(1, 70))
def test_suffix_and_lcp_arrays_match_brute_force(data, limit):
    expected_order = sorted(range(len(data)), key=lambda start: data[start:])
    assert suffix_array(as_array(data)).tolist() == expected_order
    suffixes = [b"", *(data[start : start + limit] for start in expected_order)]
    lcp = compute_lcp_array(as_array(data), np.array(expected_order, int), limit)
    assert lcp.tolist() == [len(commonprefix(pair)) for pair in pairwise(suffixes)]


def test_merge_finds_windows_from_all_previous_shards():
    index = WindowIndex(2)
    assert index.merge(
        as_array(b"a\0cd"), np.array([0, 2]), np.array([1, 2])
    ).tolist() == [1, 2]
    assert index.merge(
        as_array(b"bbcd"), np.array([0, 2]), np.array([3, 3])
    ).tolist() == [3, 2]
    first_doc_ids = index.merge(
        as_array(b"a\0a\1bbzz"), np.array([0, 2, 4, 6]), np.full(4, 9)
    )
    assert first_doc_ids.tolist() == [1, 9, 3, 9]


@pytest.mark.parametrize("length", [8, 13, 50, 100])
def test_anchor_depends_only_on_window_contents(length):
    data = as_array(generate_text(1, 40).encode())
    per_window_anchors = [
        window_anchors(data[start : start + length], length)
        for start in range(len(data) - length + 1)
    ]
    assert (
        window_anchors(data, length).tolist()
        == np.concatenate(per_window_anchors).tolist()
    )


def test_removes_only_passages_seen_in_lower_ids_from_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (6, generate_text(6, 40)),
        (7, LONG_TEXT[30_000:70_000]),
        (8, "é" * 25),
        (9, "é" * 26),
    ]
    rows += [(10, "x" * 49), (11, "x" * 49), (12, "y" * 50), (13, "y" * 70_000)]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept_bytes", "removed_spans", "text_key", "start"
    )
    actual = collect_sorted_rows(
        remove_repeats(docs), "doc_id", "removed_spans", "kept_bytes"
    )
    assert actual == remove_repeats_brute_force(rows, 50)


def test_matches_brute_force_with_many_shards_and_hot_anchors(spark, like_a_cluster):
    rng = random.Random(1)
    passages = [generate_text(seed, 9) for seed in range(20)]

    def make_text(seed: int) -> str:
        fragments = [
            passage[rng.randrange(30) :] for passage in rng.sample(passages, 2)
        ]
        return f"{fragments[0]} {generate_text(100 + seed, 2)} a line that all share {fragments[1]}"

    rows = [
        (doc_id, make_text(doc_id % 250))
        for doc_id in rng.sample(range(-500, 500), 300)
    ]
    cleaned_df = remove_repeats(
        documents(spark, rows).repartition(5), length=24, shard_bytes=300
    )
    actual = collect_sorted_rows(cleaned_df, "doc_id", "removed_spans", "kept_bytes")
    assert actual == remove_repeats_brute_force(rows, 24)


@pytest.mark.parametrize("shard_bytes", [4, 60], ids=["hot anchors", "small shards"])
def test_spans_do_not_leak_between_texts_with_same_doc_id(spark, shard_bytes):
    shared_passage = generate_text(1, 30)
    rows = [
        (n, text)
        for n in (1, 2)
        for text in (f"{n} {shared_passage}", generate_text(10 + n, 12))
    ]
    cleaned_df = remove_repeats(documents(spark, rows), shard_bytes=shard_bytes)
    actual = collect_sorted_rows(cleaned_df, "doc_id", "removed_spans", "kept_bytes")
    assert actual == remove_repeats_brute_force(rows, 50)


def test_hot_anchor_windows_are_not_broadcast(spark, capsys):
    rows = [(n, n, 0, f"{generate_text(1, 12)} {n}".encode()) for n in range(20)]
    schema = "doc_id long, text_key long, start int, fragment binary"
    _find_hot_anchor_repeats(spark.createDataFrame(rows, schema), 50).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_empty_table_produces_empty_output(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
