"""Test benchmark contamination detection against a brute-force search. All items are synthetic."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewlake.llm.decontamination import INDEX_BYTES, mark_contamination
from reviewlake.llm.wu_manber import WuManber
from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    many_examples,
    plain_words,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids", "contaminated")


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def flag_contamination_brute_force(doc_id, text, benchmark) -> tuple:
    words = plain_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark:
        item_words = plain_words(item_text)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) if ngram_size else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(words),
        sorted(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@many_examples
@given(st.integers(1, 13), st.integers(1, 5), st.integers(0, 400), st.integers(0, 99))
def test_wu_manber_finds_all_occurrences(
    pattern_length, alphabet_size, num_words, seed
):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(alphabet_size, size=(9, pattern_length)), axis=0)
    words = np.insert(
        rng.integers(-1, alphabet_size, num_words),
        num_words // 3,
        patterns[::2].ravel(),
    )
    expected = [
        (start, pattern_index)
        for start in range(len(words))
        for pattern_index, pattern in enumerate(patterns.tolist())
        if words[start : start + pattern_length].tolist() == pattern
    ]
    assert sorted(zip(*WuManber(patterns).search(words))) == expected


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 300])
def test_single_and_multi_pass_match_brute_force_on_edge_cases(spark, index_bytes):
    benchmark = [
        (10, generate_text(4, 20)),
        (9, generate_text(4, 13)),
        (9, generate_text(4, 13)),
        (3, LONG_TEXT[-200:]),
    ]
    benchmark += [(None, "Nameless, item!"), (5, None), (6, "?!"), (7, "solo")]
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(4, 12)),
        (21, "the nameless"),
        (22, "item: NAMELESS_item"),
    ]
    rows += [(23, f"{generate_text(7, 19)} solo"), (24, f"{generate_text(7, 20)} solo")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_hit", "hit_words", "item_id", "contaminated"
    )
    marked_df = mark_contamination(
        docs_df, items(spark, benchmark), index_bytes=index_bytes
    )
    expected = sort_rows(
        flag_contamination_brute_force(*row, benchmark) for row in rows
    )
    assert collect_sorted_rows(marked_df, *RESULT_COLUMNS) == expected
    assert [row[-1] for row in expected if row[0] in range(20, 25)] == [0, 0, 1, 1, 0]


def test_handles_empty_documents_or_benchmark(spark):
    clean_df = mark_contamination(documents(spark, [(1, "a b")]), items(spark, []))
    assert collect_sorted_rows(clean_df, *RESULT_COLUMNS) == [(1, 2, [], [], False)]
    assert (
        mark_contamination(documents(spark, []), items(spark, [(1, "a")])).collect()
        == []
    )
