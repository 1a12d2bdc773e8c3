"""Test quality metrics on synthetic texts, including low-quality ones, that can be checked by hand."""

import pytest

from reviewlake.llm import quality
from tests.builders import collect_sorted_rows, collect_sorted_values
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def test_metrics_match_hand_computed_values(spark):
    cases = {
        "a b c d e x a b c d e": (11, 11, 0, 0, 10),
        "a a a a a a b": (7, 7, 0, 0, 6),
        "a a a a a": (5, 5, 0, 0, 0),
        "A b c d e a b c d e": (10, 10, 0, 0, 0),
        "x\nx\n\n \n \nx \nx\r\nx": (5, 5, 0, 2, 0),
        "#1 <👍>\xa0|\x0b&": (3, 8, 5, 0, 0),
        "spam " * 50_000: (50_000, 200_000, 0, 0, 50_000),
    }
    metrics_df = quality.build_quality_metrics(documents(spark, enumerate(cases)))
    assert [
        row[1:]
        for row in collect_sorted_rows(metrics_df, "doc_id", *BASE_METRIC_COLUMNS)
    ] == list(cases.values())


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_computes_metrics_for_every_row_and_keeps_only_prose(spark, rows):
    docs = with_conflicting_columns(
        documents(spark, rows), "n_words", "failure_bits", "kept"
    )
    verdicts_df = quality.apply_policy(quality.build_quality_metrics(docs))
    word_counts = [(doc_id, len((text or "").split())) for doc_id, text in rows]
    expected = sort_rows(
        (doc_id, num_words, num_words >= 10) for doc_id, num_words in word_counts
    )
    assert collect_sorted_rows(verdicts_df, "doc_id", "n_words", "kept") == expected
    assert quality.compute_rule_ablations(verdicts_df).count() == (
        len(quality.RULES) if rows else 0
    )


def test_policies_and_ablations_require_only_persisted_metrics(spark, tmp_path):
    digits = " ".join(map(str, range(100, 120)))
    long_numbers = digits.replace(" ", "0" * 20 + " ")
    texts = [
        generate_text(1, 30),
        generate_text(2, 30).upper(),
        "SHORT",
        digits,
        long_numbers,
    ]
    quality.build_quality_metrics(
        documents(spark, enumerate(texts)), path=str(tmp_path / "ledger")
    )
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))

    def get_passing_ids(policy):
        return collect_sorted_values(
            quality.apply_policy(metrics_df, policy).filter("kept"), "doc_id"
        )

    assert (
        get_passing_ids(quality.MINIMAL_POLICY),
        get_passing_ids(quality.STANDARD_POLICY),
    ) == ([0, 1, 3, 4], [0, 3])
    assert collect_sorted_rows(
        quality.compute_rule_ablations(metrics_df).filter("failed_docs > 0")
    ) == [
        ("few_letters", 2, 1, 20, 0),
        ("too_short", 1, 0, 0, quality.rule_bitmask(["upper_case"])),
        ("upper_case", 2, 1, 30, 0),
        ("word_length", 1, 1, 20, quality.rule_bitmask(["few_letters"])),
    ]
