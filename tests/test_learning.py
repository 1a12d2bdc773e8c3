"""Validate fitted models against brute-force results, optimality conditions and held-out data."""

import math
import random
from collections import Counter
from itertools import product
from statistics import fmean

import numpy as np
import pytest

from reviewlake.learning import local_classifier, queries, themes
from reviewlake.learning.negative_odds import TERMS, fit_negative_odds
from reviewlake.schemas import LABELS, STAGED
from tests.awkward import to_nfd
from tests.builders import review, collect_sorted_rows, table, collect_sorted_values
from tests.comparison import run_reference_sql


def test_regression_converges_to_zero_gradient(spark, data_dir):
    rows = [
        row
        for row in run_reference_sql(data_dir, "delivery_rows").to_pylist()
        if row["sentiment_label"] in LABELS and row["flash_sale"] in ("Yes", "No")
    ]
    features = np.array(
        [[1, row["delivery_days"], row["flash_sale"] == "Yes"] for row in rows]
    )
    is_negative = np.array([row["sentiment_label"] == "negative" for row in rows])
    fit_by_term = {
        row.term: row
        for row in queries.learn_negative_drivers(spark, data_dir).collect()
    }
    probabilities = 1 / (
        1 + np.exp(-features @ [fit_by_term[term].coefficient for term in TERMS])
    )
    assert features.T @ (is_negative - probabilities) == pytest.approx(
        [0, 0, 0], abs=1e-7
    )
    assert {row.training_rows for row in fit_by_term.values()} == {len(rows)}


def make_reviews_with_odds(spark, cell_counts: dict):
    rows = [
        review(
            0,
            time_delivery=f"{days} ngày",
            flash_sale=flash_sale,
            sentiment_label=label,
        )
        for (days, flash_sale), (negative_count, neutral_count) in cell_counts.items()
        for label in ["negative"] * negative_count + ["neutral"] * neutral_count
    ]
    return table(spark, STAGED, rows)


def test_regression_recovers_known_odds_despite_delivery_time_outlier(spark):
    cell_counts = {
        (0, "No"): (1, 4),
        (1, "No"): (2, 4),
        (0, "Yes"): (3, 4),
        (999_999_999, "No"): (1, 0),
    }
    odds_ratios = dict(
        collect_sorted_rows(
            fit_negative_odds(make_reviews_with_odds(spark, cell_counts)),
            "term",
            "odds_ratio",
        )
    )
    assert odds_ratios == pytest.approx(
        {"intercept": 0.25, "delivery_days": 2, "flash_sale": 3}
    )


@pytest.mark.parametrize(
    "cells", [{(3, "No"): (1, 4)}, {(1, "No"): (0, 4), (9, "Yes"): (4, 0)}]
)
def test_regression_returns_finite_coefficients_for_collinear_or_separable_data(
    spark, cells
):
    fit_df = fit_negative_odds(make_reviews_with_odds(spark, cells))
    assert all(map(math.isfinite, collect_sorted_values(fit_df, "coefficient")))


def test_regression_warns_when_not_converged(spark, caplog):
    reviews_df = make_reviews_with_odds(
        spark, {(0, "No"): (1, 4), (1, "No"): (2, 4), (0, "Yes"): (3, 4)}
    )
    for max_steps, expect_warning in [(100, False), (1, True)]:
        fit_negative_odds(reviews_df, max_steps)
        assert ("not converged" in caplog.text) == expect_warning


def test_classifier_is_accurate_on_held_out_recent_loads(spark, sample_dir):
    predictions_df = queries.learn_sentiment_classifier(spark, sample_dir)
    recall_rows = collect_sorted_rows(
        local_classifier.evaluate(predictions_df.filter("split = 'test'"))
    )
    test_rows = predictions_df.filter("split = 'test'").collect()
    accuracy = fmean(row.predicted_label == row.sentiment_label for row in test_rows)
    assert len(test_rows) >= 500 and accuracy >= 0.9
    assert len(recall_rows) == 4 and min(row[-1] for row in recall_rows) >= 0.75
    assert recall_rows[-1][-1] == pytest.approx(accuracy)


def test_every_distinct_review_gets_one_split_and_one_prediction(spark, awkward_dir):
    valid_rows = run_reference_sql(awkward_dir, "valid_rows").to_pylist()
    latest_ingest_date = max(row["ingest_ts"] for row in valid_rows).date()

    def assign_split(row) -> str:
        if row["sentiment_label"] not in LABELS:
            return "unlabelled"
        return (
            "test"
            if (latest_ingest_date - row["ingest_ts"].date()).days < 14
            else "train"
        )

    predictions_df = queries.learn_sentiment_classifier(spark, awkward_dir)
    expected = {
        (row["ingest_seq"], assign_split(row), row["sentiment_label"])
        for row in valid_rows
    }
    assert collect_sorted_rows(
        predictions_df, "ingest_seq", "split", "sentiment_label"
    ) == sorted(expected)
    assert set(collect_sorted_values(predictions_df, "predicted_label")) <= set(LABELS)
    assert all(
        0 <= confidence <= 1
        for confidence in collect_sorted_values(predictions_df, "confidence")
    )


def test_saved_classifier_ignores_case_and_unicode_form_and_allows_missing_classes(
    spark, tmp_path
):
    examples = [("rất tệ", "negative"), ("đã nhận", "neutral")] * 5
    rows = [review(0, comment=text, sentiment_label=label) for text, label in examples]
    local_classifier.train(table(spark, STAGED, rows), str(tmp_path / "model"))
    texts = ["tệ quá", to_nfd("TỆ QUÁ"), "đã nhận hàng"]
    unseen_df = table(
        spark, STAGED, [review(n, comment=text) for n, text in enumerate(texts)]
    )
    labelled_df = local_classifier.load_model_labeller(str(tmp_path / "model"))(
        unseen_df
    )
    lowercase_row, uppercase_nfd_row, neutral_row = collect_sorted_rows(
        labelled_df, "ingest_seq", "sentiment_label", "confidence"
    )
    assert lowercase_row[1:] == uppercase_nfd_row[1:]
    assert (lowercase_row[1], neutral_row[1]) == ("negative", "neutral")


def test_clustering_recovers_synthetic_themes_and_excludes_filler_words(spark):
    rng = random.Random(4)
    filler_words = "the this really shop item honestly".split()
    theme_words = [
        "courier late slow weeks",
        "rash burning itchy red",
        "lid cracked leaking box",
    ]

    def make_comment(words: str) -> str:
        return " ".join(
            rng.sample(rng.sample(words.split(), 3) + rng.sample(filler_words, 3), 6)
        )

    rows = [
        review(0, comment=make_comment("lovely soft great fresh")) for _ in range(300)
    ]
    rows += [
        review(
            n,
            item_id=n % 3,
            comment=make_comment(theme_words[n % 3]),
            sentiment_label="negative",
        )
        for n in range(240)
    ]
    rows += [review(0, item_id=-1, comment="👎👎👎👎", sentiment_label="negative")]
    assignments = themes.assign_themes(table(spark, STAGED, rows), themes=3).collect()

    item_theme_counts = Counter((row.item_id, row.theme) for row in assignments)
    assert item_theme_counts.pop((-1, themes.NO_THEME)) == 1
    assert (
        sorted(item_theme_counts.values()) == [80, 80, 80]
        and len({theme for _, theme in item_theme_counts}) == 3
    )
    assert not {term for row in assignments for term in row.top_terms} & set(
        filler_words
    )


def test_rare_complaint_is_clustered_despite_large_vocabulary(spark, caplog):
    common_terms = [
        "".join(letters) for letters in product("abcdefghijklmnopq", repeat=3)
    ]
    comments = [" ".join(common_terms[start::50]) for start in range(50)] * 6 + [
        "mouldy smell"
    ] * 5
    rows = [
        review(0, comment=comment, sentiment_label="negative") for comment in comments
    ]
    assignments_df = themes.assign_themes(
        table(spark, STAGED, rows), themes=4, max_passes=1
    )
    assert themes.NO_THEME not in collect_sorted_values(assignments_df, "theme")
    assert "converged" in caplog.text


def test_themes_account_for_every_negative_review(spark, data_dir):
    labels = run_reference_sql(data_dir, "valid_rows")["sentiment_label"].to_pylist()
    theme_rows = queries.discover_complaint_themes(spark, data_dir).collect()
    assert sum(theme.complaints for theme in theme_rows) == labels.count("negative")
    assert sum(theme.pct_of_negative for theme in theme_rows) == pytest.approx(100)
