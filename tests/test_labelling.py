"""Tests for classifier and hosted model calls, using stub classifiers and model responses."""

from datetime import timedelta
from itertools import pairwise

import pytest

from reviewlake.dataset import read_raw, read_table
from reviewlake.schemas import RAW_UNION, SENTIMENT_LEXICON
from reviewlake.sentiment import calls, lexicon
from reviewlake.sentiment.classifier import classify, label_rows, label_store
from reviewlake.sentiment.hosted import HostedLabeller
from reviewlake.sentiment.limits import UNTHROTTLED_LIMITS, CallLimits
from reviewlake.sentiment.prompts import schedule_calls
from tests.builders import review, collect_sorted_rows, table, collect_sorted_values
from tests.comparison import assert_matches, run_reference_sql

UNBATCHED_LIMITS = CallLimits(batch_size=1, pause=timedelta(0))
OUTCOME_COLUMNS = ("ingest_seq", "sentiment_label", "label_status")


def comments(spark, *texts):
    return table(
        spark, RAW_UNION, [review(n, comment=text) for n, text in enumerate(texts)]
    )


def test_joined_lexicon_scores_match_inlined_scores(spark, awkward_dir):
    lexicon_df = read_table(spark, awkward_dir, "sentiment_lexicon")
    expected = run_reference_sql(awkward_dir, "score_sentiment_lexicon")
    scored_df = lexicon.score_comments(
        read_raw(spark, awkward_dir), lexicon_df, max_inline=2
    )
    assert_matches(scored_df.select(expected.column_names), expected)


def test_offline_classifier_handles_large_lexicon(spark, awkward_dir):
    unused_terms_df = spark.range(250_000).selectExpr(
        "concat('unused', id) AS term", "'negative' AS kind"
    )
    lexicon_df = read_table(spark, awkward_dir, "sentiment_lexicon").union(
        unused_terms_df
    )
    labels_df = classify(
        *lexicon.offline_classifier(read_raw(spark, awkward_dir), lexicon_df),
        UNTHROTTLED_LIMITS,
    )
    columns = ["platform", "ingest_seq", "sentiment_label"]
    expected = run_reference_sql(awkward_dir, "score_sentiment_lexicon").select(columns)
    assert_matches(labels_df.select(columns), expected)


def test_interrupted_job_reuses_saved_labels_on_rerun(spark, tmp_path, monkeypatch):
    def append_once_then_fail(labels_df):
        if store.current():
            raise RuntimeError("stopped by the test")
        original_append(labels_df)

    reviews_df = comments(spark, *"abcdefghijkl")
    store = label_store(spark, str(tmp_path))
    limits = CallLimits(batch_size=2, pause=timedelta(0), calls_per_save=2)
    original_append = store.append
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(store, "append", append_once_then_fail)
        label_rows(reviews_df, lambda texts: ["positive"] * len(texts), store, limits)
    saved_count = store.read().count()
    labelled_df = label_rows(
        reviews_df, lambda texts: ["negative"] * len(texts), store, limits
    )
    expected = ["negative"] * (12 - saved_count) + ["positive"] * saved_count
    assert (
        0 < saved_count < 12
        and collect_sorted_values(labelled_df, "sentiment_label") == expected
    )


def test_empty_lexicon_labels_all_comments_neutral(spark):
    scored_df = lexicon.score_comments(
        comments(spark, "good"), table(spark, SENTIMENT_LEXICON, [])
    )
    assert collect_sorted_rows(scored_df, "sentiment_score", "sentiment_label") == [
        (0, "neutral")
    ]


def test_invalid_responses_are_isolated_and_failed_calls_are_retried(spark, tmp_path):
    def flaky_classifier(texts):
        if texts == ["fails"]:
            raise ConnectionError("no route")
        return {"short": [], "long": ["negative"] * 2, "": ["Positive "], "odd": ["?"]}[
            texts[0]
        ]

    reviews_df = comments(spark, "fails", "short", "long", None, "odd")
    store = label_store(spark, str(tmp_path))
    completed_rows = [
        (1, "neutral", "count_mismatch"),
        (2, "negative", "count_mismatch"),
        (3, "positive", "ok"),
        (4, "neutral", "ok"),
    ]
    first_run_df = label_rows(reviews_df, flaky_classifier, store, UNBATCHED_LIMITS)
    assert collect_sorted_rows(first_run_df, *OUTCOME_COLUMNS) == [
        (0, "neutral", "error"),
        *completed_rows,
    ]
    second_run_df = label_rows(
        reviews_df, lambda texts: ["negative"], store, UNBATCHED_LIMITS
    )
    assert collect_sorted_rows(second_run_df, *OUTCOME_COLUMNS) == [
        (0, "negative", "ok"),
        *completed_rows,
    ]
    assert collect_sorted_values(store.read(store.current()[1:]), "ingest_seq") == [0]


def test_labels_default_to_neutral_without_classifier(spark, tmp_path):
    labelled_df = label_rows(
        comments(spark, "good"), None, label_store(spark, str(tmp_path))
    )
    assert collect_sorted_rows(labelled_df, *OUTCOME_COLUMNS) == [
        (0, "neutral", "disabled")
    ]


def test_batches_fill_without_exceeding_batch_size(spark):
    def label_by_batch_size(texts):
        return ["positive" if len(texts) == 50 else "negative"] * len(texts)

    labels = classify(
        comments(spark, *["text"] * 2000), label_by_batch_size, UNTHROTTLED_LIMITS
    ).collect()
    assert all(
        (row.batch_size == 50) == (row.sentiment_label == "positive") for row in labels
    )
    assert max(row.batch_size for row in labels) == 50
    assert sum(row.batch_size < 50 for row in labels) < 8 * 50


def test_minimum_call_interval_is_enforced_across_workers():
    start_times = []
    for worker in range(3):
        now = 1000 + worker * 0.7
        for duration in (0, 0.1, 9, 30, 12.3):
            now += calls.seconds_to_next_slot(now, worker, workers=3, pause=4.1)
            start_times.append(now)
            now += duration + 0.001
    assert (
        min(later - earlier for earlier, later in pairwise(sorted(start_times)))
        > 4.0999
    )


def test_rate_limit_is_enforced_in_spark_job(spark, tmp_path):
    limits = CallLimits(batch_size=1, pause=timedelta(seconds=0.3), paced_workers=2)
    labeller = HostedLabeller(spark, str(tmp_path), lambda prompt: "positive", limits)
    labeller.send(comments(spark, *"abcdef"))
    sent_times = collect_sorted_values(labeller.calls.read(), "sent_at")
    assert len(sent_times) == 6
    assert sent_times[-1] - sent_times[0] > 4.5 * limits.pause


def test_hosted_labeller_sends_oldest_reviews_until_quota_is_exhausted(spark, tmp_path):
    def echo(prompt):
        if "refuse" in prompt:
            raise TimeoutError
        return prompt.split("\n", 1)[1]

    def make_labeller(model, quota):
        limits = CallLimits(batch_size=2, pause=timedelta(0), calls_per_day=quota)
        return HostedLabeller(spark, str(tmp_path), model, limits)

    reviews_df = comments(
        spark, "so\npositive", "negative", "refuse", "negative", "positive"
    )
    completed_rows = [(0, "positive", "ok"), (1, "negative", "ok")]
    pending_rows = [
        (2, "neutral", "error"),
        (3, "neutral", "error"),
        (4, "neutral", "unsent"),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                make_labeller(echo, quota=2)(reviews_df), *OUTCOME_COLUMNS
            )
            == completed_rows + pending_rows
        )

    retry_labeller = make_labeller(lambda prompt: "negative\nnegative", quota=3)
    retried_rows = [(2, "negative", "ok"), (3, "negative", "ok")]
    assert (
        collect_sorted_rows(retry_labeller(reviews_df), *OUTCOME_COLUMNS)
        == completed_rows + retried_rows + pending_rows[2:]
    )
    assert collect_sorted_values(retry_labeller.calls.read(), "request_id") == [1, 2, 3]


def test_calls_over_daily_quota_are_scheduled_on_later_days(spark):
    limits = CallLimits(batch_size=2, calls_per_day=2)
    schedule_df = schedule_calls(comments(spark, *"abcde"), limits)
    assert collect_sorted_rows(
        schedule_df, "call_no", "line_no", "day_no", "start_offset_ms"
    ) == [
        (1, 1, 1, 0),
        (1, 2, 1, 0),
        (2, 1, 1, 4100),
        (2, 2, 1, 4100),
        (3, 1, 2, 0),
    ]
