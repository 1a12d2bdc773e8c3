"""Tests for the process, catch-up and run jobs: idempotency, failure recovery and consistency across modes."""

from datetime import timedelta

import pytest

from reviewlake.cleaning.dedup import (
    CONTENT_KEY,
    deduplicate_reviews,
    new_reviews,
    filter_new_rows,
)
from reviewlake.cleaning.reconciling import reconcile
from reviewlake.cleaning.reviews import clean_reviews, split_by_quality
from reviewlake.plans.catch_up import catch_up
from reviewlake.plans.process import process_all, process_day
from reviewlake.plans.run import FULL, PipelineRun
from reviewlake.schemas import (
    PAYLOADS,
    RAW,
    RAW_UNION,
    SENTIMENT_LEXICON,
    STAGED,
    TEXT,
    build_schema,
)
from reviewlake.sentiment.classifier import label_store
from reviewlake.sentiment.hosted import HostedLabeller
from reviewlake.sentiment.labellers import classifier_labeller, lexicon_labeller
from reviewlake.sentiment.limits import CallLimits
from reviewlake.sources.scans import union_sources
from tests.builders import (
    INGEST_TS,
    list_files,
    review,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)

NEXT_DAY_INGEST_TS = INGEST_TS + timedelta(days=1)
FIRST_DAY = INGEST_TS.date()
SECOND_DAY = NEXT_DAY_INGEST_TS.date()

TWO_DAY_REVIEWS = [
    review(1, reviewer_name="an"),
    review(2, reviewer_name="an "),
    review(3, reviewer_name="bo", comment="ok"),
    review(4, reviewer_name="an", ingest_ts=NEXT_DAY_INGEST_TS),
    review(5, reviewer_name="bo", ingest_ts=NEXT_DAY_INGEST_TS),
    review(6, rating=None, item_id=None, ingest_ts=NEXT_DAY_INGEST_TS),
]


@pytest.fixture
def landed(spark, lake):
    lake.raw.land({"shopee": table(spark, RAW["shopee"], TWO_DAY_REVIEWS)})
    return lake


def loaded(lake) -> list[int]:
    """Assert that the staging and processed tables match, then return the sorted ingest_seq values."""
    staged_rows = collect_sorted_rows(lake.staging.read(), *STAGED.names)
    assert staged_rows == collect_sorted_rows(lake.processed.read(), *STAGED.names)
    return collect_sorted_values(lake.processed.read(), "ingest_seq")


def test_splits_rows_into_valid_and_rejected_with_reasons(spark):
    rows = [
        review(1, rating=" 4 ", comment="\tab\n"),
        review(2, rating="4.7", comment=" abc "),
        review(3, rating=None, comment=None, item_id=None),
    ]
    raw_df = union_sources(table(spark, build_schema(RAW["shopee"], rating=TEXT), rows))
    valid_df, rejected_df = split_by_quality(clean_reviews(raw_df))
    assert collect_sorted_rows(valid_df, "ingest_seq", "rating") == [(1, 4)]
    assert collect_sorted_rows(rejected_df, "ingest_seq", "reasons") == [
        (2, ["bad_rating", "short_comment"]),
        (3, ["missing_item", "bad_rating", "short_comment"]),
    ]


def test_deduplication_by_content_key_ignores_review_time(spark):
    rows = [
        review(1, reviewer_name="an"),
        review(2, reviewer_name="an", review_time=NEXT_DAY_INGEST_TS),
    ]
    raw_df = table(spark, RAW_UNION, rows)
    assert collect_sorted_rows(deduplicate_reviews(raw_df), "ingest_seq", "copies") == [
        (1, 1),
        (2, 1),
    ]
    assert collect_sorted_rows(
        deduplicate_reviews(raw_df, CONTENT_KEY), "ingest_seq", "copies"
    ) == [(1, 2)]


def test_existing_reviews_match_across_numeric_key_types(spark):
    incoming_df = table(spark, RAW_UNION, [review(1), review(2)])
    existing_df = table(spark, STAGED, [review(1)])
    existing_df = existing_df.withColumn(
        "item_id", existing_df["item_id"].cast("decimal(19,0)")
    )
    assert collect_sorted_values(
        new_reviews(incoming_df, existing_df), "ingest_seq"
    ) == [2]
    assert collect_sorted_values(
        filter_new_rows(incoming_df, existing_df), "ingest_seq"
    ) == [2]


def test_backfill_is_idempotent_and_reports_counts(landed, tmp_path):
    for _ in range(2):
        assert process_all(landed, landed.raw.read()) == [("shopee", 6, 2, 1)]
    assert loaded(landed) == [1, 5]
    assert collect_sorted_values(landed.quarantine.read(), "ingest_seq") == [6]
    assert set(
        collect_sorted_rows(
            landed.processed.read(), "sentiment_label", "sentiment_score"
        )
    ) == {("neutral", 0.0)}
    assert list(
        tmp_path.glob("lake/processed/*/*/platform=shopee/year_month=2026-02/*.parquet")
    )


def test_daily_runs_recover_from_failure_and_match_backfill(landed, stops_at):
    process_day(landed, FIRST_DAY)
    with stops_at(landed.staging.hot, "append"):
        process_day(landed, SECOND_DAY)
    process_day(landed, SECOND_DAY)
    assert loaded(landed) == [1, 5]
    assert len(landed.processed.current()) == 2
    assert collect_sorted_values(landed.quarantine.read(), "ingest_seq") == [3, 6]


def test_failure_before_day_log_write_does_not_change_counts(landed, stops_at):
    with stops_at(landed.day_log, "append"):
        catch_up(landed)
    assert loaded(landed) == [1]
    expected_counts = [
        (FIRST_DAY, "shopee", 3, 1, 0, 1, 1),
        (SECOND_DAY, "shopee", 3, 1, 1, 0, 1),
    ]
    assert collect_sorted_rows(catch_up(landed)) == expected_counts
    assert loaded(landed) == [1, 5]
    assert collect_sorted_values(landed.quarantine.read(), "ingest_seq") == [3, 6]

    files_before = list_files(landed.root)
    assert collect_sorted_rows(catch_up(landed)) == expected_counts
    assert list_files(landed.root) == files_before


def test_pipeline_stops_and_resumes_at_failed_step(spark, landed, stops_at):
    run = PipelineRun(landed, FULL, payloads=table(spark, PAYLOADS, []), name="nightly")
    with stops_at(landed.processed, "replace"):
        run.execute()
    assert not spark.catalog.tableExists(landed.warehouse.name("fact_reviews"))

    assert run.execute()
    step_statuses = [
        row[1:]
        for row in collect_sorted_rows(
            landed.run_log.read(), "ended_at", "step", "status"
        )
    ]
    assert step_statuses == [
        ("collect", "passed"),
        ("process", "failed"),
        ("process", "passed"),
        ("model", "passed"),
    ]
    assert collect_sorted_values(
        landed.warehouse.read("mart_product_summary"), "total_reviews"
    ) == [2]


def test_failed_quality_checks_fail_run_but_leave_models_readable(spark, lake):
    lake.staging.hot.replace(table(spark, STAGED, [review(1), review(2, item_id=None)]))
    assert not PipelineRun(lake).execute("model")
    assert collect_sorted_values(lake.run_log.read(), "status") == ["checks_failed"]
    failed_checks_df = lake.warehouse.reports.read().filter("NOT passed")
    assert collect_sorted_rows(failed_checks_df) == [
        ("fact_reviews", "product_key", "not_null", 1, False)
    ]
    assert collect_sorted_values(
        lake.warehouse.read("mart_product_summary"), "total_reviews"
    ) == [1]


def test_reviews_over_quota_stay_unlabelled_until_later_daily_run(
    spark, lake, tmp_path
):
    def make_labeller(quota: int) -> HostedLabeller:
        limits = CallLimits(batch_size=1, pause=timedelta(0), calls_per_day=quota)
        return HostedLabeller(
            spark, str(tmp_path / "calls"), lambda prompt: "neutral", limits
        )

    rows = [
        review(1),
        review(2),
        review(3, reviewer_name="buyer 1", ingest_ts=NEXT_DAY_INGEST_TS),
    ]
    lake.raw.land({"shopee": table(spark, RAW["shopee"], rows)})
    outcome_columns = [
        "ingest_seq",
        "sentiment_label",
        "sentiment_score",
        "label_status",
    ]
    first_row = (1, "neutral", 0, "ok")
    process_day(lake, FIRST_DAY, make_labeller(quota=1))
    assert collect_sorted_rows(lake.processed.read(), *outcome_columns) == [
        first_row,
        (2, None, None, "unsent"),
    ]
    process_day(lake, SECOND_DAY, make_labeller(quota=2))
    assert collect_sorted_rows(lake.processed.read(), *outcome_columns) == [
        first_row,
        (2, "neutral", 0, "ok"),
    ]
    assert loaded(lake) == [1, 2]


def test_reconcile_reports_only_injected_differences(spark):
    full_rows = [review(n) for n in range(5)]
    incremental_rows = [
        review(9, reviewer_name=" buyer 0"),
        review(1, rating=1, brand=""),
        review(5),
    ]
    incremental_rows += [
        review(2),
        review(8, reviewer_name="buyer 2", rating=1),
        review(3),
    ]
    full_df = table(spark, STAGED, full_rows)
    incremental_df = table(spark, STAGED, incremental_rows)
    assert reconcile(full_df, full_df).collect() == []
    assert collect_sorted_rows(
        reconcile(full_df, incremental_df).drop("platform", "item_id", "review_time")
    ) == [
        ("buyer 1", "changed", "brand,rating", 1, 1, 1, 1),
        ("buyer 2", "repeated", None, 1, 2, 2, 2),
        ("buyer 4", "only_full", None, 1, 0, 4, None),
        ("buyer 5", "only_incremental", None, 0, 1, None, 5),
    ]
