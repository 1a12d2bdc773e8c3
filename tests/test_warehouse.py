from datetime import timedelta

import pytest

from reviewlake.cleaning.updates import CurrentReviews
from reviewlake.dataset import read_table
from reviewlake.schemas import STAGED
from reviewlake.warehouse import marts
from reviewlake.warehouse.assertions import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    quality_report,
)
from reviewlake.warehouse.figures import (
    aggregate_by_product,
    compute_product_review_metrics,
)
from reviewlake.warehouse.incremental import DailyMart, ProductDimension
from tests.builders import (
    INGEST_TS,
    REVIEW_TIME,
    review,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)

DAY = timedelta(days=1)


def test_failed_model_aborts_refresh_and_retry_does_not_double_count(
    spark, lake, stops_at
):
    warehouse = lake.warehouse
    lake.staging.hot.append(table(spark, STAGED, [review(1)]))
    warehouse.refresh(lake.staging)
    lake.staging.hot.append(table(spark, STAGED, [review(2)]))
    with stops_at(warehouse.store.product_days, "append"):
        warehouse.refresh(lake.staging)
    assert len(warehouse.tables["mart_product_summary"].history()) == 1
    assert collect_sorted_values(warehouse.counts(), "review_total") == [
        None,
        1,
        1,
        1,
        1,
        1,
    ]

    warehouse.refresh(lake.staging)
    assert collect_sorted_values(warehouse.counts(), "review_total") == [
        None,
        2,
        2,
        2,
        2,
        2,
    ]


def test_refresh_and_publish_fail_on_empty_lakehouse(lake):
    with pytest.raises(FileNotFoundError, match="Nothing is staged"):
        lake.warehouse.refresh(lake.staging)
    with pytest.raises(FileNotFoundError, match="No models"):
        lake.warehouse.publish(lake.staging.locations())


def test_product_summary_groups_all_reviews_by_latest_product_name(spark):
    rows = [
        review(1, item_id=1, product_name="old"),
        review(2, item_id=1, product_name="new", review_time=None),
        review(3, item_id=2, product_name="new", sentiment_label=None),
    ]
    metrics_df = aggregate_by_product(
        compute_product_review_metrics(table(spark, STAGED, rows), "product_name")
    )
    metric_columns = ["total_reviews", "avg_sentiment", "positive_pct"]
    by_name_df = marts.product_summary(metrics_df)
    by_item_df = marts.product_summary(metrics_df, by="item_id")
    assert collect_sorted_rows(by_name_df, "product_name", *metric_columns) == [
        ("new", 3, None, 66.67)
    ]
    assert collect_sorted_rows(by_item_df, "item_id", *metric_columns) == [
        (1, 2, None, 100),
        (2, 1, None, 0),
    ]


def test_quality_report_counts_match_violations_for_each_check_type(spark):
    item_ids = [None, None, 1, 2, 2, 2, 3]
    tables = {
        "child": table(
            spark,
            STAGED,
            [review(n, item_id=item_id) for n, item_id in enumerate(item_ids)],
        ),
        "parent": table(spark, STAGED, [review(0, item_id=1)]),
    }
    expected = {
        NotNull("child", "item_id"): 2,
        AcceptedValues("child", "item_id", (1,)): 2,
        Unique("child", "item_id"): 1,
        Relationship("child", "item_id", parent="parent"): 4,
        NotNull("parent", "item_id"): 0,
    }
    assert {check: check.violations(tables).count() for check in expected} == expected
    expected_report = [
        (c.table, c.column, c.name, count, count == 0) for c, count in expected.items()
    ]
    assert collect_sorted_rows(quality_report(tables, list(expected))) == sorted(
        expected_report
    )


def test_late_review_upsert_is_idempotent_and_rewrites_only_its_partition(
    spark, tmp_path
):
    mart = DailyMart(spark, str(tmp_path))
    one_year_ago = REVIEW_TIME - 365 * DAY
    mart.rebuild(table(spark, STAGED, [review(1), review(2, review_time=one_year_ago)]))
    late_review = review(
        3, review_time=one_year_ago, rating=2, ingest_ts=INGEST_TS + DAY
    )
    for _ in range(2):
        mart.upsert(table(spark, STAGED, [late_review]), "next-day")
    assert collect_sorted_rows(
        mart.by_item(), "report_date", "avg_rating", "last_changed_on"
    ) == [
        (one_year_ago.date(), 3.5, (INGEST_TS + DAY).date()),
        (REVIEW_TIME.date(), 5, INGEST_TS.date()),
    ]
    assert collect_sorted_values(
        mart.table.read(mart.table.current()[1:]), "review_month"
    ) == ["2025-02"]


def test_appended_metrics_are_consistent_before_and_after_compaction(spark, tmp_path):
    mart = DailyMart(spark, str(tmp_path))
    for batch_id, expected_loads in [(1, 1), (2, 2), (3, 1), (3, 1)]:
        mart.append(
            table(spark, STAGED, [review(batch_id)]), f"batch-{batch_id}", max_loads=2
        )
        assert collect_sorted_values(mart.by_item(), "total_reviews") == [batch_id]
        assert len(mart.table.current()) == expected_loads


def test_late_review_does_not_overwrite_newer_product_attributes(spark, tmp_path):
    dimension = ProductDimension(spark, str(tmp_path))
    dimension.rebuild(table(spark, STAGED, [review(n, item_id=n) for n in (1, 2, 3)]))
    incoming = [
        review(9, item_id=1, product_name="older", review_time=REVIEW_TIME - DAY),
        review(2, item_id=2, product_name="a tie"),
        review(8, item_id=4),
    ]
    dimension.merge(table(spark, STAGED, incoming), "week")
    assert collect_sorted_rows(
        dimension.read("week"), "item_id", "product_name", "action"
    ) == [
        (1, "gel", "updated"),
        (2, "a tie", "updated"),
        (3, "gel", "unchanged"),
        (4, "gel", "inserted"),
    ]
    assert dimension.table.read(dimension.table.current()[1:]).count() == len(incoming)
    dimension.merge(table(spark, STAGED, incoming), "again", max_loads=1)
    assert collect_sorted_values(dimension.read("again"), "action") == ["unchanged"] * 4


def test_retried_merge_updates_only_reviews_with_newer_changes(
    spark, tmp_path, stops_at
):
    current_reviews = CurrentReviews(spark, str(tmp_path))
    current_reviews.rebuild(table(spark, STAGED, [review(1), review(2), review(3)]))
    later_ts = INGEST_TS + DAY
    incoming = [
        review(1, ingest_ts=later_ts, total_like=7),
        review(2, ingest_ts=later_ts),
    ]
    incoming += [review(3, total_like=7), review(4, review_time=None)]
    with stops_at(current_reviews.table, "read"):
        current_reviews.merge(table(spark, STAGED, incoming), "edits")
    current_reviews.merge(table(spark, STAGED, incoming), "edits")
    assert collect_sorted_rows(
        current_reviews.read("edits"), "reviewer_name", "total_like", "action"
    ) == [
        ("buyer 1", 7, "updated"),
        ("buyer 2", None, "unchanged"),
        ("buyer 3", None, "unchanged"),
        ("buyer 4", None, "inserted"),
    ]
