"""Compare sketch-based estimates with exact results, including on data that exceeds sketch capacity."""

from bisect import bisect_left, bisect_right

from reviewlake.insights import estimates, queries
from reviewlake.schemas import STAGED, conform_to_schema
from tests.comparison import run_reference_sql


def generate_staged_reviews(spark, size: int, *column_exprs: str):
    base_exprs = ["'shopee' AS platform", "'negative' AS sentiment_label"]
    return conform_to_schema(
        spark.range(size, numPartitions=5).selectExpr(*base_exprs, *column_exprs),
        STAGED,
    )


def assert_quantiles_within_tolerance(row, sorted_delays: list[int]):
    assert (row.row_count, row.max_delay) == (len(sorted_delays), sorted_delays[-1])
    tolerance = 0.002 * len(sorted_delays) + 1
    for quantile, estimate in {
        0.5: row.p50_delay,
        0.9: row.p90_delay,
        0.99: row.p99_delay,
    }.items():
        min_rank = bisect_left(sorted_delays, estimate) + 1
        max_rank = bisect_right(sorted_delays, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_delays)
            <= max_rank + tolerance
        )


def test_distinct_reviewer_estimates_are_within_tolerance(spark, data_dir):
    actual_by_key = {
        row[:2]: row
        for row in queries.approx_distinct_reviewers(spark, data_dir).collect()
    }
    expected_rows = run_reference_sql(data_dir, "exact_distinct_reviewers").to_pylist()
    assert len(actual_by_key) == len(expected_rows)
    for expected in expected_rows:
        actual = actual_by_key[expected["brand"], expected["year_month"]]
        assert actual.total_reviews == expected["total_reviews"]
        assert abs(actual.reviewers - expected["reviewers"]) <= max(
            2, 0.05 * expected["reviewers"]
        )


def test_sketches_have_bounded_size_and_count_repeat_reviewers_once(spark):
    name_expr = "string(id % 50000) AS reviewer_name"
    month_expr = "string(id div 100000) AS year_month"
    sketches_df = estimates.build_reviewer_sketches(
        generate_staged_reviews(spark, 200_000, name_expr, month_expr)
    )
    assert all(len(row.sketch) < 17_000 for row in sketches_df.collect())
    counts = estimates.estimate_distinct_reviewers(
        sketches_df.union(sketches_df)
    ).collect()
    assert len(counts) == 3
    assert all(abs(row.reviewers - 50_000) < 2_500 for row in counts)


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    actual_by_key = {
        row[:2]: row for row in queries.approx_arrival_delay(spark, data_dir).collect()
    }
    expected_rows = run_reference_sql(data_dir, "sorted_arrival_delays").to_pylist()
    assert len(actual_by_key) == len(expected_rows)
    for expected in expected_rows:
        assert_quantiles_within_tolerance(
            actual_by_key[expected["platform"], expected["arrival_date"]],
            expected["delays"],
        )


def test_delay_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    noon = "TIMESTAMP_NTZ '2026-03-01 12:00:00'"
    time_exprs = [
        f"{noon} AS ingest_ts",
        f"{noon} - make_dt_interval(0, 0, 0, id) AS review_time",
    ]
    (row,) = estimates.estimate_arrival_delays(
        generate_staged_reviews(spark, 300_000, *time_exprs)
    ).collect()
    assert_quantiles_within_tolerance(row, list(range(300_000)))


def test_detects_one_percent_heavy_hitter_at_high_cardinality(spark):
    item_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 ELSE id END AS item_id"
    (row,) = estimates.find_complaint_heavy_hitters(
        generate_staged_reviews(spark, 300_000, item_expr, "'m' AS year_month")
    ).collect()
    assert row.item_id == -1 and abs(row.negative_estimate - 3_000) <= 750
