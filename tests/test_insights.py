"""Boundary tests for the insight queries, using datasets small enough to verify by hand."""

from datetime import timedelta

import pytest

from reviewlake.insights import (
    complaints,
    delivery,
    matching,
    pricing,
    products,
    trends,
)
from reviewlake.schemas import STAGED
from tests.builders import (
    REVIEW_TIME,
    review,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)


def make_reviews_for_day(day: int, count: int = 1, **overrides) -> list[dict]:
    return [
        review(day, review_time=REVIEW_TIME + timedelta(days=day), **overrides)
    ] * count


def days_of(df, column: str) -> list[int]:
    return [
        (value - REVIEW_TIME.date()).days for value in collect_sorted_values(df, column)
    ]


def test_counterfeit_spike_uses_seven_day_baseline(spark):
    complaint = {"comment": "Fake!", "sentiment_label": "negative"}
    rows = (
        make_reviews_for_day(0, 8, **complaint)
        + make_reviews_for_day(7, 2, **complaint)
        + make_reviews_for_day(8, 2, **complaint)
        + make_reviews_for_day(30, 1, **complaint)
    )
    alerts_df = complaints.detect_counterfeit_spikes(table(spark, STAGED, rows))
    assert days_of(alerts_df, "alert_date") == [0, 8]
    assert collect_sorted_values(alerts_df, "prior_hits") == [0, 2]


@pytest.mark.parametrize("gap, alerts", [(6, []), (7, [7]), (34, [34]), (35, [])])
def test_twenty_point_sentiment_drop_alerts_within_baseline_window(spark, gap, alerts):
    baseline_rows = make_reviews_for_day(0, 3) + make_reviews_for_day(
        0, 2, sentiment_label="neutral"
    )
    recent_rows = make_reviews_for_day(gap, 2) + make_reviews_for_day(
        gap, 3, sentiment_label="negative"
    )
    alerts_df = trends.detect_sentiment_drops(
        table(spark, STAGED, baseline_rows + recent_rows)
    )
    assert days_of(alerts_df, "alert_date") == alerts


def test_price_changes_skip_flash_sales_and_null_prices(spark):
    non_sale = {"flash_sale": "No"}
    rows = make_reviews_for_day(
        0, price="100", rating=1, **non_sale
    ) + make_reviews_for_day(1, price=None, rating=3, **non_sale)
    rows += make_reviews_for_day(
        5, price="50", flash_sale="Yes"
    ) + make_reviews_for_day(15, price="1.200", **non_sale)
    rows += make_reviews_for_day(28, rating=4, **non_sale) + make_reviews_for_day(
        29, rating=1, **non_sale
    )
    (change,) = pricing.price_changes(table(spark, STAGED, rows)).collect()
    assert change[3:] == (100, 1200, 1, 3.0, 2, 4.5)


def test_variance_is_exact_for_large_nearly_equal_prices(spark):
    rows = [
        review(n, price=str(999_999_999_990 + n), flash_sale="No") for n in (1, 2, 3)
    ]
    effect_df = pricing.flash_sale_effect(table(spark, STAGED, rows))
    assert collect_sorted_rows(effect_df, "sale_avg_price", "price_variance") == [
        (None, 1.0)
    ]


def test_correlation_is_null_for_constant_delivery_time(spark):
    rows = [
        review(1, time_delivery="3"),
        review(2, time_delivery="3", sentiment_label="negative"),
    ]
    summary_df = delivery.summarize_by_delivery_time(table(spark, STAGED, rows))
    assert collect_sorted_rows(summary_df) == [(3, 2, 50.0, 5.0, None)]


def test_top_formulas_break_ties_by_review_count_then_name(spark):
    review_counts = {"b": 5, "a": 5, "c": 6, "too few": 4, " ": 9}
    rows = [
        review(0, item_id=item_id, formula=formula)
        for item_id, (formula, count) in enumerate(review_counts.items())
        for _ in range(count)
    ]
    top_formulas_df = products.get_top_formulas(table(spark, STAGED, rows), top=2)
    assert collect_sorted_rows(top_formulas_df, "place", "formula") == [
        (1, "c"),
        (2, "a"),
    ]


def test_product_families_link_renames_across_platforms_but_not_empty_titles(spark):
    listings = [(3, "shopee", "Gel"), (2, "lazada", "GEL"), (2, "lazada", "Gel 2")]
    listings += [(2, "shopee", "gel 2"), (8, "shopee", ""), (9, "shopee", "")]
    rows = [
        review(0, item_id=item_id, platform=platform, product_name=name)
        for item_id, platform, name in listings
    ]
    assert collect_sorted_rows(
        matching.group_product_families(table(spark, STAGED, rows))
    ) == [
        ("lazada", 2, "lazada", 2, 3, 4),
        ("shopee", 2, "lazada", 2, 3, 4),
        ("shopee", 3, "lazada", 2, 3, 4),
        ("shopee", 8, "shopee", 8, 1, 1),
        ("shopee", 9, "shopee", 9, 1, 1),
    ]
