"""Approximate aggregations using sketches whose size is independent of the review count."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from reviewlake.collection.fetches import ANONYMOUS
from reviewlake.functions.times import day_of, seconds_between
from reviewlake.insights.brands import brand_or_unknown
from reviewlake.operators.grouping import sum_columns
from reviewlake.schemas import BIGINT, NEGATIVE, TEXT, build_schema
from reviewlake.warehouse.figures import filter_with_product_key

REVIEWER_SKETCH_SCHEMA = build_schema(
    brand=TEXT, year_month=TEXT, total_reviews=BIGINT, sketch=BinaryType()
)

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
_PERCENTILES = (50, 90, 99)


def build_reviewer_sketches(reviews: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of non-anonymous reviewers per brand and month."""
    non_anonymous = reviews.filter(
        "platform IS NOT NULL AND year_month IS NOT NULL"
    ).filter(~F.col("reviewer_name").isin("", ANONYMOUS))
    return non_anonymous.groupBy(brand_or_unknown(), "year_month").agg(
        F.count("*").alias("total_reviews"),
        F.hll_sketch_agg(F.xxhash64("platform", "reviewer_name"), _REGISTER_BITS).alias(
            "sketch"
        ),
    )


def estimate_distinct_reviewers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct reviewers per brand and month.

    Each brand also gets an all-time row with a null ``year_month``.
    """
    grouping_sets = [["brand", "year_month"], ["brand"]]
    return sketches.groupingSets(grouping_sets, "brand", "year_month").agg(
        *sum_columns("total_reviews"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reviewers"),
    )


def estimate_arrival_delays(
    raw_reviews: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate ingestion delay percentiles per platform and arrival date.

    Delay is in seconds from ``review_time`` to ``ingest_ts``. The rank error is 1/``accuracy``.
    """
    delay = F.floor(seconds_between(F.col("review_time"), F.col("ingest_ts"))).cast(
        "bigint"
    )
    quantiles = F.percentile_approx(
        delay, [percent / 100 for percent in _PERCENTILES], accuracy
    )
    return (
        raw_reviews.filter(F.isnotnull("review_time"))
        .groupBy("platform", day_of("ingest_ts").alias("arrival_date"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                quantiles[i].alias(f"p{percent}_delay")
                for i, percent in enumerate(_PERCENTILES)
            ],
            F.max(delay).alias("max_delay"),
        )
    )


def find_complaint_heavy_hitters(
    reviews: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find products with at least ``min_share`` of a platform's negative reviews in a month.

    The estimation error is well under ``min_share / 4``, so a cutoff of ``0.75 * min_share``
    keeps every qualifying product and excludes any with a true share below ``min_share / 2``.
    """
    top_k = F.expr(
        f"approx_top_k(item_id, {math.ceil(2 / min_share)}, {math.ceil(50 / min_share)})"
    )
    is_dated_negative = (F.col("sentiment_label") == NEGATIVE) & F.isnotnull(
        "year_month"
    )
    return (
        filter_with_product_key(reviews.filter(is_dated_negative))
        .groupBy("platform", "year_month")
        .agg(top_k.alias("frequent"), F.count("*").alias("month_total"))
        .select(
            "platform",
            "year_month",
            F.inline("frequent").alias("item_id", "negative_estimate"),
            "month_total",
        )
        .filter(F.col("negative_estimate") >= F.col("month_total") * (min_share * 0.75))
    )
