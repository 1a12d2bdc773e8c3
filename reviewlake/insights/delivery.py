"""Measure how much negative sentiment relates to delivery rather than the product."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.numbers import delivery_days, percentage, ratio
from reviewlake.insights.complaints import with_topics
from reviewlake.schemas import NEGATIVE
from reviewlake.session import checkpoint
from reviewlake.warehouse.figures import (
    aggregate_metrics,
    mean_rating,
    filter_with_product_key,
    with_review_metrics,
)

DELIVERY_TOPIC = "delivery"


def summarize_by_delivery_time(reviews: DataFrame) -> DataFrame:
    """Compute the negative review share and average rating per delivery time.

    ``overall_correlation`` correlates delivery days with negative sentiment across all groups.
    """
    metrics = with_review_metrics(reviews.filter(F.isnotnull("time_delivery")))
    days = delivery_days(F.col("time_delivery")).alias("delivery_days")
    labelled = F.count("sentiment_label").alias("labelled")
    metric_cols = [
        "delivery_days",
        "total_reviews",
        "rating_sum",
        "negative_count",
        "labelled",
    ]
    stats = checkpoint(
        aggregate_metrics(metrics, [days], labelled).select(metric_cols)
    ).dropna()
    return stats.select(
        "delivery_days",
        "total_reviews",
        percentage(F.col("negative_count"), F.col("total_reviews")).alias(
            "negative_pct"
        ),
        mean_rating().alias("avg_rating"),
        F.lit(_correlation_with_negative(stats))
        .cast("double")
        .alias("overall_correlation"),
    )


def compute_delivery_adjusted_ratings(
    reviews: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Compute each product's average rating with and without negative reviews about delivery."""
    negative_comment = F.when(
        F.col("sentiment_label") == NEGATIVE, F.col("comment")
    ).alias("comment")
    df = filter_with_product_key(reviews).select(
        "platform", "item_id", "ingest_seq", "rating", negative_comment
    )
    is_delivery_complaint = F.coalesce(F.array_size("topics") > 0, F.lit(False))
    included_rating = F.when(~F.col("complains"), F.col("rating"))
    return (
        with_topics(df, keywords.filter(F.col("topic") == DELIVERY_TOPIC))
        .withColumn("complains", is_delivery_complaint)
        .groupBy("platform", "item_id")
        .agg(
            F.count("*").alias("total_reviews"),
            F.count_if("complains").alias("delivery_complaints"),
            ratio(F.sum("rating"), F.count("*")).alias("avg_rating"),
            ratio(F.sum(included_rating), F.count(included_rating)).alias(
                "adjusted_rating"
            ),
        )
    )


def _correlation_with_negative(stats: DataFrame) -> float | None:
    """Compute Pearson's r from exact sums, so zero variance gives None, not rounding noise."""
    days = F.col("delivery_days").cast("decimal(9,0)")
    labelled = F.col("labelled")
    negative = F.col("negative_count")
    terms = [
        labelled,
        days * labelled,
        days * days * labelled,
        negative,
        days * negative,
    ]
    n, x, xx, y, xy = (
        int(total or 0) for total in stats.agg(*map(F.sum, terms)).first()
    )
    variance_product = (n * xx - x * x) * (n * y - y * y)
    return (n * xy - x * y) / math.sqrt(variance_product) if variance_product else None
