"""Compare review metrics across brands and platforms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.numbers import percentage
from reviewlake.functions.text import fold
from reviewlake.operators.grouping import sum_columns
from reviewlake.operators.phrases import find_phrases
from reviewlake.schemas import LABELS, LAZADA, PLATFORMS, PRODUCT_KEY, SHOPEE
from reviewlake.warehouse.figures import (
    aggregate_metrics,
    mean_score,
    aggregate_by_product,
    aggregate_by_product_period,
    compute_product_review_metrics,
    with_review_metrics,
    sentiment_measures,
)

UNKNOWN_BRAND = "unknown"


def brand_or_unknown() -> Column:
    """Return ``brand`` with nulls replaced by ``UNKNOWN_BRAND``."""
    return F.coalesce("brand", F.lit(UNKNOWN_BRAND)).alias("brand")


def share_of_voice(reviews: DataFrame) -> DataFrame:
    """Compute each brand's share of reviews and sentiment distribution per platform."""
    products = aggregate_by_product(
        compute_product_review_metrics(reviews, "brand"), "brand"
    )
    total = F.col("total_reviews")
    return aggregate_metrics(products, ["platform", brand_or_unknown()]).select(
        "platform",
        "brand",
        total,
        percentage(total, F.sum(total).over(Window.partitionBy("platform"))).alias(
            "voice_pct"
        ),
        *[
            percentage(F.col(f"{label}_count"), total).alias(f"{label}_pct")
            for label in LABELS
        ],
    )


def monthly_performance(reviews: DataFrame) -> DataFrame:
    """Aggregate products, reviews, rating and sentiment by brand and month, across platforms."""
    monthly = aggregate_by_product_period(
        "year_month", compute_product_review_metrics(reviews, "brand"), "brand"
    )
    brands = aggregate_metrics(
        monthly, [brand_or_unknown(), "year_month"], F.count("*").alias("products")
    )
    return brands.select("brand", "year_month", "products", *sentiment_measures())


def infer_brands(reviews: DataFrame, brands: DataFrame) -> DataFrame:
    """Return each product's stored, title-derived and resolved brand, with a conflict flag."""
    attributes = ("brand", "product_name")
    products = aggregate_by_product(
        compute_product_review_metrics(reviews, *attributes), *attributes
    )
    enriched = _with_title_brand(
        products.select(*PRODUCT_KEY, *attributes), brands, PRODUCT_KEY
    )
    return enriched.select(
        "platform",
        "item_id",
        F.col("brand").alias("stored_brand"),
        "title_brand",
        F.coalesce("brand", "title_brand", F.lit(UNKNOWN_BRAND)).alias("brand"),
        F.coalesce(F.col("brand") != F.col("title_brand"), F.lit(False)).alias(
            "conflict"
        ),
    )


def compare_platform_sentiment(reviews: DataFrame, brands: DataFrame) -> DataFrame:
    """Compare monthly sentiment across platforms by the brand in each review's product name."""
    grain = ["product_name", "platform", "year_month"]
    metric_cols = ["total_reviews", "score_sum", "scored"]
    filtered = reviews.filter(
        F.col("platform").isin(*PLATFORMS) & F.isnotnull("year_month")
    )
    metrics = aggregate_metrics(with_review_metrics(filtered), grain).select(
        *grain, *metric_cols
    )

    def pivot_by_platform(name: str, value: Column) -> list[Column]:
        return [
            F.max(F.when(F.col("platform") == platform, value)).alias(
                f"{platform}_{name}"
            )
            for platform in PLATFORMS
        ]

    review_counts = pivot_by_platform("reviews", F.col("total_reviews"))
    return (
        _with_title_brand(metrics, brands, grain)
        .filter(F.isnotnull("title_brand"))
        .groupBy(F.col("title_brand").alias("brand"), "year_month", "platform")
        .agg(*sum_columns(*metric_cols))
        .groupBy("brand", "year_month")
        .agg(*review_counts, *pivot_by_platform("sentiment", mean_score()))
        .fillna(0, [f"{platform}_reviews" for platform in PLATFORMS])
        .withColumn(
            "sentiment_gap", F.col(f"{SHOPEE}_sentiment") - F.col(f"{LAZADA}_sentiment")
        )
    )


def _with_title_brand(
    df: DataFrame, brands: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Add the longest brand found in the product name, breaking ties by ``search_order``."""
    sort_key = F.struct(
        (-F.length(fold(F.col("brand")))).alias("rank"), "search_order", "brand"
    )
    phrases = brands.select(F.col("brand").alias("phrase"), sort_key.alias("value"))
    matches = find_phrases(
        df, "product_name", phrases, whole_words=False, row_key=row_key
    )
    return matches.withColumn("title_brand", F.array_min("found")["brand"]).drop(
        "found"
    )
