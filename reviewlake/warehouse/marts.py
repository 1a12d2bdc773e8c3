"""Build the three marts from metrics at product-day grain or finer, or ``aggregate_by_product``.

The marts group by each product's latest name, so products that share a name are combined and a
rename applies to the product's entire history. Pass ``by="item_id"`` to keep products separate.
``ordered`` sorts a mart for display.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.numbers import rounded_ratio
from reviewlake.schemas import RATINGS
from reviewlake.warehouse.figures import (
    aggregate_metrics,
    filter_with_product_key,
    aggregate_by_product_period,
    sentiment_measures,
    with_latest_attributes,
)


def daily_sentiment(
    metrics_df: DataFrame, by: str = "product_name", ordered: bool = False
) -> DataFrame:
    """Return review volume, rating and sentiment per review date, platform and product."""
    daily_df = aggregate_by_product_period(
        "review_date", filter_with_product_key(metrics_df), "product_name"
    )
    mart_df = aggregate_metrics(daily_df, ["review_date", "platform", by]).select(
        F.col("review_date").alias("report_date"), "platform", by, *sentiment_measures()
    )
    sort_cols = [
        F.desc_nulls_first("report_date"),
        F.desc("total_reviews"),
        "platform",
        by,
    ]
    return mart_df.orderBy(*sort_cols) if ordered else mart_df


def product_summary(
    products: DataFrame, by: str = "product_name", ordered: bool = False
) -> DataFrame:
    """Return one summary row per product and platform."""
    mart_df = _aggregate_by_product_name(products, by).select(
        by,
        "platform",
        *sentiment_measures(),
        F.col("first_date").alias("first_review_date"),
        F.col("last_date").alias("last_review_date"),
        F.col("helpful_votes").alias("total_helpful_votes"),
    )
    return (
        mart_df.orderBy(F.desc("total_reviews"), by, "platform") if ordered else mart_df
    )


def rating_distribution(
    products: DataFrame, by: str = "product_name", ordered: bool = False
) -> DataFrame:
    """Return the count and percentage of each star rating that a product received."""
    review_count = F.col("review_count")
    rating_counts = F.posexplode(F.array(*[f"stars_{rating}" for rating in RATINGS]))
    mart_df = (
        _aggregate_by_product_name(products, by)
        .select(
            by, "platform", "total_reviews", rating_counts.alias("pos", "review_count")
        )
        .filter(review_count > 0)
        .select(
            by,
            "platform",
            (F.col("pos") + RATINGS[0]).cast("smallint").alias("rating"),
            review_count,
            rounded_ratio(review_count * 100, F.col("total_reviews"), 2).alias(
                "pct_of_total"
            ),
        )
    )
    return (
        mart_df.orderBy(F.asc_nulls_last(by), "platform", F.desc("rating"))
        if ordered
        else mart_df
    )


def _aggregate_by_product_name(products: DataFrame, by: str) -> DataFrame:
    return aggregate_metrics(
        with_latest_attributes(filter_with_product_key(products), "product_name"),
        [by, "platform"],
    )
