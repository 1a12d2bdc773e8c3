"""Effects of price changes and flash sales on ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.numbers import price_amount, ratio
from reviewlake.insights.brands import brand_or_unknown
from reviewlake.insights.trends import sum_over_days
from reviewlake.operators.grouping import sum_columns
from reviewlake.schemas import PRODUCT_KEY
from reviewlake.warehouse.figures import (
    aggregate_metrics,
    compute_product_review_metrics,
)

ON_SALE, REGULAR = "Yes", "No"
_SALE_CONDITIONS = {"sale": ON_SALE, "regular": REGULAR}


def flash_sale_effect(reviews: DataFrame) -> DataFrame:
    """Compute each brand's mean rating and price by flash sale status, and its price variance."""
    amount = F.col("amount").cast("decimal(12,0)")
    measures = {
        "reviews": F.lit(1),
        "ratings": F.col("rating"),
        "priced": amount.isNotNull().cast("int"),
        "amounts": amount,
        "squares": amount * amount,
    }
    segment_cols = {
        f"{segment}_{name}": F.coalesce(
            F.when(F.col("flash_sale") == flag, value), F.lit(0)
        )
        for segment, flag in _SALE_CONDITIONS.items()
        for name, value in measures.items()
    }
    metrics = compute_product_review_metrics(reviews, "brand").withColumn(
        "amount", price_amount(F.col("price"))
    )
    product_totals = aggregate_metrics(
        metrics.withColumns(segment_cols), PRODUCT_KEY, *sum_columns(*segment_cols)
    )
    brand_totals = (
        product_totals.select("latest.brand", *segment_cols)
        .groupBy(brand_or_unknown())
        .agg(*sum_columns(*segment_cols))
    )

    def sum_segments(name: str) -> Column:
        return F.col(f"sale_{name}") + F.col(f"regular_{name}")

    def average_by_segment(
        measure: str, sum_suffix: str, count_suffix: str
    ) -> list[Column]:
        return [
            ratio(
                F.col(f"{segment}_{sum_suffix}"), F.col(f"{segment}_{count_suffix}")
            ).alias(f"{segment}_{measure}")
            for segment in _SALE_CONDITIONS
        ]

    return brand_totals.filter(sum_segments("reviews") > 0).select(
        "brand",
        "sale_reviews",
        "regular_reviews",
        *average_by_segment("avg_rating", "ratings", "reviews"),
        *average_by_segment("avg_price", "amounts", "priced"),
        _sample_variance(
            sum_segments("priced"), sum_segments("amounts"), sum_segments("squares")
        ).alias("price_variance"),
    )


def price_changes(reviews: DataFrame, window_days: int = 14) -> DataFrame:
    """Return regular price changes per product, with ratings ``window_days`` before and after."""
    regular_reviews = reviews.filter(
        (F.col("flash_sale") == REGULAR) & F.isnotnull("review_date")
    )
    daily_price = F.max(price_amount(F.col("price"))).alias("new_price")
    prior_days_window = (
        Window.partitionBy(*PRODUCT_KEY)
        .orderBy(F.unix_date("review_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_rating_columns(
        period: str, start_offset: int, end_offset: int
    ) -> list[Column]:
        count = sum_over_days("total_reviews", start_offset, end_offset)
        mean = ratio(sum_over_days("rating_sum", start_offset, end_offset), count)
        return [count.alias(f"reviews_{period}"), mean.alias(f"avg_rating_{period}")]

    return (
        aggregate_metrics(
            compute_product_review_metrics(regular_reviews),
            [*PRODUCT_KEY, "review_date"],
            daily_price,
        )
        .select(
            "platform",
            "item_id",
            F.col("review_date").alias("change_date"),
            F.last("new_price", ignorenulls=True)
            .over(prior_days_window)
            .alias("old_price"),
            "new_price",
            *build_rating_columns("before", -window_days, -1),
            *build_rating_columns("after", 0, window_days - 1),
        )
        .filter(F.col("old_price") != F.col("new_price"))
    )


def _sample_variance(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample variance from exact integer sums.

    The sums are centred on the floor of the mean to avoid catastrophic cancellation.
    """
    floored_mean = F.floor(ratio(total, count)).cast("decimal(12,0)")
    remainder = total - floored_mean * count
    centred_sum_squares = sum_squares - floored_mean * (total + remainder)
    return ratio(
        centred_sum_squares.cast("double") - ratio(remainder, count) * remainder,
        count - 1,
    )
