"""Sentiment trends. Window functions run on daily or monthly aggregates, never on review rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.numbers import percentage
from reviewlake.schemas import LABELS, PRODUCT_KEY
from reviewlake.warehouse.figures import (
    aggregate_metrics,
    mean_score,
    compute_product_review_metrics,
    with_review_metrics,
    sentiment_measures,
)


def sum_over_days(column: str, start_offset: int, end_offset: int) -> Column:
    """Return a rolling sum of ``column`` per product between two inclusive day offsets.

    Expects one row per product and date.
    """
    daily_window = Window.partitionBy(*PRODUCT_KEY).orderBy(F.unix_date("review_date"))
    return F.coalesce(
        F.sum(column).over(daily_window.rangeBetween(start_offset, end_offset)),
        F.lit(0),
    )


def aggregate_daily_by_platform(reviews: DataFrame) -> DataFrame:
    """Compute review volume and mean sentiment per platform and day.

    The sentiment change is relative to the platform's previous day with reviews.
    """
    grain = ["platform", "review_date"]
    daily_window = Window.partitionBy("platform").orderBy("review_date")
    return aggregate_metrics(
        with_review_metrics(_filter_not_null(reviews, *grain)), grain
    ).select(
        "platform",
        F.col("review_date").alias("report_date"),
        "total_reviews",
        mean_score().alias("avg_sentiment"),
        F.lag("review_date").over(daily_window).alias("previous_date"),
        (mean_score() - F.lag(mean_score()).over(daily_window)).alias(
            "sentiment_change"
        ),
    )


def aggregate_monthly_by_platform(reviews: DataFrame) -> DataFrame:
    """Compute sentiment metrics per platform and month.

    Changes are relative to the platform's previous month with reviews.
    """
    grain = ["platform", "year_month"]
    monthly_window = Window.partitionBy("platform").orderBy("year_month")

    def diff_from_previous(value: Column) -> Column:
        return value - F.lag(value).over(monthly_window)

    monthly_metrics = aggregate_metrics(
        with_review_metrics(_filter_not_null(reviews, *grain)), grain
    )
    return monthly_metrics.select(*grain, *sentiment_measures()).select(
        "*",
        F.lag("year_month").over(monthly_window).alias("previous_month"),
        diff_from_previous(F.col("total_reviews")).alias("review_change"),
        diff_from_previous(F.col("positive_pct").cast("decimal(5,2)"))
        .cast("double")
        .alias("positive_pct_change"),
    )


def detect_sentiment_drops(
    reviews: DataFrame,
    recent_days: int = 7,
    baseline_days: int = 28,
    min_reviews: int = 5,
    min_drop_points: int = 20,
) -> DataFrame:
    """Find dates when a product's recent positive share drops below its preceding baseline.

    Only drops of at least ``min_drop_points`` percentage points are returned.
    """
    labelled = _filter_not_null(reviews, "review_date").filter(
        F.col("sentiment_label").isin(*LABELS)
    )
    period_offsets = {
        "recent": (1 - recent_days, 0),
        "baseline": (1 - recent_days - baseline_days, -recent_days),
    }
    rolling_counts = {
        f"{period}_{suffix}": sum_over_days(metric, *offsets)
        for period, offsets in period_offsets.items()
        for suffix, metric in {
            "reviews": "total_reviews",
            "positive": "positive_count",
        }.items()
    }
    recent_total, recent_positive, baseline_total, baseline_positive = (
        F.col(name).cast("decimal(15,0)") for name in rolling_counts
    )
    # Cross-multiply the shares so that rounding cannot exclude a drop exactly at the threshold.
    scaled_drop = baseline_positive * recent_total - recent_positive * baseline_total
    return (
        aggregate_metrics(
            compute_product_review_metrics(labelled), [*PRODUCT_KEY, "review_date"]
        )
        .withColumns(rolling_counts)
        .filter(F.least(recent_total, baseline_total) >= min_reviews)
        .filter(scaled_drop * 100 >= recent_total * baseline_total * min_drop_points)
        .select(
            "platform",
            "item_id",
            F.col("review_date").alias("alert_date"),
            "recent_reviews",
            percentage(recent_positive, recent_total).alias("recent_positive_pct"),
            "baseline_reviews",
            percentage(baseline_positive, baseline_total).alias(
                "baseline_positive_pct"
            ),
        )
    )


def _filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
