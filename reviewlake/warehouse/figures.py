"""Mergeable review metrics used by the product dimension, the marts and most analyses.

``with_review_metrics`` computes per-review metrics, and ``aggregate_metrics`` rolls metrics up from
any grain to a coarser one. Aggregation is exact and order-independent, so Spark does most of it
before the shuffle, and stored metrics can be updated incrementally without a rescan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.numbers import ratio, rounded_ratio
from reviewlake.schemas import LABELS, PRODUCT_KEY, RATINGS

PRODUCT_ATTRIBUTES = ("brand", "product_name", "skin_type", "formula")

# Sum scores as fixed-point integers (four decimal places) so that means do not depend on row
# order. NaN and infinite values become null.
SCORE_SCALE = 10_000
_SCALED_SCORE_SQL = (
    f"bigint(try_cast(sentiment_score AS DECIMAL(18, 4)) * {SCORE_SCALE})"
)

# Metric name -> (per-review SQL expression, aggregate function).
_METRICS = {
    "total_reviews": ("1", "sum"),
    "rating_sum": ("rating", "sum"),
    "score_sum": (_SCALED_SCORE_SQL, "sum"),
    "scored": (f"int({_SCALED_SCORE_SQL} IS NOT NULL)", "sum"),
    **{
        f"{label}_count": (f"int(sentiment_label <=> '{label}')", "sum")
        for label in LABELS
    },
    **{f"stars_{rating}": (f"int(rating = {rating})", "sum") for rating in RATINGS},
    "helpful_votes": ("total_like", "sum"),
    "first_date": ("review_date", "min"),
    "last_date": ("review_date", "max"),
    "last_arrival": ("ingest_ts", "max"),
}


def with_review_metrics(
    reviews: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Add per-review metric columns and a ``latest`` struct holding the product ``attributes``.

    Aggregation keeps the maximum ``latest``: an undated review if there is one, otherwise the most
    recent, with ties going to the last ingested. All attributes thus come from a single review.
    """
    is_undated = F.isnull("review_time").alias("undated")
    latest = F.struct(is_undated, "review_time", "ingest_seq", *attributes).alias(
        "latest"
    )
    metric_exprs = [f"{expr} AS {name}" for name, (expr, _) in _METRICS.items()]
    return reviews.selectExpr("*", *metric_exprs).select("*", latest)


def apply_weights(metrics_df: DataFrame) -> DataFrame:
    """Multiply additive metrics by ``weight``, so that -1 retracts a previous label."""
    additive_cols = [
        name for name, (_, agg_func) in _METRICS.items() if agg_func == "sum"
    ]
    other_cols = [
        f"`{name}`" for name in metrics_df.columns if name not in additive_cols
    ]
    return metrics_df.selectExpr(
        *other_cols, *[f"{name} * weight AS {name}" for name in additive_cols]
    )


def compute_product_review_metrics(reviews: DataFrame, *attributes: str) -> DataFrame:
    """Compute metrics for each review that has a product key."""
    return with_review_metrics(filter_with_product_key(reviews), attributes)


def filter_with_product_key(df: DataFrame) -> DataFrame:
    """Return the rows where both ``platform`` and ``item_id`` are non-null."""
    return df.filter("platform IS NOT NULL AND item_id IS NOT NULL")


def aggregate_metrics(
    metrics_df: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate metrics by ``keys``. Spark prunes any that are unused downstream."""
    agg_exprs = [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (_, agg_func) in _METRICS.items()
    ]
    return metrics_df.groupBy(*keys).agg(
        *agg_exprs, F.max("latest").alias("latest"), *extra_aggs
    )


def aggregate_by_product(metrics_df: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate metrics by product and add its latest ``attributes`` as columns."""
    return with_latest_attributes(
        aggregate_metrics(metrics_df, PRODUCT_KEY), *attributes
    )


def with_latest_attributes(metrics_df: DataFrame, *attributes: str) -> DataFrame:
    """Add the ``attributes`` of each row's latest review as columns."""
    return metrics_df.withColumns(
        {name: F.col(f"latest.{name}") for name in attributes}
    )


def aggregate_by_product_period(
    period_col: str, metrics_df: DataFrame, attribute: str
) -> DataFrame:
    """Aggregate metrics by product and period, adding the latest ``attribute`` across all periods.

    The window processes one row per period, regardless of how many reviews a product has.
    """
    latest = F.max("latest").over(Window.partitionBy(*PRODUCT_KEY))
    return aggregate_metrics(metrics_df, [*PRODUCT_KEY, period_col]).withColumn(
        attribute, latest[attribute]
    )


def sentiment_measures() -> list[Column]:
    """Return the measure columns shared by all sentiment marts, with exact rounding."""
    total = F.col("total_reviews")
    scaled_avg_score = rounded_ratio(F.col("score_sum"), F.col("scored"), 0)
    return [
        total,
        rounded_ratio(F.col("rating_sum"), total, 2).alias("avg_rating"),
        (scaled_avg_score / SCORE_SCALE).alias("avg_sentiment"),
        *[F.col(f"{label}_count") for label in LABELS],
        rounded_ratio(F.col("positive_count") * 100, total, 2).alias("positive_pct"),
    ]


def mean_rating() -> Column:
    """Return the unrounded mean rating."""
    return ratio(F.col("rating_sum"), F.col("total_reviews"))


def mean_score() -> Column:
    """Return the unrounded mean of the non-null sentiment scores."""
    return ratio(F.col("score_sum"), F.col("scored") * SCORE_SCALE)
