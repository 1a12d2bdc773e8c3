"""Product-level rankings, rating distributions and name history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.numbers import percentage, ratio, sortable_ratio
from reviewlake.operators.ordering import with_row_number, run_length_encode
from reviewlake.schemas import PRODUCT_KEY, RATINGS
from reviewlake.warehouse.figures import (
    aggregate_metrics,
    mean_rating,
    filter_with_product_key,
    aggregate_by_product,
    compute_product_review_metrics,
)

MIN_REVIEWS = 5


def rank_products(reviews: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Rank products with at least ``min_reviews`` by positive review share within each platform."""
    products = (
        aggregate_by_product(
            compute_product_review_metrics(reviews, "product_name"), "product_name"
        )
        .filter(F.col("total_reviews") >= min_reviews)
        .select(
            "platform",
            "item_id",
            "product_name",
            "total_reviews",
            "positive_count",
            _positive_pct(),
            mean_rating().alias("avg_rating"),
        )
    )
    sort_keys = [_positive_share().desc(), F.desc("total_reviews"), "item_id"]
    return with_row_number(products, sort_keys, "platform_rank", within=["platform"])


def get_top_formulas(
    reviews: DataFrame, top: int = 10, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return the ``top`` formulas by positive review share, aggregated across their products."""
    products = aggregate_by_product(
        compute_product_review_metrics(reviews, "formula"), "formula"
    )
    sort_keys = [
        (-_positive_share()).alias("share"),
        (-F.col("total_reviews")).alias("volume"),
    ]
    entry = F.struct(*sort_keys, "formula", "total_reviews", _positive_pct()).alias(
        "entry"
    )
    return (
        aggregate_metrics(products, [F.trim("formula").alias("formula")])
        .filter((F.col("formula") != "") & (F.col("total_reviews") >= min_reviews))
        .select(entry)
        .orderBy("entry")
        .limit(top)
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select(F.posexplode("entries"))
        .selectExpr(
            "pos + 1 AS place", "col.formula", "col.total_reviews", "col.positive_pct"
        )
    )


def polarization(reviews: DataFrame) -> DataFrame:
    """Compute each product's rating distribution and a polarization score from 0 to 1.

    A score of 1 means half of the reviews have 1-2 stars and half have 4-5 stars.
    """
    total = F.col("total_reviews")
    low_count = F.col("stars_1") + F.col("stars_2")
    high_count = F.col("stars_4") + F.col("stars_5")
    return aggregate_by_product(compute_product_review_metrics(reviews)).select(
        "platform",
        "item_id",
        total,
        *[
            ratio(F.col(f"stars_{stars}"), total).alias(f"share_{stars}")
            for stars in RATINGS
        ],
        ratio(F.least(low_count, high_count) * 2, total).alias("polarization"),
    )


def build_name_history(reviews: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's titles in ingestion order.

    Reverting to an earlier title creates a new version.
    """
    sort_keys = ["ingest_ts", "ingest_seq"]
    titled_reviews = filter_with_product_key(reviews).filter(
        F.isnotnull("product_name")
    )
    name_counts = titled_reviews.groupBy(
        *PRODUCT_KEY, *sort_keys, "product_name"
    ).count()
    versions = run_length_encode(
        name_counts, PRODUCT_KEY, sort_keys, "product_name", weight="count"
    )
    # Emit each start time twice: as this version's valid_from and the previous one's valid_to.
    boundaries = F.array(
        F.struct(F.col("run_no").alias("version_no"), F.lit(True).alias("own")),
        F.struct((F.col("run_no") - 1).alias("version_no"), F.lit(False).alias("own")),
    )
    is_start = F.col("own")
    start_ts = F.col("run_start.ingest_ts")
    return (
        versions.select("*", F.inline(boundaries))
        .filter(F.col("version_no") > 0)
        .groupBy(
            "platform", "item_id", F.col("version_no").cast("int").alias("version_no")
        )
        .agg(
            F.max(F.when(is_start, F.col("product_name"))).alias("product_name"),
            F.max(F.when(is_start, start_ts)).alias("valid_from"),
            F.max(F.when(~is_start, start_ts)).alias("valid_to"),
            F.max(F.when(is_start, F.col("run_weight"))).alias("review_count"),
        )
    )


def _positive_share() -> Column:
    return sortable_ratio(F.col("positive_count"), F.col("total_reviews"))


def _positive_pct() -> Column:
    return percentage(F.col("positive_count"), F.col("total_reviews")).alias(
        "positive_pct"
    )
