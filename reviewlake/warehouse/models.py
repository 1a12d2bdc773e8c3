"""The staging view, the product dimension and the review fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.keys import product_key, review_key
from reviewlake.operators.joins import salted_join
from reviewlake.schemas import FACT_REVIEWS, PRODUCT_KEY, STAGING
from reviewlake.warehouse.figures import PRODUCT_ATTRIBUTES, with_latest_attributes

_TRIMMED_COLUMNS = ("product_name", "comment", "reviewer_name")
_IS_VALID = "rating BETWEEN 1 AND 5 AND length(trim(comment)) > 3"


def filter_valid_reviews(staged_df: DataFrame) -> DataFrame:
    """Return trimmed rows with a valid rating and comment, keeping lineage columns."""
    return staged_df.filter(_IS_VALID).selectExpr(
        *_build_view_expressions(staged_df.columns)
    )


def staging_view_sql(table: str) -> str:
    """Return the SQL for the staging view over a catalog table, excluding lineage columns."""
    return f"SELECT {', '.join(_build_view_expressions(STAGING.names))} FROM {table} WHERE {_IS_VALID}"


def build_product_dimension(product_metrics_df: DataFrame) -> DataFrame:
    """Build the product dimension from the output of ``aggregate_by_product``.

    There is one row per item and platform, with the attributes of its latest review.
    """
    return with_latest_attributes(
        product_metrics_df.filter("item_id IS NOT NULL"), *PRODUCT_ATTRIBUTES
    ).select(
        product_key().alias("product_key"),
        *PRODUCT_KEY,
        *PRODUCT_ATTRIBUTES,
        F.col("first_date").alias("first_seen_date"),
        F.col("last_date").alias("last_seen_date"),
    )


def review_facts(reviews: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one fact row per valid review, with review and product surrogate keys.

    The product key is null for reviews without a product. The dimension is built from the same
    rows and its key is a hash, so no join is needed.
    """
    has_product = F.expr("item_id IS NOT NULL AND platform IS NOT NULL")
    keys = {
        "review_key": review_key(),
        "product_key": F.when(has_product, product_key()),
    }
    return reviews.withColumns(keys).select(*FACT_REVIEWS.names, *extra_columns)


def join_product_dimension(facts_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Join facts to their current product attributes, dropping facts without a product."""
    attributes_df = dimension_df.select("product_key", *PRODUCT_ATTRIBUTES)
    product_facts_df = facts_df.filter("product_key IS NOT NULL")
    joined_df = salted_join(
        product_facts_df, attributes_df, ["product_key"], spread_by=facts_df.columns
    )
    return joined_df.select(*facts_df.columns, *PRODUCT_ATTRIBUTES)


def find_unknown_products(incoming_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Return products referenced in ``incoming_df`` but missing from ``dimension_df``."""
    incoming_products_df = (
        incoming_df.filter("item_id IS NOT NULL")
        .groupBy("platform", "item_id")
        .agg(
            F.count("*").alias("orphan_rows"), F.min("ingest_ts").alias("first_arrival")
        )
    )
    known_products_df = dimension_df.select(
        "item_id", F.col("platform").alias("known_on")
    )
    return (
        incoming_products_df.join(known_products_df, "item_id", "left")
        .groupBy(*incoming_products_df.columns)
        .agg(
            F.bool_or(F.col("known_on").eqNullSafe(F.col("platform"))).alias("known"),
            F.bool_or(F.col("known_on").isNotNull()).alias("on_other_platform"),
        )
        .filter(~F.col("known"))
        .drop("known")
    )


def _build_view_expressions(columns: list[str]) -> list[str]:
    return [
        f"trim({name}) AS {name}" if name in _TRIMMED_COLUMNS else f"`{name}`"
        for name in columns
    ]
