"""Operational audit reports on collected and loaded data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.cleaning.reviews import passes_quality_rules
from reviewlake.functions.keys import REVIEW_KEY_COLUMNS, load_key
from reviewlake.functions.numbers import percentage
from reviewlake.operators.grouping import sum_columns, union_all, with_total
from reviewlake.schemas import REVIEW_KEY, STAGING_LENGTHS


def compute_run_counts(reviews: DataFrame) -> DataFrame:
    """Count rows read and reviews accepted and rejected per platform, given deduplicated reviews."""
    return reviews.groupBy("platform").agg(
        F.sum("copies").alias("rows_read"),
        F.count_if(passes_quality_rules()).alias("accepted"),
        F.count_if(~passes_quality_rules()).alias("rejected"),
    )


def compute_coverage(cleaned: DataFrame) -> DataFrame:
    """Count raw rows, unique reviews, products and brands, per platform and overall."""
    platform_counts = (
        cleaned.groupBy(*REVIEW_KEY)
        .count()
        .groupBy("platform")
        .agg(
            F.sum("count").alias("raw_rows"),
            F.count("*").alias("unique_reviews"),
            F.count_distinct("item_id").alias("products"),
        )
    )
    # A brand can be on several platforms, so unlike the other counts its total is not a sum.
    brand_counts = (
        cleaned.select("platform", "brand")
        .distinct()
        .rollup("platform")
        .agg(
            (F.grouping_id() == 1).alias("is_total"),
            F.count_distinct("brand").alias("brands"),
        )
    )
    additive_columns = ["raw_rows", "unique_reviews", "products"]
    duplicate_count = F.col("raw_rows") - F.col("unique_reviews")
    return (
        with_total(platform_counts, additive_columns)
        .unionByName(brand_counts, allowMissingColumns=True)
        .groupBy("is_total", "platform")
        .agg(*sum_columns(*additive_columns, "brands"))
        .fillna(0, "brands")
        .withColumn("duplicate_pct", percentage(duplicate_count, F.col("raw_rows")))
    )


def audit_text_lengths(
    raw: DataFrame, max_lengths: Mapping[str, int] = STAGING_LENGTHS
) -> DataFrame:
    """Count null, empty and over-length values per platform and length-limited text column."""

    def profile_column(name: str) -> Column:
        length = F.length(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(max_lengths[name]).alias("max_allowed"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(length == 0).alias("empty_count"),
            F.count_if(length > max_lengths[name]).alias("too_long"),
            F.max(length).alias("max_length"),
        )

    profiles = F.array(
        *[profile_column(name) for name in max_lengths if name in raw.columns]
    )
    per_platform = raw.groupBy("platform").agg(profiles.alias("profiles"))
    return per_platform.select("platform", F.inline("profiles"))


def find_load_key_collisions(staged: DataFrame) -> DataFrame:
    """Return each staged review's legacy load key and the number of distinct reviews sharing it.

    A database concatenates with ``||``, so its version of the key is null if any key column is.
    """
    has_null_key_column = F.greatest(*[F.isnull(c) for c in REVIEW_KEY_COLUMNS])
    reviews = staged.groupBy(*REVIEW_KEY_COLUMNS).agg(F.count("*").alias("row_count"))
    # Colliding keys are different splits of the same short string, so window partitions are small.
    return reviews.withColumn("load_key", load_key(*REVIEW_KEY_COLUMNS)).select(
        *REVIEW_KEY_COLUMNS,
        "load_key",
        F.when(~has_null_key_column, F.col("load_key")).alias("database_key"),
        "row_count",
        F.count("*").over(Window.partitionBy("load_key")).alias("sharing"),
    )


def summarize_staging(staged: DataFrame) -> DataFrame:
    """Return the staged row count and latest ingest time overall, by platform and by label."""
    base_counts = staged.groupBy("platform", "sentiment_label").agg(
        F.count("*").alias("row_count"), F.max("ingest_ts").alias("last_ingest")
    )
    agg_exprs = [*sum_columns("row_count"), F.max("last_ingest").alias("last_ingest")]
    breakdowns = {
        "total": base_counts.agg(
            F.lit(None).cast("string").alias("category"), *agg_exprs
        ),
        "platform": base_counts.groupBy(F.col("platform").alias("category")).agg(
            *agg_exprs
        ),
        "label": base_counts.groupBy(F.col("sentiment_label").alias("category")).agg(
            *agg_exprs
        ),
    }
    tagged_dfs = (
        df.select(F.lit(name).alias("breakdown"), "*")
        for name, df in breakdowns.items()
    )
    return union_all(tagged_dfs).fillna(0, "row_count")
