"""Review deduplication within and across loads.

Reviews have no id. The natural key is platform, item, trimmed reviewer name and review time,
compared with null-safe equality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.cleaning.reviews import (
    TRIMMED_COLUMNS,
    filter_valid_rows,
    passes_quality_rules,
)
from reviewlake.functions.times import month_of
from reviewlake.operators.grouping import first_per_key
from reviewlake.operators.joins import (
    NULL_SAFE_KEY,
    prune_to_keys,
    salted_join,
    with_null_safe_key,
)
from reviewlake.operators.ordering import forward_fill
from reviewlake.operators.sieve import split_duplicate_candidates
from reviewlake.schemas import RAW_UNION, REVIEW_KEY, conform_to_schema, select_fields

ARRIVAL_ORDER = ("ingest_ts", "ingest_seq")

# Deduplication key for sources where review_time is the fetch time and cannot identify a review.
CONTENT_KEY = ("item_id", "reviewer_name", "comment", "platform")


def deduplicate_reviews(
    cleaned: DataFrame, key: Sequence[str] = REVIEW_KEY
) -> DataFrame:
    """Keep each review's earliest valid row (or earliest, if none is valid) and count ``copies``.

    Daily loads keep the same row, so full and incremental runs agree.
    """
    candidates, unique_rows = split_duplicate_candidates(cleaned, key)
    deduped = first_per_key(
        candidates,
        key,
        [~passes_quality_rules(), *ARRIVAL_ORDER],
        F.count("*").alias("copies"),
    )
    return deduped.unionByName(unique_rows.withColumn("copies", F.lit(1)))


def deduplicate_refetches(cleaned: DataFrame) -> DataFrame:
    """Keep the earliest valid row per content key, with fetch counts and first/last fetch times."""
    return first_per_key(
        filter_valid_rows(cleaned).select(
            *CONTENT_KEY, *ARRIVAL_ORDER, "rating", "review_time"
        ),
        CONTENT_KEY,
        ARRIVAL_ORDER,
        F.min("review_time").alias("first_fetched"),
        F.max("review_time").alias("last_fetched"),
        F.count("*").alias("copies"),
        F.count_distinct("review_time").alias("fetch_times"),
    )


def build_month_range_predicate(reviews: DataFrame, column: str = "review_time") -> str:
    """Build a SQL predicate on ``column`` that matches every stored duplicate of ``reviews``.

    The predicate has one range per review month, so it can be pushed down to a file or database
    scan to skip the rest of the history.
    """
    min_time, max_time = (
        agg_func("review_time").cast("string") for agg_func in (F.min, F.max)
    )
    month_bounds = (
        reviews.groupBy(month_of("review_time")).agg(min_time, max_time).collect()
    )
    ranges = [
        f"BETWEEN '{start}' AND '{end}'" if start else "IS NULL"
        for _, start, end in month_bounds
    ]
    return (
        " OR ".join(f"{column} {condition}" for condition in sorted(ranges)) or "1 = 0"
    )


def select_normalized_keys(
    loaded: DataFrame, key: Sequence[str] = REVIEW_KEY
) -> DataFrame:
    """Select the ``key`` columns of ``loaded``, cast and trimmed to match cleaned rows."""
    typed_keys = conform_to_schema(loaded.select(*key), select_fields(RAW_UNION, *key))
    return typed_keys.withColumns(
        {name: F.trim(name) for name in TRIMMED_COLUMNS if name in key}
    )


def get_loaded_keys(
    loaded: DataFrame, key: Sequence[str] = REVIEW_KEY, among: DataFrame | None = None
) -> DataFrame:
    """Return the distinct null-safe join keys of the loaded reviews.

    Pass the rows to look up as ``among`` to avoid shuffling the full history when they are few.
    Pruning is best-effort, so keys outside ``among`` may still be returned.
    """
    keys_df = select_normalized_keys(loaded, key)
    if among is not None:
        keys_df = prune_to_keys(keys_df, among, key)
    return with_null_safe_key(keys_df, key).select(NULL_SAFE_KEY).distinct()


def filter_new_rows(
    cleaned: DataFrame, loaded: DataFrame, key: Sequence[str] = REVIEW_KEY
) -> DataFrame:
    """Return all rows whose key is not in ``loaded``, including duplicates."""
    keyed = with_null_safe_key(cleaned, key)
    loaded_keys = get_loaded_keys(loaded, key)
    new_rows = salted_join(
        keyed, loaded_keys, NULL_SAFE_KEY, "left_anti", spread_by=["ingest_seq"]
    )
    return new_rows.drop(*NULL_SAFE_KEY)


def new_reviews(
    reviews: DataFrame, loaded: DataFrame, key: Sequence[str] = REVIEW_KEY
) -> DataFrame:
    """Return the reviews not in ``loaded``. Expects materialized, deduplicated ``reviews``."""
    candidates, new_rows = split_duplicate_candidates(
        reviews, key, select_normalized_keys(loaded, key)
    )
    keyed = with_null_safe_key(candidates, key)
    loaded_keys = get_loaded_keys(loaded, key, among=candidates)
    return (
        keyed.join(loaded_keys, NULL_SAFE_KEY, "left_anti")
        .drop(*NULL_SAFE_KEY)
        .unionByName(new_rows)
    )


def recovered_rejects(cleaned: DataFrame) -> DataFrame:
    """Return rejected rows that have a later valid version, paired with the first such version."""
    valid_version = F.when(passes_quality_rules(), F.struct("review", *ARRIVAL_ORDER))
    timeline = (
        cleaned.filter(F.col("item_id").isNotNull())
        .withColumn("review", F.struct(*REVIEW_KEY))
        .select(
            "review",
            *ARRIVAL_ORDER,
            passes_quality_rules().alias("good"),
            valid_version.alias("recovery"),
        )
    )
    # Sort newest first, with rejects first on ties, so they fill only from strictly later rows.
    sort_order = [
        *[F.col("review")[field] for field in REVIEW_KEY],
        F.desc("ingest_ts"),
        "good",
        F.desc("ingest_seq"),
    ]
    return (
        forward_fill(timeline, sort_order, "recovery")
        .filter(~F.col("good") & (F.col("recovery.review") == F.col("review")))
        .select(
            "review.platform",
            "ingest_seq",
            "review.item_id",
            F.col("ingest_ts").alias("rejected_at"),
            F.col("recovery.ingest_seq").alias("recovered_seq"),
            F.col("recovery.ingest_ts").alias("recovered_at"),
        )
    )
