"""Repair staged rows that fail the warehouse assertions and identify the rows to remove."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.cleaning.dedup import ARRIVAL_ORDER
from reviewlake.cleaning.reviews import QUALITY_RULES, clean_reviews
from reviewlake.operators.joins import NULL_SAFE_KEY, salted_join, with_null_safe_key
from reviewlake.operators.sieve import split_duplicate_candidates
from reviewlake.schemas import PLATFORMS, REVIEW_KEY
from reviewlake.sentiment.answers import label_in
from reviewlake.sources.bulk import materialize_compressed

KEPT = "kept"
REPEATED = "repeated"
SURPLUS_COPY = "surplus_copy"

# Maps each removal reason to the condition a normalized row must meet, in priority order.
_RULES = {
    "bad_platform": f"platform IN {PLATFORMS}",
    **QUALITY_RULES,
    "missing_time": "review_time IS NOT NULL",
}


def normalize_staged_rows(staged: DataFrame) -> DataFrame:
    """Trim text columns, normalize the platform and label, and recompute the date columns."""
    label = F.lower("sentiment_label")
    normalized_columns = {
        "platform": F.lower(F.trim("platform")),
        "sentiment_label": F.when(label.isNotNull(), label_in(label)),
    }
    return clean_reviews(staged).withColumns(normalized_columns)


def classify_staged_rows(staged: DataFrame) -> DataFrame:
    """Normalize each distinct row and add ``original``, ``copies`` and ``outcome`` columns.

    The outcome is the first rule that the normalized row fails. Among a review's valid rows, the
    earliest ingested is marked ``KEPT`` and the others ``REPEATED``.
    """
    normalized = normalize_staged_rows(
        staged.withColumn("original", F.struct(*staged.columns))
    )
    candidates, unique_rows = split_duplicate_candidates(normalized, REVIEW_KEY)
    classified = _classify_duplicates(candidates.select("original.*"))
    outcome_columns = {
        "copies": F.lit(1),
        "outcome": F.coalesce(_first_failed_rule(), F.lit(KEPT)),
    }
    return classified.union(
        unique_rows.withColumns(outcome_columns).select(classified.columns)
    )


def _classify_duplicates(staged: DataFrame) -> DataFrame:
    distinct_rows = staged.groupBy(*staged.columns).agg(F.count("*").alias("copies"))
    normalized = normalize_staged_rows(
        distinct_rows.withColumn("original", F.struct(*staged.columns))
    )
    arrival_key = F.struct(*ARRIVAL_ORDER, F.xxhash64("original").alias("tie_break"))
    keyed = with_null_safe_key(normalized, REVIEW_KEY)
    annotated = keyed.withColumns(
        {"broken": _first_failed_rule(), "arrival": arrival_key}
    )
    materialized = materialize_compressed(annotated)
    valid_rows = materialized.filter(F.isnull("broken"))
    first_arrivals = valid_rows.groupBy(NULL_SAFE_KEY).agg(
        F.min("arrival").alias("first")
    )
    dedup_outcome = F.when(F.col("arrival") == F.col("first"), KEPT).otherwise(REPEATED)
    return salted_join(
        materialized, first_arrivals, NULL_SAFE_KEY, "left", spread_by=["ingest_seq"]
    ).select(
        *staged.columns,
        "original",
        "copies",
        F.coalesce("broken", dedup_outcome).alias("outcome"),
    )


def get_rows_to_remove(classified: DataFrame) -> DataFrame:
    """Return the original rows to remove, including exact duplicates, each with a ``reason``."""
    is_kept = F.col("outcome") == KEPT
    reason = F.when(is_kept, SURPLUS_COPY).otherwise(F.col("outcome"))
    removal_reasons = F.array_repeat(
        reason, (F.col("copies") - is_kept.cast("int")).cast("int")
    )
    return classified.select("original.*", F.explode(removal_reasons).alias("reason"))


def _first_failed_rule() -> Column:
    return F.coalesce(
        *[F.when(F.expr(f"({_RULES[name]}) IS NOT TRUE"), name) for name in _RULES]
    )
