"""Queries that clean, deduplicate and audit the reviews in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.cleaning import audits, dedup, reviews
from reviewlake.cleaning.updates import CurrentReviews
from reviewlake.dataset import read_cleaned, read_raw, read_table
from reviewlake.functions.keys import review_key
from reviewlake.plans.lakehouse import create_scratch_lakehouse
from reviewlake.schemas import LINEAGE, RAW_UNION
from reviewlake.session import checkpoint, scratch_folder
from reviewlake.sources import scans

_IDENTIFIER_COLUMNS = (
    "platform",
    "ingest_seq",
    "item_id",
    "reviewer_name",
    "review_time",
)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all raw sources into one typed table: lineage columns first, the rest sorted by name."""
    review_columns = sorted(set(RAW_UNION.names) - set(LINEAGE.names))
    return read_raw(spark, data_dir).select(*LINEAGE.names, *review_columns)


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw reviews, preferring the earliest valid row, and count the copies of each."""
    deduped = dedup.deduplicate_reviews(_read_dedup_input(spark, data_dir))
    return reviews.clean_reviews(deduped).select(
        *_IDENTIFIER_COLUMNS, "rating", "comment", "review_date", "year_month", "copies"
    )


def dedup_refetched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Lazada reviews by content, since each fetch assigns a new timestamp."""
    cleaned = reviews.trim_reviews(
        scans.union_sources(read_table(spark, data_dir, "lazada_raw"))
    )
    fetch_columns = ["first_fetched", "last_fetched", "copies", "fetch_times"]
    return dedup.deduplicate_refetches(cleaned).select(
        "ingest_seq", "item_id", "reviewer_name", "comment", "rating", *fetch_columns
    )


def quarantine_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine reviews that have no valid version and return them with their failed rules."""
    rejected = reviews.get_rejected_rows(
        dedup.deduplicate_reviews(read_cleaned(spark, data_dir))
    )
    quarantine = create_scratch_lakehouse(spark).quarantine
    quarantine.add(checkpoint(rejected))
    reasons = F.array_join("reasons", ",").alias("reasons")
    return quarantine.read().select(*_IDENTIFIER_COLUMNS, "rating", "comment", reasons)


def recovered_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected rows superseded by a later valid version."""
    return dedup.recovered_rejects(read_cleaned(spark, data_dir))


def only_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose review is not yet staged, with their warehouse review key."""
    staged = read_table(spark, data_dir, "staged_reviews")
    new_rows = dedup.filter_new_rows(read_cleaned(spark, data_dir), staged)
    return new_rows.select(*_IDENTIFIER_COLUMNS, review_key().alias("review_key"))


def merge_review_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table from the staged reviews, upsert the raw reviews and return the result."""
    current = CurrentReviews(spark, scratch_folder(spark, "current_reviews"))
    current.rebuild(read_table(spark, data_dir, "staged_reviews"))
    current.merge(read_raw(spark, data_dir), batch="raw")
    return current.read(batch="raw")


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return read, accepted and rejected counts per platform for a backfill dry run."""
    return audits.compute_run_counts(
        dedup.deduplicate_reviews(_read_dedup_input(spark, data_dir))
    )


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, reviews, products and brands in the raw tables."""
    return audits.compute_coverage(read_cleaned(spark, data_dir))


def staging_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw text lengths against the staging database's column limits."""
    return audits.audit_text_lengths(read_raw(spark, data_dir))


def load_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit staged reviews for legacy load keys that collide or would be null in a database."""
    return audits.find_load_key_collisions(
        read_table(spark, data_dir, "staged_reviews")
    )


def data_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged row counts and the latest ingest time for the control panel."""
    return audits.summarize_staging(read_table(spark, data_dir, "staged_reviews"))


def _read_dedup_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned reviews and prune unused columns, since deduplication shuffles whole rows."""
    return read_cleaned(spark, data_dir).select(
        *_IDENTIFIER_COLUMNS, "ingest_ts", "rating", "comment"
    )
