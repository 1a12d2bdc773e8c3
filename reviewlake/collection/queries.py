"""Queries over the captured responses and fetch checkpoints in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.collection import fetches, ledger, throttle
from reviewlake.collection.listings import extract_product_listings
from reviewlake.collection.payloads import (
    REVIEWS,
    SEARCHES,
    SEARCH_HTML,
    SEARCH_JSON,
    bad_payloads,
    is_captured_from,
)
from reviewlake.dataset import read_raw, read_table
from reviewlake.plans.lakehouse import create_scratch_lakehouse
from reviewlake.schemas import LAZADA, SHOPEE
from reviewlake.session import checkpoint


def shopee_products_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product listings from Shopee JSON search responses."""
    listings = extract_product_listings(
        _read_payloads(spark, data_dir, SHOPEE, SEARCH_JSON)
    )
    return listings.select(
        "payload_id", "pos", "brand", "item_id", "shop_id", "product_name"
    )


def shopee_products_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listings from Shopee HTML search pages, the fallback when JSON is blocked."""
    return extract_product_listings(
        _read_payloads(spark, data_dir, SHOPEE, SEARCH_HTML)
    ).select(
        "payload_id",
        "pos",
        "brand",
        "item_id",
        "shop_id",
        "product_name",
        "counts_differ",
    )


def lazada_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Lazada search listings, flagging those whose IDs and names may be misaligned."""
    listings = extract_product_listings(
        _read_payloads(spark, data_dir, LAZADA, *SEARCHES)
    )
    return listings.select(
        "payload_id", "pos", "brand", "item_id", "product_name", "counts_differ"
    )


def shopee_payload_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews from all captured Shopee responses, ignoring listings and checkpoints."""
    reviews = fetches.explode_payload_reviews(
        _read_payloads(spark, data_dir, SHOPEE, REVIEWS)
    )
    review_cols = ["total_like", "rating", "comment", "reviewer_name", "review_time"]
    return reviews.select("payload_id", "pos", "item_id", *review_cols)


def lazada_payload_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews from all captured Lazada responses, ignoring listings and checkpoints."""
    reviews = fetches.explode_payload_reviews(
        _read_payloads(spark, data_dir, LAZADA, REVIEWS)
    )
    return fetches.with_source_columns(reviews, LAZADA).select(
        "payload_id",
        "pos",
        "item_id",
        "rating",
        "comment",
        "reviewer_name",
        "helpful_count",
        "review_time",
        "is_verified_purchase",
        "scraped_at",
    )


def products_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products to fetch: top search results with a missing or expired checkpoint."""
    due = ledger.get_due_products(
        read_table(spark, data_dir, "payloads"),
        read_table(spark, data_dir, "fetch_ledger"),
    )
    return due.select(
        "platform", "item_id", "payload_id", "pos", "brand", "last_fetched_at"
    )


def update_fetch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert non-empty fetches into the ledger, write the result and read it back."""
    non_empty = fetches.get_non_empty_fetches(read_table(spark, data_dir, "payloads"))
    table = create_scratch_lakehouse(spark).ledger
    table.replace(
        ledger.merge_ledger(read_table(spark, data_dir, "fetch_ledger"), non_empty)
    )
    return table.read()


def quarantine_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid payloads in full with their rejection reason and summarize each one."""
    quarantine = create_scratch_lakehouse(spark).bad_payloads
    quarantine.add(checkpoint(bad_payloads(read_table(spark, data_dir, "payloads"))))
    body_length = F.length("body").alias("body_length")
    metadata_cols = ["payload_id", "platform", "kind", "fetched_at"]
    return quarantine.read().select(*metadata_cols, "reason", body_length)


def collection_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of blocked and empty review fetches and of reviews collected."""
    return fetches.compute_hourly_fetch_stats(read_table(spark, data_dir, "payloads"))


def replay_fetch_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ingested upload and whether the fetch throttle would have allowed it."""
    return throttle.replay_throttle(read_raw(spark, data_dir))


def _read_payloads(
    spark: SparkSession, data_dir: str, platform: str, *kinds: str
) -> DataFrame:
    return read_table(spark, data_dir, "payloads").filter(
        is_captured_from(platform, *kinds)
    )
