"""Payload kinds and validation rules for captured responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.documents import is_json_object
from reviewlake.functions.text import is_blank
from reviewlake.schemas import SHOPEE

SEARCH_JSON, SEARCH_HTML = SEARCHES = ("search_json", "search_html")
REVIEWS = "reviews"


def is_captured_from(platform: str, *kinds: str) -> Column:
    """Return whether a payload matches ``platform`` and one of ``kinds``."""
    return (F.col("platform") == platform) & F.col("kind").isin(*kinds)


def rejection_reason(is_valid_json: Column) -> Column:
    """Return the rejection reason or null, given whether the body is a valid JSON object."""
    is_review = F.col("kind") == REVIEWS
    return (
        F.when(is_blank(F.col("body")), "empty_body")
        .when(
            (is_review | is_captured_from(SHOPEE, SEARCH_JSON)) & ~is_valid_json,
            "not_json",
        )
        .when(is_review & F.isnull("item_id"), "no_item")
    )


def bad_payloads(payloads: DataFrame) -> DataFrame:
    """Return deduplicated invalid payloads with a ``reason``. Well-formed error responses pass."""
    reason = rejection_reason(is_json_object(F.col("body")))
    rejected = payloads.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return rejected.dropDuplicates(["payload_id"])
