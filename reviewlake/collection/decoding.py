"""Single-pass decoding of captured payloads, for jobs that need listings, reviews and rejects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.collection.fetches import parse_review_response, extract_reviews
from reviewlake.collection.listings import parse_search_response, extract_search_results
from reviewlake.collection.payloads import (
    REVIEWS,
    SEARCH_JSON,
    is_captured_from,
    rejection_reason,
)
from reviewlake.schemas import SHOPEE


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload into search ``results``, ``reviews`` and a rejection ``reason``, if any.

    The ``body`` is retained only for rejected payloads.
    """
    parsed_columns = {
        "search": F.when(
            is_captured_from(SHOPEE, SEARCH_JSON), parse_search_response()
        ),
        "fetch": F.when(F.col("kind") == REVIEWS, parse_review_response()),
    }
    output_columns = {
        "results": extract_search_results(F.col("search")),
        "reviews": extract_reviews(F.col("fetch")),
        "reason": rejection_reason(F.isnotnull("search") | F.isnotnull("fetch")),
    }
    decoded = (
        payloads.withColumns(parsed_columns)
        .withColumns(output_columns)
        .drop(*parsed_columns)
    )
    return decoded.withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))
