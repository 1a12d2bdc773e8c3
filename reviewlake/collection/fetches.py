"""Parse reviews from captured review responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.collection.payloads import REVIEWS
from reviewlake.functions.documents import parse_json_object
from reviewlake.functions.numbers import item_number, whole_number
from reviewlake.functions.text import strip_whitespace
from reviewlake.functions.times import from_epoch_seconds, hour_of
from reviewlake.schemas import PLATFORMS, SHOPEE

REVIEWS_PER_FETCH = 50
ANONYMOUS = "anon"

# Parse numeric fields as strings because the marketplaces send both numbers and strings.
_REVIEW_RESPONSE_SCHEMA = """
    data: STRUCT<ratings: ARRAY<STRUCT<
        comment: STRING, author_username: STRING, liked_count: STRING, rating_star: STRING,
        ctime: STRING>>>,
    model: STRUCT<items: ARRAY<STRUCT<reviewContent: STRING, buyerName: STRING, rating: STRING>>>
"""


def parse_review_response() -> Column:
    """Parse the JSON body of a review payload, returning null if it is malformed."""
    return parse_json_object(F.col("body"), _REVIEW_RESPONSE_SCHEMA)


def extract_reviews(document: Column, max_reviews: int = REVIEWS_PER_FETCH) -> Column:
    """Take the first ``max_reviews`` reviews, apply defaults and drop those without a comment."""
    shopee = F.transform(
        F.slice(document["data"]["ratings"], 1, max_reviews), _parse_shopee_review
    )
    lazada = F.transform(
        F.slice(document["model"]["items"], 1, max_reviews), _parse_lazada_review
    )
    reviews = F.when(F.col("platform") == SHOPEE, shopee).otherwise(lazada)
    return F.filter(
        F.coalesce(reviews, F.array()), lambda review: review["comment"] != ""
    )


def parse_review_fetches(
    payloads: DataFrame, max_reviews: int = REVIEWS_PER_FETCH
) -> DataFrame:
    """Return each review payload row with its parsed ``reviews`` array.

    ``returned`` is the review count before limiting and filtering, or null for a malformed body.
    """
    document = F.col("document")
    is_shopee = F.col("platform") == SHOPEE
    shopee = document["data"]["ratings"]
    lazada = document["model"]["items"]
    review_count = F.when(is_shopee, F.array_size(shopee)).otherwise(
        F.array_size(lazada)
    )
    return (
        payloads.filter((F.col("kind") == REVIEWS) & F.col("platform").isin(*PLATFORMS))
        .withColumn("document", parse_review_response())
        .select(
            "payload_id",
            "platform",
            "item_id",
            "fetched_at",
            F.when(document.isNotNull(), F.coalesce(review_count, F.lit(0))).alias(
                "returned"
            ),
            extract_reviews(document, max_reviews).alias("reviews"),
        )
    )


def get_non_empty_fetches(payloads: DataFrame) -> DataFrame:
    """Return the rows of ``parse_review_fetches`` that have at least one review."""
    # A plain filter would be pushed down below the parsing and parse every body a second time.
    non_empty = F.filter(F.array("reviews"), lambda reviews: F.size(reviews) > 0)
    return parse_review_fetches(payloads).withColumn("reviews", F.explode(non_empty))


def explode_payload_reviews(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads and return one row per review; ``pos`` is its index in the payload."""
    fetch_cols = ["payload_id", "platform", "item_id", "fetched_at"]
    deduplicated = parse_review_fetches(payloads).dropDuplicates(["payload_id"])
    return deduplicated.select(*fetch_cols, F.inline("reviews"))


def with_source_columns(reviews: DataFrame, platform: str) -> DataFrame:
    """Add defaults for columns in the platform's raw schema that review responses omit."""
    if platform == SHOPEE:
        defaults = dict.fromkeys(
            ["skin_type", "formula", "time_delivery", "price"], F.lit("")
        )
        item_id = item_number(F.col("item_id"))
        return reviews.withColumns(
            {**defaults, "flash_sale": F.lit("No"), "item_id": item_id}
        )
    return reviews.withColumns(
        {
            "helpful_count": F.lit(0),
            "is_verified_purchase": F.lit(True),
            "scraped_at": F.col("fetched_at"),
        }
    )


def compute_hourly_fetch_stats(payloads: DataFrame) -> DataFrame:
    """Count total, failed and empty review fetches and their reviews per platform and hour."""
    return (
        parse_review_fetches(payloads)
        .withColumn("reviews", F.size("reviews"))
        .distinct()
        .groupBy("platform", hour_of("fetched_at").alias("hour_start"))
        .agg(
            F.count("*").alias("fetches"),
            F.count_distinct("item_id").alias("products"),
            F.count_if(F.isnull("returned")).alias("undecodable"),
            F.count_if(F.col("returned") == 0).alias("without_reviews"),
            F.coalesce(F.sum("returned"), F.lit(0)).alias("reviews_returned"),
            F.sum("reviews").alias("reviews_kept"),
        )
    )


def _parse_shopee_review(review: Column, pos: Column) -> Column:
    created_at = from_epoch_seconds(review["ctime"].try_cast("bigint"))
    return F.struct(
        pos.alias("pos"),
        _number_or_zero(review["liked_count"]).alias("total_like"),
        _number_or_zero(review["rating_star"]).alias("rating"),
        review["comment"].alias("comment"),
        F.coalesce(review["author_username"], F.lit(ANONYMOUS)).alias("reviewer_name"),
        F.coalesce(created_at, F.col("fetched_at")).alias("review_time"),
    )


def _parse_lazada_review(review: Column, pos: Column) -> Column:
    return F.struct(
        pos.alias("pos"),
        F.lit(None).cast("int").alias("total_like"),
        _number_or_zero(review["rating"]).alias("rating"),
        strip_whitespace(review["reviewContent"]).alias("comment"),
        F.coalesce(review["buyerName"], F.lit(ANONYMOUS)).alias("reviewer_name"),
        F.col("fetched_at").alias("review_time"),
    )


def _number_or_zero(text: Column) -> Column:
    return whole_number(F.coalesce(text, F.lit("0")))
