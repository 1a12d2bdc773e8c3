"""Schemas for all data the library reads or writes. Timestamps are timezone-naive UTC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SHOPEE, LAZADA = PLATFORMS = ("shopee", "lazada")
POSITIVE, NEGATIVE, NEUTRAL = LABELS = ("positive", "negative", "neutral")
RATINGS = (1, 2, 3, 4, 5)

# Keys start with their most selective column, so that sort comparisons short-circuit early.
PRODUCT_KEY = ("item_id", "platform")
REVIEW_KEY = ("review_time", "item_id", "reviewer_name", "platform")
ROW_KEY = ("ingest_seq", "platform")

TEXT = StringType()
BOOLEAN = BooleanType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``schemas``, then ``columns``. A duplicate name keeps its first position and last type."""
    types = {
        field.name: field.dataType for schema in schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, filling missing columns with typed nulls."""
    input_columns = set(df.columns)
    expressions = []
    for field in schema:
        value = f"`{field.name}`" if field.name in input_columns else "NULL"
        expressions.append(
            f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return df.selectExpr(*expressions)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from unions and joins."""
    return conform_to_schema(spark.range(0), schema).limit(0)


def require_schema(df: DataFrame, schema: StructType, description: str) -> None:
    """Raise ``ValueError`` unless the column names and types match ``schema``, in any order."""
    expected = {f"{field.name} {field.dataType.simpleString()}" for field in schema}
    actual = {f"{name} {data_type}" for name, data_type in df.dtypes}
    if actual != expected:
        raise ValueError(
            f"{description} do not match the declared schema: "
            f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )


# A row's ingestion sequence number and the arrival time of its file.
LINEAGE = build_schema(ingest_seq=BIGINT, ingest_ts=TIMESTAMP)

SHOPEE_REVIEW = build_schema(
    platform=TEXT,
    brand=TEXT,
    item_id=BIGINT,
    product_name=TEXT,
    skin_type=TEXT,
    total_like=INT,
    formula=TEXT,
    time_delivery=TEXT,
    price=TEXT,
    flash_sale=TEXT,
    rating=INT,
    comment=TEXT,
    reviewer_name=TEXT,
    review_time=TIMESTAMP,
)
LAZADA_REVIEW = build_schema(
    platform=TEXT,
    item_id=TEXT,
    product_name=TEXT,
    rating=INT,
    comment=TEXT,
    reviewer_name=TEXT,
    helpful_count=INT,
    review_time=TIMESTAMP,
    is_verified_purchase=BOOLEAN,
    scraped_at=TIMESTAMP,
)
COLLECTED = {SHOPEE: SHOPEE_REVIEW, LAZADA: LAZADA_REVIEW}
RAW = {
    platform: build_schema(LINEAGE, schema) for platform, schema in COLLECTED.items()
}
RAW_UNION = build_schema(LINEAGE, SHOPEE_REVIEW, LAZADA_REVIEW, item_id=BIGINT)
CLEANED = build_schema(RAW_UNION, review_date=DATE, year_month=TEXT)
QUARANTINED = build_schema(CLEANED, reasons=ArrayType(TEXT))

STAGING = build_schema(
    SHOPEE_REVIEW,
    rating=SMALLINT,
    sentiment_score=DOUBLE,
    sentiment_label=TEXT,
    review_date=DATE,
    year_month=TEXT,
)
STAGED = build_schema(LINEAGE, STAGING)
# The lake also stores each review's labelling status and the batch that last updated the row.
PROCESSED = build_schema(RAW_UNION, STAGING, label_status=TEXT, changed_in=TEXT)

# Maximum length, in code points, of each length-limited text column in a staging database.
STAGING_LENGTHS = {
    "platform": 20,
    "brand": 200,
    "product_name": 500,
    "skin_type": 200,
    "formula": 500,
    "time_delivery": 200,
    "price": 50,
    "flash_sale": 10,
    "reviewer_name": 200,
    "sentiment_label": 20,
    "year_month": 7,
}

DIM_PRODUCT = build_schema(
    build_schema(product_key=TEXT),
    select_fields(
        STAGING, "item_id", "platform", "brand", "product_name", "skin_type", "formula"
    ),
    first_seen_date=DATE,
    last_seen_date=DATE,
)
FACT_REVIEWS = build_schema(
    build_schema(review_key=TEXT, product_key=TEXT),
    select_fields(
        STAGING, "platform", "item_id", "rating", "sentiment_score", "sentiment_label"
    ),
    select_fields(STAGING, "total_like", "time_delivery", "price", "flash_sale"),
    select_fields(
        STAGING, "review_time", "review_date", "year_month", "reviewer_name", "comment"
    ),
)
_MEASURES = build_schema(
    total_reviews=BIGINT,
    avg_rating=DOUBLE,
    avg_sentiment=DOUBLE,
    positive_count=BIGINT,
    negative_count=BIGINT,
    neutral_count=BIGINT,
    positive_pct=DOUBLE,
)
MART_DAILY_SENTIMENT = build_schema(
    build_schema(report_date=DATE, platform=TEXT, product_name=TEXT), _MEASURES
)
MART_PRODUCT_SUMMARY = build_schema(
    build_schema(product_name=TEXT, platform=TEXT),
    _MEASURES,
    first_review_date=DATE,
    last_review_date=DATE,
    total_helpful_votes=BIGINT,
)
MART_RATING_DISTRIBUTION = build_schema(
    product_name=TEXT,
    platform=TEXT,
    rating=SMALLINT,
    review_count=BIGINT,
    pct_of_total=DOUBLE,
)

PAYLOADS = build_schema(
    payload_id=BIGINT,
    platform=TEXT,
    kind=TEXT,
    brand=TEXT,
    item_id=TEXT,
    fetched_at=TIMESTAMP,
    body=TEXT,
)
BAD_PAYLOADS = build_schema(PAYLOADS, reason=TEXT)
FETCH_LEDGER = build_schema(platform=TEXT, item_id=TEXT, fetched_at=TIMESTAMP)

LABEL_REQUESTS = build_schema(
    request_id=BIGINT, line_no=INT, platform=TEXT, ingest_seq=BIGINT, sent_at=TIMESTAMP
)
LABEL_RESPONSES = build_schema(
    response_id=BIGINT, request_id=BIGINT, received_at=TIMESTAMP, response=TEXT
)

LAKE_FILES = build_schema(object_key=TEXT, size_bytes=BIGINT, modified_at=TIMESTAMP)
TARGET_BRANDS = build_schema(brand=TEXT, search_order=INT)
SENTIMENT_LEXICON = build_schema(term=TEXT, kind=TEXT)
TOPIC_KEYWORDS = build_schema(keyword=TEXT, topic=TEXT)
