"""Read a dataset directory with one ``<table>.parquet`` file or directory per input table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.cleaning.reviews import clean_reviews
from reviewlake.sources.scans import read_sources, union_sources
from reviewlake.warehouse.models import filter_valid_reviews

TABLES = {
    "shopee_raw": schemas.RAW[schemas.SHOPEE],
    "lazada_raw": schemas.RAW[schemas.LAZADA],
    "staged_reviews": schemas.STAGED,
    "payloads": schemas.PAYLOADS,
    "fetch_ledger": schemas.FETCH_LEDGER,
    "label_requests": schemas.LABEL_REQUESTS,
    "label_responses": schemas.LABEL_RESPONSES,
    "lake_files": schemas.LAKE_FILES,
    "target_brands": schemas.TARGET_BRANDS,
    "sentiment_lexicon": schemas.SENTIMENT_LEXICON,
    "topic_keywords": schemas.TOPIC_KEYWORDS,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path to ``table`` in the dataset directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One input table, with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def read_raw_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read raw reviews for each platform that has data, using its source schema."""
    paths = {
        platform: table_path(data_dir, f"{platform}_raw")
        for platform in schemas.PLATFORMS
    }
    return read_sources(spark, paths, schemas.RAW)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the raw reviews from all platforms."""
    return union_sources(*read_raw_sources(spark, data_dir).values())


def read_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw reviews from all platforms, without filtering or deduplicating."""
    return clean_reviews(read_raw(spark, data_dir))


def read_valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid staged reviews, matching the staging view but with lineage columns."""
    return filter_valid_reviews(read_table(spark, data_dir, "staged_reviews"))


def latest_arrival_day(df: DataFrame) -> date | None:
    """Return the date of the latest ``ingest_ts``, or None if ``df`` is empty."""
    return df.agg(F.max("ingest_ts").cast("date")).first()[0]
