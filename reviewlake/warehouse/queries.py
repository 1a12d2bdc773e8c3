"""Queries that build and validate the warehouse models from a dataset directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from reviewlake.dataset import (
    latest_arrival_day,
    read_cleaned,
    read_raw,
    read_table,
    read_valid_reviews,
    table_path,
)
from reviewlake.functions.times import day_of
from reviewlake.plans.lakehouse import Lakehouse, create_scratch_lakehouse
from reviewlake.plans.run import FULL, PipelineRun
from reviewlake.schemas import STAGING
from reviewlake.session import scratch_folder
from reviewlake.sources.jdbc import Database
from reviewlake.warehouse import assertions, marts, models
from reviewlake.warehouse.figures import (
    PRODUCT_ATTRIBUTES,
    aggregate_by_product,
    compute_product_review_metrics,
    with_review_metrics,
)
from reviewlake.warehouse.incremental import DailyMart, ProductDimension


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of trimmed rows with a valid rating and comment."""
    return read_valid_reviews(spark, data_dir).select(STAGING.names)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension."""
    metrics_df = with_review_metrics(
        read_valid_reviews(spark, data_dir), PRODUCT_ATTRIBUTES
    )
    return models.build_product_dimension(aggregate_by_product(metrics_df))


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review fact table."""
    return models.review_facts(read_valid_reviews(spark, data_dir))


def reviews_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema for drilling down from a mart to individual reviews."""
    return models.join_product_dimension(
        fact_reviews(spark, data_dir), dim_product(spark, data_dir)
    )


def mart_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sentiment mart, ordered by date and review count, both descending."""
    return marts.daily_sentiment(
        _read_product_review_metrics(spark, data_dir), ordered=True
    )


def mart_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product summary mart, ordered by descending review count."""
    return marts.product_summary(
        aggregate_by_product(_read_product_review_metrics(spark, data_dir)),
        ordered=True,
    )


def mart_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rating distribution mart, ordered by product and then descending rating."""
    return marts.rating_distribution(
        aggregate_by_product(_read_product_review_metrics(spark, data_dir)),
        ordered=True,
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all six models, then query their counts through the catalog."""
    return _build_lakehouse_with_models(spark, data_dir).warehouse.counts()


def warehouse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, run all assertions, log the run status and return the report."""
    lake = _build_lakehouse_with_models(spark, data_dir)
    PipelineRun(lake, FULL).test()
    return lake.warehouse.reports.read()


def assertion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that fail the assertions."""
    return assertions.failing_rows(read_valid_reviews(spark, data_dir))


def unknown_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that have raw reviews but are not in the dimension yet."""
    return models.find_unknown_products(
        read_raw(spark, data_dir), dim_product(spark, data_dir)
    )


def merge_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension from staged reviews, merge in the cleaned raw reviews and read it back."""
    dimension = ProductDimension(spark, scratch_folder(spark, "dim_product"))
    dimension.rebuild(read_table(spark, data_dir, "staged_reviews"))
    dimension.merge(read_cleaned(spark, data_dir), batch="raw")
    return dimension.read(batch="raw")


def refresh_daily_mart(
    spark: SparkSession, data_dir: str, lookback_days: int = 3
) -> DataFrame:
    """Build the daily mart from older loads, then upsert each of the last ``lookback_days`` days."""
    staged_df = read_table(spark, data_dir, "staged_reviews")
    latest_day = latest_arrival_day(staged_df) or date.today()
    days = [
        latest_day - timedelta(days=offset) for offset in reversed(range(lookback_days))
    ]
    mart = DailyMart(spark, scratch_folder(spark, "daily_mart"))
    mart.rebuild(staged_df.filter(day_of("ingest_ts") < days[0]))
    for day in days:
        mart.upsert(staged_df.filter(day_of("ingest_ts") == day), batch=str(day))
    return mart.by_item()


def _read_product_review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_product_review_metrics(
        read_valid_reviews(spark, data_dir), "product_name"
    )


def _build_lakehouse_with_models(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = create_scratch_lakehouse(spark)
    lake.warehouse.rebuild({"reviews": table_path(data_dir, "staged_reviews")})
    return lake
