"""End-to-end jobs over a dataset directory. Each runs in a scratch lakehouse and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from reviewlake.cleaning.reconciling import reconcile
from reviewlake.dataset import read_raw, read_raw_sources, read_table
from reviewlake.functions.keys import REVIEW_KEY_COLUMNS
from reviewlake.operators.grouping import union_all
from reviewlake.plans.catch_up import catch_up
from reviewlake.plans.collect import collect
from reviewlake.plans.lakehouse import Lakehouse, create_scratch_lakehouse
from reviewlake.plans.process import get_loads_for_days, process_all, process_day
from reviewlake.plans.relabel import relabel
from reviewlake.plans.repair import repair, build_repair_report
from reviewlake.plans.run import FULL, PipelineRun
from reviewlake.schemas import LAZADA, SHOPEE, STAGING
from reviewlake.sentiment.labellers import Labeller, lexicon_labeller, recorded_labeller
from reviewlake.session import run_concurrently, materialize, unique_name
from reviewlake.sources.database import StagingDatabase
from reviewlake.sources.jdbc import Database

_REVIEW_COLUMNS = ("rating", "comment", "reviewer_name", "review_time")


def collect_shopee_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest reviews for the Shopee products that are due a fetch, and return the raw rows."""
    raw_reviews = _collect_platform_reviews(spark, data_dir, SHOPEE)
    product_columns = ["brand", "item_id", "product_name"]
    return raw_reviews.select(
        "payload_id", "pos", *product_columns, "total_like", *_REVIEW_COLUMNS
    )


def collect_lazada_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest reviews for the Lazada products that are due a fetch, and return the raw rows."""
    raw_reviews = _collect_platform_reviews(spark, data_dir, LAZADA)
    return raw_reviews.select(
        "payload_id", "pos", "item_id", "product_name", *_REVIEW_COLUMNS
    )


def process_reviews_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lake and the staging table from all raw reviews, and return the processed rows."""
    lake = create_scratch_lakehouse(spark)
    process_all(lake, read_raw(spark, data_dir), _build_labeller(spark, data_dir))
    return lake.processed.read().select("ingest_seq", *STAGING.names)


def relabel_loaded_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw reviews without a labeller, then relabel them from recorded model responses."""
    lake = create_scratch_lakehouse(spark)
    process_all(lake, read_raw(spark, data_dir))
    requests = read_table(spark, data_dir, "label_requests")
    relabel(
        lake,
        recorded_labeller(requests, read_table(spark, data_dir, "label_responses")),
    )
    sentiment_columns = ["sentiment_score", "sentiment_label"]
    return lake.staging.read().select(
        "platform", "ingest_seq", "year_month", *sentiment_columns
    )


def run_all_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect, process, model and test in one full run, and return the product mart's measures."""
    lake = create_scratch_lakehouse(spark)
    run_concurrently(
        spark,
        lambda: lake.raw.land(read_raw_sources(spark, data_dir)),
        lambda: lake.ledger.replace(read_table(spark, data_dir, "fetch_ledger")),
    )
    PipelineRun(
        lake,
        FULL,
        read_table(spark, data_dir, "payloads"),
        _build_labeller(spark, data_dir),
    ).execute()
    summary = lake.warehouse.read("mart_product_summary")
    return summary.drop("first_review_date", "last_review_date", "total_helpful_votes")


def _collect_platform_reviews(
    spark: SparkSession, data_dir: str, platform: str
) -> DataFrame:
    lake = create_scratch_lakehouse(spark)
    lake.ledger.replace(read_table(spark, data_dir, "fetch_ledger"))
    collect(lake, read_table(spark, data_dir, "payloads"), [platform])
    return lake.raw.platforms[platform].read()


def _build_labeller(spark: SparkSession, data_dir: str) -> Labeller:
    return lexicon_labeller(read_table(spark, data_dir, "sentiment_lexicon"))
