"""Queries that load, archive and inventory the data in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.dataset import latest_arrival_day, read_table, table_path
from reviewlake.functions.times import day_of
from reviewlake.schemas import PLATFORMS
from reviewlake.session import scratch_folder, unique_name
from reviewlake.sources import inventory
from reviewlake.sources.database import StagingDatabase
from reviewlake.sources.jdbc import Database
from reviewlake.sources.raw_zone import RawZone
from reviewlake.sources.staging import Staging


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw table schemas, land the data by platform and date, and summarize partitions."""
    paths = {
        platform: table_path(data_dir, f"{platform}_raw") for platform in PLATFORMS
    }
    zone = RawZone(spark, scratch_folder(spark, "raw"))
    zone.land({platform: spark.read.parquet(path) for platform, path in paths.items()})
    return zone.describe()


def archive_old_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all but the last 30 ingest days of a staging copy, and summarize both tiers."""
    staged_df = read_table(spark, data_dir, "staged_reviews")
    scratch_dir = scratch_folder(spark, "staging")
    staging = Staging(spark, f"{scratch_dir}/staging", f"{scratch_dir}/archive")
    staging.hot.replace(staged_df)
    if as_of := latest_arrival_day(staged_df):
        staging.archive_old(as_of)
    tiered_df = staging.read()
    return tiered_df.groupBy("tier", "platform", "year_month").agg(
        F.count("*").alias("row_count"),
        F.min("ingest_ts").alias("first_ingest"),
        F.max("ingest_ts").alias("last_ingest"),
    )


def load_staging_database(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Backfill a new database table, append the latest day's new reviews, and summarize it.

    If ``url`` is omitted, ``Database.configured`` selects the database.
    """
    rejects_dir = scratch_folder(spark, "database_rejects")
    database = StagingDatabase(
        Database.configured(spark, url), rejects_dir, f"reviews_{unique_name()}"
    )
    staged_df = read_table(spark, data_dir, "staged_reviews")
    is_latest_day = day_of("ingest_ts") == F.lit(latest_arrival_day(staged_df))
    database.overwrite(staged_df.filter(~is_latest_day))
    database.append_new(staged_df.filter(is_latest_day))
    return database.summary()


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data file count and total bytes for each storage zone."""
    return inventory.summarize_zones(read_table(spark, data_dir, "lake_files"))


def raw_arrival_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether raw files arrived for each platform and day."""
    return inventory.count_daily_raw_files(read_table(spark, data_dir, "lake_files"))
