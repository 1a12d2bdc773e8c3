"""Inventory reports built from an object store listing."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.functions.times import day_of
from reviewlake.operators.grouping import with_total
from reviewlake.schemas import PLATFORMS
from reviewlake.session import checkpoint
from reviewlake.sources import files


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the non-empty data files under ``root`` without opening them."""
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    )
    key_start = len(files.qualify_path(spark, root).rstrip("/")) + 2
    modified_at = F.col("modificationTime").cast("timestamp_ntz")
    return listing_df.select(
        F.substr("path", F.lit(key_start)).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("modified_at"),
    )


def summarize_zones(listing_df: DataFrame) -> DataFrame:
    """Summarize data file counts and sizes per top-level directory, with a grand total."""
    key = F.col("object_key")
    zone = F.when(key.contains("/"), F.substring_index(key, "/", 1)).otherwise("(root)")
    zones_df = (
        listing_df.filter(_is_data_file())
        .groupBy(zone.alias("zone"))
        .agg(*_file_aggregates(), F.max("modified_at").alias("last_modified"))
    )
    last_modified = F.max("last_modified").alias("last_modified")
    return with_total(zones_df, ["file_count", "total_bytes"], last_modified)


def count_daily_raw_files(listing_df: DataFrame) -> DataFrame:
    """Count raw files per platform and day from the first to last arrival, zero-filling gaps."""
    key = F.col("object_key")
    arrivals_df = checkpoint(
        listing_df.filter(key.startswith("raw/") & key.endswith(".parquet"))
        .filter(_is_data_file() & (F.col("size_bytes") > 0))
        .withColumn("platform", F.split_part(key, F.lit("/"), F.lit(2)))
        .filter(F.col("platform").isin(*PLATFORMS))
        .groupBy("platform", day_of("modified_at").alias("arrival_date"))
        .agg(*_file_aggregates())
    )
    date_spine_df = (
        arrivals_df.agg(
            F.sequence(F.min("arrival_date"), F.max("arrival_date")).alias("days")
        )
        .select(F.explode("days").alias("arrival_date"))
        .withColumn("platform", F.explode(F.lit(list(PLATFORMS))))
    )
    window = Window.partitionBy("platform").orderBy("arrival_date")
    last_arrival = F.max(F.when(F.col("file_count") > 0, F.col("arrival_date"))).over(
        window
    )
    return (
        date_spine_df.join(arrivals_df, ["platform", "arrival_date"], "left")
        .fillna(0, ["file_count", "total_bytes"])
        .withColumn("days_since_arrival", F.datediff("arrival_date", last_arrival))
    )


def _is_data_file() -> Column:
    """Exclude markers, checksums, logs and temp directories, which start with ``_`` or ``.``."""
    return ~F.col("object_key").rlike(r"(\A|/)[_.]")


def _file_aggregates() -> list[Column]:
    return [F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes")]
