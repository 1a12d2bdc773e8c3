"""Helpers for reading file streams and passing micro-batches to an idempotent writer."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reviewlake.schemas import RAW
from reviewlake.sources import files
from reviewlake.sources.scans import union_sources


def watch(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, including its subdirectories.

    By default, a micro-batch includes all available files. Files that arrive together are
    unordered, so set ``max_files`` only for jobs whose result does not depend on row order.
    """
    files.make_folder(spark, path)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(path)


def read_raw_stream(
    spark: SparkSession, root: str, max_files: int | None = None
) -> DataFrame:
    """Read the raw reviews under each ``<root>/<platform>`` as a single stream."""
    streams = [
        watch(spark, f"{root}/{name}", schema, max_files)
        for name, schema in RAW.items()
    ]
    return union_sources(*streams)


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    trigger_interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(df, batch_name)``, checkpointed in ``checkpoint_dir``.

    A batch replayed after a restart keeps its name, so a ``LakeTable`` skips it if committed.
    The query runs every ``trigger_interval``, or by default processes available data and stops.
    """

    def write_named_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{query_id}_{batch_id}")

    processing_time = trigger_interval and f"{trigger_interval.total_seconds()} seconds"
    trigger = (
        {"processingTime": processing_time}
        if processing_time
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_named_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
