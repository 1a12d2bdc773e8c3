"""Spark session configuration, shared scratch storage and lineage truncation."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reviewlake.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # File open overhead dominates small partitioned writes, so spread even those across tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs repeat the same few hundred plans for every day or batch; cache their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "reviewlake") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the deployment sets master and sizing."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, num_items: int, items_per_task: int) -> int:
    """Return a partition count for stages that Spark cannot size automatically.

    The count keeps all cores busy and scales with ``num_items`` up to the shuffle partition count.
    """
    tasks_by_size = min(
        math.ceil(num_items / items_per_task), shuffle_partitions(spark)
    )
    return max(
        1, min(num_items, max(tasks_by_size, spark.sparkContext.defaultParallelism))
    )


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="reviewlake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return files.make_temp_folder(spark, shared_folder(spark), prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Like ``checkpoint``, but use Parquet for column pruning and accurate size statistics."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'rows')}/data"
    df.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return (
        spark.read.schema(df.schema)
        .parquet(path)
        .select([f"`{c}`" for c in df.columns])
    )


def unique_name() -> str:
    """Generate a short random identifier to avoid name collisions between runs."""
    return uuid.uuid4().hex[:12]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
