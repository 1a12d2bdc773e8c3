"""Replay stored tables, unchanged, into a streaming job for backfills or testing."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.functions.times import epoch, seconds_between
from reviewlake.session import run_concurrently, scratch_folder
from reviewlake.sources import files

REPLAY_BATCHES = 3


def replay(
    tables: Mapping[str, tuple[DataFrame, str]],
    start_query: Callable[[str], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay each table into ``<input_dir>/<name>`` in batches ordered by its timestamp column.

    After each batch, ``start_query(input_dir)`` processes all available data and stops, so the job
    restarts from its checkpoint each time. A table's rows with equal timestamps share a batch.
    """
    spark = next(iter(tables.values()))[0].sparkSession
    replay_dir = scratch_folder(spark, "replay")
    pending_dir = f"{replay_dir}/waiting"
    input_dir = f"{replay_dir}/inbox"
    run_concurrently(
        spark,
        *[
            partial(
                _write_replay_batches,
                *tables[name],
                num_batches,
                f"{pending_dir}/{name}",
            )
            for name in tables
        ],
    )
    for batch_index in range(num_batches):
        for name in tables:
            files.make_folder(spark, f"{input_dir}/{name}")
            for batch_dir in files.matching(
                spark, f"{pending_dir}/{name}/instalment={batch_index}"
            ):
                files.move(spark, batch_dir, f"{input_dir}/{name}/{batch_index}")
        start_query(input_dir).awaitTermination()


def _write_replay_batches(
    rows: DataFrame, time_col: str, num_batches: int, path: str
) -> None:
    epoch_seconds = seconds_between(epoch(), F.col(time_col)).cast("double")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    cutoffs = rows.select(epoch_seconds.alias("seconds")).approxQuantile(
        "seconds", probabilities, 0.01
    )
    batch_index = sum(
        ((epoch_seconds > cutoff).cast("int") for cutoff in cutoffs), F.lit(0)
    )
    rows.withColumn("instalment", batch_index).write.partitionBy("instalment").parquet(
        path
    )
