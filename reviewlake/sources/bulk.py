"""Helpers for writing bulk loads of reviews without a shuffle.

A review takes about four times as much space in a shuffle as in storage. Small loads are therefore
shuffled to minimize the file count, while bulk loads are written by the tasks that read them. The
size thresholds only select a strategy and never affect the data.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from reviewlake.session import checkpoint, materialize
from reviewlake.sources import files

# Bulk load thresholds: input file size, or row count when there are no input files.
BULK_BYTES = 8 * 2**20
BULK_ROWS = 150_000

COMPRESSION = "zstd"

_MAX_SAMPLED_FILES = 64


def is_bulk(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are large enough to justify avoiding a shuffle."""
    return _estimate_input_bytes(df) >= BULK_BYTES


def repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], source: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` for a partitioned write so that the file count scales with data size.

    With a bulk ``source``, coalesce into tasks of at least ``BULK_BYTES``, each writing one file
    per directory. Otherwise rebalance, which merges small partitions and splits large ones.
    """
    num_tasks = 0 if source is None else _estimate_input_bytes(source) // BULK_BYTES
    return df.coalesce(num_tasks) if num_tasks else df.hint("rebalance", *partition_by)


def materialize_compressed(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` with the same compression codec as the stored tables."""
    return materialize(df, partition_by, COMPRESSION)


def materialize_or_checkpoint(df: DataFrame, source: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet if ``source`` is a bulk load; otherwise checkpoint it.

    A checkpoint is not compressed, but Spark can clean it up before the application ends.
    """
    return materialize_compressed(df) if is_bulk(source) else checkpoint(df)


def materialize_if_bulk(batch: DataFrame) -> DataFrame:
    """Materialize a large micro-batch as Parquet, since streams do not expose their input files."""
    return materialize_compressed(batch) if batch.count() >= BULK_ROWS else batch


def _estimate_input_bytes(df: DataFrame) -> int:
    input_files = sorted(df.inputFiles())
    sampled_files = input_files[:: len(input_files) // _MAX_SAMPLED_FILES + 1]
    sampled_bytes = sum(
        files.size(df.sparkSession, unquote(uri)) for uri in sampled_files
    )
    return sampled_bytes * len(input_files) // max(len(sampled_files), 1)
