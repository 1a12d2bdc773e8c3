"""Checkpointed execution of corpus stages, so an interrupted job loses at most one stage."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewlake.session import unique_name
from reviewlake.sources import files

log = logging.getLogger(__name__)

# A stage takes the session, the previous stage's output documents, and the dataset directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Sequence[tuple[str, Stage]], docs: DataFrame, data_dir: str, stage_dir: str
) -> DataFrame:
    """Run stages in order, checkpointing each result as Parquet under ``stage_dir`` for the next.

    Completed stages are skipped, so use a new directory when the input or the stages change. Each
    attempt writes to its own subdirectory. Failed attempts are ignored but not deleted.
    """
    spark = docs.sparkSession
    for name, stage in stages:
        if markers := files.matching(spark, f"{stage_dir}/{name}/attempt-*/_SUCCESS"):
            attempt_dir = markers[0].removesuffix("/_SUCCESS")
            log.info("Stage %s has already finished in %s", name, attempt_dir)
        else:
            attempt_dir = f"{stage_dir}/{name}/attempt-{unique_name()}"
            writer = stage(spark, docs, data_dir).write
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(attempt_dir)
        docs = spark.read.parquet(attempt_dir)
    return docs
