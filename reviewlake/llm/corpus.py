"""Read corpus tables from a dataset directory and assign folds for train/test splits."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.dataset import table_path

TABLES = ("documents", "labels", "benchmark", "conversations")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of ``TABLES`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def default_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Return the word-level BPE file's path in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the ``doc_id`` string's CRC-32 modulo ``num_folds`` is ``fold``; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_label_held_out() -> Column:
    """Check if a document is in the 25% whose labels are held out for testing."""
    return in_fold(2, 4)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out test fold."""
    return read_table(spark, data_dir, "labels").filter(~is_label_held_out())
