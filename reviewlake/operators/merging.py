"""Upsert helpers that track the merge action applied to each row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.grouping import sum_columns, union_all

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def with_weight(df: DataFrame, weight: int = 1) -> DataFrame:
    """Convert rows to change records: a ``weight`` of 1 is an insert and -1 is a delete."""
    return df.withColumn("weight", F.lit(weight).cast("bigint"))


def net_changes(*changes: DataFrame) -> DataFrame:
    """Sum the weights per distinct row of ``changes``, dropping rows that net to zero."""
    df = union_all(changes)
    return (
        df.groupBy(df.drop("weight").columns)
        .agg(*sum_columns("weight"))
        .filter("weight <> 0")
    )


def apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts and deletes in ``changes`` to ``existing``."""
    copies = F.explode(F.sequence(F.lit(1), "weight"))
    return (
        net_changes(with_weight(existing), changes)
        .withColumn("weight", copies)
        .drop("weight")
    )


def pair_versions(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys``, returning ``old`` and ``new`` structs (null if absent).

    Both sides must be unique by key, and key comparison is null-safe. The structs hold the
    non-key columns of ``incoming``.
    """
    key = F.struct(*keys).alias("_key")
    values = F.struct(*[name for name in incoming.columns if name not in keys])
    old = existing.select(key, values.alias("old"))
    new = incoming.select(key, values.alias("new"))
    return old.join(new, "_key", "full").select("_key.*", "old", "new")


def merge_action_for_batch(batch: str) -> Column:
    """Return a row's stored ``action`` if merge ``batch`` wrote it, otherwise ``UNCHANGED``."""
    in_batch = F.col("merged_in") == batch
    return F.when(in_batch, F.col("action")).otherwise(UNCHANGED).alias("action")
