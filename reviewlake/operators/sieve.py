"""Bitmap pre-filters that separate rows that need a shuffle from rows that can skip it.

Only key hashes are shuffled. Candidate hashes are set in a bounded-size bitmap, which is
broadcast. Collisions only cause false positives that are shuffled unnecessarily, so the caller's
aggregation or join still determines the result. Inputs are read several times and must not change
between reads. A non-bulk DataFrame is returned unsplit, as the first element of the pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.grouping import union_all
from reviewlake.sources.bulk import is_bulk, materialize_compressed

BITMAP_WORDS = 2**20

DataFrameSplit = tuple[DataFrame, DataFrame]


def split_duplicate_candidates(
    df: DataFrame, key: Sequence[str], *others: DataFrame
) -> DataFrameSplit:
    """Split into rows whose ``key`` may recur in ``df`` or ``others``, and the rest (null-safe)."""
    hashes = union_all(_key_hashes(table, key, df) for table in (df, *others))
    return split_by_hashes(
        df, key, hashes.groupBy("key_hash").count().filter("count > 1")
    )


def split_match_candidates(
    df: DataFrame, key: Sequence[str], other: DataFrame
) -> DataFrameSplit:
    """Split into rows whose ``key`` may occur in ``other``, and the rest (null-safe)."""
    return split_by_hashes(df, key, _key_hashes(other, key, df))


def split_by_hashes(
    df: DataFrame, key: Sequence[str], hashes: DataFrame
) -> DataFrameSplit:
    """Split into rows whose ``xxhash64`` of ``key`` may be in ``hashes.key_hash``, and the rest."""
    if not is_bulk(df):
        return df, df.limit(0)
    word, bit = _bit_position(F.col("key_hash"))
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    bitmap = materialize_compressed(
        hashes.groupBy(word.alias("_word")).agg(bits.alias("_bits"))
    )

    word, bit = _bit_position(F.xxhash64(*key))
    joined = df.join(F.broadcast(bitmap), word == F.col("_word"), "left")
    is_set = F.getbit("_bits", bit).eqNullSafe(1)
    return joined.filter(is_set).drop(*bitmap.columns), joined.filter(~is_set).drop(
        *bitmap.columns
    )


def _key_hashes(
    df: DataFrame, key: Sequence[str], reference_df: DataFrame
) -> DataFrame:
    cast_keys = [F.col(name).cast(reference_df.schema[name].dataType) for name in key]
    return df.select(F.xxhash64(*cast_keys).alias("key_hash"))


def _bit_position(key_hash: Column) -> tuple[Column, Column]:
    word = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
    return word, key_hash.bitwiseAND(63).cast("int")
