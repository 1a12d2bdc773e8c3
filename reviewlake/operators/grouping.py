"""Grouping helpers that use map-side aggregation to reduce shuffle size."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus ``aggregates`` over the key's rows.

    Uses an aggregate rather than a window, so each map task shuffles one candidate per key.
    """
    return _select_row_per_key(F.min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order_by``. See ``first_per_key``."""
    return _select_row_per_key(F.max_by, df, keys, order_by, aggregates)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in columns]


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum made of the row count and the sum of row hashes."""
    hashes = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(20)")
    row_count, hash_sum = df.agg(F.count("*"), F.sum(hashes)).first()
    return f"{row_count}_{int(hash_sum or 0) % 2**64:x}"


def with_total(
    groups: DataFrame, count_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Append a grand total row to ``groups``, flagged by ``is_total``.

    The total row sums ``count_cols`` and computes ``aggregates``. Unlike a rollup, this does not
    double the input rows, and an empty input still produces a total of zero.
    """
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols]
    grand_total = groups.agg(F.lit(True).alias("is_total"), *totals, *aggregates)
    detail = groups.select(F.lit(False).alias("is_total"), "*")
    return detail.unionByName(grand_total, allowMissingColumns=True)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Sequence[Column],
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in keys])
    selected = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row"), *aggregates
    )
    return selected.select("*", "_row.*").drop("_row")
