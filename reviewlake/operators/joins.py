"""Join helpers for skewed keys, nullable keys and size-checked broadcasts."""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from reviewlake.session import checkpoint, shuffle_partitions

MAX_BROADCAST_ROWS = 2_000_000

# The columns that ``with_null_safe_key`` adds.
NULL_SAFE_KEY = ["_key_hash", "_key"]

_SKETCHES = 64
_SKETCH_SLOTS_PER_PARTITION = 32
_SMALLEST_SKETCH = 4096
_LARGEST_SKETCH = 1_000_000
_SALTS_PER_PARTITION = 8


@dataclass(frozen=True)
class Salting:
    """A salting plan for a join on ``keys`` that distributes hot keys across tasks.

    ``hot`` holds the hot key hashes, and ``salts`` the number of salt buckets for each.
    """

    keys: Mapping[str, DataType]
    hot: tuple[int, ...]
    salts: tuple[int, ...]

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "Salting":
        """Detect keys that would fill over half a shuffle partition, in one key-only scan.

        Only sketches of key hashes are shuffled, sized by the number of partitions. Estimation
        error can change which keys are salted, but never the join result.
        """
        partitions = shuffle_partitions(df.sparkSession)
        slots = _SKETCH_SLOTS_PER_PARTITION * partitions
        slots = min(max(slots, _SMALLEST_SKETCH), _LARGEST_SKETCH)
        top_k = F.expr(f"approx_top_k(key_hash, {min(4 * partitions, slots)}, {slots})")
        sketch_id = (F.spark_partition_id() % _SKETCHES).alias("sketch")
        hashed = df.select(F.xxhash64(*keys).alias("key_hash"), sketch_id)
        summaries = hashed.groupBy("sketch").agg(
            F.count("*").alias("size"), top_k.alias("top")
        )
        heavy_hitters = F.filter(
            "top", lambda key: key["count"] * 4 * partitions > F.col("size")
        )
        total, counts = 0, Counter()
        for size, estimates in summaries.select("size", heavy_hitters).collect():
            total += size
            counts.update(dict(estimates))
        fill_ratios = {
            key: count * partitions / total
            for key, count in counts.items()
            if count > 1
        }
        hot = sorted(key for key, ratio in fill_ratios.items() if ratio > 0.5)
        salts = [
            2 ** math.ceil(math.log2(fill_ratios[key] * _SALTS_PER_PARTITION))
            for key in hot
        ]
        return cls(
            {key: df.schema[key].dataType for key in keys}, tuple(hot), tuple(salts)
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        *,
        spread_by: Sequence[Column | str],
    ) -> DataFrame:
        """Join ``df`` to a ``lookup`` with few rows per key (inner, left, semi or anti)."""
        return (
            self.salt(df, spread_by)
            .join(self.copy(lookup), self.columns, how)
            .drop("_salt")
        )

    @property
    def columns(self) -> list[str]:
        """The join columns, including ``_salt`` when there are hot keys."""
        return [*self.keys, "_salt"] if self.hot else list(self.keys)

    def salt(self, df: DataFrame, spread_by: Sequence[Column | str]) -> DataFrame:
        """Salt hot-key rows by a hash of ``spread_by``, which should distinguish a key's rows.

        The salt is deterministic, so a retried task sends every row to the same partition.
        """
        if not self.hot:
            return df
        return df.withColumn("_salt", F.pmod(F.hash(*spread_by), self._salts_of_key()))

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate the lookup rows of hot keys once per salt value."""
        if not self.hot:
            return lookup
        return lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._salts_of_key() - 1))
        )

    def _salts_of_key(self) -> Column:
        # Hashes are type-sensitive, so cast both sides to the types recorded by ``measure``.
        casts = ", ".join(
            f"CAST(`{key}` AS {self.keys[key].simpleString()})" for key in self.keys
        )
        by_salt_count = defaultdict(list)
        for key_hash, salt_count in zip(self.hot, self.salts):
            by_salt_count[salt_count].append(f"{key_hash}L")
        cases = [
            f"WHEN xxhash64({casts}) IN ({', '.join(by_salt_count[n])}) THEN {n}"
            for n in by_salt_count
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[Column | str],
) -> DataFrame:
    """Join an arbitrarily skewed ``df`` to a ``lookup`` with few rows per key.

    Neither side needs to be small. Detecting hot keys takes one extra scan of the keys of ``df``.
    """
    return Salting.measure(df, keys).join(df, lookup, how, spread_by=spread_by)


def with_null_safe_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``NULL_SAFE_KEY`` columns, on which a regular equi-join treats nulls as equal.

    Unlike with ``eqNullSafe``, a join after grouping on this key needs no second shuffle, and the
    leading hash resolves almost every sort comparison. Key types must match on both sides.
    """
    return df.withColumns(
        dict(zip(NULL_SAFE_KEY, [F.xxhash64(*keys), F.struct(*keys)]))
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint ``df`` and hint a broadcast if it is within ``max_rows``. Assumes narrow rows."""
    df = checkpoint(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def prune_to_keys(
    df: DataFrame,
    probe: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Drop rows of ``df`` that cannot match a small ``probe``, before any shuffle.

    Only 8-byte key hashes are broadcast, so the downstream join must remove any false positives.
    Pruning is skipped if ``probe``, which should be cheap to count, exceeds ``max_rows``.
    """
    if probe.count() > max_rows:
        return df
    cast_keys = [F.col(key).cast(df.schema[key].dataType) for key in keys]
    hashes = probe.select(F.xxhash64(*cast_keys).alias("_probe_hash"))
    return df.join(
        F.broadcast(hashes), F.xxhash64(*keys) == F.col("_probe_hash"), "left_semi"
    )
