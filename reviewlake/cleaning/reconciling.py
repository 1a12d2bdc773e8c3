"""Review-level reconciliation of a full backfill against an incremental load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.cleaning.dedup import ARRIVAL_ORDER
from reviewlake.functions.keys import REVIEW_KEY_COLUMNS
from reviewlake.operators.grouping import union_all
from reviewlake.operators.sieve import split_by_hashes
from reviewlake.schemas import REVIEW_KEY, STAGED, STAGING

_COMPARED_COLUMNS = sorted(set(STAGING.names) - set(REVIEW_KEY))


def reconcile(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Return reviews that are missing or duplicated in either table, or whose earliest rows differ.

    Values are compared exactly as stored, with null-safe equality. Both tables share one
    aggregation, so each review shuffles one row per task regardless of its duplicate count. For
    large tables, a review skips it if each side has one row and two 64-bit row hashes match.
    """
    sides = {"full": full, "incremental": incremental}
    combined = union_all(
        sides[side].select(*STAGED.names, F.lit(side).alias("side")) for side in sides
    )
    agg_exprs = []
    for side in sides:
        is_side = F.col("side") == side
        first_row = F.min_by(
            F.struct("ingest_seq", *_COMPARED_COLUMNS),
            F.when(is_side, F.struct(*ARRIVAL_ORDER)),
        )
        agg_exprs += [first_row.alias(side), F.count_if(is_side).alias(f"{side}_rows")]
    trimmed = combined.withColumn("reviewer_name", F.trim("reviewer_name"))
    candidates, _ = split_by_hashes(trimmed, REVIEW_KEY, _find_mismatched_keys(trimmed))

    full_row, incremental_row = map(F.col, sides)
    changed_columns = F.concat_ws(
        ",",
        *[
            F.when(~full_row[c].eqNullSafe(incremental_row[c]), c)
            for c in _COMPARED_COLUMNS
        ],
    )
    difference = (
        F.when(incremental_row.isNull(), "only_full")
        .when(full_row.isNull(), "only_incremental")
        .when(changed_columns != "", "changed")
        .when(F.greatest("full_rows", "incremental_rows") > 1, "repeated")
    )
    return (
        candidates.groupBy(*REVIEW_KEY)
        .agg(*agg_exprs)
        .withColumn("difference", difference)
        .filter(F.isnotnull("difference"))
        .select(
            *REVIEW_KEY_COLUMNS,
            "difference",
            F.when(F.col("difference") == "changed", changed_columns).alias(
                "changed_columns"
            ),
            *[f"{side}_rows" for side in sides],
            *[F.col(side)["ingest_seq"].alias(f"{side}_seq") for side in sides],
        )
    )


def _find_mismatched_keys(df: DataFrame) -> DataFrame:
    """Return each ``key_hash`` that does not have exactly one row per side with equal row hashes."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = [*STAGING.names, *map(F.isnull, STAGING.names)]
    is_match = (F.count("*") == 2) & (F.count_if(F.col("side") == "full") == 1)
    for ordered_inputs in (hash_inputs, hash_inputs[::-1]):
        is_match &= F.bit_xor(F.xxhash64(*ordered_inputs)) == 0
    grouped = df.groupBy(F.xxhash64(*REVIEW_KEY).alias("key_hash"))
    return grouped.agg(is_match.alias("matched")).filter("NOT matched")
