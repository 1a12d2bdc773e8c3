"""Exact best-match Jaccard similarity join on token sets, without comparing all pairs.

Uses prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008): with tokens ordered rarest first, similar sets must share a prefix token.
Both filters apply to join keys, so pairs that fail them are never generated.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.joins import salted_join
from reviewlake.session import checkpoint

# Targets that share a token are split into this many blocks so tasks can compare them in parallel.
BLOCKS = 32

_TOKEN_SET_COLUMNS = ["tokens", "size"]
_BLOCK_KEY = ["token", "target_size", "target_rest", "block"]


def find_best_matches(
    probes: DataFrame, targets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the best ``match_id`` and ``similarity`` per probe ``id``, at or above ``threshold``.

    Both inputs have a unique ``id`` and ``tokens``, a sorted array without duplicates. Ties are
    broken by lowest target id. An empty set matches nothing.
    """
    probes = probes.filter(F.size("tokens") > 0)
    targets = targets.groupBy("tokens").agg(F.min("id").alias("id"))
    exact_lookup = targets.withColumnRenamed("id", "match_id")
    probes = checkpoint(
        salted_join(probes, exact_lookup, ["tokens"], "left", spread_by=["id"])
    )
    exact_matches = probes.filter(F.isnotnull("match_id")).withColumn(
        "similarity", F.lit(1.0)
    )

    unmatched = probes.filter(F.isnull("match_id")).selectExpr(
        "id", "tokens", "true AS is_probe"
    )
    sets = _keep_shared_tokens(
        unmatched.unionByName(targets.withColumn("is_probe", F.lit(False)))
    )
    # Deduplicate: equal-sized sets that differ only in tokens the other side lacks score the same.
    nearest = _find_nearest_targets(
        sets.filter("is_probe").select(_TOKEN_SET_COLUMNS).distinct(),
        sets.filter("NOT is_probe")
        .groupBy(_TOKEN_SET_COLUMNS)
        .agg(F.min("id").alias("match_id")),
        threshold,
    )
    fuzzy_matches = salted_join(
        sets.filter("is_probe"), nearest, _TOKEN_SET_COLUMNS, spread_by=["id"]
    )
    output_cols = ["id", "match_id", "similarity"]
    return exact_matches.select(output_cols).unionByName(
        fuzzy_matches.select(output_cols)
    )


def _keep_shared_tokens(sets: DataFrame) -> DataFrame:
    """Keep the ``tokens`` found on both sides, rarest first, with each set's original ``size``."""
    exploded = sets.select(
        "is_probe",
        "id",
        F.size("tokens").alias("size"),
        F.explode("tokens").alias("token"),
    )
    pair_count = F.count_if("is_probe").cast("double") * F.count_if(~F.col("is_probe"))
    token_costs = (
        exploded.groupBy("token").agg(pair_count.alias("pairs")).filter("pairs > 0")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("pairs", "token")))
    return checkpoint(
        salted_join(exploded, token_costs, ["token"], spread_by=["id"])
        .groupBy("is_probe", "id", "size")
        .agg(rarest_first["token"].alias("tokens"))
    )


def _find_nearest_targets(
    probes: DataFrame, targets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Match on each probe's rarest token first, then prune candidates that cannot do better."""
    index = checkpoint(
        _prefix_tokens(targets, threshold)
        .withColumnsRenamed(
            {name: f"target_{name}" for name in ("tokens", "size", "rest")}
        )
        .withColumn("block", F.pmod(F.xxhash64("match_id"), F.lit(BLOCKS)))
    )
    blocks = index.groupBy(_BLOCK_KEY).agg(F.min("match_id").alias("lowest_id"))
    max_overlap = F.least("rest", "target_rest")
    candidates = checkpoint(
        salted_join(
            _prefix_tokens(probes, threshold), blocks, ["token"], spread_by=["tokens"]
        )
        .filter(_meets_threshold(threshold, max_overlap, _union_size(max_overlap)))
        .withColumn("promise", _match_sort_key(max_overlap, F.col("lowest_id")))
    )

    def score_candidates(df: DataFrame) -> DataFrame:
        overlap = F.col("shared")
        return (
            salted_join(df, index, _BLOCK_KEY, spread_by=["tokens"])
            .withColumn("shared", F.size(F.array_intersect("tokens", "target_tokens")))
            .filter(_meets_threshold(threshold, overlap, _union_size(overlap)))
            .select(
                *_TOKEN_SET_COLUMNS,
                _match_sort_key(overlap, F.col("match_id")).alias("best"),
            )
        )

    def select_best(scored: DataFrame) -> DataFrame:
        return scored.groupBy(_TOKEN_SET_COLUMNS).agg(F.min("best").alias("best"))

    is_rarest = F.col("rest") == F.size("tokens")
    initial_best = checkpoint(
        select_best(score_candidates(candidates.filter(is_rarest)))
    )
    remaining = (
        candidates.filter(~is_rarest)
        .join(initial_best, _TOKEN_SET_COLUMNS, "left")
        .filter(F.isnull("best") | (F.col("promise") < F.col("best")))
    )
    return select_best(initial_best.unionByName(score_candidates(remaining))).select(
        *_TOKEN_SET_COLUMNS, "best.match_id", (-F.col("best.rank")).alias("similarity")
    )


def _prefix_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode prefix tokens; ``rest`` is the maximum overlap if that token is the first shared."""
    return (
        sets.select("*", F.posexplode("tokens").alias("pos", "token"))
        .withColumn("rest", F.size("tokens") - F.col("pos"))
        .filter(_meets_threshold(threshold, F.col("rest"), F.col("size")))
        .drop("pos")
    )


def _union_size(overlap: Column) -> Column:
    return F.col("size") + F.col("target_size") - overlap


def _meets_threshold(threshold: Fraction, overlap: Column, total: Column) -> Column:
    return overlap * threshold.denominator >= total * threshold.numerator


def _match_sort_key(overlap: Column, match_id: Column) -> Column:
    """Build a struct that sorts by similarity descending, then by target id ascending."""
    return F.struct(
        (-overlap / _union_size(overlap)).alias("rank"), match_id.alias("match_id")
    )
