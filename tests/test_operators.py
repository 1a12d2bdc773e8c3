"""Compare the generic operators with brute-force results on multi-partition input."""

import random
from fractions import Fraction
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewlake.dataset import read_table
from reviewlake.operators import joins, ordering
from reviewlake.operators.components import connected_components
from reviewlake.operators.phrases import find_phrases
from reviewlake.operators.similarity import find_best_matches
from reviewlake.session import overriding
from tests.builders import collect_sorted_rows, collect_sorted_values

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_df(spark, columns: str, rows):
    return spark.createDataFrame(pa.table(dict(zip(columns.split(), zip(*rows)))))


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows, of which a third have key -1 and a ninth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 9 <> 1 THEN id % 1000 END AS key"
    return spark.range(9000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(-1, 500).selectExpr("int(id) AS key", "id * 2 AS value")
    joined_df = joins.salted_join(skewed, lookup_df, ["key"], how, spread_by=["id"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(-1, 1000).toDF("key")
    joined_df = joins.salted_join(skewed, lookup_df, ["key"], "left", spread_by=["id"])
    partition_counts_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(collect_sorted_values(partition_counts_df, "count")) < 9000 / 4


def test_rare_key_is_salted_at_high_shuffle_partition_count(spark):
    df = spark.range(200_000).selectExpr("if(id % 1000 = 0, -1, id) AS key")
    assert joins.Salting.measure(df, ["key"]).hot == ()
    coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    with overriding(spark, {"spark.sql.shuffle.partitions": "20000", **coalesce_conf}):
        assert joins.Salting.measure(df, ["key"]).salts == (256,)


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert (
        joins.Salting.measure(
            spark.range(9000).selectExpr("id % 100 AS key"), ["key"]
        ).hot
        == ()
    )


@pytest.mark.parametrize("max_rows, broadcast", [(10, True), (9, False)])
def test_broadcast_and_pruning_respect_row_count_threshold(
    spark, capsys, max_rows, broadcast
):
    spark.range(99).join(
        joins.broadcast_if_small(spark.range(10), max_rows), "id"
    ).explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast
    pruned_df = joins.prune_to_keys(spark.range(99), spark.range(10), ["id"], max_rows)
    assert pruned_df.count() == (10 if broadcast else 99)


@pytest.mark.parametrize("within", [(), ("key",)])
def test_row_numbers_match_window_function(skewed, within):
    window_spec = f"{'PARTITION BY key' if within else ''} ORDER BY id DESC"
    expected_df = skewed.selectExpr("*", f"row_number() OVER ({window_spec})")
    assert collect_sorted_rows(
        ordering.with_row_number(skewed, [F.desc("id")], "n", within)
    ) == collect_sorted_rows(expected_df)


def test_forward_fill_spans_all_null_partitions(spark):
    df = spark.range(800).selectExpr("id", "if(id IN (5, 6, 700), id, NULL) AS value")
    filled_values = [
        value
        for _, value in collect_sorted_rows(ordering.forward_fill(df, ["id"], "value"))
    ]
    assert filled_values == [None] * 5 + [5] + [6] * 694 + [700] * 100


def test_run_length_encoding_merges_runs_across_partitions(spark):
    rng = random.Random(1)
    segments = [
        [rng.choice(["a", "b", None])] * rng.choice([1, 2, 150]) for _ in range(30)
    ]
    values = [value for segment in segments for value in segment]
    rows = [
        (None if i < 40 else i // 900, i, value, 2) for i, value in enumerate(values)
    ]
    expected = [
        (key, run_no, value, run[0][1], 2 * len(run))
        for key, group in groupby(rows, lambda row: row[0])
        for run_no, (value, run_rows) in enumerate(
            groupby(group, lambda row: row[2]), start=1
        )
        for run in [list(run_rows)]
    ]
    weighted_df = make_df(spark, "key i value weight", rows)
    runs_df = ordering.run_length_encode(weighted_df, ["key"], ["i"], "value", "weight")
    assert (
        collect_sorted_rows(
            runs_df, "key", "run_no", "value", "run_start.i", "run_weight"
        )
        == expected
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    nodes = random.Random(2).sample(range(1000), 200)
    chain = nodes[:40]
    star = nodes[40:197]
    triangle = nodes[197:]
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        *pairwise(triangle * 2),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, triangle)
        for node in component
    ]
    actual = collect_sorted_rows(
        connected_components(make_df(spark, "a b", edges)), "node", "root"
    )
    assert actual == sorted((node, root) for node, root in expected if node != root)


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(2, 5)])
def test_best_matches_agree_with_brute_force_jaccard(spark, threshold):
    rng = random.Random(3)

    def generate_token_sets() -> list[set]:
        def sample_tokens() -> set:
            common_tokens = rng.sample(range(14), rng.randint(0, 13))
            return set(
                map(str, common_tokens + rng.sample(range(100, 400), rng.randint(0, 2)))
            )

        return [sample_tokens() for _ in range(250)]

    probes = generate_token_sets()
    targets = generate_token_sets()
    expected = []
    for probe_id, probe in enumerate(probes):
        scores = [
            Fraction(len(probe & target), len(probe | target) or 1)
            for target in targets
        ]
        if max(scores) >= threshold:
            expected.append((probe_id, scores.index(max(scores)), float(max(scores))))
    input_dfs = [
        make_df(spark, "id tokens", enumerate(map(sorted, token_sets)))
        for token_sets in (probes, targets)
    ]
    assert len(expected) > 50
    assert collect_sorted_rows(find_best_matches(*input_dfs, threshold)) == expected


def test_matches_many_near_duplicates_without_comparing_all_pairs(spark):
    """All 900 million pairs meet the threshold, so an all-pairs comparison would not finish."""

    def make_near_duplicates(*extra_tokens: str):
        tokens = F.concat(
            F.lit([*"abcdefghijklmnop", *extra_tokens]),
            F.array(F.col("id").cast("string")),
        )
        return spark.range(30_000).withColumn("tokens", F.sort_array(tokens))

    matches_df = find_best_matches(
        make_near_duplicates("z"), make_near_duplicates(), Fraction(3, 4)
    )
    assert matches_df.filter(F.col("id") == F.col("match_id")).count() == 30_000


@pytest.mark.parametrize("whole_words", [True, False])
def test_joined_phrase_search_matches_inlined_search(spark, awkward_dir, whole_words):
    reviews_df = read_table(spark, awkward_dir, "staged_reviews")
    phrases = ["ship", "SHIP CHẬM", "tốt", "5", "c++ (box)", "absent"]
    phrases_df = make_df(spark, "phrase value", zip(phrases, [1, 1, 2, 3, 4, 5]))

    def collect_matches(max_inline: int) -> list:
        options = {
            "whole_words": whole_words,
            "row_key": ["ingest_seq"],
            "max_inline": max_inline,
        }
        matches_df = find_phrases(reviews_df, "comment", phrases_df, **options)
        return collect_sorted_rows(
            matches_df.select("ingest_seq", F.sort_array("found"))
        )

    inlined_matches = collect_matches(max_inline=6)
    assert collect_matches(max_inline=5) == inlined_matches
    assert {value for _, values in inlined_matches for value in values} == {1, 2, 3, 4}
