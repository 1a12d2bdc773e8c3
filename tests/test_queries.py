"""Compare query results with reference SQL, for every query that can be expressed in SQL."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from reviewlake import queries
from tests.comparison import assert_matches, run_reference_sql

QUERIES = queries.by_name()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Provide futures of the selected queries per dataset; they mostly wait, so use threads."""
    tests = [item for item in request.session.items if "outcomes" in item.fixturenames]
    selected = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_query(name: str, data_dir: str):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, result_df.toArrow()

    @cache
    def run_all_queries(data_dir: str):
        with ThreadPoolExecutor(max_workers=5) as pool:
            return {
                name: pool.submit(run_query, name, data_dir)
                for name in reversed(selected)
            }

    return run_all_queries


def test_land_raw_files_writes_all_rows_in_one_file_per_partition(spark, data_dir):
    partitions_df = QUERIES["land_raw_files"](spark, data_dir)
    assert_matches(
        partitions_df.drop("file_count"),
        run_reference_sql(data_dir, "raw_folder_contents"),
    )
    assert {row.file_count for row in partitions_df.collect()} == {1}


def test_batch_labels_match_lexicon_labels(spark, data_dir):
    labelled_df = QUERIES["label_sentiment_batches"](spark, data_dir)
    columns = ["platform", "ingest_seq", "sentiment_label"]
    expected = run_reference_sql(data_dir, "score_sentiment_lexicon").select(columns)
    assert_matches(labelled_df.select(columns), expected)
    assert labelled_df.filter(
        "label_status <> 'ok' OR batch_size NOT BETWEEN 1 AND 50"
    ).isEmpty()


@pytest.mark.parametrize(
    "name, position",
    [
        (
            "mart_daily_sentiment",
            lambda row: (
                row.report_date is not None,
                row.report_date and -row.report_date.toordinal(),
                -row.total_reviews,
            ),
        ),
        ("mart_product_summary", lambda row: -row.total_reviews),
        (
            "mart_rating_distribution",
            lambda row: (
                row.product_name is None,
                row.product_name,
                row.platform,
                -row.rating,
            ),
        ),
    ],
)
def test_marts_are_sorted(spark, awkward_dir, like_a_cluster, name, position):
    sort_keys = [position(row) for row in QUERIES[name](spark, awkward_dir).collect()]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("name", ["union_sources", "stg_reviews", "fact_reviews"])
def test_row_level_queries_do_not_shuffle(spark, sample_dir, name, capsys):
    assert "Exchange" not in get_query_plan(QUERIES[name](spark, sample_dir), capsys)


def test_analysis_scans_once_with_column_pruning_and_predicate_pushdown(
    spark, sample_dir, capsys
):
    plan = get_query_plan(QUERIES["rating_polarization"](spark, sample_dir), capsys)
    assert plan.count("ReadSchema") == 1
    assert (
        "struct<platform:string,item_id:bigint,rating:smallint,comment:string>" in plan
    )
    assert "GreaterThanOrEqual(rating,1)" in plan and "partial_sum" in plan
