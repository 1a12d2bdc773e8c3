"""Tests for JDBC tables, using an embedded in-process database."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from reviewlake.plans.process import process_all, process_day
from reviewlake.plans.relabel import relabel
from reviewlake.schemas import (
    RAW,
    RAW_UNION,
    SENTIMENT_LEXICON,
    STAGED,
    STAGING,
    STAGING_LENGTHS,
)
from reviewlake.sentiment.labellers import lexicon_labeller
from reviewlake.session import unique_name
from reviewlake.sources.database import StagingDatabase
from reviewlake.sources.jdbc import Database
from tests.builders import (
    INGEST_TS,
    REVIEW_TIME,
    review,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)


@pytest.fixture
def database(spark, tmp_path):
    embedded_db = Database(spark, "jdbc:derby:memory:tests;create=true")
    return StagingDatabase(
        embedded_db, str(tmp_path / "rejects"), f"staging.t{unique_name()}"
    )


def test_rows_round_trip_over_multiple_connections(spark, database):
    rows = [
        review(n, review_time=REVIEW_TIME + timedelta(days=n, microseconds=n))
        for n in range(20)
    ]
    rows += [
        review(20, review_time=None, reviewer_name="👍" * 100, comment="x" * 50_000)
    ] * 2
    staged_df = table(spark, STAGED, rows)
    database.overwrite(staged_df)
    assert collect_sorted_rows(database.read()) == collect_sorted_rows(
        staged_df, *STAGING.names
    )
    assert 1 < database.read().rdd.getNumPartitions() <= database.database.connections


def test_overwrite_reuses_table_and_rejects_oversized_rows(spark, database):
    table_name = database.table.name.removeprefix("staging.").upper()
    table_id_query = (
        f"SELECT tableid FROM sys.systables WHERE tablename LIKE '{table_name}%'"
    )
    database.overwrite(table(spark, STAGED, [review(1)]))
    (original_id_row,) = collect_sorted_rows(database.database.query(table_id_query))
    database.overwrite(table(spark, STAGED, [review(2), review(3, price="9" * 51)]))
    assert collect_sorted_rows(database.database.query(table_id_query)) == [
        original_id_row
    ]
    assert collect_sorted_values(database.read(), "reviewer_name") == ["buyer 2"]
    assert collect_sorted_values(database.rejects.read(), "ingest_seq") == [3]


def test_append_deduplicates_and_skips_existing_reviews(spark, database):
    database.overwrite(
        table(spark, STAGED, [review(1, reviewer_name="an ", review_time=None)])
    )
    incoming_rows = [
        review(2, reviewer_name=" an", review_time=None),
        review(4, reviewer_name="bo"),
        review(3, reviewer_name=" bo"),
        review(5, platform=None, price="9" * 51),
    ]
    for _ in range(2):
        database.append_new(table(spark, STAGED, incoming_rows))
    assert collect_sorted_values(database.read(), "reviewer_name") == [" bo", "an "]
    assert collect_sorted_values(database.rejects.read(), "ingest_seq") == [5]


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda *a, **k: [original_jdbc(*a, **k), original_jdbc(*a, **k)],
    )
    database.overwrite(table(spark, STAGED, [review(1), review(1), review(2)]))
    assert collect_sorted_values(database.read(), "reviewer_name") == [
        "buyer 1",
        "buyer 1",
        "buyer 2",
    ]


def test_writers_do_not_contend_for_sequence_locks(spark, database, monkeypatch):
    def write_twice_with_sequences_locked(*args, **kwargs):
        with database.database._transaction() as connection:
            lock_query = "SELECT COUNT(currentvalue) FROM sys.syssequences WITH RR"
            connection.createStatement().executeQuery(lock_query).next()
            for _ in range(2):
                original_jdbc(*args, **kwargs)

    original_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice_with_sequences_locked)
    rows = [review(n) for n in range(250)] + [review(250, comment="x" * 50_000)] * 2
    staged_df = table(spark, STAGED, rows)
    database.overwrite(staged_df)
    assert collect_sorted_rows(database.read()) == collect_sorted_rows(
        staged_df, *STAGING.names
    )


def test_process_and_relabel_jobs_update_staging_database(spark, lake, database):
    lake.database = database
    process_all(lake, table(spark, RAW_UNION, [review(1)]))
    lake.raw.land({"shopee": table(spark, RAW["shopee"], [review(1), review(2)])})
    process_day(lake, INGEST_TS.date())
    assert collect_sorted_rows(database.read()) == collect_sorted_rows(
        lake.staging.read(), *STAGING.names
    )
    assert database.read().count() == 2

    lexicon_df = table(spark, SENTIMENT_LEXICON, [{"term": "good", "kind": "positive"}])
    relabel(lake, lexicon_labeller(lexicon_df))
    assert collect_sorted_values(database.read(), "sentiment_label") == ["positive"] * 2


def test_declares_configured_lengths_and_reports_unsupported_values(spark, database):
    rows = [review(1, sentiment_score=float("nan")), review(2, flash_sale="👍" * 6)]
    for _ in range(2):
        database.overwrite(table(spark, STAGED, rows))
    assert collect_sorted_rows(database.read(), "reviewer_name", "sentiment_score") == [
        ("buyer 1", None)
    ]
    unsupported_values = collect_sorted_rows(
        database.unheld.read(), "column_name", "value"
    )
    assert unsupported_values == [("flash_sale", "👍" * 6), ("sentiment_score", "NaN")]

    column_types_df = database.database.query(
        "SELECT columnname, CAST(columndatatype AS VARCHAR(40)) AS kind "
        "FROM sys.syscolumns JOIN sys.systables ON referenceid = tableid "
        f"WHERE tablename = '{database.table.name.removeprefix('staging.').upper()}'"
    )
    column_types = dict(column_types_df.collect())
    assert len(column_types) == 18
    assert all(
        column_types[name] == f"VARCHAR({max_length})"
        for name, max_length in STAGING_LENGTHS.items()
    )


def test_append_reads_keys_only_for_incoming_periods(spark, database, monkeypatch):
    def spy_on_read(self, name, *args):
        fetched_dfs.append(original_read(self, name, *args))
        return fetched_dfs[-1]

    existing_rows = [
        review(1),
        review(2, review_time=None),
        review(3, review_time=INGEST_TS),
    ]
    database.overwrite(table(spark, STAGED, existing_rows))
    original_read, fetched_dfs = Database.read, []
    monkeypatch.setattr(Database, "read", spy_on_read)
    database.append_new(table(spark, STAGED, existing_rows[:2]))
    assert collect_sorted_values(fetched_dfs[-1], "reviewer_name") == [
        "buyer 1",
        "buyer 2",
    ]
    assert database.read().count() == 3
