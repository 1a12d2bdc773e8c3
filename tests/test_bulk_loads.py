"""Test that bulk loads shuffle little more than key hashes and store the same rows as small loads."""

import random
from contextlib import contextmanager
from pathlib import Path

import pytest

from reviewlake import queries
from reviewlake.operators import sieve
from reviewlake.plans.run import FULL, PipelineRun
from reviewlake.schemas import RAW, STAGED
from reviewlake.sentiment.labellers import lexicon_labeller
from reviewlake.sources import bulk
from reviewlake.sources.published import PublishedLake
from reviewlake.sources.scans import union_sources
from reviewlake.streaming.core import read_raw_stream
from reviewlake.streaming.intake import start_refresh_stream
from tests.builders import (
    review,
    collect_sorted_rows,
    collect_sorted_values,
    write_parquet_file,
)

REVIEWS, COMMENT_BYTES = 200, 8000
REVIEW_IDS = list(range(REVIEWS))


@pytest.fixture(autouse=True)
def every_load_is_bulk(monkeypatch):
    monkeypatch.setattr(bulk, "BULK_BYTES", 1)
    monkeypatch.setattr(bulk, "BULK_ROWS", 1)


@pytest.fixture
def stored(spark, tmp_path):
    def write_and_read(name: str, schema, rows):
        write_parquet_file(tmp_path / name, schema, rows)
        return spark.read.schema(schema).parquet(str(tmp_path / name))

    return write_and_read


@contextmanager
def comments_stay_in_place(spark):
    """Assert that the wrapped code shuffles less than a quarter of the total comment bytes."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(map(Path, disk_manager.localDirsString()))

    def list_shuffle_files() -> set[str]:
        return {
            str(path)
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    yield
    file_sizes = [
        spark._jvm.java.io.File(path).length()
        for path in list_shuffle_files() - files_before
    ]
    assert sum(file_sizes) < REVIEWS * COMMENT_BYTES / 4


def wordy(number: int, **overrides) -> dict:
    # Use a random synthetic comment so that shuffle compression cannot shrink it.
    comment = random.Random(number).randbytes(COMMENT_BYTES // 2).hex()
    return review(number, **{"comment": comment, **overrides})


def make_reviews_with_duplicate() -> list[dict]:
    return [*map(wordy, REVIEW_IDS), wordy(REVIEWS, reviewer_name="buyer 0 ")]


@pytest.mark.parametrize("words", [1, sieve.BITMAP_WORDS])
def test_split_preserves_rows_and_finds_duplicates_at_any_bitmap_saturation(
    stored, monkeypatch, words
):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", words)
    item_ids = [None, None, 7, 7, 8, *range(100, 400)]
    df = stored(
        "rows",
        STAGED,
        [review(n, item_id=item_id) for n, item_id in enumerate(item_ids)],
    )
    other_df = df.sparkSession.range(8, 9).selectExpr("int(id) AS item_id")
    candidates_df, unique_df = sieve.split_duplicate_candidates(
        df, ["item_id"], other_df
    )
    assert collect_sorted_values(candidates_df, "ingest_seq")[:5] == [0, 1, 2, 3, 4]
    assert unique_df.count() > 250
    assert collect_sorted_rows(candidates_df.union(unique_df)) == collect_sorted_rows(
        df
    )


def test_streaming_ingestion_shuffles_only_duplicate_reviews(spark, lake, tmp_path):
    rows = make_reviews_with_duplicate()
    inbox = tmp_path / "inbox"
    for batch_id, batch in enumerate([rows[:10], rows[10:]]):
        write_parquet_file(inbox / f"shopee/{batch_id}.parquet", RAW["shopee"], batch)
        with comments_stay_in_place(spark):
            start_refresh_stream(
                lake, read_raw_stream(spark, str(inbox))
            ).awaitTermination()
    assert collect_sorted_values(lake.staging.read(), "ingest_seq") == REVIEW_IDS


def test_publish_does_not_shuffle_reviews(spark, lake, stored):
    published = PublishedLake(
        spark, f"{lake.root}/published", f"{lake.warehouse.prefix}db.reviews"
    )
    with comments_stay_in_place(spark):
        published.replace(stored("staged", STAGED, map(wordy, REVIEW_IDS)), 1)
    published.publish()
    assert spark.table(published.name).count() == REVIEWS


def test_full_run_ingests_and_builds_fact_table_without_shuffling_reviews(
    spark, lake, stored
):
    with comments_stay_in_place(spark):
        lake.raw.land(
            {"shopee": stored("raw", RAW["shopee"], make_reviews_with_duplicate())}
        )
        assert PipelineRun(lake, FULL).execute("process") and PipelineRun(
            lake, FULL
        ).execute("model")
    assert lake.warehouse.read("fact_reviews").count() == REVIEWS
