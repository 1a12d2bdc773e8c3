import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from reviewlake.collection import throttle
from reviewlake.dataset import read_raw
from reviewlake.plans.collect import collect
from reviewlake.schemas import FETCH_LEDGER, PAYLOADS, RAW_UNION
from reviewlake.session import materialize
from tests.builders import (
    INGEST_TS,
    list_files,
    review,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)
from tests.comparison import assert_matches, run_reference_sql

HOUR = timedelta(hours=1)


def make_payloads_df(spark):
    """Build synthetic responses: Shopee lists items 1-3, Lazada lists item 4, item 5 is unlisted."""

    def make_shopee_body(*comments):
        return {
            "data": {
                "ratings": [{"comment": text, "rating_star": 5} for text in comments]
            }
        }

    responses = [
        (
            "shopee",
            "search_json",
            None,
            0,
            {"items": [{"itemid": n} for n in (1, 2, 3)]},
        ),
        ("shopee", "reviews", "1", 0, make_shopee_body("")),
        ("shopee", "reviews", "1", 1, make_shopee_body("first", "", "second")),
        ("shopee", "reviews", "1", 24, make_shopee_body("a day later")),
        ("shopee", "reviews", "2", 0, make_shopee_body("still fresh")),
        ("shopee", "reviews", "3", 0, "blocked"),
        ("shopee", "reviews", "5", 0, make_shopee_body("not listed")),
        ("lazada", "search_html", None, 0, {"itemId": "4", "name": "cream"}),
        (
            "lazada",
            "reviews",
            "4",
            2,
            {"model": {"items": [{"reviewContent": " third\n"}]}},
        ),
    ]
    rows = [
        dict(
            zip(
                PAYLOADS.names,
                [n, platform, kind, "Ilva", item_id, INGEST_TS + hours * HOUR],
            )
        )
        | {"body": json.dumps(body)}
        for n, (platform, kind, item_id, hours, body) in enumerate(responses)
    ]
    return table(spark, PAYLOADS, rows + rows)


@pytest.fixture
def fresh_lake(spark, lake):
    checkpoint = {
        "platform": "shopee",
        "item_id": "2",
        "fetched_at": INGEST_TS - 22 * HOUR,
    }
    lake.ledger.replace(table(spark, FETCH_LEDGER, [checkpoint]))
    return lake


def assert_collected(lake):
    raw_rows = collect_sorted_rows(
        lake.raw.read(), "ingest_seq", "comment", "price", "flash_sale", "scraped_at"
    )
    assert raw_rows == [
        (1, "first", "", "No", None),
        (2, "second", "", "No", None),
        (3, "third", None, None, INGEST_TS + 2 * HOUR),
    ]
    assert collect_sorted_rows(lake.bad_payloads.read(), "body", "reason") == [
        ('"blocked"', "not_json")
    ]
    expected_checkpoints = [
        ("1", INGEST_TS + HOUR),
        ("2", INGEST_TS - 22 * HOUR),
        ("4", INGEST_TS + 2 * HOUR),
    ]
    assert (
        collect_sorted_rows(lake.ledger.read(), "item_id", "fetched_at")
        == expected_checkpoints
    )


def test_collection_is_idempotent(spark, fresh_lake):
    collect(fresh_lake, make_payloads_df(spark))
    files_before = list_files(fresh_lake.root)
    collect(fresh_lake, make_payloads_df(spark))
    assert list_files(fresh_lake.root) == files_before
    assert_collected(fresh_lake)


def test_failed_collection_writes_no_checkpoint_and_can_be_retried(
    spark, fresh_lake, stops_at
):
    with stops_at(fresh_lake.raw.platforms["lazada"], "add"):
        collect(fresh_lake, make_payloads_df(spark))
    assert collect_sorted_values(fresh_lake.ledger.read(), "item_id") == ["2"]
    collect(fresh_lake, make_payloads_df(spark))
    assert_collected(fresh_lake)


def test_ingests_later_batch_with_same_ids_without_reading_older_files(
    spark, fresh_lake
):
    collect(fresh_lake, make_payloads_df(spark))
    # Corrupt the first day's files so that any attempt to read them fails the job.
    for path in list_files(fresh_lake.raw.root):
        path.write_text("not a Parquet file")
    collect(
        fresh_lake,
        make_payloads_df(spark).withColumn(
            "fetched_at", F.col("fetched_at") + 48 * HOUR
        ),
    )
    raw_df = fresh_lake.raw.read((INGEST_TS + 48 * HOUR).date())
    expected = [(4, "first"), (5, "second"), (6, "still fresh"), (7, "third")]
    assert collect_sorted_rows(raw_df, "ingest_seq", "comment") == expected


def test_writes_no_raw_files_without_reviews(spark, lake):
    collect(lake, make_payloads_df(spark).filter("kind <> 'reviews'"), ["shopee"])
    assert list_files(lake.raw.root) == set()


def test_throttle_replay_matches_reference_sql_for_hot_keys(
    spark, awkward_dir, like_a_cluster
):
    replayed_df = throttle.replay_throttle(
        read_raw(spark, awkward_dir), max_in_one_row=6
    )
    assert_matches(replayed_df, run_reference_sql(awkward_dir, "replay_fetch_throttle"))


def test_throttle_replay_uses_logarithmic_number_of_passes_for_hot_key(
    spark, monkeypatch
):
    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    materialized_dfs, hours = [], range(365 * 24)
    monkeypatch.setattr(throttle, "materialize", materialize_spy)
    raw_df = table(
        spark,
        RAW_UNION,
        [review(hour, ingest_ts=INGEST_TS + hour * HOUR) for hour in hours],
    )
    due_df = throttle.replay_throttle(raw_df, max_in_one_row=100).filter("due")
    assert collect_sorted_values(due_df, "ingest_ts") == [
        INGEST_TS + hour * HOUR for hour in hours[::23]
    ]
    assert len(materialized_dfs) < 25
