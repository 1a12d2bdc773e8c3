"""Test streaming jobs with restarts, replayed micro-batches and out-of-order files."""

import os
from datetime import timedelta
from itertools import count

import pytest

from reviewlake.schemas import LABEL_REQUESTS, LABEL_RESPONSES, RAW, STAGED
from reviewlake.session import overriding
from reviewlake.streaming import intake
from reviewlake.streaming.core import for_each_batch, watch, read_raw_stream
from reviewlake.streaming.sentiment import IncidentTracker, StreamingDailyMart
from reviewlake.streaming.timeouts import TimeoutMonitor
from tests.builders import (
    INGEST_TS,
    REVIEW_TIME,
    list_files,
    review,
    collect_sorted_rows,
    table,
    collect_sorted_values,
    write_parquet_file,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
YEAR = timedelta(days=365)
SCHEMAS = {
    **RAW,
    "staged": STAGED,
    "requests": LABEL_REQUESTS,
    "responses": LABEL_RESPONSES,
}


class StreamInputDirs:
    """Streaming source directories that tests write input files to."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()

    def drop(self, source, *rows):
        write_parquet_file(
            self.folder / source / f"{next(self.numbers)}.parquet",
            SCHEMAS[source],
            rows,
        )

    def stream(self, source):
        return watch(self.spark, str(self.folder / source), SCHEMAS[source])

    def raw(self):
        return read_raw_stream(self.spark, str(self.folder))


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDirs(spark, tmp_path / "inbox")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run_twice(monkeypatch):
    """Run a stream, inject a failure right after ``target.method`` succeeds, then restart it."""

    def run_with_restart(start_query, target, method):
        original_method = getattr(target, method)

        def call_then_fail(*args, **kwargs):
            original_method(*args, **kwargs)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(target, method, call_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_restart


def test_replayed_batch_is_routed_exactly_once(spark, inbox, root, run_twice):
    router = intake.ReviewRouter(spark, root)
    inbox.drop("shopee", review(1), review(2, rating=9))
    run_twice(lambda: router.start(inbox.raw()), router.accepted, "append")
    inbox.drop("lazada", review(2, platform="lazada", item_id="x"))
    router.start(inbox.raw()).awaitTermination()
    assert collect_sorted_rows(
        router.read(), "platform", "ingest_seq", "destination"
    ) == [
        ("lazada", 2, "quarantine"),
        ("shopee", 1, "accepted"),
        ("shopee", 2, "quarantine"),
    ]


def test_stream_reads_file_with_old_modification_time(spark, inbox, root):
    router = intake.ReviewRouter(spark, root)
    inbox.drop("shopee", review(1))
    router.start(inbox.raw()).awaitTermination()
    inbox.drop("shopee", review(2))
    os.utime(inbox.folder / "shopee/1.parquet", (10**9, 10**9))
    router.start(inbox.raw()).awaitTermination()
    assert collect_sorted_values(router.read(), "ingest_seq") == [1, 2]


def test_deduplicates_across_long_time_gaps_and_keeps_late_reviews(
    spark, inbox, root, run_twice
):
    deduplicator = intake.Deduplicator(spark, root, table(spark, STAGED, [review(1)]))
    inbox.drop(
        "shopee", review(1), review(2, review_time=None, ingest_ts=INGEST_TS + YEAR)
    )
    run_twice(lambda: deduplicator.start(inbox.raw()), deduplicator.output, "append")
    duplicate = review(3, reviewer_name="buyer 2 ", review_time=None)
    inbox.drop("shopee", duplicate, review(4, ingest_ts=INGEST_TS - YEAR))
    deduplicator.start(inbox.raw()).awaitTermination()
    assert collect_sorted_values(deduplicator.output.read(), "ingest_seq") == [2, 4]


def test_all_available_files_are_processed_in_one_batch(inbox, root):
    inbox.drop("staged")
    for i in range(1, 10_002):
        os.link(inbox.folder / "staged/0.parquet", inbox.folder / f"staged/{i}.parquet")
    batches = []
    fast_listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "20000"
    }
    with overriding(inbox.spark, fast_listing_conf):
        query = for_each_batch(
            inbox.stream("staged"), lambda _, name: batches.append(name), root
        )
        query.awaitTermination()
    assert len(batches) == 1


def test_hourly_counts_are_idempotent_on_replay_and_include_late_files(
    spark, inbox, root, run_twice
):
    monitor = intake.ArrivalMonitor(spark, root)
    inbox.drop("shopee", review(1), review(2, ingest_ts=INGEST_TS + YEAR))
    run_twice(lambda: monitor.start(inbox.raw()), monitor.counts, "replace")
    inbox.drop("shopee", review(3, review_time=None, rating=None))
    monitor.start(inbox.raw()).awaitTermination()
    assert collect_sorted_rows(
        monitor.counts.read().drop("platform", "last_ingest")
    ) == [
        (INGEST_TS, 2, 1, 1, 1),
        (INGEST_TS + YEAR, 1, 0, 1, 0),
    ]


def test_streaming_mart_handles_late_reviews_and_product_renames(
    spark, inbox, root, run_twice
):
    job = StreamingDailyMart(spark, root)
    columns = ["report_date", "product_name", "total_reviews"]
    inbox.drop("staged", review(1))
    run_twice(lambda: job.start(inbox.stream("staged")), job.mart.table, "append")
    assert collect_sorted_rows(job.mart.by_name(), *columns) == [
        (REVIEW_TIME.date(), "gel", 1)
    ]

    inbox.drop(
        "staged",
        review(2, product_name="new"),
        review(3, review_time=REVIEW_TIME - YEAR),
    )
    query = job.start(inbox.stream("staged"), every=timedelta(milliseconds=100))
    query.processAllAvailable()
    query.stop()
    expected = [((REVIEW_TIME - YEAR).date(), "new", 1), (REVIEW_TIME.date(), "new", 2)]
    assert collect_sorted_rows(job.mart.by_name(), *columns) == expected


def test_late_event_merges_two_incidents(spark, inbox, root, run_twice):
    def make_complaints(*hours):
        overrides = {"comment": "a fake!", "sentiment_label": "negative"}
        return [
            review(hour, review_time=REVIEW_TIME + hour * HOUR, **overrides)
            for hour in hours
        ]

    tracker = IncidentTracker(spark, root)
    inbox.drop("staged", *make_complaints(0, 24, 72, 73, 98))
    tracker.start(inbox.stream("staged")).awaitTermination()
    assert collect_sorted_values(tracker.read(), "hits") == [2, 2]

    inbox.drop("staged", *make_complaints(48, 1))
    run_twice(lambda: tracker.start(inbox.stream("staged")), tracker.table, "append")
    assert collect_sorted_rows(tracker.read()) == [
        ("shopee", 1, REVIEW_TIME, REVIEW_TIME + 73 * HOUR, 6)
    ]
    assert (
        sum(
            collect_sorted_values(
                tracker.table.read(tracker.table.current()[1:]), "hits"
            )
        )
        == 2
    )


def test_requests_resolve_exactly_once_when_either_stream_lags(
    spark, inbox, root, run_twice
):
    def make_request(request_id, minute):
        return {
            "request_id": request_id,
            "line_no": 1,
            "sent_at": INGEST_TS + minute * MINUTE,
        }

    def make_response(response_id, request_id, minute):
        fields = {"response": "positive", "received_at": INGEST_TS + minute * MINUTE}
        return {"response_id": response_id, "request_id": request_id, **fields}

    def start_query():
        return monitor.start(inbox.stream("requests"), inbox.stream("responses"))

    def read_outcomes():
        return collect_sorted_rows(monitor.outcomes.read(), "request_id", "response_id")

    monitor = TimeoutMonitor(spark, root)
    inbox.drop("requests", make_request(1, 0), make_request(2, 1), make_request(3, 60))
    inbox.drop("responses", make_response(11, 1, 5))
    start_query().awaitTermination()
    assert read_outcomes() == []

    inbox.drop(
        "responses",
        make_response(10, 1, 5),
        make_response(20, 2, 7),
        make_response(40, 4, 121),
        make_response(90, 9, 300),
    )
    run_twice(start_query, monitor.outcomes, "append")
    assert read_outcomes() == [(1, 10), (2, None), (3, None)]
    assert collect_sorted_values(monitor.waiting.read(), "response_id") == [40, 90]

    inbox.drop("requests", make_request(4, 120), make_request(5, 299))
    start_query().awaitTermination()
    for _ in range(2):
        monitor.close()
    assert read_outcomes() == [(1, 10), (2, None), (3, None), (4, 40), (5, None)]


def test_warehouse_refreshes_only_when_new_files_arrive(spark, inbox, lake, run_twice):
    def start_query():
        return intake.start_refresh_stream(lake, inbox.raw())

    inbox.drop(
        "shopee",
        review(9, reviewer_name="buyer 1", rating=2, ingest_ts=INGEST_TS + HOUR),
    )
    inbox.drop("shopee", review(1), review(2, comment=None))
    run_twice(start_query, lake.processed, "append")
    inbox.drop("shopee", review(3, reviewer_name="buyer 1"), review(4, rating=1))
    start_query().awaitTermination()
    mart_df = lake.warehouse.read("mart_rating_distribution")
    assert collect_sorted_rows(mart_df, "rating", "review_count") == [(1, 1), (5, 1)]
    assert collect_sorted_values(lake.quarantine.read(), "ingest_seq") == [2]
    assert collect_sorted_values(lake.run_log.read(), "status") == ["passed", "passed"]

    files_before = list_files(lake.root)
    start_query().awaitTermination()
    assert list_files(lake.root) == files_before
