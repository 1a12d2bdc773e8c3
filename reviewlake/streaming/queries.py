"""Streaming queries over a dataset directory.

Each query replays its input tables as batches of files, restarts the streaming job between
batches, and returns the final stored output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.dataset import read_raw_sources, read_table
from reviewlake.plans.lakehouse import create_scratch_lakehouse
from reviewlake.schemas import LABEL_REQUESTS, LABEL_RESPONSES, STAGED
from reviewlake.session import scratch_folder
from reviewlake.streaming.core import watch, read_raw_stream
from reviewlake.streaming.intake import (
    ArrivalMonitor,
    Deduplicator,
    ReviewRouter,
    start_refresh_stream,
)
from reviewlake.streaming.replay import replay
from reviewlake.streaming.sentiment import IncidentTracker, StreamingDailyMart
from reviewlake.streaming.timeouts import TimeoutMonitor

StreamStarter = Callable[[DataFrame], StreamingQuery]

_REVIEW_COLUMNS = ("item_id", "reviewer_name", "review_time")


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row after cleaning, with its routing destination."""
    router = ReviewRouter(spark, scratch_folder(spark, "router"))
    _replay_raw(spark, data_dir, router.start)
    routing_cols = ["destination", F.array_join("reasons", ",").alias("reasons")]
    return router.read().select(
        "platform",
        "ingest_seq",
        *_REVIEW_COLUMNS,
        "rating",
        "comment",
        "year_month",
        *routing_cols,
    )


def stream_dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated valid reviews, excluding those already staged."""
    staged_df = read_table(spark, data_dir, "staged_reviews")
    deduplicator = Deduplicator(spark, scratch_folder(spark, "deduplicator"), staged_df)
    _replay_raw(spark, data_dir, deduplicator.start)
    deduped_df = deduplicator.output.read()
    return deduped_df.select(
        "platform", *_REVIEW_COLUMNS, "ingest_seq", "rating", "comment"
    )


def stream_arrival_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of ingested, rejected and late raw rows."""
    monitor = ArrivalMonitor(spark, scratch_folder(spark, "arrival_monitor"))
    _replay_raw(spark, data_dir, monitor.start)
    return monitor.counts.read()


def refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse as raw files arrive and return the rating distribution mart."""
    lake = create_scratch_lakehouse(spark)
    _replay_raw(spark, data_dir, lambda raw_df: start_refresh_stream(lake, raw_df))
    return lake.warehouse.tables["mart_rating_distribution"].read()


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sentiment mart, updated incrementally with each micro-batch."""
    streaming_mart = StreamingDailyMart(spark, scratch_folder(spark, "daily_mart"))
    _replay_staged(spark, data_dir, streaming_mart.start)
    return streaming_mart.mart.by_name()


def stream_counterfeit_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's counterfeit reports, sessionized into incidents."""
    tracker = IncidentTracker(spark, scratch_folder(spark, "incidents"))
    _replay_staged(spark, data_dir, tracker.start)
    return tracker.read()


def stream_label_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model request with its first successful on-time response, or as timed out."""
    monitor = TimeoutMonitor(spark, scratch_folder(spark, "timeouts"))
    tables = {
        "requests": (read_table(spark, data_dir, "label_requests"), "sent_at"),
        "responses": (read_table(spark, data_dir, "label_responses"), "received_at"),
    }

    def start_query(input_dir: str) -> StreamingQuery:
        requests = watch(spark, f"{input_dir}/requests", LABEL_REQUESTS)
        return monitor.start(
            requests, watch(spark, f"{input_dir}/responses", LABEL_RESPONSES)
        )

    replay(tables, start_query)
    monitor.close()
    return monitor.outcomes.read()


def _replay_raw(spark: SparkSession, data_dir: str, start_query: StreamStarter) -> None:
    tables = {
        name: (df, "ingest_ts")
        for name, df in read_raw_sources(spark, data_dir).items()
    }
    replay(tables, lambda input_dir: start_query(read_raw_stream(spark, input_dir)))


def _replay_staged(
    spark: SparkSession, data_dir: str, start_query: StreamStarter
) -> None:
    tables = {"staged": (read_table(spark, data_dir, "staged_reviews"), "ingest_ts")}
    replay(
        tables,
        lambda input_dir: start_query(watch(spark, f"{input_dir}/staged", STAGED)),
    )
