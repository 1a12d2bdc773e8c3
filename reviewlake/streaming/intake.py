"""Streaming jobs over raw reviews: routing, deduplication, ingest metrics and model refresh."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.cleaning.dedup import (
    deduplicate_reviews,
    build_month_range_predicate,
    new_reviews,
)
from reviewlake.cleaning.reviews import (
    clean_reviews,
    filter_valid_rows,
    passes_quality_rules,
    split_by_quality,
)
from reviewlake.functions.times import hour_of, interval
from reviewlake.plans.lakehouse import Lakehouse
from reviewlake.plans.process import append_new_reviews
from reviewlake.plans.run import MODEL, PipelineRun
from reviewlake.schemas import (
    BIGINT,
    CLEANED,
    QUARANTINED,
    REVIEW_KEY,
    ROW_KEY,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from reviewlake.sentiment.labellers import Labeller, all_neutral
from reviewlake.session import checkpoint, run_concurrently, overriding
from reviewlake.sources.arrivals import IngestDateTable
from reviewlake.sources.bulk import materialize_or_checkpoint, materialize_if_bulk
from reviewlake.sources.tables import LakeTable
from reviewlake.streaming.core import for_each_batch

LATE_AFTER = timedelta(hours=24)
STATE_PARTITIONS = 8

ARRIVAL_COUNTS = build_schema(
    platform=TEXT,
    hour_start=TIMESTAMP,
    rows_arrived=BIGINT,
    rejected=BIGINT,
    late=BIGINT,
    undated=BIGINT,
    last_ingest=TIMESTAMP,
)


class ReviewRouter:
    """Cleans raw rows and routes each exactly once to ``accepted`` or ``quarantine``."""

    def __init__(self, spark: SparkSession, root: str):
        self.progress = f"{root}/_progress"
        self.accepted = LakeTable(
            spark, f"{root}/accepted", CLEANED, ["platform", "year_month"]
        )
        self.quarantine = IngestDateTable(
            spark, f"{root}/quarantine_reviews", QUARANTINED, ROW_KEY
        )

    def start(
        self, raw_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw reviews."""
        return for_each_batch(clean_reviews(raw_df), self._route, self.progress, every)

    def read(self) -> DataFrame:
        """Return the union of both outputs, with a ``destination`` column."""
        accepted_df = self.accepted.read().withColumn("destination", F.lit("accepted"))
        rejected_df = self.quarantine.read().withColumn(
            "destination", F.lit("quarantine")
        )
        return accepted_df.unionByName(rejected_df, allowMissingColumns=True)

    def _route(self, cleaned_df: DataFrame, batch: str) -> None:
        valid_df, rejected_df = split_by_quality(cleaned_df)
        run_concurrently(
            cleaned_df.sparkSession,
            lambda: self.accepted.append(valid_df, batch),
            lambda: self.quarantine.add(rejected_df),
        )


class Deduplicator:
    """Appends valid, deduplicated reviews that are not already in ``loaded`` to ``output``.

    Duplicates can arrive years apart, beyond any practical watermark. To avoid keeping every key in
    streaming state, each batch is checked against the stored keys for its review months.
    """

    def __init__(self, spark: SparkSession, root: str, loaded: DataFrame):
        self.progress = f"{root}/_progress"
        self.output = LakeTable(
            spark, f"{root}/new_reviews", CLEANED, ["platform", "year_month"]
        )
        self.loaded = loaded.select(*REVIEW_KEY)

    def start(
        self, raw_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw reviews."""
        return for_each_batch(
            filter_valid_rows(clean_reviews(raw_df)),
            self._pass_on,
            self.progress,
            every,
        )

    def _pass_on(self, valid_df: DataFrame, batch: str) -> None:
        reviews = checkpoint(deduplicate_reviews(valid_df))
        emitted_df = self.output.read(partitions=self.output.partitions_of(reviews))
        loaded_keys = self.loaded.filter(build_month_range_predicate(reviews))
        self.output.append(
            new_reviews(reviews, loaded_keys.union(emitted_df.select(*REVIEW_KEY))),
            batch,
        )


class ArrivalMonitor:
    """Maintains ``counts`` of ingested, rejected and late rows per platform and hour.

    State is only one row per platform and hour, so no watermark is needed and late data is kept.
    """

    def __init__(
        self, spark: SparkSession, root: str, late_after: timedelta = LATE_AFTER
    ):
        self.progress = f"{root}/_progress"
        self.counts = LakeTable(spark, f"{root}/arrival_counts", ARRIVAL_COUNTS)
        self.late_after = late_after

    def start(
        self, raw_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw reviews."""
        is_late = F.col("review_time") < F.col("ingest_ts") - interval(self.late_after)
        hourly_counts = (
            clean_reviews(raw_df)
            .groupBy("platform", hour_of("ingest_ts").alias("hour_start"))
            .agg(
                F.count("*").alias("rows_arrived"),
                F.count_if(~passes_quality_rules()).alias("rejected"),
                F.count_if(is_late).alias("late"),
                F.count_if(F.isnull("review_time")).alias("undated"),
                F.max("ingest_ts").alias("last_ingest"),
            )
        )
        # A query's config is fixed at startup, and it writes files for every state partition.
        with overriding(
            raw_df.sparkSession, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
        ):
            return for_each_batch(
                hourly_counts, self._publish, self.progress, every, "complete"
            )

    def _publish(self, hourly_counts: DataFrame, batch: str) -> None:
        # Write replayed batches too: Spark only commits state for a batch that is consumed.
        self.counts.replace(hourly_counts.hint("rebalance"))


def start_refresh_stream(
    lake: Lakehouse,
    raw_df: DataFrame,
    labeller: Labeller = all_neutral,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Load each micro-batch's new reviews, refresh the models and log the assertion results."""

    def load_reviews(valid_df: DataFrame, batch: str) -> None:
        valid_df = materialize_if_bulk(valid_df)
        append_new_reviews(
            lake,
            materialize_or_checkpoint(deduplicate_reviews(valid_df), valid_df),
            labeller,
            batch,
        )

    def process_batch(cleaned_df: DataFrame, batch: str) -> None:
        valid_df, rejected_df = split_by_quality(cleaned_df)
        run_concurrently(
            lake.spark,
            lambda: load_reviews(valid_df, batch),
            lambda: lake.quarantine.add(rejected_df),
        )
        PipelineRun(lake, name=batch).execute(MODEL)

    return for_each_batch(
        clean_reviews(raw_df), process_batch, f"{lake.root}/_progress", every
    )
