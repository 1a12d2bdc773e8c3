"""Streaming jobs over labelled reviews: the daily mart and counterfeit incidents.

A review fetched today can be a year old, so these jobs have no watermark. Aggregates are stored in
lake tables because streaming state could never be evicted without one.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.functions.times import interval, period_number
from reviewlake.insights.complaints import filter_counterfeit_reports
from reviewlake.schemas import BIGINT, PRODUCT_KEY, TEXT, TIMESTAMP, build_schema
from reviewlake.sources.tables import MAX_UNMERGED_LOADS, LakeTable
from reviewlake.streaming.core import for_each_batch
from reviewlake.warehouse.incremental import DailyMart
from reviewlake.warehouse.models import filter_valid_reviews

INCIDENT_GAP = timedelta(hours=24)

INCIDENTS = build_schema(
    platform=TEXT,
    item_id=BIGINT,
    started_at=TIMESTAMP,
    last_hit_at=TIMESTAMP,
    hits=BIGINT,
)


class StreamingDailyMart:
    """Incrementally updates ``mart`` from a stream of staged reviews."""

    def __init__(self, spark: SparkSession, root: str):
        self.progress = f"{root}/_progress"
        self.mart = DailyMart(spark, f"{root}/daily_mart")

    def start(
        self, staged_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of staged reviews."""
        return for_each_batch(staged_df, self.mart.append, self.progress, every)


class IncidentTracker:
    """Sessionizes each product's counterfeit reports into incidents, with session gap ``gap``.

    Each micro-batch appends only its own partial sessions. Sessions that overlap or are at most
    ``gap`` apart are merged on read.
    """

    def __init__(self, spark: SparkSession, root: str, gap: timedelta = INCIDENT_GAP):
        self.progress = f"{root}/_progress"
        self.table = LakeTable(spark, f"{root}/incidents", INCIDENTS)
        self.gap = gap

    def start(
        self, staged_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of staged reviews."""
        return for_each_batch(staged_df, self._track, self.progress, every)

    def read(self, min_hits: int = 2) -> DataFrame:
        """Return the incidents with at least ``min_hits`` reports.

        Smaller incidents are still stored, as late-arriving reports can extend them.
        """
        return self._join_spans(self.table.read()).filter(F.col("hits") >= min_hits)

    def _track(self, staged_df: DataFrame, batch: str) -> None:
        # Reports in the same gap-sized time bucket always belong to one incident, so they can be
        # pre-aggregated before the shuffle, however many a product receives.
        sessions_df = (
            filter_counterfeit_reports(
                filter_valid_reviews(staged_df).filter(F.isnotnull("review_time"))
            )
            .groupBy(*PRODUCT_KEY, period_number("review_time", self.gap))
            .agg(
                F.min("review_time").alias("started_at"),
                F.max("review_time").alias("last_hit_at"),
                F.count("*").alias("hits"),
            )
        )
        self.table.append(sessions_df, batch)
        self.table.compact(self._join_spans, MAX_UNMERGED_LOADS)

    def _join_spans(self, sessions_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*PRODUCT_KEY).orderBy("started_at")
        prev_max_end = F.max("last_hit_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions_df.withColumn(
                "opens", F.col("started_at") > prev_max_end + interval(self.gap)
            )
            .withColumn("incident", F.count_if("opens").over(window))
            .groupBy(*PRODUCT_KEY, "incident")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("last_hit_at").alias("last_hit_at"),
                F.sum("hits").alias("hits"),
            )
            .select(INCIDENTS.names)
        )
