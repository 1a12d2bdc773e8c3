"""Incremental models that process new reviews without rescanning earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.times import day_of, month_of
from reviewlake.operators.merging import INSERTED, UNCHANGED, UPDATED, pair_versions
from reviewlake.schemas import PRODUCT_KEY, STAGED, conform_to_schema, empty_dataframe
from reviewlake.sources.tables import APPEND, MAX_UNMERGED_LOADS, LakeTable
from reviewlake.warehouse.figures import (
    PRODUCT_ATTRIBUTES,
    aggregate_metrics,
    compute_product_review_metrics,
    sentiment_measures,
)
from reviewlake.warehouse.marts import daily_sentiment
from reviewlake.warehouse.models import filter_valid_reviews


class DailyMart:
    """Metrics per product and review date, partitioned by month. Late reviews update past dates."""

    _GRAIN = (*PRODUCT_KEY, "review_date", "review_month")

    def __init__(self, spark: SparkSession, path: str):
        schema = self._summarize(empty_dataframe(spark, STAGED)).schema
        self.table = LakeTable(spark, path, schema, partition_by=["review_month"])

    def rebuild(self, staged_df: DataFrame) -> None:
        """Fully rebuild the mart from staged rows."""
        self.table.replace(self._summarize(staged_df))

    def upsert(self, staged_df: DataFrame, batch: str) -> None:
        """Idempotently upsert a batch of newly staged rows, rewriting only the affected months."""
        self.table.upsert(
            self._summarize(staged_df),
            lambda existing_df, updates_df: aggregate_metrics(
                existing_df.unionByName(updates_df), self._GRAIN
            ),
            batch,
        )

    def append(
        self, staged_df: DataFrame, batch: str, max_loads: int = MAX_UNMERGED_LOADS
    ) -> None:
        """Idempotently append a batch's partial aggregates, to be merged on read.

        The cost depends only on the batch size, which suits frequent small batches. The table is
        compacted once it exceeds ``max_loads`` loads.
        """
        self.table.append(self._summarize(staged_df), batch)
        self.table.compact(lambda df: aggregate_metrics(df, self._GRAIN), max_loads)

    def by_item(self) -> DataFrame:
        """Return measures per date and product, with the ingestion date of their last change."""
        loads = self.table.current()
        daily_df = self.table.read(loads)
        if any(load.kind == APPEND for load in loads):
            daily_df = aggregate_metrics(daily_df, self._GRAIN)
        return daily_df.select(
            F.col("review_date").alias("report_date"),
            "platform",
            "item_id",
            *sentiment_measures(),
            day_of("last_arrival").alias("last_changed_on"),
        )

    def by_name(self) -> DataFrame:
        """Return the daily mart. Product names are resolved on read, so renames need no rewrite."""
        return daily_sentiment(self.table.read())

    def _summarize(self, staged_df: DataFrame) -> DataFrame:
        metrics_df = compute_product_review_metrics(
            filter_valid_reviews(staged_df), "product_name"
        )
        daily_df = aggregate_metrics(metrics_df, [*PRODUCT_KEY, "review_date"])
        return daily_df.withColumn("review_month", month_of("review_date"))


class ProductDimension:
    """A product dimension that tracks recency so late reviews cannot overwrite newer attributes.

    Each merge appends versions only for the products in its batch. Versions are resolved on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = LakeTable(
            spark,
            path,
            _build_product_versions(empty_dataframe(spark, STAGED), 0).schema,
        )

    def rebuild(self, reviews: DataFrame) -> None:
        """Fully rebuild the dimension from cleaned or staged ``reviews``."""
        self.table.replace(_build_product_versions(reviews, 0))

    def merge(
        self, reviews: DataFrame, batch: str, max_loads: int = MAX_UNMERGED_LOADS
    ) -> None:
        """Idempotently merge a batch of reviews, with the same result as a full rebuild."""
        if not self.table.has(batch):
            self.table.compact(_merged, max_loads)
            self.table.append(
                _build_product_versions(reviews, len(self.table.history())), batch
            )

    def read(self, batch: str) -> DataFrame:
        """Return all products, with the ``action`` taken by ``batch`` if it is the latest merge."""
        loads = self.table.current()
        previous_loads = loads[:-1] if loads and loads[-1].batch == batch else loads
        before_df, after_df = (
            _select_dimension_columns(_merged(self.table.read(snapshot)))
            for snapshot in (previous_loads, loads)
        )
        old, new = F.col("old"), F.col("new")
        action = (
            F.when(old.isNull(), INSERTED)
            .when(old != new, UPDATED)
            .otherwise(UNCHANGED)
        )
        paired_df = pair_versions(before_df, after_df, PRODUCT_KEY)
        return paired_df.select("platform", "item_id", "new.*", action.alias("action"))


def _build_product_versions(reviews: DataFrame, merge_no: int) -> DataFrame:
    metrics_df = compute_product_review_metrics(
        conform_to_schema(filter_valid_reviews(reviews), STAGED), *PRODUCT_ATTRIBUTES
    )
    return aggregate_metrics(metrics_df, PRODUCT_KEY).select(
        *PRODUCT_KEY,
        "latest",
        "first_date",
        "last_date",
        F.lit(merge_no).alias("merge_no"),
    )


def _merged(versions_df: DataFrame) -> DataFrame:
    """Return one row per product, using its latest review and breaking ties by the latest merge."""
    recency = F.struct(F.col("latest").dropFields(*PRODUCT_ATTRIBUTES), "merge_no")
    return versions_df.groupBy(*PRODUCT_KEY).agg(
        F.max_by("latest", recency).alias("latest"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("merge_no").alias("merge_no"),
    )


def _select_dimension_columns(products: DataFrame) -> DataFrame:
    return products.select(
        *PRODUCT_KEY,
        *[f"latest.{name}" for name in PRODUCT_ATTRIBUTES],
        F.col("first_date").alias("first_seen_date"),
        F.col("last_date").alias("last_seen_date"),
    )
