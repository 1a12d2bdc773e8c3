"""Build the materialized models from staging, by full refresh or incrementally.

Metrics per product and day are appended, as are fact rows unless labels change. All other tables
are rewritten only in the affected buckets and months. Every table records the last staging version
it processed, so an interrupted build can safely be rerun.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.operators.merging import apply_changes
from reviewlake.schemas import PRODUCT_KEY, STAGED, empty_dataframe
from reviewlake.session import run_concurrently
from reviewlake.sources.tables import (
    MAX_UNMERGED_LOADS,
    LakeTable,
    new_version_batch_name,
)
from reviewlake.warehouse import marts, models
from reviewlake.warehouse.figures import (
    PRODUCT_ATTRIBUTES,
    aggregate_metrics,
    with_review_metrics,
    apply_weights,
    with_latest_attributes,
)

NUM_BUCKETS = 8

_PRODUCT_DAY_KEY = (*PRODUCT_KEY, "review_date")
_PRODUCT_NAME_MARTS = {
    "mart_product_summary": marts.product_summary,
    "mart_rating_distribution": marts.rating_distribution,
}


@dataclass(frozen=True)
class StagingSource:
    """Staged ``rows`` at a ``version``, with a change feed such as ``Staging.changed_since``."""

    rows: DataFrame
    version: int
    changed_since: Callable[[int], DataFrame | None]

    def rebuilds(self, table: LakeTable) -> bool:
        """Return whether ``feed`` must fully rebuild ``table``."""
        return self.changed_since(table.source_version()) is None

    def feed(
        self,
        table: LakeTable,
        build_full: Callable[[DataFrame], DataFrame],
        apply_incremental: Callable[[DataFrame, str], None],
    ) -> None:
        """Update ``table`` with ``apply_incremental(changes_df, batch)``.

        If the change feed is unavailable, overwrite it with ``build_full(reviews)`` instead.
        """
        last_version = table.source_version()
        batch = new_version_batch_name(self.version)
        changes_df = self.changed_since(last_version)
        if changes_df is None:
            table.replace(build_full(models.filter_valid_reviews(self.rows)), batch)
        elif last_version < self.version:
            apply_incremental(models.filter_valid_reviews(changes_df), batch)


class ModelStore:
    """Manages the model ``tables`` under ``root``. Rebuild them after changing ``num_buckets``."""

    def __init__(self, spark: SparkSession, root: str, num_buckets: int = NUM_BUCKETS):
        self.spark = spark
        self.root = root
        self._by_product = {
            "bucket": f"pmod(xxhash64(item_id, platform), {num_buckets})"
        }
        by_name = {"bucket": f"pmod(xxhash64(product_name), {num_buckets})"}
        by_month = {"month": "date_format(report_date, 'yyyy-MM')"}
        by_review_month = {"month": "date_format(date(review_time), 'yyyy-MM')"}
        layouts = {
            "dim_product": (schemas.DIM_PRODUCT, self._by_product),
            "fact_reviews": (
                schemas.FACT_REVIEWS,
                by_review_month,
                ("review_date", "item_id"),
            ),
            "mart_daily_sentiment": (
                schemas.MART_DAILY_SENTIMENT,
                by_month,
                ("report_date",),
            ),
            "mart_product_summary": (schemas.MART_PRODUCT_SUMMARY, by_name),
            "mart_rating_distribution": (schemas.MART_RATING_DISTRIBUTION, by_name),
        }
        self.tables = {
            name: LakeTable(
                spark, f"{root}/{name}", *layout, bulk=name == "fact_reviews"
            )
            for name, layout in layouts.items()
        }

    @cached_property
    def product_days(self) -> LakeTable:
        """Review metrics per product and review date, with one row per uncompacted load."""
        schema = _aggregate_by_product_day(empty_dataframe(self.spark, STAGED)).schema
        return LakeTable(
            self.spark, f"{self.root}/product_days", schema, sort_by=["review_date"]
        )

    @cached_property
    def products(self) -> LakeTable:
        """Review metrics per product."""
        schema = aggregate_metrics(
            empty_dataframe(self.spark, self.product_days.schema), PRODUCT_KEY
        ).schema
        return LakeTable(self.spark, f"{self.root}/products", schema, self._by_product)

    def build(self, source: StagingSource) -> None:
        """Update every table to the version of ``source``."""
        run_concurrently(
            self.spark,
            partial(self._build_fact, source),
            partial(self._build_summaries, source),
        )

    def _build_fact(self, source: StagingSource) -> None:
        def apply_incremental(changes_df: DataFrame, batch: str) -> None:
            facts_df = models.review_facts(changes_df, "weight")
            if changes_df.filter("weight <> 1").isEmpty():
                table.append(facts_df, batch)
            else:
                table.upsert(facts_df, apply_changes, batch)

        table = self.tables["fact_reviews"]
        source.feed(table, models.review_facts, apply_incremental)

    def _build_summaries(self, source: StagingSource) -> None:
        def append_daily_metrics(reviews: DataFrame, batch: str) -> None:
            daily_table.append(_aggregate_by_product_day(reviews), batch)

        daily_table = self.product_days
        build_daily_mart = partial(self._build_daily_mart, source)
        source.feed(daily_table, _aggregate_by_product_day, append_daily_metrics)
        daily_table.compact(
            lambda df: aggregate_metrics(df, _PRODUCT_DAY_KEY), MAX_UNMERGED_LOADS
        )
        # The daily mart only needs to wait for updated product names in an incremental build.
        if source.rebuilds(self.tables["mart_daily_sentiment"]):
            run_concurrently(
                self.spark, partial(self._build_products, source), build_daily_mart
            )
        else:
            self._build_products(source, build_daily_mart)
        for table in (self.products, *self.tables.values()):
            if table is not self.tables["fact_reviews"]:
                table.compact(max_loads=MAX_UNMERGED_LOADS)

    def _build_products(
        self, source: StagingSource, *downstream_tasks: Callable[[], None]
    ) -> None:
        """Build the product metrics, then run their dependent models and ``downstream_tasks``."""

        def merge_metrics(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return aggregate_metrics(existing_df.unionByName(updates_df), PRODUCT_KEY)

        def upsert_metrics(reviews: DataFrame, batch: str) -> None:
            self.products.upsert(
                aggregate_metrics(_compute_weighted_metrics(reviews), PRODUCT_KEY),
                merge_metrics,
                batch,
            )

        source.feed(
            self.products,
            lambda _: aggregate_metrics(self.product_days.read(), PRODUCT_KEY),
            upsert_metrics,
        )
        run_concurrently(
            self.spark,
            partial(self._build_dimension, source),
            *[
                partial(self._build_name_mart, source, model)
                for model in _PRODUCT_NAME_MARTS
            ],
            *downstream_tasks,
        )

    def _build_dimension(self, source: StagingSource) -> None:
        def overwrite_partitions(reviews: DataFrame, batch: str) -> None:
            buckets = table.partitions_of(_compute_weighted_metrics(reviews))
            table.patch(
                models.build_product_dimension(self.products.read(None, buckets)),
                buckets,
                batch,
            )

        table = self.tables["dim_product"]
        source.feed(
            table,
            lambda _: models.build_product_dimension(self.products.read()),
            overwrite_partitions,
        )

    def _build_name_mart(self, source: StagingSource, model: str) -> None:
        """Build a mart keyed by product name, updating the buckets of both old and new names."""

        def overwrite_partitions(reviews: DataFrame, batch: str) -> None:
            old_names_df, new_names_df = self._names_around(reviews, table)
            buckets = table.partitions_of(old_names_df.union(new_names_df))
            affected_df = _with_product_name(self.products.read()).filter(
                table.partition().isin(sorted(buckets))
            )
            table.patch(build_mart(affected_df.drop("product_name")), buckets, batch)

        table = self.tables[model]
        build_mart = _PRODUCT_NAME_MARTS[model]
        source.feed(
            table, lambda _: build_mart(self.products.read()), overwrite_partitions
        )

    def _build_daily_mart(self, source: StagingSource) -> None:
        """Build the daily mart, updating months with changed reviews or renamed products."""

        def overwrite_partitions(reviews: DataFrame, batch: str) -> None:
            old_names_df, new_names_df = self._names_around(reviews, table)
            daily_df = self.product_days.read().withColumn(
                "report_date", F.col("review_date")
            )
            renamed_df = daily_df.join(
                new_names_df.subtract(old_names_df), list(PRODUCT_KEY), "left_semi"
            )
            dates_df = renamed_df.select("report_date").union(
                reviews.select("review_date")
            )
            latest_df = self.products.read().select(*PRODUCT_KEY, "latest")
            affected_df = daily_df.filter(_build_month_filter(dates_df)).drop("latest")
            table.patch(
                marts.daily_sentiment(affected_df.join(latest_df, list(PRODUCT_KEY))),
                (),
                batch,
            )

        table = self.tables["mart_daily_sentiment"]
        source.feed(
            table,
            lambda _: marts.daily_sentiment(self.product_days.read()),
            overwrite_partitions,
        )

    def _names_around(self, reviews: DataFrame, table: LakeTable) -> list[DataFrame]:
        """Return the reviewed products' names at ``table``'s source version and at the latest."""
        affected_keys_df = (
            _compute_weighted_metrics(reviews).select(*PRODUCT_KEY).distinct()
        )
        buckets = self.products.partitions_of(affected_keys_df)
        return [
            _with_product_name(
                self.products.read(self.products.current(as_of), buckets)
            )
            .join(affected_keys_df, list(PRODUCT_KEY), "left_semi")
            .select(*PRODUCT_KEY, "product_name")
            for as_of in (table.source_version(), None)
        ]


def _compute_weighted_metrics(reviews: DataFrame) -> DataFrame:
    metrics_df = with_review_metrics(
        reviews.filter("item_id IS NOT NULL"), PRODUCT_ATTRIBUTES
    )
    return apply_weights(metrics_df) if "weight" in reviews.columns else metrics_df


def _aggregate_by_product_day(reviews: DataFrame) -> DataFrame:
    return aggregate_metrics(_compute_weighted_metrics(reviews), _PRODUCT_DAY_KEY)


def _with_product_name(products: DataFrame) -> DataFrame:
    return with_latest_attributes(products, "product_name")


def _build_month_filter(dates_df: DataFrame) -> str:
    """Build a pushdown predicate on ``review_date`` that selects the months in ``dates_df``."""
    month_start = F.trunc("report_date", "month")
    bounds = [day.cast("string") for day in (month_start, F.last_day(month_start))]
    months = dates_df.select(bounds).distinct().collect()
    ranges = [
        f"BETWEEN '{start}' AND '{end}'" if start else "IS NULL"
        for start, end in months
    ]
    return " OR ".join(f"review_date {condition}" for condition in ranges) or "false"
