"""Build the six warehouse models and publish them for SQL users and dashboards."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reviewlake.cleaning.dedup import build_month_range_predicate
from reviewlake.operators.joins import prune_to_keys
from reviewlake.schemas import STAGED, STAGING
from reviewlake.sources import catalog, files
from reviewlake.sources.staging import Staging
from reviewlake.sources.tables import LakeTable
from reviewlake.warehouse import assertions, models
from reviewlake.warehouse.assertions import WAREHOUSE_CHECKS, Unique, findings
from reviewlake.warehouse.building import NUM_BUCKETS, ModelStore, StagingSource

# Maps each model to its layer and the SQL expression that counts its underlying reviews.
MODELS = {
    "stg_reviews": ("staging", "count(*)"),
    "dim_product": ("warehouse", "CAST(NULL AS BIGINT)"),
    "fact_reviews": ("warehouse", "count(*)"),
    "mart_daily_sentiment": ("marts", "coalesce(sum(total_reviews), 0)"),
    "mart_product_summary": ("marts", "coalesce(sum(total_reviews), 0)"),
    "mart_rating_distribution": ("marts", "coalesce(sum(review_count), 0)"),
}

_REVIEW_GRAIN_MODELS = ("stg_reviews", "fact_reviews")


class Warehouse:
    """Models stored under ``root`` and registered as ``<prefix><layer>.<model>`` in the catalog.

    Catalog entries are updated only after all models are built, so after a failure they still
    point to the last complete build.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        num_buckets: int = NUM_BUCKETS,
    ):
        if not f"{prefix}staging".isidentifier():
            raise ValueError(f"A namespace cannot start with {prefix!r}")
        self.spark = spark
        self.root = root
        self.prefix = prefix
        self.store = ModelStore(spark, root, num_buckets)
        self.tables = self.store.tables
        self.reports = LakeTable(spark, f"{root}/quality_report", assertions.REPORT)
        self.findings = LakeTable(spark, f"{root}/review_findings", assertions.FINDINGS)

    def name(self, model: str) -> str:
        """Return the model's qualified name in the catalog."""
        layer, _ = MODELS[model]
        return f"{self.prefix}{layer}.{model}"

    def read(self, model: str) -> DataFrame:
        """Read a published model from the catalog."""
        return self.spark.table(self.name(model))

    def rebuild(self, locations: Mapping[str, str], version: int = 0) -> None:
        """Rebuild all models from the staged rows in ``locations``, a map of table names to paths."""
        self.store.build(
            StagingSource(
                self._staged(locations), version, changed_since=lambda _: None
            )
        )
        self.publish(locations)

    def refresh(self, staging: Staging) -> None:
        """Refresh the models from ``staging``, reading only new rows if its changes are append-only."""
        self.store.build(self._source(staging))
        self.publish(staging.locations())

    def publish(self, locations: Mapping[str, str]) -> None:
        """Register the built tables and the staging view over ``locations`` in the session catalog."""
        if not (locations and all(table.current() for table in self.tables.values())):
            raise FileNotFoundError(f"No models have been built under {self.root} yet")
        for layer in {layer for layer, _ in MODELS.values()}:
            catalog.create_namespace(
                self.spark, self.prefix + layer, f"{self.root}/{layer}.db"
            )
        sources = {
            f"{self.prefix}staging.{name}": path for name, path in locations.items()
        }
        for name, path in sources.items():
            catalog.publish_table(self.spark, name, STAGING, path)
        view_sql = " UNION ALL ".join(map(models.staging_view_sql, sources))
        catalog.publish_view(self.spark, self.name("stg_reviews"), view_sql)
        for model, table in self.tables.items():
            catalog.publish_table(
                self.spark, self.name(model), table.schema, table.location()
            )

    def check(self) -> bool:
        """Run all assertions on the published models, save the report and return whether all passed."""
        return self._report(findings(self._checked_models()))

    def check_new(self, staging: Staging) -> bool:
        """Run ``check`` incrementally after a ``refresh``, validating only unchecked reviews.

        Findings for earlier reviews are retained. Duplicate keys can only occur within the same
        period. If reviews were updated in place, all reviews are rescanned.
        """
        published_models = self._checked_models()
        review_checks = {
            check for check in WAREHOUSE_CHECKS if check.table in _REVIEW_GRAIN_MODELS
        }
        uniqueness_checks = {
            check for check in review_checks if isinstance(check, Unique)
        }

        def check_all_reviews(_: DataFrame) -> DataFrame:
            return findings(published_models, review_checks)

        def check_new_reviews(reviews: DataFrame) -> DataFrame:
            facts_df = models.review_facts(reviews)
            batch_models = published_models | dict(
                zip(_REVIEW_GRAIN_MODELS, [reviews, facts_df])
            )
            candidates_df = published_models["fact_reviews"].filter(
                build_month_range_predicate(facts_df)
            )
            pruned_models = {
                "fact_reviews": prune_to_keys(candidates_df, facts_df, ["review_key"])
            }
            new_findings = findings(
                batch_models, review_checks - uniqueness_checks
            ), findings(pruned_models, uniqueness_checks)
            return assertions.merge_findings(self.findings.read(), *new_findings)

        def update_findings(changes_df: DataFrame, batch: str) -> None:
            run_checks = (
                check_new_reviews
                if changes_df.filter("weight <> 1").isEmpty()
                else check_all_reviews
            )
            self.findings.replace(run_checks(changes_df), batch)

        self._source(staging).feed(self.findings, check_all_reviews, update_findings)
        aggregate_findings_df = findings(
            published_models, set(WAREHOUSE_CHECKS) - review_checks
        )
        return self._report(self.findings.read().union(aggregate_findings_df))

    def counts(self) -> DataFrame:
        """Return the row count and underlying review count of each published model."""
        queries = [
            f"SELECT '{layer}' AS layer, '{model}' AS model, count(*) AS row_count, "
            f"{review_count_sql} AS review_total FROM {self.name(model)}"
            for model, (layer, review_count_sql) in MODELS.items()
        ]
        return self.spark.sql(" UNION ALL ".join(queries))

    def _source(self, staging: Staging) -> StagingSource:
        return StagingSource(
            self._staged(staging.locations()), staging.version(), staging.changed_since
        )

    def _staged(self, locations: Mapping[str, str]) -> DataFrame:
        paths = [
            path
            for glob in locations.values()
            for path in files.matching(self.spark, glob)
        ]
        if not paths:
            raise FileNotFoundError("Nothing is staged yet; process some reviews first")
        return (
            self.spark.read.schema(STAGED)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _checked_models(self) -> dict[str, DataFrame]:
        return {
            name: self.read(name)
            for name in {check.table for check in WAREHOUSE_CHECKS}
        }

    def _report(self, findings_df: DataFrame) -> bool:
        self.reports.replace(assertions.summarize(findings_df))
        return self.reports.read().filter("NOT passed").isEmpty()
