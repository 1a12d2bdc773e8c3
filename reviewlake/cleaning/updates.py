"""A review table that upserts later edits, unlike regular loads, which keep the first version."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.cleaning.dedup import ARRIVAL_ORDER
from reviewlake.cleaning.reviews import filter_valid_rows, trim_reviews
from reviewlake.functions.times import month_of
from reviewlake.operators.grouping import last_per_key
from reviewlake.operators.merging import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    merge_action_for_batch,
    pair_versions,
)
from reviewlake.schemas import (
    PLATFORMS,
    REVIEW_KEY,
    STAGED,
    TEXT,
    conform_to_schema,
    build_schema,
    select_fields,
)
from reviewlake.sources.tables import LakeTable

EDITABLE_COLUMNS = ("rating", "comment", "total_like", "price")

_REVIEW_SCHEMA = select_fields(STAGED, *REVIEW_KEY, *ARRIVAL_ORDER, *EDITABLE_COLUMNS)
# Unknown platforms share one partition, since their values may not round-trip through a path.
_PARTITION_SCHEMA = build_schema(platform_folder=TEXT, review_month=TEXT)


class CurrentReviews:
    """The latest valid version of each review, partitioned by platform and review month."""

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(
            _REVIEW_SCHEMA, _PARTITION_SCHEMA, action=TEXT, merged_in=TEXT
        )
        self.table = LakeTable(
            spark, path, schema, partition_by=_PARTITION_SCHEMA.names
        )

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the table with the latest valid version of each review in ``df``."""
        self.table.replace(_get_latest_versions(df))

    def merge(self, df: DataFrame, batch: str) -> None:
        """Insert new reviews and update existing ones when a later version has changed values."""
        self.table.upsert(
            _get_latest_versions(df), partial(_apply_edits, batch=batch), batch
        )

    def read(self, batch: str) -> DataFrame:
        """Return all reviews, with the merge ``action`` applied to each in ``batch``."""
        key_columns = ["platform", "item_id", "reviewer_name", "review_time"]
        return self.table.read().select(
            *key_columns, *EDITABLE_COLUMNS, merge_action_for_batch(batch)
        )


def _get_latest_versions(df: DataFrame) -> DataFrame:
    valid_rows = conform_to_schema(filter_valid_rows(trim_reviews(df)), _REVIEW_SCHEMA)
    platform_partition = F.when(
        F.col("platform").isin(*PLATFORMS), F.col("platform")
    ).otherwise("other")
    return last_per_key(valid_rows, REVIEW_KEY, ARRIVAL_ORDER).withColumns(
        {"platform_folder": platform_partition, "review_month": month_of("review_time")}
    )


def _apply_edits(existing: DataFrame, incoming: DataFrame, batch: str) -> DataFrame:
    merge_keys = [*REVIEW_KEY, *_PARTITION_SCHEMA.names]
    old, new = F.col("old"), F.col("new")
    has_changes = F.struct(*[old[c] for c in EDITABLE_COLUMNS]) != F.struct(
        *[new[c] for c in EDITABLE_COLUMNS]
    )
    action = (
        F.when(old.isNull(), INSERTED)
        .when((new["ingest_ts"] > old["ingest_ts"]) & has_changes, UPDATED)
        .otherwise(UNCHANGED)
    )
    return (
        pair_versions(existing, incoming, merge_keys)
        .withColumn("action", action)
        .withColumn("kept", F.when(F.col("action") == UNCHANGED, old).otherwise(new))
        .select(*merge_keys, "kept.*", "action", F.lit(batch).alias("merged_in"))
    )
