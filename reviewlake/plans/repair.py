"""Repair job: make staging pass the warehouse assertions without data loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.cleaning.mending import (
    KEPT,
    SURPLUS_COPY,
    classify_staged_rows,
    get_rows_to_remove,
    normalize_staged_rows,
)
from reviewlake.plans.lakehouse import Lakehouse
from reviewlake.plans.run import MODEL, PipelineRun
from reviewlake.plans.sync import sync_followers
from reviewlake.schemas import STAGED
from reviewlake.sources.bulk import materialize_compressed


def repair(lake: Lakehouse) -> bool:
    """Repair or quarantine invalid reviews, rebuild the models, and return whether all checks pass.

    Repairs are applied to the lake and synced to staging, so later loads recognise the repaired
    reviews. The lake is overwritten only after every removed row is saved to ``repair_rejects``,
    and is not rewritten if no review needs repair.
    """
    sync_followers(lake)
    first_hot_day = lake.staging.first_hot_day()
    existing = lake.processed.read()
    classified = materialize_compressed(classify_staged_rows(existing))
    is_retained = F.col("outcome") == KEPT
    is_unchanged = (
        is_retained
        & (F.col("copies") == 1)
        & (F.struct(*existing.columns) == F.col("original"))
    )
    if not classified.filter(~is_unchanged).isEmpty():
        batch = f"repair_{lake.processed.current()[-1].number}"
        lake.repair_rejects.append(get_rows_to_remove(classified), batch)
        lake.processed.replace(classified.filter(is_retained), batch)
        sync_followers(lake)
        if first_hot_day:
            lake.staging.archive_old(first_hot_day, days=1)
    return PipelineRun(lake, name=f"repaired_{lake.staging.version()}").execute(MODEL)


def read_repair_rejects(lake: Lakehouse) -> DataFrame:
    """Return the rows removed by committed repairs, with their original values and ``reason``."""
    committed_loads = [
        load for load in lake.repair_rejects.current() if lake.processed.has(load.batch)
    ]
    return lake.repair_rejects.read(committed_loads)


def build_repair_report(lake: Lakehouse) -> DataFrame:
    """Return each distinct staged or quarantined row, normalized, with ``copies`` and ``outcome``."""
    staged = lake.staging.read().select(*STAGED.names, F.lit(KEPT).alias("reason"))
    outcome = F.when(F.col("reason") == SURPLUS_COPY, KEPT).otherwise(F.col("reason"))
    combined = staged.unionByName(
        normalize_staged_rows(read_repair_rejects(lake)).select(staged.columns)
    )
    return combined.groupBy(*STAGED.names, outcome.alias("outcome")).agg(
        F.count("*").alias("copies")
    )
