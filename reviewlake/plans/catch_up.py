"""Backfill of pending arrival days, with reconciliation counts covering every raw row."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.cleaning.dedup import (
    ARRIVAL_ORDER,
    select_normalized_keys,
    get_loaded_keys,
    new_reviews,
)
from reviewlake.cleaning.reviews import (
    clean_reviews,
    filter_valid_rows,
    passes_quality_rules,
    get_rejected_rows,
)
from reviewlake.functions.times import day_of
from reviewlake.operators.grouping import first_per_key
from reviewlake.operators.joins import NULL_SAFE_KEY, with_null_safe_key
from reviewlake.operators.sieve import split_duplicate_candidates
from reviewlake.plans.lakehouse import Lakehouse
from reviewlake.plans.process import (
    append_reviews,
    new_daily_batch_name,
    get_loads_for_days,
)
from reviewlake.schemas import REVIEW_KEY
from reviewlake.sentiment.labellers import Labeller, all_neutral
from reviewlake.session import checkpoint, run_concurrently
from reviewlake.sources.bulk import materialize_compressed


def catch_up(lake: Lakehouse, labeller: Labeller = all_neutral) -> DataFrame:
    """Load every pending day from the raw zone, oldest first, and return the full day log.

    The backlog is deduplicated against the lake in one pass, then written day by day. A day's log
    entry is written last; if a run fails before that, the retry produces the same counts and writes
    only the missing rows. Use ``process_day`` for files that arrive after their day is logged.
    """
    completed_days = {load.batch for load in lake.day_log.history()}
    pending_days = [day for day in lake.raw.days() if str(day) not in completed_days]
    if not pending_days:
        return lake.day_log.read()

    partial_loads = get_loads_for_days(lake, pending_days)
    existing = lake.processed.read(
        [load for load in lake.processed.current() if load not in partial_loads]
    )
    backlog = clean_reviews(lake.raw.read(*pending_days)).withColumn(
        "arrival_date", day_of("ingest_ts")
    )
    deduped = materialize_compressed(
        _deduplicate_per_day(backlog, existing), ["arrival_date"]
    )
    load_counts = checkpoint(_daily_load_counts(backlog, deduped))

    for day in pending_days:
        day_filter = F.col("arrival_date") == day
        reviews = deduped.filter(day_filter & ~F.col("known"))
        if partial_loads:
            reviews = materialize_compressed(
                new_reviews(reviews, lake.processed.read(partial_loads))
            )
        rejected = get_rejected_rows(clean_reviews(lake.raw.read(day)))
        run_concurrently(
            lake.spark,
            partial(lake.quarantine.add, rejected, [day]),
            partial(append_reviews, lake, reviews, labeller, new_daily_batch_name(day)),
        )
        lake.day_log.append(load_counts.filter(day_filter), str(day))
    return lake.day_log.read()


def _deduplicate_per_day(backlog: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep the first valid row per review and arrival day.

    ``copies`` counts the review's valid rows that day. ``known`` flags reviews that are already in
    ``existing`` or arrived on an earlier day.
    """
    candidates, unique_rows = split_duplicate_candidates(
        filter_valid_rows(backlog), REVIEW_KEY, select_normalized_keys(existing)
    )
    deduped = first_per_key(
        candidates,
        [*REVIEW_KEY, "arrival_date"],
        ARRIVAL_ORDER,
        F.count("*").alias("copies"),
    )
    first_day = F.min("arrival_date").over(Window.partitionBy(NULL_SAFE_KEY))
    return (
        with_null_safe_key(deduped, REVIEW_KEY)
        .join(
            get_loaded_keys(existing).withColumn("in_lake", F.lit(True)),
            NULL_SAFE_KEY,
            "left",
        )
        .withColumn(
            "known", F.isnotnull("in_lake") | (F.col("arrival_date") > first_day)
        )
        .drop(*NULL_SAFE_KEY, "in_lake")
        .unionByName(
            unique_rows.withColumns({"copies": F.lit(1), "known": F.lit(False)})
        )
    )


def _daily_load_counts(backlog: DataFrame, deduped: DataFrame) -> DataFrame:
    group_cols = ["arrival_date", "platform"]
    known, copies = F.col("known"), F.col("copies")
    raw_counts = backlog.groupBy(group_cols).agg(
        F.count("*").alias("rows_read"),
        F.count_if(~passes_quality_rules()).alias("rejected"),
    )
    valid_counts = deduped.groupBy(group_cols).agg(
        F.sum(F.when(known, copies)).alias("known"),
        F.sum(F.when(~known, copies - 1)).alias("repeated"),
        F.count_if(~known).alias("loaded"),
    )
    return raw_counts.join(valid_counts, group_cols, "left").fillna(0)
