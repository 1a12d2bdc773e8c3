"""Replay the fetch throttle over past uploads to find fetches that should have been skipped.

Whether an upload is due depends on the previous due upload, so each product's uploads must be
processed in order. Products with few uploads use a single array fold. Uploads for hot keys stay
distributed across the cluster, and their chain of due uploads is resolved by pointer doubling.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.collection.ledger import FETCH_TTL, is_due
from reviewlake.functions.documents import evaluate_once
from reviewlake.functions.times import interval
from reviewlake.operators.joins import Salting, salted_join
from reviewlake.operators.ordering import forward_fill
from reviewlake.schemas import PRODUCT_KEY
from reviewlake.session import checkpoint, materialize

MAX_UPLOADS_IN_ONE_ROW = 10_000

_UPLOAD_KEY = [*PRODUCT_KEY, "ingest_ts"]


def replay_throttle(
    raw: DataFrame,
    ttl: timedelta = FETCH_TTL,
    max_in_one_row: int = MAX_UPLOADS_IN_ONE_ROW,
) -> DataFrame:
    """Return each product upload with a ``due`` flag and the checkpoint in effect at the time."""
    keyed_rows = raw.filter(F.col("item_id").isNotNull())
    uploads = checkpoint(
        keyed_rows.groupBy(_UPLOAD_KEY).agg(F.count("*").alias("row_count"))
    )
    upload_counts = uploads.groupBy(*PRODUCT_KEY).count()
    hot_keys = checkpoint(
        upload_counts.filter(F.col("count") > max_in_one_row).drop("count")
    )
    if hot_keys.isEmpty():
        result = _replay_with_array_fold(uploads, ttl)
    else:
        salting = Salting.measure(uploads, PRODUCT_KEY)
        regular_uploads, hot_uploads = (
            salting.join(uploads, hot_keys, how, spread_by=["ingest_ts"])
            for how in ("left_anti", "left_semi")
        )
        result = _replay_with_array_fold(regular_uploads, ttl)
        result = result.unionByName(
            _replay_with_pointer_doubling(materialize(hot_uploads), ttl)
        )
    due = is_due(F.col("ingest_ts"), F.col("checkpoint_at"), ttl).alias("due")
    return result.select(
        "platform", "item_id", "ingest_ts", "row_count", due, "checkpoint_at"
    )


def _replay_with_array_fold(uploads: DataFrame, ttl: timedelta) -> DataFrame:
    def append_if_due(due_times: Column, ts: Column) -> Column:
        due = is_due(ts, F.try_element_at(due_times, F.lit(-1)), ttl)
        return F.when(due, F.array_append(due_times, ts)).otherwise(due_times)

    def with_checkpoints(due_times: Column) -> Column:
        def add_checkpoint(upload: Column) -> Column:
            earlier_times = F.filter(due_times, lambda ts: ts < upload["ingest_ts"])
            return upload.withField("checkpoint_at", F.array_max(earlier_times))

        return F.transform("uploads", add_checkpoint)

    history = F.sort_array(F.collect_list(F.struct("ingest_ts", "row_count"))).alias(
        "uploads"
    )
    due_times = F.aggregate(
        "uploads.ingest_ts", F.array().cast("array<timestamp_ntz>"), append_if_due
    )
    products = uploads.groupBy(*PRODUCT_KEY).agg(history)
    return products.select(
        *PRODUCT_KEY, F.inline(evaluate_once(due_times, with_checkpoints))
    )


def _replay_with_pointer_doubling(uploads: DataFrame, ttl: timedelta) -> DataFrame:
    """Resolve checkpoints by doubling the known due uploads and the jump length on each pass."""
    times = uploads.select(_UPLOAD_KEY)
    expiry = F.col("ingest_ts") + interval(ttl)
    successors = _asof_join(
        times, expiry, times, [F.desc("at"), F.desc_nulls_last("found")]
    )
    jumps = materialize(successors.filter(F.col("found") > F.col("ingest_ts")))
    due = materialize(
        times.groupBy(*PRODUCT_KEY).agg(F.min("ingest_ts").alias("ingest_ts"))
    )
    due_count, target_key = 0, [*PRODUCT_KEY, "found"]
    while due_count < (due_count := due.count()):
        due = materialize(
            due.union(jumps.join(due, _UPLOAD_KEY, "left_semi").select(target_key))
        )
        next_jumps = jumps.toDF(*target_key, "onward")
        doubled_jumps = salted_join(
            jumps, next_jumps, target_key, spread_by=["ingest_ts"]
        )
        jumps = materialize(
            doubled_jumps.select(*_UPLOAD_KEY, F.col("onward").alias("found"))
        )
    joined = _asof_join(
        uploads, F.col("ingest_ts"), due, ["at", F.asc_nulls_first("found")]
    )
    return joined.withColumnRenamed("found", "checkpoint_at")


def _asof_join(
    probes: DataFrame, at: Column, marks: DataFrame, order_by: list
) -> DataFrame:
    """Add ``found``: the product's last timestamp in ``marks`` before ``at`` in the sort order."""
    product = F.struct(*PRODUCT_KEY).alias("product")
    lookup = marks.withColumns(
        {"at": F.col("ingest_ts"), "found": F.struct(product, "ingest_ts")}
    )
    tagged_probes = probes.withColumns({"at": at, "is_probe": F.lit(True)})
    timeline = tagged_probes.unionByName(lookup, allowMissingColumns=True)
    matched_ts = F.when(
        F.col("found.product") == product, F.col("found.ingest_ts")
    ).alias("found")
    filled = forward_fill(timeline, [*PRODUCT_KEY, *order_by], "found")
    return filled.filter("is_probe").select(*probes.columns, matched_ts)
