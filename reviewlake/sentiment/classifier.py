"""Distributed labelling with a user-supplied batch classifier."""

import math
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.grouping import first_per_key
from reviewlake.schemas import BIGINT, INT, NEUTRAL, ROW_KEY, TEXT, build_schema
from reviewlake.sentiment.calls import DISABLED, ERROR, Classifier, classify_batches
from reviewlake.sentiment.limits import HOSTED_LIMITS, CallLimits
from reviewlake.session import materialize
from reviewlake.sources.tables import LakeTable

LABELS = build_schema(
    ingest_seq=BIGINT,
    platform=TEXT,
    sentiment_label=TEXT,
    label_status=TEXT,
    batch_size=INT,
)


def label_store(spark: SparkSession, path: str) -> LakeTable:
    """Return the table that stores the per-row results of every classifier call."""
    return LakeTable(spark, path, LABELS)


def classify(
    rows: DataFrame, classifier: Classifier, limits: CallLimits = HOSTED_LIMITS
) -> DataFrame:
    """Return one label per row. Every Spark action on the result calls the classifier again."""
    workers = limits.workers(
        rows.sparkSession, math.ceil(rows.count() / limits.batch_size)
    )
    classify_partition = partial(
        classify_batches,
        classifier=classifier,
        size=limits.batch_size,
        workers=workers,
        pause=limits.pause.total_seconds(),
    )
    comments = rows.select(*ROW_KEY, F.coalesce("comment", F.lit("")).alias("comment"))
    return comments.repartition(workers, *ROW_KEY).mapInArrow(
        classify_partition, LABELS
    )


def label_rows(
    rows: DataFrame,
    classifier: Classifier | None,
    store: LakeTable,
    limits: CallLimits = HOSTED_LIMITS,
) -> DataFrame:
    """Add ``sentiment_label``, ``label_status`` and ``batch_size`` to every row.

    Results are saved chunk by chunk before use, and only rows without a successful result are sent.
    A rerun therefore pays only for new rows, failed calls and any interrupted chunk. Without a
    classifier, all rows are labelled neutral.
    """
    if classifier is None:
        defaults = {"sentiment_label": F.lit(NEUTRAL), "label_status": F.lit(DISABLED)}
        return rows.withColumns({**defaults, "batch_size": F.lit(None).cast("int")})
    is_error = F.col("label_status") == ERROR
    pending = rows.join(store.read().filter(~is_error), list(ROW_KEY), "left_anti")
    for chunk in _materialize_chunks(
        pending, limits.calls_per_save * limits.batch_size
    ):
        store.append(classify(chunk, classifier, limits))
    return rows.join(first_per_key(store.read(), ROW_KEY, [is_error]), list(ROW_KEY))


def _materialize_chunks(rows: DataFrame, size: int) -> Iterable[DataFrame]:
    """Materialize the keys and comments of ``rows``, split into chunks of about ``size`` rows."""
    comments = materialize(rows.select(*ROW_KEY, "comment"))
    num_chunks = math.ceil(comments.count() / size)
    if num_chunks <= 1:
        return [comments] * num_chunks
    chunked = comments.withColumn(
        "slice", F.pmod(F.xxhash64(*ROW_KEY), F.lit(num_chunks))
    )
    partitioned = materialize(chunked.hint("rebalance", "slice"), ["slice"])
    return (
        partitioned.filter(F.col("slice") == chunk_id) for chunk_id in range(num_chunks)
    )
