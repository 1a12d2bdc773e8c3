"""Order-dependent operators that scale to groups of any size.

A window sorts each group in a single task. These operators instead range-partition the rows into
roughly equal partitions, process each locally, and combine the results through a summary with
one row per partition and group. ``order_by`` must uniquely identify each row within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reviewlake.operators.joins import broadcast_if_small
from reviewlake.session import checkpoint

_PARTITION_GROUP_KEY = ["_slice", "_group"]


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, a 1-based row number by ``order_by`` in each ``within`` group."""
    sorted_df = _sort_into_partitions(df, within, order_by)
    stats = sorted_df.groupBy(*_PARTITION_GROUP_KEY).agg(
        F.min("_id").alias("first"), F.count("*").alias("size")
    )
    prior_rows = F.sum("size").over(_cross_partition_window()) - F.col("size")
    offsets = stats.select(
        *_PARTITION_GROUP_KEY, (prior_rows + 1 - F.col("first")).alias("_shift")
    )
    # Without groups there is at most one offset per shuffle partition, so broadcasting is safe.
    offsets = broadcast_if_small(offsets) if within else F.broadcast(offsets)
    return sorted_df.join(offsets, _PARTITION_GROUP_KEY).select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )


def forward_fill(
    df: DataFrame, order_by: Sequence[Column | str], column: str
) -> DataFrame:
    """Replace each null in ``column`` with the last preceding non-null value by ``order_by``."""
    sorted_df = _sort_into_partitions(df, (), order_by)
    last_non_null = F.max_by(column, F.when(F.col(column).isNotNull(), F.col("_id")))
    prior_partitions = _cross_partition_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = (
        sorted_df.groupBy(*_PARTITION_GROUP_KEY)
        .agg(last_non_null.alias("last"))
        .select(
            "_slice",
            F.last("last", ignorenulls=True).over(prior_partitions).alias("_carried"),
        )
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = F.coalesce(
        F.last(column, ignorenulls=True).over(window), F.col("_carried")
    )
    return (
        sorted_df.join(carryover, "_slice")
        .withColumn(column, filled)
        .select(*df.columns)
    )


def run_length_encode(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[str],
    column: str,
    weight: str,
) -> DataFrame:
    """Collapse each group's consecutive rows with equal ``column`` values into one row per run.

    The output has the group columns, a 1-based ``run_no``, ``column``, the sum of ``weight`` as
    ``run_weight``, and ``run_start``, a struct of the first row's ``order_by`` columns.
    """
    wrapped = df.select(*within, *order_by, weight, F.struct(column).alias("_value"))
    local_window = Window.partitionBy(*_PARTITION_GROUP_KEY).orderBy("_id")
    starts_run = ~F.col("_value").eqNullSafe(F.lag("_value").over(local_window))
    local_runs = checkpoint(
        _sort_into_partitions(wrapped, within, order_by)
        .withColumn("_run", F.count_if(starts_run).over(local_window))
        .groupBy(*_PARTITION_GROUP_KEY, "_run", "_value")
        .agg(
            F.min(F.struct(*order_by)).alias("run_start"),
            F.sum(weight).alias("run_weight"),
        )
    )

    stats = local_runs.groupBy(*_PARTITION_GROUP_KEY).agg(
        F.min_by("_value", "_run").alias("opening"),
        F.max_by("_value", "_run").alias("closing"),
        F.max("_run").alias("runs"),
    )
    continues_run = F.col("opening").eqNullSafe(
        F.lag("closing").over(_cross_partition_window())
    )
    cumulative_runs = F.sum(F.col("runs") - continues_run.cast("int")).over(
        _cross_partition_window()
    )
    offsets = stats.select(
        *_PARTITION_GROUP_KEY, (cumulative_runs - F.col("runs")).alias("_shift")
    )

    return (
        local_runs.join(offsets, _PARTITION_GROUP_KEY)
        .withColumns({name: F.col("_group")[name] for name in within})
        .withColumns(
            {"run_no": F.col("_run") + F.col("_shift"), column: F.col("_value")[column]}
        )
        .groupBy(*within, "run_no", column)
        .agg(
            F.min("run_start").alias("run_start"),
            F.sum("run_weight").alias("run_weight"),
        )
    )


def _sort_into_partitions(
    df: DataFrame, within: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, adding the partition id, group and a per-partition sequential id.

    The checkpoint pins the sampled partition boundaries, so all downstream reads see the same ids.
    """
    sorted_df = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    return checkpoint(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_group": F.struct(*within) if within else F.lit(0),
                "_id": F.monotonically_increasing_id(),
            }
        )
    )


def _cross_partition_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")
