"""Utilities for text spans, represented as rows with a ``start`` and an exclusive ``end``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.expressions import or_empty, text_key
from reviewlake.session import unique_name

# Key columns that identify the text a span belongs to.
TEXT = ["doc_id", "text_key"]


def merge_spans(spans: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Merge overlapping or adjacent spans per key into the sorted array ``output_col``."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged_df = (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return merged_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("span")).alias(output_col)
    )


def attach_arrays(
    docs: DataFrame, arrays_df: DataFrame, array_col: str, id_col: str, text_col: str
) -> DataFrame:
    """Left join ``array_col`` onto ``docs`` by id and text key, defaulting to an empty array."""
    left_key, right_id, right_key, right_array = (f"_{unique_name()}" for _ in range(4))
    # Precompute the join key so the text is not shuffled if the caller later drops it.
    left_df = docs.withColumn(left_key, text_key(F.col(text_col)))
    right_df = arrays_df.select(*TEXT, array_col).toDF(right_id, right_key, right_array)
    condition = F.col(id_col).eqNullSafe(F.col(right_id)) & (
        F.col(left_key) == F.col(right_key)
    )
    joined_df = left_df.join(right_df, condition, "left")
    return joined_df.withColumn(array_col, or_empty(F.col(right_array))).drop(
        left_key, *right_df.columns
    )
