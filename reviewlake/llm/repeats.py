"""Exact substring deduplication across documents, using sharded suffix arrays.

Sharding by document would require merging every pair of shards. The text is partitioned by
content instead (see ``anchors``), so each shard is merged only with the few others in its *range*
(a hash bucket of anchors), and the work scales linearly with corpus size.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import arrays
from reviewlake.llm.anchors import MIN_WINDOW, find_shared_fragments
from reviewlake.llm.blocks import Texts
from reviewlake.llm.expressions import outside_spans, text_key
from reviewlake.llm.spans import TEXT, attach_arrays, merge_spans
from reviewlake.llm.suffix_arrays import WindowIndex, compute_lcp_array, suffix_array
from reviewlake.operators.grouping import union_all
from reviewlake.operators.joins import Salting, salted_join
from reviewlake.session import materialize

SHARD_BYTES = 1 << 18
SHARDS_PER_RANGE = 8

_SPAN_FIELDS = "doc_id long, text_key long, start long, end long"


def remove_repeats(
    docs: DataFrame,
    *,
    length: int = 50,
    shard_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Adds ``removed_spans``, the merged removed spans as UTF-8 offsets, and ``kept_bytes``, the
    remaining text. Removal is byte-exact, so it may split a character. Substrings are matched
    against the original input and never cross documents. Repeats within one document are kept.

    Every row is returned. Null text is treated as empty. Rows with a null id are excluded from
    matching. Rows that share an id are not deduplicated against each other, and duplicate rows get
    identical results. Existing columns with the two output names are replaced.
    """
    if length < MIN_WINDOW:
        raise ValueError(f"length must be at least {MIN_WINDOW}")
    text = F.col(text_col).cast("binary")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    texts = texts.filter(F.col("doc_id").isNotNull() & (F.length("text") >= length))
    spans = merge_spans(
        _find_repeated_spans(texts, length, shard_bytes), TEXT, "removed_spans"
    )

    parts = outside_spans(F.coalesce(text, F.lit(b"")), F.col("removed_spans"))
    kept_bytes = F.array_join(parts.cast("array<string>"), "").cast("binary")
    docs_with_spans = attach_arrays(
        docs, materialize(spans), "removed_spans", id_col, text_col
    )
    return docs_with_spans.withColumn("kept_bytes", kept_bytes)


def _find_repeated_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return possibly overlapping spans that together cover exactly the repeated bytes."""
    full_span = [F.lit(0).alias("start"), F.length("text").alias("end")]
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = materialize(
        texts.select("doc_id", text_key(F.col("text")), *full_span, digest)
    )
    exact_duplicates = (
        _with_first_doc(digests, "digest")
        .filter(_is_after_first_doc())
        .select(*TEXT, "start", "end")
    )

    first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    deduped_df = texts.join(first_ids, "doc_id", "left_semi")
    fragments = materialize(
        find_shared_fragments(deduped_df, length, _sum(digests, F.col("end")))
    )

    range_bytes = shard_bytes * SHARDS_PER_RANGE
    n_ranges = max(1, math.ceil(_sum(fragments, F.length("fragment")) / range_bytes))
    anchor_sizes = fragments.groupBy("anchor").agg(
        F.sum(F.length("fragment")).alias("size")
    )
    hot_anchors = materialize(
        anchor_sizes.filter(F.col("size") > range_bytes).select("anchor")
    )
    span_dfs = [exact_duplicates]
    if not hot_anchors.isEmpty():
        join = partial(
            Salting.measure(fragments, ["anchor"]).join, spread_by=["doc_id", "start"]
        )
        span_dfs.append(
            _find_hot_anchor_repeats(join(fragments, hot_anchors, "left_semi"), length)
        )
        fragments = join(fragments, hot_anchors, "left_anti")

    def find_repeats(table: pa.Table) -> pa.Table:
        return _find_repeats_in_range(table, length, shard_bytes)

    by_range = fragments.withColumn(
        "anchor", F.pmod("anchor", F.lit(n_ranges))
    ).groupBy("anchor")
    return union_all([by_range.applyInArrow(find_repeats, _SPAN_FIELDS), *span_dfs])


def _find_repeats_in_range(table: pa.Table, length: int, shard_bytes: int) -> pa.Table:
    """Find repeated spans by sharding a range's fragments and merging them in ``doc_id`` order."""
    table = table.sort_by("doc_id")
    doc_ids = table["doc_id"].to_numpy()
    index, span_tables = WindowIndex(length), []
    for row_slice, shard in Texts.from_arrow(table["fragment"].combine_chunks()).blocks(
        shard_bytes
    ):
        is_repeated = _flag_repeated_windows(shard, doc_ids[row_slice], index, length)
        starts, ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        row_indices = arrays.find_row_indices(shard.bounds, starts)
        source_rows = table.select([*TEXT, "start"]).take(row_indices + row_slice.start)
        offsets = source_rows["start"].to_numpy() - shard.bounds[row_indices]
        span_cols = {"start": starts + offsets, "end": ends + offsets + length - 1}
        span_tables.append(
            pa.table({name: source_rows[name] for name in TEXT} | span_cols)
        )
    return pa.concat_tables(span_tables)


def _flag_repeated_windows(
    shard: Texts, doc_ids: np.ndarray, index: WindowIndex, length: int
) -> np.ndarray:
    """Return a mask of the shard positions that start a window seen in an earlier document."""
    order = suffix_array(shard.data)
    window_ids = np.cumsum(compute_lcp_array(shard.data, order, length) < length)
    row_indices = arrays.offsets_to_row_indices(shard.bounds)[order]
    in_bounds = np.flatnonzero(order + length <= shard.bounds[row_indices + 1])
    starts = order[in_bounds]
    window_doc_ids = doc_ids[row_indices[in_bounds]]

    is_group_start = arrays.run_start_mask(window_ids[in_bounds])
    first_in_shard = np.minimum.reduceat(window_doc_ids, np.flatnonzero(is_group_start))
    first_doc_ids = index.merge(shard.data, starts[is_group_start], first_in_shard)
    is_repeated = np.zeros(len(shard.data), bool)
    is_repeated[starts] = first_doc_ids[np.cumsum(is_group_start) - 1] < window_doc_ids
    return is_repeated


def _find_hot_anchor_repeats(fragments: DataFrame, length: int) -> DataFrame:
    """Find exact repeats for anchors too large for a range: match whole fragments, then windows."""
    fragments = materialize(_with_first_doc(materialize(fragments), "fragment"))
    offset = F.explode(F.sequence(F.lit(0), F.length("fragment") - length)).alias(
        "offset"
    )
    windows = (
        fragments.filter(~_is_after_first_doc())
        .select(*TEXT, "start", "fragment", offset)
        .withColumn("start", F.col("start") + F.col("offset"))
        .withColumn(
            "fragment", F.substr("fragment", F.col("offset") + 1, F.lit(length))
        )
    )
    end = (F.col("start") + F.length("fragment")).alias("end")
    return union_all(
        df.filter(_is_after_first_doc()).select(*TEXT, "start", end)
        for df in (fragments, _with_first_doc(windows, "fragment"))
    )


def _with_first_doc(df: DataFrame, key_col: str) -> DataFrame:
    first_docs = df.groupBy(key_col).agg(F.min("doc_id").alias("first_doc"))
    # Force a sort-merge join: repeated text compresses so well in Parquet that Spark would
    # otherwise broadcast all the windows extracted from it.
    return salted_join(
        df, first_docs.hint("merge"), [key_col], spread_by=["doc_id", "start"]
    )


def _is_after_first_doc() -> Column:
    return F.col("first_doc") < F.col("doc_id")


def _sum(df: DataFrame, value: Column) -> int:
    return df.agg(F.sum(value)).first()[0] or 0
