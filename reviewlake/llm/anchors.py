"""Extract the corpus fragments that may contain byte windows duplicated across documents.

A window's *anchor* is the minimum hash of its fixed-length substrings (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Equal windows have equal anchors, and adjacent ones usually share one.
Windows whose anchor occurs in only one document can therefore be pruned, and partitioning the
rest by anchor keeps equal windows together. Hash collisions only add false-positive candidates.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import arrays
from reviewlake.llm.blocks import BLOCK_BYTES, Texts, map_blocks
from reviewlake.llm.expressions import let, text_key

MIN_WINDOW = 8

# Number of windows hashed per batch, which also caps the length of a run.
_STRIDE = 1 << 15

# A run of consecutive windows with the same anchor.
_RUN_DTYPE = np.dtype(
    [("anchor", "<i4"), ("windows", "<u2"), ("start", "<i4"), ("doc_id", "<i8")]
)
_RUN_FIELDS = "anchor int, windows int, start int, doc_id long"


def find_shared_fragments(docs: DataFrame, length: int, total_bytes: int) -> DataFrame:
    """Return every run of windows whose anchor occurs in more than one document.

    ``docs`` has the columns ``(doc_id, text)``. Each output row has ``doc_id``, ``text_key``,
    ``anchor``, ``fragment`` (the bytes covered by the run) and the fragment's ``start`` offset.
    """
    buckets = max(1, math.ceil(total_bytes / BLOCK_BYTES))
    bucketed_runs = map_blocks(
        docs, "bucket long, runs binary", partial(_bucket_runs, length, buckets)
    )
    shared_runs = bucketed_runs.groupBy("bucket").applyInArrow(
        _find_shared_runs, _RUN_FIELDS
    )
    runs = F.collect_list(F.struct("anchor", "start", "windows")).alias("runs")

    def extract_fragments(text: Column) -> Column:
        def with_fragment(run: Column) -> Column:
            fragment = F.substr(text, run["start"] + 1, run["windows"] + length - 1)
            return run.withField("fragment", fragment).dropFields("windows")

        return F.transform("runs", with_fragment)

    # Texts with a duplicate doc_id also join to each other's runs, which may be out of bounds.
    return (
        docs.join(shared_runs.groupBy("doc_id").agg(runs), "doc_id")
        .select(
            "doc_id",
            text_key(F.col("text")),
            let(F.col("text"), extract_fragments).alias("fragments"),
        )
        .select("doc_id", "text_key", F.inline_outer("fragments"))
        .filter(F.length("fragment") >= length)
    )


def window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor of each ``length``-byte window; ``data`` must contain at least one."""
    gram_length = max(MIN_WINDOW, length * 9 // 16)
    hashes = arrays.sliding_uint64(data)[: len(data) - 7] * arrays.GOLDEN_RATIO_64
    covered_bytes = 8
    while covered_bytes < gram_length:
        step = min(covered_bytes, gram_length - covered_bytes)
        hashes = (
            (hashes ^ (hashes >> 29))[:-step] + hashes[step:]
        ) * arrays.GOLDEN_RATIO_64
        covered_bytes += step
    while covered_bytes < length:
        step = min(covered_bytes - gram_length + 1, length - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes += step
    return hashes


def _anchor_runs(
    texts: Texts, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's runs and their full 64-bit anchors, sorted by anchor."""
    start_limits = np.maximum(texts.bounds[1:] - length + 1, texts.bounds[:-1])
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[texts.bounds] = is_boundary[start_limits] = True
    anchor_batches = [np.empty(0, np.uint64)]
    for offset in range(0, len(texts.data) - length + 1, _STRIDE):
        anchors = window_anchors(
            texts.data[offset : offset + _STRIDE + length - 1], length
        )
        batch_mask = is_boundary[offset : offset + len(anchors)]
        batch_mask |= arrays.run_start_mask(anchors)
        anchor_batches.append(anchors[batch_mask])
    anchors = arrays.mix64(np.concatenate(anchor_batches))
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[: len(anchors)]
    row_indices = arrays.find_row_indices(texts.bounds, starts)

    runs = np.empty(len(anchors), _RUN_DTYPE)
    runs["anchor"], runs["windows"] = anchors, np.diff(boundaries)[: len(anchors)]
    runs["start"], runs["doc_id"] = (
        starts - texts.bounds[row_indices],
        doc_ids[row_indices],
    )
    valid_indices = np.flatnonzero(starts < start_limits[row_indices])
    order = valid_indices[np.argsort(anchors[valid_indices])]
    return runs.take(order), anchors[order]


def _bucket_runs(
    length: int, buckets: int, texts: Texts, rows: pa.RecordBatch
) -> tuple:
    """Bucket a block's runs by anchor and serialize each bucket.

    To avoid skew from hot anchors, runs already shared within the block go to a negative bucket
    derived from ``doc_id``. A single empty placeholder run represents them in the anchor's bucket.
    """
    runs, anchors = _anchor_runs(texts, rows["doc_id"].to_numpy(), length)
    anchor_buckets = ((anchors >> 32) % buckets).astype(np.int64)
    is_shared = _in_multiple_documents(anchors, runs["doc_id"])
    is_first_shared = is_shared & arrays.run_start_mask(anchors)
    placeholders = runs[is_first_shared]
    placeholders["windows"] = 0

    bucket_ids = np.append(
        np.where(is_shared, -1 - runs["doc_id"] % buckets, anchor_buckets),
        anchor_buckets[is_first_shared],
    )
    runs = np.concatenate([runs, placeholders])
    unique_buckets, sizes = np.unique(bucket_ids, return_counts=True)
    return unique_buckets, _pack(
        runs.take(np.lexsort((runs["doc_id"], bucket_ids))),
        arrays.sizes_to_offsets(sizes),
    )


def _pack(runs: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each group of runs to one binary, in byte planes for better shuffle compression."""
    data = np.empty(runs.nbytes, np.uint8)
    for plane, positions in enumerate(_byte_plane_offsets(offsets)):
        data[positions] = runs.view(np.uint8)[plane :: _RUN_DTYPE.itemsize]
    return Texts(data, offsets * _RUN_DTYPE.itemsize).to_arrow()


def _unpack(packed: Texts) -> np.ndarray:
    planes = [
        packed.data[positions]
        for positions in _byte_plane_offsets(packed.bounds // _RUN_DTYPE.itemsize)
    ]
    return np.column_stack(planes).ravel().view(_RUN_DTYPE)


def _byte_plane_offsets(offsets: np.ndarray) -> Iterator[np.ndarray]:
    sizes = np.diff(offsets)
    base_offsets = arrays.concat_ranges(offsets[:-1] * _RUN_DTYPE.itemsize, sizes)
    strides = np.repeat(sizes, sizes)
    return (base_offsets + plane * strides for plane in range(_RUN_DTYPE.itemsize))


def _find_shared_runs(bucket: pa.Table) -> pa.Table:
    runs = _unpack(Texts.from_arrow(bucket["runs"].combine_chunks()))
    if bucket["bucket"][0].as_py() >= 0:
        runs = runs.take(np.argsort(runs["anchor"]))
        runs = runs[
            _in_multiple_documents(runs["anchor"], runs["doc_id"])
            & (runs["windows"] > 0)
        ]
    int32_columns = {
        name: runs[name].astype(np.int32) for name in ("anchor", "windows", "start")
    }
    return pa.table(int32_columns | {"doc_id": runs["doc_id"].astype(np.int64)})


def _in_multiple_documents(
    sorted_anchors: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    is_group_start = arrays.run_start_mask(sorted_anchors)
    group_ids = np.cumsum(is_group_start) - 1
    has_multiple_docs = np.zeros(len(is_group_start), bool)
    has_multiple_docs[group_ids[arrays.run_start_mask(doc_ids) & ~is_group_start]] = (
        True
    )
    return has_multiple_docs[group_ids]
