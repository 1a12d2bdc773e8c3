"""Detect benchmark contamination in a corpus by word n-gram overlap."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import arrays
from reviewlake.llm.blocks import Texts, annotate
from reviewlake.llm.expressions import text_key
from reviewlake.llm.spans import TEXT, attach_arrays
from reviewlake.llm.words import ALPHANUMERIC, split_words
from reviewlake.llm.wu_manber import WuManber
from reviewlake.operators.grouping import union_all
from reviewlake.session import materialize, unique_name

INDEX_BYTES = 8 << 20

_HIT_FIELDS = "n_words long, hit_words array<int>, item_ids array<string>"


class BenchmarkIndex:
    """An index of the word windows in benchmark items, with one searcher per window length."""

    def __init__(self, items: pa.Table, window_words: int):
        words = split_words(
            Texts.from_arrow(items["text"].combine_chunks()), ALPHANUMERIC
        )
        self._vocabulary = words.vocabulary
        self._item_ids = items["item_id"].to_pylist()
        self._searchers = []
        lengths = np.minimum(words.counts, window_words)
        for length in np.unique(lengths[lengths > 0]):
            row_indices = np.flatnonzero(lengths == length)
            window_counts = words.counts[row_indices] - length + 1
            starts = arrays.concat_ranges(words.bounds[row_indices], window_counts)
            windows = np.lib.stride_tricks.sliding_window_view(words.codes, length)[
                starts
            ]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            order = np.argsort(pattern_ids)
            item_indices = np.repeat(row_indices, window_counts)[order]
            self._searchers.append(
                (WuManber(patterns), pattern_ids[order], item_indices)
            )

    def hits(self, texts: Texts) -> tuple:
        """Return each text's word count, matched word positions and matched item ids."""
        words = split_words(texts, ALPHANUMERIC)
        word_ids = words.ids_in(self._vocabulary)
        is_hit = np.zeros(len(word_ids), bool)
        item_ids_by_row = defaultdict(set)
        for searcher, pattern_ids, item_indices in self._searchers:
            starts, matched_ids = searcher.search(word_ids)
            row_indices = arrays.find_row_indices(words.bounds, starts)
            in_bounds = starts + searcher.length <= words.bounds[row_indices + 1]
            for offset in range(searcher.length):
                is_hit[starts[in_bounds] + offset] = True
            row_indices, matched_ids = np.divmod(
                np.unique((row_indices << 32 | matched_ids)[in_bounds]), 1 << 32
            )
            match_indices, pattern_indices = arrays.find_matching_indices(
                matched_ids, pattern_ids
            )
            for packed_pair in np.unique(
                row_indices[match_indices] << 32 | item_indices[pattern_indices]
            ).tolist():
                row, item_index = divmod(packed_pair, 1 << 32)
                item_ids_by_row[row].add(self._item_ids[item_index])

        positions = np.flatnonzero(is_hit)
        row_indices = arrays.find_row_indices(words.bounds, positions)
        item_ids = [list(item_ids_by_row[row] - {None}) for row in range(len(texts))]
        hit_words = arrays.group_lists(
            row_indices, positions - words.bounds[row_indices], len(texts)
        )
        return words.counts, hit_words, pa.array(item_ids, pa.list_(pa.string()))


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_percent: int = 5,
    index_bytes: int = INDEX_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Flag documents that contain word windows from a ``benchmark`` of ``(item_id, text)``.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter one. Words
    are runs of ASCII alphanumerics and non-ASCII characters, with A to Z lowercased. Adds
    ``n_words``, ``hit_words`` (zero-based positions of matched words), ``n_hit``, ``item_ids``
    (sorted as strings) and ``contaminated`` (at least one word and ``min_percent`` of words match).

    The corpus is not shuffled. If the benchmark exceeds ``index_bytes``, it is split into shards
    of about that size, each searched in its own pass, and the hits are joined together.

    Null texts in either table have no words. Items with a null id still match but are omitted from
    ``item_ids``. Duplicate rows get identical results. Existing columns with an output column's
    name are replaced.
    """
    text = F.col(text_col)
    indexes = _build_indexes(benchmark, window_words, index_bytes)
    annotated = annotate(docs, text, _HIT_FIELDS, next(indexes).hits)
    hit_cols = {name: F.col(name) for name in ("hit_words", "item_ids")}

    keyed_docs = docs.select(
        F.col(id_col).alias("doc_id"), text_key(text), text.alias("text")
    )
    if extra_hits := [
        materialize(_find_benchmark_hits(keyed_docs, index)) for index in indexes
    ]:
        extra_hits_col = f"_{unique_name()}"
        hits_by_doc = (
            union_all(extra_hits)
            .groupBy(*TEXT)
            .agg(F.collect_set("hits").alias(extra_hits_col))
        )
        annotated = attach_arrays(
            annotated, hits_by_doc, extra_hits_col, id_col, text_col
        )
        hit_cols = {
            name: F.array_union(name, F.flatten(F.col(extra_hits_col)[name]))
            for name in hit_cols
        }
        annotated = annotated.withColumns(hit_cols).drop(extra_hits_col)

    n_hit = F.size("hit_words").cast("long")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    sorted_cols = {name: F.sort_array(name) for name in hit_cols}
    return annotated.withColumns(
        sorted_cols | {"n_hit": n_hit, "contaminated": contaminated}
    )


def _build_indexes(
    benchmark: DataFrame, window_words: int, size: int
) -> Iterator[BenchmarkIndex]:
    """Yield one index per benchmark shard of about ``size`` bytes, and always at least one."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    num_shards = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 1) / size)
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    for shard_id in range(num_shards):
        yield BenchmarkIndex(
            items.filter(shard == shard_id).distinct().toArrow(), window_words
        )


def _find_benchmark_hits(keyed_docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    hits = annotate(keyed_docs, F.col("text"), _HIT_FIELDS, index.hits).filter(
        F.size("hit_words") > 0
    )
    return hits.select(*TEXT, F.struct("hit_words", "item_ids").alias("hits"))
