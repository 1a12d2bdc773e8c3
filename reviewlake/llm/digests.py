"""Compute digests of segmented texts without reassembling long texts in memory."""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reviewlake.llm.blocks import limit_arrow_batch_size


def digest_segments(segments: DataFrame, key: str, texts: Sequence[str]) -> DataFrame:
    """Return the hex SHA-256 of each ``texts`` column and the sum of every other column per ``key``.

    Each row is segment number ``segment`` of ``n_segments`` for its key. Only the key may be null.
    Single-segment keys are hashed without a shuffle. SHA-256 is sequential, so the segments of any
    other key are sorted and streamed through a single task, one batch at a time.
    """
    single_segment_df = segments.where("n_segments = 1").drop("segment", "n_segments")
    hashed_df = single_segment_df.withColumns(
        {name: F.sha2(name, 256) for name in texts}
    )
    multi_segment_df = segments.where("n_segments > 1")
    if multi_segment_df.isEmpty():
        return hashed_df
    limit_arrow_batch_size(segments.sparkSession)
    sorted_df = multi_segment_df.repartition(key).sortWithinPartitions(key, "segment")
    binary_df = sorted_df.withColumns(
        {name: F.col(name).cast("binary") for name in texts}
    )
    digest_fn = partial(
        _digest_batches, key=key, texts=texts, schema=to_arrow_schema(hashed_df.schema)
    )
    return hashed_df.union(binary_df.mapInArrow(digest_fn, hashed_df.schema))


def _digest_batches(
    batches: Iterator[pa.RecordBatch], key: str, texts: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for key_value, segments in groupby(rows, itemgetter(key)):
        hashers = {name: hashlib.sha256() for name in texts}
        sums = {name: 0 for name in schema.names if name not in (key, *texts)}
        for segment in segments:
            for name, hasher in hashers.items():
                hasher.update(segment[name])
            for name in sums:
                sums[name] += segment[name]
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist([{key: key_value} | digests | sums], schema)
