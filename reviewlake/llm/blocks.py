"""Apply vectorised functions to a text column in blocks of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reviewlake.llm import arrays
from reviewlake.session import unique_name

BLOCK_BYTES = 4 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, values: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array; nulls become empty texts."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(np.frombuffer(data or b"", np.uint8), bounds)[0 : len(values)]

    def to_arrow(self) -> pa.Array:
        """Return a view of the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row_slice: slice) -> "Texts":
        bounds = self.bounds[row_slice.start : row_slice.stop + 1]
        return Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def translate(self, table: bytes) -> "Texts":
        """Map every byte through a 256-entry lookup table."""
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.bounds
        )

    def blocks(self, size: int = BLOCK_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Yield ``(row_slice, block)`` pairs of up to ``size`` bytes, never splitting a text."""
        return (
            (row_slice, self[row_slice])
            for row_slice in arrays.iter_chunks(self.bounds, size)
        )


def annotate(
    df: DataFrame, text: Column, schema_ddl: str, block_fn: Callable[[Texts], Sequence]
) -> DataFrame:
    """Add the columns in ``schema_ddl``; ``block_fn`` maps each block to one array per column.

    Only ``text`` is sent to Python, with nulls treated as empty, and there is no shuffle. Each task
    has its own copy of ``block_fn``, so it can safely keep a cache. Existing columns with the same
    name as an output column are replaced.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    names = schema.names
    arrow_type = to_arrow_type(schema)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, block in Texts.from_arrow(batch).blocks():
                yield pa.StructArray.from_arrays(block_fn(block), names).cast(
                    arrow_type
                )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    annotate_udf = F.arrow_udf(annotate_batches, schema).asNondeterministic()
    result_col = f"_{unique_name()}"
    annotated = df.withColumn(result_col, annotate_udf(text.cast("binary")))
    return annotated.withColumns(
        {name: F.col(result_col)[name] for name in names}
    ).drop(result_col)


def map_blocks(
    df: DataFrame,
    schema_ddl: str,
    block_fn: Callable[[Texts, pa.RecordBatch], Sequence],
) -> DataFrame:
    """Flat-map ``block_fn`` over blocks of the ``text`` column, passing each block and its rows."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = pa.schema(to_arrow_type(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, block in Texts.from_arrow(batch["text"]).blocks():
                columns = list(block_fn(block, batch[row_slice]))
                yield pa.record_batch(columns, names=arrow_schema.names).cast(
                    arrow_schema
                )

    return df.mapInArrow(map_batches, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one block, unless the session already sets a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BLOCK_BYTES * 15 // 16)
