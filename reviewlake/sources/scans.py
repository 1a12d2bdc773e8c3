"""Read and union raw files from sources with different schemas."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.functions.numbers import item_number, whole_number
from reviewlake.operators.grouping import union_all
from reviewlake.schemas import RAW_UNION, conform_to_schema
from reviewlake.sources import files

_NUMBERS_SENT_AS_TEXT = {"item_id": item_number, "rating": whole_number}

# A Parquet file below this size usually has one row group, which only one task can read.
_ROW_GROUP_BYTES = 64 * 2**20


def read_sources(
    spark: SparkSession,
    paths: Mapping[str, str],
    schemas: Mapping[str, StructType],
    **options,
) -> dict[str, DataFrame]:
    """Each source whose path or glob exists, with its declared schema.

    A missing source is skipped, because one collector may not have run. An unreadable one fails
    the job that scans it, and it is an error if no source exists at all.
    """
    source_dfs = {
        source: spark.read.schema(schemas[source]).options(**options).parquet(*matches)
        for source, path in paths.items()
        if (matches := files.matching(spark, path))
    }
    if not source_dfs:
        raise FileNotFoundError(f"No raw reviews at any of {sorted(paths.values())}")
    return source_dfs


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union all sources into a common schema; missing columns and malformed values become null."""
    return union_all(
        conform_to_schema(_parse_numeric_columns(df), RAW_UNION) for df in sources
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to use all cores, before expensive per-row work."""
    spark = df.sparkSession
    input_files = [unquote(uri) for uri in df.inputFiles()]
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (files.size(spark, path) < _ROW_GROUP_BYTES for path in input_files)
    return (
        df.repartition(parallelism)
        if 0 < len(input_files) < parallelism and all(is_small)
        else df
    )


def _parse_numeric_columns(df: DataFrame) -> DataFrame:
    column_types = dict(df.dtypes)
    for name, parse in _NUMBERS_SENT_AS_TEXT.items():
        if column_types.get(name) == "string":
            df = df.withColumn(name, parse(F.col(name)))
    return df
