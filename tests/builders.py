"""Helpers for building small test tables. All people, products and comments are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

INGEST_TS = datetime(2026, 3, 1, 10)
REVIEW_TIME = datetime(2026, 2, 10, 8)


def review(ingest_seq: int, **overrides) -> dict:
    """Build a valid review with a unique reviewer and defaults for the main raw and staged columns."""
    row = {
        "ingest_seq": ingest_seq,
        "ingest_ts": INGEST_TS,
        "platform": "shopee",
        "item_id": 1,
        "product_name": "gel",
        "rating": 5,
        "comment": "good value",
        "reviewer_name": f"buyer {ingest_seq}",
        "review_time": REVIEW_TIME,
        "sentiment_label": "positive",
        **overrides,
    }
    timestamp = row["review_time"]
    return {
        "review_date": timestamp and timestamp.date(),
        "year_month": timestamp and f"{timestamp:%Y-%m}",
        **row,
    }


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with exactly the columns of ``schema``, filling missing ones with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given ``schema``."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet_file(path: Path, schema: StructType, rows: Iterable[Mapping]) -> None:
    """Write ``rows`` to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all columns by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, sorted with nulls first."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def list_files(directory: Path | str) -> set[Path]:
    """Recursively list all files under ``directory``."""
    return {path for path in Path(directory).rglob("*") if path.is_file()}
