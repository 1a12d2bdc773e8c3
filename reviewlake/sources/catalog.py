"""Spark catalog registration. All tables are external, so the catalog owns no data."""

from collections.abc import Sequence
from urllib.parse import SplitResult, unquote, urlsplit

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from reviewlake.sources import files

# These formats need partition recovery; other table formats track their own partitions.
_PLAIN_FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet")


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {name} {_location_clause(spark, location)}"
    )


def publish_table(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Point table ``name`` at the Parquet files in ``location``; readers switch atomically."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET {_location_clause(spark, location)}")
    else:
        using_clause = f"USING parquet OPTIONS (recursiveFileLookup true) {_location_clause(spark, location)}"
        spark.sql(f"CREATE TABLE {name} ({_columns_ddl(schema)}) {using_clause}")


def publish_partitioned(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    table_format: str,
    partition_by: Sequence[str],
) -> None:
    """Point table ``name`` at a partitioned directory and register its current partitions.

    The catalog stores a location per partition, so a relocated table is dropped and recreated. A
    managed table or view of the same name is rejected, since dropping it could lose data.
    """
    if spark.catalog.tableExists(name):
        metadata = {
            key: value
            for key, value, _ in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if metadata.get("Type") != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        if _parse_uri(metadata["Location"]) != _parse_uri(
            files.qualify_path(spark, location)
        ):
            spark.sql(f"DROP TABLE {name}")
    using_clause = f"USING {table_format} PARTITIONED BY ({', '.join(partition_by)})"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_columns_ddl(schema)}) {using_clause} {_location_clause(spark, location)}"
    )
    if table_format in _PLAIN_FILE_FORMATS:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def _parse_uri(uri: str) -> SplitResult:
    return urlsplit(unquote(uri))


def _location_clause(spark: SparkSession, location: str) -> str:
    escaped = (
        files.qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped}'"
