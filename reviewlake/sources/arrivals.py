"""Append-only Parquet tables partitioned by ingest date, for raw and quarantined data."""

import secrets
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from reviewlake.functions.times import day_of
from reviewlake.operators.joins import NULL_SAFE_KEY, with_null_safe_key
from reviewlake.schemas import empty_dataframe
from reviewlake.sources import files
from reviewlake.sources.bulk import COMPRESSION, repartition_for_write

PARTITION_COLUMN = "ingest_date"


def build_append_writer(
    df: DataFrame, *partition_by: str, source: DataFrame | None = None
) -> DataFrameWriter:
    """Build a partitioned append writer that avoids small files; see ``repartition_for_write``."""
    writer = (
        repartition_for_write(df, partition_by, source)
        .write.mode("append")
        .partitionBy(*partition_by)
    )
    # A unique attempt ID prevents this write from committing files left by a crashed write.
    return writer.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    )


class IngestDateTable:
    """A table keyed by ``key`` and partitioned by ``ingest_date``, the date of column ``arrived``.

    Files are never rewritten, so a streaming reader sees each row once. Set ``bulk`` if the table
    receives about as many rows as were read from the source; large loads then skip the rebalance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        arrived: str = "ingest_ts",
        bulk: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.arrived = arrived
        self.bulk = bulk

    def folder(self, day: date | None = None) -> str:
        """Return the partition path for ``day``, or a glob matching all partitions."""
        return f"{self.path}/{PARTITION_COLUMN}={day or '*'}"

    def days(self) -> list[date]:
        """Return the dates of the existing partitions, oldest first."""
        partition_paths = files.matching(self.spark, self.folder())
        return [date.fromisoformat(path.rpartition("=")[2]) for path in partition_paths]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all partitions, or only those for ``days`` without listing files in the others."""
        existing_days = set(self.days())
        selected_days = sorted(
            existing_days if days is None else existing_days.intersection(days)
        )
        if not selected_days:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self.folder, selected_days)
        )

    def add(self, df: DataFrame, days: Sequence[date] | None = None) -> None:
        """Append the rows not already in the table, so that retries are idempotent.

        ``df`` must be unique by key, and is evaluated twice unless its ``days`` are provided.
        Nothing is written if there are no days.
        """
        days = self.days_of(df) if days is None else days
        if not days:
            return
        existing_keys_df = with_null_safe_key(self.read(days), self.key).select(
            NULL_SAFE_KEY
        )
        new_df = with_null_safe_key(df, self.key).join(
            existing_keys_df, NULL_SAFE_KEY, "left_anti"
        )
        projected_df = new_df.select(
            *[name for name in self.schema.names if name in df.columns]
        )
        output_df = projected_df.withColumn(PARTITION_COLUMN, day_of(self.arrived))
        writer = build_append_writer(
            output_df, PARTITION_COLUMN, source=df if self.bulk else None
        )
        writer.parquet(self.path, compression=COMPRESSION)

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the distinct ingest dates in ``df``."""
        return [day for (day,) in df.select(day_of(self.arrived)).distinct().collect()]
