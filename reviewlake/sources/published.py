"""Publish the lake as a standard catalog table for readers unaware of the load layout."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.cleaning.dedup import build_month_range_predicate, new_reviews
from reviewlake.schemas import STAGING, conform_to_schema
from reviewlake.session import materialize, unique_name
from reviewlake.sources import catalog, files
from reviewlake.sources.arrivals import build_append_writer
from reviewlake.sources.bulk import COMPRESSION

_PARTITIONS = ("platform", "year_month")
_VERSION_MARKER = re.compile(r"(.*)/_upto-(\d+)")


def with_safe_partitions(reviews: DataFrame) -> DataFrame:
    """Replace platform and month values that are unsafe as directory names with null."""
    is_safe = {name: F.col(name).rlike(r"\A[ -~]{1,64}\z") for name in _PARTITIONS}
    return reviews.withColumns(
        {name: F.when(is_safe[name], F.col(name)) for name in is_safe}
    )


class PublishedLake:
    """A catalog table of the 18 staging columns, partitioned by platform and stored month.

    Any installed ``table_format`` is supported. The location of table ``name`` contains exactly one
    copy of each current row, and appends write to it in place. A replacement writes a new directory
    under ``root`` before the table is repointed, leaving the old one to your retention policy.
    Partition values that are empty or unsafe as directory names are read as null.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, table_format: str = "parquet"
    ):
        if not all(
            part.isidentifier() for part in [*name.split("."), *table_format.split(".")]
        ):
            raise ValueError(
                f"Not a table name and a format: {name!r}, {table_format!r}"
            )
        self.spark = spark
        self.root = root
        self.name = name
        self.table_format = table_format

    def state(self) -> tuple[int, str | None]:
        """Return the latest lake load number in the table, and the table's location."""
        markers = map(
            _VERSION_MARKER.fullmatch,
            files.matching(self.spark, f"{self.root}/*/_upto-*"),
        )
        return max(
            ((int(marker[2]), marker[1]) for marker in markers), default=(0, None)
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, f"{self.root}/from-{version}-{unique_name()}", version)

    def append(self, reviews: DataFrame, version: int) -> None:
        """Append new, deduplicated ``reviews``, skipping any written by an interrupted attempt."""
        _, table_dir = self.state()
        attempt_marker = f"{table_dir}/_begun-{version}"
        if files.exists(self.spark, attempt_marker):
            existing_df = (
                self.spark.read.format(self.table_format)
                .schema(STAGING)
                .load(table_dir)
            )
            reviews = materialize(
                new_reviews(
                    reviews, existing_df.filter(build_month_range_predicate(reviews))
                )
            )
        files.make_folder(self.spark, attempt_marker)
        self._write(reviews, table_dir, version)

    def publish(self) -> None:
        """Sync the catalog entry with the stored data."""
        _, table_dir = self.state()
        if namespace := self.name.rpartition(".")[0]:
            catalog.create_namespace(
                self.spark, namespace, f"{self.root}/{namespace}.db"
            )
        catalog.publish_partitioned(
            self.spark, self.name, STAGING, table_dir, self.table_format, _PARTITIONS
        )

    def _write(self, df: DataFrame, table_dir: str, version: int) -> None:
        writer = build_append_writer(
            with_safe_partitions(conform_to_schema(df, STAGING)),
            *_PARTITIONS,
            source=df,
        )
        if self.table_format == "parquet":
            writer = writer.option("compression", COMPRESSION)
        writer.format(self.table_format).save(table_dir)
        files.make_folder(self.spark, f"{table_dir}/_upto-{version}")
