"""The raw zone: unprocessed reviews stored under ``<root>/<platform>/ingest_date=<day>``."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions.times import day_of
from reviewlake.operators.grouping import union_all
from reviewlake.operators.joins import NULL_SAFE_KEY, with_null_safe_key
from reviewlake.operators.ordering import with_row_number
from reviewlake.session import run_concurrently
from reviewlake.sources import files
from reviewlake.sources.arrivals import IngestDateTable
from reviewlake.sources.scans import read_sources, union_sources

# Lineage for rows whose ingest_seq is assigned by the raw zone: a position in a payload or file.
ORIGIN = schemas.build_schema(
    payload_id=schemas.BIGINT, source_file=schemas.TEXT, pos=schemas.INT
)


class IngestSequence:
    """The ``ingest_seq`` high-water mark, stored as an empty directory's name under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def last(self) -> int | None:
        """Return the highest reserved sequence number, if any."""
        markers = files.matching(self.spark, f"{self.path}/upto=*")
        return max((int(marker.rpartition("=")[2]) for marker in markers), default=None)

    def reserve(self, max_seq: int) -> None:
        """Reserve all sequence numbers through ``max_seq`` so they are never reused."""
        files.make_folder(self.spark, f"{self.path}/upto={max_seq}")


class _SequencedTable(IngestDateTable):
    """Reserves sequence numbers before writing, so a failure leaves at most a sequence gap."""

    def __init__(self, zone: "RawZone", platform: str):
        schema = schemas.build_schema(schemas.RAW[platform], ORIGIN)
        super().__init__(
            zone.spark, f"{zone.root}/{platform}", schema, ["ingest_seq"], bulk=True
        )
        self._reserve = zone.reserve

    def add(self, df: DataFrame, days: Sequence[date] | None = None) -> None:
        max_seq_by_day = dict(
            df.groupBy(day_of("ingest_ts")).max("ingest_seq").collect()
        )
        if max_seq_by_day:
            self._reserve(max(max_seq_by_day.values()))
            super().add(df, days or list(max_seq_by_day))


class RawZone:
    """Schema-validated raw review files for all platforms."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.platforms = {
            platform: _SequencedTable(self, platform) for platform in schemas.RAW
        }
        self._numbers = IngestSequence(spark, f"{root}/_numbers")

    def days(self) -> list[date]:
        """Return the distinct ingest dates across all platforms, oldest first."""
        return sorted(
            {day for table in self.platforms.values() for day in table.days()}
        )

    def read(self, *days: date) -> DataFrame:
        """Read the union of all platforms, scanning only the partitions for ``days`` if given."""
        pattern = "{" + ",".join(map(str, days)) + "}" if days else None
        paths = {
            platform: table.folder(pattern)
            for platform, table in self.platforms.items()
        }
        return union_sources(*read_sources(self.spark, paths, schemas.RAW).values())

    def land(self, sources: Mapping[str, DataFrame]) -> None:
        """Write each platform's rows, skipping existing ones. Rows must already have lineage."""
        for platform, df in sources.items():
            schemas.require_schema(df, schemas.RAW[platform], f"Raw {platform} reviews")
        writes = [partial(self.platforms[name].add, df) for name, df in sources.items()]
        run_concurrently(self.spark, *writes)

    def land_unnumbered(
        self, platform: str, df: DataFrame, origin_cols: Sequence[str]
    ) -> None:
        """Assign the next ``ingest_seq`` values in ``origin_cols`` order and write the rows.

        ``origin_cols`` are the ``ORIGIN`` columns that identify a row within its item and ingest
        timestamp. Previously landed rows are skipped. ``df`` is evaluated more than once.
        """
        origin_types = {name: ORIGIN[name].dataType for name in origin_cols}
        expected_schema = schemas.build_schema(
            schemas.COLLECTED[platform], ingest_ts=schemas.TIMESTAMP, **origin_types
        )
        schemas.require_schema(df, expected_schema, f"Collected {platform} reviews")
        table = self.platforms[platform]
        if table.days():
            join_keys = [*origin_cols, "ingest_ts", "item_id"]
            existing_df = with_null_safe_key(table.read(table.days_of(df)), join_keys)
            df = with_null_safe_key(df, join_keys).join(
                existing_df, NULL_SAFE_KEY, "left_anti"
            )
        numbered_df = with_row_number(
            df.drop(*NULL_SAFE_KEY), origin_cols, "ingest_seq"
        )
        table.add(
            numbered_df.withColumn(
                "ingest_seq", F.col("ingest_seq") + self.last_number()
            )
        )

    def last_number(self) -> int:
        """Return the highest ``ingest_seq`` in use, scanning the data only if no marker exists."""
        max_seq = self._numbers.last()
        if max_seq is None and self.days():
            seq_dfs = [
                table.read().select("ingest_seq") for table in self.platforms.values()
            ]
            max_seq = union_all(seq_dfs).agg(F.max("ingest_seq")).first()[0]
        return max_seq or 0

    def reserve(self, max_seq: int) -> None:
        """Prevent the zone from assigning any ``ingest_seq`` up to and including ``max_seq``."""
        self._numbers.reserve(max(max_seq, self.last_number()))

    def describe(self) -> DataFrame:
        """Return summary statistics for each platform and ingest date."""
        return union_all(
            table.read()
            .withColumn("file", F.input_file_name())
            .groupBy("platform", day_of("ingest_ts").alias("ingest_date"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("item_id").alias("item_count"),
                F.coalesce(F.sum(F.length("comment")), F.lit(0)).alias("comment_chars"),
                F.min("ingest_ts").alias("first_ingest"),
                F.max("ingest_ts").alias("last_ingest"),
                F.count_distinct("file").alias("file_count"),
            )
            for table in self.platforms.values()
        )
