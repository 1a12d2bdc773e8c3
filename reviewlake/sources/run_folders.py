"""Read raw files uploaded by standalone collectors to ``<source>/<yyyyMMdd_HHmmss>/*.parquet``."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake import schemas
from reviewlake.operators.grouping import union_all
from reviewlake.sources.raw_zone import RawZone
from reviewlake.sources.scans import read_sources


def read_run_folders(
    spark: SparkSession,
    root: str,
    day: date | None = None,
    source_schemas: Mapping[str, StructType] = schemas.COLLECTED,
) -> dict[str, DataFrame]:
    """Read each source's run directories, optionally limited to ``day``.

    The files have no lineage columns, so ``ingest_ts`` is parsed from the directory name (midnight
    if it has only a date), and ``source_file`` and ``pos`` identify the row.
    """
    run_glob = f"{day:%Y%m%d}*" if day else "[0-9]" * 8 + "*"
    paths = {source: f"{root}/{source}/{run_glob}" for source in source_schemas}
    sources = read_sources(spark, paths, source_schemas, pathGlobFilter="*.parquet")
    return {source: _with_lineage(df) for source, df in sources.items()}


def summarize_runs(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, item count and latest review time for each source and run."""
    return union_all(
        df.groupBy(
            F.lit(source).alias("source"), F.col("ingest_ts").alias("run_time")
        ).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("item_id").alias("item_count"),
            F.max("review_time").alias("last_review_time"),
        )
        for source, df in sources.items()
    )


def import_run_folders(zone: RawZone, root: str, day: date | None = None) -> None:
    """Copy uploads into the raw zone, compacting small files and skipping existing rows."""
    for platform, df in read_run_folders(zone.spark, root, day).items():
        zone.land_unnumbered(platform, df, ["source_file", "pos"])


def _with_lineage(df: DataFrame) -> DataFrame:
    source_file = F.substring_index("_metadata.file_path", "/", -2)
    run_timestamp = F.regexp_extract(source_file, r"\A[0-9]{8}(_[0-9]{6})?", 0)
    timestamp_digits = F.rpad(F.translate(run_timestamp, "_", ""), 14, "0")
    return df.withColumns(
        {
            "ingest_ts": F.to_timestamp_ntz(timestamp_digits, F.lit("yyyyMMddHHmmss")),
            "source_file": source_file,
            "pos": F.col("_metadata.row_index").cast("int"),
        }
    )
