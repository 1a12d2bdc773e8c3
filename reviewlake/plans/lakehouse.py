"""Storage layout of a deployment. Jobs exchange data only through these stores."""

from pyspark.sql import SparkSession

from reviewlake import schemas
from reviewlake.schemas import BIGINT, DATE, TEXT, TIMESTAMP, build_schema
from reviewlake.session import scratch_folder, unique_name
from reviewlake.sources.arrivals import IngestDateTable
from reviewlake.sources.database import StagingDatabase
from reviewlake.sources.published import PublishedLake
from reviewlake.sources.raw_zone import RawZone
from reviewlake.sources.staging import Staging
from reviewlake.sources.tables import LakeTable
from reviewlake.warehouse.publishing import Warehouse

LEDGER = build_schema(schemas.FETCH_LEDGER, action=TEXT)
DAY_LOG = build_schema(
    arrival_date=DATE,
    platform=TEXT,
    rows_read=BIGINT,
    rejected=BIGINT,
    known=BIGINT,
    repeated=BIGINT,
    loaded=BIGINT,
)
RUN_LOG = build_schema(
    run=TEXT, step=TEXT, mode=TEXT, status=TEXT, detail=TEXT, ended_at=TIMESTAMP
)
REPAIR_REJECTS = build_schema(schemas.PROCESSED, reason=TEXT)

# Derive partitions from the review key, even if an imported row has a wrong month or unknown platform.
LAKE_PARTITIONS = {
    "platform": f"if(platform IN {schemas.PLATFORMS}, platform, 'other')",
    "year_month": "date_format(date(review_time), 'yyyy-MM')",
}


class Lakehouse:
    """The data stores under ``root``, which can be any Hadoop URI.

    ``prefix`` is prepended to the catalog namespaces. If ``database`` is set, loads are also staged
    there. If ``publish_as`` is set, loads publish the lake under that name in ``table_format``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        database: StagingDatabase | None = None,
        publish_as: str | None = None,
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.root = root
        self.database = database
        self.ledger = LakeTable(spark, f"{root}/checkpoints", LEDGER)
        self.raw = RawZone(spark, f"{root}/raw")
        self.bad_payloads = IngestDateTable(
            spark,
            f"{root}/quarantine_payloads",
            schemas.BAD_PAYLOADS,
            key=["payload_id", "fetched_at"],
            arrived="fetched_at",
        )
        self.quarantine = IngestDateTable(
            spark, f"{root}/quarantine_reviews", schemas.QUARANTINED, schemas.ROW_KEY
        )
        self.processed = LakeTable(
            spark,
            f"{root}/processed",
            schemas.PROCESSED,
            LAKE_PARTITIONS,
            sort_by=("review_date", "item_id"),
            bulk=True,
        )
        self.published = publish_as and PublishedLake(
            spark, f"{root}/published_{table_format}", publish_as, table_format
        )
        self.repair_rejects = LakeTable(
            spark, f"{root}/quarantine_repairs", REPAIR_REJECTS
        )
        self.staging = Staging(spark, f"{root}/staging", f"{root}/archive")
        self.warehouse = Warehouse(spark, f"{root}/warehouse", prefix)
        self.day_log = LakeTable(spark, f"{root}/logs/days", DAY_LOG)
        self.run_log = LakeTable(spark, f"{root}/logs/runs", RUN_LOG)


def create_scratch_lakehouse(spark: SparkSession, **options) -> Lakehouse:
    """Create an empty lakehouse in shared scratch space, with a unique catalog prefix."""
    prefix = f"scratch_{unique_name()}_"
    return Lakehouse(spark, scratch_folder(spark, "lakehouse"), prefix, **options)
