"""Collection job: ingest captured responses into raw review files and update the checkpoints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.collection.decoding import decode_payloads
from reviewlake.collection.fetches import with_source_columns
from reviewlake.collection.ledger import get_due_fetches, merge_ledger
from reviewlake.operators.grouping import fingerprint
from reviewlake.plans.lakehouse import Lakehouse
from reviewlake.schemas import BAD_PAYLOADS, COLLECTED, PAYLOADS, PLATFORMS
from reviewlake.session import run_concurrently, materialize
from reviewlake.sources.scans import repartition_small_scan


def collect(
    lake: Lakehouse, payloads: DataFrame, platforms: Sequence[str] = PLATFORMS
) -> None:
    """Ingest reviews for listed products that are due a fetch, and quarantine undecodable payloads.

    The ledger is written last, so a restart selects the same products and writes only their
    missing rows. The job is a no-op once the ledger has recorded this exact set of payloads.
    """
    payloads = payloads.filter(F.col("platform").isin(*platforms))
    batch = fingerprint(payloads.select(PAYLOADS.names))
    if lake.ledger.has(batch):
        return
    ledger = lake.ledger.read()
    decoded = materialize(decode_payloads(repartition_small_scan(payloads)))
    rejected = (
        decoded.filter(F.isnotnull("reason")).select(BAD_PAYLOADS.names).distinct()
    )
    fetches, _ = run_concurrently(
        lake.spark,
        lambda: materialize(get_due_fetches(decoded, ledger)),
        lambda: lake.bad_payloads.add(rejected),
    )
    for platform in platforms:
        lake.raw.land_unnumbered(
            platform, _build_raw_rows(fetches, platform), ["payload_id", "pos"]
        )
    lake.ledger.replace(merge_ledger(ledger, fetches), batch)


def _build_raw_rows(fetches: DataFrame, platform: str) -> DataFrame:
    reviews = fetches.filter(F.col("platform") == platform).select(
        "*", F.inline("reviews")
    )
    return with_source_columns(reviews, platform).select(
        *COLLECTED[platform].names,
        F.col("fetched_at").alias("ingest_ts"),
        "payload_id",
        "pos"
    )
