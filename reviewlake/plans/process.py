"""Processing job: clean and label raw reviews, then load the lake and the staging table."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row

from reviewlake.cleaning.audits import compute_run_counts
from reviewlake.cleaning.dedup import deduplicate_reviews, new_reviews
from reviewlake.cleaning.reviews import clean_reviews, split_by_quality
from reviewlake.plans.lakehouse import Lakehouse
from reviewlake.plans.relabel import label_backlog
from reviewlake.plans.sync import sync_followers
from reviewlake.sentiment.hosted import HostedLabeller
from reviewlake.sentiment.labellers import Labeller, all_neutral, with_sentiment
from reviewlake.session import run_concurrently, unique_name
from reviewlake.sources.bulk import materialize_or_checkpoint, materialize_compressed
from reviewlake.sources.tables import Load

log = logging.getLogger(__name__)


def process_all(
    lake: Lakehouse, raw: DataFrame, labeller: Labeller = all_neutral
) -> list[Row]:
    """Backfill: overwrite the lake and the staging table, and return row counts per platform."""
    reviews, counts = _deduplicate_and_quarantine(lake, raw)
    lake.processed.replace(with_sentiment(reviews, labeller))
    sync_followers(lake)
    return counts


def process_day(
    lake: Lakehouse, ingest_date: date, labeller: Labeller = all_neutral
) -> list[Row]:
    """Incrementally load the new reviews from the raw files of one ingest date.

    With a hosted model, any remaining quota is then used to label the backlog.
    """
    reviews, counts = _deduplicate_and_quarantine(lake, lake.raw.read(ingest_date))
    append_new_reviews(lake, reviews, labeller, new_daily_batch_name(ingest_date))
    if isinstance(labeller, HostedLabeller):
        label_backlog(lake, labeller)
    return counts


def append_new_reviews(
    lake: Lakehouse, reviews: DataFrame, labeller: Labeller, batch: str | None = None
) -> None:
    """Append the ``reviews`` not yet in the lake. The input must be materialized and deduplicated.

    Existing reviews are dropped before labelling, which avoids paying for them twice and makes
    reruns idempotent. The lookup reads only the input's platform and month partitions.
    """
    if lake.processed.current():
        existing = lake.processed.read(partitions=lake.processed.partitions_of(reviews))
        reviews = materialize_or_checkpoint(new_reviews(reviews, existing), reviews)
    append_reviews(lake, reviews, labeller, batch)


def append_reviews(
    lake: Lakehouse, reviews: DataFrame, labeller: Labeller, batch: str | None = None
) -> None:
    """Label materialized ``reviews`` and append them to the lake and the staging table.

    The initial load is written even if it is empty, so that the table exists for later steps.
    """
    if not (lake.processed.current() and reviews.isEmpty()):
        lake.processed.append(with_sentiment(reviews, labeller), batch)
    sync_followers(lake)


def new_daily_batch_name(ingest_date: date) -> str:
    """Return a unique batch name for an ingest date, as late-arriving files need extra batches."""
    return f"{ingest_date}_{unique_name()}"


def get_loads_for_days(lake: Lakehouse, ingest_dates: Sequence[date]) -> list[Load]:
    """Return the loads appended to the lake for ``ingest_dates``."""
    prefixes = tuple(f"{ingest_date}_" for ingest_date in ingest_dates)
    return [
        load for load in lake.processed.current() if load.batch.startswith(prefixes)
    ]


def _deduplicate_and_quarantine(
    lake: Lakehouse, raw: DataFrame
) -> tuple[DataFrame, list[Row]]:
    """Deduplicate ``raw``, quarantine reviews with no valid copy, and return valid rows and counts."""
    reviews = materialize_compressed(deduplicate_reviews(clean_reviews(raw)))
    valid, rejected = split_by_quality(reviews)
    counts, _ = run_concurrently(
        lake.spark,
        compute_run_counts(reviews).collect,
        lambda: lake.quarantine.add(rejected),
    )
    for row in counts:
        log.info("%s: %d rows read, %d reviews accepted, %d rejected", *row)
    return valid, sorted(counts)
