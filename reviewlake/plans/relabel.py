"""Backfill sentiment labels for reviews that are already loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.sieve import (
    split_match_candidates,
    split_duplicate_candidates,
)
from reviewlake.plans.lakehouse import Lakehouse
from reviewlake.plans.sync import sync_followers, with_new_labels
from reviewlake.schemas import LINEAGE, NEUTRAL, REVIEW_KEY
from reviewlake.sentiment.calls import COUNT_MISMATCH, ERROR, OK, UNSENT
from reviewlake.sentiment.labellers import Labeller, with_sentiment
from reviewlake.session import unique_name
from reviewlake.sources.bulk import materialize_or_checkpoint

_LABEL_RESULT_COLUMNS = (
    "settled",
    "sentiment_label",
    "sentiment_score",
    "label_status",
)


def relabel(lake: Lakehouse, labeller: Labeller) -> int:
    """Run ``labeller`` on the lake's neutral and unlabelled reviews, and return the number updated.

    Loads do not block on labelling: a review is loaded as neutral if its call fails or there is no
    labeller, and with a null label if the quota is exhausted. This corrects those labels, rewriting
    only the affected month and ingest date partitions. Staging is updated immediately in every
    storage tier, and the models on their next run.
    """
    label = F.col("sentiment_label")
    return _relabel_reviews(lake, labeller, label.isNull() | (label == NEUTRAL))


def label_backlog(lake: Lakehouse, labeller: Labeller) -> int:
    """Like ``relabel``, but only for reviews that were never sent or whose call failed."""
    return _relabel_reviews(lake, labeller, _is_label_pending())


def _relabel_reviews(lake: Lakehouse, labeller: Labeller, needs_label: Column) -> int:
    previous_label = F.when(
        ~_is_label_pending().eqNullSafe(True), F.col("sentiment_label")
    ).alias("settled")
    candidates = lake.processed.read().filter(needs_label & F.isnotnull("platform"))
    comments = candidates.select(*REVIEW_KEY, *LINEAGE.names, "comment", previous_label)
    num_changed, batch = 0, unique_name()
    if not comments.isEmpty():
        has_response = F.col("label_status").isin(OK, COUNT_MISMATCH)
        is_changed = ~F.col("sentiment_label").eqNullSafe(F.col("settled"))
        duplicate_candidates, unique_rows = split_duplicate_candidates(
            comments, ["ingest_seq"]
        )
        to_label = materialize_or_checkpoint(
            duplicate_candidates.distinct().union(unique_rows), comments
        )
        labelled = with_sentiment(to_label, labeller)
        results = materialize_or_checkpoint(
            labelled.select(*REVIEW_KEY, *LINEAGE.names, *_LABEL_RESULT_COLUMNS),
            to_label,
        )
        changes = results.filter(has_response & is_changed).withColumn(
            "changed_in", F.lit(batch)
        )
        if num_changed := changes.count():
            lake.processed.upsert(changes, _apply_label_changes, batch)
    sync_followers(lake)
    return num_changed


def _apply_label_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    candidates, unmatched = split_match_candidates(existing, ["ingest_seq"], changes)
    return (
        with_new_labels(candidates, changes).select(existing.columns).union(unmatched)
    )


def _is_label_pending() -> Column:
    return F.col("label_status").isin(UNSENT, ERROR)
