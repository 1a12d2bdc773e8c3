"""Sentiment labelling strategies for review loads.

A labeller is a callable that adds ``sentiment_label`` to a DataFrame of reviews and preserves every
row. ``HostedLabeller`` also implements this interface.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.schemas import NEGATIVE, NEUTRAL, POSITIVE
from reviewlake.sentiment.answers import attach_best_labels
from reviewlake.sentiment.calls import DISABLED, OK, UNSENT, Classifier
from reviewlake.sentiment.classifier import label_rows
from reviewlake.sentiment.lexicon import score_comments
from reviewlake.sentiment.limits import HOSTED_LIMITS, CallLimits
from reviewlake.sources.tables import LakeTable

Labeller = Callable[[DataFrame], DataFrame]


def all_neutral(reviews: DataFrame) -> DataFrame:
    """Label every review neutral, as a fallback when there is no lexicon or classifier."""
    return reviews.withColumns(
        {"sentiment_label": F.lit(NEUTRAL), "label_status": F.lit(DISABLED)}
    )


def lexicon_labeller(lexicon: DataFrame) -> Labeller:
    """Return a labeller that uses a lexicon table of terms and their kinds."""
    return partial(score_comments, lexicon=lexicon)


def classifier_labeller(
    classifier: Classifier, store: LakeTable, limits: CallLimits = HOSTED_LIMITS
) -> Labeller:
    """Return a labeller that calls a batch classifier and saves the results in ``store``."""
    return partial(label_rows, classifier=classifier, store=store, limits=limits)


def recorded_labeller(requests: DataFrame, responses: DataFrame) -> Labeller:
    """Return a labeller that reads labels from an externally recorded log of model calls."""
    return partial(attach_best_labels, requests=requests, responses=responses)


def with_sentiment(reviews: DataFrame, labeller: Labeller) -> DataFrame:
    """Label ``reviews`` and score them +1, -1 or 0, so that all labellers share one scale.

    If ``label_status`` is ``unsent``, the label and score are null, so no mart counts it as neutral.
    """
    labelled = labeller(reviews)
    status = F.col("label_status") if "label_status" in labelled.columns else F.lit(OK)
    label = F.when(status != UNSENT, F.col("sentiment_label"))
    score = (label == POSITIVE).cast("double") - (label == NEGATIVE).cast("double")
    return labelled.withColumns(
        {"sentiment_label": label, "sentiment_score": score, "label_status": status}
    )
