"""Unsupervised theme discovery in negative comments using spherical k-means."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.numbers import percentage
from reviewlake.learning.features import with_terms
from reviewlake.operators.joins import salted_join
from reviewlake.schemas import NEGATIVE
from reviewlake.session import checkpoint, materialize

log = logging.getLogger(__name__)

NO_THEME = 0

_NUM_FEATURES = 1 << 14
_MIN_COMMENTS = 3
_MIN_LIFT = 2
_WEIGHT_STEPS_PER_NAT = 3
_TERMS_PER_THEME = 6


def assign_themes(
    reviews: DataFrame, themes: int = 24, seed: int = 1, max_passes: int = 50
) -> DataFrame:
    """Cluster negative reviews and return them with ``theme``, ``top_terms`` and ``fit`` columns.

    The vocabulary of complaint terms has no size limit: terms are joined to the comments and
    hashed into fixed-size vectors. A comment with no such terms gets ``NO_THEME``. ``fit`` is the
    fraction of a comment's terms that are among its theme's top terms. If k-means does not converge
    within ``max_passes`` iterations, a warning is logged and the current clusters are used.
    """
    negative_reviews = with_terms(reviews.filter(F.col("sentiment_label") == NEGATIVE))
    complaints = materialize(
        negative_reviews.withColumn("_id", F.monotonically_increasing_id())
    )
    terms = complaints.select("_id", F.explode(F.array_distinct("terms")).alias("term"))
    weighted_terms = materialize(
        salted_join(terms, _term_weights(reviews), ["term"], spread_by=["_id"])
    )
    if weighted_terms.isEmpty():
        return _with_theme_terms(
            complaints.withColumn("theme", F.lit(NO_THEME)), [], reviews.columns
        )

    assignments = materialize(_cluster(weighted_terms, themes, seed, max_passes))
    terms_by_theme = _top_terms(weighted_terms.join(assignments, "_id"), themes)
    themed_reviews = complaints.join(assignments, "_id", "left").fillna(
        {"theme": NO_THEME}
    )
    return _with_theme_terms(themed_reviews, terms_by_theme, reviews.columns)


def describe_themes(themed_reviews: DataFrame) -> DataFrame:
    """Summarize each theme's top terms, size, mean rating, date range and most typical comment."""
    summary = checkpoint(
        themed_reviews.groupBy(
            "theme", F.array_join("top_terms", ", ").alias("top_terms")
        ).agg(
            F.count("*").alias("complaints"),
            F.avg("rating").alias("avg_rating"),
            F.min("review_date").alias("first_seen_date"),
            F.max("review_date").alias("last_seen_date"),
            F.max(F.struct("fit", "comment"))["comment"].alias("example"),
        )
    )
    total = summary.agg(F.sum("complaints")).scalar()
    return summary.withColumn("pct_of_negative", percentage(F.col("complaints"), total))


def _term_weights(reviews: DataFrame) -> DataFrame:
    """Return each ``term`` with high lift in negative reviews, with its IDF as ``weight``.

    Stop words and product names are just as common in other reviews, so no stop list is needed.
    """
    is_complaint = F.col("sentiment_label") == NEGATIVE
    count_exprs = [
        F.count_if(is_complaint).alias("complaints"),
        F.count_if(~is_complaint).alias("others"),
    ]
    labelled = reviews.filter(F.isnotnull("sentiment_label"))
    num_complaints, num_others = labelled.agg(*count_exprs).first()
    has_min_lift = F.col("complaints") / (num_complaints + 1) >= _MIN_LIFT * F.col(
        "others"
    ) / (num_others + 1)
    weights = checkpoint(
        with_terms(labelled)
        .withColumn("term", F.explode(F.array_distinct("terms")))
        .groupBy("term")
        .agg(*count_exprs)
        .filter((F.col("complaints") >= _MIN_COMMENTS) & has_min_lift)
        .select("term", F.log1p(num_complaints / F.col("complaints")).alias("weight"))
    )

    # Drop bigrams with exactly one high-lift word, since they add nothing over that unigram.
    term_words = weights.withColumn("word", F.explode(F.split("term", " ")))
    high_lift_terms = weights.select(
        F.col("term").alias("word"), F.lit(True).alias("telling")
    )
    return (
        salted_join(term_words, high_lift_terms, ["word"], "left", spread_by=["term"])
        .groupBy("term", "weight")
        .agg(F.count("telling").between(1, F.count("*") - 1).alias("padded"))
        .filter("NOT padded")
        .drop("padded")
    )


def _cluster(
    weighted_terms: DataFrame, themes: int, seed: int, max_passes: int
) -> DataFrame:
    """Run k-means and return each comment's ``theme`` and the L2 ``norm`` of its term weights."""
    # HashingTF counts occurrences, so apply each term's weight by repeating the term.
    repeat_count = F.ceil(F.col("weight") * _WEIGHT_STEPS_PER_NAT).cast("int")
    term_bags = weighted_terms.groupBy("_id").agg(
        F.flatten(F.collect_list(F.array_repeat("term", repeat_count))).alias("bag"),
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, inputCol="bag", outputCol="counts"
    )
    normalized = Normalizer(inputCol="counts", outputCol="features").transform(
        hashing_tf.transform(term_bags)
    )
    vectors = materialize(
        normalized.select("_id", "norm", "features").sortWithinPartitions("_id")
    )
    kmeans = KMeans(k=themes, seed=seed, maxIter=max_passes, distanceMeasure="cosine")
    model = kmeans.fit(vectors)
    if model.summary.numIter >= max_passes:
        log.warning("The themes may not have converged after %d passes", max_passes)
    return model.transform(vectors).selectExpr("_id", "norm", "prediction + 1 AS theme")


def _top_terms(themed_terms: DataFrame, themes: int) -> list[list[str]]:
    """Return the highest-weighted terms in each theme's centroid."""
    rank_window = Window.partitionBy("theme").orderBy(F.desc("strength"), "term")
    top_rows = (
        themed_terms.groupBy("theme", "term")
        .agg(F.round(F.sum(F.col("weight") / F.col("norm")), 6).alias("strength"))
        .select("theme", F.row_number().over(rank_window).alias("place"), "term")
        .filter(F.col("place") <= _TERMS_PER_THEME)
        .collect()
    )
    return [
        [row.term for row in sorted(top_rows) if row.theme == n]
        for n in range(1, themes + 1)
    ]


def _with_theme_terms(
    complaints: DataFrame, terms_by_theme: list[list[str]], columns: list[str]
) -> DataFrame:
    top_terms = F.lit([[], *terms_by_theme]).cast("array<array<string>>")[
        F.col("theme")
    ]
    fit_score = F.try_divide(
        F.size(F.array_intersect("terms", top_terms)), F.size("terms")
    )
    return complaints.select(
        *columns, "theme", top_terms.alias("top_terms"), fit_score.alias("fit")
    )
