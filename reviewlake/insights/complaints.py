"""Analyze negative reviews for topics, distinctive terms and counterfeit reports."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.numbers import percentage, ratio, sortable_ratio
from reviewlake.functions.text import fold, mentions, words
from reviewlake.insights.brands import brand_or_unknown
from reviewlake.insights.pricing import ON_SALE
from reviewlake.insights.trends import sum_over_days
from reviewlake.operators.phrases import find_phrases
from reviewlake.schemas import NEGATIVE, POSITIVE, PRODUCT_KEY
from reviewlake.warehouse.figures import filter_with_product_key

# Phrases that indicate a counterfeit report, lowercased and NFC-normalized.
COUNTERFEIT_PHRASES = ("fake", "hàng giả")
OTHER_TOPIC = "other"


def with_topics(df: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add a ``topics`` array of the topics with a keyword match in the comment."""
    phrases = keywords.selectExpr("keyword AS phrase", "topic AS value")
    matches = find_phrases(
        df, "comment", phrases, whole_words=True, row_key=["ingest_seq"]
    )
    return matches.withColumnRenamed("found", "topics")


def topic_breakdown(reviews: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count negative reviews by brand, sale status and topic; a review can have several topics."""
    negative_reviews = reviews.filter(F.col("sentiment_label") == NEGATIVE).select(
        "ingest_seq",
        "comment",
        brand_or_unknown(),
        F.col("flash_sale").eqNullSafe(ON_SALE).alias("on_sale"),
    )
    group_cols = ["brand", "on_sale"]
    return (
        with_topics(negative_reviews, keywords)
        .groupBy(*group_cols, F.sort_array("topics").alias("topics"))
        .count()
        .withColumn("negative", F.sum("count").over(Window.partitionBy(*group_cols)))
        .withColumn("topic", F.explode_outer("topics"))
        .fillna(OTHER_TOPIC, "topic")
        .groupBy(*group_cols, "topic")
        .agg(
            F.sum("count").alias("complaints"),
            percentage(F.sum("count"), F.max("negative")).alias("pct_of_negative"),
        )
    )


def find_distinctive_negative_terms(
    reviews: DataFrame, top_n: int = 20, min_negative: int = 3
) -> DataFrame:
    """Return each brand's ``top_n`` terms by lift in negative versus positive reviews."""
    label = F.col("sentiment_label")
    non_neutral = reviews.filter(label.isin(NEGATIVE, POSITIVE)).withColumn(
        "brand", brand_or_unknown()
    )

    def count_labels(suffix: str) -> list:
        return [
            F.count_if(label == name).alias(f"{name}_{suffix}")
            for name in (NEGATIVE, POSITIVE)
        ]

    # Apply add-one smoothing. Ranking omits brand totals, which scale a brand's lifts equally.
    negative_count = F.col("negative_reviews") + 1
    positive_count = F.col("positive_reviews") + 1
    rank_window = Window.partitionBy("brand").orderBy(
        sortable_ratio(negative_count, positive_count).desc(),
        F.desc("negative_reviews"),
        "term",
    )
    top_terms = (
        non_neutral.withColumn("comment", fold(F.col("comment")))
        .withColumn("term", F.explode(F.array_distinct(words(F.col("comment")))))
        .groupBy("brand", "term")
        .agg(*count_labels("reviews"))
        .filter(F.col("negative_reviews") >= min_negative)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    negative_rate = ratio(negative_count, F.col("negative_total") + 2)
    lift = negative_rate / ratio(positive_count, F.col("positive_total") + 2)
    return top_terms.join(
        non_neutral.groupBy("brand").agg(*count_labels("total")), "brand"
    ).select(
        "brand",
        "place",
        "term",
        "negative_reviews",
        "positive_reviews",
        lift.alias("lift"),
    )


def filter_counterfeit_reports(
    reviews: DataFrame, phrases: Sequence[str] = COUNTERFEIT_PHRASES
) -> DataFrame:
    """Return negative product reviews containing a counterfeit phrase. Supports streaming input."""
    has_match = reduce(
        or_, [mentions(F.col("folded"), F.lit(phrase)) for phrase in phrases]
    )
    negative = filter_with_product_key(reviews).filter(
        F.col("sentiment_label") == NEGATIVE
    )
    return (
        negative.withColumn("folded", fold(F.col("comment")))
        .filter(has_match)
        .drop("folded")
    )


def detect_counterfeit_spikes(
    reviews: DataFrame,
    phrases: Sequence[str] = COUNTERFEIT_PHRASES,
    min_hits: int = 2,
    factor: float = 2,
    prior_days: int = 7,
) -> DataFrame:
    """Find product-days whose reports reach ``min_hits`` and ``factor`` times the trailing mean."""
    hits = F.col("hits")
    prior_hits = F.col("prior_hits")
    return (
        filter_counterfeit_reports(reviews.filter(F.isnotnull("review_date")), phrases)
        .groupBy(*PRODUCT_KEY, "review_date")
        .agg(F.count("*").alias("hits"))
        .withColumn("prior_hits", sum_over_days("hits", -prior_days, -1))
        .filter((hits >= min_hits) & (hits * prior_days >= prior_hits * factor))
        .select(
            "platform",
            "item_id",
            F.col("review_date").alias("alert_date"),
            hits,
            prior_hits,
            (prior_hits / prior_days).alias("prior_daily_mean"),
        )
    )
