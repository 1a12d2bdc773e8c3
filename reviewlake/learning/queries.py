"""Entry points for fitting models on a dataset directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.dataset import latest_arrival_day, read_table, read_valid_reviews
from reviewlake.learning import local_classifier, negative_odds, ratings, themes
from reviewlake.session import materialize, scratch_folder
from reviewlake.sources.scans import repartition_small_scan
from reviewlake.warehouse.models import filter_valid_reviews

log = logging.getLogger(__name__)


def reviewer_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product ratings adjusted for reviewer bias and small sample sizes."""
    return ratings.compute_adjusted_ratings(read_valid_reviews(spark, data_dir))


def learn_negative_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of delivery days and flash sales on the odds of a negative review."""
    return negative_odds.fit_negative_odds(read_valid_reviews(spark, data_dir))


def learn_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on older labelled reviews, save the model, and use it to score every distinct review.

    Accuracy and recall on the held-out latest loads are logged and saved alongside the model.
    """
    staged = read_table(spark, data_dir, "staged_reviews")
    reviews = filter_valid_reviews(staged).select(
        "ingest_seq", "ingest_ts", "sentiment_label", "comment"
    )
    reviews = local_classifier.with_split(
        reviews.distinct(), latest_arrival_day(staged)
    )
    output_dir = scratch_folder(spark, "classifier")
    train_reviews = reviews.filter(F.col("split") == local_classifier.TRAIN)
    local_classifier.train(train_reviews, f"{output_dir}/model")
    predictions = materialize(
        local_classifier.predict(reviews, f"{output_dir}/model").select(
            "ingest_seq", "split", "sentiment_label", "predicted_label", "confidence"
        )
    )
    test_predictions = predictions.filter(F.col("split") == local_classifier.TEST)
    local_classifier.evaluate(test_predictions).write.parquet(
        f"{output_dir}/evaluation"
    )
    for row in spark.read.parquet(f"{output_dir}/evaluation").collect():
        log.info(
            "Test recall of %s: %s", row.sentiment_label or "all labels", row.recall
        )
    return predictions


def discover_complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster negative comments into themes, each with its top terms, size and an example."""
    reviews = read_valid_reviews(spark, data_dir)
    projected = reviews.select("comment", "sentiment_label", "rating", "review_date")
    return themes.describe_themes(
        themes.assign_themes(repartition_small_scan(projected))
    )
