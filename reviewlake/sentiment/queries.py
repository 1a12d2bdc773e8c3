"""Sentiment labelling and monitoring queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from reviewlake.cleaning.reviews import filter_valid_rows
from reviewlake.dataset import read_cleaned, read_raw, read_table, read_valid_reviews
from reviewlake.sentiment import answers, classifier, lexicon, monitoring, prompts
from reviewlake.sentiment.limits import UNTHROTTLED_LIMITS
from reviewlake.session import scratch_folder
from reviewlake.sources.scans import repartition_small_scan

_ROW_KEY = ("platform", "ingest_seq")
_LABEL_COLUMNS = ("sentiment_label", "label_status")


def score_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label every raw comment using the lexicon."""
    lexicon_df = read_table(spark, data_dir, "sentiment_lexicon")
    return lexicon.score_comments(
        repartition_small_scan(read_raw(spark, data_dir)), lexicon_df
    ).select(
        *_ROW_KEY,
        "positive_hits",
        "negative_hits",
        "sentiment_score",
        "sentiment_label"
    )


def label_sentiment_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every raw comment in batches using a lexicon-based classifier."""
    lexicon_df = read_table(spark, data_dir, "sentiment_lexicon")
    input_df, lexicon_classifier = lexicon.offline_classifier(
        read_raw(spark, data_dir), lexicon_df
    )
    store = classifier.label_store(spark, scratch_folder(spark, "labels"))
    labelled_df = classifier.label_rows(
        input_df, lexicon_classifier, store, UNTHROTTLED_LIMITS
    )
    return labelled_df.select(*_ROW_KEY, *_LABEL_COLUMNS, "batch_size")


def build_label_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelling prompts for each day's valid comments."""
    return prompts.build_daily_prompts(filter_valid_rows(read_cleaned(spark, data_dir)))


def parse_label_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse model responses into a label and a status for each submitted comment."""
    labels_df = answers.parse_line_labels(*_read_call_logs(spark, data_dir))
    return labels_df.select("request_id", "line_no", *_ROW_KEY, *_LABEL_COLUMNS)


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row with its best recorded model label."""
    labelled_df = answers.attach_best_labels(
        read_raw(spark, data_dir), *_read_call_logs(spark, data_dir)
    )
    return labelled_df.select(
        *_ROW_KEY, "rating", "comment", "request_id", *_LABEL_COLUMNS
    )


def plan_label_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule model calls for the valid comments that are still unanswered."""
    valid_df = filter_valid_rows(read_cleaned(spark, data_dir)).select(
        *_ROW_KEY, "ingest_ts"
    )
    schedule_df = prompts.schedule_calls(
        answers.find_unanswered_rows(valid_df, *_read_call_logs(spark, data_dir))
    )
    return schedule_df.select(
        *_ROW_KEY, "call_no", "line_no", "day_no", "start_offset_ms"
    )


def label_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily model call failures, label count mismatches and rate limit violations."""
    return monitoring.summarize_call_health(*_read_call_logs(spark, data_dir))


def label_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model labels with star ratings and flag contradictions."""
    return monitoring.rating_agreement(read_valid_reviews(spark, data_dir))


def _read_call_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    requests_df = read_table(spark, data_dir, "label_requests")
    return requests_df, read_table(spark, data_dir, "label_responses")
