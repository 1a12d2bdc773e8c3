"""Labelling metrics: model call health and agreement between labels and star ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.numbers import percentage
from reviewlake.functions.times import day_of, interval, period_number
from reviewlake.schemas import LABELS, NEGATIVE, POSITIVE
from reviewlake.sentiment.answers import get_latest_responses
from reviewlake.sentiment.limits import HOSTED_LIMITS, CallLimits
from reviewlake.session import checkpoint


def summarize_call_health(
    requests: DataFrame, responses: DataFrame, limits: CallLimits = HOSTED_LIMITS
) -> DataFrame:
    """Summarize call volume, errors, and rate limit and quota violations per day."""
    calls_df = checkpoint(
        requests.groupBy("request_id").agg(
            F.min("sent_at").alias("sent_at"), F.count("*").alias("comments")
        )
    )
    latest_responses_df = get_latest_responses(responses).withColumn(
        "responded", F.lit(True)
    )
    daily_df = (
        calls_df.join(latest_responses_df, "request_id", "left")
        .groupBy(day_of("sent_at").alias("sent_date"))
        .agg(
            F.count("*").alias("calls"),
            F.sum("comments").alias("comments"),
            F.count_if(F.isnull("responded")).alias("unanswered"),
            F.count_if(F.col("responded") & F.isnull("labels")).alias("failed"),
            F.count_if(F.array_size("labels") != F.col("comments")).alias("mismatched"),
        )
    )
    within_limit_df = (
        _calls_within_rate_limit(calls_df, limits)
        .groupBy(day_of("sent_at").alias("sent_date"))
        .count()
    )
    return daily_df.join(within_limit_df, "sent_date", "left").select(
        *daily_df.columns,
        (F.col("calls") - F.coalesce("count", F.lit(0))).alias("too_soon"),
        (F.col("calls") > limits.calls_per_day).alias("over_quota"),
    )


def rating_agreement(reviews_df: DataFrame) -> DataFrame:
    """Return the label distribution per platform and rating, flagging contradictions."""
    raw_label = F.col("sentiment_label")
    label = F.col("label")
    rating = F.col("rating")
    rating_total = F.sum("review_count").over(Window.partitionBy("platform", "rating"))
    contradicts = ((label == POSITIVE) & (rating <= 2)) | (
        (label == NEGATIVE) & (rating >= 4)
    )
    return (
        reviews_df.filter(F.col("platform").isNotNull())
        .withColumn(
            "label", F.when(raw_label.isin(*LABELS), raw_label).otherwise("unlabelled")
        )
        .groupBy("platform", "rating", "label")
        .agg(F.count("*").alias("review_count"))
        .withColumn("pct_of_rating", percentage(F.col("review_count"), rating_total))
        .withColumn("contradicts", contradicts)
    )


def _calls_within_rate_limit(calls_df: DataFrame, limits: CallLimits) -> DataFrame:
    """Return calls sent at least ``limits.pause`` after the previous one, without a global sort.

    Calls are grouped into time buckets of that length. Only the first call in a bucket can qualify,
    and it only needs to be compared with the last call in the previous bucket.
    """
    if not limits.pause:
        return calls_df
    buckets_df = calls_df.groupBy(
        period_number("sent_at", limits.pause).alias("period")
    ).agg(F.min("sent_at").alias("sent_at"), F.max("sent_at").alias("last"))
    previous_df = buckets_df.selectExpr("period + 1 AS period", "last AS previous")
    pause_elapsed = F.col("sent_at") >= F.col("previous") + interval(limits.pause)
    return buckets_df.join(previous_df, "period", "left").filter(
        F.isnull("previous") | pause_elapsed
    )
