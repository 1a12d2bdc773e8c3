"""Parse a language model's free-text responses, which should contain one label per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import non_blank_lines
from reviewlake.operators.grouping import last_per_key
from reviewlake.operators.joins import salted_join
from reviewlake.schemas import NEGATIVE, NEUTRAL, POSITIVE, ROW_KEY
from reviewlake.sentiment.calls import CALL_STATUSES, COUNT_MISMATCH, ERROR, OK, UNSENT


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the ``labels`` in each request's latest successful response, or null if all failed."""
    recency = F.when(
        F.col("response").isNotNull(), F.struct("received_at", "response_id")
    )
    lines = non_blank_lines(F.lower(F.max_by("response", recency)))
    return responses.groupBy("request_id").agg(
        F.transform(lines, label_in).alias("labels")
    )


def parse_line_labels(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the label from the matching response line, and the call status, to each request row.

    Lines are matched by position, so a preamble misaligns them; ``count_mismatch`` flags this.
    """
    status = (
        F.when(F.isnull("labels"), ERROR)
        .when(F.size("labels") != F.col("count"), COUNT_MISMATCH)
        .otherwise(OK)
    )
    call_results = (
        requests.groupBy("request_id")
        .count()
        .join(get_latest_responses(responses), "request_id", "left")
        .select("request_id", "labels", status.alias("label_status"))
    )
    line_label = F.when(F.col("line_no") > 0, F.try_element_at("labels", "line_no"))
    label = F.coalesce(line_label, F.lit(NEUTRAL)).alias("sentiment_label")
    joined = salted_join(requests, call_results, ["request_id"], spread_by=["line_no"])
    return joined.select(*requests.columns, label, "label_status")


def attach_best_labels(
    rows: DataFrame, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Label each row from its call with the best status (latest on ties), defaulting to neutral."""
    status_priority = -F.array_position(
        F.lit(list(CALL_STATUSES)), F.col("label_status")
    )
    order_by = [status_priority, "sent_at", "request_id", "line_no"]
    best_labels = last_per_key(
        parse_line_labels(requests, responses), ROW_KEY, order_by
    )
    return rows.join(
        best_labels.drop("sent_at", "line_no"), list(ROW_KEY), "left"
    ).fillna({"sentiment_label": NEUTRAL, "label_status": UNSENT})


def find_unanswered_rows(
    rows: DataFrame, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the rows that were never sent, or were sent only in calls that got no response."""
    answered_ids = (
        responses.filter(F.col("response").isNotNull()).select("request_id").distinct()
    )
    answered = salted_join(
        requests, answered_ids, ["request_id"], "left_semi", spread_by=["line_no"]
    )
    return rows.join(answered.select(*ROW_KEY).distinct(), list(ROW_KEY), "left_anti")


def label_in(line: Column) -> Column:
    """Extract the label from a lowercase line. Positive takes precedence; neutral is the default."""
    return (
        F.when(line.contains(POSITIVE), POSITIVE)
        .when(line.contains(NEGATIVE), NEGATIVE)
        .otherwise(NEUTRAL)
    )
