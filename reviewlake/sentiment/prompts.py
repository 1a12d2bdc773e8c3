"""Prompt batching and call scheduling for a language model."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.numbers import integer_divide
from reviewlake.functions.text import on_one_line
from reviewlake.functions.times import day_of
from reviewlake.operators.ordering import with_row_number
from reviewlake.schemas import ROW_KEY
from reviewlake.sentiment.limits import HOSTED_LIMITS, CallLimits

INSTRUCTION = "Answer positive, negative or neutral for each review, one per line."


def build_prompts(
    lines_df: DataFrame, call_keys: Sequence[str], instruction: str = INSTRUCTION
) -> DataFrame:
    """Build a ``prompt`` and its row keys (``members``) for each call, ordered by ``line_no``."""
    text = F.concat_ws(". ", "line_no", on_one_line(F.col("comment")))
    line = F.struct("line_no", F.struct(*ROW_KEY).alias("member"), text.alias("text"))
    calls_df = lines_df.groupBy(*call_keys).agg(
        F.sort_array(F.collect_list(line)).alias("lines")
    )
    prompt = F.concat_ws("\n", F.lit(instruction), "lines.text")
    return calls_df.select(
        *call_keys, F.col("lines.member").alias("members"), prompt.alias("prompt")
    )


def build_daily_prompts(
    reviews_df: DataFrame,
    instruction: str = INSTRUCTION,
    limits: CallLimits = HOSTED_LIMITS,
) -> DataFrame:
    """Batch comments into prompts per platform and ingest date, in ingestion order."""
    group_keys = ["platform", "arrival_date"]
    comments_df = reviews_df.select(
        *ROW_KEY, "comment", day_of("ingest_ts").alias("arrival_date")
    )
    batch_no, line_no = _group_and_position(F.col("row_no"), limits.batch_size)
    lines_df = with_row_number(
        comments_df, ["ingest_seq"], "row_no", within=group_keys
    ).withColumns({"batch_no": batch_no, "line_no": line_no})
    return build_prompts(lines_df, [*group_keys, "batch_no"], instruction).select(
        *group_keys,
        "batch_no",
        F.col("members.ingest_seq").alias("ingest_seqs"),
        "prompt",
    )


def schedule_calls(
    backlog_df: DataFrame, limits: CallLimits = HOSTED_LIMITS
) -> DataFrame:
    """Assign rows to calls and lines, oldest first, and give each call a day and start offset."""
    call_no, line_no = _group_and_position(F.col("row_no"), limits.batch_size)
    day_no, call_of_day = _group_and_position(call_no, limits.calls_per_day)
    pause_ms = limits.pause // timedelta(milliseconds=1)
    return with_row_number(
        backlog_df, ["ingest_ts", "ingest_seq", "platform"], "row_no"
    ).select(
        *backlog_df.columns,
        call_no.alias("call_no"),
        line_no.cast("int").alias("line_no"),
        day_no.cast("int").alias("day_no"),
        ((call_of_day - 1) * pause_ms).alias("start_offset_ms"),
    )


def _group_and_position(index: Column, size: int) -> tuple[Column, Column]:
    """Return the group number and position of ``index`` in groups of ``size``, all 1-based."""
    return integer_divide(index - 1, size) + 1, (index - 1) % size + 1
