"""Labelling with a hosted language model, within its rate limit and daily quota.

The model is any picklable function that takes a prompt and returns the response text, typically
a thin wrapper around a vendor's client. It is called on the executors.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reviewlake.functions.times import day_of
from reviewlake.schemas import BIGINT, ROW_KEY, TEXT, TIMESTAMP, build_schema
from reviewlake.sentiment.answers import attach_best_labels, find_unanswered_rows
from reviewlake.sentiment.calls import LanguageModel, send_prompts
from reviewlake.sentiment.limits import HOSTED_LIMITS, CallLimits
from reviewlake.sentiment.prompts import INSTRUCTION, build_prompts, schedule_calls
from reviewlake.session import checkpoint
from reviewlake.sources.tables import LakeTable

CALLS = build_schema(
    request_id=BIGINT,
    members=ArrayType(build_schema(ingest_seq=BIGINT, platform=TEXT)),
    sent_at=TIMESTAMP,
    received_at=TIMESTAMP,
    response=TEXT,
)


class HostedLabeller:
    """Sends reviews to ``model`` and logs every call and its response to a table at ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: LanguageModel,
        limits: CallLimits = HOSTED_LIMITS,
        instruction: str = INSTRUCTION,
    ):
        self.calls = LakeTable(spark, path, CALLS)
        self.model = model
        self.limits = limits
        self.instruction = instruction

    def __call__(self, reviews: DataFrame) -> DataFrame:
        """Send reviews up to today's quota, then add each review's best stored label.

        Reviews beyond the quota are neutral with status ``unsent``; a later run sends them.
        """
        self.send(reviews)
        return attach_best_labels(reviews, self.requests(), self.responses())

    def send(self, reviews: DataFrame) -> None:
        """Send reviews that have no response yet, oldest first, until today's quota is exhausted."""
        sent_today = F.count_if(day_of("sent_at") == datetime.now(UTC).date())
        max_request_id = F.coalesce(F.max("request_id"), F.lit(0))
        used_quota, last_id = self.calls.read().agg(sent_today, max_request_id).first()
        remaining_quota = self.limits.calls_per_day - used_quota
        if remaining_quota <= 0:
            return
        comments = reviews.select(*ROW_KEY, "ingest_ts", "comment")
        backlog = find_unanswered_rows(comments, self.requests(), self.responses())
        scheduled = schedule_calls(backlog, self.limits).filter(
            F.col("call_no") <= remaining_quota
        )
        prompts = checkpoint(build_prompts(scheduled, ["call_no"], self.instruction))
        request_id = (F.col("call_no") + last_id).alias("request_id")
        num_calls = prompts.count()
        chunk_size = self.limits.calls_per_save
        workers = self.limits.workers(prompts.sparkSession, min(num_calls, chunk_size))
        for offset in range(0, num_calls, chunk_size):
            chunk = prompts.filter(
                F.col("call_no").between(offset + 1, offset + chunk_size)
            )
            self.calls.append(
                self._call(chunk.select(request_id, "members", "prompt"), workers)
            )

    def requests(self) -> DataFrame:
        """Return one row per comment sent."""
        members = self.calls.read().select(
            "request_id", "sent_at", F.posexplode("members")
        )
        return members.selectExpr(
            "request_id", "pos + 1 AS line_no", "col.*", "sent_at"
        )

    def responses(self) -> DataFrame:
        """Return one row per call, with a null response if the call failed."""
        return self.calls.read().selectExpr(
            "request_id AS response_id", "request_id", "received_at", "response"
        )

    def _call(self, prompts: DataFrame, workers: int) -> DataFrame:
        pause = self.limits.pause.total_seconds()
        send_partition = partial(
            send_prompts, model=self.model, workers=workers, pause=pause
        )
        # Partition round-robin so that no worker's time slots go unused while another has calls left.
        partition_id = (F.col("request_id") % workers).cast("int")
        return prompts.repartitionById(workers, partition_id).mapInArrow(
            send_partition, CALLS
        )
