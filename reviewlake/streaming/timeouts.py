"""Match streams of model requests and responses to detect timeouts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlake.functions.times import interval, seconds_between
from reviewlake.operators.joins import salted_join
from reviewlake.schemas import (
    BIGINT,
    BOOLEAN,
    TEXT,
    TIMESTAMP,
    conform_to_schema,
    build_schema,
)
from reviewlake.session import checkpoint
from reviewlake.sources.tables import LakeTable
from reviewlake.streaming.core import for_each_batch

TIMEOUT = timedelta(minutes=5)

OUTCOMES = build_schema(
    request_id=BIGINT,
    sent_at=TIMESTAMP,
    response_id=BIGINT,
    latency_ms=BIGINT,
    timed_out=BOOLEAN,
)
_EVENTS = build_schema(kind=TEXT, request_id=BIGINT, response_id=BIGINT, at=TIMESTAMP)
_CALL = "call"
_ANSWER = "answer"
_FAILURE = "failure"


class TimeoutMonitor:
    """Writes each request to ``outcomes`` once, as soon as no later response can change its result.

    Each stream must arrive in event-time order, but either may lead the other by any amount.
    Pending requests, and responses whose request may still arrive, are buffered in a state table.
    """

    def __init__(self, spark: SparkSession, root: str, timeout: timedelta = TIMEOUT):
        self.progress = f"{root}/_progress"
        self.outcomes = LakeTable(spark, f"{root}/outcomes", OUTCOMES)
        self.waiting = LakeTable(spark, f"{root}/waiting", _EVENTS)
        self.timeout = timeout

    def start(
        self, requests: DataFrame, responses: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query on the request and response streams."""
        request_events_df = requests.filter(F.col("line_no") == 1).withColumns(
            {"kind": F.lit(_CALL), "at": F.col("sent_at")}
        )
        response_kind = F.when(F.isnull("response"), _FAILURE).otherwise(_ANSWER)
        response_events_df = responses.withColumns(
            {"kind": response_kind, "at": F.col("received_at")}
        )
        events_df = conform_to_schema(request_events_df, _EVENTS).unionByName(
            conform_to_schema(response_events_df, _EVENTS)
        )
        return for_each_batch(events_df, self._advance, self.progress, every)

    def close(self) -> None:
        """Treat both streams as ended and finalize the outcomes of all pending requests."""
        if loads := self.waiting.current():
            events_df = self.waiting.read(loads)
            batch = f"closing_{loads[-1].number}"
            self.outcomes.append(self._verdicts(events_df), batch)
            self.waiting.replace(events_df.limit(0), batch)

    def _advance(self, batch_df: DataFrame, batch: str) -> None:
        if self.waiting.has(batch):
            return
        events_df = checkpoint(self.waiting.read().unionByName(batch_df).distinct())
        event_time = F.col("at")
        is_request = F.col("kind") == _CALL
        max_times = [
            F.max(F.when(side, event_time)).cast("string")
            for side in (is_request, ~is_request)
        ]
        request_watermark, response_watermark = (
            F.lit(max_time).cast(TIMESTAMP)
            for max_time in events_df.agg(*max_times).first()
        )

        outcomes_df = checkpoint(self._verdicts(events_df))
        is_final = F.coalesce(F.col("decided_at") < response_watermark, F.lit(False))
        pending_df = outcomes_df.filter(~is_final).select(
            F.lit(_CALL).alias("kind"), "request_id", F.col("sent_at").alias("at")
        )
        is_expired = F.coalesce(
            (event_time < request_watermark) & (event_time < response_watermark),
            F.lit(False),
        )
        self.outcomes.append(outcomes_df.filter(is_final), batch)
        self.waiting.replace(
            conform_to_schema(pending_df, _EVENTS).unionByName(
                events_df.filter(~is_request & ~is_expired)
            ),
            batch,
        )

    def _verdicts(self, events_df: DataFrame) -> DataFrame:
        """Return each request's outcome, final once the response stream passes ``decided_at``."""
        sent_at = F.col("sent_at")
        deadline = sent_at + interval(self.timeout)
        requests_df = events_df.filter(F.col("kind") == _CALL).selectExpr(
            "request_id", "at AS sent_at"
        )
        responses_df = events_df.filter(F.col("kind") == _ANSWER)
        first_response_df = (
            salted_join(
                responses_df, requests_df, ["request_id"], spread_by=["response_id"]
            )
            .filter(F.col("at").between(sent_at, deadline))
            .groupBy("request_id")
            .agg(F.min(F.struct("at", "response_id")).alias("answer"))
        )
        return requests_df.join(first_response_df, "request_id", "left").select(
            "request_id",
            "sent_at",
            "answer.response_id",
            F.floor(seconds_between(sent_at, F.col("answer.at")) * 1000).alias(
                "latency_ms"
            ),
            F.isnull("answer").alias("timed_out"),
            F.coalesce("answer.at", deadline).alias("decided_at"),
        )
