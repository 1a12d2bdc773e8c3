"""Executor-side labelling: rate limiting and model calls.

This module imports nothing else from the library and is pickled by value with the tasks, so
executors do not need the package installed.
"""

import logging
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Classifier = Callable[[list[str]], list[str]]
LanguageModel = Callable[[str], str]

# Call statuses from best to worst, followed by the two statuses for rows that were never sent.
OK, COUNT_MISMATCH, ERROR = CALL_STATUSES = ("ok", "count_mismatch", "error")
DISABLED, UNSENT = "disabled", "unsent"

_SIGNS = {"positive": 1, "negative": -1, "neutral": 0}


class LexiconClassifier:
    """A batch classifier backed by a term-to-kind mapping, for use without a model."""

    def __init__(self, kinds: Mapping[str, str]):
        self.kinds = dict(kinds)

    def __call__(self, texts: list[str]) -> list[str]:
        word_pattern = regex.compile(r"[\p{L}\p{M}]+")
        return [self._label(word_pattern.findall(text.lower())) for text in texts]

    def _label(self, words: list[str]) -> str:
        kind_pairs = pairwise([None, *map(self.kinds.get, words)])
        score = sum(
            -_SIGNS[kind] if previous_kind == "negator" else _SIGNS[kind]
            for previous_kind, kind in kind_pairs
            if kind in _SIGNS
        )
        return "positive" if score > 0 else "negative" if score < 0 else "neutral"


def seconds_to_next_slot(
    now: float, worker_id: int, workers: int, pause: float
) -> float:
    """Return the number of seconds until a worker's next rate-limit slot.

    Wall-clock slots are ``pause`` seconds apart and assigned to workers round-robin. This spaces
    out calls across the whole job without coordination, even when a task is retried.
    """
    period = pause * workers
    return period - (now - worker_id * pause) % period


def classify_batches(
    batches: Iterator[pa.RecordBatch],
    classifier: Classifier,
    size: int,
    workers: int,
    pause: float,
) -> Iterator[pa.RecordBatch]:
    """Classify ``size`` comments per call, replacing ``comment`` with label, status and batch size."""
    for batch in batches:
        comments = batch.column("comment").to_pylist()
        labels, statuses, batch_sizes = [], [], []
        for start in range(0, len(comments), size):
            texts = comments[start : start + size]
            _wait_for_slot(workers, pause)
            predictions, status = _classify(classifier, texts)
            labels += predictions
            statuses += [status] * len(texts)
            batch_sizes += [len(texts)] * len(texts)
        yield (
            batch.drop_columns("comment")
            .append_column("sentiment_label", pa.array(labels, pa.string()))
            .append_column("label_status", pa.array(statuses, pa.string()))
            .append_column("batch_size", pa.array(batch_sizes, pa.int32()))
        )


def send_prompts(
    batches: Iterator[pa.RecordBatch], model: LanguageModel, workers: int, pause: float
) -> Iterator[pa.RecordBatch]:
    """Send each ``prompt`` and replace it with the call timestamps and response (null on failure)."""
    for batch in batches:
        sent_times, received_times, responses = [], [], []
        for prompt in batch.column("prompt").to_pylist():
            _wait_for_slot(workers, pause)
            sent_times.append(datetime.now(UTC))
            responses.append(_call(model, prompt))
            received_times.append(datetime.now(UTC))
        yield (
            batch.drop_columns("prompt")
            .append_column("sent_at", pa.array(sent_times, pa.timestamp("us")))
            .append_column("received_at", pa.array(received_times, pa.timestamp("us")))
            .append_column("response", pa.array(responses, pa.string()))
        )


def _classify(classifier: Classifier, texts: list[str]) -> tuple[list[str], str]:
    response = _call(classifier, texts)
    padding = ["neutral"] * len(texts)
    if response is None:
        return padding, ERROR
    normalized = [str(label).strip().lower() for label in response]
    labels = [label if label in _SIGNS else "neutral" for label in normalized]
    return (labels + padding)[: len(texts)], (
        OK if len(labels) == len(texts) else COUNT_MISMATCH
    )


def _call(service: Callable, request):
    try:
        return service(request)
    except Exception as error:
        logging.getLogger(__name__).warning("A labelling call failed: %r", error)
        return None


def _wait_for_slot(workers: int, pause: float) -> None:
    if pause > 0:
        worker_id = TaskContext.get().partitionId()
        time.sleep(seconds_to_next_slot(time.time(), worker_id, workers, pause))
