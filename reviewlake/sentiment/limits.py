"""Rate limits, quotas and batch sizes for a labelling service."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession

from reviewlake.session import task_count

_CALLS_PER_TASK = 500


@dataclass(frozen=True)
class CallLimits:
    """Limits on comments per call, the interval between a job's calls, and calls per UTC day.

    A rate-limited job uses up to ``paced_workers`` tasks, so one slow response does not block the
    rest. Responses are saved about every ``calls_per_save`` calls, capping work lost to a failure.
    """

    batch_size: int = 50
    pause: timedelta = timedelta(milliseconds=4100)
    calls_per_day: int = 1500
    paced_workers: int = 4
    calls_per_save: int = 300

    def workers(self, spark: SparkSession, num_calls: int) -> int:
        """Return the number of tasks making calls; an unthrottled job uses the whole cluster."""
        num_tasks = task_count(spark, num_calls, _CALLS_PER_TASK)
        return min(num_tasks, self.paced_workers) if self.pause else num_tasks


HOSTED_LIMITS = CallLimits()
UNTHROTTLED_LIMITS = CallLimits(pause=timedelta(0), calls_per_save=1_000_000)
