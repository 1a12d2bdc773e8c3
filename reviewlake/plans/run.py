"""Run the pipeline from captured responses to tested marts, end to end or one step at a time."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.plans.collect import collect
from reviewlake.plans.lakehouse import Lakehouse
from reviewlake.plans.process import process_all, process_day
from reviewlake.sentiment.labellers import Labeller, all_neutral
from reviewlake.session import unique_name

log = logging.getLogger(__name__)

COLLECT, PROCESS, MODEL = STEPS = ("collect", "process", "model")
ALL_STEPS = "all"
FULL, INCREMENTAL = MODES = ("full", "incremental")
PASSED = "passed"
CHECKS_FAILED = "checks_failed"
FAILED = "failed"


@dataclass(frozen=True)
class PipelineRun:
    """A configured pipeline run.

    Full ``mode`` processes all raw files and rebuilds all models. Incremental mode processes only
    the files for ``day`` and refreshes the models with new data. Each step's status is logged
    under ``name``, and a rerun with the same name skips the steps that passed.
    """

    lake: Lakehouse
    mode: str = INCREMENTAL
    payloads: DataFrame | None = None
    labeller: Labeller = all_neutral
    day: date = field(default_factory=lambda: datetime.now(UTC).date())
    name: str = field(default_factory=unique_name)

    def execute(self, step: str = ALL_STEPS) -> bool:
        """Run ``step``, or all steps in order, and return whether the assertions passed.

        An exception in a step is logged and re-raised, so later steps do not run.
        """
        if self.mode not in MODES or step not in (*STEPS, ALL_STEPS):
            raise ValueError(
                f"Expected a mode in {MODES} and a step in {(*STEPS, ALL_STEPS)}"
            )
        actions = {COLLECT: self._collect, PROCESS: self._process, MODEL: self._model}
        return all(
            self._run_step(name, actions[name])
            for name in STEPS
            if step in (name, ALL_STEPS)
        )

    def test(self) -> bool:
        """Run only the assertions on the published models, and log whether they passed."""
        return self._run_step("test", self._test)

    def _run_step(self, step: str, action: Callable[[], tuple[str, str]]) -> bool:
        success_marker = f"{self.name}_{step}"
        if self.lake.run_log.has(success_marker):
            log.info("Step %s of run %s has already passed", step, self.name)
            return True
        try:
            status, detail = action()
        except Exception as error:
            self._record(step, FAILED, repr(error))
            raise
        self._record(step, status, detail, success_marker if status == PASSED else None)
        return status == PASSED

    def _collect(self) -> tuple[str, str]:
        if self.payloads is None:
            raise ValueError("The collect step needs captured payloads")
        collect(self.lake, self.payloads)
        return PASSED, ""

    def _process(self) -> tuple[str, str]:
        if self.mode == FULL:
            counts = process_all(self.lake, self.lake.raw.read(), self.labeller)
        else:
            counts = process_day(self.lake, self.day, self.labeller)
        return PASSED, json.dumps([row.asDict() for row in counts])

    def _model(self) -> tuple[str, str]:
        staging = self.lake.staging
        warehouse = self.lake.warehouse
        if self.mode == FULL:
            warehouse.rebuild(staging.locations(), staging.version())
        else:
            warehouse.refresh(staging)
        return self._test()

    def _test(self) -> tuple[str, str]:
        warehouse = self.lake.warehouse
        passed = (
            warehouse.check()
            if self.mode == FULL
            else warehouse.check_new(self.lake.staging)
        )
        return (PASSED if passed else CHECKS_FAILED), warehouse.reports.location()

    def _record(
        self, step: str, status: str, detail: str, batch: str | None = None
    ) -> None:
        log.info("Step %s of run %s: %s %s", step, self.name, status, detail)
        entry = {
            "run": self.name,
            "step": step,
            "mode": self.mode,
            "status": status,
            "detail": detail,
            "ended_at": f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}",
        }
        columns = [F.lit(value).alias(name) for name, value in entry.items()]
        self.lake.run_log.append(
            self.lake.spark.range(1, numPartitions=1).select(columns), batch
        )
