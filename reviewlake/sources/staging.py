"""The staging table that feeds the warehouse, and the archive of its older rows."""

from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.merging import net_changes, with_weight
from reviewlake.operators.sieve import split_match_candidates
from reviewlake.schemas import BIGINT, STAGED, conform_to_schema, build_schema
from reviewlake.sources.bulk import materialize_or_checkpoint
from reviewlake.sources.tables import APPEND, PATCH, REPLACE, LakeTable, Load

RETENTION_DAYS = 30

_ARRIVAL_PARTITIONS = {"arrival_date": "date(ingest_ts)"}


class _Move(NamedTuple):
    """An archive move of rows before ``first_hot_day`` from hot loads up to ``last_load``."""

    first_hot_day: date
    last_load: int

    @property
    def batch(self) -> str:
        return f"archived_{self.first_hot_day}_{self.last_load}"

    @classmethod
    def of(cls, load: Load) -> "_Move | None":
        if not load.batch.startswith("archived_"):
            return None
        _, cutoff_date, load_number = load.batch.split("_")
        return cls(date.fromisoformat(cutoff_date), int(load_number))


class Staging:
    """Staged reviews in hot and cold tiers, partitioned by ingest date and read as one table.

    The table is published with the 18 staging columns. The files also store row lineage, which the
    models use as a tiebreaker. Loads write to ``hot``. Replacing it also supersedes everything
    previously moved to ``archive``.
    """

    def __init__(self, spark: SparkSession, path: str, archive_path: str):
        self.hot = LakeTable(spark, path, STAGED, _ARRIVAL_PARTITIONS, bulk=True)
        self.archive = LakeTable(spark, archive_path, STAGED, _ARRIVAL_PARTITIONS)
        self._corrections = LakeTable(
            spark, f"{path}/corrections", build_schema(STAGED, weight=BIGINT)
        )

    def read(self) -> DataFrame:
        """Return each staged row once, with its lineage and ``tier`` (hot or cold)."""
        hot_df = self.hot.read().withColumn("tier", F.lit("hot"))
        cold_df = self.archive.read(self._cold_loads()).withColumn(
            "tier", F.lit("cold")
        )
        return hot_df.unionByName(cold_df)

    def locations(self) -> dict[str, str]:
        """Return the location of each tier that has active loads, keyed by table name."""
        tiers = {
            "reviews": (self.hot, self.hot.current()),
            "reviews_archive": (self.archive, self._cold_loads()),
        }
        return {
            name: table.location(loads)
            for name, (table, loads) in tiers.items()
            if loads
        }

    def version(self) -> int:
        """Return a version that increases on data changes, but not on archiving or compaction."""
        return max((load.number for load in self._changes()), default=0)

    def changed_since(self, version: int) -> DataFrame | None:
        """Return the changes after ``version``, or None if a full refresh is required.

        Inserts have ``weight`` 1. Updates have a pre-image with -1 and a post-image with 1.
        """
        change_loads = [load for load in self._changes() if load.number >= version]
        new_loads = [load for load in change_loads[1:] if load.kind != PATCH]
        active_appends = {load for load in self.hot.current() if load.kind == APPEND}
        if not version or not active_appends.issuperset(new_loads):
            return None
        batches = {f"after_{load.number}" for load in change_loads[:-1]}
        correction_loads = [
            load for load in self._corrections.history() if load.batch in batches
        ]
        return with_weight(self.hot.read(new_loads)).union(
            self._corrections.read(correction_loads)
        )

    def update(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        batch: str,
    ) -> None:
        """Rewrite each tier's affected date partitions as ``merge(existing rows, changes)``.

        ``merge`` must be idempotent and must neither add nor drop rows. It is only guaranteed to
        receive the rows whose ``ingest_seq`` appears in ``changes``.
        """
        self._finish_moves()
        days = self.hot.partitions_of(changes)
        hot_df = self.hot.read(partitions=days)
        cold_df = self.archive.read(self._cold_loads(), days)
        old_hot, unmatched_hot = split_match_candidates(hot_df, ["ingest_seq"], changes)
        old_cold, unmatched_cold = split_match_candidates(
            cold_df, ["ingest_seq"], changes
        )
        new_hot = materialize_or_checkpoint(
            conform_to_schema(merge(old_hot, changes), STAGED), hot_df
        )
        new_cold = conform_to_schema(merge(old_cold, changes), STAGED)
        before_df = old_hot.union(old_cold)
        after_df = new_hot.union(new_cold)
        corrections = net_changes(with_weight(before_df, -1), with_weight(after_df))
        self._corrections.append(corrections, f"after_{self.version()}")
        if not cold_df.isEmpty():
            self.archive.patch(new_cold.union(unmatched_cold), ())
        self.hot.patch(new_hot.union(unmatched_hot), (), batch)

    def compact(self) -> None:
        """Compact the hot tier into a single load, leaving the archive unchanged."""
        self._finish_moves()
        self.hot.compact()

    def first_hot_day(self) -> date | None:
        """Return the exclusive archive cutoff date, or None if nothing has been archived."""
        return max(
            (_Move.of(load).first_hot_day for load in self._moves(True)), default=None
        )

    def archive_old(self, as_of: date, days: int = RETENTION_DAYS) -> None:
        """Archive rows ingested before the retention window of ``days`` days ending on ``as_of``.

        Retained partitions are not rewritten. Rows are removed from the hot tier only after they
        are written to the archive. A move interrupted between those writes is completed first.
        """
        self._finish_moves()
        first_hot_day = as_of - timedelta(days=days - 1)
        loads = self.hot.current()
        expired_df = self.hot.read(loads).filter(f"ingest_ts < '{first_hot_day}'")
        if not expired_df.isEmpty():
            self.archive.append(
                expired_df, _Move(first_hot_day, loads[-1].number).batch
            )
            self._finish_moves()

    def _finish_moves(self) -> None:
        for archive_load in self._moves(finished=False):
            days = self.hot.partitions_of(self.archive.read([archive_load]))
            last_load = _Move.of(archive_load).last_load
            later_loads = [
                load for load in self.hot.current() if load.number > last_load
            ]
            self.hot.patch(self.hot.read(later_loads, days), days, archive_load.batch)

    def _moves(self, finished: bool) -> list[Load]:
        """Return active archive loads whose removal from the hot tier is finished or pending."""
        last_replace = max(
            (load.number for load in self._changes() if load.kind == REPLACE), default=0
        )
        hot_batches = {load.batch for load in self.hot.history()}
        moves = [
            load
            for load in self.archive.current()
            if (load.batch in hot_batches) == finished
        ]
        return [
            load
            for load in moves
            if (move := _Move.of(load)) and move.last_load >= last_replace
        ]

    def _cold_loads(self) -> list[Load]:
        moves = self._moves(finished=True)
        updates = [load for load in self.archive.current() if load.kind == PATCH]
        return sorted(moves + [load for load in updates if moves and load > moves[0]])

    def _changes(self) -> list[Load]:
        return [
            load
            for load in self.hot.history()
            if not (_Move.of(load) or load.is_compaction)
        ]
