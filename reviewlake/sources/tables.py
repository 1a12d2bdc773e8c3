"""Parquet tables with atomic, idempotent writes on any file system.

Each write goes to a new subdirectory, ``load=<number>-<kind>-<batch>``, and is committed once Spark
writes its ``_SUCCESS`` marker. A failed write therefore leaves the table unchanged, readers see a
consistent snapshot, and committed batches are skipped on retry. Loads are grouped into blocks of
1,000 so that a long-running job only needs to re-list the latest block.

This module never deletes files. Expire the data files of ``superseded`` loads with your own
retention policy, but keep their markers, which record committed batches. Assumes a single writer.
"""

import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.schemas import TEXT, conform_to_schema, build_schema, empty_dataframe
from reviewlake.session import checkpoint, unique_name
from reviewlake.sources import files
from reviewlake.sources.bulk import (
    COMPRESSION,
    repartition_for_write,
    materialize_or_checkpoint,
)

REPLACE = "replace"
APPEND = "append"
PATCH = "patch"

_BATCH_NAME = re.compile(r"[\w.-]+", re.ASCII)
_LOAD_FOLDER = re.compile(r".*/load=(\d+)-([a-z]+)-([^/]+)")
_VERSION_BATCH_PATTERN = re.compile(r"upto-(\d+)-")
_COMPACTED_PREFIX = "compacted_"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

LOADS_PER_BLOCK = 1000
MAX_UNMERGED_LOADS = 50


def new_version_batch_name(version: int) -> str:
    """Return a unique batch name for a write that syncs a table to source ``version``."""
    return f"upto-{version}-{unique_name()}"


class Load(NamedTuple):
    """Metadata for a single write to a table."""

    number: int
    kind: str
    batch: str
    folder: str

    @classmethod
    def at(cls, load_dir: str) -> "Load":
        """Parse a load from its directory path."""
        number, kind, batch = _LOAD_FOLDER.fullmatch(load_dir).groups()
        return cls(int(number), kind, batch, load_dir)

    @property
    def version(self) -> int | None:
        """The source version, if the batch was named by ``new_version_batch_name``."""
        version_match = _VERSION_BATCH_PATTERN.match(self.batch)
        return version_match and int(version_match[1])

    @property
    def is_compaction(self) -> bool:
        """Whether the load only compacted existing data."""
        return self.batch.startswith(_COMPACTED_PREFIX)


class LakeTable:
    """A table with ``schema`` under ``path``, with files sorted by ``sort_by`` for data skipping.

    ``partition_by`` lists columns, or maps derived partition columns to SQL expressions. A column
    that shares its name with a derived partition column keeps its original value in the data files.
    Set ``bulk`` when writes have about as many rows as were read; large loads then skip the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] | Mapping[str, str] = (),
        sort_by: Sequence[str] = (),
        bulk: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self.bulk = bulk
        self._derived = dict(partition_by) if isinstance(partition_by, Mapping) else {}
        self._in_files = {
            n: f"exact_{n}" if n in self._derived else n for n in schema.names
        }
        self._seen_finished: set[Load] = set()
        self._full_blocks: list[Load] = []

    def history(self) -> list[Load]:
        """Return all committed loads, oldest first."""
        return [load for load in self._attempts() if self._is_finished(load)]

    def current(self, as_of: int | None = None) -> list[Load]:
        """Return the active loads: the latest replacement and all subsequent loads.

        If ``as_of`` is given, return the snapshot at that source version.
        """
        loads = self.history()
        if as_of is not None:
            loads = list(takewhile(lambda load: (load.version or 0) <= as_of, loads))
        last_replace = max(
            (load.number for load in loads if load.kind == REPLACE), default=0
        )
        return [load for load in loads if load.number >= last_replace]

    def superseded(self) -> list[Load]:
        """Return the committed loads that are no longer part of the current snapshot."""
        return sorted(set(self.history()) - set(self.current()))

    def has(self, batch: str) -> bool:
        """Return whether ``batch`` has been committed."""
        return any(
            load.batch == batch and self._is_finished(load) for load in self._attempts()
        )

    def source_version(self) -> int:
        """Return the latest source version recorded in a committed batch name, or 0 if none."""
        versions = [load.version for load in self.history() if load.version is not None]
        return versions[-1] if versions else 0

    def location(self, loads: Sequence[Load] | None = None) -> str:
        """Return a single glob of the table's directories, for a catalog or recursive reader."""
        active_dirs = self._live_folders(self.current() if loads is None else loads)
        rel_paths = [path[path.rindex("/block=") + 1 :] for path in active_dirs]
        pattern = (
            rel_paths[0] if len(rel_paths) == 1 else "{" + ",".join(rel_paths) + "}"
        )
        return f"{self.path}/{pattern}"

    def partition(self) -> Column:
        """Return an expression for a row's JSON-encoded partition key."""
        return F.to_json(F.struct(*map(F.expr, self._folder_values())))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition keys in ``df``."""
        return {key for (key,) in df.select(self.partition()).distinct().collect()}

    def read(
        self,
        loads: Sequence[Load] | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current snapshot or the given ``loads``, optionally pruned to ``partitions``."""
        active_dirs = self._live_folders(self.current() if loads is None else loads)
        if not active_dirs:
            return empty_dataframe(self.spark, self.schema)
        types = {self._in_files[field.name]: field.dataType for field in self.schema}
        reader = self.spark.read.schema(
            build_schema(**types, **dict.fromkeys(self._derived, TEXT))
        )
        df = reader.option("basePath", self.path).parquet(*active_dirs)
        if partitions is not None:
            partition_key = F.struct(
                *[F.col(name).cast(TEXT).alias(name) for name in self.partition_by]
            )
            df = df.filter(F.to_json(partition_key).isin(sorted(partitions)))
        return df.selectExpr(
            [f"`{physical}` AS `{name}`" for name, physical in self._in_files.items()]
        )

    def replace(self, df: DataFrame, batch: str | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self._write(REPLACE, df, batch)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append ``df`` to the table."""
        self._write(APPEND, df, batch)

    def patch(
        self, df: DataFrame, partitions: Collection[str], batch: str | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``.

        ``partitions`` must have values that need no path escaping, such as numbers and dates.
        """
        self._write(PATCH, df, batch, partitions)

    def upsert(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        batch: str | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``merge(existing rows, changes)``.

        Other partitions are neither read nor written.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to rewrite; use replace")
        if batch and self.has(batch):
            return
        changes = (
            materialize_or_checkpoint(changes, changes)
            if self.bulk
            else checkpoint(changes)
        )
        self._write(
            PATCH,
            merge(self.read(partitions=self.partitions_of(changes)), changes),
            batch,
        )

    def compact(
        self,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_loads: int = 1,
    ) -> None:
        """Compact active loads into one if there are over ``max_loads``, to reduce small files."""
        if len(self.current()) > max_loads:
            self.replace(merge(self.read()), _COMPACTED_PREFIX + unique_name())

    def _attempts(self) -> list[Load]:
        attempts = self._full_blocks
        while True:
            block_dir = self._block_of(attempts[-1].number + 1 if attempts else 1)
            loads = sorted(
                map(Load.at, files.matching(self.spark, f"{block_dir}/load=*"))
            )
            attempts = attempts + loads
            if not loads or loads[-1].number % LOADS_PER_BLOCK:
                return attempts
            self._full_blocks = attempts

    def _block_of(self, number: int) -> str:
        return f"{self.path}/block={(number - 1) // LOADS_PER_BLOCK}"

    def _is_finished(self, load: Load) -> bool:
        if load not in self._seen_finished and files.exists(
            self.spark, f"{load.folder}/_SUCCESS"
        ):
            self._seen_finished.add(load)
        return load in self._seen_finished

    def _write(
        self,
        kind: str,
        df: DataFrame,
        batch: str | None,
        partitions: Collection[str] = (),
    ) -> None:
        if batch is None:
            batch = unique_name()
        elif not _BATCH_NAME.fullmatch(batch):
            raise ValueError(
                f"A batch name has letters, digits, '_', '.' and '-', not {batch!r}"
            )
        elif self.has(batch):
            return
        df = conform_to_schema(df, self.schema)
        if self._derived:
            data_cols = [
                f"`{name}` AS `{physical}`" for name, physical in self._in_files.items()
            ]
            df = df.selectExpr(*data_cols, *self._folder_values())
        if self.partition_by:
            df = repartition_for_write(df, self.partition_by, df if self.bulk else None)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        number = 1 + max((load.number for load in self._attempts()), default=0)
        load_dir = f"{self._block_of(number)}/load={number:06d}-{kind}-{batch}"
        for values in map(json.loads, partitions):
            segments = [
                f"{name}={values.get(name, _NULL_PARTITION)}"
                for name in self.partition_by
            ]
            files.make_folder(self.spark, "/".join([load_dir, *segments]))
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.partition_by).parquet(
            load_dir, "append", compression=COMPRESSION
        )

    def _folder_values(self) -> list[str]:
        return [
            f"string({self._derived.get(name, name)}) AS {name}"
            for name in self.partition_by
        ]

    def _live_folders(self, loads: Sequence[Load]) -> list[str]:
        """Return the directories of ``loads``, excluding partitions overwritten by a later patch."""
        if all(load.kind != PATCH for load in loads[1:]):
            return [load.folder for load in loads]
        pattern = "/".join(f"{name}=*" for name in self.partition_by)
        active_dirs: dict[str, list[str]] = {}
        for load in loads:
            for path in files.matching(self.spark, f"{load.folder}/{pattern}"):
                partition = path.removeprefix(load.folder)
                previous_dirs = (
                    [] if load.kind == PATCH else active_dirs.get(partition, [])
                )
                active_dirs[partition] = [*previous_dirs, path]
        return [path for paths in active_dirs.values() for path in paths] or [
            loads[-1].folder
        ]
