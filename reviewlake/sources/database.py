"""The staging table in a relational database, for tools that cannot read the lake."""

import logging
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.cleaning.dedup import (
    ARRIVAL_ORDER,
    build_month_range_predicate,
    new_reviews,
)
from reviewlake.operators.grouping import fingerprint, first_per_key
from reviewlake.schemas import (
    REVIEW_KEY,
    ROW_KEY,
    STAGED,
    STAGING,
    STAGING_LENGTHS,
    conform_to_schema,
)
from reviewlake.session import materialize
from reviewlake.sources.arrivals import IngestDateTable
from reviewlake.sources.jdbc import UNSUPPORTED_VALUES, Database, DatabaseTable
from reviewlake.sources.tables import LakeTable

log = logging.getLogger(__name__)

_TIME, _DAY = '"review_time"', '"review_date"'


def report_unsupported_values(report_table: LakeTable, values_df: DataFrame) -> None:
    """Idempotently append any unsupported values to ``report_table`` and log a warning."""
    if not values_df.isEmpty():
        report_table.append(values_df, fingerprint(values_df))
        log.warning(
            "The database cannot hold some values; they are listed in %s",
            report_table.path,
        )


class StagingDatabase:
    """The 18-column staging ``table`` in a ``database``.

    Under ``rejects_path``, ``rejects`` stores rows rejected for exceeding a column length limit,
    and ``unheld`` lists each oversized string and each number that had to be loaded as null.
    """

    def __init__(
        self, database: Database, rejects_path: str, table: str = "staging.reviews"
    ):
        self.database = database
        self.table = DatabaseTable(database, table, STAGING, STAGING_LENGTHS)
        self.rejects = IngestDateTable(
            database.spark, f"{rejects_path}/rows", STAGED, ROW_KEY
        )
        self.unheld = LakeTable(
            database.spark, f"{rejects_path}/values", UNSUPPORTED_VALUES
        )

    def overwrite(self, staged_df: DataFrame) -> None:
        """Replace the table's rows, keeping its definition, indexes and grants."""
        self.table.replace(self._fitting(staged_df))

    def overwrite_periods(self, staged_df: DataFrame, changed_df: DataFrame) -> None:
        """Like ``overwrite``, but only for the months covered by the reviews in ``changed_df``."""
        valid_df = self._fitting(
            staged_df.filter(build_month_range_predicate(changed_df))
        )
        self.table.load(
            valid_df, replacing=build_month_range_predicate(changed_df, _TIME)
        )

    def append_new(self, staged_df: DataFrame) -> None:
        """Idempotently append the first occurrence of each review not already in the table.

        Existing keys are fetched only for the months in which the incoming reviews were written.
        """
        self.table.create()
        trimmed_df = self._fitting(staged_df).withColumns(
            {
                "stored_name": F.col("reviewer_name"),
                "reviewer_name": F.trim("reviewer_name"),
            }
        )
        deduped_df = materialize(first_per_key(trimmed_df, REVIEW_KEY, ARRIVAL_ORDER))
        new_df = new_reviews(
            deduped_df, self.read(build_month_range_predicate(deduped_df, _TIME))
        )
        self.table.load(new_df.withColumn("reviewer_name", F.col("stored_name")))

    def summary(self) -> DataFrame:
        """Return totals and latest review time per platform and month, for lake reconciliation."""
        return (
            self.read()
            .groupBy("platform", "year_month")
            .agg(
                F.count("*").alias("row_count"),
                F.sum("rating").alias("rating_sum"),
                F.max("review_time").alias("last_review_time"),
            )
        )

    def read(self, condition: str = "1 = 1") -> DataFrame:
        """Read the rows matching a SQL ``condition`` in parallel, over balanced date ranges.

        Raises ``ValueError`` if the table is missing any of the 18 columns.
        """
        name = self.table.name
        if missing := set(STAGING.names) - set(self.database.read(name).columns):
            raise ValueError(f"{name} lacks the columns {sorted(missing)}")
        count_sql = f"SELECT {_DAY}, COUNT(*) AS n FROM {name} WHERE {condition} GROUP BY {_DAY}"
        daily_counts = sorted(self.database.query(count_sql).dropna().collect())
        rows_per_partition = (
            sum(count for _, count in daily_counts) / self.database.connections
        )
        bounds, cumulative_rows = [], 0
        for review_date, count in daily_counts:
            if cumulative_rows >= rows_per_partition * (len(bounds) + 1):
                bounds.append(review_date)
            cumulative_rows += count
        ranges = [
            f"{_DAY} >= '{start}' AND {_DAY} < '{end}'"
            for start, end in pairwise(bounds)
        ]
        if bounds:
            ranges += [
                f"{_DAY} < '{bounds[0]}' OR {_DAY} IS NULL",
                f"{_DAY} >= '{bounds[-1]}'",
            ]
        predicates = [f"({condition}) AND ({date_range})" for date_range in ranges] or [
            condition
        ]
        return conform_to_schema(self.database.read(name, predicates), STAGING)

    def _fitting(self, staged_df: DataFrame) -> DataFrame:
        staged_df = conform_to_schema(staged_df, STAGED)
        too_long = reduce(or_, self.table.too_long().values())
        report_unsupported_values(self.unheld, self.table.unheld_values(staged_df))
        self.rejects.add(staged_df.filter(too_long).distinct())
        return staged_df.filter(~too_long)
