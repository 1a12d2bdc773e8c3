"""Data quality checks for the warehouse models. A check passes when it has no violations."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.grouping import sum_columns, union_all
from reviewlake.operators.joins import NULL_SAFE_KEY, Salting, with_null_safe_key
from reviewlake.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    LABELS,
    PLATFORMS,
    RATINGS,
    REVIEW_KEY,
    TEXT,
    build_schema,
)

Tables = Mapping[str, DataFrame]

REPORT = build_schema(
    table_name=TEXT,
    column_name=TEXT,
    check_name=TEXT,
    violations=BIGINT,
    passed=BOOLEAN,
)

# ``number`` is the check's index. Each row represents one invalid ``value`` or, if ``value`` is
# null, ``count`` failing rows.
FINDINGS = build_schema(number=INT, value=TEXT, count=BIGINT)


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on a single table column."""

    name: ClassVar[str]
    table: str
    column: str

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return one row per violation."""

    def tally(self, tables: Tables) -> DataFrame:
        """Return the ``value`` and ``count`` of each finding."""
        return self.violations(tables).select(F.col(self.column).cast(TEXT), "count")


class RowCheck(Check):
    """A row-level check that can share a table scan with other row-level checks."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Reports one violation per row with a null value."""

    name = "not_null"

    def fails(self) -> Column:
        return F.isnull(self.column)

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.fails())


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Reports one violation per distinct value outside ``values``. Nulls are ignored."""

    name = "accepted_values"
    values: tuple

    def fails(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.fails()).groupBy(self.column).count()


@dataclass(frozen=True)
class Unique(Check):
    """Reports one violation per distinct duplicated value. Nulls are ignored."""

    name = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        counts_df = (
            tables[self.table]
            .filter(F.isnotnull(self.column))
            .groupBy(self.column)
            .count()
        )
        return counts_df.filter("count > 1")


@dataclass(frozen=True)
class Relationship(Check):
    """Reports one violation per row whose non-null foreign key is missing from ``parent``."""

    name = "relationships"
    parent: str

    def tally(self, tables: Tables) -> DataFrame:
        return self._missing(tables).select(F.lit(None).cast(TEXT), "count")

    def violations(self, tables: Tables) -> DataFrame:
        child_df = tables[self.table]
        orphan_keys_df = self._missing(tables)
        salting = Salting.measure(child_df, [self.column])
        return salting.join(
            child_df, orphan_keys_df, "left_semi", spread_by=child_df.columns
        )

    def _missing(self, tables: Tables) -> DataFrame:
        """Return the keys missing from the parent table, each with its row ``count``."""
        counts_df = (
            tables[self.table]
            .filter(F.isnotnull(self.column))
            .groupBy(self.column)
            .count()
        )
        parent_keys_df = tables[self.parent].select(self.column).distinct()
        return counts_df.join(parent_keys_df, self.column, "left_anti")


WAREHOUSE_CHECKS = (
    NotNull("stg_reviews", "platform"),
    AcceptedValues("stg_reviews", "platform", PLATFORMS),
    NotNull("stg_reviews", "rating"),
    AcceptedValues("stg_reviews", "rating", RATINGS),
    AcceptedValues("stg_reviews", "sentiment_label", LABELS),
    NotNull("stg_reviews", "comment"),
    Unique("dim_product", "product_key"),
    NotNull("dim_product", "product_key"),
    NotNull("dim_product", "item_id"),
    NotNull("dim_product", "platform"),
    Unique("fact_reviews", "review_key"),
    NotNull("fact_reviews", "review_key"),
    NotNull("fact_reviews", "product_key"),
    Relationship("fact_reviews", "product_key", parent="dim_product"),
    NotNull("mart_daily_sentiment", "report_date"),
    NotNull("mart_daily_sentiment", "platform"),
)


def quality_report(
    tables: Tables, checks: Sequence[Check] = WAREHOUSE_CHECKS
) -> DataFrame:
    """Run all checks, regardless of failures, and return one row per check."""
    return summarize(findings(tables, checks, checks), checks)


def findings(
    tables: Tables,
    selected_checks: Collection[Check] = WAREHOUSE_CHECKS,
    checks: Sequence[Check] = WAREHOUSE_CHECKS,
) -> DataFrame:
    """Run the selected subset of ``checks``. Row-level checks on a table share one scan."""
    row_checks: dict[str, dict[int, RowCheck]] = defaultdict(dict)
    result_dfs = []
    for index, check in enumerate(checks):
        if check in selected_checks and isinstance(check, RowCheck):
            row_checks[check.table][index] = check
        elif check in selected_checks:
            result_dfs.append(check.tally(tables).select(F.lit(index), "*"))
    result_dfs += [
        _count_failures_in_one_scan(tables[table], table_checks)
        for table, table_checks in row_checks.items()
    ]
    return union_all(df.toDF(*FINDINGS.names) for df in result_dfs)


def merge_findings(*dfs: DataFrame) -> DataFrame:
    """Merge the findings of several loads, summing the counts per check and value."""
    return union_all(dfs).groupBy("number", "value").agg(*sum_columns("count"))


def summarize(
    findings_df: DataFrame, checks: Sequence[Check] = WAREHOUSE_CHECKS
) -> DataFrame:
    """Aggregate findings into a report with one row per check."""
    violations = (
        F.when(F.isnull("value"), F.col("count")).otherwise(1).alias("violations")
    )
    zero_counts_df = findings_df.sparkSession.range(
        len(checks), numPartitions=1
    ).select("id", F.lit(0))
    metadata = F.lit([[check.table, check.column, check.name] for check in checks])[
        F.col("number")
    ]
    return (
        findings_df.select("number", violations)
        .union(zero_counts_df)
        .groupBy("number")
        .agg(*sum_columns("violations"))
        .select(
            metadata[0],
            metadata[1],
            metadata[2],
            "violations",
            F.col("violations") == 0,
        )
        .toDF(*REPORT.names)
    )


def failing_rows(reviews: DataFrame) -> DataFrame:
    """Return the failing staged rows, by ``ingest_seq``, for each check bad input can violate."""
    keyed_df = with_null_safe_key(reviews, REVIEW_KEY)
    duplicate_keys_df = (
        keyed_df.groupBy(NULL_SAFE_KEY)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    distinct_df = keyed_df.select(
        *NULL_SAFE_KEY, "ingest_seq", "sentiment_label", "review_date"
    ).distinct()
    platform = F.col("_key.platform")
    label = F.col("sentiment_label")
    missing_product_key = platform.isNull() | F.isnull("_key.item_id")
    failures = F.array(
        _build_failure_struct("platform_not_null", platform.isNull()),
        _build_failure_struct(
            "platform_accepted", ~platform.isin(*PLATFORMS), bad_value=platform
        ),
        _build_failure_struct("label_accepted", ~label.isin(*LABELS), bad_value=label),
        _build_failure_struct("product_key_not_null", missing_product_key),
        _build_failure_struct(
            "review_key_unique", F.isnotnull("copies"), copies=F.col("copies")
        ),
        _build_failure_struct(
            "report_date_not_null", F.isnull("review_date") & ~missing_product_key
        ),
    )
    return (
        Salting.measure(keyed_df, NULL_SAFE_KEY)
        .join(distinct_df, duplicate_keys_df, "left", spread_by=["ingest_seq"])
        .select("ingest_seq", F.inline(F.array_compact(failures)))
    )


def _count_failures_in_one_scan(
    df: DataFrame, checks: Mapping[int, RowCheck]
) -> DataFrame:
    conditions = {index: check.fails() for index, check in checks.items()}
    failures = [
        F.when(
            conditions[index],
            F.expr(f"({index} AS number, string(`{check.column}`) AS value)"),
        )
        for index, check in checks.items()
    ]
    return (
        df.filter(reduce(or_, conditions.values()))
        .select(F.inline(F.array_compact(F.array(*failures))))
        .groupBy("number", "value")
        .count()
    )


def _build_failure_struct(
    check_name: str,
    condition: Column,
    bad_value: Column | None = None,
    copies: Column | None = None,
) -> Column:
    details = F.struct(
        F.lit(check_name).alias("check_name"),
        F.lit(bad_value).cast("string").alias("bad_value"),
        F.lit(copies).cast("bigint").alias("copies"),
    )
    return F.when(condition, details)
