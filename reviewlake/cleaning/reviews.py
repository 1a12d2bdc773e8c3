"""Row-level cleaning and data quality rules. All functions also support streaming DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.times import day_of, month_of

# Maps each rejection reason to the condition that a cleaned row must meet.
QUALITY_RULES = {
    "missing_item": "item_id IS NOT NULL",
    "bad_rating": "rating BETWEEN 1 AND 5",
    "short_comment": "length(comment) > 3",
}

TRIMMED_COLUMNS = ("comment", "reviewer_name")


def trim_reviews(df: DataFrame) -> DataFrame:
    """Trim spaces from the comment and from the reviewer name, which is part of the review key."""
    return df.withColumns({name: F.trim(name) for name in TRIMMED_COLUMNS})


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Trim text columns and add the review's UTC date and month."""
    return trim_reviews(raw).withColumns(
        {"review_date": day_of("review_time"), "year_month": month_of("review_time")}
    )


def passes_quality_rules(rules: Mapping[str, str] = QUALITY_RULES) -> Column:
    """Return whether a cleaned row passes every rule. A rule that evaluates to null fails."""
    predicate = " AND ".join(f"({condition})" for condition in rules.values())
    return F.expr(f"({predicate}) IS TRUE")


def get_rejected_rows(
    cleaned: DataFrame, rules: Mapping[str, str] = QUALITY_RULES
) -> DataFrame:
    """Return the invalid rows with a ``reasons`` array of their failed rules, in rule order."""
    failed_rules = [
        F.when(F.expr(f"({condition}) IS NOT TRUE"), reason)
        for reason, condition in rules.items()
    ]
    return cleaned.filter(~passes_quality_rules(rules)).withColumn(
        "reasons", F.array_compact(F.array(*failed_rules))
    )


def filter_valid_rows(
    cleaned: DataFrame, rules: Mapping[str, str] = QUALITY_RULES
) -> DataFrame:
    """Return the rows that pass every rule, using one filter per rule for predicate pushdown."""
    for condition in rules.values():
        cleaned = cleaned.filter(condition)
    return cleaned


def split_by_quality(
    cleaned: DataFrame, rules: Mapping[str, str] = QUALITY_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected DataFrames; every row is in exactly one of the two."""
    return filter_valid_rows(cleaned, rules), get_rejected_rows(cleaned, rules)
