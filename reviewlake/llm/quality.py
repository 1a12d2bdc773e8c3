"""Text quality rules evaluated into a failure bitmask, using only Spark expressions.

Texts are scanned once to compute metrics and set one bit per failed rule. Policies and ablations
only need that narrow metrics table, so evaluating another policy does not rescan the corpus.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.expressions import let, total
from reviewlake.session import materialize

REPEAT_WINDOW = 5

# Failure condition for each rule. A rule's position is its bit index, so only append new rules
# to stay compatible with stored metrics tables.
RULES = {
    "too_short": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "upper_case": "100 * n_upper > 50 * n_letters",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "too_long": "n_words > 100000",
}

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class QualityPolicy:
    """Keep a text that fails no ``fatal`` rule and at most ``tolerance`` of the ``minor`` ones."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failure_bits: Column, rules: Mapping[str, str] = RULES) -> Column:
        """Return a boolean column that is true where ``failure_bits`` passes this policy."""
        fatal = failure_bits.bitwiseAND(rule_bitmask(self.fatal, rules))
        minor = failure_bits.bitwiseAND(rule_bitmask(self.minor, rules))
        return (fatal == 0) & (F.bit_count(minor) <= self.tolerance)


MINIMAL_POLICY = QualityPolicy("1", fatal=("too_short", "repeated_words"))
STANDARD_POLICY = QualityPolicy(
    "2",
    fatal=(*MINIMAL_POLICY.fatal, "symbols", "upper_case"),
    minor=("repeated_lines", "few_letters", "word_length", "too_long"),
    tolerance=1,
)


def rule_bitmask(names: Iterable[str], rules: Mapping[str, str] = RULES) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(rules).index(name) for name in set(names))


def build_quality_metrics(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    *,
    path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write and return ``doc_id``, text metrics and ``failure_bits`` for each row.

    The table is written to the new directory ``path``, or to shared scratch space by default.
    ``rules`` holds up to 63 SQL conditions on these metrics, with words split on ASCII whitespace:

    - ``n_words``: word count;
    - ``word_chars``, ``n_letters``, ``n_upper``, ``n_symbols``: code point counts within words;
    - ``n_lines``: lines containing a word, of which ``n_dup_lines`` duplicate an earlier line;
    - ``n_repeat_words``: words covered by five-word windows that occur more than once.

    A null text has 0 for every metric and fails ``too_short``. Rows are processed independently,
    including duplicates and rows with a null id. Other input columns are ignored.
    """
    if len(rules) > 63:
        raise ValueError("A ledger holds at most 63 rules")
    # Use a generator so Spark does not duplicate the metric expressions in every rule using them.
    metrics = F.inline(
        F.array(_compute_text_metrics(F.coalesce(F.col(text_col), F.lit(""))))
    )
    metrics_df = docs.select(F.col(id_col).alias("doc_id"), metrics)
    rule_bits = [
        F.when(F.expr(rules[name]), rule_bitmask([name], rules)).otherwise(0)
        for name in rules
    ]
    failure_bits = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), rule_bits, F.lit(0).cast("long")
    )
    result_df = metrics_df.withColumn("failure_bits", failure_bits)
    if path is None:
        return materialize(result_df)
    result_df.write.parquet(path)
    return docs.sparkSession.read.schema(result_df.schema).parquet(path)


def apply_policy(
    metrics_df: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Apply ``policy``, adding or replacing the ``kept`` and ``policy_version`` columns."""
    is_kept = policy.keeps(F.col("failure_bits"), rules)
    return metrics_df.withColumns(
        {"kept": is_kept, "policy_version": F.lit(policy.version)}
    )


def compute_rule_ablations(
    metrics_df: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Count each rule's failures and the documents and words ``policy`` would regain without it.

    ``always_with`` is the bitmask of other rules failed by every document that fails this rule,
    which identifies redundant rules. It is null if no document fails. Empty input returns no rows.
    """
    bits = F.col("failure_bits")
    bit = F.expr("shiftleft(1L, place)")
    mask_counts = metrics_df.groupBy(bits).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    per_rule = mask_counts.select(
        "*", F.posexplode(F.lit(list(rules))).alias("place", "rule")
    )
    fails_rule = bits.bitwiseAND(bit) != 0
    regained = policy.keeps(bits.bitwiseAND(F.bitwise_not(bit)), rules) & ~policy.keeps(
        bits, rules
    )

    def sum_if(condition: Column, col_name: str) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return per_rule.groupBy("rule").agg(
        sum_if(fails_rule, "docs").alias("failed_docs"),
        sum_if(regained, "docs").alias("regained_docs"),
        sum_if(regained, "words").alias("regained_words"),
        F.bit_and(F.when(fails_rule, bits.bitwiseXOR(bit))).alias("always_with"),
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_struct(words: Column, characters: Column, lines: Column) -> Column:
        def length_without(pattern: str) -> Column:
            return F.length(F.regexp_replace(characters, pattern, ""))

        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(characters),
            "n_letters": length_without(r"[^\p{L}\p{M}]+"),
            "n_upper": F.length(characters) - length_without(r"\p{Lu}+"),
            "n_symbols": F.length(characters) - length_without("[#*$%&|<>]+"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(_windows(words), _count_repeated_words),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    def compute_from_words(words: Column) -> Column:
        nonblank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)
        )
        parts = F.struct(
            F.concat_ws("", words).alias("characters"), nonblank_lines.alias("lines")
        )
        return let(
            parts, lambda part: build_struct(words, part["characters"], part["lines"])
        )

    return let(
        F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+"), 0), compute_from_words
    )


def _windows(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    return F.transform(
        start_words, lambda _, i: F.concat_ws(" ", F.slice(words, i + 1, REPEAT_WINDOW))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Sort the windows to find adjacent duplicates, then count the words they cover."""

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            previous = F.get(entries, i - 1)["window"]
            following = F.get(entries, i + 1)["window"]
            return entry["window"].eqNullSafe(previous) | entry["window"].eqNullSafe(
                following
            )

        return F.sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, count_new_words))

    indexed = F.transform(
        windows, lambda x, i: F.struct(x.alias("window"), i.alias("start"))
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        let(let(F.sort_array(indexed), find_duplicate_starts), count_covered),
    ).otherwise(0)
