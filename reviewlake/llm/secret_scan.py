"""Credential detection and classification by ownership, using only Spark expressions.

A value shared by many unrelated owners is treated as a copied example. A value with a single
owner, in any number of repositories, is probably live if it also has high entropy. Values are
hashed map-side, so no plaintext secret is shuffled or stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.expressions import let, outside_spans, text_key
from reviewlake.llm.spans import TEXT, attach_arrays, merge_spans
from reviewlake.operators.joins import salted_join
from reviewlake.session import materialize, unique_name

EXAMPLE = "example"
PLACEHOLDER = "placeholder"
WEAK = "weak"
LIVE = "live"


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of credential, using leftmost, non-overlapping matches.

    The value is capture group ``group``. It must end the match and have at least ``min_length``
    characters. If ``literals`` are given, every match must contain one of them, because they are
    used as a prefilter to skip the regex search.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    literals: tuple[str, ...] = ()

    def may_match(self, text: Column) -> Column:
        """Return a prefilter condition that is false only if ``text`` cannot contain a match."""
        return reduce(or_, map(text.contains, self.literals), F.lit(not self.literals))


GENERIC = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        literals=(":", "="),
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", literals=("AKIA",)),
    Detector("hex", "[0-9a-f]{24,}"),
)

# Published token prefixes and credential formats.
FORMATS = (
    Detector(
        "token",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
        literals=("_", "glpat-", "xox", "AIza"),
    ),
    Detector(
        "jwt",
        r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}",
        literals=(".eyJ",),
    ),
    Detector(
        "url",
        r"://[^\s:/@]++:([^\s/@]++)(?=@)",
        group=1,
        min_length=6,
        literals=("://",),
    ),
    Detector(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]+)",
        group=1,
        min_length=32,
        literals=("-----BEGIN ",),
    ),
)

DETECTORS = (*GENERIC, *FORMATS)

_PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|^your|x{6}"


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    *,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    example_owners: int = 5,
    example_repositories: int = 10,
    min_entropy: float = 2.75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per candidate secret, with its prevalence across ``docs`` and a verdict.

    Each row has ``doc_id``, ``text_key``, ``repository``, ``owner``, ``kind``, the match's
    ``start`` and exclusive ``end`` in code points, ``value_bytes`` (the value's span in UTF-8),
    ``value_hash``, ``entropy`` in bits per character, ``n_repositories`` and ``n_owners``. The
    ``verdict`` is the first that applies:

    - ``example``: has at least ``example_owners`` owners and ``example_repositories`` repositories;
    - ``placeholder``: matches a known placeholder pattern;
    - ``weak``: entropy is below ``min_entropy``;
    - ``live``: none of the above.

    A null text has no candidates. Null owners and repositories do not count toward the
    ``example`` thresholds. Duplicate rows count once. Other input columns are ignored.
    """
    text = F.col(text_col)
    matches = docs.select(
        F.col(id_col).alias("doc_id"),
        text_key(text),
        F.col(repository_col).alias("repository"),
        F.col(owner_col).alias("owner"),
        F.inline(
            F.concat(*[_extract_matches(text, detector) for detector in detectors])
        ),
    )
    candidates = materialize(_resolve_match_offsets(matches))
    counts_df = candidates.groupBy("value_hash").agg(
        F.count_distinct("owner", "repository").alias("n_repositories"),
        F.count_distinct("owner").alias("n_owners"),
    )
    is_example = (F.col("n_owners") >= example_owners) & (
        F.col("n_repositories") >= example_repositories
    )
    verdict = (
        F.when(is_example, EXAMPLE)
        .when(F.col("placeholder"), PLACEHOLDER)
        .when(F.col("entropy") < min_entropy, WEAK)
        .otherwise(LIVE)
    )
    joined_df = salted_join(
        candidates, counts_df, ["value_hash"], spread_by=["doc_id", "start"]
    )
    return joined_df.withColumn("verdict", verdict).drop("placeholder")


def redact_secrets(
    docs: DataFrame,
    findings: DataFrame,
    *,
    mask: str = "[SECRET]",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace the values in ``findings`` with ``mask``, merging overlapping or adjacent spans.

    All rows and columns are preserved. Texts without findings, including nulls, are unchanged.
    """
    spans_col = f"_{unique_name()}"
    spans = merge_spans(findings.select(*TEXT, "value_bytes.*"), TEXT, spans_col)
    parts = outside_spans(F.col(text_col).cast("binary"), F.col(spans_col))
    masked = F.array_join(parts.cast("array<string>"), mask)
    text = F.when(F.size(spans_col) > 0, masked).otherwise(F.col(text_col))
    return (
        attach_arrays(docs, spans, spans_col, id_col, text_col)
        .withColumn(text_col, text)
        .drop(spans_col)
    )


def _extract_matches(text: Column, detector: Detector) -> Column:
    """Extract all matches, each with its end offset relative to the end of the previous match.

    Matches whose value is too short are included with a null value.
    """

    def extract(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(detector.pattern), group)

    def build_struct(parts: Column, index: Column) -> Column:
        match, value = parts["match"], parts["value"]
        consumed_text = F.concat(parts["gap"], match)
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            index.alias("number"),
            F.length(consumed_text).alias("step"),
            F.octet_length(consumed_text).alias("byte_step"),
            F.length(match).alias("length"),
            F.when(F.length(value) >= detector.min_length, value).alias("value"),
        )

    def build_match_array(matches: Column) -> Column:
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
        values = extract(detector.group) if detector.group else matches
        parts = F.arrays_zip(
            gaps.alias("gap"), matches.alias("match"), values.alias("value")
        )
        return F.when(F.size(matches) > 0, F.transform(parts, build_struct)).otherwise(
            F.array()
        )

    return let(F.when(detector.may_match(text), extract(0)), build_match_array)


def _resolve_match_offsets(matches: DataFrame) -> DataFrame:
    """Replace values with their hash and features, and convert relative offsets to absolute."""
    value = F.col("value")
    partition_cols = [*TEXT, "repository", "owner", "kind"]
    features = {
        "value_hash": F.sha2(value, 256),
        "entropy": _entropy(value),
        "placeholder": value.rlike(_PLACEHOLDER),
    }
    hashed = (
        matches.withColumns(features | {"size": F.octet_length(value)})
        .drop("value")
        .distinct()
    )
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum("step").over(window)
    byte_end = F.sum("byte_step").over(window)
    value_bytes = F.struct(
        (byte_end - F.col("size")).alias("start"), byte_end.alias("end")
    )
    return hashed.select(
        *partition_cols,
        (end - F.col("length")).alias("start"),
        end.alias("end"),
        value_bytes.alias("value_bytes"),
        *features,
    ).filter(F.col("value_hash").isNotNull())


def _entropy(value: Column) -> Column:
    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - probability * F.log2(probability)

    return F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), add_term)
