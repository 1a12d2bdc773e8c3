"""Small test corpora and helpers for building them. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.blocks import Texts
from reviewlake.schemas import BIGINT, TEXT, build_schema
from tests.builders import table

DOCUMENTS_SCHEMA = build_schema(
    doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT, n_chars=BIGINT
)

many_examples = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ke lo mi nu ra se ti vo zé"
) -> str:
    """Generate deterministic synthetic text in which word sequences rarely repeat."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


# Exceeds the block size, so it must be processed in its own block.
VERY_LONG_TEXT = generate_text(0, 600_000)
LONG_TEXT = VERY_LONG_TEXT[:300_000]

# Covers null and empty texts, a duplicate row, two texts with the same ID, and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, generate_text(4, 40)),
    (4, generate_text(4, 40)),
    (5, generate_text(5, 40)),
    (5, generate_text(6, 40)),
    (None, generate_text(4, 40)),
    (None, None),
    (-(2**63), "\x00👍\u0301"),
    (2**63 - 1, LONG_TEXT),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples in schema order. Trailing columns may be omitted."""
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows],
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name requires quoting."""
    return df.withColumns(dict.fromkeys([*column_names, "a.b c"], F.lit("clash")))


def block(texts: Iterable[str | bytes | None]) -> Texts:
    """Build a ``Texts`` block, the input format of the vectorized operators."""
    return Texts.from_arrow(pa.array(list(texts), pa.binary()))


def plain_words(text: str | None) -> list[bytes]:
    """Tokenize into runs of ASCII alphanumerics and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort ``rows`` with nulls first, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
