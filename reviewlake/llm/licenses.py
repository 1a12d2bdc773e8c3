"""Detect licence texts, notices and mentions in documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import arrays
from reviewlake.llm.blocks import Texts, annotate
from reviewlake.llm.license_templates import TEMPLATES, Template
from reviewlake.llm.token_automata import TokenAutomaton
from reviewlake.llm.words import ALPHANUMERIC, split_words

_OUTPUT_FIELDS = """n_words long, license_share double,
    license_matches array<struct<label: string, kind: string, start: long, end: long>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    text_col: str = "text"
) -> DataFrame:
    """Add ``license_matches``, ``n_words`` and ``license_share`` (the fraction of words matched).

    Each match has its template's ``label`` and ``kind``, plus zero-based word offsets ``start`` and
    ``end`` (exclusive). Every required word must match, so a modified licence is not reported as
    the original. Words are runs of ASCII alphanumeric or non-ASCII characters.

    Null text has no words and a share of 0. Rows are processed independently, so duplicate rows get
    identical results. Existing columns with the same name as an output are overwritten.
    """
    automaton = TokenAutomaton([template.markup for template in templates])
    labels = pa.array([template.label for template in templates], pa.string())
    kinds = pa.array([template.kind for template in templates], pa.string())

    def scan_block(texts: Texts) -> tuple:
        words = split_words(texts, ALPHANUMERIC)
        starts, ends, template_ids = automaton.find(words)
        rows = arrays.find_row_indices(words.bounds, starts)
        prev_max_end = np.maximum.accumulate(np.append(0, ends))[:-1]
        n_covered = np.bincount(
            rows, np.maximum(ends - np.maximum(starts, prev_max_end), 0), len(texts)
        )
        doc_starts = words.bounds[rows]
        matches = pa.StructArray.from_arrays(
            [
                labels.take(template_ids),
                kinds.take(template_ids),
                starts - doc_starts,
                ends - doc_starts,
            ],
            ["label", "kind", "start", "end"],
        )
        shares = n_covered / np.maximum(words.counts, 1)
        return words.counts, shares, arrays.group_lists(rows, matches, len(texts))

    return annotate(docs, F.col(text_col), _OUTPUT_FIELDS, scan_block)
