"""Language identification by cross-parsing entropy.

A text of ``n`` bytes that splits into ``c`` longest matches with an exemplar of ``m`` bytes has a
cross entropy of about ``c * log2(m) / n`` bits per byte (Ziv and Merhav, 1993). The model predicts
the language with the lowest cross entropy.
"""

import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import arrays
from reviewlake.llm.blocks import Texts, annotate
from reviewlake.llm.suffix_automata import PADDING, SuffixAutomaton
from reviewlake.llm.words import lower_case
from reviewlake.operators.joins import broadcast_if_small

UNDETERMINED = "und"
LANE_BYTES = 256
PASSAGE_CHARS = 100
MAX_LANGUAGES = 1000

_SPACE = ord(" ")
_LETTERS_OR_SPACE_TABLE = bytes(
    b if b > 0x7F or chr(b).isalpha() else _SPACE for b in range(256)
)


class LanguageModel:
    """Language classifier with one suffix automaton per language, built from its exemplar text."""

    def __init__(self, exemplars: Mapping[str, str]):
        self.languages = sorted(exemplars)
        texts = pa.array(
            [exemplars[language] for language in self.languages], pa.string()
        )
        normalised = _normalise(Texts.from_arrow(texts)).to_arrow().to_pylist()
        self._automata = [SuffixAutomaton(exemplar) for exemplar in normalised]
        # A phrase is encoded as a position in the exemplar or as one of 256 literal bytes.
        self._phrase_bits = [math.log2(len(exemplar) + 256) for exemplar in normalised]

    def costs(self, texts: Texts) -> np.ndarray:
        """Return the encoding cost in bits for each language (row) and text (column).

        Texts are parsed in full, split into lanes of ``LANE_BYTES`` that are processed in lockstep.
        A lane boundary ends the current phrase for every language.
        """
        texts = _normalise(texts)
        sizes = np.diff(texts.bounds)
        lane_offsets = arrays.sizes_to_offsets(-(-sizes // LANE_BYTES))
        rows = arrays.offsets_to_row_indices(lane_offsets)
        remaining_bytes = (
            sizes[rows] - (np.arange(len(rows)) - lane_offsets[rows]) * LANE_BYTES
        )
        lanes = np.full((len(rows), LANE_BYTES), PADDING, np.uint8)
        lanes[np.arange(LANE_BYTES) < remaining_bytes[:, None]] = texts.data
        steps = np.ascontiguousarray(lanes.T)
        n_phrases = [
            np.bincount(rows, a.count_phrases(steps), len(texts))
            for a in self._automata
        ]
        return np.reshape(n_phrases, (-1, len(texts))) * np.reshape(
            self._phrase_bits, (-1, 1)
        )

    def predict(self, texts: Texts) -> tuple:
        """Return each text's predicted language and the fraction of bits saved over the runner-up."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        costs = self.costs(texts)
        best, second_best = np.sort(
            np.vstack([costs, np.full(len(texts), np.inf)]), axis=0
        )[:2]
        lang_indices = np.where(best > 0, costs.argmin(axis=0), len(self.languages))
        margins = np.where(best > 0, 1 - best / np.maximum(second_best, 1), 0)
        return pa.array([*self.languages, UNDETERMINED]).take(lang_indices), margins


def fit_languages(
    labelled_df: DataFrame,
    *,
    sample_texts: int = 500,
    sample_passages: int = 500,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Fit a model on a bounded sample, so that model size is independent of corpus size.

    For each language, up to ``sample_texts`` distinct texts are split into passages of
    ``PASSAGE_CHARS``, and up to ``sample_passages`` distinct passages form the exemplar. Both are
    sampled by content hash, so duplicates, row order and ids do not affect the result. Rows with a
    null language or no letters are ignored.
    """
    text = _null_if_no_letters(F.col(text_col))
    texts = labelled_df.select(
        F.col(lang_col).cast("string").alias("lang"), text.alias("text")
    )
    texts = texts.dropna().withColumn("digest", F.xxhash64("text"))
    sampled_keys = broadcast_if_small(_sample_by_hash(texts, "digest", sample_texts))
    if sampled_keys.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} has over {MAX_LANGUAGES} values, so it is not a language"
        )

    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    sample = texts.join(sampled_keys, ["lang", "digest"], "left_semi")
    passages = _sample_by_hash(
        sample.withColumn("passage", F.explode(chunks)), "passage", sample_passages
    )
    exemplars = defaultdict(str)
    for lang, passage in sorted(passages.collect()):
        exemplars[lang] += f"{passage} "
    return LanguageModel(exemplars)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, which ranges from 0 (tie) to 1 (no other candidate).

    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the
    model is empty. Ties are broken by language name. Rows are processed independently, so duplicate
    rows get identical results. Existing columns with the same name as an output are overwritten.
    """
    output_fields = "lang_pred string, lang_score double"
    return annotate(
        docs, _null_if_no_letters(F.col(text_col)), output_fields, model.predict
    )


def _null_if_no_letters(text: Column) -> Column:
    return F.when(text.rlike(r"\p{L}"), F.make_valid_utf8(text))


def _sample_by_hash(df: DataFrame, column: str, n_buckets: int) -> DataFrame:
    """Hash ``column`` into ``n_buckets`` buckets and keep one value per language and bucket."""
    value_hash = F.xxhash64(column)
    by_bucket = df.groupBy("lang", F.pmod(value_hash, F.lit(n_buckets)))
    return by_bucket.agg(F.min_by(column, value_hash).alias(column)).select(
        "lang", column
    )


def _normalise(texts: Texts) -> Texts:
    """Lowercase the texts and collapse each run of ASCII non-letters into a single space."""
    texts = lower_case(texts).translate(_LETTERS_OR_SPACE_TABLE)
    is_space = texts.data == _SPACE
    is_extra_space = np.zeros(len(is_space) + 1, bool)
    is_extra_space[1:-1] = is_space[1:] & is_space[:-1]
    is_extra_space[texts.bounds] = False
    offsets = texts.bounds - np.searchsorted(
        np.flatnonzero(is_extra_space), texts.bounds
    )
    return Texts(texts.data[~is_extra_space[:-1]], offsets)
