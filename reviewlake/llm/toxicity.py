"""Toxicity scoring on deobfuscated text.

The classifier is a sparse logistic regression over *cues*: whole-word and word-prefix features, so
a stem learned from a few inflections generalizes to the others. Cue weights are non-negative, so
adding benign words cannot offset a toxic cue.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import arrays
from reviewlake.llm.blocks import Texts, annotate, map_blocks
from reviewlake.llm.character_model import CharacterModel, fit_character_model
from reviewlake.llm.deobfuscation import restore_block, restore_texts
from reviewlake.llm.logistic import (
    fit_sparse_logistic_regression,
    smoothed_log_odds,
    sigmoid,
)
from reviewlake.llm.minhash import SKETCH_FIELDS, MinHash
from reviewlake.llm.words import ALPHANUMERIC, Words, split_words
from reviewlake.operators.grouping import first_per_key, sum_columns
from reviewlake.session import materialize

THRESHOLD = 0.3

# Prefix lengths. A space is appended before truncating, so the longest cue matches a whole word.
CUE_LENGTHS = (4, 5, 6, 7, 9, 64)

_SHORT_TEXT_WORDS = 100
_DEDUP_PASSES = 2
_MIN_Z_SCORE = 2.8
_SPARSITY = 0.5
_MIN_LOG_ODDS = -10.0


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation and a logistic regression classifier for scoring.

    The baseline log odds are ``bias`` minus ``dilution`` times the text's log length, capped at
    ``average``. Each cue adds its weight times the square root of its term frequency.
    """

    characters: CharacterModel
    cues: pa.Array
    weights: np.ndarray
    bias: float
    dilution: float
    average: float

    def score(self, texts: Texts) -> tuple:
        """Return the toxicity probability of each text in a block."""
        words = split_words(restore_block(texts, self.characters), ALPHANUMERIC)
        row_indices, cue_ids, strengths = _cue_strengths(words, self.cues)
        cue_scores = np.bincount(
            row_indices, strengths * self.weights[cue_ids], len(texts)
        )
        baseline = np.minimum(
            self.bias - self.dilution * _log_length(words.counts), self.average
        )
        return (sigmoid(baseline + cue_scores),)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 30_000,
    max_cues: int = 5_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on ``labels``.

    ``labels`` has the id column and ``toxic`` (0 or 1). The classifier trains on at most
    ``sample_rows`` labels, sampled by id hash, with the top ``max_cues`` cues as candidates.

    Rows with a null id, label or text are dropped, and texts are approximately deduplicated. A
    document with both labels counts as toxic. With no toxic examples, all scores are close to 0.
    """
    character_model = fit_character_model(docs, text_col=text_col)
    sample = (
        labels.select(F.col(id_col).alias("doc_id"), F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
    )
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    ).dropna()
    labelled = _deduplicate_examples(
        texts.join(F.broadcast(sample), "doc_id").select("text", "toxic")
    )
    examples = materialize(
        restore_texts(labelled, character_model).selectExpr("restored text", "toxic")
    )

    cues = _select_top_cues(examples, max_cues)
    fields = "n_words long, cues array<int>, strengths array<float>"
    features = annotate(
        examples, F.col("text"), fields, partial(_extract_features, cues=cues)
    )
    sorted_features = (
        features.withColumn("text", F.xxhash64("text", "toxic"))
        .toArrow()
        .sort_by("text")
    )
    weights, *baseline_terms = _fit_weights(sorted_features, len(cues))
    return ToxicityModel(
        character_model, cues.filter(weights > 0), weights[weights > 0], *baseline_terms
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add a document-level ``toxicity`` score (0 to 1) and ``is_toxic`` (score >= ``threshold``).

    Null text is scored as empty text, no higher than the toxic base rate. Rows are scored
    independently, so duplicates get equal results. Existing columns with these names are replaced.
    """
    scored = annotate(
        docs, F.make_valid_utf8(F.col(text_col)), "toxicity double", model.score
    )
    return scored.withColumn("is_toxic", F.col("toxicity") >= threshold)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate by label and MinHash value so a repeated text's words don't all become cues."""
    minhash = MinHash(bands=_DEDUP_PASSES, band_size=1)
    sketched = annotate(examples, F.col("text"), SKETCH_FIELDS, minhash.sketch)
    for band in range(minhash.bands):
        bucketed = sketched.withColumn("bucket", F.col("buckets")[band])
        sketched = first_per_key(bucketed, ["bucket", "toxic"], ["set_digest"])
    return sketched.select(examples.columns)


def _log_length(n_words: np.ndarray) -> np.ndarray:
    return np.log1p(n_words / _SHORT_TEXT_WORDS)


def _stems(words: Words) -> list[pa.Array]:
    """Return vocabulary prefixes per cue length; null where a shorter one covers the whole word."""
    space, empty = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    padded = pc.binary_join_element_wise(
        words.vocabulary.view(pa.large_string()), space, empty
    )
    sizes = pc.utf8_length(padded)
    return [
        pc.if_else(
            pc.greater(sizes, prev_length),
            pc.utf8_slice_codeunits(padded, 0, length),
            None,
        )
        for prev_length, length in zip((0, *CUE_LENGTHS), CUE_LENGTHS)
    ]


def _cue_strengths(
    words: Words, cues: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, cue id and square-root term frequency of each cue found in a text."""
    cue_ids = np.stack(
        [pc.index_in(stems, cues).fill_null(-1) for stems in _stems(words)]
    )
    match_positions = np.flatnonzero((cue_ids >= 0).any(axis=0)[words.codes])
    matches = cue_ids[:, words.codes[match_positions]]
    keys = (arrays.find_row_indices(words.bounds, match_positions) << 32 | matches)[
        matches >= 0
    ]
    pairs, occurrences = np.unique(keys, return_counts=True)
    return *np.divmod(pairs, 1 << 32), np.sqrt(occurrences)


def _extract_features(texts: Texts, cues: pa.Array) -> tuple:
    words = split_words(texts, ALPHANUMERIC)
    row_indices, *columns = _cue_strengths(words, cues)
    return words.counts, *(
        arrays.group_lists(row_indices, values, len(texts)) for values in columns
    )


def _count_cues(texts: Texts, rows: pa.RecordBatch) -> tuple:
    """Return each cue in a block with its toxic and clean document frequencies."""
    words = split_words(texts, ALPHANUMERIC)
    is_toxic = np.asarray(rows["toxic"])
    stems = pa.concat_arrays(_stems(words)).dictionary_encode()
    row_indices = arrays.offsets_to_row_indices(words.bounds)
    n_cues = len(stems.dictionary)
    counts = np.zeros(2 * n_cues, np.int64)
    for stem_ids in np.split(stems.indices.fill_null(-1).to_numpy(), len(CUE_LENGTHS)):
        keys = np.sort(
            (row_indices << 32 | stem_ids[words.codes])[stem_ids[words.codes] >= 0]
        )
        matched_rows, cue_ids = np.divmod(keys[arrays.run_start_mask(keys)], 1 << 32)
        counts += np.bincount(
            cue_ids + n_cues * is_toxic[matched_rows], minlength=2 * n_cues
        )
    return stems.dictionary, counts[n_cues:], counts[:n_cues]


def _select_top_cues(examples: DataFrame, max_cues: int) -> pa.Array:
    """Select the cues most associated with toxic texts, ranked by smoothed z-score."""
    prior = examples.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    n_docs = F.col("toxic") + F.col("clean")
    z_score = F.try_divide(
        F.col("toxic") - prior * n_docs, F.sqrt((n_docs + 1) * prior * (1 - prior))
    )
    top_cues = (
        map_blocks(examples, "cue string, toxic long, clean long", _count_cues)
        .groupBy("cue")
        .agg(*sum_columns("toxic", "clean"))
        .filter(z_score >= _MIN_Z_SCORE)
        .orderBy(z_score.desc(), "cue")
        .take(max_cues)
    )
    return pa.array([row.cue for row in top_cues], pa.large_string())


def _fit_weights(
    examples: pa.Table, size: int
) -> tuple[np.ndarray, float, float, float]:
    """Fit and return the cue weights, bias, dilution (length penalty) and average log odds."""
    labels = np.asarray(examples["toxic"], np.float64)
    if not labels.any():
        return np.zeros(size), _MIN_LOG_ODDS, 0.0, _MIN_LOG_ODDS
    row_indices = np.asarray(pc.list_parent_indices(examples["cues"].combine_chunks()))
    cue_ids, values = (
        np.asarray(pc.list_flatten(examples[name])) for name in ("cues", "strengths")
    )
    log_length = _log_length(np.asarray(examples["n_words"]))
    length_feature = (
        np.arange(len(labels)),
        np.full(len(labels), size),
        log_length.mean() - log_length,
    )
    entries = tuple(map(np.append, (row_indices, cue_ids, values), length_feature))
    weights, bias = fit_sparse_logistic_regression(entries, labels, size + 1, _SPARSITY)
    return (
        weights[:-1],
        bias + weights[-1] * log_length.mean(),
        weights[-1],
        smoothed_log_odds(labels),
    )
