"""A character 4-gram language model fitted on all words in a corpus."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import arrays
from reviewlake.llm.blocks import Texts, map_blocks
from reviewlake.llm.words import NOT_SPACE, Words, lower_case, split_words

# Characters map to a fixed alphabet so that model size is bounded for any corpus: the word
# boundary, a to z, three classes of non-letters, and hash buckets for all other letters.
BOUNDARY = 0
DIGIT = 27
PUNCTUATION = 28
SIGN = 29
_OTHER_LETTERS = 30
SYMBOLS = 44
ORDER = 4
NUM_CONTEXTS = SYMBOLS ** (ORDER - 1)

# Costs are negative log probabilities, quantized to this many integer units per nat.
COST_PER_NAT = 8

WORD_END = ord("\n")

_CLASS_SIZES = {DIGIT: 10, PUNCTUATION: 3, SIGN: 12}


@dataclass(frozen=True)
class CharacterModel:
    """Costs indexed by ``context * SYMBOLS + symbol``; context is the word's previous 3 symbols."""

    costs: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Build a model from n-gram counts using interpolated Witten-Bell smoothing."""
        count_table = np.zeros(SYMBOLS**ORDER, np.float32)
        count_table[ngrams] = counts
        probs = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
        for order in range(1, ORDER + 1):
            order_counts = count_table.reshape(-1, *[SYMBOLS] * order).sum(axis=0)
            num_types = (
                np.count_nonzero(order_counts, axis=-1, keepdims=True).astype(
                    np.float32
                )
                + 1
            )
            probs = (order_counts + num_types * probs) / (
                order_counts.sum(axis=-1, keepdims=True) + num_types
            )
        for symbol, size in _CLASS_SIZES.items():
            probs[..., symbol] /= size
        costs = -COST_PER_NAT * np.log(
            probs.clip(min=np.exp(-255 / COST_PER_NAT)), dtype=np.float32
        )
        return cls(costs.round().astype(np.uint8).ravel())


def fit_character_model(docs: DataFrame, *, text_col: str = "text") -> CharacterModel:
    """Fit the model on all texts, collecting at most one count per possible 4-gram to the driver.

    Null and empty texts are ignored. With no text at all, all characters are equally likely.
    """
    texts = docs.select(F.make_valid_utf8(F.col(text_col)).alias("text"))
    counts = (
        map_blocks(texts, "gram int, count long", count_grams)
        .groupBy("gram")
        .sum("count")
    )
    return CharacterModel.from_counts(
        *(column.to_numpy() for column in counts.toArrow().columns)
    )


def count_grams(
    texts: Texts, _: pa.RecordBatch | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 4-grams in a block and their counts."""
    words = split_lowercase_words(texts)
    code_points, offsets = words_to_code_points(words.vocabulary)
    symbols = code_points_to_symbols(code_points)
    word_indices = arrays.offsets_to_row_indices(offsets)
    ngrams = symbols.copy()
    positions_in_word = np.arange(len(symbols)) - offsets[word_indices]
    for lag in range(1, ORDER):
        ngrams += np.roll(symbols, lag) * (positions_in_word >= lag) * SYMBOLS**lag
    counts = np.bincount(ngrams, np.bincount(words.codes)[word_indices])
    observed_ngrams = np.flatnonzero(counts)
    return observed_ngrams, counts[observed_ngrams].astype(np.int64)


def split_lowercase_words(texts: Texts) -> Words:
    """Split texts on ASCII whitespace and lowercase the words."""
    words = split_words(texts, NOT_SPACE)
    lowercase_vocab = lower_case(Texts.from_arrow(words.vocabulary)).to_arrow()
    return Words(lowercase_vocab, words.codes, words.bounds)


def words_to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of ``words``, terminating each word with ``WORD_END``."""
    texts = Texts.from_arrow(words)
    text = np.insert(texts.data, texts.bounds[1:], WORD_END).tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
    return code_points, np.append(0, np.flatnonzero(code_points == WORD_END) + 1)


def code_points_to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map each lowercase code point to its model symbol."""
    lookup = np.bincount(code_points.ravel()).astype(np.int32)
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [_char_to_symbol(chr(code)) for code in distinct_codes]
    return lookup[code_points]


def is_letter(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the symbols that represent letters."""
    return (symbols != BOUNDARY) & (symbols < DIGIT) | (symbols >= _OTHER_LETTERS)


def _char_to_symbol(character: str) -> int:
    if character in string.ascii_lowercase:
        return 1 + string.ascii_lowercase.index(character)
    if character.isalpha():
        return _OTHER_LETTERS + ord(character) % (SYMBOLS - _OTHER_LETTERS)
    if character.isspace():
        return BOUNDARY
    return (
        DIGIT if character.isdigit() else PUNCTUATION if character in ".,;:!?" else SIGN
    )
