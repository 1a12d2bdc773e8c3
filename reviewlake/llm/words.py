"""Tokenization with dictionary encoding, so downstream work runs once per distinct word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewlake.llm.blocks import Texts

# Lookup tables marking which byte values are part of a word. All non-ASCII bytes are.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

_LOWER_ASCII = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """Tokenized texts: text ``i`` has ``vocabulary`` indices ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        """Dictionary-encode ``words``."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def ids_in(self, known_words: pa.Array) -> np.ndarray:
        """Return each word's index in ``known_words``, or -1 if it is missing."""
        return (
            pc.index_in(self.vocabulary, known_words)
            .fill_null(-1)
            .to_numpy()[self.codes]
        )

    def substitute(self, replacements: pa.Array) -> Texts:
        """Map words to ``replacements`` (in vocabulary order) and concatenate them per text."""
        replaced = Texts.from_arrow(replacements.take(self.codes))
        return Texts(replaced.data, replaced.bounds[self.bounds])


def split_words(texts: Texts, word_bytes: bytes) -> Words:
    """Tokenize each text into maximal runs of ``word_bytes``, lowercasing ASCII letters."""
    in_word = texts.translate(word_bytes).data.view(bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    offsets = np.append(np.column_stack([starts, ends]), len(in_word))
    words_and_separators = Texts(texts.translate(_LOWER_ASCII).data, offsets).to_arrow()
    words = words_and_separators.take(np.arange(0, len(words_and_separators), 2))
    return Words.from_arrow(words, np.searchsorted(starts, texts.bounds))


def lower_case(texts: Texts) -> Texts:
    """Apply Unicode-aware lowercasing to valid UTF-8 texts."""
    return Texts.from_arrow(pc.utf8_lower(texts.to_arrow().view(pa.large_string())))
