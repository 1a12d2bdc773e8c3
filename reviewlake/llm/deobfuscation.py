"""Deobfuscate words altered by leetspeak, inserted separators or repeated letters.

The noisy channel model allows homoglyph substitution, separator insertion and letter repetition.
Each input character therefore has a few candidates, which form a lattice for each word. Viterbi
decoding finds the path that minimises the combined channel and character model cost.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import arrays
from reviewlake.llm import character_model as characters
from reviewlake.llm.blocks import Texts, annotate
from reviewlake.llm.character_model import (
    BOUNDARY,
    NUM_CONTEXTS,
    COST_PER_NAT,
    SYMBOLS,
    CharacterModel,
)
from reviewlake.llm.words import Words

# Candidate letters for each homoglyph, and the separators that may be inserted between letters.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " *-./_~"

# Channel costs. Most words are not obfuscated, so the first edit in a word has an extra penalty.
FIRST_EDIT_COST = 3 * COST_PER_NAT
_HOMOGLYPH_COST = COST_PER_NAT
_SEPARATOR_COST = COST_PER_NAT // 2
_DOUBLED_CHAR_COST = 3 * COST_PER_NAT
_ELONGATION_COST = COST_PER_NAT // 2
_IMPOSSIBLE = -1

AS_TYPED, FIRST_LETTER, SECOND_LETTER, LEFT_OUT = range(4)
_LATTICE_LENGTH = 48
_VOCABULARY_BYTES = 256 << 10


def restore_texts(
    docs: DataFrame, model: CharacterModel, *, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``restored``: the deobfuscated text, lowercased and single-spaced.

    Null text yields an empty string. Rows are processed independently, so duplicate rows get
    identical results.
    """
    text = F.make_valid_utf8(F.col(text_col))
    return annotate(
        docs,
        text,
        "restored string",
        lambda texts: [restore_block(texts, model).to_arrow()],
    )


def restore_block(texts: Texts, model: CharacterModel) -> Texts:
    """Deobfuscate a block of valid UTF-8 texts, decoding each distinct word once."""
    words = _join_spaced_letters(characters.split_lowercase_words(texts))
    vocab_blocks = Texts.from_arrow(words.vocabulary).blocks(_VOCABULARY_BYTES)
    decoded = [_restore_words(block.to_arrow(), model) for _, block in vocab_blocks]
    restored = pa.concat_arrays(decoded or [words.vocabulary])
    return Texts.from_arrow(_join_words(words.bounds, restored.take(words.codes)))


def _join_words(offsets: np.ndarray, words: pa.Array) -> pa.Array:
    return pc.binary_join(
        arrays.to_list_array(offsets, words), pa.scalar(b" ", pa.large_binary())
    )


def _join_spaced_letters(words: Words) -> Words:
    """Merge each run of three or more single-character words into one word, keeping the spaces."""
    vocabulary = words.vocabulary.view(pa.large_string())

    def is_single_char(trimmed: pa.Array) -> np.ndarray:
        return (pc.utf8_length(trimmed).to_numpy() <= 1)[words.codes]

    joins_previous = np.zeros(len(words.codes) + 1, bool)
    ltrimmed = pc.utf8_ltrim(vocabulary, "\"'([")
    rtrimmed = pc.utf8_rtrim(vocabulary, "\"')],.;:!?")
    joins_previous[1:-1] = is_single_char(ltrimmed)[:-1] & is_single_char(rtrimmed)[1:]
    joins_previous[words.bounds] = False
    joins_previous &= np.roll(joins_previous, 1) | np.roll(joins_previous, -1)

    starts = np.flatnonzero(~joins_previous)
    runs = np.flatnonzero(np.diff(starts) > 1)
    run_lengths = np.diff(starts)[runs]
    letters = words.vocabulary.take(
        words.codes[arrays.concat_ranges(starts[runs], run_lengths)]
    )
    spaced_words = _join_words(
        arrays.sizes_to_offsets(run_lengths), letters
    ).dictionary_encode()
    codes = words.codes[starts[:-1]]
    codes[runs] = len(vocabulary) + spaced_words.indices.to_numpy()
    extended_vocabulary = pa.concat_arrays([words.vocabulary, spaced_words.dictionary])
    return Words(extended_vocabulary, codes, np.searchsorted(starts, words.bounds))


def _restore_words(words: pa.Array, model: CharacterModel) -> pa.Array:
    chars, offsets = characters.words_to_code_points(words)
    candidates, penalties = build_lattice(chars, offsets)

    # Decode very long words in chunks, and skip chunks that have no alternative candidates.
    word_positions = np.arange(len(chars)) - np.repeat(offsets[:-1], np.diff(offsets))
    chunk_offsets = np.append(
        np.flatnonzero(word_positions % _LATTICE_LENGTH == 0), len(chars)
    )
    is_ambiguous = (penalties[FIRST_LETTER] != _IMPOSSIBLE) | (
        penalties[LEFT_OUT] != _IMPOSSIBLE
    )
    to_decode = np.flatnonzero(np.logical_or.reduceat(is_ambiguous, chunk_offsets[:-1]))
    arcs = viterbi(
        candidates,
        penalties,
        chunk_offsets[to_decode],
        chunk_offsets[to_decode + 1],
        model,
    )

    decoded = candidates[arcs, np.arange(len(chars))][arcs != LEFT_OUT]
    data = np.frombuffer(decoded.tobytes().decode("utf-32-le").encode(), np.uint8)
    is_end = data == characters.WORD_END
    ends = np.flatnonzero(is_end)
    return Texts(data[~is_end], np.append(0, ends - np.arange(len(ends)))).to_arrow()


def build_lattice(
    chars: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate code point and penalty for each of the four arcs of every character."""
    candidates = np.tile(chars, (4, 1))
    penalties = np.full(candidates.shape, _IMPOSSIBLE, np.int8)
    penalties[AS_TYPED] = 0

    is_letter = characters.is_letter(characters.code_points_to_symbols(chars))
    word_has_letter = np.repeat(
        np.logical_or.reduceat(is_letter, offsets[:-1]), np.diff(offsets)
    )
    non_letters = np.flatnonzero(
        word_has_letter & ~is_letter & (chars != characters.WORD_END)
    )
    is_exclamation = (chars[non_letters] == ord("!")) & np.isin(
        chars[non_letters + 1], list(b"!\n")
    )
    non_letters = non_letters[~is_exclamation]
    for homoglyph, letters in HOMOGLYPHS.items():
        positions = non_letters[chars[non_letters] == ord(homoglyph)]
        is_letter[positions] = True
        for arc, letter in zip((FIRST_LETTER, SECOND_LETTER), letters):
            candidates[arc, positions], penalties[arc, positions] = (
                ord(letter),
                _HOMOGLYPH_COST,
            )

    is_repeat = is_letter & (chars == np.roll(chars, 1))
    penalties[LEFT_OUT, is_repeat] = _DOUBLED_CHAR_COST
    penalties[
        LEFT_OUT, is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    ] = _ELONGATION_COST
    interior = non_letters[is_letter[non_letters - 1] & is_letter[non_letters + 1]]
    penalties[
        LEFT_OUT, interior[np.isin(chars[interior], list(SEPARATORS.encode()))]
    ] = _SEPARATOR_COST
    return candidates, penalties


def viterbi(
    candidates: np.ndarray,
    penalties: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    model: CharacterModel,
) -> np.ndarray:
    """Return the best arc for each character in the lattices delimited by ``starts`` and ``ends``.

    All lattices are decoded in lockstep. A state consists of a position, the model context and
    whether the word has been edited. Each step keeps only the lowest-cost path into each state.
    """
    is_last = np.zeros(candidates.shape[1], bool)
    is_last[ends - 1] = True
    pos, edited = starts, np.zeros(len(starts), bool)
    context, cost = np.zeros((2, len(starts)), np.int64)
    backpointers, active = [], np.arange(len(starts))
    while len(active):
        arc, parent = np.nonzero(penalties[:, pos[active]] != _IMPOSSIBLE)
        parent = active[parent]
        pos = pos[parent]
        context = context[parent]
        edited = edited[parent]
        symbol = characters.code_points_to_symbols(candidates[arc, pos])
        is_emitted = arc != LEFT_OUT
        ngram = context * SYMBOLS + symbol
        is_first_edit = (arc != AS_TYPED) & ~edited
        cost = cost[parent] + penalties[arc, pos] + is_emitted * model.costs[ngram]
        cost += is_first_edit * FIRST_EDIT_COST
        context = np.where(
            is_emitted, ngram % NUM_CONTEXTS * (symbol != BOUNDARY), context
        )
        edited |= is_first_edit

        state = pos * 2 * NUM_CONTEXTS + (2 * context + edited) * ~is_last[pos]
        order = np.argsort(state << 16 | cost, kind="stable")
        best = order[arrays.run_start_mask(state[order])]
        backpointers.append((pos[best], arc[best], parent[best]))
        active = np.flatnonzero(~is_last[pos[best]])
        pos = pos[best] + 1
        context = context[best]
        edited = edited[best]
        cost = cost[best]

    arcs = np.full(candidates.shape[1], AS_TYPED)
    for pos, arc, parent in reversed(backpointers):
        active = np.append(active, np.flatnonzero(is_last[pos]))
        arcs[pos[active]], active = arc[active], parent[active]
    return arcs
