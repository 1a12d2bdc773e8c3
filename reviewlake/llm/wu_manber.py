"""Wu-Manber multi-pattern search for equal-length sequences of word ids.

See Wu and Manber, "A fast algorithm for multi-pattern searching" (1994).
"""

import numpy as np

from reviewlake.llm import arrays

_BLOCK_WORDS = 3
_LANE_WORDS = 128


class WuManber:
    """A shift table and suffix-hash buckets for the distinct rows of ``patterns``."""

    def __init__(self, patterns: np.ndarray):
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_WORDS, (self.length + 1) // 2)
        self._bits = min(26, max(16, (16 * len(patterns)).bit_length()))
        self._patterns = patterns

        # Shift table: the minimum distance from the end of a block to the end of any pattern.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        words = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * self.length
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hashes(words, ends - shift)] = shift

        keys = self._bucket_keys(words, ends)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        ends = self._possible_ends(words)
        end_indices, slots = arrays.find_matching_indices(
            self._bucket_keys(words, ends), self._keys
        )
        starts = ends[end_indices] - self.length
        pattern_ids = self._order[slots]
        is_match = (
            words[starts[:, None] + np.arange(self.length)]
            == self._patterns[pattern_ids]
        ).all(1)
        return starts[is_match], pattern_ids[is_match]

    def _possible_ends(self, words: np.ndarray) -> np.ndarray:
        """Return candidate end offsets (zero shift), scanning with one cursor per lane."""
        cursors = np.arange(self.length, len(words) + 1, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(words) + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(words, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(candidates)

    def _block_hashes(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = arrays.hash_columns(
            words[ends - offset] for offset in range(self._block, 0, -1)
        )
        return (hashes >> 64 - self._bits).view(np.int64)

    def _bucket_keys(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Combine the suffix block's hash with a prefix hash to keep buckets small."""
        offsets = range(self.length, self._block - 1, -1)
        prefix_hashes = (
            arrays.hash_columns(words[ends - offset] for offset in offsets) >> 32
        )
        return self._block_hashes(words, ends) << 32 | prefix_hashes.view(np.int64)
