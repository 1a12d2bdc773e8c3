"""Apply ranked byte-pair encoding (BPE) merges to a batch of independent fragments."""

import heapq
from collections.abc import Sequence

import numpy as np

_NO_TOKEN = -1
_SHORT = 32


class MergeTable:
    """Ranked ``(left, right, merged)`` token id rules, applied lowest rank first, then leftmost."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left_ids, right_ids, self._merged = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        keys = np.append(left_ids << 32 | right_ids, np.iinfo(np.int64).max)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._no_rank = len(merges)

    def apply(
        self, offsets: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no rule applies, then return the fragment offsets and token ids."""
        ids = np.insert(symbols.astype(np.int64), offsets[1:], _NO_TOKEN)
        starts = offsets + np.arange(len(offsets))
        ranks = self._ranks(ids, np.roll(ids, -1))
        for row in np.flatnonzero(np.diff(offsets) > _SHORT):
            fragment = slice(starts[row], starts[row + 1])
            ids[fragment] = self._merge_one(
                ids[fragment].tolist(), ranks[fragment].tolist()
            )
            ranks[fragment] = self._no_rank
        self._merge_in_step(ids, ranks, starts[:-1])
        token_positions = np.flatnonzero(ids != _NO_TOKEN)
        return np.searchsorted(token_positions, starts), ids[token_positions]

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys = left_ids << 32 | right_ids
        indices = self._keys.searchsorted(pair_keys)
        return np.where(
            self._keys[indices] == pair_keys, self._order[indices], self._no_rank
        )

    def _merge_in_step(
        self, ids: np.ndarray, ranks: np.ndarray, starts: np.ndarray
    ) -> None:
        """Merge all short fragments in lockstep on a shared linked list, updating ``ids`` in place."""
        positions = np.arange(len(ids))
        prev_pos = positions - 1
        next_pos = positions + 1
        candidates = ranks << 32 | positions
        while True:
            best = np.minimum.reduceat(candidates, starts)
            rank, pos = np.divmod(best[best < self._no_rank << 32], 1 << 32)
            if not len(pos):
                return
            left = prev_pos[pos]
            removed = next_pos[pos]
            right = next_pos[next_pos[pos]]
            ids[pos], ids[removed], candidates[removed] = (
                self._merged[rank],
                _NO_TOKEN,
                self._no_rank << 32,
            )
            next_pos[pos], prev_pos[right] = right, pos
            candidates[left] = self._ranks(ids[left], ids[pos]) << 32 | positions[left]
            candidates[pos] = self._ranks(ids[pos], ids[right]) << 32 | pos

    def _merge_one(self, ids: list[int], ranks: list[int]) -> list[int]:
        """Apply the same merges to one fragment of any length in O(n log n) time, using a heap."""
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids)))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks))
        while (candidate := heapq.heappop(heap))[0] < self._no_rank:
            rank, pos = candidate
            if ranks[pos] != rank:
                continue
            left = prev_pos[pos]
            removed = next_pos[pos]
            right = next_pos[next_pos[pos]]
            ids[pos], ids[removed], ranks[removed] = (
                int(self._merged[rank]),
                _NO_TOKEN,
                self._no_rank,
            )
            next_pos[pos], prev_pos[right] = right, pos
            for pair_left, pair_right in ((left, pos), (pos, right)):
                ranks[pair_left] = int(self._ranks(ids[pair_left], ids[pair_right]))
                heapq.heappush(heap, (ranks[pair_left], pair_left))
        return ids
