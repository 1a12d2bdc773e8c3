"""Suffix arrays over byte shards, and a sorted window index for merging shards.

See Larsson and Sadakane, "Faster suffix sorting" (2007), and Kasai et al., "Linear-time
longest-common-prefix computation in suffix arrays and its applications" (2001).
"""

import numpy as np

from reviewlake.llm import arrays

# Pack two ranks and a position into one 64-bit integer, as a direct sort is faster than argsort.
_BITS = 21
_SEED_BYTES = 5
_LANE = 32

MAX_SHARD_BYTES = (1 << _BITS) - _SEED_BYTES


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``data`` by prefix doubling.

    Suffixes with the same first ``depth`` bytes form a group and share a rank. Each pass sorts
    only the groups that still have ties, by the rank of the suffix ``depth`` bytes ahead, then
    doubles the depth.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes")
    order = np.arange(size)
    # Positions past the end rank lowest, so a shorter suffix sorts first even among zero bytes.
    ranks = np.append(
        np.zeros(size, np.int32), np.arange(_SEED_BYTES, dtype=np.int32)[::-1]
    )
    slots, suffixes = order.copy(), order.copy()
    keys = (
        arrays.sliding_uint64(data)[:size].byteswap() >> 8 * (8 - _SEED_BYTES)
    ).view(np.int64)
    depth = _SEED_BYTES
    while len(slots):
        packed = np.sort(keys << _BITS | suffixes)
        order[slots] = suffixes = packed & (1 << _BITS) - 1
        is_group_start = arrays.run_start_mask(packed >> _BITS)
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start) + _SEED_BYTES
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = ranks[suffixes].astype(np.int64) << _BITS | ranks.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return order


def compute_lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in ``order``, up to ``limit``.

    In text order, the longest common prefix (LCP) shrinks by at most one byte per position, so
    comparison resumes from there. The text is split into short lanes processed in lockstep.
    """
    size = len(data)
    words = arrays.sliding_uint64(data)
    predecessors = np.empty(size, np.int64)
    predecessors[order] = np.append(size, order)[:-1]
    lcp = np.zeros(size, np.int64)
    for step in range(_LANE):
        pos = np.arange(step, size, _LANE)
        prev_pos = predecessors[step::_LANE].copy()
        max_lcp = np.minimum(size - np.maximum(pos, prev_pos), limit)
        n_matched = np.maximum(lcp[pos - 1] - 1, 0) if step else np.zeros_like(pos)
        lanes = np.flatnonzero(n_matched < max_lcp)
        while len(lanes):
            diff = (
                words[pos[lanes] + n_matched[lanes]]
                ^ words[prev_pos[lanes] + n_matched[lanes]]
            )
            n_matched[lanes] += np.bitwise_count(~diff & (diff - 1)) >> 3
            lanes = lanes[(diff == 0) & (n_matched[lanes] < max_lcp[lanes])]
        lcp[step::_LANE] = np.minimum(n_matched, max_lcp)
    return lcp[order]


class WindowIndex:
    """A sorted index mapping each distinct window in the merged shards to its first document id."""

    def __init__(self, length: int):
        self._windows = np.empty(0, f"S{length}")
        self._first_docs = np.empty(0, np.int64)

    def merge(
        self, data: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Merge a shard's distinct windows by binary search and return their first document ids.

        ``starts`` must be in suffix order, and shards must be merged in document order.
        """
        dtype = self._windows.dtype
        windows = np.ndarray(len(data) - dtype.itemsize + 1, dtype, data, strides=1)[
            starts
        ]
        positions = np.searchsorted(self._windows, windows)
        is_indexed = positions < len(self._windows)
        is_indexed[is_indexed] = (
            self._windows[positions[is_indexed]] == windows[is_indexed]
        )
        first_doc_ids = doc_ids.copy()
        first_doc_ids[is_indexed] = self._first_docs[positions[is_indexed]]
        self._windows = np.insert(
            self._windows, positions[~is_indexed], windows[~is_indexed]
        )
        self._first_docs = np.insert(
            self._first_docs, positions[~is_indexed], doc_ids[~is_indexed]
        )
        return first_doc_ids
