"""Compute word shingles and one-permutation MinHash signatures for a block of texts.

See Li, Owen and Zhang, "One permutation hashing" (2012), and Shrivastava, "Optimal densification
for fast and accurate minwise hashing" (2017).
"""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from reviewlake.llm import arrays
from reviewlake.llm.blocks import Texts
from reviewlake.llm.words import NOT_SPACE, split_words

SKETCH_FIELDS = "n_shingles long, set_digest binary, buckets array<long>"


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures of ``bands * band_size`` bins over shingles of ``shingle_words`` words.

    Two sets with Jaccard similarity ``s`` share no LSH bucket with probability
    ``(1 - s ** band_size) ** bands``. With the defaults, this is 5e-8 at ``s = 0.8``.
    """

    shingle_words: int = 5
    bands: int = 32
    band_size: int = 4

    def shingle_sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and values of each text's sorted, distinct 64-bit shingle hashes.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        words = split_words(texts, NOT_SPACE)
        width = self.shingle_words
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
        )
        starts = arrays.sizes_to_offsets(words.counts + width)
        padded = np.zeros(starts[-1], np.uint64)
        padded[arrays.concat_ranges(starts[:-1], words.counts)] = word_hashes[
            words.codes
        ]
        window_hashes = arrays.hash_columns(
            padded[shift : shift - width] for shift in range(width)
        )

        sizes = np.maximum(words.counts - width + 1, words.counts > 0)
        shingles = window_hashes[arrays.concat_ranges(starts[:-1], sizes)]
        offsets = arrays.sizes_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct = np.flatnonzero(
            arrays.run_start_mask(arrays.offsets_to_row_indices(offsets), shingles)
        )
        return np.searchsorted(distinct, offsets), shingles[distinct]

    def signatures(self, offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash per bin for each set, filling empty bins by densification.

        Each empty bin probes its own fixed pseudorandom sequence and copies the first non-empty bin.
        """
        n_bins = self.bands * self.band_size
        rows = arrays.offsets_to_row_indices(offsets)
        bins = ((shingles >> 32) * n_bins >> 32).astype(np.int64)
        min_indices = np.flatnonzero(arrays.run_start_mask(rows, bins))
        signatures = np.zeros((len(offsets) - 1, n_bins), np.uint64)
        is_filled = np.zeros(signatures.shape, bool)
        signatures[rows[min_indices], bins[min_indices]] = shingles[min_indices]
        is_filled[rows[min_indices], bins[min_indices]] = True

        rows, bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        for attempt in count():
            if not len(rows):
                return signatures
            probes = (
                arrays.hash_columns([np.arange(n_bins) + attempt * n_bins]) % n_bins
            )
            source_bins = probes.astype(np.int64)[bins]
            found = is_filled[rows, source_bins]
            signatures[rows[found], bins[found]] = signatures[
                rows[found], source_bins[found]
            ]
            rows, bins = rows[~found], bins[~found]

    def sketch(self, texts: Texts) -> tuple:
        """Return ``SKETCH_FIELDS`` per text: shingle count, set digest and one LSH bucket per band."""
        offsets, shingles = self.shingle_sets(texts)
        digests = [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(shingles, offsets[1:-1])
        ]
        bands = self.signatures(offsets, shingles).reshape(-1, self.band_size)
        buckets = arrays.hash_columns([np.arange(len(bands)) % self.bands, *bands.T])
        bucket_lists = arrays.to_list_array(
            np.arange(len(offsets)) * self.bands, buckets.view(np.int64)
        )
        return np.diff(offsets), pa.array(digests, pa.binary()), bucket_lists

    def shingle_lists(self, texts: Texts) -> tuple:
        """Return each text's full shingle set as an Arrow list."""
        offsets, shingles = self.shingle_sets(texts)
        return (arrays.to_list_array(offsets, shingles.view(np.int64)),)
