"""Word shingling and PartEnum signatures for exact set-similarity joins.

Follows Arasu, Ganti and Kaushik ("Efficient exact set-similarity joins", 2006). Set sizes are
bucketed into bands, and a pair belongs to the band of its smaller set, which bounds the Hamming
distance between similar sets. For each band, the shingle hash range is partitioned into groups of
three parts. Each pair of parts in a group yields a signature: a hash of the set's shingles in
those parts. The number of groups exceeds half the maximum distance, so some group contains at
most one difference, and its other two parts match.
"""

from dataclasses import dataclass
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from eventatlas.llm.batches import Words, splitmix64

_NUM_PARTS = 3
_PART_SUBSETS = np.array(list(combinations(range(_NUM_PARTS), _NUM_PARTS - 1)))

# Use 50% more groups than required, so that a set can drop its most frequent signatures.
_SURPLUS_FACTOR = 1.5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length (`words`) and minimum Jaccard similarity (`percent`) for a match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent between 1 and 100")

    def links(self, overlap, left_size, right_size):
        """Check whether two sets meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def shingle(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = Words.split(pc.ascii_lower(texts))
        vocab_hashes = pd.util.hash_array(
            words.distinct.to_numpy(False), categorize=False
        )
        word_hashes = vocab_hashes[words.numbers]
        shingles = _rolling_hash(word_hashes, self.words)
        shingle_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.words:
                ordered = np.sort(shingles[start : end - self.words + 1])
                shingle_sets.append(
                    ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
                )
            else:
                shingle_sets.append(
                    _rolling_hash(word_hashes[start:end], max(end - start, 1))
                )
        return shingle_sets

    def sign(self, shingles: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Return a set's signatures and its slack: how many even and odd ones can be dropped.

        Signatures are generated for the set's own band and, if it could contain a match, the band
        below. The lowest bit of a signature distinguishes the two. Two similar but unequal sets
        share more signatures than either set's slack, so they still share one if each drops that
        many from the end of a global ordering. Signatures that cover no shingles are common to
        many sets, so they come last in that ordering and are dropped here.
        """
        size = len(shingles)
        signatures = [np.empty(0, np.uint64)]
        slack = [0, 0]
        prefix_sums = np.cumulative_sum(shingles, include_initial=True)
        for band, max_size in {
            self._band(-(-size * self.percent // 100)),
            self._band(size),
        }:
            max_distance = self._differences(min(size, max_size))
            if not max_distance:
                continue
            num_groups = int(_SURPLUS_FACTOR * self._differences(max_size) / 2) + 1
            part_starts, salts = _build_band_layout(band, num_groups)
            boundary_sums = prefix_sums[
                np.append(shingles.searchsorted(part_starts), size)
            ]
            part_hashes = (boundary_sums[1:] - boundary_sums[:-1]).reshape(
                num_groups, _NUM_PARTS
            )
            pair_hashes = (
                part_hashes[:, _PART_SUBSETS[:, 0]]
                + part_hashes[:, _PART_SUBSETS[:, 1]]
            ).ravel()
            # One difference in a group changes two of its signatures; a second can change the third.
            min_shared = max(
                3 * num_groups - 2 * max_distance, 2 * num_groups - max_distance
            )
            empty_indices = np.flatnonzero(pair_hashes == 0)[: min_shared - 1]
            signatures.append(
                np.delete(pair_hashes + salts, empty_indices) << 1 | band % 2
            )
            slack[band % 2] = min_shared - 1 - len(empty_indices)
        return np.concatenate(signatures), slack

    def _differences(self, smaller_size: int) -> int:
        """Return the maximum Hamming distance (symmetric difference size) of a matching pair."""
        return smaller_size * (100 - self.percent) // self.percent

    def _band(self, size: int) -> tuple[int, int]:
        """Return the index and maximum set size of the band that contains `size`."""
        band, max_size = 0, 1
        while max_size < size:
            band = band + 1
            max_size = max(max_size * 3 // 2, (max_size + 1) * 100 // self.percent)
        return band, max_size


def _rolling_hash(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.ones(num_windows, np.uint64)
    for offset in range(window_size):
        combined = combined * _HASH_MULTIPLIER + hashes[offset : offset + num_windows]
    return splitmix64(combined)


@cache
def _build_band_layout(band: int, num_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting hash of each part of a band, and a pseudorandom salt per signature."""
    indices = np.arange(num_groups * _NUM_PARTS, dtype=np.uint64)
    return indices * np.uint64(2**64 // len(indices)), splitmix64(
        indices + np.uint64(band << 48)
    )
