"""In-memory near-duplicate detection for a group of texts within a single task."""

from collections import Counter
from collections.abc import Sequence
from itertools import chain


def find_canonical_indices(shingle_sets: Sequence[set]) -> list[int]:
    """Return the index of the canonical text for each text, given as a set of shingles.

    A text maps to the first earlier canonical text with a Jaccard similarity of at least 0.5.
    If there is none, the text is canonical and maps to its own index.
    """
    shingle_counts = Counter(chain.from_iterable(shingle_sets))
    repeated = {shingle for shingle, count in shingle_counts.items() if count > 1}
    canonical_indices = list(range(len(shingle_sets)))
    candidates = {}
    for index, shingles in enumerate(shingle_sets):
        shared = shingles & repeated
        # A text whose shingles are mostly unique cannot reach the threshold with any other text.
        if 2 * len(shared) < len(shingles):
            continue
        for candidate_index, candidate_shared in candidates.items():
            if 3 * len(shared & candidate_shared) >= len(shingles) + len(
                shingle_sets[candidate_index]
            ):
                canonical_indices[index] = candidate_index
                break
        else:
            candidates[index] = shared
    return canonical_indices
