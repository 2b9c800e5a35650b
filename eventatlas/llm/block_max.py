"""Exact top-k cosine search over sparse unit vectors, with a block-max inverted index.

Consecutive vectors are grouped into blocks, and each term's posting list stores its maximum weight
per block. This gives an upper bound on a block's scores, so blocks are scored in descending bound
order and the search stops when no bound reaches the k-th best score (Mallia, Suel and Tonellotto,
"Faster learned sparse retrieval with block-max pruning", 2024).
"""

import numpy as np

from eventatlas.llm.batches import concat_ranges

BLOCK_SIZE = 32


class BlockMaxIndex:
    """Inverted index built from postings: vector `doc_ids[i]` has `weights[i]` for `terms[i]`."""

    def __init__(
        self, doc_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ) -> None:
        order = np.lexsort((doc_ids, terms))
        self._owners = doc_ids[order]
        self._weights = weights[order]
        n_blocks = int(doc_ids.max(initial=0)) // BLOCK_SIZE + 1
        # A run is the postings of one term within one block.
        run_keys, self._run_starts, self._run_lengths = np.unique(
            terms[order].astype(np.int64) * n_blocks + self._owners // BLOCK_SIZE,
            return_index=True,
            return_counts=True,
        )
        self._run_blocks = run_keys % n_blocks
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)
        self._first_runs = np.searchsorted(run_keys // n_blocks, np.arange(n_terms + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` IDs and scores by positive cosine similarity. Ties favor lower IDs."""
        n_runs = self._first_runs[terms + 1] - self._first_runs[terms]
        runs = concat_ranges(self._first_runs[terms], n_runs)
        query_weights = np.repeat(weights, n_runs)
        upper_bounds = np.bincount(
            self._run_blocks[runs], query_weights * self._run_maxima[runs]
        )
        pending = np.flatnonzero(upper_bounds)
        pending = pending[np.argsort(-upper_bounds[pending], kind="stable")]

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = 4
        while len(pending):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending[:batch_size]] = True
            run_mask = block_mask[self._run_blocks[runs]]
            doc_ids, scores = self._score(runs[run_mask], query_weights[run_mask])
            top_ids = np.concatenate([top_ids, doc_ids])
            top_scores = np.concatenate([top_scores, scores])
            top_k = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_k]
            top_scores = top_scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending = pending[upper_bounds[pending] >= top_scores[-1]]
        return top_ids, top_scores

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs of the vectors in `runs` and their dot products with the query."""
        lengths = self._run_lengths[runs]
        postings = concat_ranges(self._run_starts[runs], lengths)
        doc_ids, inverse = np.unique(self._owners[postings], return_inverse=True)
        return doc_ids, np.bincount(
            inverse, np.repeat(query_weights, lengths) * self._weights[postings]
        )
