"""Exact top-k cosine search over sparse unit vectors, using a compact inverted index.

Full documents share so many terms that score bounds cannot prune any block. Every dot product is
computed instead: common terms by dense matrix multiplication, the rest through posting lists.
Which terms are common depends on a document's language and length, so each cluster of similar
vectors has its own matrix. Clustering only affects speed; every query is scored against every
vector. The matrix products use single precision, and any vector within rounding error of the
top k is rescored exactly.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from eventatlas.llm.batches import lengths_to_offsets, concat_ranges, chunk_by_size

# A term shared by this fraction of all query-vector pairs is cheaper as a dense matrix row than as
# a posting list.
_FREQUENT_TERM_SHARE = 0.004

# Total cell budget for the dense matrices. Common terms that do not fit remain in posting lists.
_MATRIX_CELLS = 20_000_000

# k-means settings: number of clusters, number of iterations and approximate postings to sample.
_GROUPS = 12
_PASSES = 15
_POSTINGS_TO_GROUP_BY = 1_000_000

# Approximate batch sizes: cosine scores per query batch, and products per chunk of one query.
_COSINES_AT_ONCE = 4_000_000
_PRODUCTS_AT_ONCE = 100_000

# Products of multiples of this step sum exactly, so identical vectors tie in any summation order.
_QUANTIZATION_STEP = 2.0**-24


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    return np.rint(weights / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _select_top_k_candidates(
    scores: np.ndarray, k: int, rel_error: float
) -> np.ndarray:
    """Return the indices that may hold the top `k` positive scores, given their relative error."""
    maxima = scores[len(scores) % (32 * k) :].reshape(-1, 32 * k).max(axis=0, initial=0)
    return np.flatnonzero(
        scores > np.partition(maxima, -k)[-k] * max(1 - 2 * rel_error, 0)
    )


def _ranks(doc_freqs: np.ndarray, size: int) -> np.ndarray:
    """Assign indices from 0 to terms frequent enough to be common in a cluster; others get -1."""
    is_frequent = doc_freqs > _FREQUENT_TERM_SHARE * size
    return np.where(is_frequent, is_frequent.cumsum(dtype=np.int32) - 1, -1)


def _find_nearest_groups(
    centroids: np.ndarray, vector_ids: np.ndarray, ranks: np.ndarray, size: int
) -> np.ndarray:
    """Return the index of the nearest centroid for each of `size` sets of frequent terms."""
    return np.argmax(
        [np.bincount(vector_ids, c[ranks], size) - c @ c / 2 for c in centroids], axis=0
    )


class Groups(NamedTuple):
    """Cluster labels (`homes`) and per-cluster document frequencies of frequent terms (`lengths`)."""

    homes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def find(
        cls,
        get_batches: Callable[[], Iterable[pa.ListArray]],
        doc_freqs: np.ndarray,
        size: int,
    ) -> "Groups":
        """Cluster `size` vectors by their term lists, which `get_batches` yields in vector order."""
        all_ranks = _ranks(doc_freqs, size)
        num_terms = all_ranks.max() + 1
        stride = int(doc_freqs.sum()) // _POSTINGS_TO_GROUP_BY + 1

        def get_frequent_postings(
            term_lists: pa.ListArray,
        ) -> tuple[np.ndarray, np.ndarray]:
            vector_ids = np.arange(len(term_lists)).repeat(
                term_lists.value_lengths().to_numpy()
            )
            ranks = all_ranks[term_lists.flatten().to_numpy()].astype(np.intp)
            return vector_ids[ranks >= 0], ranks[ranks >= 0]

        def count_terms(
            labels: np.ndarray, vector_ids: np.ndarray, ranks: np.ndarray
        ) -> np.ndarray:
            counts = np.bincount(
                labels[vector_ids] * num_terms + ranks, minlength=_GROUPS * num_terms
            )
            return counts.reshape(_GROUPS, num_terms)

        if not size:
            return cls(np.zeros(0, np.uint8), np.zeros((1, 0), doc_freqs.dtype))
        sample = pa.concat_arrays(
            [term_lists[::stride] for term_lists in get_batches()]
        )
        labels, postings = np.arange(len(sample)) % _GROUPS, get_frequent_postings(
            sample
        )
        for _ in range(_PASSES):
            centroids = cls(labels, count_terms(labels, *postings)).shares()
            labels = _find_nearest_groups(centroids, *postings, len(sample))

        batch_labels, totals = [], 0
        for term_lists in get_batches():
            postings = get_frequent_postings(term_lists)
            batch_labels.append(
                _find_nearest_groups(centroids, *postings, len(term_lists))
            )
            totals += count_terms(batch_labels[-1], *postings)
        return cls(
            np.concatenate(batch_labels).astype(np.uint8),
            totals.astype(doc_freqs.dtype),
        )

    def sizes(self) -> np.ndarray:
        """Return the number of vectors in each cluster."""
        return np.bincount(self.homes, minlength=len(self.lengths))

    def shares(self) -> np.ndarray:
        """Return the centroids: the fraction of each cluster's vectors with each frequent term."""
        return self.lengths / np.maximum(self.sizes(), 1)[:, None]

    def common(self) -> np.ndarray:
        """Return a mask of the terms in each cluster's dense matrix, chosen by savings per cell."""
        savings = (self.shares() * self.lengths.sum(axis=0)).ravel()
        candidates = np.flatnonzero(savings > _FREQUENT_TERM_SHARE * len(self.homes))
        labels, ranks = np.divmod(
            candidates[np.argsort(-savings[candidates])], self.lengths.shape[1]
        )
        is_dense = np.zeros(self.lengths.shape, bool)
        is_dense[labels, ranks] = self.sizes()[labels].cumsum() <= _MATRIX_CELLS
        return is_dense


class PostingIndex:
    """An index of `size` vectors, built in batches so only its compact form is fully in memory.

    In each batch, vector `vector_ids[i]` has weight `weights[i]` for `terms[i]`. `doc_freqs` holds
    the number of vectors containing each term. Without `clusters`, all vectors form one cluster.
    """

    def __init__(
        self,
        batches: Iterable[tuple[np.ndarray, ...]],
        doc_freqs: np.ndarray,
        size: int,
        clusters: Groups | None = None,
    ) -> None:
        self._ranks = _ranks(doc_freqs, size)
        clusters = clusters or Groups(
            np.zeros(size, np.uint8), doc_freqs[None, self._ranks >= 0]
        )
        self._homes = clusters.homes
        self._shares = clusters.shares()
        self._common = clusters.common()
        # Sort vectors by cluster so each matrix covers a contiguous range of slots (`_seats`).
        self._seated = np.argsort(clusters.homes, kind="stable")
        sizes = clusters.sizes()
        self._seats = np.argsort(self._seated)
        self._first_seats = lengths_to_offsets(sizes)
        self._columns = self._seats - self._first_seats[clusters.homes]
        # The matrices are stored contiguously, followed by a zero row shared by all other terms.
        row_offsets = lengths_to_offsets(sizes.repeat(self._common.sum(axis=1)))
        self._cells = np.zeros(row_offsets[-1] + sizes.max(), np.float32)
        self._rows = np.full(
            (self._common.shape[1] + 1, len(sizes)), row_offsets[-1], np.int32
        )
        self._rows[:-1].T[self._common] = row_offsets[:-1]

        posting_counts = doc_freqs.astype(np.int64)
        posting_counts[self._ranks >= 0] = (clusters.lengths * ~self._common).sum(
            axis=0
        )
        self._starts = lengths_to_offsets(posting_counts)
        posting_dtype = [("seat", np.min_scalar_type(size)), ("weight", np.float32)]
        self._postings = np.empty(self._starts[-1], posting_dtype)
        write_offsets = self._starts.copy()
        for batch in batches:
            slots, terms, weights = self._enter_common(*batch)
            order, (unique_terms, counts) = np.argsort(terms), np.unique(
                terms, return_counts=True
            )
            positions = concat_ranges(write_offsets[unique_terms], counts)
            self._postings["seat"][positions] = slots[order]
            self._postings["weight"][positions] = weights[order]
            write_offsets[unique_terms] += counts

    def _enter_common(
        self, vector_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Write common-term weights to the matrices. Return the rest as (slots, terms, weights)."""
        weights = _quantize_weights(weights)
        zero_row = self._rows[-1, 0]
        row_offsets = self._rows[self._ranks[terms], self._homes[vector_ids]]
        dense = np.flatnonzero(row_offsets != zero_row)
        sparse = np.flatnonzero(row_offsets == zero_row)
        self._cells[row_offsets[dense] + self._columns[vector_ids[dense]]] = weights[
            dense
        ]
        return self._seats[vector_ids[sparse]], terms[sparse], weights[sparse]

    def _products(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute a query's dot product with each slot, over the posting lists only."""
        starts = self._starts[terms]
        ends = self._starts[terms + 1]
        lengths = ends - starts
        scores = np.zeros(len(self._seats))
        buffer = memoryview(self._postings)
        for start, end in chunk_by_size(lengths, _PRODUCTS_AT_ONCE):
            spans = zip(
                starts[start:end].tolist(), ends[start:end].tolist(), strict=True
            )
            postings = np.frombuffer(
                b"".join(buffer[a:b] for a, b in spans), self._postings.dtype
            )
            products = weights[start:end].repeat(lengths[start:end])
            products *= postings["weight"]
            np.add.at(scores, postings["seat"].astype(np.intp), products)
        return scores

    def _rough_products(
        self, queries: list[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Compute single-precision dot products over the dense matrices, per query and slot."""
        query_matrix = np.zeros((len(self._rows), len(queries)), np.float32)
        for column, (terms, weights) in zip(query_matrix.T, queries, strict=True):
            column[self._ranks[terms]] = weights
        approx_scores = np.empty((len(queries), len(self._seats)), np.float32)
        start = 0
        cluster_scores = np.hsplit(approx_scores, self._first_seats[1:-1])
        for is_dense, scores in zip(self._common, cluster_scores, strict=True):
            query_weights = query_matrix[:-1][is_dense]
            end = start + len(query_weights) * scores.shape[1]
            matrix = self._cells[start:end].reshape(len(query_weights), scores.shape[1])
            start = end
            active_rows = np.flatnonzero(query_weights.any(axis=1))
            # Fancy indexing copies the rows, so it only pays off if enough of them are skipped.
            if 4 * len(active_rows) < 3 * len(query_weights):
                query_weights = query_weights[active_rows]
                matrix = matrix[active_rows]
            np.matmul(query_weights.T, matrix, out=scores)
        return approx_scores

    def _exact_products(
        self, terms: np.ndarray, weights: np.ndarray, vector_ids: np.ndarray
    ) -> np.ndarray:
        """Compute a query's exact dot product with each given vector, over the dense matrices."""
        ranks = self._ranks[terms]
        scores = np.empty(len(vector_ids))
        row_offsets = self._rows.take(ranks[ranks >= 0], axis=0).T
        weights = weights[ranks >= 0]
        chunk_size = _PRODUCTS_AT_ONCE // (len(weights) + 1) + 1
        for start in range(0, len(vector_ids), chunk_size):
            chunk = vector_ids[start : start + chunk_size]
            cells = self._cells.take(
                row_offsets[self._homes[chunk]] + self._columns[chunk, None]
            )
            scores[start : start + chunk_size] = cells @ weights
        return scores

    def _search(
        self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, without: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for (terms, weights), approx_scores in zip(
            queries, self._rough_products(queries), strict=True
        ):
            sparse_scores = self._products(terms, weights)
            approx_scores += sparse_scores.astype(np.float32)
            approx_scores[self._seats[without]] = 0
            # Products are non-negative, so each rounding error is at most a fixed fraction of the sum.
            slots = _select_top_k_candidates(
                approx_scores, k, (len(terms) + 2) * np.finfo(np.float32).eps
            )
            vector_ids = self._seated[slots]
            cosines = sparse_scores[slots] + self._exact_products(
                terms, weights, vector_ids
            )
            top_indices = np.lexsort((vector_ids, -cosines))[:k]
            yield vector_ids[top_indices], cosines[top_indices]

    def _lots(
        self, query_ids: np.ndarray, ranks: np.ndarray, size: int
    ) -> Iterator[list[int]]:
        """Split `size` queries by frequent terms into balanced batches that use similar matrix rows.

        Each batch scans those rows once, so fewer batches are better. Queries in one language
        overlap most with the same cluster regardless of length, and are batched shortest first.
        """
        labels = np.argmax(
            [np.bincount(query_ids, c[ranks], size) for c in self._shares], axis=0
        )
        by_length = np.argsort(np.bincount(query_ids, minlength=size))
        max_batch_size = _COSINES_AT_ONCE // (len(self._seats) + 1) + 1
        for label in np.unique(labels):
            members = by_length[labels[by_length] == label]
            yield from (
                batch.tolist()
                for batch in np.array_split(
                    members, ceil(len(members) / max_batch_size)
                )
            )

    def nearest(
        self,
        queries: tuple[np.ndarray, ...],
        size: int,
        k: int,
        without: slice = slice(0),
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each of `size` queries, return the top `k` vectors by positive cosine, with scores.

        `queries` holds postings sorted by query id. Vectors in the `without` slice are excluded,
        and ties are broken by the lower vector id.
        """
        query_ids, terms, weights = queries
        splits = query_ids.searchsorted(np.arange(1, size))
        ranks = self._ranks[terms]
        query_vectors = list(
            zip(
                np.split(terms, splits),
                np.split(_quantize_weights(weights), splits),
                strict=True,
            )
        )
        results = {}
        for batch in self._lots(
            query_ids[ranks >= 0], ranks[ranks >= 0].astype(np.intp), size
        ):
            results.update(
                zip(
                    batch,
                    self._search([query_vectors[i] for i in batch], k, without),
                    strict=True,
                )
            )
        return (results[i] for i in range(size))
