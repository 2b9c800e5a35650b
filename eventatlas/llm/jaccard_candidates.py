"""Candidate generation for the Jaccard similarity join: find shingle sets that may have a match.

Only signatures are shuffled here. Most sets share too few signatures with any other set to match
it, and are pruned at this stage.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, expr, row_number

from eventatlas.llm.batches import (
    add_columns,
    build_list_array,
    map_batches,
    lengths_to_offsets,
    splitmix64,
    slice_batches,
    sanitize_utf8,
)
from eventatlas.llm.part_enum import SimilarityConfig
from eventatlas.llm.repeats import find_duplicate_rows
from eventatlas.llm.tables import document_key
from eventatlas.parallel import get_shuffle_partitions
from eventatlas.sources.workspace import write_intermediate_table

SIGNATURES_PER_BIN = 2_000_000


@dataclass(frozen=True)
class Candidates:
    """Candidate sets that remain to be verified.

    `members` has each row's `document` key, `n_shingles` and the 128-bit `digest` of its shingle
    set (null if empty). `sets` has the `shingles` of each distinct candidate set and a `home`
    grouping key that it shares with most similar sets. Matching sets share at least one signature
    in `signatures`, where they are identified by `key`, the first half of the digest.
    """

    members: DataFrame
    sets: DataFrame
    signatures: DataFrame


def _hash_shingle_set(shingles: np.ndarray) -> tuple[bytes | None, int]:
    digest = blake2b(shingles, digest_size=16).digest()
    return digest if len(shingles) else None, int.from_bytes(digest[:8], signed=True)


def _compute_set_metadata(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_metadata(batch: pa.StringArray) -> list[pa.Array]:
        rows = []
        for shingles in similarity.shingle(batch):
            signatures, prune_budget = similarity.sign(shingles)
            rows.append(
                (
                    *_hash_shingle_set(shingles),
                    len(shingles),
                    len(signatures),
                    *prune_budget,
                )
            )
        digests, *int_cols = zip(*rows, strict=True)
        return [
            pa.array(digests, pa.binary()),
            *(pa.array(col, pa.int64()) for col in int_cols),
        ]

    schema = "digest binary, key long, n_shingles long, n_signatures long, even long, odd long"
    return add_columns(
        texts, sanitize_utf8(), compute_metadata, schema, keep=["document"]
    )


def _distinct_signature_masks(
    signatures: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks for distinct pairs, the first pair per signature, and multi-key signatures."""
    is_distinct, is_first = np.ones((2, len(keys)), bool)
    is_shared = np.zeros(len(keys), bool)
    order = np.argsort(signatures)
    equals_next = np.diff(signatures[order]) == 0
    duplicates = (
        order[np.append(equals_next, False) | np.append(False, equals_next)]
        if equals_next.any()
        else order[:0]
    )
    duplicates = duplicates[np.lexsort((keys[duplicates], signatures[duplicates]))]
    equals_next = np.diff(signatures[duplicates]) == 0
    is_first[duplicates[1:]] = ~equals_next
    is_distinct[duplicates[1:]] = ~equals_next | (np.diff(keys[duplicates]) != 0)
    group_ids = np.cumsum(is_first[duplicates])
    is_shared[duplicates] = (
        np.bincount(group_ids, is_distinct[duplicates])[group_ids] > 1
    )
    return is_distinct, is_first, is_shared


def _find_shared_signatures(
    texts: DataFrame, similarity: SimilarityConfig, n_bins: int
) -> DataFrame:
    """Return a (`signature`, `key`) row for each signature that a set shares with another set.

    Signatures are hash-partitioned into bins and shuffled as arrays. One that occurs in several
    sets of a batch is already known to be shared: one occurrence goes to its usual bin and the rest
    are salted across all bins. This avoids skew even if a third of all sets share a signature.
    """

    def partition_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = {
                _hash_shingle_set(shingles): shingles
                for shingles in similarity.shingle(batch.column(0))
            }
            signatures_per_set = [
                similarity.sign(shingles)[0] for shingles in sets.values()
            ]
            signatures = np.concatenate(signatures_per_set)
            keys = np.repeat(
                [key for _, key in sets], [len(sigs) for sigs in signatures_per_set]
            )
            is_distinct, is_first, is_shared = _distinct_signature_masks(
                signatures, keys
            )
            bin_ids = splitmix64(signatures + keys.view(np.uint64) * ~is_first) % n_bins
            bin_ids = bin_ids.astype(np.min_scalar_type(n_bins))
            order = np.flatnonzero(is_distinct)[
                np.argsort(bin_ids[is_distinct], kind="stable")
            ]
            nonempty_bins, counts = np.unique(bin_ids[order], return_counts=True)
            columns = {
                "signatures": signatures.view(np.int64),
                "keys": keys,
                "known": is_shared,
            }
            list_columns = {
                name: build_list_array(lengths_to_offsets(counts), x[order])
                for name, x in columns.items()
            }
            yield pa.record_batch(
                {"bin": nonempty_bins.astype(np.int64), **list_columns}
            )

    def filter_shared(table: pa.Table) -> pa.Table:
        signatures, keys, known_shared = (
            table[name].combine_chunks().flatten().to_numpy(False)
            for name in ("signatures", "keys", "known")
        )
        is_distinct, _, is_shared = _distinct_signature_masks(signatures, keys)
        mask = is_distinct & (
            is_shared | np.isin(signatures, signatures[known_shared & ~is_shared])
        )
        return pa.table({"signature": signatures[mask], "key": keys[mask]})

    schema = "bin long, signatures array<long>, keys array<long>, known array<boolean>"
    binned = map_batches(
        texts.select(sanitize_utf8().alias("text")), partition_signatures, schema
    )
    return binned.groupBy("bin").applyInArrow(filter_shared, "signature long, key long")


def _select_rarest_signatures(
    shared_signatures: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Drop each set's most frequent shared signatures, up to its pruning budget per band.

    This prevents a widely quoted passage from making every text that contains it a candidate. A
    signature's `pivot` is the minimum key among the sets that have it.
    """
    prune_budgets = distinct_sets.groupBy("key").agg(
        array(F.min("even"), F.min("odd")).alias("spare")
    )
    with_counts = find_duplicate_rows(
        shared_signatures, ["signature"], pivot=F.min("key")
    ).join(prune_budgets, "key")
    band = expr("int(signature & 1)")
    frequency_window = Window.partitionBy("key", band).orderBy(
        desc("count"), "signature"
    )
    rank = row_number().over(frequency_window)
    rarest = with_counts.withColumn("rank", rank).filter(
        F.col("rank") > F.col("spare")[band]
    )
    return rarest.select("key", "signature", "count", "pivot")


def find_candidates(documents: DataFrame, similarity: SimilarityConfig) -> Candidates:
    """Compute signatures for all documents and materialize shingles only for candidate sets."""
    texts = documents.select(document_key().alias("document"), "text")
    members, totals = write_intermediate_table(
        _compute_set_metadata(texts, similarity), signatures="sum(n_signatures)"
    )
    by_set = members.filter("digest IS NOT NULL").groupBy(
        "digest", "key", "even", "odd"
    )
    distinct_sets, _ = write_intermediate_table(
        by_set.agg(F.min("document").alias("document"))
    )

    n_bins = (totals["signatures"] or 0) // SIGNATURES_PER_BIN + 1
    n_bins = max(n_bins, get_shuffle_partitions(documents.sparkSession))
    shared_signatures, _ = write_intermediate_table(
        _find_shared_signatures(texts, similarity, n_bins)
    )
    signatures, _ = write_intermediate_table(
        _select_rarest_signatures(shared_signatures, distinct_sets)
    )

    def compute_shingles(batch: pa.StringArray) -> list[pa.Array]:
        sets = similarity.shingle(batch)
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        return [build_list_array(offsets, np.concatenate(sets).view(np.int64))]

    group_assignments = signatures.groupBy("key").agg(
        F.min("pivot").alias("home"), F.sum("count").alias("centrality")
    )
    columns = ["digest", "key", "home", "centrality"]
    candidates = distinct_sets.join(group_assignments, "key").select(
        "document", *columns
    )
    candidate_texts = texts.join(
        candidates.hint("shuffle_hash"), "document"
    ).dropDuplicates(["digest"])
    sets, _ = write_intermediate_table(
        add_columns(
            candidate_texts,
            sanitize_utf8(),
            compute_shingles,
            "shingles array<long>",
            columns,
        )
    )
    return Candidates(
        members.select("document", "n_shingles", "digest"),
        sets,
        signatures.select("key", "signature"),
    )
