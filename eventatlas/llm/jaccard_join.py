"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. PartEnum signatures identify candidate matches and
group similar sets into clusters (the `camp` column). Each cluster is split into blocks of bounded
size. Two blocks are compared, by a matrix product in one task, if their clusters share a signature,
so candidate pairs are never materialized as rows. Texts generated from the same template share
many signatures without being similar; they are pruned by counting the shingles unique to each.

Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
size yields one shingle. A null or blank text has no shingles and matches nothing. Each row is
matched on its own text, so rows with the same id may end up in different groups, and duplicate rows
each get a result. Only `doc_id` and `text` are used. Shingles are compared by 64-bit hash.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    max_by,
    min_by,
    nvl,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)

from eventatlas.llm.batches import map_batches
from eventatlas.llm.jaccard_candidates import Candidates, find_candidates
from eventatlas.llm.part_enum import SimilarityConfig
from eventatlas.llm.repeats import find_duplicate_rows
from eventatlas.llm.tables import document_key, load, unique_column_name
from eventatlas.operators.graphs import label_components
from eventatlas.operators.lookup import LookupTable
from eventatlas.sources.workspace import write_intermediate_table

NUM_GRADES = 8
CAMPS_PER_LOT = 256
SETS_PER_BLOCK = 400
SHINGLES_PER_BLOCK = 200_000
_SHINGLES_PER_PRODUCT = 8_192


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of each `left` set (row) with each `right` set (column)."""
    common = np.intersect1d(left.flatten(), right.flatten())
    overlaps = np.zeros((len(left), len(right)), np.int64)
    if not len(common):
        return overlaps

    def iter_incidence_matrices(sets: pa.ListArray) -> Iterator[np.ndarray]:
        shingles = sets.flatten().to_numpy()
        columns = common.searchsorted(shingles).clip(max=len(common) - 1)
        is_common = common[columns] == shingles
        rows = np.repeat(np.arange(len(sets)), sets.value_lengths())[is_common]
        chunk_ids, columns = np.divmod(columns[is_common], _SHINGLES_PER_PRODUCT)
        for chunk_id in range(chunk_ids.max() + 1):
            matrix = np.zeros(
                (len(sets), min(len(common), _SHINGLES_PER_PRODUCT)), np.float32
            )
            matrix[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
            yield matrix

    for left_matrix, right_matrix in zip(
        iter_incidence_matrices(left), iter_incidence_matrices(right), strict=True
    ):
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps


def _spanning_forest_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a bipartite graph's BFS spanning forest as row and column indices."""
    adjacency_by_side = adjacency, adjacency.T
    unvisited = [adjacency.any(axis=1), adjacency.any(axis=0)]
    endpoints = [[np.empty(0, np.intp)], [np.empty(0, np.intp)]]
    while unvisited[0].any():
        side = 0
        frontier = np.flatnonzero(unvisited[0])[:1]
        while len(frontier):
            unvisited[side][frontier] = False
            frontier_edges = adjacency_by_side[side][frontier] & unvisited[1 - side]
            neighbors = np.flatnonzero(frontier_edges.any(axis=0))
            endpoints[side].append(
                frontier[frontier_edges[:, neighbors].argmax(axis=0)]
            )
            endpoints[1 - side].append(neighbors)
            side, frontier = 1 - side, neighbors
    return np.concatenate(endpoints[0]), np.concatenate(endpoints[1])


def _find_candidate_cluster_pairs(
    clustered_sets: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Return the cluster pairs (`one`, `other`) that share a signature, with `one <= other`.

    A `settled` cluster is already known to be connected, so it is not paired with itself.

    Even a frequent signature spans few clusters. No set with the signature has a `home` above its
    pivot, and keys are hashes: if one set in m has the signature, only about m keys are that small.
    If it still spans many clusters, they are salted into buckets (`lot`), and no aggregation group
    holds more than two buckets.
    """
    set_signatures = signatures.join(clustered_sets.select("key", "camp"), "key")
    cluster_signatures, _ = write_intermediate_table(
        set_signatures.select("signature", "camp").distinct()
    )
    shared_signatures = find_duplicate_rows(cluster_signatures, ["signature"])
    buckets = (
        shared_signatures.withColumn("lots", ceil(col("count") / CAMPS_PER_LOT))
        .groupBy("signature", "lots", expr("pmod(xxhash64(camp), lots) AS lot"))
        .agg(collect_list("camp").alias("camps"))
    )
    cross_cluster_pairs = (
        buckets.selectExpr("*", "explode(sequence(0, lots - 1)) AS partner")
        .groupBy("signature", least("lot", "partner"), greatest("lot", "partner"))
        .agg(
            min_by("camps", "lot").alias("ours"), max_by("camps", "lot").alias("theirs")
        )
        .selectExpr("explode(ours) AS a", "theirs")
        .selectExpr("a", "explode(theirs) AS b")
        .filter("a != b")
        .selectExpr("least(a, b) AS one", "greatest(a, b) AS other")
    )
    return cross_cluster_pairs.union(
        clustered_sets.filter("NOT camp.settled").select("camp", "camp")
    ).distinct()


def _filter_and_grade_sets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each set a `grade` and drop those with too many unique shingles to match another.

    A shingle unique to one set is a mismatch against every other set, and the similarity threshold
    allows only a limited number of mismatches per shared shingle. A set's unique shingles use more
    than `grade / NUM_GRADES` of its maximum mismatch budget, so two sets whose grades sum to at
    least `NUM_GRADES` cannot match.
    """
    by_shingle = sets.select("key", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("key").alias("key"), count("*").alias("holders")
    ).filter("holders = 1")
    with_counts = sets.join(
        unique_shingles.groupBy("key").agg(count("*").alias("own")), "key", "left"
    )
    used_sql = f"{NUM_GRADES * similarity.percent} * own"
    budget_sql = f"greatest({100 - similarity.percent} * (size(shingles) - own), 1)"
    graded_sets = with_counts.selectExpr(
        *sets.columns, f"nvl(({used_sql} - 1) DIV {budget_sql}, 0) AS grade"
    )
    return graded_sets.filter(col("grade") < NUM_GRADES)


def _build_block_pairs(
    clustered_sets: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build the block pairs (`ours`, `theirs`) to compare. Each block has one cluster and grade."""
    cluster_pairs, _ = write_intermediate_table(
        _find_candidate_cluster_pairs(clustered_sets, signatures)
    )
    paired_clusters = cluster_pairs.select(
        explode(array("one", "other")).alias("camp")
    ).distinct()
    candidate_sets = LookupTable(paired_clusters, ["camp"]).join(
        clustered_sets.select("camp", "key", "digest", "shingles")
    )
    graded_sets, _ = write_intermediate_table(
        _filter_and_grade_sets(candidate_sets, similarity)
    )

    num_blocks_sql = f"greatest(count(*) / {SETS_PER_BLOCK}, sum(size(shingles)) / {SHINGLES_PER_BLOCK})"
    block_counts = graded_sets.groupBy("camp", "grade").agg(
        expr(f"ceil({num_blocks_sql}) AS blocks")
    )
    count_lookup = LookupTable(block_counts, ["camp", "grade"])
    block_key = expr("struct(camp, grade, pmod(xxhash64(digest), blocks) AS number)")
    blocks = (
        count_lookup.join(graded_sets)
        .groupBy(block_key)
        .agg(collect_list(struct("digest", "shingles")))
    )

    block_pairs = (
        cluster_pairs.join(count_lookup.table.toDF("one", "grade", "blocks"), "one")
        .join(count_lookup.table.toDF("other", "other_grade", "other_blocks"), "other")
        .filter(f"grade + other_grade < {NUM_GRADES}")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS number")
        .selectExpr("*", "explode(sequence(0, other_blocks - 1)) AS other_number")
        .selectExpr(
            "struct(one AS camp, grade, number) AS block",
            "struct(other AS camp, other_grade AS grade, other_number AS number) AS other_block",
        )
        .filter("block <= other_block")
    )
    with_left_block = block_pairs.join(blocks.toDF("block", "ours"), "block")
    with_both_blocks = with_left_block.join(
        blocks.toDF("other_block", "theirs"), "other_block"
    )
    return with_both_blocks.select("ours", "theirs")


def _compare(
    block_pairs: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Return the matching digests `a` and `b` with their `similarity`.

    Returns all matches if `every_link` is set, otherwise a spanning forest for each block pair.
    """

    def compare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_pair in zip(batch["ours"], batch["theirs"], strict=True):
                (left_digests, left_sets), (right_digests, right_sets) = (
                    x.values.flatten() for x in block_pair
                )
                left_sizes, right_sizes = (
                    x.value_lengths().to_numpy() for x in (left_sets, right_sets)
                )
                overlaps = _count_overlaps(left_sets, right_sets)
                is_match = similarity.links(overlaps, left_sizes[:, None], right_sizes)
                rows, columns = (
                    np.nonzero(is_match)
                    if every_link
                    else _spanning_forest_edges(is_match)
                )
                if len(rows):
                    intersection_sizes = overlaps[rows, columns]
                    scores = intersection_sizes / (
                        left_sizes[rows] + right_sizes[columns] - intersection_sizes
                    )
                    endpoints = {
                        "a": left_digests.take(rows),
                        "b": right_digests.take(columns),
                    }
                    yield pa.record_batch({**endpoints, "similarity": scores})

    return map_batches(
        block_pairs, compare_batches, "a binary, b binary, similarity double"
    ).filter("a != b")


def _find_connecting_edges(
    candidates: Candidates, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges to preserve the connected components of the similarity graph.

    Each set is first compared with the most central set that has the same `home`. Those that match
    it form a `settled` cluster, so a large group of near-duplicates costs one comparison per set.
    """
    centre = max_by(struct("digest", "shingles"), struct("centrality", "digest"))
    with_centre = find_duplicate_rows(candidates.sets, ["home"], "left", centre=centre)
    intersection_size = size(array_intersect("shingles", "centre.shingles")).cast(
        "long"
    )
    matches_centre = similarity.links(
        intersection_size, size("shingles"), size("centre.shingles")
    )
    cluster_key = struct(
        "home", (col("centre").isNull() | matches_centre).alias("settled")
    ).alias("camp")
    clustered_sets, _ = write_intermediate_table(
        with_centre.select(
            "digest",
            "key",
            "shingles",
            cluster_key,
            col("centre.digest").alias("centre"),
        )
    )
    centre_edges = clustered_sets.filter("camp.settled").selectExpr(
        "digest AS a", "centre AS b"
    )
    block_pairs = _build_block_pairs(clustered_sets, candidates.signatures, similarity)
    return centre_edges.union(
        _compare(block_pairs, similarity, every_link=False).select("a", "b")
    )


def _assign_components(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Label each member with its connected component.

    Components with several members also get a `count`, `first` document and `lowest` id.
    """
    candidates = find_candidates(documents, similarity)
    labels = label_components(_find_connecting_edges(candidates, similarity)).toDF(
        "digest", "component"
    )
    labelled = LookupTable(labels, ["digest"]).join(candidates.members, "left")
    members = labelled.withColumn("component", nvl("component", "digest"))
    return find_duplicate_rows(
        members,
        ["component"],
        "left",
        first=F.min("document"),
        lowest=F.min("document.doc_id"),
    )


def group_similar(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `group_size` for every row.

    A group is a connected component of the similarity graph, identified by its lowest non-null id.
    """
    return _assign_components(documents, similarity).selectExpr(
        "document.doc_id",
        "n_shingles",
        "nvl(lowest, document.doc_id) AS component_id",
        "nvl(count, 1) AS group_size",
    )


def deduplicate_similar(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each group by id (nulls first), then by hash, with all its columns."""
    representatives = _assign_components(documents, similarity).filter(
        "first IS NULL OR first = document"
    )
    key_col = unique_column_name(documents, "document")
    rank_col = unique_column_name(documents, "rank")
    dedup_window = Window.partitionBy(key_col).orderBy(xxhash64(to_json(struct("*"))))
    keyed = documents.withColumn(key_col, document_key())
    unique_documents = keyed.withColumn(
        rank_col, row_number().over(dedup_window)
    ).filter(col(rank_col) == 1)
    deduplicated = unique_documents.join(
        representatives.select(col("document").alias(key_col)), key_col, "semi"
    )
    return deduplicated.drop(key_col, rank_col)


def join_similar(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from rows to sets.

    A set is identified by the smallest `doc_id` that has it. The first DataFrame holds these ids as
    `a` and `b`, smaller first, with their `similarity`. The second holds each row's `doc_id`, its
    set's id as `representative`, and `n_links`, the number of other rows it matches.
    """
    candidates = find_candidates(documents, similarity)
    clustered_sets = candidates.sets.selectExpr(
        "*", "struct(home, false AS settled) AS camp"
    )
    matches = _compare(
        _build_block_pairs(clustered_sets, candidates.signatures, similarity),
        similarity,
        every_link=True,
    )
    ordered_pairs = matches.selectExpr(
        "least(a, b) AS digest", "greatest(a, b) AS other", "similarity"
    )
    edges, _ = write_intermediate_table(ordered_pairs.distinct())

    members = candidates.members.select("document.doc_id", "digest")
    summary = expr("struct(min(doc_id) AS id, count(*) AS n) AS one")
    set_stats = members.groupBy("digest").agg(summary)
    set_lookup = LookupTable(set_stats, ["digest"])
    with_left_stats = set_lookup.join(edges).toDF(
        "other", "digest", "similarity", "two"
    )
    with_both_stats = set_lookup.join(with_left_stats)
    pairs = with_both_stats.selectExpr(
        "least(one.id, two.id) AS a", "greatest(one.id, two.id) AS b", "similarity"
    )
    endpoints = with_both_stats.selectExpr(
        "stack(2, digest, two.n, other, one.n) AS (digest, n)"
    )
    degrees = LookupTable(
        endpoints.groupBy("digest").agg(F.sum("n").alias("beyond")), ["digest"]
    )
    membership = degrees.join(set_lookup.join(members, "left"), "left").selectExpr(
        "doc_id",
        "nvl(one.id, doc_id) AS representative",
        "nvl(one.n - 1, 0) + nvl(beyond, 0) AS n_links",
    )
    return pairs, membership


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents using 4-word shingles and a Jaccard similarity threshold of 85%."""
    return group_similar(
        load(spark, data_dir, "documents"), SimilarityConfig(words=4, percent=85)
    )
