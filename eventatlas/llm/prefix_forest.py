"""Approximate nearest neighbour search by Euclidean distance, using an LSH forest.

Each tree hashes a vector to 63 random-hyperplane bits and is stored as a sorted array of those
hashes, so a prefix maps to a contiguous range. A query descends to its longest matching prefix and
then all trees ascend together, one bit at a time (Bawa, Condie and Ganesan, "LSH Forest", 2005).
The search stops once a vector as close as the current k-th would have been found with the target
probability (Aumüller et al., "PUFFINN", 2019), so the work adapts to the data and is not capped.

Vectors are hash-partitioned by id into shards of bounded size, each with its own forest, so
duplicate vectors cannot create a hot bucket. Queries are streamed through every shard in batches.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, inline, lit, size

from eventatlas.llm.batches import (
    build_list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from eventatlas.llm.tables import load
from eventatlas.operators.lookup import LookupTable
from eventatlas.operators.ranking import top_k
from eventatlas.parallel import repartition_by_keys
from eventatlas.sources.workspace import write_intermediate_table

HASH_BITS = 63


def _lists_to_matrix(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def _rows(matrix: np.ndarray) -> pa.ListArray:
    return build_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], pa.array(matrix.ravel())
    )


def _compute_lsh_hashes(vectors: np.ndarray, num_trees: int) -> np.ndarray:
    """Return the LSH hash of each vector (row) in each tree (column), packed into an integer."""
    rng = np.random.default_rng(0)
    hashes = np.empty((len(vectors), num_trees), np.int64)
    for tree in range(num_trees):
        bits = vectors @ rng.normal(size=(vectors.shape[1], 64)) > 0
        hashes[:, tree] = np.packbits(bits, axis=1).view(">u8")[:, 0] >> (
            64 - HASH_BITS
        )
    return hashes


class _Shard:
    """The LSH forest of one shard, loaded from its rows in the index table."""

    def __init__(self, table: pa.Table) -> None:
        self.ids = table["vec_id"].to_numpy()
        self.vectors = _lists_to_matrix(table["embedding"]).astype(np.float64)
        self.strings = np.ascontiguousarray(_lists_to_matrix(table["strings"]).T)
        self.members = _lists_to_matrix(table["members"]).T.ravel()
        norms = np.linalg.norm(self.vectors, axis=1)
        self.norm_range = norms.min(), norms.max()

    def descend(self, query_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the `members` range matching the query prefix, per depth (row) and tree (column)."""
        suffix_masks = np.array(
            [(1 << (HASH_BITS - depth)) - 1 for depth in range(HASH_BITS + 1)]
        )
        starts, ends = np.empty((2, HASH_BITS + 1, len(query_hashes)), np.int64)
        for tree, (hashes, query_hash) in enumerate(
            zip(self.strings, query_hashes, strict=True)
        ):
            starts[:, tree] = hashes.searchsorted(
                query_hash & ~suffix_masks
            ) + tree * len(hashes)
            ends[:, tree] = hashes.searchsorted(
                query_hash | suffix_masks, "right"
            ) + tree * len(hashes)
        return starts, ends

    def bit_agreement(self, query_norm: float, radius: float) -> float:
        """Return the minimum per-bit collision probability for vectors within `radius` of a query."""
        squared_diff = query_norm**2 - radius**2
        worst_norm = np.clip(math.sqrt(max(squared_diff, 0)), *self.norm_range)
        cosine = (squared_diff + worst_norm**2) / (2 * query_norm * worst_norm)
        return 1 - math.acos(np.clip(cosine, -1, 1)) / math.pi

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        query_hashes: np.ndarray,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the `k` approximate nearest neighbours."""
        starts, ends = self.descend(query_hashes)
        max_depth = np.flatnonzero((ends > starts).any(axis=1))[-1]
        seen = self.ids == query_id
        nearest_ids = np.empty(0, np.int64)
        distances = np.empty(0)
        low = high = starts[max_depth]
        for depth in range(max_depth, -1, -1):
            widths = np.r_[low - starts[depth], ends[depth] - high]
            new_positions = concat_ranges(np.r_[starts[depth], high], widths)
            low, high = starts[depth], ends[depth]
            previously_seen = seen.copy()
            seen[self.members[new_positions]] = True
            candidates = np.flatnonzero(seen & ~previously_seen)
            diffs = self.vectors[candidates] - query
            nearest_ids = np.r_[nearest_ids, self.ids[candidates]]
            distances = np.r_[distances, np.sqrt((diffs * diffs).sum(axis=1))]
            top_indices = np.lexsort((nearest_ids, distances))[:k]
            nearest_ids = nearest_ids[top_indices]
            distances = distances[top_indices]
            if len(nearest_ids) == k:
                collision_prob = (
                    self.bit_agreement(np.linalg.norm(query), distances[-1]) ** depth
                )
                if (1 - collision_prob) ** len(query_hashes) < 1 - recall:
                    break
        return nearest_ids, distances


@dataclass(frozen=True)
class PrefixForest:
    """An LSH forest index: a sharded `table`, and the number of `shards` per vector dimension.

    Row `position` of a shard stores the vector at that position. For each tree, it also stores the
    hash of that sort rank in `strings`, and the position of that hash's vector in `members`.
    """

    table: DataFrame
    shards: LookupTable


def _select_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by id, keeping the lexicographically smallest."""
    is_finite = "forall(embedding, x -> nvl(abs(x) < double('Infinity'), false))"
    valid_df = vectors_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding")).withColumn(
        "dims", size("embedding")
    )


def build_forest(
    vectors_df: DataFrame, num_trees: int = 48, shard_size: int = 16_384
) -> PrefixForest:
    """Build an index from the `vec_id` and `embedding` columns; other columns are ignored.

    A row is skipped if its id is null, or its vector is null, empty, all zeros or contains a null
    or non-finite value. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    valid_df, _ = write_intermediate_table(_select_valid_vectors(vectors_df))
    num_shards = ceil(count("*") / shard_size).alias("shards")
    shard_counts = LookupTable(valid_df.groupBy("dims").agg(num_shards), ["dims"])
    shard_expr = "shiftleft(bigint(dims), 32) + pmod(xxhash64(vec_id), shards) AS shard"
    sharded_df = shard_counts.join(valid_df).selectExpr(
        shard_expr, "vec_id", "embedding"
    )

    def index_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batches in runs(batches, "shard"):
            table = pa.Table.from_batches(list(shard_batches))
            hashes = _compute_lsh_hashes(
                _lists_to_matrix(table["embedding"]).astype(np.float64), num_trees
            )
            members = np.argsort(hashes, axis=0, kind="stable")
            table = table.append_column(
                "position", pa.array(np.arange(len(table), dtype=np.int32))
            )
            table = table.append_column(
                "strings", _rows(np.take_along_axis(hashes, members, 0))
            )
            yield from table.append_column(
                "members", _rows(members.astype(np.int32))
            ).to_batches()

    schema = f"{sharded_df.schema.toDDL()}, position int, strings array<long>, members array<int>"
    sorted_df = repartition_by_keys(sharded_df, "shard").sortWithinPartitions(
        "shard", "vec_id"
    )
    return PrefixForest(
        write_intermediate_table(map_batches(sorted_df, index_shards, schema))[0],
        shard_counts,
    )


def search_forest(
    forest: PrefixForest, queries_df: DataFrame, k: int = 10, recall: float = 0.92
) -> DataFrame:
    """Return `k` approximate neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

    The score is the exact distance in double precision, with ties broken by the smaller id. Each
    true neighbour is found with probability at least `recall`; 1 makes the search exhaustive.
    Queries need `vec_id` and `embedding`, and are validated and deduplicated as in `build_forest`.
    A query never matches its own id or vectors of another dimension, and returns no rows if there
    are no other candidates.
    """

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batches in runs(batches, "shard"):
            batch_groups = runs(shard_batches, "is_query")
            shard = _Shard(pa.Table.from_batches(list(next(batch_groups))))
            for batch in next(batch_groups, []):
                vectors = _lists_to_matrix(batch["embedding"]).astype(np.float64)
                hashes = _compute_lsh_hashes(vectors, len(shard.strings))
                queries = zip(batch["vec_id"].to_pylist(), vectors, hashes, strict=True)
                results = [shard.search(*query, k, recall) for query in queries]
                ids, scores = zip(*results, strict=True)
                neighbours = pa.StructArray.from_arrays(
                    [np.concatenate(ids), np.concatenate(scores)], ["vec_id", "score"]
                )
                nearest = build_list_array(
                    lengths_to_offsets([len(vec_ids) for vec_ids in ids]), neighbours
                )
                yield pa.record_batch({"query_id": batch["vec_id"], "nearest": nearest})

    first_shard = "shiftleft(bigint(dims), 32)"
    shard_queries_df = forest.shards.join(_select_valid_vectors(queries_df)).selectExpr(
        f"explode(sequence({first_shard}, {first_shard} + shards - 1)) AS shard",
        "vec_id",
        "embedding",
        "1 AS is_query",
    )
    combined_df = forest.table.withColumn("is_query", lit(0)).unionByName(
        shard_queries_df, True
    )
    sorted_df = repartition_by_keys(combined_df, "shard").sortWithinPartitions(
        "shard", "is_query", "position"
    )
    schema = "query_id long, nearest array<struct<vec_id long, score double>>"
    candidates_df = map_batches(sorted_df, search_shards, schema).select(
        "query_id", inline("nearest")
    )
    ranked_df = top_k(candidates_df, k, ["score", "vec_id"], within=["query_id"])
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    forest: PrefixForest, queries_df: DataFrame, results_df: DataFrame, k: int = 10
) -> float:
    """Compute recall@k of `results_df`, using an exhaustive search as the ground truth."""
    join_keys = ["query_id", "vec_id"]
    ground_truth_df = search_forest(forest, queries_df, k, recall=1.0)
    joined_df = ground_truth_df.join(
        results_df.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return joined_df.selectExpr("nvl(avg(nvl(hit, 0)), 1D)").first()[0]


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest to each one whose id is divisible by 100."""
    embeddings_df = load(spark, data_dir, "embeddings")
    return search_forest(
        build_forest(embeddings_df), embeddings_df.filter("vec_id % 100 = 0")
    )
