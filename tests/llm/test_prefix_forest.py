import math

import numpy as np
import pytest

from eventatlas.llm.prefix_forest import (
    build_forest,
    measure_recall,
    nearest_neighbours,
    search_forest,
)
from tests.llm.support import with_conflicting_columns
from tests.support.rows import assert_same_rows, read_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_ids, k=10):
    rows = []
    for query_id in query_ids:
        candidates = (
            (math.dist(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        rows += [
            (query_id, rank, n, d)
            for rank, (d, n) in enumerate(sorted(candidates)[:k], start=1)
        ]
    return rows


def recall(results, ground_truth):
    return len(
        {(r[0], r[2]) for r in results} & {(r[0], r[2]) for r in ground_truth}
    ) / len(ground_truth)


def test_query_reaches_90_percent_recall_with_exact_distances(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_dir, "embeddings")
    }
    ground_truth = brute_force_knn(vectors, [n for n in vectors if n % 100 == 0])
    results = nearest_neighbours(spark, sample_dir).collect()
    assert len(results) == len(ground_truth) and recall(results, ground_truth) >= 0.9
    for query_id, _, neighbour_id, score in results:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-14
        )


@pytest.mark.parametrize("shape", ["sphere", "any length", "far clusters"])
def test_sharded_search_maintains_recall_across_data_distributions(spark, shape):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 16))
    points = {
        "sphere": points / np.linalg.norm(points, axis=1, keepdims=True),
        "any length": points * rng.lognormal(0, 2, (3000, 1)),
        "far clusters": points + 50 * rng.integers(1, 4, (3000, 1)),
    }[shape]
    vectors = dict(enumerate(points.tolist()))
    df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    forest = build_forest(df, shard_size=1000)
    queries_df = df.filter("vec_id % 50 = 0")
    neighbours_df = search_forest(forest, queries_df)
    expected_recall = recall(
        neighbours_df.collect(), brute_force_knn(vectors, range(0, 3000, 50))
    )
    assert expected_recall >= 0.9
    assert measure_recall(forest, queries_df, neighbours_df) == pytest.approx(
        expected_recall
    )


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    df = spark.createDataFrame(
        [(n, [1.0, float(n % 2 * n)]) for n in range(1500)], VECTORS_SCHEMA
    )
    neighbours_df = search_forest(
        build_forest(df, shard_size=200), df.filter("vec_id = 2"), k=3
    )
    assert_same_rows(neighbours_df, [(2, 1, 0, 0.0), (2, 2, 4, 0.0), (2, 3, 6, 0.0)])


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (2, [0.0, 4.0]),
        (2, [9.0, 9.0]),
        (3, [1.0] * 3),
    ]
    rows += [(None, [3.0, 0.1]), *enumerate(invalid_vectors, start=10)]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "shard", "dims", "score"
    )
    assert_same_rows(
        search_forest(build_forest(df), df), [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]
    )
    assert search_forest(build_forest(df.limit(0)), df).collect() == []
