import random
from itertools import pairwise

import numpy as np

from eventatlas.operators.graphs import connected_components, smooth_over_graph
from eventatlas.plans.districts import smoothed_district_intensity
from tests.support import brute
from tests.support.rows import assert_same_rows, run_sql_definition


def solve_smoothing(values, edges):
    """Solve the smoothing equations directly and return (node, value, smoothed value) rows."""
    nodes = list(values)
    adjacency = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        adjacency[nodes.index(a), nodes.index(b)] = adjacency[
            nodes.index(b), nodes.index(a)
        ] = 1
    adjacency += np.diag(adjacency.sum(axis=1) == 0)
    coefficients = 2 * np.eye(len(nodes)) - adjacency / adjacency.sum(
        axis=1, keepdims=True
    )
    smoothed = np.linalg.solve(coefficients, list(values.values()))
    return list(zip(nodes, values.values(), smoothed.tolist(), strict=True))


def test_connected_components_on_path_star_and_sparse_graphs(spark, any_size):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(400), 400)))
    edges += [(1500, leaf) for leaf in range(1000, 1200)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(120)] * 2
    edges_df = spark.createDataFrame([*edges, (7, 7), (9999, 9999)], "a long, b long")
    expected = brute.components({node for edge in edges for node in edge}, edges)
    assert_same_rows(connected_components(edges_df), expected.items())


def test_query_planning_scales_to_many_contraction_iterations(spark):
    path_edges_df = spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    assert_same_rows(
        connected_components(path_edges_df).groupBy("component").count(), [(0, 20_001)]
    )


def test_smoothing_matches_direct_solution(spark, any_size):
    values = {f"n{n}": float(n * n % 7) for n in range(12)}
    edges = [*pairwise(list(values)[:10]), ("n0", "n5"), ("n2", "n5")]
    smoothed_df = smooth_over_graph(
        spark.createDataFrame(list(values.items()), "node string, value double"),
        spark.createDataFrame(edges, "a string, b string"),
    )
    assert_same_rows(smoothed_df, solve_smoothing(values, edges))


def test_smoothed_district_intensity(spark, data_dir):
    choropleth_rows = run_sql_definition(data_dir, "choropleth_layer")
    values = {row["adm2_pcode"]: row["curr_intensity"] for row in choropleth_rows}
    adjacency_rows = run_sql_definition(data_dir, "district_adjacency")
    edges = [(row["pcode_a"], row["pcode_b"]) for row in adjacency_rows]
    assert_same_rows(
        smoothed_district_intensity(spark, data_dir), solve_smoothing(values, edges)
    )
