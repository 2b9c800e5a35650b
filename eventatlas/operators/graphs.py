"""Connected components and smoothing on graphs given as edge lists with columns `a` and `b`.

Both iterate joins and aggregations, materialising intermediate results in the shared workspace.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, lit, min_by, struct, xxhash64

from eventatlas.operators.lookup import LookupTable
from eventatlas.sources.workspace import (
    materialise,
    materialise_with_metrics,
    write_intermediate_table,
)

# Each iteration scales the error by 0.27, so the final error is under 1e-13 of the maximum value.
SMOOTHING_ITERATIONS = 24
CHECKPOINT_INTERVAL = 6


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Merge each node into the `leader` with the lowest hash within two hops of it.

    This shrinks any graph, even a long path, by a constant factor on average, and collapses a star
    in one iteration (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local
    contractions", 2018). Returns the node-to-leader mapping and the edges between leaders.
    """

    def select_leaders(candidates: DataFrame) -> LookupTable:
        priority = struct(xxhash64(lit(seed), "leader"), "leader")
        node_leaders = candidates.groupBy("node").agg(
            min_by("leader", priority).alias("leader")
        )
        return LookupTable(node_leaders, ["node"])

    neighbourhoods = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
    )
    one_hop_leaders = select_leaders(neighbourhoods.toDF("node", "leader"))
    leaders = select_leaders(
        one_hop_leaders.join(neighbourhoods).selectExpr("other AS node", "leader")
    )
    source_relabelled = leaders.join(edges.toDF("node", "b")).selectExpr(
        "leader AS a", "b AS node"
    )
    relabelled = leaders.join(source_relabelled).filter("a != leader")
    contracted_edges = relabelled.selectExpr(
        "least(a, leader) AS a", "greatest(a, leader) AS b"
    )
    return leaders.table, contracted_edges.distinct()


def label_components(edges: DataFrame) -> DataFrame:
    """Label each `node` connected to another with an arbitrary representative of its `component`."""
    edges, metrics = write_intermediate_table(edges.select("a", "b").filter("a != b"))
    leader_mappings = []
    while metrics["row_count"] or not leader_mappings:
        leaders, contracted_edges = _contract_graph(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        edges, metrics = write_intermediate_table(contracted_edges)

    labels = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        leader_labels = LookupTable(
            labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        # A leader need not belong to its own group, but it always belongs to the same component.
        propagated = leader_labels.join(leaders, "left")
        labels = propagated.selectExpr("node", "nvl(component, leader) AS component")
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` connected to another with the minimum node ID of its `component`."""
    labels = materialise(label_components(edges))
    min_nodes = LookupTable(
        labels.groupBy("component").agg(F.min("node").alias("lowest")), ["component"]
    )
    return min_nodes.join(labels).selectExpr("node", "lowest AS component")


def smooth_over_graph(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `smoothed` to each `node`: half its `value` plus half its neighbours' mean `smoothed`.

    Values must be non-negative, and every edge endpoint must appear in `values`. An isolated node
    is treated as its own neighbour, and so keeps its value.

    Intended for low-degree graphs such as maps. Each row carries its adjacency list, so an
    iteration needs one shuffle and no join. Chebyshev acceleration (Golub and Varga, 1961) halves
    the number of iterations.
    """
    grouped = values.join(_symmetrise_edges(edges), "node", "left").groupBy(
        "node", "value"
    )
    adjacency_lists = grouped.agg(
        expr("collect_list(nvl(neighbour, node)) AS neighbours")
    )
    state, metrics = materialise_with_metrics(
        adjacency_lists.selectExpr("*", "value AS smoothed", "value AS earlier"),
        highest="max(value)",
    )
    for iteration in range(1, SMOOTHING_ITERATIONS + 1):
        messages = state.selectExpr(
            "*", "posexplode(array_prepend(neighbours, node)) AS (slot, target)"
        ).selectExpr(
            "target AS node",
            "if(slot > 0, smoothed, NULL) AS heard",
            "if(slot = 0, struct(value, neighbours, smoothed, earlier), NULL) AS own",
        )
        aggregated_messages = messages.groupBy("node").agg(
            expr("avg(heard) AS around"), expr("collect_list(own)[0] AS own")
        )
        step = f"{_chebyshev_weight(iteration)}D * ((own.value + around) / 2 - own.earlier)"
        state = aggregated_messages.selectExpr(
            "node",
            "own.value",
            "own.neighbours",
            f"own.earlier + {step} AS smoothed",
            "own.smoothed AS earlier",
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            state = materialise(state)
    # The exact solution lies between 0 and the maximum value; clamp any residual overshoot.
    clamped = least(greatest("smoothed", lit(0.0)), lit(metrics["highest"]))
    return state.select("node", "value", clamped.alias("smoothed"))


def _chebyshev_weight(iteration: int) -> float:
    """Return the over-relaxation weight for `iteration`, given a base convergence factor of 1/2."""
    if iteration <= 2:
        return 1.0 if iteration == 1 else 8 / 7
    return 1 / (1 - _chebyshev_weight(iteration - 1) / 16)
