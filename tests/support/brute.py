"""Brute-force reference implementations of the geometry and graph operators."""

from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np


def get_edges(geom):
    """Return all edges of a geometry as an array of (x1, y1, x2, y2) rows."""
    edges = [
        (*p, *q)
        for polygon in geom or []
        for ring in polygon
        for p, q in pairwise(ring)
    ]
    return np.array(edges, float).reshape(-1, 4)


def contains(geom, x, y):
    """Return whether a point is strictly inside `geom`, using the even-odd rule and exact arithmetic."""
    x, y, inside = Fraction(x), Fraction(y), False
    for edge in get_edges(geom).tolist():
        if not min(edge[1], edge[3]) <= y <= max(edge[1], edge[3]):
            continue
        x1, y1, x2, y2 = map(Fraction, edge)
        if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(
            x1, x2
        ):
            return False
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def point_edge_distances(edges, x, y):
    """Return the distances from one point to many edges, or from many points to one edge."""
    x1, y1, x2, y2 = np.asarray(edges, float).T
    squared_length = np.maximum((x2 - x1) ** 2 + (y2 - y1) ** 2, 1e-300)
    t = np.clip(((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / squared_length, 0, 1)
    return np.hypot(x1 + t * (x2 - x1) - x, y1 + t * (y2 - y1) - y)


def has_self_intersection(geom):
    """Return whether any two edges cross at a point interior to both."""
    x1, y1, x2, y2 = (column[:, None] for column in get_edges(geom).T)
    start_side = np.sign((x2 - x1) * (y1.T - y1) - (y2 - y1) * (x1.T - x1))
    end_side = np.sign((x2 - x1) * (y2.T - y1) - (y2 - y1) * (x2.T - x1))
    straddles = start_side * end_side < 0
    return bool((straddles & straddles.T).any())


def shapes_overlap(geom_a, geom_b):
    """Return whether two geometries share area, using exact scanlines between all vertices and intersections."""
    shape_edges = [
        [tuple(map(Fraction, edge)) for edge in get_edges(g).tolist()]
        for g in (geom_a, geom_b)
    ]
    non_horizontal_edges = [
        edge for edges in shape_edges for edge in edges if edge[1] != edge[3]
    ]

    def x_at(edge, y):
        return edge[0] + (y - edge[1]) * (edge[2] - edge[0]) / (edge[3] - edge[1])

    y_levels = {y for edge in non_horizontal_edges for y in edge[1::2]}
    for a, b in combinations(non_horizontal_edges, 2):
        dx_at_0 = x_at(a, 0) - x_at(b, 0)
        dx_at_1 = x_at(a, 1) - x_at(b, 1)
        if dx_at_0 != dx_at_1:
            y_levels.add(dx_at_0 / (dx_at_0 - dx_at_1))
    for low, high in pairwise(sorted(y_levels)):
        y = (low + high) / 2
        a, b = (
            sorted(x_at(e, y) for e in edges if (e[1] > y) != (e[3] > y))
            for edges in shape_edges
        )
        for i in range(0, len(a), 2):
            if any(
                max(a[i], b[j]) < min(a[i + 1], b[j + 1]) for j in range(0, len(b), 2)
            ):
                return True
    return False


def douglas_peucker_size(points, tolerance):
    """Return the number of points retained by standard Douglas-Peucker simplification."""
    points = np.asarray(points)
    if len(points) <= 2:
        return 2
    distances = point_edge_distances([(*points[0], *points[-1])], *points[1:-1].T)
    if distances.max() <= tolerance:
        return 2
    split_index = int(distances.argmax()) + 1
    parts = points[: split_index + 1], points[split_index:]
    return sum(douglas_peucker_size(part, tolerance) for part in parts) - 1


def assert_valid_simplification(source, simplified, tolerance):
    """Assert that `simplified` preserves the rings and validity of `source` and is within `tolerance`."""
    assert [len(polygon) for polygon in simplified] == [
        len(polygon) for polygon in source
    ]
    source_rings, simplified_rings = (
        [ring for polygon in geom for ring in polygon] for geom in (source, simplified)
    )
    for source_ring, simplified_ring in zip(
        source_rings, simplified_rings, strict=True
    ):
        assert (
            len(simplified_ring) >= 4
            and simplified_ring[0] == simplified_ring[-1] == source_ring[0]
        )
        retained_indices = [0]
        for point in simplified_ring[1:-1]:
            retained_indices.append(source_ring.index(point, retained_indices[-1] + 1))
        for start, end in pairwise([*retained_indices, len(source_ring) - 1]):
            span = np.array(source_ring[start : end + 1])
            assert (
                point_edge_distances(
                    [(*source_ring[start], *source_ring[end])], *span.T
                ).max()
                <= tolerance + 1e-12
            )
    if has_self_intersection(simplified):
        assert has_self_intersection(source)
    for i, outer in enumerate(simplified_rings):
        for j, inner in enumerate(simplified_rings):
            if i != j:
                assert contains([[outer]], *inner[0]) == contains(
                    [[source_rings[i]]], *inner[0]
                )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = {node: [] for node in nodes}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def build_adjacency_matrix(points, eps_squared):
    """Return a boolean matrix of the (x, y) point pairs whose squared distance is at most `eps_squared`."""
    x, y = np.array(points, float).reshape(-1, 2).T
    return (x[:, None] - x) ** 2 + (y[:, None] - y) ** 2 <= eps_squared


def dbscan(points, eps_squared, min_weight):
    """Run weighted DBSCAN on (id, x, y, weight) rows and return them with role and cluster ID appended."""
    ids = [point[0] for point in points]
    adjacency = build_adjacency_matrix([point[1:3] for point in points], eps_squared)
    is_core = adjacency @ np.array([point[3] for point in points]) >= min_weight
    core_edges = [
        (ids[i], ids[j]) for i, j in np.argwhere(adjacency & is_core & is_core[:, None])
    ]
    cluster_ids = components(ids, core_edges)
    labelled = []
    for i, point in enumerate(points):
        candidate_clusters = [
            cluster_ids[ids[j]] for j in np.flatnonzero(adjacency[i] & is_core)
        ]
        role = "core" if is_core[i] else "border" if candidate_clusters else "noise"
        labelled.append((*point, role, min(candidate_clusters, default=None)))
    return labelled
