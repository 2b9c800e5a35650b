"""Polygon overlay operators: overlap detection, union (dissolve) and intersection area.

Shapes have a `label` and a valid `geom`. The first two operators split all boundaries into
*borders*: distinct upward edges with no endpoint in the interior of another, labelled with the
shapes on their `left` and `right`. A shared border is then a single row, so rounding errors cannot
turn it into an overlap or a gap.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_type

from eventatlas.functions.rings import group_rings, signed_area
from eventatlas.operators.containment import ShapeIndex
from eventatlas.operators.edges import (
    EDGES_TOUCH,
    EDGES_CROSS,
    ENDPOINT_COLUMNS,
    endpoint_on_edge_sql,
    explode_edges,
    explode_rings,
    find_intersecting_edges,
    orient_edges_upward,
)
from eventatlas.sources import schemas
from eventatlas.sources.workspace import materialise, distribute_package

# Crossings are snapped to this many steps per degree, so that edges through one point agree on it.
SNAP_GRID_SCALE = 2.0**36

# `compute_intersection_area` splits the shared x range into strips about this many edges wide.
EDGES_PER_STRIP = 4

type _Point = tuple[float, float]


def extract_directed_edges(shapes: DataFrame) -> DataFrame:
    """Return the edges of each shape, directed so that the interior lies on the left."""
    twice_area = """
        aggregate(sequence(1, size(ring) - 1), 0D, (seen, i) ->
            seen + (ring[i - 1][0] - ring[0][0]) * (ring[i][1] - ring[0][1])
                 - (ring[i][0] - ring[0][0]) * (ring[i - 1][1] - ring[0][1]))"""
    oriented_ring = expr(f"if(({twice_area} > 0) = (ring_no = 1), ring, reverse(ring))")
    rings = (
        explode_rings(shapes)
        .withColumn("ring", oriented_ring)
        .drop("polygon_no", "ring_no")
    )
    return explode_edges(rings).where("x1 != x2 OR y1 != y2")


def _merge_coincident_edges(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    upward_edges = orient_edges_upward(
        edges.where("x1 != x2 OR y1 != y2"), ("left", "right")
    )
    side_labels = (
        flatten(collect_list(side)).alias(side) for side in ("left", "right")
    )
    return materialise(
        upward_edges.groupBy(*group_keys, *ENDPOINT_COLUMNS).agg(*side_labels)
    )


def _split_borders(
    borders: DataFrame, points: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Split borders at points `x`, `y`, each of which identifies its border in struct `b`."""
    split_point = expr("struct(hypot(x - x1, y - y1) AS along, array(x, y) AS point)")
    border_points = points.select(
        *group_keys, *(f"b.{name}" for name in ENDPOINT_COLUMNS), "x", "y"
    )
    split_points = border_points.groupBy(*group_keys, *ENDPOINT_COLUMNS).agg(
        sort_array(collect_set(split_point)).alias("stops")
    )
    polylines = borders.join(
        split_points, [*group_keys, *ENDPOINT_COLUMNS], "left"
    ).selectExpr(
        *group_keys,
        "left",
        "right",
        "array(array(x1, y1)) || nvl(stops.point, array()) || array(array(x2, y2)) AS ring",
    )
    return _merge_coincident_edges(explode_edges(polylines), group_keys)


def find_borders(shapes: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return the borders among shapes with equal `group_keys`. They may still cross each other."""
    edges = extract_directed_edges(shapes.select(*group_keys, "label", "geom"))
    labelled_edges = edges.selectExpr(
        "*", "array(label) AS left", "slice(left, 1, 0) AS right"
    )
    merged_edges = _merge_coincident_edges(labelled_edges, group_keys)
    endpoints_sql = ", ".join(
        f"{endpoint_on_edge_sql(endpoint)}, a.x{endpoint}, a.y{endpoint}"
        for endpoint in (1, 2)
    )
    touching_pairs = find_intersecting_edges(
        merged_edges.select(*group_keys, *ENDPOINT_COLUMNS), EDGES_TOUCH, group_keys
    )
    split_points = touching_pairs.selectExpr(
        "*", f"stack(2, {endpoints_sql}) AS (touches, x, y)"
    ).where("touches")
    return _split_borders(merged_edges, split_points, group_keys)


def _split_at_crossings(borders: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    # Both borders must be split at exactly the same point, so compute it in a canonical order.
    crossing_pairs = find_intersecting_edges(
        borders.select(*group_keys, *ENDPOINT_COLUMNS), EDGES_CROSS, group_keys
    ).selectExpr("*", "least(a, b) AS p", "greatest(a, b) AS q")
    fraction = """((q.x1 - p.x1) * (q.y2 - q.y1) - (q.y1 - p.y1) * (q.x2 - q.x1))
             / ((p.x2 - p.x1) * (q.y2 - q.y1) - (p.y2 - p.y1) * (q.x2 - q.x1))"""
    scale = f"{SNAP_GRID_SCALE}D"
    snapped_point = (
        f"rint((p.{axis}1 + {fraction} * (p.{axis}2 - p.{axis}1)) * {scale}) / {scale} AS {axis}"
        for axis in "xy"
    )
    return _split_borders(
        borders, crossing_pairs.selectExpr("*", *snapped_point), group_keys
    )


def find_overlapping_pairs(shapes: DataFrame, index: ShapeIndex) -> DataFrame:
    """Return the label pairs `a` < `b` of overlapping shapes, including sliver overlaps.

    Two shapes overlap if they lie on the same side of a border, if a border of one has an endpoint
    or its midpoint strictly inside the other, or if their borders cross. `index` must be built
    from the same shapes.
    """
    borders = find_borders(shapes)
    same_side_labels = borders.selectExpr(
        "stack(2, left, left, right, right) AS (some, others)"
    )
    labelled_borders = borders.selectExpr(*ENDPOINT_COLUMNS, "left || right AS owners")
    probes = labelled_borders.selectExpr(
        "owners", "stack(3, x1, y1, x2, y2, (x1 + x2) / 2, (y1 + y2) / 2) AS (x, y)"
    )
    matched_probes = index.locate(probes, "x", "y", "inner", stored=True)
    containment_pairs = matched_probes.where(
        "NOT array_contains(owners, label)"
    ).selectExpr("owners", "array(label)")
    crossing_pairs = find_intersecting_edges(
        labelled_borders, f"a.owners != b.owners AND {EDGES_CROSS}"
    )
    overlaps = (
        same_side_labels.where("size(some) > 1")
        .union(containment_pairs)
        .union(crossing_pairs.selectExpr("a.owners AS some", "b.owners AS others"))
    )
    pairs = overlaps.withColumn("one", explode("some")).withColumn(
        "other", explode("others")
    )
    ordered_pairs = pairs.selectExpr(
        "least(one, other) AS a", "greatest(one, other) AS b"
    )
    return ordered_pairs.where("a < b").distinct()


def _trace_rings(edges: Sequence[tuple[_Point, _Point]]) -> Iterator[np.ndarray]:
    """Assemble directed edges into rings that do not touch themselves.

    Taking the sharpest left turn separates parts that touch only at a vertex. Whenever the
    traversal revisits a vertex, the resulting cycle is yielded as a ring.
    """
    successors = defaultdict(list)
    for start, end in edges:
        successors[start].append(end)

    def find_next_vertex(start: _Point, vertex: _Point) -> _Point:
        def angle_to(point: _Point) -> float:
            return math.atan2(point[1] - vertex[1], point[0] - vertex[0])

        return min(
            successors[vertex],
            key=lambda end: (angle_to(start) - angle_to(end)) % math.tau,
        )

    unvisited_edges = set(edges)
    for start, end in sorted(edges):
        path = {start: None}
        while (start, end) in unvisited_edges:
            unvisited_edges.remove((start, end))
            if end in path:
                cycle = [end]
                while end in path:
                    cycle.append(path.popitem()[0])
                yield np.array(cycle[::-1])
            path[end] = None
            start, end = end, find_next_vertex(start, end)


def dissolve(shapes: DataFrame, group_key: str) -> DataFrame:
    """Return the union `geom` of the shapes for each `group_key`, with counter-clockwise shells.

    Interior borders are dropped by joins, so only a group's remaining boundary goes to one task.
    """
    borders = _split_at_crossings(find_borders(shapes, [group_key]), [group_key])
    one_sided_borders = borders.where("size(left) = 0 OR size(right) = 0")
    midpoints = one_sided_borders.selectExpr(
        "*", "(x1 + x2) / 2 AS x", "(y1 + y2) / 2 AS y"
    )
    index = ShapeIndex(
        shapes.selectExpr(f"{group_key} AS covering_group", "label", "geom")
    )
    interior_borders = index.locate_places(midpoints, "x", "y", "inner").where(
        f"covering_group = {group_key} AND NOT array_contains(left || right, label)"
    )
    boundary = one_sided_borders.join(
        interior_borders.select(group_key, *ENDPOINT_COLUMNS),
        [group_key, *ENDPOINT_COLUMNS],
        "anti",
    )
    geometry_type = to_arrow_type(schemas.GEOMETRY)

    def assemble_polygons(table: pa.Table) -> pa.Table:
        columns = (table[name].to_pylist() for name in (*ENDPOINT_COLUMNS, "left"))
        edges = [
            ((x1, y1), (x2, y2)) if left else ((x2, y2), (x1, y1))
            for x1, y1, x2, y2, left in zip(*columns, strict=True)
        ]
        rings = list(_trace_rings(edges))
        polygons = group_rings(rings, [signed_area(ring) for ring in rings])
        geom = [[ring.tolist() for ring in polygon] for polygon in polygons]
        return pa.table(
            {group_key: table[group_key][:1], "geom": pa.array([geom], geometry_type)}
        )

    distribute_package(shapes.sparkSession)
    return boundary.groupBy(group_key).applyInArrow(
        assemble_polygons, shapes.select(group_key, "geom").schema
    )


def compute_intersection_area(
    pairs: DataFrame, shapes_a: DataFrame, shapes_b: DataFrame
) -> DataFrame:
    """Compute `shared_area` for each pair of labels `a` in `shapes_a` and `b` in `shapes_b`.

    Pairs whose x ranges do not overlap are omitted. At each x, the height of the intersection is
    half the sum of the vertical distances between an edge of one shape and an edge of the other,
    negated if both have the same direction. No crossings need to be computed, so this is robust to
    nearly coincident borders. Edges are paired only within narrow strips of x.
    """
    points = "flatten(flatten(geom))"
    xs = f"transform({points}, point -> point[0])"
    extent = f"struct(array_min({xs}) AS west, array_max({xs}) AS east, size({points}) AS points)"
    shared_extents = materialise(
        pairs.join(shapes_a.selectExpr("label AS a", f"{extent} AS one"), "a")
        .join(shapes_b.selectExpr("label AS b", f"{extent} AS two"), "b")
        .selectExpr(
            "a",
            "b",
            "greatest(one.west, two.west) AS west",
            "least(one.east, two.east) AS east",
            f"(east - west) * {EDGES_PER_STRIP} / sqrt(1D * one.points * two.points) AS width",
        )
        .where("west < east")
    )

    def assign_edges_to_strips(
        shapes: DataFrame, label_column: str, edge_alias: str
    ) -> DataFrame:
        edges = extract_directed_edges(
            shapes.selectExpr(f"label AS {label_column}", "geom")
        ).join(shared_extents, label_column)
        clipped = edges.selectExpr(
            "*",
            "greatest(least(x1, x2), west) AS low",
            "least(greatest(x1, x2), east) AS high",
        )
        first_strip, last_strip = (
            f"floor(({x} - west) / width)" for x in ("low", "high")
        )
        return clipped.where("low < high").selectExpr(
            "a",
            "b",
            f"explode(sequence({first_strip}, {last_strip})) AS strip",
            f"struct({', '.join(ENDPOINT_COLUMNS)}, low, high, {first_strip} AS first_strip) AS {edge_alias}",
        )

    def vertical_offset_sql(x: str) -> str:
        return " - ".join(
            f"({edge}.y1 + ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1) / ({edge}.x2 - {edge}.x1))"
            for edge in "ef"
        )

    edge_pairs = (
        assign_edges_to_strips(shapes_a, "a", "e")
        .join(assign_edges_to_strips(shapes_b, "b", "f"), ["a", "b", "strip"])
        .selectExpr(
            "*", "greatest(e.low, f.low) AS low", "least(e.high, f.high) AS high"
        )
        .where("low < high AND strip = greatest(e.first_strip, f.first_strip)")
        .selectExpr(
            "*",
            f"{vertical_offset_sql('low')} AS g",
            f"{vertical_offset_sql('high')} AS h",
        )
    )
    mean_distance = "if(g * h >= 0, abs(g + h), (g * g + h * h) / abs(g - h)) / 2"
    sign = "-signum(e.x2 - e.x1) * signum(f.x2 - f.x1)"
    area = expr(f"sum({sign} * {mean_distance} * (high - low)) / 2 AS shared_area")
    return edge_pairs.groupBy("a", "b").agg(area)
