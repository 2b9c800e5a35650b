"""Explode shapes into rings and edges, and find intersecting edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_set, expr, struct

ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")


def explode_rings(shapes: DataFrame) -> DataFrame:
    """Explode column `geom` into one row per `ring`, numbered by `polygon_no` and `ring_no`."""
    other_columns = shapes.drop("geom").columns
    return (
        shapes.selectExpr(*other_columns, "posexplode(geom) AS (polygon_at, polygon)")
        .selectExpr(
            *other_columns, "polygon_at", "posexplode(polygon) AS (ring_at, ring)"
        )
        .selectExpr(
            *other_columns,
            "polygon_at + 1 AS polygon_no",
            "ring_at + 1 AS ring_no",
            "ring",
        )
    )


def explode_edges(rings: DataFrame) -> DataFrame:
    """Explode column `ring` into one row per pair of consecutive points: `x1`, `y1`, `x2`, `y2`."""
    other_columns = rings.drop("ring").columns
    point_pairs = (
        "arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))"
    )
    return (
        rings.filter("size(ring) > 1")
        .selectExpr(*other_columns, f"inline({point_pairs}) AS (p, q)")
        .selectExpr(*other_columns, "get(p, 0)", "get(p, 1)", "get(q, 0)", "get(q, 1)")
        .toDF(*other_columns, *ENDPOINT_COLUMNS)
    )


def orient_edges_upward(edges: DataFrame, *side_pairs: tuple[str, str]) -> DataFrame:
    """Orient each edge to start at its lower endpoint, or its left one if it is horizontal.

    The columns in `side_pairs` are swapped along with the endpoints. Adjacent shapes then store a
    shared edge with identical coordinates, so it compares equal and rounds the same way for both.
    """
    column_pairs = [("x1", "x2"), ("y1", "y2"), *side_pairs]
    swap_map = dict(column_pairs) | {second: first for first, second in column_pairs}
    is_upward = "y1 < y2 OR y1 = y2 AND x1 <= x2"
    return edges.withColumns(
        {
            name: expr(f"if({is_upward}, {name}, {other})")
            for name, other in swap_map.items()
        }
    )


def extract_upward_edges(shapes: DataFrame) -> DataFrame:
    """Return the edges of each shape, oriented upward."""
    return orient_edges_upward(
        explode_edges(explode_rings(shapes).drop("polygon_no", "ring_no"))
    )


def _orientation_sql(edge: str, other: str, endpoint: int) -> str:
    """Return SQL for the orientation (-1, 0 or 1) of an endpoint of `other` relative to `edge`."""
    return f"""signum(({edge}.x2 - {edge}.x1) * ({other}.y{endpoint} - {edge}.y1)
                    - ({edge}.y2 - {edge}.y1) * ({other}.x{endpoint} - {edge}.x1))"""


def endpoint_on_edge_sql(endpoint: int) -> str:
    """Return SQL that tests whether the given endpoint of edge a lies in the interior of edge b."""
    dot_product = " + ".join(
        f"(b.{axis}1 - a.{axis}{endpoint}) * (b.{axis}2 - a.{axis}{endpoint})"
        for axis in "xy"
    )
    return f"{_orientation_sql('b', 'a', endpoint)} = 0 AND {dot_product} < 0"


# Predicates on edges a and b: they cross at a point interior to both; an endpoint of a lies on b.
EDGES_CROSS = " AND ".join(
    f"{_orientation_sql(e, f, 1)} * {_orientation_sql(e, f, 2)} < 0"
    for e, f in ("ab", "ba")
)
EDGES_TOUCH = f"{endpoint_on_edge_sql(1)} OR {endpoint_on_edge_sql(2)}"

# An edge's level is that of the finest grid whose cell size, 4 ** level degrees, covers its extent.
_GRID_LEVEL_SQL = "int(greatest(ceil(log(4, greatest(abs(x2 - x1), y2 - y1))), -20))"


def find_intersecting_edges(
    edges: DataFrame, condition: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Find pairs of upward edges that satisfy an intersection `condition`, such as `EDGES_CROSS`.

    Uses a hierarchical grid. Each edge is indexed at the level that matches its length, where it
    has few neighbours regardless of the resolution elsewhere. It is compared with the edges indexed
    in the same cells, and probes each populated coarser level for longer edges. Short edges are
    never compared with each other in a large cell, so the cost is linear in the number of edges.

    Only edges with equal `group_keys` are compared. Without group keys, `edges` is read twice. The
    result contains the keys and the two rows as structs `a` and `b`. A pair is tested in both
    orders, and appears once for each cell that it shares.
    """
    edge_struct = struct(*edges.drop(*group_keys).columns).alias("edge")
    edges_with_level = edges.filter("x1 != x2 OR y1 != y2").select(
        *group_keys, edge_struct, expr(f"{_GRID_LEVEL_SQL} AS own")
    )
    if group_keys:
        populated_levels = collect_set("own").over(Window.partitionBy(*group_keys))
    else:
        populated_levels = edges_with_level.agg(collect_set("own")).scalar()

    def explode_cells_sql(low: str, high: str) -> str:
        return f"explode(sequence(floor({low} / pow(4, level)), floor({high} / pow(4, level))))"

    edge_cells = (
        edges_with_level.withColumn("in_use", populated_levels)
        .selectExpr(*group_keys, "edge", "own", "explode(in_use) AS level")
        .filter("level >= own")
        .selectExpr(
            "*",
            f"{explode_cells_sql('least(edge.x1, edge.x2)', 'greatest(edge.x1, edge.x2)')} AS x",
        )
        .selectExpr("*", f"{explode_cells_sql('edge.y1', 'edge.y2')} AS y")
    )
    cell_window = Window.partitionBy(*group_keys, "level", "x", "y")
    indexed_edges = expr("collect_list(if(level = own, edge, NULL))").over(cell_window)
    return (
        edge_cells.withColumn("residents", indexed_edges)
        .selectExpr(
            *group_keys, "edge", "level > own AS is_guest", "explode(residents) AS host"
        )
        .filter("edge.y1 <= host.y2 AND host.y1 <= edge.y2")
        .selectExpr(
            *group_keys,
            "stack(2, edge, host, true, host, edge, is_guest) AS (a, b, is_new)",
        )
        .filter(f"is_new AND ({condition})")
        .drop("is_new")
    )
