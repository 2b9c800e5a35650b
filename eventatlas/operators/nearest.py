"""Exact nearest-shape search with no distance limit, as two equi-joins on hierarchical grids.

The first join finds a nearby shape vertex, which bounds the search radius. The second fetches the
boundary polylines within that radius, from a grid with a comparable cell size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from eventatlas.operators.edges import explode_edges, explode_rings
from eventatlas.operators.lookup import LookupTable

EDGES_PER_POLYLINE = 32

# Cell sizes in degrees. At the coarsest size, one cell and its neighbours cover the globe.
LANDMARK_CELL_SIZES = (0.125, 0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 32.0, 128.0, 512.0)
POLYLINE_CELL_SIZES = (0.5, 2.0, 8.0, 32.0, 128.0)

# A search uses the finest grid on which its radius spans at most this many cells.
MAX_RADIUS_CELLS = 2

_DISTANCE_TO_EDGE_SQL = "hypot(x - x1 - along * (x2 - x1), y - y1 - along * (y2 - y1))"
_EDGE_PROJECTION_SQL = """
    least(1D, greatest(0D, try_divide((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1),
                                      (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))))
"""
_CELL_KEYS = ["grid", "cell_x", "cell_y"]


def _explode_grid_sizes(df: DataFrame, cell_sizes: tuple[float, ...]) -> DataFrame:
    return df.selectExpr(
        "*", f"explode(array({', '.join(f'{size}D' for size in cell_sizes)})) AS grid"
    )


def _explode_covering_cells(df: DataFrame, low: str, high: str) -> DataFrame:
    """Explode each row into the cells of its `grid` that cover the range from `low` to `high`.

    The bounds are SQL templates in which {axis} is x or y. Out-of-range coordinates are clamped
    to the outermost cells.
    """
    for axis in "xy":
        first_cell, last_cell = (
            f"floor(least(greatest({bound.format(axis=axis)}, -256D), 255D) / grid)"
            for bound in (low, high)
        )
        df = df.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS cell_{axis}"
        )
    return df


def _split_into_polylines(shapes: DataFrame, label_column: str) -> DataFrame:
    """Split shape boundaries into short polylines in column `ring`, each with its bounding box."""
    start_indices = f"sequence(1, size(ring) - 1, {EDGES_PER_POLYLINE})"
    return (
        explode_rings(shapes.select(label_column, "geom"))
        .filter("size(ring) > 1")
        .selectExpr(label_column, "ring", f"explode({start_indices}) AS start")
        .selectExpr(
            label_column, f"slice(ring, start, {EDGES_PER_POLYLINE + 1}) AS ring"
        )
        .selectExpr(
            "*",
            "array_min(ring)[0] AS low_x",
            "array_max(ring)[0] AS high_x",
            "array_min(transform(ring, point -> point[1])) AS low_y",
            "array_max(transform(ring, point -> point[1])) AS high_y",
        )
    )


def _with_search_radius(
    points: DataFrame, polylines: DataFrame, margin: float
) -> DataFrame:
    """Add `radius`, the distance to the closest of a few landmark vertices plus `margin`."""
    vertices = polylines.selectExpr("ring[0][0] AS mark_x", "ring[0][1] AS mark_y")
    vertex_cells = _explode_covering_cells(
        _explode_grid_sizes(vertices, LANDMARK_CELL_SIZES), "mark_{axis}", "mark_{axis}"
    )
    landmark_per_cell = vertex_cells.groupBy(*_CELL_KEYS).agg(
        F.min(struct("mark_x", "mark_y")).alias("mark")
    )
    clamped = "least(greatest(mark_{axis}, -256D), 255D)"
    landmarks = landmark_per_cell.select("grid", "mark.*")
    nearby_landmarks = _explode_covering_cells(
        landmarks, f"{clamped} - grid", f"{clamped} + grid"
    )
    probes = _explode_covering_cells(
        _explode_grid_sizes(points, LANDMARK_CELL_SIZES), "{axis}", "{axis}"
    )
    radius = expr(f"min(hypot(x - mark_x, y - mark_y)) + {margin}D AS radius")
    return (
        LookupTable(nearby_landmarks, _CELL_KEYS)
        .join(probes)
        .groupBy(*points.columns)
        .agg(radius)
    )


def find_nearest_shape(
    points: DataFrame, shapes: DataFrame, label_column: str, tolerance: float = 1e-9
) -> DataFrame:
    """Add the `label_column` of the shape with the closest edge, and its `distance`, to each point.

    Points must be distinct and have columns `x` and `y`. Ties within `tolerance` of the minimum
    distance are broken by the lowest label. If no shape has any edges, both new columns are null.
    """
    polyline_cells = _explode_covering_cells(
        _explode_grid_sizes(
            _split_into_polylines(shapes, label_column), POLYLINE_CELL_SIZES
        ),
        "low_{axis}",
        "high_{axis}",
    )
    polyline_index = LookupTable(polyline_cells, _CELL_KEYS)
    if polyline_index.size == 0:
        null_label = lit(None).cast(shapes.schema[label_column].dataType)
        return points.withColumns(
            {label_column: null_label, "distance": lit(None).cast("double")}
        )

    max_cell_size = POLYLINE_CELL_SIZES[-1]
    points_with_radius = _with_search_radius(
        points, polyline_index.table.filter(f"grid = {max_cell_size}"), 2 * tolerance
    )
    eligible_sizes = [
        when(col("radius") <= MAX_RADIUS_CELLS * size, size)
        for size in POLYLINE_CELL_SIZES
    ]
    search_cells = _explode_covering_cells(
        points_with_radius.withColumn(
            "grid", coalesce(*eligible_sizes, lit(max_cell_size))
        ),
        "{axis} - radius",
        "{axis} + radius",
    )
    bbox_dx, bbox_dy = (
        f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0D)" for axis in "xy"
    )
    within_radius = expr(
        f"sqrt({bbox_dx} * {bbox_dx} + {bbox_dy} * {bbox_dy}) <= radius"
    )
    candidates = polyline_index.join(search_cells, condition=within_radius)
    shape_distances = (
        explode_edges(candidates.select(*points.columns, label_column, "ring"))
        .selectExpr("*", f"{_EDGE_PROJECTION_SQL} AS along")
        .groupBy(*points.columns, label_column)
        .agg(expr(f"min({_DISTANCE_TO_EDGE_SQL}) AS to_shape"))
    )
    min_distance = F.min("to_shape").over(Window.partitionBy(*points.columns))
    return (
        shape_distances.withColumn("distance", min_distance)
        .filter(col("to_shape") <= col("distance") + tolerance)
        .groupBy(*points.columns)
        .agg(
            F.min(label_column).alias(label_column), F.min("distance").alias("distance")
        )
    )
