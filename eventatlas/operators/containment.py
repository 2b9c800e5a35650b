"""Exact point-in-polygon as an equi-join on grid cells, entirely in the JVM.

Uses ray casting: a point is inside a shape if it lies on no edge and an eastward ray from it
crosses an odd number of edges. To avoid scanning all those edges, each shape is split into tiles
along a grid, and a tile stores only the edges that reach it.

The edges further east are accounted for without being stored. They form chains that start and end
where an edge exits the tile's grid column on its east side, and a chain crosses the ray an odd
number of times if and only if exactly one of its endpoints is above the ray. It is therefore enough
to count the exits above the point: a tile stores the number that lie entirely above it, and the y
coordinate of those that belong to its own edges. Interior tiles have no edges at all.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lead

from eventatlas.functions.geometry import close_rings, rms_edge_length
from eventatlas.operators.edges import extract_upward_edges
from eventatlas.operators.lookup import LookupTable
from eventatlas.parallel import repartition_by_keys
from eventatlas.sources.workspace import materialise

DEFAULT_CELL_SIZE = 0.25

# The cells of a high-resolution shape are split into strips about this many edge lengths high, so
# that the cost per point does not grow with the detail of a coastline.
EDGES_PER_STRIP = 4
MAX_STRIPS = 1024

_CELL_KEYS = ("cell_x", "cell_y")
_WORKING_COLUMNS = (
    *_CELL_KEYS,
    "_x",
    "_y",
    "_row",
    "_bottom",
    "_top",
    "_exits_above",
    "_edges",
)

# Positive if the point is west of the upward edge e, zero if it is collinear with the edge.
_ORIENTATION_SQL = "(e.x2 - e.x1) * (_y - e.y1) - (e.y2 - e.y1) * (_x - e.x1)"

# A point on an edge makes the crossing count null, so boundary points are excluded.
_CONTAINS_SQL = f"""
    _row >= _bottom AND _row < _top AND
    aggregate(_edges, _exits_above, (crossings, e) ->
        crossings + if(e.exit_y > _y, 1, 0) + CASE
            WHEN _y < e.y1 OR _y > e.y2 OR _x > greatest(e.x1, e.x2) THEN 0
            WHEN _x < least(e.x1, e.x2) OR {_ORIENTATION_SQL} > 0 THEN if(_y < e.y2, 1, 0)
            WHEN {_ORIENTATION_SQL} < 0 THEN 0
        END) % 2 = 1
"""


def _grid_position(degrees: str, cell_size: float) -> str:
    """Return SQL that converts degrees to cell units, clamped to the outermost cells."""
    return f"least(greatest({degrees}, -360D), 360D) / {cell_size}D"


def tile_shapes(shapes: DataFrame, cell_size: float) -> DataFrame:
    """Split each shape into grid tiles, keeping its non-geometry columns."""
    label_columns = shapes.drop("geom").columns

    def column_index_sql(x: str) -> str:
        return f"cast(floor({_grid_position(x, cell_size)}) AS int)"

    def strip_index_sql(y: str) -> str:
        return f"floor({_grid_position(y, cell_size)} * strips)"

    # Round the strip count to a power of two, so that strip and cell boundaries align exactly.
    target_strips = f"least({cell_size}D / ({EDGES_PER_STRIP} * nvl(scale, {cell_size}D)), {MAX_STRIPS})"
    strip_count = f"int(pow(2, greatest(rint(log2({target_strips})), 0))) AS strips"

    # Whole shapes are shuffled once. The aggregation and the window below reuse that partitioning,
    # so the generated ID that distinguishes shapes with equal labels never crosses a shuffle.
    shape_id = "monotonically_increasing_id() AS shape_no"
    shapes_with_scale = repartition_by_keys(shapes, *label_columns).withColumns(
        {"geom": close_rings("geom"), "scale": rms_edge_length("geom")}
    )
    boundary_tiles = (
        extract_upward_edges(
            shapes_with_scale.selectExpr(*label_columns, "geom", strip_count, shape_id)
        )
        .selectExpr(
            "*",
            f"{column_index_sql('least(x1, x2)')} AS first_column",
            f"{column_index_sql('greatest(x1, x2)')} AS last_column",
            f"{strip_index_sql('y1')} AS first_strip",
        )
        .selectExpr("*", "explode(sequence(first_column, last_column)) AS cell_x")
        .selectExpr(
            "*",
            f"explode(sequence(first_strip, {strip_index_sql('y2')})) AS strip",
            "CASE WHEN cell_x < last_column THEN if(x2 > x1, y2, y1) END AS exit_y",
        )
        .groupBy("shape_no", "cell_x", "strip", "strips", *label_columns)
        .agg(
            expr("collect_list(struct(x1, y1, x2, y2, exit_y)) AS edges"),
            expr("count_if(exit_y IS NOT NULL AND strip = first_strip) AS exits"),
        )
    )

    # Scanning down a grid column, the gap below a tile is interior if the running exit count is odd.
    top_down_window = Window.partitionBy("shape_no", "cell_x", *label_columns).orderBy(
        desc("strip")
    )
    tiles = boundary_tiles.withColumns(
        {
            "passed": F.sum("exits").over(top_down_window),
            "below": lead("strip").over(top_down_window),
        }
    ).selectExpr(
        *label_columns,
        "cell_x",
        """stack(2, strip / strips, (strip + 1) / strips, passed - exits, edges,
                    (below + 1) / strips, strip / strips, passed, slice(edges, 1, 0))
           AS (_bottom, _top, _exits_above, _edges)""",
    )
    return tiles.filter(
        "_bottom < _top AND (size(_edges) > 0 OR _exits_above % 2 = 1)"
    ).selectExpr(
        "*", "explode(sequence(int(floor(_bottom)), int(ceil(_top)) - 1)) AS cell_y"
    )


class ShapeIndex:
    """A spatial grid index for point-in-polygon joins.

    `shapes` has a `geom` column, and other columns that label a shape. The cell size, which is
    in degrees, affects performance only; it should not be much larger than a typical shape. The
    tiles are materialised eagerly and can be reused across joins.
    """

    def __init__(self, shapes: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> None:
        self._cell_size = float(cell_size)
        self._pieces = LookupTable(tile_shapes(shapes, self._cell_size), _CELL_KEYS)

    def _on_grid(self, points: DataFrame, x: str, y: str) -> DataFrame:
        grid_x, grid_y = (_grid_position(name, self._cell_size) for name in (x, y))
        has_coordinates = (
            f"{x} IS NOT NULL AND {y} IS NOT NULL AND NOT isnan({x}) AND NOT isnan({y})"
        )
        # Copy the coordinates for the join predicate. Spark 4.1 can mistake the first few columns
        # of a session for lambda variables, and then pushes the predicate down to the wrong side.
        return points.selectExpr(
            "*",
            f"{x} AS _x",
            f"{y} AS _y",
            f"if({has_coordinates}, int(floor({grid_x})), NULL) AS cell_x",
            f"int(floor({grid_y})) AS cell_y",
            f"{grid_y} AS _row",
        )

    def locate_places(
        self, points: DataFrame, x: str, y: str, how: str = "left"
    ) -> DataFrame:
        """Join each row to the shapes that strictly contain its point, adding their columns.

        Points on an edge, in a hole or with a missing coordinate are unmatched. `how` is "left" to
        keep unmatched rows once, "inner" to drop them, or "anti" to keep only them. Every row is
        tested, so this is intended for points without duplicates.
        """
        joined = self._pieces.join(
            self._on_grid(points, x, y), how, expr(_CONTAINS_SQL)
        )
        return joined.drop(*_WORKING_COLUMNS)

    def locate(
        self, points: DataFrame, x: str, y: str, how: str = "left", stored: bool = False
    ) -> DataFrame:
        """Join like `locate_places`, but deduplicate coordinates so that each pair is tested once.

        The matches are joined back to `points`, which is shuffled only if the matches are too large
        to broadcast. `points` is materialised first; pass `stored=True` if it already is.
        """
        points = points if stored else materialise(points)
        matches = self.locate_places(points.select(x, y).distinct(), x, y, "inner")
        return LookupTable(matches, [x, y]).join(points, how)
