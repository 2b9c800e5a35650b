"""Exact distance-based clustering that avoids enumerating all point pairs in dense areas.

The plane is divided into cells small enough that any two points in a cell are neighbours, as in
grid-based DBSCAN (Gan and Tao, "DBSCAN revisited", 2015). Each cell then becomes one graph node,
and the problem reduces to finding which cells are connected by a pair of neighbouring points.

Points are rows with a unique `id`, `x` and `y`. Two points are neighbours if
dx * dx + dy * dy <= `eps_squared`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, struct

from eventatlas.operators.graphs import connected_components
from eventatlas.operators.lookup import LookupTable
from eventatlas.operators.ranking import top_k
from eventatlas.sources.workspace import materialise, materialise_with_metrics

# Neighbouring points are at most this many cells apart along each axis.
CELL_SEARCH_RADIUS = 2

# Width, in cells, of the square blocks used as join keys to pair neighbouring cells.
BLOCK_CELLS = 8

# Tile pairs with at most this many point pairs are compared by brute force.
MAX_DIRECT_PAIRS = 4096

# Each refinement subdivides a tile 4 by 4. At this depth, tiles hit the limit of double precision.
MAX_REFINEMENTS = 23


def _within_distance_sql(a: str, b: str, eps_squared: float) -> str:
    """Return a SQL predicate that tests whether two (x, y) structs are neighbours."""
    return f"({a}.x - {b}.x) * ({a}.x - {b}.x) + ({a}.y - {b}.y) * ({a}.y - {b}.y) <= {eps_squared}D"


def _tile_key(eps_squared: float, depth: int, keys: Sequence[str] = ()) -> Column:
    """Return the key of a point's tile after `depth` refinements. Depth 0 is its grid cell."""
    tile_size = math.sqrt(eps_squared / 2) * 0.999 / 4**depth
    return struct(
        *keys, *(expr(f"floor({axis} / {tile_size}D) AS {axis}") for axis in "xy")
    )


def _summarise_tiles(points: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute each tile's minimum id (`node`), size, bounding box and up to four extreme points."""
    directions = ("x + y", "x - y", "y - x", "-x - y")
    corners = ", ".join(
        f"max_by(struct(x, y), {direction})" for direction in directions
    )
    return points.groupBy(*keys).agg(
        F.min("id").alias("node"),
        count("*").alias("size"),
        expr("struct(min(x) AS x, min(y) AS y) AS low"),
        expr("struct(max(x) AS x, max(y) AS y) AS high"),
        expr(f"array_distinct(array({corners})) AS corners"),
    )


def _explode_blocks(
    df: DataFrame, tile_col: str, margin: int, block_width: int
) -> DataFrame:
    """Explode each row into one per `block_x`, `block_y` within `margin` cells of its tile."""
    for axis in "xy":
        first, last = (
            f"floor(({tile_col}.{axis} + {shift}) / {block_width})"
            for shift in (-margin, margin)
        )
        df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS block_{axis}")
    return df


def _pair_neighbouring_cells(
    cells: DataFrame, within: Sequence[str], step: str | None
) -> DataFrame:
    """Self-join cell summaries into unique candidate pairs `a`, `b` that are close on the grid."""
    a = _explode_blocks(
        cells.select(struct("*").alias("a")), "a.tile", CELL_SEARCH_RADIUS, BLOCK_CELLS
    )
    b = _explode_blocks(cells.select(struct("*").alias("b")), "b.tile", 0, BLOCK_CELLS)
    a_step, b_step = (f"{side}.tile.{step}" if step else "0" for side in "ab")
    steps = f"sequence({a_step}, {a_step} + {1 if step else 0})"
    a = a.selectExpr(
        "*", f"explode({steps}) AS _step", *(f"a.tile.{key}" for key in within)
    )
    b = b.selectExpr("*", f"{b_step} AS _step", *(f"b.tile.{key}" for key in within))
    candidates = a.join(b, [*within, "_step", "block_x", "block_y"])
    return candidates.filter(f"{a_step} < {b_step} OR a.node < b.node").select("a", "b")


def _classify_tile_pairs(pairs: DataFrame, eps_squared: float, last: bool) -> DataFrame:
    """Prune tile pairs by bounding box distance; label the rest 'linked', 'small' or 'crowded'."""
    gap_x, gap_y = (
        f"greatest(a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis}, 0D)"
        for axis in "xy"
    )
    return pairs.filter(
        f"{gap_x} * {gap_x} + {gap_y} * {gap_y} <= {eps_squared}D"
    ).selectExpr(
        "a.node AS node_a",
        "b.node AS node_b",
        "a.tile AS tile_a",
        "b.tile AS tile_b",
        f"""CASE WHEN exists(a.corners, p -> exists(b.corners, q -> {_within_distance_sql("p", "q", eps_squared)}))
                 THEN 'linked'
                 WHEN {last} OR double(a.size) * b.size <= {MAX_DIRECT_PAIRS} THEN 'small'
                 ELSE 'crowded' END AS verdict""",
    )


def _join_tile_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand tile pairs into member pairs. `members` has two columns: the tile and the member."""
    return pairs.join(members.toDF("tile_a", "a"), "tile_a").join(
        members.toDF("tile_b", "b"), "tile_b"
    )


def _link_cells(
    points: DataFrame, pairs: DataFrame, eps_squared: float, keys: Sequence[str]
) -> DataFrame:
    """Return graph edges between cells that are connected by a pair of neighbouring points.

    Bounding boxes and extreme points resolve almost every pair. Of the rest, small pairs are
    compared by brute force, and dense ones are subdivided into finer tiles and reclassified.
    """
    edges = None
    for depth in range(MAX_REFINEMENTS + 1):
        classified, metrics = materialise_with_metrics(
            _classify_tile_pairs(pairs, eps_squared, last=depth == MAX_REFINEMENTS),
            verdicts=collect_set("verdict"),
        )
        tile = _tile_key(eps_squared, depth, keys)
        new_edges = classified.filter("verdict = 'linked'").select("node_a", "node_b")
        if "small" in metrics["verdicts"]:
            members = points.select(tile, struct("x", "y"))
            point_pairs = _join_tile_members(
                classified.filter("verdict = 'small'"), members
            )
            matches = point_pairs.filter(
                _within_distance_sql("a", "b", eps_squared)
            ).select("node_a", "node_b")
            new_edges = new_edges.union(matches.distinct())
        edges = (
            new_edges
            if edges is None
            else materialise(edges.union(new_edges).distinct())
        )
        if "crowded" not in metrics["verdicts"]:
            break

        unresolved = classified.filter("verdict = 'crowded'").join(
            edges, ["node_a", "node_b"], "anti"
        )
        subtiles = _summarise_tiles(
            points,
            tile.alias("whole"),
            _tile_key(eps_squared, depth + 1, keys).alias("tile"),
        )
        members = subtiles.select("whole", struct(*subtiles.drop("whole").columns))
        pairs = _join_tile_members(unresolved, members).select(
            *(
                col(side).withField("node", col(f"node_{side}")).alias(side)
                for side in "ab"
            )
        )
    return edges.toDF("a", "b")


def cluster_by_distance(
    points: DataFrame,
    eps_squared: float,
    within: Sequence[str] = (),
    step: str | None = None,
) -> DataFrame:
    """Add `cluster`, the minimum id in each point's connected component of the neighbour graph.

    Points are only linked if they match on the `within` columns and their integer column `step`,
    when given, differs by at most 1. `points` is read several times and should be materialised.
    """
    keys = [*within, step] if step else list(within)
    tile = _tile_key(eps_squared, 0, keys).alias("tile")
    cells = materialise(_summarise_tiles(points, tile))
    edges = _link_cells(
        points, _pair_neighbouring_cells(cells, within, step), eps_squared, keys
    )
    labelled = cells.join(connected_components(edges), "node", "left")
    cluster_lookup = LookupTable(
        labelled.selectExpr("tile", "nvl(component, node) AS cluster"), ["tile"]
    )
    return cluster_lookup.join(points.select("*", tile)).drop("tile")


def cluster_by_density(
    points: DataFrame, eps_squared: float, min_weight: int
) -> DataFrame:
    """Run DBSCAN on points with an integer `weight` of at least 1, adding `role` and `cluster`.

    A 'core' point has a neighbourhood weight of at least `min_weight`, including its own.
    Connected core points form a cluster, labelled with their minimum id. A 'border' point takes
    the lowest cluster id among its core neighbours, and 'noise' has a null cluster. `points` is
    read several times and should be materialised.
    """
    tiled = points.withColumn("tile", _tile_key(eps_squared, 0))

    # A cell that reaches `min_weight` contains only core points, and its first `min_weight` points
    # are enough to detect that. The other cells are sparse, which bounds the join fan-out.
    cell_samples = top_k(tiled, min_weight, ["id"], within=["tile"])
    with_cell_weight = cell_samples.withColumn(
        "in_cell", F.sum("weight").over(Window.partitionBy("tile"))
    )
    sparse_cell_points = with_cell_weight.filter(col("in_cell") < min_weight).select(
        struct("id", "x", "y", "tile").alias("light")
    )
    sparse_cell_lookup = LookupTable(
        _explode_blocks(
            sparse_cell_points, "light.tile", CELL_SEARCH_RADIUS, 2 * CELL_SEARCH_RADIUS
        ),
        ["block_x", "block_y"],
    )

    def aggregate_neighbours(candidates: DataFrame, agg_expr: Column) -> DataFrame:
        with_tile = candidates.withColumns(
            {"tile": _tile_key(eps_squared, 0), "other": struct("x", "y")}
        )
        with_block = _explode_blocks(with_tile, "tile", 0, 2 * CELL_SEARCH_RADIUS)
        neighbours = sparse_cell_lookup.join(
            with_block,
            condition=expr(_within_distance_sql("light", "other", eps_squared)),
        )
        return neighbours.groupBy(col("light.id").alias("id")).agg(agg_expr)

    neighbour_weights = aggregate_neighbours(points, F.sum("weight").alias("nearby"))
    non_core_ids = neighbour_weights.filter(col("nearby") < min_weight).select(
        "id", lit(True).alias("sparse")
    )
    flagged = materialise(points.join(non_core_ids, "id", "left"))
    core_points = cluster_by_distance(flagged.filter("sparse IS NULL"), eps_squared)
    border_clusters = aggregate_neighbours(
        core_points, F.min("cluster").alias("cluster")
    )
    non_core_points = flagged.filter("sparse").join(border_clusters, "id", "left")
    role_sql = "if(sparse IS NULL, 'core', if(cluster IS NULL, 'noise', 'border'))"
    return core_points.unionByName(non_core_points).selectExpr(
        *points.columns, f"{role_sql} AS role", "cluster"
    )
