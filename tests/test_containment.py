import math
import random

import pytest

from eventatlas.operators.containment import ShapeIndex
from eventatlas.operators.lookup import BROADCAST_LIMIT_KEY
from tests.support import brute
from tests.support.rows import assert_same_rows, rectangle, ring

SHAPE_SCHEMA = "name string, geom array<array<array<array<double>>>>"
POINT_SCHEMA = "x double, y double"


def assert_locates_points(spark, shapes, points, cell_size):
    index = ShapeIndex(
        spark.createDataFrame(list(shapes.items()), SHAPE_SCHEMA), cell_size
    )
    expected = [
        (x, y, name)
        for x, y in points
        for name in [
            name for name, geom in shapes.items() if brute.contains(geom, x, y)
        ]
        or [None]
    ]
    assert_same_rows(
        index.locate(spark.createDataFrame(points, POINT_SCHEMA), "x", "y"), expected
    )


def make_grid_points(low, high, step):
    values = [low + n * step for n in range(int((high - low) / step) + 1)]
    return [(x, y) for x in values for y in values]


@pytest.mark.parametrize("cell_size", [0.25, 0.3, 1, 64])
def test_self_intersecting_rings_match_brute_force_for_any_cell_size(spark, cell_size):
    """Vertices and points share a grid, so many points lie on an edge or at the same y as a vertex."""
    rng = random.Random(cell_size)

    def make_random_ring():
        return ring(*((rng.randint(-4, 4), rng.randint(-4, 4)) for _ in range(7)))

    shapes = {
        f"shape {n}": [[make_random_ring(), make_random_ring()], [make_random_ring()]]
        for n in range(6)
    }
    assert_locates_points(spark, shapes, make_grid_points(-4.5, 4.5, 0.25), cell_size)


def test_holes_islands_borders_and_overlaps(spark, any_size):
    shapes = {
        "lakeland": [
            [rectangle(0, 0, 4, 4), rectangle(1, 1, 3, 3)],
            [rectangle(1.5, 1.5, 2.5, 2.5)],
        ],
        "neighbour": [[rectangle(4, 0, 6, 4)[::-1]]],
        "overlapping": [[rectangle(3, 3, 5, 5)]],
        "shapeless": None,
        "empty": [],
    }
    assert_locates_points(
        spark, shapes, make_grid_points(-0.5, 6.5, 0.5) + [(3.5, 3.5)] * 200, 1
    )


def test_joins_many_distinct_points_to_broadcast_index(spark, configure):
    configure({BROADCAST_LIMIT_KEY: "20000"})
    shapes = {"wedge": [[ring((0, 0), (4, 1), (1, 4))]]}
    assert_locates_points(spark, shapes, make_grid_points(-1, 5, 0.125), 1)


def test_high_vertex_count_ring_is_split_into_strips_losslessly(spark):
    angles = [2 * math.pi * n / 1500 for n in range(1500)]
    radii = [0.3 + 0.02 * math.sin(25 * angle) for angle in angles]
    shell = ring(
        *(
            (r * math.cos(t), r * math.sin(t))
            for r, t in zip(radii, angles, strict=True)
        )
    )
    boundary_points = [tuple(point) for point in shell[::50]]
    assert_locates_points(
        spark,
        {"island": [[shell]]},
        make_grid_points(-0.375, 0.375, 1 / 32) + boundary_points,
        0.25,
    )


def test_locates_out_of_range_coordinates_exactly_and_efficiently(spark):
    shapes = {"in metres": [[rectangle(4e5, 9e6, 8e5, 1e7)]]}
    assert_locates_points(
        spark, shapes, [(5e5, 9.5e6), (3e5, 9.5e6), (1e300, 1e300), (0.0, 0.0)], 0.25
    )


def test_missing_coordinates_match_nothing_and_open_rings_are_closed(spark):
    shapes_df = spark.createDataFrame(
        [("open", [[rectangle(350, 350, 999, 999)[:-1]]])], SHAPE_SCHEMA
    )
    points = [
        (1, 400.0, 400.0),
        (2, math.nan, 400.0),
        (3, 400.0, None),
        (4, 400.0, math.nan),
    ]
    points_df = spark.createDataFrame(points, f"id int, {POINT_SCHEMA}")
    located_df = ShapeIndex(shapes_df).locate(points_df, "x", "y")
    assert_same_rows(
        located_df.select("id", "name"), [(1, "open"), (2, None), (3, None), (4, None)]
    )


def test_shapes_with_duplicate_labels_each_match(spark):
    shapes_df = spark.createDataFrame(
        [("twin", [[rectangle(0, 0, 1, 1)]])] * 2, SHAPE_SCHEMA
    )
    located_df = ShapeIndex(shapes_df).locate(
        spark.createDataFrame([(0.5, 0.5)], POINT_SCHEMA), "x", "y"
    )
    assert_same_rows(located_df, [(0.5, 0.5, "twin")] * 2)
