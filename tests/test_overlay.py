"""Test edge intersections, sliver overlaps, unions and intersection areas against known results."""

import json
import math
import random
from itertools import pairwise, product

from eventatlas.jobs import outputs
from eventatlas.jobs.provinces import province_outlines, run_provinces
from eventatlas.operators.edges import EDGES_CROSS, find_intersecting_edges
from eventatlas.operators.overlay import compute_intersection_area
from eventatlas.plans.districts import find_overlaps
from eventatlas.sources.tables import table_path
from tests.support import brute
from tests.support.rows import (
    assert_same_rows,
    make_district_row,
    make_dataframe,
    read_rows,
    rectangle,
    ring,
    write_tables,
)

SHAPE_SCHEMA = "label string, geom array<array<array<array<double>>>>"


def test_overlaps_include_slivers_but_not_shared_borders_or_gaps(spark):
    min_x_by_pcode = {"sliver": 101 - 5e-13, "border": 101, "gap": 101 + 5e-13}
    boundaries = [make_district_row("A", [[rectangle(100, 0, 101, 6)]])]
    boundaries += [
        make_district_row(pcode, [[rectangle(min_x, 2 * n, 102, 2 * n + 1)]])
        for n, (pcode, min_x) in enumerate(min_x_by_pcode.items())
    ]
    empty_points_df = spark.createDataFrame([], "x double, y double, events long")
    result_df = find_overlaps(
        make_dataframe(spark, "district_boundaries", boundaries), empty_points_df
    )
    assert_same_rows(result_df, [("A", "sliver", 0)])


def test_mixed_edge_lengths_avoid_quadratic_self_join(spark):
    short_edges_df = spark.range(100_000).selectExpr(
        "1 AS record",
        "id * 1e-6 AS x1",
        "x1 AS y1",
        "(id + 1) * 1e-6 AS x2",
        "x2 AS y2",
    )
    long_edges = [(1, -5.0, y, 5.0, y) for y in (0.0500005, 1.0, 2.0, 3.0)]
    edges_df = short_edges_df.union(spark.createDataFrame(long_edges))
    assert find_intersecting_edges(edges_df, "true", ["record"]).count() < 20 * 100_000
    assert (
        find_intersecting_edges(edges_df, EDGES_CROSS, ["record"]).distinct().count()
        == 2
    )


def test_intersection_area_of_crossing_nested_touching_and_near_identical_shapes(spark):
    left_rows = [("frame", [[rectangle(0, 0, 4, 4), rectangle(1, 1, 3, 3)]])]
    cases = {
        "same": ([[rectangle(0, 0, 4, 4)[::-1], rectangle(1, 1, 3, 3)]], 12.0),
        "nearly": ([[ring((0, 1e-15), (4, -1e-15), (4, 4), (0, 4))]], 12.0),
        "filling": ([[rectangle(1, 1, 3, 3)]], 0.0),
        "diamond": ([[ring((2, 0), (4, 2), (2, 4), (0, 2))]], 4.0),
        "wedge": ([[ring((-1, 0), (5, 0), (5, 3))]], 5.0),
        "islands": ([[rectangle(-1, -1, 0.5, 0.5)], [rectangle(2, 2, 9, 2.5)]], 0.75),
    }
    right_df = spark.createDataFrame(
        [(name, geom) for name, (geom, _) in cases.items()], SHAPE_SCHEMA
    )
    pairs_df = right_df.selectExpr("'frame' AS a", "label AS b")
    result_df = compute_intersection_area(
        pairs_df, spark.createDataFrame(left_rows, SHAPE_SCHEMA), right_df
    )
    assert_same_rows(
        result_df, [("frame", name, area) for name, (_, area) in cases.items()]
    )


def test_union_removes_filled_holes_and_keeps_corner_touching_polygons_separate(
    spark, tmp_path
):
    def make_unit_squares(*origins):
        return [[[rectangle(x, y, x + 1, y + 1)]] for x, y in origins]

    perimeter_origins = [
        origin for origin in product(range(3), repeat=2) if origin != (1, 1)
    ]
    provinces = {
        "filled": [
            [[rectangle(0, 0, 3, 3), rectangle(1, 1, 2, 2)]],
            *make_unit_squares((1, 1)),
        ],
        "enclosing": make_unit_squares(*perimeter_origins),
        "pinched": make_unit_squares(*perimeter_origins[1:]),
        "chequered": make_unit_squares((0, 1), (1, 0), (1, 2), (2, 1)),
        "crossing": [[[rectangle(0, 1, 3, 2)]], [[rectangle(1, 0, 2, 3)[::-1]]], None],
        "nested": [
            [[rectangle(0, 0, 3, 3)]],
            *make_unit_squares((1, 1), (0, 0), (0, 0), (3, 1)),
        ],
        "undrawn": [None],
    }
    boundaries = [
        make_district_row(
            f"{pcode}{n}", geom, adm1_pcode=pcode, adm1_en=f"Name {9 - n}"
        )
        for pcode, shapes in provinces.items()
        for n, geom in enumerate(shapes)
    ]
    result_df = province_outlines(
        spark, write_tables(tmp_path, district_boundaries=boundaries)
    )
    expected = [
        ("filled", "Name 8", 2, 1, 0, 9.0, 12.0),
        ("enclosing", "Name 2", 8, 1, 1, 8.0, 16.0),
        ("pinched", "Name 3", 7, 1, 1, 7.0, 16.0),
        ("chequered", "Name 6", 4, 4, 0, 4.0, 16.0),
        ("crossing", "Name 7", 3, 1, 0, 5.0, 12.0),
        ("nested", "Name 5", 5, 1, 0, 10.0, 14.0),
        ("undrawn", "Name 9", 1, 0, 0, 0.0, 0.0),
    ]
    assert_same_rows(result_df.drop("geom"), expected)


def test_province_map_matches_union_of_districts(spark, sample_dir, tmp_path):
    run_provinces(spark, table_path(sample_dir, "district_boundaries"), str(tmp_path))
    features = json.loads((tmp_path / outputs.PROVINCE_MAP).read_text("utf-8"))[
        "features"
    ]
    districts = read_rows(sample_dir, "district_boundaries")
    rng = random.Random(5)
    assert len(features) == len({row["adm1_pcode"] for row in districts})
    for feature in features:
        geometry, pcode = feature["geometry"], feature["properties"]["pcode"]
        district_geoms = [
            row["geom"]
            for row in districts
            if row["adm1_pcode"] == pcode and row["geom"]
        ]
        if not district_geoms:
            assert geometry is None
            continue
        union = geometry["coordinates"]
        union = [union] if geometry["type"] == "Polygon" else union
        for points in (points for polygon in union for points in polygon):
            assert (
                points[0] == points[-1]
                and len(set(map(tuple, points))) == len(points) - 1 >= 3
            )
        for district_geom in rng.sample(district_geoms, min(len(district_geoms), 8)):
            start, end = rng.choice(list(pairwise(district_geom[0][0])))
            x, y = (value + rng.gauss(0, math.dist(start, end)) for value in start)
            assert brute.contains(union, x, y) == any(
                brute.contains(geom, x, y) for geom in district_geoms
            )
