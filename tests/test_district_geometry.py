"""Test nearest-district search, overlaps and simplification against brute-force results."""

import math
import random
from itertools import combinations

import numpy as np

from eventatlas.operators.nearest import find_nearest_shape
from eventatlas.operators.simplify import simplify_shapes
from eventatlas.plans.audits import coordinate_repairs
from eventatlas.plans.districts import (
    find_overlaps,
    overlapping_districts,
    simplification_reassignments,
    simplify_boundaries,
)
from eventatlas.plans.places import nearest_district_for_unmatched
from tests.support import brute
from tests.support.rows import (
    assert_same_rows,
    run_sql_definition,
    make_district_row,
    make_dataframe,
    make_news_row,
    read_rows,
    rectangle,
    ring,
    write_tables,
)


def make_nearest_finder(boundaries):
    edges_by_pcode = {
        row["adm2_pcode"]: brute.get_edges(row["geom"]) for row in boundaries
    }
    edges = np.concatenate(list(edges_by_pcode.values()))
    edge_pcodes = np.repeat(
        list(edges_by_pcode), [len(outline) for outline in edges_by_pcode.values()]
    )

    def find_nearest(x, y):
        distances = brute.point_edge_distances(edges, x, y)
        return str(min(edge_pcodes[distances <= distances.min() + 1e-9])), float(
            distances.min()
        )

    return find_nearest


def make_wavy_ring(x, y, radius, amplitude, rng, num_points=200):
    angles = [2 * math.pi * n / num_points for n in range(num_points)]
    start = rng.randrange(num_points)
    polar_coords = [
        (radius + amplitude * math.sin(9 * t), t)
        for t in angles[start:] + angles[:start]
    ]
    return ring(*((x + r * math.cos(t), y + r * math.sin(t)) for r, t in polar_coords))


def collect_simplified_shapes(spark, data_dir):
    """Collect the rings from `simplify_boundaries` into one multipolygon per district."""
    shapes = {}
    for row in sorted(simplify_boundaries(spark, data_dir).collect()):
        polygons = shapes.setdefault(row.adm2_pcode, [])
        if row.ring_no == 1:
            polygons.append([])
        polygons[-1].append(row.ring)
        assert (row.polygon_no, row.ring_no) == (len(polygons), len(polygons[-1]))
        assert len(row.ring) == row.vertices_after <= row.vertices_before
    return shapes


def test_finds_nearest_shape_at_any_distance(spark, any_size):
    rng = random.Random(5)
    boundaries = [
        make_district_row(
            f"{n}",
            [[make_wavy_ring(rng.uniform(-9, 9), rng.uniform(-9, 9), 1, 0.2, rng)]],
        )
        for n in range(8)
    ]
    boundaries.append(make_district_row("W", [[rectangle(20, 0, 21, 40)]]))
    boundaries.append(make_district_row("E", [[rectangle(23, 0, 24, 40)]]))
    points = [
        (rng.gauss(0, sigma), rng.gauss(0, sigma))
        for sigma in (3, 10, 90)
        for _ in range(60)
    ]
    points += [(22.0, 20.0), (21.0, 40.0), (-180.0, -90.0), (5000.0, -7000.0)]
    result_df = find_nearest_shape(
        spark.createDataFrame(points, "x double, y double"),
        make_dataframe(spark, "district_boundaries", boundaries),
        "adm2_pcode",
    )
    find_nearest = make_nearest_finder(boundaries)
    assert find_nearest(22.0, 20.0) == ("E", 1.0)
    assert_same_rows(result_df, [(x, y, *find_nearest(x, y)) for x, y in points])


def test_nearest_district_for_unmatched(spark, data_dir):
    matches = run_sql_definition(data_dir, "place_districts")
    matched_places = {(row["actiongeo_lat"], row["actiongeo_long"]) for row in matches}
    unmatched_ids = {}
    for row in run_sql_definition(data_dir, "feed_rows"):
        place = (row["actiongeo_lat"], row["actiongeo_long"])
        if row["in_box"] and place not in matched_places:
            unmatched_ids.setdefault(place, set()).add(row["event_id"])
    find_nearest = make_nearest_finder(read_rows(data_dir, "district_boundaries"))
    expected = [
        (y, x, len(ids), *find_nearest(x, y)) for (y, x), ids in unmatched_ids.items()
    ]
    assert_same_rows(
        nearest_district_for_unmatched(spark, data_dir), expected, tolerance=5.1e-9
    )


def test_overlaps_match_exact_scanline_reference(spark):
    """Use a coarse grid so that shapes often touch, share partial edges and meet at vertices."""
    rng = random.Random(11)
    shapes = [
        [[rectangle(0, 0, 6, 6), rectangle(2, 2, 4, 4)]],
        [[rectangle(2, 2, 4, 4)]],
        [[rectangle(2, 2, 4, 4)[::-1]]],
        [[ring((3, 2), (4, 3), (3, 4), (2, 3))]],
        [[rectangle(10, 2, 16, 2.25)]],
        [[rectangle(12, 0, 12.25, 6)]],
    ]
    while len(shapes) < 40:
        (ax, ay), (bx, by), (cx, cy) = vertices = [
            divmod(rng.randrange(49), 7) for _ in range(3)
        ]
        if 0 < abs((bx - ax) * (cy - ay) - (by - ay) * (cx - ax)) < 9:
            shapes.append([[ring(*vertices)]])
    boundaries = [make_district_row(f"{n:02}", geom) for n, geom in enumerate(shapes)]
    expected = [
        (a["adm2_pcode"], b["adm2_pcode"], 0)
        for a, b in combinations(boundaries, 2)
        if brute.shapes_overlap(a["geom"], b["geom"])
    ]
    empty_points_df = spark.createDataFrame([], "x double, y double, events long")
    result_df = find_overlaps(
        make_dataframe(spark, "district_boundaries", boundaries), empty_points_df
    )
    assert_same_rows(result_df, expected)


def test_overlapping_districts_counts_shared_events(spark, data_dir):
    pcodes_by_event, shared_counts = {}, {}
    for row in run_sql_definition(data_dir, "spatial_join_within"):
        pcodes_by_event.setdefault(row["event_id"], set()).add(row["adm2_pcode"])
    for pcodes in pcodes_by_event.values():
        for pair in combinations(sorted(pcodes), 2):
            shared_counts[pair] = shared_counts.get(pair, 0) + 1
    result_df = overlapping_districts(spark, data_dir).filter("shared_events > 0")
    assert_same_rows(
        result_df, [(*pair, count) for pair, count in shared_counts.items()]
    )


def test_simplified_districts_are_valid_with_bounded_vertex_count(spark, data_dir):
    boundaries = read_rows(data_dir, "district_boundaries")
    originals = {row["adm2_pcode"]: row["geom"] for row in boundaries if row["geom"]}
    simplified = collect_simplified_shapes(spark, data_dir)
    assert simplified.keys() == originals.keys()
    for pcode, original in originals.items():
        brute.assert_valid_simplification(original, simplified[pcode], 0.01)
    rings = [
        points for geom in originals.values() for polygon in geom for points in polygon
    ]
    baseline_vertex_count = sum(
        max(4, brute.douglas_peucker_size(points, 0.01)) for points in rings
    )
    assert (
        sum(len(r) for g in simplified.values() for p in g for r in p)
        <= 1.5 * baseline_vertex_count
    )


def test_simplification_preserves_topology_of_closely_spaced_rings(spark):
    rng = random.Random(2)
    shapes = [
        [
            [
                make_wavy_ring(0, 0, radius, radius / 9, rng),
                make_wavy_ring(0, 0, radius * 0.97, radius / 9, rng),
            ]
        ]
        for radius in (0.0001, 0.004, 0.02, 0.1, 0.3)
    ]
    protruding_ring = ring(
        (0, 0), (0, 1), (0.4, 1), (0.5, 1.009), (0.6, 1), (1, 1), (1, 0)
    )
    notched_ring = ring(
        (0, 0), (0, 1), (0.4, 1), (0.5, 0.991), (0.6, 1), (1, 1), (1, 0)
    )
    shapes.append([[protruding_ring, rectangle(0.499, 1.001, 0.501, 1.003)]])
    shapes.append([[notched_ring], [rectangle(0.499, 0.996, 0.501, 0.998)]])
    boundaries = [
        make_district_row(f"{n}", geom) for n, geom in enumerate([*shapes, None, []])
    ]
    simplified_df = simplify_shapes(
        make_dataframe(spark, "district_boundaries", boundaries).coalesce(1), 0.01
    )
    *simplified, null_geom, empty_geom = [
        row.geom for row in simplified_df.orderBy("adm2_pcode").collect()
    ]
    assert (null_geom, empty_geom) == (None, [])
    for original, result in zip(shapes, simplified, strict=True):
        brute.assert_valid_simplification(original, result, 0.01)


def test_simplification_keeps_only_vertices_beyond_tolerance(spark):
    def make_bulging_square(offset):
        vertices = [
            (0, 0),
            (-offset, 0.5),
            (0, 1),
            (0.5, 1 + offset),
            (1, 1),
            (1 + offset, 0.5),
            (1, 0),
        ]
        return make_district_row(f"{offset}", [[ring(*vertices, (0.5, -offset))]])

    squares_df = make_dataframe(
        spark,
        "district_boundaries",
        [make_bulging_square(0.005), make_bulging_square(0.05)],
    )
    vertex_counts_df = simplify_shapes(squares_df, 0.01).selectExpr(
        "adm2_pcode", "size(geom[0][0])"
    )
    assert_same_rows(vertex_counts_df, [("0.005", 5), ("0.05", 9)])


def test_simplification_reassignments(spark, sample_dir, tmp_path):
    boundaries = [
        make_district_row(pcode, geom)
        for pcode, geom in collect_simplified_shapes(spark, sample_dir).items()
    ]
    feed_rows = read_rows(sample_dir, "news_events")
    simplified_dir = write_tables(
        tmp_path, news_events=feed_rows, district_boundaries=boundaries
    )

    def get_districts_by_event(input_dir):
        pcodes_by_event = {}
        for row in run_sql_definition(input_dir, "clean_events"):
            pcodes_by_event.setdefault(row["event_id"], []).append(
                row["adm2_pcode"] or ""
            )
        return {
            event_id: ",".join(sorted(pcodes)) or None
            for event_id, pcodes in pcodes_by_event.items()
        }

    before = get_districts_by_event(sample_dir)
    after = get_districts_by_event(simplified_dir)
    expected = [
        (
            event_id,
            pcodes,
            after[event_id],
            "lost" if not after[event_id] else "moved" if pcodes else "gained",
        )
        for event_id, pcodes in before.items()
        if pcodes != after[event_id]
    ]
    assert expected
    result_df = simplification_reassignments(spark, sample_dir)
    assert_same_rows(
        result_df.select("event_id", "counted_in", "shown_in", "effect"), expected
    )


def test_repairs_swapped_and_sign_flipped_coordinates(spark, tmp_path):
    repairable_rows = [
        make_news_row(1, -8.5, 100.5),
        make_news_row(2, 100.5, 8.5),
        make_news_row(3, -100.5, -8.5),
    ]
    repairable_rows += [make_news_row(4, -100.5, 8.5, actiongeo_fullname=None)] * 2
    other_rows = [
        make_news_row(5, 100.5, -8.5),
        make_news_row(6, 0.0, 0.0),
        make_news_row(7, math.nan, 8.5),
        make_news_row(8, 100.0, 8.5),
    ]
    boundaries = [make_district_row("A", [[rectangle(100, -9, 101, -8)]])]
    input_dir = write_tables(
        tmp_path,
        news_events=repairable_rows + other_rows,
        district_boundaries=boundaries,
    )
    error_types = {
        1: "swapped",
        2: "latitude_sign",
        3: "longitude_sign",
        4: "both_signs",
    }
    expected = [
        (event_id, error_type, -8.5, 100.5, "A", event_id != 4)
        for event_id, error_type in error_types.items()
    ]
    assert_same_rows(coordinate_repairs(spark, input_dir), expected)
