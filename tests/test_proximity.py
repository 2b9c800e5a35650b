import random

import numpy as np
import pytest

from eventatlas.operators.proximity import cluster_by_distance, cluster_by_density
from eventatlas.plans.places import event_chains, place_hotspots
from tests.support import brute
from tests.support.rows import assert_same_rows, run_sql_definition, run_sql

POINT_SCHEMA = "id long, x double, y double"


def test_density_clusters_match_brute_force(spark, any_size):
    """Include grid points spaced exactly at the distance threshold to cover the boundary case."""
    rng = random.Random(3)
    coords = {(rng.randint(-12, 12) / 4, rng.randint(-12, 12) / 4) for _ in range(150)}
    coords |= {(rng.gauss(1, 0.2), rng.gauss(-1, 0.2)) for _ in range(300)}
    coords |= {(rng.uniform(-6, 6), rng.uniform(-6, 6)) for _ in range(300)}
    points = [
        (n, x, y, rng.choice([1, 1, 1, 2, 9]))
        for n, (x, y) in enumerate(sorted(coords))
    ]
    weighted_df = spark.createDataFrame(points, f"{POINT_SCHEMA}, weight long")
    clustered_df = cluster_by_density(weighted_df, 0.25, 12)
    expected = brute.dbscan(points, 0.25, 12)
    assert {row[4] for row in expected} == {"core", "border", "noise"}
    assert_same_rows(clustered_df, expected)


@pytest.mark.parametrize("bridged", [False, True])
def test_dense_cells_near_distance_threshold_are_refined(spark, bridged):
    """Cluster two dense diagonals whose connectivity bounding boxes and extreme points cannot determine."""
    coords = [(n / 1000, 0.6 - n / 1000) for n in range(600)]
    coords += [(x + 0.715, y + 0.715) for x, y in coords]
    # Each line's extreme point towards the other line. They are at opposite ends, so far apart.
    coords += [(0.0065, 0.6065), (1.3085, 0.7085)]
    if bridged:
        coords += [(0.305, 0.305), (1.01, 1.01)]
    points = [(n, x, y) for n, (x, y) in enumerate(coords)]
    expected = brute.components(
        range(len(points)), np.argwhere(brute.build_adjacency_matrix(coords, 1.0))
    )
    assert len(set(expected.values())) == (1 if bridged else 2)
    clustered_df = cluster_by_distance(spark.createDataFrame(points, POINT_SCHEMA), 1.0)
    assert_same_rows(clustered_df.select("id", "cluster"), expected.items())


def test_place_hotspots(spark, data_dir):
    places = run_sql(
        data_dir,
        """SELECT min(event_id), actiongeo_lat, actiongeo_long, count(DISTINCT event_id)
           FROM news_events
           WHERE actiongeo_lat BETWEEN -11 AND 6 AND actiongeo_long BETWEEN 95 AND 141
           GROUP BY ALL""",
    )
    points = [tuple(place.values()) for place in places.to_pylist()]
    assert_same_rows(place_hotspots(spark, data_dir), brute.dbscan(points, 0.0025, 20))


def test_event_chains(spark, data_dir):
    events = run_sql_definition(data_dir, "best_reports")
    ids = [event["event_id"] for event in events]
    days = np.array([event["event_date"].toordinal() for event in events])
    _, codes = np.unique([event["eventcode"] for event in events], return_inverse=True)
    adjacency = brute.build_adjacency_matrix(
        [(e["actiongeo_long"], e["actiongeo_lat"]) for e in events], 0.01
    )
    adjacency &= (abs(days[:, None] - days) <= 1) & (codes[:, None] == codes)
    chain_by_event = brute.components(
        ids, [(ids[i], ids[j]) for i, j in np.argwhere(adjacency)]
    )
    dates = {}
    for event in events:
        dates.setdefault(chain_by_event[event["event_id"]], []).append(
            event["event_date"]
        )
    expected = [
        (e, c, len(dates[c]), min(dates[c]), max(dates[c]))
        for e, c in chain_by_event.items()
    ]
    assert_same_rows(event_chains(spark, data_dir), expected)
