import math
import random
from datetime import timedelta

import numpy as np
import pytest

from eventatlas.models.alerts import _sample_hypergeometric, space_time_alerts
from tests.support.rows import (
    LATEST_DATE,
    assert_same_rows,
    make_district_row,
    make_incident_row,
    rectangle,
    write_tables,
)

NUM_DISTRICTS = 12


def get_candidate_clusters(district_indices, ages):
    """Return every zone and time window with more events than expected, highest score first.

    Assumes the districts are arranged in a line.
    """
    candidates, total = [], len(district_indices)
    in_window = ages[:, None] < np.arange(1, 31)
    for centre, radius in np.ndindex(NUM_DISTRICTS, 4):
        in_zone = abs(district_indices - centre) <= radius
        expected_counts = in_zone.sum() * in_window.sum(axis=0) / total
        observed_counts = in_window[in_zone].sum(axis=0)
        for days, observed, expected in zip(
            range(1, 31),
            observed_counts.tolist(),
            expected_counts.tolist(),
            strict=True,
        ):
            if observed > expected:
                outside = total - observed
                score = observed * math.log(observed / expected) + outside * math.log(
                    outside / (total - expected)
                )
                candidates.append((-score, radius, days, centre, observed, expected))
    return sorted(candidates)


def test_alerts_and_p_values_match_brute_force_scan(spark, tmp_path):
    rng = random.Random(6)
    rows = [(rng.randrange(NUM_DISTRICTS), rng.randrange(200)) for _ in range(300)]
    rows += [(rng.choice([3, 4, 5]), rng.randrange(4)) for _ in range(8)] + [(4, 0)]
    events = [
        make_incident_row(adm2_pcode=f"{n:02}", event_date=LATEST_DATE - timedelta(age))
        for n, age in rows
    ]
    events.append(
        make_incident_row(adm2_pcode="unlisted", event_date=LATEST_DATE + timedelta(9))
    )
    boundaries = [
        make_district_row(f"{n:02}", [[rectangle(n, 0, n + 1, 1)]])
        for n in range(NUM_DISTRICTS)
    ]
    input_dir = write_tables(
        tmp_path, district_events=events, district_boundaries=boundaries
    )

    district_indices, ages = np.array(rows).T
    expected_rows = []
    for neg_score, radius, days, centre, observed, expected in get_candidate_clusters(
        district_indices, ages
    ):
        if -neg_score > 1 and all(
            abs(centre - int(row[1])) > radius + row[2] for row in expected_rows
        ):
            expected_rows.append(
                (
                    len(expected_rows) + 1,
                    f"{centre:02}",
                    radius,
                    days,
                    observed,
                    expected,
                    -neg_score,
                )
            )
    alerts_df = space_time_alerts(spark, input_dir)
    assert_same_rows(alerts_df.drop("p_value"), expected_rows)

    np_rng = np.random.default_rng(1)
    max_scores = np.array(
        [
            -get_candidate_clusters(district_indices, np_rng.permutation(ages))[0][0]
            for _ in range(600)
        ]
    )
    for alert in alerts_df.collect():
        expected_p_value = (max_scores >= alert["score"] - 1e-9).mean()
        assert alert["p_value"] == pytest.approx(expected_p_value, abs=0.07)


def test_hypergeometric_sampling_is_exact_beyond_a_billion_items():
    rng = np.random.default_rng(2)
    samples = np.array(
        [_sample_hypergeometric(np.array([5, 0, 15]), 10, rng) for _ in range(4000)]
    )
    assert (samples.sum(axis=1) == 10).all() and not samples[:, 1].any()
    assert samples[:, 0].var() == pytest.approx(10 * 0.25 * 0.75 * 10 / 19, rel=0.1)
    assert (
        _sample_hypergeometric(np.array([3 * 10**11, 10**11]), 10**10, rng).sum()
        == 10**10
    )
