"""Small standard tables of edge-case rows. All names, codes and corrupt values are synthetic."""

import math
import random
from datetime import UTC, datetime, time, timedelta

from eventatlas.functions.dates import date_to_int_key
from tests.support.archives import (
    make_archive_row,
    make_shape_record,
    make_shapefile_zip,
)
from tests.support.rows import (
    LATEST_DATE,
    make_district_row,
    make_incident_row,
    make_news_row,
    rectangle,
    ring,
)

NAN = math.nan
EDGE_CASE_NAMES = [
    "Port",
    "port",
    "Port ",
    "",
    'Old "Quay", North',
    "two\nlines",
    "Ōsa 岛",
    "a.b`c",
    "week",
]
GOLDSTEIN_SCALES = [-10.0, -10.0, -6.5, -9.0, 0.0, 2.5, None, NAN]
COUNTS = [0, 1, 1, 2, 3, 5, 8, 40, None]
EVENT_CODES = ["141", "145", "180", "1823", "190", "190", "190", "19", "010", "1", ""]


def _make_boundary_rows():
    hole = ring((100.25, 0.5), (100.5, 0.75), (100.75, 0.5), (100.5, 0.25))
    island = rectangle(100.4375, 0.4375, 100.5625, 0.5625)
    enclave = rectangle(101.25, 0.25, 101.75, 0.75)
    shapes = {
        "A": [[rectangle(100, 0, 101, 1), hole], [island]],
        "B": [[rectangle(101, 0, 102, 1)[::-1], enclave]],
        "b": [[enclave]],
        "C": [[ring((100, 1), (101, 1), (100, 2))]],
        "D": [[rectangle(101.625, 0.625, 102.5, 1.5)]],
        "E": [[rectangle(102.125, 1.125, 102.375, 1.375)]],
        "F": None,
        "UNKNOWN": [[rectangle(95, -11, 96, -10)]],
    }
    return [
        make_district_row(
            code,
            geom,
            adm2_en=EDGE_CASE_NAMES[n],
            adm1_en=EDGE_CASE_NAMES[-n],
            adm1_pcode=f"P{n // 2}",
        )
        for n, (code, geom) in enumerate(shapes.items())
    ]


def _random_dates(rng):
    """Return a random event date, skewed towards recent days, and an arrival time usually near midnight."""
    event_date = LATEST_DATE - timedelta(
        rng.choice([rng.randrange(70), rng.randrange(84, 770)])
    )
    delay = timedelta(
        days=rng.choice([0, 0, 1, 7, 8, 200]), minutes=rng.choice([-1, 0, 700])
    )
    return event_date, datetime.combine(event_date, time(), UTC) + delay


def _make_news_rows(rng):
    edge_case_coords = [
        (None, 1.0),
        (100.5, NAN),
        (0.0, -0.0),
        (-0.0, 0.0),
        (0.5, 100.5),
        (141.0, 6.0),
    ]
    edge_case_coords += [
        (95.0, -11.0),
        (141.01, 6.0),
        (1e12, -1e12),
        (10.5, 10.5),
        (11.5, 10.25),
    ]
    rows = []
    for event_id in range(-50, 850):
        x = 100 + rng.randrange(-1, 11) / 4
        y = rng.randrange(-1, 12) / 8
        if rng.random() < 0.15:
            x, y = rng.choice(edge_case_coords)
        event_date, added_at = _random_dates(rng)
        row = make_news_row(
            event_id,
            x,
            y,
            sqldate=rng.choice(
                [date_to_int_key(event_date)] * 30
                + [0, 202403, 20230229, 19250101, -20240101]
            ),
            eventcode=rng.choice([*EVENT_CODES, None, " 190", "190\n"]),
            actiongeo_fullname=rng.choice([*EDGE_CASE_NAMES, None]),
            actiongeo_countrycode=rng.choice(
                ["ID"] * 12 + ["id", "ID ", "", "MY", None]
            ),
            goldsteinscale=rng.choice(GOLDSTEIN_SCALES),
            nummentions=rng.choice(COUNTS),
            numsources=rng.choice([1, 1, 2, None]),
            numarticles=rng.choice(COUNTS),
            avgtone=rng.choice([1.5, NAN, None]),
            sourceurl=rng.choice(["", None, f"https://news.example/{event_id % 90}"]),
            added_at=added_at,
        )
        if rows and rng.random() < 0.3:
            key_columns = ("sqldate", "eventcode", "actiongeo_lat", "actiongeo_long")
            row |= {name: rows[-1][name] for name in key_columns}
        rows += [row] * rng.choice([1, 1, 1, 1, 2])
    rng.shuffle(rows)
    return [*rows, make_news_row(900, sqldate=20251301, actiongeo_countrycode="MY")]


def _make_incident_rows(rng):
    districts = _make_boundary_rows()
    rows = []
    for _ in range(900):
        event_date, added_at = _random_dates(rng)
        district = {
            name: value
            for name, value in rng.choice(districts).items()
            if name != "geom"
        }
        district |= {name: None for name in district if rng.random() < 0.1}
        row = make_incident_row(
            rng.randrange(700),
            event_date=event_date,
            eventcode=rng.choice(EVENT_CODES),
            goldsteinscale=(
                None if district["adm2_pcode"] == "E" else rng.choice(GOLDSTEIN_SCALES)
            ),
            nummentions=rng.choice(COUNTS),
            added_at=added_at,
            **district,
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 2])
    return rows


def _make_archive_rows():
    west = [rectangle(10, 10, 11, 11)]
    east = [rectangle(11, 10, 12, 11)]
    return [
        make_archive_row(
            1,
            make_shapefile_zip(
                [make_shape_record("W", west), make_shape_record("E", east)]
            ),
        ),
        make_archive_row(
            2,
            make_shapefile_zip(
                [make_shape_record("W", west, "Ōsa 岛"), make_shape_record("", [])]
            ),
            year=2024,
        ),
        make_archive_row(3, None, year=2025),
    ]


def make_edge_case_tables():
    rng = random.Random(7)
    return {
        "news_events": _make_news_rows(rng),
        "district_events": _make_incident_rows(rng),
        "district_boundaries": _make_boundary_rows(),
        "boundary_archives": _make_archive_rows(),
    }
