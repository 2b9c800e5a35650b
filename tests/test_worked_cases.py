"""Test queries on small inputs against hand-calculated results."""

from datetime import date, timedelta

import pytest

from eventatlas.catalog import QUERIES
from tests.support.rows import (
    LATEST_DATE,
    assert_same_rows,
    make_district_row,
    make_incident_row,
    make_news_row,
    rectangle,
    write_tables,
)

BOUNDARIES = [
    make_district_row("A", [[rectangle(100, 0, 101, 1)]]),
    make_district_row("B", None),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def days_ago(days):
    return LATEST_DATE - timedelta(days)


def make_event_row(age_days, intensity=1, code="A", **overrides):
    """Build a district event row with the given age in days and intensity."""
    score_fields = {"goldsteinscale": -0.5, "nummentions": round(2 * intensity)}
    return (
        make_incident_row(event_date=days_ago(age_days), adm2_pcode=code)
        | score_fields
        | overrides
    )


def test_old_outlier_does_not_reduce_trend_history_precision(run):
    events = [make_event_row(200, 1e16), make_event_row(40, 7), make_event_row(0, 6.5)]
    history_df = run("backfill_trend_history", district_events=events)
    expected = [
        (days_ago(11), "A", 7.0, 1, 0.0, 0, "up"),
        *((days_ago(days), "A", 0.0, 0, 7.0, 1, "down") for days in range(1, 11)),
        (LATEST_DATE, "A", 6.5, 1, 7.0, 1, "flat"),
    ]
    assert_same_rows(history_df.filter(history_df["as_of"] >= days_ago(11)), expected)


def test_reporting_gaps_require_seven_inactive_days_and_count_outage_days(run):
    events = [make_event_row(days) for days in (0, 7, 15)] + [
        make_event_row(9, adm1_en=None, nummentions=None)
    ]
    expected = [
        ("Province", days_ago(14), days_ago(8), 7, 6),
        ("Unknown", days_ago(8), LATEST_DATE, 9, 7),
    ]
    assert_same_rows(run("reporting_gaps", district_events=events), expected)


def test_rank_movers(run):
    events = [
        make_event_row(30, 9),
        make_event_row(29, 1),
        make_event_row(59, 5, "B"),
        make_event_row(0, 4, "C"),
        make_event_row(60, 99, "D"),
    ]
    expected = [
        ("A", 1.0, 9.0, 2, 1, "stayed", -1),
        ("B", 0.0, 5.0, None, 2, "left", None),
        ("C", 4.0, 0.0, 1, None, "entered", None),
    ]
    assert_same_rows(run("district_rank_movers", district_events=events), expected)


def test_top_incidents_in_rising_districts(run):
    events = [
        make_event_row(3, intensity, incident_id=n)
        for n, intensity in enumerate([1, 2, 8, 2])
    ]
    events += [
        make_event_row(30, 3),
        make_event_row(0, 5, "B"),
        make_event_row(31, 5, "B"),
    ]
    expected = [("A", 1, 2, 8.0, 0.8), ("A", 2, 1, 2.0, 0.2), ("A", 3, 3, 2.0, 0.2)]
    assert_same_rows(run("incidents_behind_rises", district_events=events), expected)


def test_district_label_audit(run):
    events = [
        make_event_row(0),
        make_event_row(1),
        make_event_row(0, code="B", adm1_en=None),
        make_event_row(0, code="Z", adm2_en="Z"),
    ]
    expected = [
        ("A", "District A", "Province", "shared_name", 2),
        *(
            ("B", "District A", None, x, 1)
            for x in ("shared_name", "other_name", "other_province")
        ),
        ("Z", "Z", "Province", "unlisted_code", 1),
    ]
    audit_df = run(
        "district_label_audit", district_events=events, district_boundaries=BOUNDARIES
    )
    assert_same_rows(audit_df, expected)


def test_deduplication_impact_and_tie_break_sensitivity(run):
    reports = [(1, 1, 50), (2, 3, 4), (3, 3, 9), (4, 3, 2)]
    feed = [
        make_news_row(n, numsources=sources, nummentions=mentions)
        for n, sources, mentions in reports
    ]
    impact_df = run(
        "deduplication_impact",
        news_events=[*feed, make_news_row(5, 101.0), make_news_row(6, 10.0)],
    )
    assert_same_rows(
        impact_df, [(date(2026, 6, 8), "19", 5, 2, 660.0, 50.0, 30.0, 100.0)]
    )


def test_outlet_concentration(run):
    urls = [
        "https://www.Big.example/a",
        "http://big.example:80",
        "https://small.example",
        None,
    ]
    feed = [
        make_news_row(n, 100.1 + n / 10, sourceurl=url) for n, url in enumerate(urls)
    ]
    result_df = run(
        "outlet_concentration", news_events=feed, district_boundaries=BOUNDARIES
    )
    assert_same_rows(result_df, [("Province", 2, "big.example", 2 / 3, 1.8)])
