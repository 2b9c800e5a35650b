"""Tests for reassigning stored events and rebasing their history after a boundary revision."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from eventatlas.jobs import outputs, revisions
from eventatlas.jobs.updates import open_clean_table
from eventatlas.plans.cleaning import load_clean_events
from eventatlas.sources.tables import table_path
from tests.support.rows import (
    assert_same_rows,
    run_sql_definition,
    make_district_row,
    make_incident_row,
    make_news_row,
    read_rows,
    rectangle,
    ring,
    write_tables,
)
from tests.test_updates import run_merge_failing_before_commit

WEEK_START = date(2026, 6, 8)
OLD_BOUNDARIES = [
    make_district_row(code, [[rectangle(100 + n, 0, 101 + n, 1)]])
    for n, code in enumerate("ABCDE")
]
NEW_BOUNDARIES = [
    make_district_row("A", [[rectangle(100, 0, 101.25, 1)]]),
    make_district_row("B", [[rectangle(101.25, 0, 102, 1)]]),
    make_district_row(
        "C", [[ring((103, 1), (102, 1), (102, 0), (102.5, 0), (103, 0))]]
    ),
    make_district_row("D", OLD_BOUNDARIES[3]["geom"], adm2_en="Renamed"),
    make_district_row("E", None),
    make_district_row("F", [[rectangle(102.75, 0.75, 103.25, 1)]]),
]


def test_boundary_change_reports_affected_district_totals(spark, tmp_path):
    longitudes = [100.5, 101.1, 101.5, 102.5, 103.5, 104.5]
    feed = [make_news_row(n, x) for n, x in enumerate(longitudes)] + [
        make_news_row(9, 101.2, nummentions=None)
    ]
    boundary_tables = {
        "district_boundaries": OLD_BOUNDARIES,
        "revised_boundaries": NEW_BOUNDARIES,
    }
    tables_dir = write_tables(tmp_path, news_events=feed, **boundary_tables)
    expected = [
        (WEEK_START, "A", "District A", "Province", 2, 0, 1, 2, 10.0, 20.0),
        (WEEK_START, "B", "District B", "Province", 0, 2, 2, 1, 20.0, 10.0),
        (WEEK_START, "D", "District D", "Province", 0, 1, 1, 0, 10.0, 0.0),
        (WEEK_START, "D", "Renamed", "Province", 1, 0, 0, 1, 0.0, 10.0),
        (WEEK_START, "E", "District E", "Province", 0, 1, 1, 0, 10.0, 0.0),
        (WEEK_START, "UNKNOWN", "Unknown", "Unknown", 1, 0, 0, 1, 0.0, 10.0),
    ]
    assert_same_rows(
        revisions.reassign_after_boundary_change(spark, tables_dir), expected
    )


def test_reassigned_table_matches_full_recompute(
    spark, sample_dir, tmp_path, monkeypatch
):
    path = str(tmp_path / "clean")
    open_clean_table(spark, path).commit(load_clean_events(spark, sample_dir))
    boundary_paths = [
        table_path(sample_dir, name)
        for name in ("district_boundaries", "revised_boundaries")
    ]
    run_merge_failing_before_commit(
        monkeypatch, lambda: revisions.run_reassign(spark, path, *boundary_paths)
    )
    assert revisions.run_reassign(spark, path, *boundary_paths)["events"] > 0
    assert revisions.run_reassign(spark, path, *boundary_paths) == {
        "version": 2,
        "events": 0,
    }
    revised_dir = write_tables(
        tmp_path,
        news_events=read_rows(sample_dir, "news_events"),
        district_boundaries=read_rows(sample_dir, "revised_boundaries"),
    )
    assert_same_rows(
        open_clean_table(spark, path).read(),
        run_sql_definition(revised_dir, "clean_events"),
    )


def test_history_is_apportioned_by_overlap_area(spark, tmp_path):
    events = [
        make_incident_row(adm2_pcode=code) for code in ("B", "B", "C", "E", "b", None)
    ]
    tables = {
        "district_events": events,
        "district_boundaries": OLD_BOUNDARIES,
        "revised_boundaries": NEW_BOUNDARIES,
    }
    tables_dir = write_tables(tmp_path, **tables)
    revisions.run_rebase(
        spark, *(table_path(tables_dir, name) for name in tables), tables_dir
    )
    expected_crosswalk = [
        ("A", "A", 1.0, 1.0, 0.0, 0.0),
        ("B", "A", 0.25, 0.25, 0.5, 5.0),
        ("B", "B", 0.75, 0.75, 1.5, 15.0),
        ("C", "C", 1.0, 1.0, 1.0, 10.0),
        ("D", "D", 1.0, 1.0, 0.0, 0.0),
        *((code, "UNKNOWN", 0.0, 1.0, 1.0, 10.0) for code in ("E", "b", "UNKNOWN")),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / outputs.CROSSWALK)), expected_crosswalk
    )
    expected_counts = {"A": 0.5, "B": 1.5, "C": 1.0, "UNKNOWN": 3.0}
    history_df = spark.read.parquet(str(tmp_path / outputs.REBASED_HISTORY))
    assert_same_rows(
        history_df,
        [(WEEK_START, code, 10 * n, n) for code, n in expected_counts.items()],
    )
