"""Test batch job outputs, reported metrics, reruns and recovery after interruption."""

import csv
import math
from dataclasses import replace
from datetime import date

import pytest

from eventatlas.config import SNAPSHOT_SCOPE
from eventatlas.jobs import outputs, refresh
from eventatlas.jobs.clean import run_clean
from eventatlas.jobs.extract import (
    run_extract,
    run_sample,
    run_validate,
    sample_recent_events,
)
from eventatlas.jobs.index import run_index, run_trend
from eventatlas.jobs.prepare import run_prepare
from eventatlas.sources.tables import load, table_path
from tests.support.rows import (
    assert_same_rows,
    run_sql_definition,
    make_news_row,
    write_rows,
    write_tables,
)


def test_extract_returns_summary_and_overwrites_only_its_output(spark, tmp_path):
    rows = [
        make_news_row(1, sqldate=20240611),
        make_news_row(2, sqldate=20240610),
        make_news_row(3, sqldate=20270101),
    ]
    rows += [
        make_news_row(4, actiongeo_countrycode="MY", eventcode="042"),
        make_news_row(5, sqldate=20230229),
    ]
    source_path = write_rows(tmp_path / "feed.parquet", "news_events", rows)
    summary = run_extract(spark, source_path, str(tmp_path), SNAPSHOT_SCOPE)
    assert len(summary.pop("columns")) == 10
    assert summary == {
        "row_count": 2,
        "earliest": date(2024, 6, 11),
        "latest": date(2027, 1, 1),
        "span_days": 934,
    }
    run_extract(
        spark,
        source_path,
        str(tmp_path),
        replace(SNAPSHOT_SCOPE, country="MY", families=("04",)),
    )
    raw_df = spark.read.parquet(str(tmp_path / outputs.RAW_EVENTS))
    assert_same_rows(raw_df.select("event_id"), [(4,)])


def test_extract_fails_on_invalid_date_in_scope(spark, tmp_path):
    source_path = write_rows(
        tmp_path / "feed.parquet", "news_events", [make_news_row(1, sqldate=20250231)]
    )
    with pytest.raises(Exception, match="20250231 is not a yyyymmdd calendar date"):
        run_extract(spark, source_path, str(tmp_path), SNAPSHOT_SCOPE)


def test_sample_returns_rows_and_data_profile(spark, tmp_path):
    rows = [make_news_row(1, math.nan, eventcode="1823")] * 2 + [
        make_news_row(2, sqldate=20260604)
    ] * 5
    rows.append(make_news_row(3, sqldate=20260603))
    source_path = write_rows(tmp_path / "feed.parquet", "news_events", rows)
    sample_df, profile = run_sample(spark, source_path, SNAPSHOT_SCOPE)
    expected = [(1, None)] * 2 + [(2, 100.5)] * 5
    assert_same_rows(sample_df.select("event_id", "actiongeo_long"), expected)
    assert (profile["row_count"], len(profile["preview"])) == (7, 5)
    assert profile["codes"] == ["1823", "190"]
    assert profile["missing"] == dict.fromkeys(sample_df.columns, 0) | {
        "actiongeo_long": 2
    }


def test_sample_is_limited_to_500_rows(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, news_events=[make_news_row(n, sqldate=20269999) for n in range(600)]
    )
    assert sample_recent_events(spark, input_dir).distinct().count() == 500


def test_validation_accepts_or_quarantines_every_row_unchanged(
    spark, odd_dir, tmp_path
):
    counts = run_validate(
        spark, table_path(odd_dir, "news_events"), str(tmp_path), SNAPSHOT_SCOPE
    )
    accepted_df, quarantined_df = (
        spark.read.parquet(
            str(tmp_path / outputs.CHECKED_EVENTS / f"verdict={verdict}")
        )
        for verdict in counts
    )
    assert accepted_df.filter("size(reasons) = 0").count() == counts["accepted"]
    assert quarantined_df.filter("size(reasons) > 0").count() == counts["quarantined"]
    combined_df = accepted_df.union(quarantined_df).drop("reasons")
    feed_df = load(spark, odd_dir, "news_events")
    assert (
        combined_df.exceptAll(feed_df).isEmpty()
        and feed_df.exceptAll(combined_df).isEmpty()
    )


def test_clean_reports_row_count_after_each_stage(spark, odd_dir, tmp_path, any_size):
    run_extract(
        spark, table_path(odd_dir, "news_events"), str(tmp_path), SNAPSHOT_SCOPE
    )
    raw_path = str(tmp_path / outputs.RAW_EVENTS)
    boundaries_path = table_path(odd_dir, "district_boundaries")
    counts = {
        r["stage"]: r["row_count"]
        for r in run_sql_definition(odd_dir, "cleaning_stage_counts")
    }
    counts |= {"raw": counts.pop("extracted"), "row_count": counts.pop("joined")}
    del counts["source"]
    assert (
        run_clean(spark, raw_path, boundaries_path, str(tmp_path), SNAPSHOT_SCOPE.box)
        == counts
    )


def test_interrupted_refresh_resumes_with_identical_output(
    spark, odd_dir, tmp_path, monkeypatch
):
    input_paths = [
        table_path(odd_dir, name) for name in ("news_events", "district_boundaries")
    ]

    def run_stages(only=None, scope=SNAPSHOT_SCOPE):
        return list(
            refresh.run_refresh(spark, *input_paths, str(tmp_path), scope, only)
        )

    def read_published_files():
        return {
            file.name: file.read_bytes()
            for file in tmp_path.glob("dashboard/[!.]*json")
        }

    def fail_after_partial_write(*_):
        (tmp_path / outputs.WEEKLY_INDEX).write_text("made up half-written fi")
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "run_index", fail_after_partial_write)
        with pytest.raises(InterruptedError):
            run_stages()
    with pytest.raises(refresh.StageNotReady, match="needs index"):
        run_stages(only="trend")

    assert run_stages() == ["index", "trend", "prepare", "publish"]
    resumed_files = read_published_files()
    assert len(resumed_files) == 17
    assert run_stages() == list(refresh.STAGES)
    assert read_published_files() == resumed_files

    assert run_stages(only="index") == ["index"]
    with pytest.raises(refresh.StageNotReady, match="needs prepare"):
        run_stages(only="publish")
    with pytest.raises(refresh.StageNotReady, match="needs extract"):
        run_stages(only="clean", scope=replace(SNAPSHOT_SCOPE, months=3))
