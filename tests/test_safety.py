"""Tests that invalid input, reruns and restarts do not cause data loss."""

import csv
from dataclasses import replace
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest

from eventatlas import config
from eventatlas.config import SNAPSHOT_SCOPE, Scope
from eventatlas.jobs import outputs, refresh
from eventatlas.jobs.boundaries import run_ingest
from eventatlas.jobs.clean import run_clean
from eventatlas.jobs.extract import run_extract
from eventatlas.sources import schemas
from eventatlas.sources.csv_files import write_csv
from eventatlas.sources.tables import SchemaMismatchError, read_table
from tests.support.archives import make_shape_record, make_shapefile_zip
from tests.support.rows import (
    assert_same_rows,
    make_dataframe,
    make_news_row,
    rectangle,
    write_rows,
)


@pytest.fixture
def raw(spark, tmp_path):
    """Create a raw table with one event and return its path."""
    source = write_rows(tmp_path / "feed.parquet", "news_events", [make_news_row(1)])
    run_extract(spark, source, str(tmp_path), SNAPSHOT_SCOPE)
    return str(tmp_path / outputs.RAW_EVENTS)


def test_failed_extract_preserves_previous_output(spark, tmp_path, raw):
    source = write_rows(
        tmp_path / "bad.parquet", "news_events", [make_news_row(2, sqldate=20250231)]
    )
    with pytest.raises(Exception, match="20250231"):
        run_extract(spark, source, str(tmp_path), SNAPSHOT_SCOPE)
    assert_same_rows(
        spark.read.parquet(raw).select("event_id", "event_month"), [(1, 202606)]
    )
    assert not list(tmp_path.glob("_staging*"))


@pytest.mark.parametrize("column", ["actiongeo_countrycode", "event_id"])
def test_missing_column_is_reported_before_overwrite(spark, tmp_path, raw, column):
    renamed_df = make_dataframe(
        spark, "news_events", [make_news_row(2)]
    ).withColumnRenamed(column, "other")
    renamed_df.write.parquet(str(tmp_path / "renamed"))
    with pytest.raises(SchemaMismatchError, match=column):
        run_extract(spark, str(tmp_path / "renamed"), str(tmp_path), SNAPSHOT_SCOPE)
    assert read_table(spark, raw, schemas.RAW_EVENTS).count() == 1


def test_incomplete_output_folder_is_not_read_as_empty_table(spark, tmp_path):
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        read_table(spark, str(tmp_path), schemas.RAW_EVENTS)


def test_failed_csv_write_preserves_previous_file(spark, tmp_path):
    path = tmp_path / "table.csv"
    write_csv(spark.range(2), str(path))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_csv(spark.range(2).selectExpr("1 / id AS id"), str(path))
    assert list(csv.reader(path.read_text().splitlines())) == [["id"], ["0"], ["1"]]


def test_multiple_boundary_releases_do_not_duplicate_clean_rows(spark, tmp_path, raw):
    zip_dir = tmp_path / "zips"
    output_dir = str(tmp_path)
    zip_dir.mkdir()
    for year in ("2023", "2024"):
        release = make_shapefile_zip(
            [make_shape_record(year, [rectangle(100, 0, 101, 1)])]
        )
        (zip_dir / f"T_{year}0101.zip").write_bytes(release)
    run_ingest(spark, str(zip_dir), output_dir, "*_adm2.shp")
    boundary_sources = [
        (tmp_path / outputs.BOUNDARIES, None),
        (zip_dir / "T_20240101.zip", "*_adm2.shp"),
    ]
    for boundaries_path, layer in boundary_sources:
        run_clean(
            spark, raw, str(boundaries_path), output_dir, SNAPSHOT_SCOPE.box, layer
        )
        clean_df = spark.read.parquet(str(tmp_path / outputs.CLEAN_EVENTS))
        assert_same_rows(
            clean_df.select("adm2_pcode", "event_month"), [("2024", 202606)]
        )
    with pytest.raises(ValueError, match="no usable layer"):
        run_clean(
            spark, raw, str(zip_dir), output_dir, SNAPSHOT_SCOPE.box, "*_misspelt.shp"
        )


def test_refresh_resumed_after_midnight_keeps_run_date(spark, tmp_path, monkeypatch):
    completed_stages, failing_stages = [], {"index"}

    def fake_stage_jobs(spark, source, boundaries, output, scope, *_):
        def run_stage(stage):
            if stage in failing_stages:
                raise InterruptedError
            completed_stages.append((stage, scope.today.day))

        return {stage: lambda stage=stage: run_stage(stage) for stage in refresh.STAGES}

    def run_refresh_on(day, only=None, scope=Scope()):
        fake_datetime = SimpleNamespace(
            now=lambda _: datetime(2026, 6, day, tzinfo=UTC)
        )
        monkeypatch.setattr(config, "datetime", fake_datetime)
        completed_stages.clear()
        refresh.run_refresh(spark, "feed", "map", str(tmp_path), scope, only)
        return completed_stages

    monkeypatch.setattr(refresh, "_stage_jobs", fake_stage_jobs)
    with pytest.raises(InterruptedError):
        run_refresh_on(11)
    failing_stages.clear()
    assert run_refresh_on(12) == [
        (stage, 11) for stage in ("index", "trend", "prepare", "publish")
    ]
    assert run_refresh_on(13, only="publish") == [("publish", 11)]
    assert run_refresh_on(13) == [(stage, 13) for stage in refresh.STAGES]
    with pytest.raises(refresh.StageNotReady):
        run_refresh_on(13, "publish", replace(Scope(), run_date=date(2026, 6, 1)))
