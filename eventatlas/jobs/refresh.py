"""Resumable end-to-end pipeline from the source feed to the published dashboard."""

import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from eventatlas.config import PALETTE, SNAPSHOT_SCOPE, Scope
from eventatlas.jobs import outputs
from eventatlas.jobs.clean import run_clean
from eventatlas.jobs.extract import run_extract
from eventatlas.jobs.index import read_daily_tally, run_index, run_trend
from eventatlas.jobs.outputs import Report
from eventatlas.jobs.prepare import run_prepare
from eventatlas.jobs.publish import run_publish
from eventatlas.plans.documents import parse_records
from eventatlas.plans.periods import DISTRICT_TABLE_SCHEMA
from eventatlas.sources.documents import read_documents
from eventatlas.sources.files import HadoopFolder, join
from eventatlas.sources.tables import table_path
from eventatlas.sources.workspace import new_work_folder

DASHBOARD_DIR = "dashboard"
PROGRESS_FILE = "_progress.json"

# Stages in execution order, each mapped to its direct and transitive upstream dependencies.
STAGES = {
    "extract": (),
    "clean": ("extract",),
    "index": ("extract", "clean"),
    "trend": ("extract", "clean", "index"),
    "prepare": ("extract", "clean", "index"),
    "publish": ("extract", "clean", "index", "prepare"),
}


class StageNotReady(RuntimeError):
    """Raised when a single stage is requested before its upstream stages have completed."""


def _stage_jobs(
    spark: SparkSession,
    source: str,
    boundaries: str,
    output: str,
    scope: Scope,
    layer: str | None,
    palette: Sequence[str],
) -> dict[str, Callable[[], Report]]:
    raw_path = join(output, outputs.RAW_EVENTS)
    index_path = join(output, outputs.WEEKLY_INDEX)
    dashboard_dir = join(output, DASHBOARD_DIR)
    get_aggregates = cache(
        lambda: read_daily_tally(spark, join(output, outputs.CLEAN_EVENTS))
    )
    return {
        "extract": lambda: run_extract(spark, source, output, scope),
        "clean": lambda: run_clean(
            spark, raw_path, boundaries, output, scope.box, layer
        ),
        "index": lambda: run_index(spark, get_aggregates(), output),
        "trend": lambda: run_trend(spark, index_path, output),
        "prepare": lambda: run_prepare(
            spark, get_aggregates(), index_path, boundaries, dashboard_dir, layer
        ),
        "publish": lambda: run_publish(
            spark,
            get_aggregates(),
            dashboard_dir,
            dashboard_dir,
            scope.families,
            True,
            palette,
        ),
    }


def run_refresh(
    spark: SparkSession,
    source: str,
    boundaries: str,
    output: str,
    scope: Scope,
    only: str | None = None,
    layer: str | None = None,
    palette: Sequence[str] = PALETTE,
) -> dict[str, Report]:
    """Run all stages, or the one named by `only`, and return a report for each stage that ran.

    A progress file tracks completed stages. Before a stage starts, it and its downstream stages are
    invalidated. It is marked complete after its last write, so partial output is never trusted. An
    incomplete run with the same arguments is resumed. After a completed run, or if the arguments
    change, all stages rerun. Unless the scope sets a run date, downstream stages reuse the run date
    of their extract, regardless of when they execute.
    """
    folder = HadoopFolder(spark, output)
    arguments = repr((source, boundaries, layer, replace(scope, run_date=None)))
    progress = (
        json.loads(folder.read_text(PROGRESS_FILE))
        if folder.exists(PROGRESS_FILE)
        else {}
    )
    completed = (
        set(progress["finished"]) if progress.get("arguments") == arguments else set()
    )
    should_restart = only == "extract" or (only is None and completed == set(STAGES))
    should_resume = completed and not should_restart
    extract_date = date.fromisoformat(progress["run_date"]) if should_resume else None
    scope = replace(scope, run_date=scope.run_date or extract_date or scope.today)
    if scope.run_date != extract_date:
        completed = set()

    if only is None:
        pending = [stage for stage in STAGES if stage not in completed] or list(STAGES)
    elif missing := [stage for stage in STAGES[only] if stage not in completed]:
        raise StageNotReady(
            f"{only} needs {', '.join(missing)} to finish with these arguments"
        )
    else:
        pending = [only]

    def save_progress(stages: set[str]) -> None:
        state = {
            "arguments": arguments,
            "run_date": str(scope.today),
            "finished": sorted(stages),
        }
        folder.write_text(PROGRESS_FILE, json.dumps(state))

    jobs = _stage_jobs(spark, source, boundaries, output, scope, layer, palette)
    reports = {}
    for stage in pending:
        completed = {
            name for name in completed if name != stage and stage not in STAGES[name]
        }
        save_progress(completed)
        reports[stage] = jobs[stage]()
        completed.add(stage)
        save_progress(completed)
    return reports


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the district table parsed from its published document."""
    output = new_work_folder(spark, "refresh")
    source = table_path(data_dir, "news_events")
    boundaries = table_path(data_dir, "district_boundaries")
    run_refresh(spark, source, boundaries, output, SNAPSHOT_SCOPE)
    published_df = read_documents(
        spark, join(output, DASHBOARD_DIR), ["district_table.json"]
    )
    return parse_records(published_df, DISTRICT_TABLE_SCHEMA).drop("document")
