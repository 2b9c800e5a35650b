"""Tests that merges are idempotent, can be restarted, and rewrite only affected partitions."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from eventatlas.config import SNAPSHOT_SCOPE
from eventatlas.jobs import updates
from eventatlas.plans.cleaning import extract, build_district_index
from eventatlas.sources.files import HadoopFolder
from eventatlas.sources.tables import load
from tests.support.rows import (
    LATEST_DATE_NOON,
    assert_same_rows,
    run_sql_definition,
    make_district_row,
    make_dataframe,
    make_incident_row,
    make_news_row,
    rectangle,
)


def run_merge_failing_before_commit(monkeypatch, merge_fn):
    """Run a merge, injecting a failure after it writes its data files but before it commits."""

    def fail_rename(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(HadoopFolder, "rename", fail_rename)
        with pytest.raises(InterruptedError):
            merge_fn()


def test_sliding_window_matches_full_extract(spark, odd_dir, tmp_path, monkeypatch):
    feed_df = load(spark, odd_dir, "news_events")

    def advance_window(*args):
        return updates.advance_window(
            updates.open_raw_table(spark, str(tmp_path)), feed_df, *args
        )

    for _ in range(2):
        advance_window(updates.FIRST_EXTRACT_SCOPE, updates.FIRST_EXTRACT_END)
    run_merge_failing_before_commit(monkeypatch, lambda: advance_window(SNAPSHOT_SCOPE))
    advance_window(SNAPSHOT_SCOPE)
    assert (
        advance_window(SNAPSHOT_SCOPE).filter("rows_added + rows_expired > 0").isEmpty()
    )
    stored_df = updates.open_raw_table(spark, str(tmp_path)).read()
    assert_same_rows(stored_df, run_sql_definition(odd_dir, "extract_events"))

    for uncovered_scope in (
        updates.FIRST_EXTRACT_SCOPE,
        replace(SNAPSHOT_SCOPE, country="MY"),
    ):
        with pytest.raises(ValueError, match="lacks rows of this scope"):
            advance_window(uncovered_scope)


def test_incremental_load_adds_only_new_rows(spark, tmp_path):
    table = updates.open_raw_table(spark, str(tmp_path))
    updates.advance_window(
        table, make_dataframe(spark, "news_events", [make_news_row(1)]), SNAPSHOT_SCOPE
    )
    updated_feed = [
        make_news_row(1),
        make_news_row(2, added_at=LATEST_DATE_NOON + timedelta(microseconds=1)),
    ]
    updates.advance_window(
        table, make_dataframe(spark, "news_events", updated_feed), SNAPSHOT_SCOPE
    )
    assert_same_rows(table.read().select("event_id"), [(1,), (2,)])


def test_late_rows_at_high_watermark_are_added_exactly_once(spark, tmp_path):
    table = updates.open_raw_table(spark, str(tmp_path))
    for ids in ([1, 1, 2], [1, 1, 1, 2, 3], [1, 1, 1, 2, 3]):
        updates.advance_window(
            table,
            make_dataframe(spark, "news_events", [make_news_row(n) for n in ids]),
            SNAPSHOT_SCOPE,
        )
        assert_same_rows(table.read().select("event_id"), [(n,) for n in ids])


def test_upsert_replaces_all_superseded_rows(spark, tmp_path, monkeypatch, any_size):
    overlapping_districts = [
        make_district_row(code, [[rectangle(100, 0, 101, 1)]]) for code in "AB"
    ]
    district_index = build_district_index(
        make_dataframe(spark, "district_boundaries", overlapping_districts)
    )

    def upsert(reports):
        table = updates.open_clean_table(spark, str(tmp_path))
        raw_df = extract(make_dataframe(spark, "news_events", reports), SNAPSHOT_SCOPE)
        updates.upsert_reports(table, raw_df, district_index, SNAPSHOT_SCOPE.box)
        return table

    initial_reports = [
        make_news_row(5),
        make_news_row(6, sqldate=20260501, numsources=3),
        make_news_row(7, 120.0, numsources=None),
    ]
    initial_table = upsert(
        [*initial_reports, make_news_row(4, 120.0, sqldate=20260610)]
    )
    late_reports = [
        make_news_row(9, numsources=2),
        make_news_row(1, sqldate=20260501),
        make_news_row(8, sqldate=20260502),
    ]
    late_reports += [make_news_row(2, 120.0, numsources=None)]
    run_merge_failing_before_commit(monkeypatch, lambda: upsert(late_reports))
    assert (
        updates.open_clean_table(spark, str(tmp_path)).partitions
        == initial_table.partitions
    )

    updated_table = upsert(late_reports)
    expected = [(event_id, code) for event_id in (9, 6, 8) for code in "AB"] + [
        (2, None),
        (4, None),
    ]
    assert_same_rows(updated_table.read().select("event_id", "adm2_pcode"), expected)
    rewritten = [
        day
        for day in initial_table.partitions
        if updated_table.partitions[day] != initial_table.partitions[day]
    ]
    assert rewritten == [20260611]
    assert upsert(late_reports).version == updated_table.version


def test_index_merge_is_idempotent(spark, tmp_path, monkeypatch):
    def merge(batch_name, events):
        table = updates.open_index_table(spark, str(tmp_path))
        updates.merge_index(
            table, make_dataframe(spark, "district_events", events), batch_name
        )
        return table

    initial_table = merge(
        "first",
        [
            make_incident_row(event_date=date(2024, 7, 1)),
            make_incident_row(goldsteinscale=-0.004),
        ],
    )
    late_events = [make_incident_row(goldsteinscale=-0.004)]
    run_merge_failing_before_commit(monkeypatch, lambda: merge("late", late_events))
    merge("late", late_events)
    table = merge("late", late_events)
    assert_same_rows(
        table.read().select("week", "total_intensity", "event_count"),
        [(date(2024, 7, 1), 10.0, 1), (date(2026, 6, 8), 0.01, 2)],
    )
    assert table.partitions[2024] == initial_table.partitions[2024]
