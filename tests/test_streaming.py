"""Tests that streams match the batch result after pre- and post-commit crashes and clean restarts."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from eventatlas.config import SNAPSHOT_SCOPE
from eventatlas.plans.cleaning import load_district_index
from eventatlas.sources import schemas
from eventatlas.sources.tables import STANDARD_TABLES, table_path
from eventatlas.streaming import feed, figures
from eventatlas.streaming.runner import read_parquet_stream, replay_table
from tests.support.rows import (
    LATEST_DATE,
    assert_same_rows,
    run_sql_definition,
    make_incident_row,
    read_rows,
    write_rows,
)

STREAMS = {
    "stream_extract_events": ("news_events", feed.keep_raw_events),
    "stream_clean_events": ("news_events", feed.keep_clean_events),
    "stream_feed_monitor": ("news_events", feed.keep_feed_health),
    "stream_weekly_province_index": ("district_events", figures.keep_weekly_index),
    "stream_sliding_family_totals": ("district_events", figures.keep_sliding_totals),
    "stream_district_trends": ("district_events", figures.keep_trends),
    "stream_district_episodes": ("district_events", figures.keep_episodes),
}


class StreamHarness:
    """Write input files to a streaming source folder and reopen the live table for each run."""

    def __init__(self, spark, folder, source, keep, *arguments):
        self.spark = spark
        self.folder = folder
        self.source = source
        self.keep, self.arguments = keep, arguments
        self.files = 0

    def deliver(self, rows):
        self.files += 1
        write_rows(
            self.folder / "arrivals" / f"{self.files}.parquet", self.source, rows
        )

    def open(self):
        schema = STANDARD_TABLES[self.source]
        stream = read_parquet_stream(
            self.spark, str(self.folder / "arrivals"), schema, files_per_batch=1
        )
        return self.keep(stream, str(self.folder / "table"), *self.arguments)

    def crash(self, at_batch, committed):
        live_table = self.open()

        def apply_with_failure(batch_df, batch_id):
            if batch_id < at_batch or committed:
                live_table.apply(batch_df, batch_id)
            if batch_id == at_batch:
                raise InterruptedError("crash made up for the test")

        with pytest.raises(StreamingQueryException, match="crash made up"):
            replace(live_table, apply=apply_with_failure).catch_up()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(spark, odd_dir, tmp_path, name):
    source, build_live_table = STREAMS[name]
    arguments = (
        [SNAPSHOT_SCOPE]
        if build_live_table in (feed.keep_raw_events, feed.keep_clean_events)
        else []
    )
    if build_live_table is feed.keep_clean_events:
        arguments.append(load_district_index(spark, odd_dir))
    harness = StreamHarness(spark, tmp_path, source, build_live_table, *arguments)
    rows = read_rows(odd_dir, source)

    for batch in (rows[:1], rows[1:600], []):
        harness.deliver(batch)
    harness.crash(at_batch=1, committed=False)
    harness.crash(at_batch=1, committed=True)
    harness.open().catch_up()
    harness.deliver(rows[600:])
    expected = run_sql_definition(odd_dir, name)
    assert_same_rows(harness.open().catch_up().select(*expected[0]), expected)


def test_late_event_merges_episodes_across_year_boundary(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, *STREAMS["stream_district_episodes"])
    days = [
        LATEST_DATE.replace(month=1, day=1) + timedelta(offset) for offset in (-2, 0, 2)
    ]
    harness.deliver([make_incident_row(event_date=day) for day in days[::2]])
    assert harness.open().catch_up().count() == 2
    harness.deliver([make_incident_row(event_date=day) for day in days[1:]])
    assert_same_rows(
        harness.open().catch_up().drop("days"), [("A", days[0], days[2], 3, 4, 40.0)]
    )


def test_inactive_districts_expire_from_trends(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, *STREAMS["stream_district_trends"])
    harness.deliver([make_incident_row()])
    for days_later, expected in [(59, {"A": "down", "B": "up"}), (60, {"B": "up"})]:
        harness.deliver(
            [
                make_incident_row(
                    adm2_pcode="B", event_date=LATEST_DATE + timedelta(days_later)
                )
            ]
        )
        assert_same_rows(
            harness.open().catch_up().select("pcode", "trend"), expected.items()
        )


def test_table_is_replayed_in_multiple_batches(spark, odd_dir, tmp_path):
    events = replay_table(
        spark, table_path(odd_dir, "district_events"), schemas.DISTRICT_EVENTS
    )
    live_table = figures.keep_weekly_index(events, str(tmp_path))
    live_table.catch_up()
    assert live_table.table.version >= 3
