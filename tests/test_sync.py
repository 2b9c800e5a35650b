import math

import pytest

from eventatlas.config import SNAPSHOT_SCOPE
from eventatlas.jobs.sync import run_sync, open_synced_table
from eventatlas.plans.cleaning import extract
from eventatlas.sources.tables import SchemaMismatchError, table_path
from eventatlas.sources.workspace import new_work_folder
from tests.support.rows import assert_same_rows, make_dataframe, make_news_row


def make_report_row(day, place_name="Port", **overrides):
    return (
        make_news_row(
            0, 100.1, 0.1, sqldate=20260600 + day, actiongeo_fullname=place_name
        )
        | overrides
    )


def test_sync_applies_each_extract_and_rewrites_only_changed_partitions(
    spark, odd_dir, tmp_path
):
    def sync(reports, *drop_columns):
        raw_path = new_work_folder(spark, "pull")
        raw_df = extract(make_dataframe(spark, "news_events", reports), SNAPSHOT_SCOPE)
        raw_df.drop("event_id", *drop_columns).write.parquet(raw_path)
        boundaries_path = table_path(odd_dir, "district_boundaries")
        return run_sync(
            spark, raw_path, boundaries_path, str(tmp_path), SNAPSHOT_SCOPE.box
        )

    unmatched_report = make_report_row(
        2, None, actiongeo_long=120.0, goldsteinscale=math.nan
    )
    sync([make_report_row(1), unmatched_report, make_report_row(3)])
    initial_partitions = open_synced_table(spark, str(tmp_path)).partitions
    next_reports = [
        unmatched_report,
        unmatched_report,
        make_report_row(3),
        make_report_row(3, "Harbour"),
        make_report_row(3, None),
    ]
    next_reports += [make_report_row(4, nummentions=n) for n in (None, 7, 3)] + [
        make_report_row(4, "A", numsources=None)
    ]
    changes_df, _ = sync(next_reports)
    expected = [
        (20260601, "A", "Port", 1, "expired"),
        (20260602, None, None, 1, "kept"),
        (20260603, "A", "Harbour", 1, "replaced"),
        (20260604, "A", "Port", 3, "inserted"),
    ]
    columns = ["sqldate", "adm2_pcode", "actiongeo_fullname", "nummentions"]
    assert_same_rows(changes_df.select(*columns, "outcome"), expected)

    assert sync(next_reports[::-1])[1] == {"version": 2, "kept": 3}
    with pytest.raises(SchemaMismatchError, match="numsources"):
        sync([], "numsources")
    table = open_synced_table(spark, str(tmp_path))
    assert_same_rows(table.read().select(*columns), [row[:4] for row in expected[1:]])
    assert table.partitions[20260602] == initial_partitions[20260602]
