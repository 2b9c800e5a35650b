"""Validate published documents against the SQL definitions, using Python's JSON parser."""

import json
from datetime import date
from itertools import groupby
from statistics import fmean

import pytest

from eventatlas.config import FAMILIES, SNAPSHOT_SCOPE
from eventatlas.jobs.index import run_index
from eventatlas.jobs.prepare import run_prepare
from eventatlas.jobs.publish import publish_dashboard_bundle, run_publish
from eventatlas.jobs.refresh import run_refresh
from eventatlas.sources.tables import table_path
from tests.support.rows import run_sql_definition


def select_rows(rows, order_by, **filters):
    """Filter rows by column values, sort them, and drop the filter columns and `rank`."""
    matched = [row for row in rows if filters.items() <= row.items()]
    matched.sort(key=lambda row: [row[name] for name in order_by])
    return [
        {
            k: str(v) if k == "week" else v
            for k, v in row.items()
            if k not in [*filters, "rank"]
        }
        for row in matched
    ]


def build_expected_documents(data_dir):
    def run_query(name):
        return run_sql_definition(data_dir, name)

    colours = [
        row["border_color"] for row in select_rows(run_query("line_colours"), ["rank"])
    ]

    def build_line_datasets(points, **filters):
        groups = groupby(
            select_rows(points, ["rank", "week"], **filters),
            lambda point: point["label"],
        )
        return [
            {
                "label": label,
                "data": [point["value"] for point in series],
                "borderColor": colours[position],
                "backgroundColor": "transparent",
                "borderWidth": 1.5,
                "pointRadius": 0,
                "tension": 0.3,
            }
            for position, (label, series) in enumerate(groups)
        ]

    def camel_case_keys(row):
        return {
            key[0] + key.title().replace("_", "")[1:]: value
            for key, value in row.items()
        }

    national_rows = run_query("national_series_by_family")
    district_rows = run_query("district_series_by_family")
    documents = {
        "meta": camel_case_keys(run_query("summary_meta")[0]),
        "weeks": sorted(str(row["week"]) for row in run_query("week_spine")),
        "national": select_rows(run_query("national_series"), ["week"]),
        "national_by_code": {
            f: select_rows(national_rows, ["week"], family=f) for f in FAMILIES
        },
        "province_datasets": build_line_datasets(run_query("province_series")),
        "map_lookup": {
            row.pop("pcode"): camel_case_keys(row) for row in run_query("map_lookup")
        },
        "district_table": select_rows(run_query("district_table"), ["rank"]),
    }
    measures = [
        ("count", "count", "event_count"),
        ("intensity", "intens", "total_intensity"),
    ]
    for measure, short_name, field in measures:
        top_districts = select_rows(
            run_query("top_districts"), ["rank"], measure=measure
        )
        documents[f"top25_{measure}"] = [
            {field: row.pop("value")} | row for row in top_districts
        ]
        documents[f"district_trend_{short_name}"] = build_line_datasets(
            run_query("district_series"), measure=measure
        )
        documents[f"dist_trend_{short_name}_by_code"] = {
            f: build_line_datasets(district_rows, measure=measure, family=f)
            for f in FAMILIES
        }
    return documents


def extract_numbers(value):
    if isinstance(value, (dict, list)):
        children = value.values() if isinstance(value, dict) else value
        return [number for child in children for number in extract_numbers(child)]
    return [value] if isinstance(value, (int, float)) else []


def assert_documents_consistent(documents):
    """Assert cross-document invariants that are independent of the SQL definitions."""
    weeks = documents["weeks"]
    intensities = [week["intensity"] for week in documents["national"]]
    assert all(date.fromisoformat(week).weekday() == 0 for week in weeks)
    assert all(
        len(dataset["data"]) == len(weeks)
        for dataset in documents["district_trend_count"]
    )
    for end, week in enumerate(documents["national"], start=1):
        assert week["rolling4"] == pytest.approx(
            fmean(intensities[:end][-4:]), abs=0.00501
        )


def test_family_totals_sum_to_national_totals(spark, sample_dir, tmp_path):
    input_paths = [
        table_path(sample_dir, name) for name in ("news_events", "district_boundaries")
    ]
    run_refresh(spark, *input_paths, str(tmp_path), SNAPSHOT_SCOPE)
    files = tmp_path.glob("dashboard/*.json")
    documents = {file.stem: json.loads(file.read_text("utf-8")) for file in files}
    weeks = list(zip(*documents["national_by_code"].values(), strict=True))
    assert [
        sum(family["intensity"] for family in week) for week in weeks
    ] == pytest.approx([week["intensity"] for week in documents["national"]])
    event_count = sum(family["events"] for week in weeks for family in week)
    assert event_count == documents["meta"]["totalEvents"]
    lookups = [documents[f"map_lookup_{family}"] for family in FAMILIES]
    assert set().union(*lookups) == documents["map_lookup"].keys()
    for code, entry in documents["map_lookup"].items():
        family_entries = [lookup[code] for lookup in lookups if code in lookup]
        totals = {
            field: sum(family_entry[field] for family_entry in family_entries)
            for field in entry
        }
        assert totals == pytest.approx(entry)
