"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import udf

from eventatlas.catalog import QUERIES
from eventatlas.config import SNAPSHOT_SCOPE
from eventatlas.operators.lookup import BROADCAST_LIMIT_KEY
from eventatlas.plans.cleaning import extract, load_best_reports
from eventatlas.sources.tables import load
from tests.support.rows import make_incident_row, make_news_row, write_tables


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_extract_uses_single_scan_with_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(extract(load(spark, sample_dir, "news_events"), SNAPSHOT_SCOPE))
    pushed_filters = plan[plan.index("PushedFilters") :]
    assert "EqualTo(actiongeo_countrycode,ID)" in pushed_filters
    assert "StringStartsWith(eventcode,14)" in pushed_filters
    assert "GreaterThanOrEqual(sqldate,20240611)" in pushed_filters
    assert "sourceurl" not in plan and "Exchange" not in plan


def test_period_comparison_pushes_down_date_filter(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["period_comparison"](spark, sample_dir))
    assert "GreaterThan(event_date,2026-04-12)" in plan
    assert plan.count("Exchange") == 1


def test_spatial_join_broadcasts_without_shuffle_or_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["spatial_join_within"](spark, sample_dir))
    assert "BroadcastHashJoin" in plan
    assert not re.search("hashpartitioning|NestedLoop|Python|Arrow", plan)


def test_spatial_join_uses_salted_key_above_broadcast_limit(
    spark, odd_dir, plan_of, configure
):
    configure({BROADCAST_LIMIT_KEY: "1000"})
    plan = plan_of(QUERIES["spatial_join_within"](spark, odd_dir))
    assert re.search(r"SortMergeJoin \[[^\]]*actiongeo_long[^\]]*_salt", plan)


@pytest.mark.parametrize(
    "query",
    [QUERIES["dedup_keep_best"], load_best_reports, QUERIES["country_weekly_index"]],
)
def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, odd_dir, plan_of, query
):
    plan = plan_of(query(spark, odd_dir))
    assert "partial_max" in plan[plan.rindex("Exchange hashpartitioning") :]


@pytest.mark.parametrize(
    "name", ["stratified_review_sample", "boundary_release_changes"]
)
def test_top_n_per_group_is_limited_before_shuffle(spark, odd_dir, plan_of, name):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(QUERIES[name](spark, odd_dir))
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("source_to_weekly_index", "news_events.parquet"),
        ("spatial_join_within", "news_events.parquet"),
        ("clean_events", "raw_events"),
        ("prepare_dashboard_files", "district_events.parquet"),
        ("publish_dashboard_bundle", "district_events.parquet"),
        ("summary_meta", "district_events.parquet"),
        ("full_refresh", "clean_events"),
    ],
)
def test_events_are_read_once(spark, tmp_path, monkeypatch, name, table):
    rows_read = spark.sparkContext.accumulator(0)
    read_parquet = DataFrameReader.parquet
    count_row_udf = udf(
        lambda _: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()

    def read_and_count(reader, path, **options):
        df = read_parquet(reader, path, **options)
        return df.filter(count_row_udf("eventcode")) if path.endswith(table) else df

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count)
    input_dir = write_tables(
        tmp_path, news_events=[make_news_row(1)], district_events=[make_incident_row()]
    )
    QUERIES[name](spark, input_dir).collect()
    assert rows_read.value == 1
