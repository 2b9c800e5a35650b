"""Job that publishes the dashboard's JSON documents."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, right, when

from eventatlas.config import FAMILIES, PALETTE
from eventatlas.functions.dates import Day, Days
from eventatlas.jobs import outputs
from eventatlas.jobs.index import read_daily_tally, run_index
from eventatlas.jobs.outputs import Report, report
from eventatlas.jobs.prepare import run_prepare
from eventatlas.plans import documents as shapes
from eventatlas.plans.periods import (
    DISTRICT_TABLE_SCHEMA,
    TOP_DISTRICTS,
    compare_periods,
    get_latest_date,
    aggregate_periods,
    rank_districts,
    build_district_table,
)
from eventatlas.plans.scoring import DailyAggregates, load_scored_events
from eventatlas.plans.series import (
    TOP_DISTRICTS_PER_FAMILY,
    TOP_PROVINCES,
    collect_observed_weeks,
    smooth_family_series,
    smooth_national_series,
    aggregate_by_week,
    build_top_series,
)
from eventatlas.sources import schemas
from eventatlas.sources.csv_files import read_csv
from eventatlas.sources.documents import read_documents, write_documents
from eventatlas.sources.files import join
from eventatlas.sources.tables import table_path
from eventatlas.sources.workspace import materialise, new_work_folder

Documents = dict[str, DataFrame]

# Each measure's suffix in document names and its field name in the top-N lists.
MEASURE_SUFFIXES = {"count": "count", "intensity": "intens"}
MEASURE_FIELDS = {"count": "event_count", "intensity": "total_intensity"}


def build_national_documents(
    index_df: DataFrame,
    aggregates_df: DataFrame,
    weeks: Days,
    families: Sequence[str],
    within: Sequence[str],
) -> Documents:
    """Build the week list and the national time series, overall and by event family."""
    overall_df = smooth_national_series(index_df, within=within)
    by_family_df = smooth_family_series(aggregates_df, weeks, families, within=within)
    point_expr = "struct(week, intensity, rolling4)"
    family_point_expr = (
        "struct(week, events, intensity, rolling4_count, rolling4_intens)"
    )
    return {
        "weeks.json": shapes.build_weeks_document(index_df, weeks, within),
        "national.json": shapes.build_array_document(
            overall_df, point_expr, "week", within=within
        ),
        "national_by_code.json": shapes.build_array_document(
            by_family_df, family_point_expr, "week", families, within
        ),
    }


def build_province_documents(
    aggregates_df: DataFrame,
    weeks: Days,
    palette: Sequence[str] = PALETTE,
    within: Sequence[str] = (),
) -> Documents:
    """Build the time series document for the top provinces by intensity."""
    series_df = build_top_series(
        aggregates_df, "province_name", "intensity", weeks, TOP_PROVINCES, within
    )
    return {
        "province_datasets.json": shapes.build_series_document(
            series_df, palette, within=within
        )
    }


def build_district_documents(
    aggregates_df: DataFrame,
    weeks: Days,
    palette: Sequence[str] = PALETTE,
    within: Sequence[str] = (),
) -> Documents:
    """Build one time series document per measure for the top district names."""
    documents = {}
    for measure, suffix in MEASURE_SUFFIXES.items():
        series_df = build_top_series(
            aggregates_df, "district_name", measure, weeks, TOP_DISTRICTS, within
        )
        document = shapes.build_series_document(series_df, palette, within=within)
        documents[f"district_trend_{suffix}.json"] = document
    return documents


def build_family_district_documents(
    aggregates_df: DataFrame,
    weeks: Days,
    families: Sequence[str],
    palette: Sequence[str] = PALETTE,
    within: Sequence[str] = (),
) -> Documents:
    """Build one time series document per measure for each event family's top district names."""
    filtered_df = aggregates_df.filter(col("family").isin(*families))
    group_keys = [*within, "family"]
    documents = {}
    for measure, suffix in MEASURE_SUFFIXES.items():
        series_df = build_top_series(
            filtered_df,
            "district_name",
            measure,
            weeks,
            TOP_DISTRICTS_PER_FAMILY,
            group_keys,
        )
        document = shapes.build_series_document(series_df, palette, families, within)
        documents[f"dist_trend_{suffix}_by_code.json"] = document
    return documents


def build_ranking_documents(
    summary_df: DataFrame, periods_df: DataFrame, within: Sequence[str]
) -> Documents:
    """Build the top-N lists by count and by intensity, and the full district table."""
    ranked_df = rank_districts(summary_df, within=within)
    documents = {}
    for measure, field in MEASURE_FIELDS.items():
        value_expr = f"cast(value AS {summary_df.schema[field].dataType.simpleString()}) AS {field}"
        documents[f"top25_{measure}.json"] = shapes.build_array_document(
            ranked_df.filter(col("measure") == measure),
            f"struct(district_name, province_name, {value_expr})",
            "rank",
            within=within,
        )
    districts_df = build_district_table(summary_df, periods_df, within)
    row_expr = f"struct({', '.join(DISTRICT_TABLE_SCHEMA.names)})"
    documents["district_table.json"] = shapes.build_array_document(
        districts_df, row_expr, "rank", within=within
    )
    return documents


def build_dashboard_documents(
    daily_df: DataFrame,
    index_df: DataFrame,
    summary_df: DataFrame,
    comparison_df: DataFrame,
    weeks: Days,
    latest_date: Day,
    families: Sequence[str],
    palette: Sequence[str],
    within: Sequence[str] = (),
) -> Documents:
    """Build the 13 dashboard documents from the daily aggregates and the three summary tables."""
    keys = [*within, "pcode"]
    last_week_df = aggregate_periods(daily_df, keys, latest_date).select(
        *keys, "week_intensity", "week_events"
    )
    headlines_df = shapes.summarise_headlines(
        index_df, summary_df, latest_date, within=within
    )
    provinces_df = index_df.withColumnRenamed("total_intensity", "intensity")
    return {
        "meta.json": shapes.build_headline_document(headlines_df, within),
        "map_lookup.json": shapes.build_lookup_document(comparison_df, within),
        **build_ranking_documents(
            summary_df, comparison_df.join(last_week_df, keys, "full"), within
        ),
        **build_national_documents(index_df, daily_df, weeks, families, within),
        **build_province_documents(provinces_df, weeks, palette, within),
        **build_district_documents(daily_df, weeks, palette, within),
        **build_family_district_documents(daily_df, weeks, families, palette, within),
    }


def build_family_lookup_documents(
    scored_df: DataFrame, latest_date: date | None, families: Sequence[str]
) -> Documents:
    """Build one map lookup per event family, all comparing the same two periods."""
    comparison_df = materialise(
        compare_periods(scored_df, latest_date, within=["family"])
    )
    return {
        f"map_lookup_{family}.json": shapes.build_lookup_document(
            comparison_df.filter(col("family") == family)
        )
        for family in families
    }


def run_publish(
    spark: SparkSession,
    events: str | DailyAggregates,
    summary_dir: str,
    output_dir: str,
    families: Sequence[str] = FAMILIES,
    include_family_lookups: bool = False,
    palette: Sequence[str] = PALETTE,
) -> Report:
    """Overwrite the 13 documents in `output_dir` and, optionally, the per-family map lookups.

    `summary_dir` is the output folder of `run_prepare`. The events are read once, and all
    documents share the same week list and latest date.
    """
    daily_df, latest_date = read_daily_tally(spark, events)
    index_df = read_csv(
        spark, join(summary_dir, outputs.WEEKLY_INDEX), schemas.WEEKLY_INDEX
    )
    summary_df = read_csv(
        spark, join(summary_dir, outputs.DISTRICT_SUMMARY), schemas.DISTRICT_SUMMARY
    )
    comparison_df = read_csv(
        spark, join(summary_dir, outputs.MAP_COMPARISON), schemas.PERIOD_COMPARISON
    )
    weeks = collect_observed_weeks(index_df)
    tables = index_df, summary_df, comparison_df
    documents = build_dashboard_documents(
        daily_df, *tables, weeks, latest_date, families, palette
    )
    if include_family_lookups:
        documents |= build_family_lookup_documents(daily_df, latest_date, families)
    write_documents(spark, documents, output_dir)
    return report(
        "publish", documents=sorted(documents), weeks=len(weeks), latest=latest_date
    )


def _write_and_read_back(spark: SparkSession, documents: Documents) -> DataFrame:
    """Write documents to a new work folder and read their text back."""
    output_dir = new_work_folder(spark, "publish")
    write_documents(spark, documents, output_dir)
    return read_documents(spark, output_dir, list(documents))


def _with_measure(series_df: DataFrame, document_name_col: str) -> DataFrame:
    measure = when(col(document_name_col).contains("_count"), "count").otherwise(
        "intensity"
    )
    return series_df.select(measure.alias("measure"), "*")


def map_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back the 30-day comparison used to colour the map."""
    scored_df = load_scored_events(spark, data_dir)
    document = shapes.build_lookup_document(
        compare_periods(scored_df, get_latest_date(scored_df))
    )
    return shapes.parse_lookups(
        _write_and_read_back(spark, {"map_lookup.json": document})
    ).drop("document")


def map_lookup_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back the map lookup for each of the three event families."""
    scored_df = load_scored_events(spark, data_dir)
    documents = build_family_lookup_documents(
        scored_df, get_latest_date(scored_df), FAMILIES
    )
    entries_df = shapes.parse_lookups(_write_and_read_back(spark, documents))
    return entries_df.select(right("document", lit(2)).alias("family"), "*").drop(
        "document"
    )


def province_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back the weekly series for the top eight provinces by intensity."""
    weekly_df, weeks = aggregate_by_week(
        load_scored_events(spark, data_dir), "province_name"
    )
    published_df = _write_and_read_back(
        spark, build_province_documents(weekly_df, weeks)
    )
    return shapes.parse_series(published_df, weeks).drop("document")


def district_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back weekly series for the top 25 district names by count and intensity."""
    weekly_df, weeks = aggregate_by_week(
        load_scored_events(spark, data_dir), "district_name"
    )
    published_df = _write_and_read_back(
        spark, build_district_documents(weekly_df, weeks)
    )
    return _with_measure(shapes.parse_series(published_df, weeks), "document").drop(
        "document"
    )


def district_series_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back weekly series for the top 20 district names per family and measure."""
    weekly_df, weeks = aggregate_by_week(
        load_scored_events(spark, data_dir), "family", "district_name"
    )
    published_df = _write_and_read_back(
        spark, build_family_district_documents(weekly_df, weeks, FAMILIES)
    )
    series_df = shapes.parse_series(shapes.explode_families(published_df), weeks)
    return _with_measure(series_df, "document.name").select(
        "document.family", "measure", "rank", "week", "label", "value"
    )


def publish_dashboard_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 13 dashboard documents and return a fingerprint of each written file."""
    output_dir = new_work_folder(spark, "publish")
    daily_aggregates = read_daily_tally(spark, table_path(data_dir, "district_events"))
    run_index(spark, daily_aggregates, output_dir)
    run_prepare(
        spark,
        daily_aggregates,
        join(output_dir, outputs.WEEKLY_INDEX),
        None,
        output_dir,
    )
    publish_report = run_publish(spark, daily_aggregates, output_dir, output_dir)
    return shapes.fingerprint_documents(
        read_documents(spark, output_dir, publish_report["documents"])
    )
