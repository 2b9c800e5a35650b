"""Job that publishes a dashboard for every country covered by the boundary archives.

It reuses the single-dashboard plans with country as an extra grouping key, so the number of Spark
jobs does not grow with the number of countries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from eventatlas.config import MAP_TOLERANCE, PALETTE, SNAPSHOT_SCOPE, Scope
from eventatlas.functions.events import LAT, LONG
from eventatlas.functions.numbers import aliased_exprs
from eventatlas.jobs import outputs
from eventatlas.jobs.outputs import Report, report
from eventatlas.jobs.prepare import SUMMARY_SORT_KEYS
from eventatlas.jobs.publish import build_dashboard_documents
from eventatlas.operators.containment import ShapeIndex
from eventatlas.operators.lookup import LookupTable
from eventatlas.operators.simplify import simplify_shapes
from eventatlas.parallel import repartition_by_keys
from eventatlas.plans.documents import SERIES_SCHEMA, parse_lookups, parse_records
from eventatlas.plans.periods import compare_periods
from eventatlas.plans.releases import RECORD_KEYS
from eventatlas.plans.scoring import (
    DISTRICT_KEYS,
    build_province_index,
    score,
    summarise_districts,
    build_daily_aggregates,
)
from eventatlas.plans.signals import deduplicate_world_reports
from eventatlas.sources import schemas
from eventatlas.sources.archives import (
    decode_archives,
    select_latest_releases,
    read_archives,
    select_rejected_archives,
)
from eventatlas.sources.csv_files import csv_writer, read_csv
from eventatlas.sources.documents import json_writer, write_files
from eventatlas.sources.files import HadoopFolder, join
from eventatlas.sources.geojson import district_feature, feature_collection
from eventatlas.sources.tables import read_table, table_path, write_table
from eventatlas.sources.workspace import materialise, new_work_folder

# Line colours used by the named query.
SAMPLE_PALETTE = ("#1b9e77", "#d95f02", "#7570b3")

# Grouping keys for all dashboard metrics: the country, its latest event date and its weeks.
_COUNTRY_GROUP_COLUMNS = ("country", "latest", "weeks")


def assign_districts_by_country(events: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Spatially left join each event to every boundary in its `country` that contains it."""
    join_keys = ["country", LONG, LAT]
    events = materialise(events)
    index = ShapeIndex(boundaries.select("adm0_pcode", *schemas.AREA.names, "geom"))
    matches = index.locate_places(
        events.select(*join_keys).distinct(), LONG, LAT, "inner"
    )
    return LookupTable(matches.filter("adm0_pcode = country"), join_keys).join(
        events, "left"
    )


def run_countries(
    spark: SparkSession,
    source_path: str,
    archives_path: str,
    output_dir: str,
    scope: Scope,
    layer: str | None = None,
    palette: Sequence[str] = PALETTE,
) -> Report:
    """Overwrite the `dashboards/country=XX` partitions in `output_dir` and list rejected archives.

    Each partition contains all outputs of `run_prepare` and `run_publish`. See `read_archives` for
    `archives_path` and `layer`. The scope's country and bounding box are ignored.
    """
    feed = read_table(spark, source_path, schemas.WORLD_REPORT)
    decoded = materialise(decode_archives(read_archives(spark, archives_path, layer)))
    boundaries = materialise(select_latest_releases(decoded).filter("feature_no > 0"))
    covered_countries = LookupTable(
        boundaries.selectExpr("adm0_pcode AS country").distinct(), ["country"]
    )
    events = assign_districts_by_country(
        covered_countries.join(deduplicate_world_reports(feed, scope), "semi"),
        boundaries,
    )

    daily_aggregates, _ = build_daily_aggregates(score(events), "country")
    calendar_exprs = aliased_exprs(
        latest="max(event_date)", weeks="sort_array(collect_set(week))"
    )
    country_calendars = LookupTable(
        daily_aggregates.groupBy("country").agg(*calendar_exprs),
        ["country"],
        countries="count(*)",
    )
    daily = country_calendars.join(daily_aggregates)
    latest_date = col("latest")
    tables = {
        outputs.WEEKLY_INDEX: materialise(
            build_province_index(daily, _COUNTRY_GROUP_COLUMNS)
        ),
        outputs.DISTRICT_SUMMARY: materialise(
            summarise_districts(daily, _COUNTRY_GROUP_COLUMNS)
        ),
        outputs.MAP_COMPARISON: materialise(
            compare_periods(daily, latest_date, _COUNTRY_GROUP_COLUMNS)
        ),
    }
    documents = build_dashboard_documents(
        daily,
        *tables.values(),
        col("weeks"),
        latest_date,
        scope.families,
        palette,
        _COUNTRY_GROUP_COLUMNS
    )
    map_boundaries = country_calendars.join(
        boundaries.withColumnRenamed("adm0_pcode", "country"), "semi"
    )
    features = simplify_shapes(
        repartition_by_keys(map_boundaries, *RECORD_KEYS), MAP_TOLERANCE
    ).select(
        "country",
        struct(*RECORD_KEYS).alias("place"),
        district_feature().alias("feature"),
    )
    collection = struct(*feature_collection("feature", "place")).alias("body")
    documents[outputs.DISTRICT_MAP] = features.groupBy("country").agg(collection)

    writers = {name: json_writer(df, "country") for name, df in documents.items()}
    for name, df in tables.items():
        repartitioned = df.drop("latest", "weeks").repartition("country")
        writers[name] = csv_writer(
            repartitioned.sortWithinPartitions("country", *SUMMARY_SORT_KEYS[name])
        )
    folder = HadoopFolder(spark, output_dir)
    with folder.staging() as staging_dir:
        staged_path = join(staging_dir, outputs.COUNTRY_DASHBOARDS)
        write_files(spark, writers, join(output_dir, staged_path), per="country")
        folder.swap_in(staged_path, outputs.COUNTRY_DASHBOARDS)
    rejected_metrics = write_table(
        select_rejected_archives(decoded), join(output_dir, outputs.REJECTED_ARCHIVES)
    )
    return report(
        "countries", **country_calendars.figures, rejected=rejected_metrics["row_count"]
    )


def publish_country_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each country's dashboard and return the district metrics read back from its files."""
    output_dir = new_work_folder(spark, "countries")
    input_paths = (
        table_path(data_dir, name) for name in ("news_events", "boundary_archives")
    )
    job_report = run_countries(
        spark, *input_paths, output_dir, SNAPSHOT_SCOPE, palette=SAMPLE_PALETTE
    )
    dashboards_dir = join(output_dir, outputs.COUNTRY_DASHBOARDS)

    def read_json_documents(filename: str) -> DataFrame:
        reader = spark.read.schema("value string, country string")
        files = reader.text(dashboards_dir, wholetext=True, pathGlobFilter=filename)
        return files.selectExpr("country AS document", "value AS json")

    summary_schema = schemas.schema(schemas.DISTRICT_SUMMARY, country=schemas.TEXT)
    summary = read_csv(
        spark, dashboards_dir, summary_schema, only=outputs.DISTRICT_SUMMARY
    )
    periods = parse_lookups(read_json_documents("map_lookup.json")).selectExpr(
        "document AS country",
        "pcode",
        "curr AS curr_intensity",
        "prev AS prev_intensity",
    )
    colours = parse_records(
        read_json_documents("district_trend_intens.json"), SERIES_SCHEMA
    ).selectExpr(
        "document AS country", "label AS district_name", "borderColor AS border_color"
    )
    metric_cols = ["event_count", "total_intensity", "curr_intensity", "prev_intensity"]
    districts = (
        summary.join(periods, ["country", "pcode"], "left")
        .join(colours, ["country", "district_name"], "left")
        .select("country", *DISTRICT_KEYS, *metric_cols, "border_color")
    )
    # With no countries, there is no partition directory for Spark to read `country` from.
    return districts if job_report["countries"] else districts.limit(0)
