"""Event cleaning: extract, filter out invalid coordinates, deduplicate and assign districts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, count_if, expr, lit

from eventatlas.config import SNAPSHOT_SCOPE, BoundingBox, Scope
from eventatlas.functions.dates import date_to_int_key, parse_date_key
from eventatlas.functions.events import LAT, LONG, has_coordinates, in_box, in_families
from eventatlas.functions.numbers import aliased_exprs, nan_to_null
from eventatlas.operators.containment import ShapeIndex
from eventatlas.operators.ranking import keep_best_per_key
from eventatlas.plans.scoring import build_province_index, score
from eventatlas.sources import schemas
from eventatlas.sources.tables import load
from eventatlas.sources.workspace import materialise_with_metrics

# Reports with the same day, full event code and coordinates describe the same event.
DEDUP_KEYS = ("sqldate", "eventcode", LAT, LONG)

STAGES = (
    "source",
    "extracted",
    "with_coordinates",
    "in_box",
    "deduplicated",
    "joined",
    "matched",
    "unmatched",
)


def in_scope(scope: Scope, start_date: date | None = None) -> Column:
    """Return a predicate that filters feed rows by the scope's country, families and start date.

    There is no upper bound on the date. All three filters are pushed down to the file scan.
    """
    return (
        (col("actiongeo_countrycode") == scope.country)
        & in_families(scope.families)
        & (col("sqldate") >= date_to_int_key(start_date or scope.first_day))
    )


def select_report_columns(feed: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Select the feed columns used downstream, converting NaN to null, plus any in `also`."""
    double_cols = {name: nan_to_null(name) for name in (LAT, LONG, "goldsteinscale")}
    return feed.select(*schemas.REPORT.names, *also).withColumns(double_cols)


def extract(feed: DataFrame, scope: Scope, also: Sequence[str] = ()) -> DataFrame:
    """Extract the raw events in `scope`. An in-scope row with an invalid date fails the job."""
    reports = select_report_columns(feed.filter(in_scope(scope)), also)
    return reports.withColumn("event_date", parse_date_key("sqldate"))


def report_priority() -> Column:
    """Return the deduplication priority, which is highest for most sources, then lowest id.

    A null source count ranks lowest.
    """
    return expr("struct(numsources, ~event_id AS seniority)")


def best_reports(raw: DataFrame, bbox: BoundingBox) -> DataFrame:
    """Keep the highest-priority report per event in `bbox`. Duplicates' mentions are not summed."""
    return keep_best_per_key(raw.filter(in_box(bbox)), DEDUP_KEYS, report_priority())


def build_district_index(boundaries: DataFrame) -> ShapeIndex:
    """Build a spatial index of the district boundaries for `assign_districts`."""
    return ShapeIndex(boundaries.select(*schemas.DISTRICT_BOUNDARIES.names))


def assign_districts(
    events: DataFrame, districts: ShapeIndex, stored: bool = False
) -> DataFrame:
    """Left-join each event to every district that contains it."""
    return districts.locate(events, LONG, LAT, stored=stored)


def count_rows_by_stage(
    feed: DataFrame, districts: ShapeIndex, scope: Scope
) -> DataFrame:
    """Count the rows left after each extraction and cleaning stage, numbered in `STAGES` order."""
    scope_filter = in_scope(scope)
    filter_counts = feed.agg(
        count("*").alias("source"),
        count_if(scope_filter).alias("extracted"),
        count_if(scope_filter & has_coordinates()).alias("with_coordinates"),
        count_if(scope_filter & in_box(scope.box)).alias("in_box"),
    )
    events = (
        feed.filter(scope_filter & in_box(scope.box)).select(*DEDUP_KEYS).distinct()
    )
    places, metrics = materialise_with_metrics(
        events.groupBy(LAT, LONG).count(), events="sum(count)"
    )
    join_counts = districts.locate_places(places, LONG, LAT).agg(
        *aliased_exprs(
            deduplicated=f"{metrics['events'] or 0}L",
            joined="sum(count)",
            matched="sum(count) FILTER (WHERE adm2_pcode IS NOT NULL)",
            unmatched="sum(count) FILTER (WHERE adm2_pcode IS NULL)",
        )
    )
    filter_stages, join_stages = (
        counts.unpivot([], None, "stage", "row_count")
        for counts in (filter_counts, join_counts)
    )
    stage_no = array_position(lit(list(STAGES)), col("stage")).cast("int")
    return (
        filter_stages.union(join_stages)
        .fillna(0)
        .select(stage_no.alias("stage_no"), "stage", "row_count")
    )


def load_best_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, filter and deduplicate the feed in `data_dir`, without assigning districts."""
    return best_reports(
        extract(load(spark, data_dir, "news_events"), SNAPSHOT_SCOPE),
        SNAPSHOT_SCOPE.box,
    )


def load_district_index(spark: SparkSession, data_dir: str) -> ShapeIndex:
    """Load the district boundaries in `data_dir` and index them for point-in-polygon joins."""
    return build_district_index(load(spark, data_dir, "district_boundaries"))


def load_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the feed in `data_dir`, without writing the raw and clean tables."""
    return assign_districts(
        load_best_reports(spark, data_dir), load_district_index(spark, data_dir)
    )


def dedup_keep_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority report and report count per geocoded event in the full feed."""
    geocoded = select_report_columns(
        load(spark, data_dir, "news_events").filter(has_coordinates())
    )
    return keep_best_per_key(
        geocoded, DEDUP_KEYS, report_priority(), count_as="reports"
    )


def spatial_join_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each feed row to every district that contains it."""
    points = load(spark, data_dir, "news_events").select("event_id", LONG, LAT)
    joined = assign_districts(points, load_district_index(spark, data_dir))
    return joined.select("event_id", *schemas.AREA.names)


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage from the feed to the clean table."""
    feed = load(spark, data_dir, "news_events")
    return count_rows_by_stage(
        feed, load_district_index(spark, data_dir), SNAPSHOT_SCOPE
    )


def source_to_weekly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly intensity per province directly from the feed and the boundaries."""
    return build_province_index(score(load_clean_events(spark, data_dir)))
