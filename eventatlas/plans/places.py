"""Spatial analysis across district boundaries: grids, hotspots, chains and unmatched places."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from eventatlas.config import SNAPSHOT_SCOPE
from eventatlas.functions.events import INTENSITY_SQL, LAT, LONG, in_box
from eventatlas.functions.numbers import aliased_exprs, round_half_even, sums_or_zero
from eventatlas.operators.containment import ShapeIndex
from eventatlas.operators.lookup import LookupTable
from eventatlas.operators.nearest import find_nearest_shape
from eventatlas.operators.proximity import cluster_by_distance, cluster_by_density
from eventatlas.plans.cleaning import load_best_reports, load_clean_events
from eventatlas.plans.scoring import score
from eventatlas.sources.tables import load
from eventatlas.sources.workspace import materialise

HEATMAP_CELL_SIZES = (1.0, 0.25, 0.0625)

# Squared radii: the neighbour distance is 0.05 degrees for hotspots and 0.1 degrees for chains.
HOTSPOT_RADIUS = 0.0025
CHAIN_RADIUS = 0.01
HOTSPOT_MIN_EVENTS = 20


def count_events_by_place(geolocated_events: DataFrame) -> DataFrame:
    """Count distinct `events` per coordinate pair `x`, `y`, with the lowest event ID as `id`."""
    events = geolocated_events.selectExpr(
        "event_id", f"{LONG} AS x", f"{LAT} AS y"
    ).distinct()
    return events.groupBy("x", "y").agg(
        count("*").alias("events"), F.min("event_id").alias("id")
    )


def aggregate_by_grid_cell(
    events: DataFrame, cell_sizes: Sequence[float] = HEATMAP_CELL_SIZES
) -> DataFrame:
    """Aggregate event count and intensity per square grid cell, for each cell size."""
    cells = events.withColumn(
        "cell_size", explode(lit([float(size) for size in cell_sizes]))
    )
    return cells.groupBy(
        "cell_size",
        expr(f"int(floor({LONG} / cell_size)) AS cell_x"),
        expr(f"int(floor({LAT} / cell_size)) AS cell_y"),
    ).agg(
        *aliased_exprs(event_count=f"count({INTENSITY_SQL})"),
        *sums_or_zero(total_intensity=INTENSITY_SQL),
    )


def find_dominant_places(scored_events: DataFrame) -> DataFrame:
    """Find each area's most frequent coordinate, with its most common name and share of rows."""
    name_counts = scored_events.groupBy(
        "pcode", LAT, LONG, col("actiongeo_fullname").alias("name")
    ).count()
    most_common = F.min(when(isnotnull("name"), struct(-col("count"), "name")))
    places = name_counts.groupBy("pcode", LAT, LONG).agg(
        F.sum("count").alias("at_place"), most_common["name"].alias("name")
    )
    areas = places.groupBy("pcode").agg(
        F.sum("at_place").alias("row_count"),
        count("*").alias("places"),
        F.min(struct(-col("at_place"), LAT, LONG, "at_place", "name")).alias("top"),
    )
    return areas.selectExpr(
        "pcode",
        "row_count",
        "places",
        f"top.{LAT} AS top_lat",
        f"top.{LONG} AS top_long",
        "top.at_place AS top_rows",
        "top.at_place / row_count AS top_share",
        "top.name AS top_name",
    )


def suggest_districts(geolocated_events: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Find the nearest district and its distance for each place that no district contains."""
    shapes = boundaries.select("adm2_pcode", "geom")
    places = materialise(count_events_by_place(geolocated_events).drop("id"))
    unmatched_places = ShapeIndex(shapes).locate_places(places, "x", "y", "anti")
    return find_nearest_shape(unmatched_places, shapes, "adm2_pcode").select(
        col("y").alias(LAT),
        col("x").alias(LONG),
        "events",
        "adm2_pcode",
        round_half_even("distance", 8).alias("distance"),
    )


def find_hotspots(
    geolocated_events: DataFrame,
    squared_radius: float = HOTSPOT_RADIUS,
    min_events: int = HOTSPOT_MIN_EVENTS,
) -> DataFrame:
    """Cluster places by event density and label each as core, border or noise."""
    places = materialise(
        count_events_by_place(geolocated_events).withColumnRenamed("events", "weight")
    )
    return cluster_by_density(places, squared_radius, min_events).selectExpr(
        "id AS place_id",
        f"y AS {LAT}",
        f"x AS {LONG}",
        "weight AS events",
        "role",
        "cluster AS hotspot_id",
    )


def find_event_chains(
    events: DataFrame, squared_radius: float = CHAIN_RADIUS
) -> DataFrame:
    """Link nearby deduplicated events into chains if they share a code and are at most a day apart."""
    points = events.selectExpr(
        "event_id AS id",
        f"{LONG} AS x",
        f"{LAT} AS y",
        "eventcode",
        "unix_date(event_date) AS day_no",
    )
    clustered = cluster_by_distance(
        materialise(points), squared_radius, within=["eventcode"], step="day_no"
    )
    chains = clustered.groupBy("cluster").agg(
        count("*").alias("size"),
        F.min("day_no").alias("first"),
        F.max("day_no").alias("last"),
    )
    # Most events form singleton clusters. Excluding them keeps the lookup table small.
    return (
        LookupTable(chains.filter("size > 1"), ["cluster"])
        .join(clustered, "left")
        .selectExpr(
            "id AS event_id",
            "cluster AS chain_id",
            "nvl(size, 1) AS chain_size",
            "date_from_unix_date(nvl(first, day_no)) AS first_date",
            "date_from_unix_date(nvl(last, day_no)) AS last_date",
        )
    )


def _load_events_in_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "news_events").filter(in_box(SNAPSHOT_SCOPE.box))


def grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clean events on square grids at three zoom levels."""
    return aggregate_by_grid_cell(load_best_reports(spark, data_dir))


def dominant_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each district's rows at its top coordinate, such as a default geocode."""
    return find_dominant_places(score(load_clean_events(spark, data_dir)))


def nearest_district_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest district for places that fall in the sea, in a lake or on a border."""
    boundaries = load(spark, data_dir, "district_boundaries")
    return suggest_districts(_load_events_in_bbox(spark, data_dir), boundaries)


def place_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of event locations."""
    return find_hotspots(_load_events_in_bbox(spark, data_dir))


def event_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of clean events that share a code and are close in time and space."""
    return find_event_chains(load_best_reports(spark, data_dir))
