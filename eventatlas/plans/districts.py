"""Spatial analysis of districts: adjacency, overlaps, areas, regional trends and simplification."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    collect_set,
    count,
    equal_null,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    when,
)

from eventatlas.config import MAP_TOLERANCE
from eventatlas.functions.events import LAT, LONG, has_coordinates
from eventatlas.functions.numbers import aliased_exprs
from eventatlas.operators.containment import ShapeIndex
from eventatlas.operators.edges import (
    ENDPOINT_COLUMNS,
    explode_edges,
    explode_rings,
    extract_upward_edges,
)
from eventatlas.operators.graphs import connected_components, smooth_over_graph
from eventatlas.operators.overlay import find_overlapping_pairs
from eventatlas.operators.simplify import simplify_shapes
from eventatlas.parallel import repartition_scan
from eventatlas.plans.cleaning import load_best_reports
from eventatlas.plans.periods import (
    get_latest_date,
    aggregate_periods,
    with_change_and_trend,
)
from eventatlas.plans.places import count_events_by_place
from eventatlas.plans.scoring import load_scored_events
from eventatlas.sources.tables import load
from eventatlas.sources.workspace import materialise

PAIR_KEYS = ["pcode_a", "pcode_b"]
POINT_BYTES = 16


def _explode_district_pairs(df: DataFrame, districts: str) -> DataFrame:
    """Explode a small array of districts that share an edge or a point into pairs `a` < `b`."""
    multi_district = df.filter(f"size({districts}) > 1")
    pairs = multi_district.withColumn("a", explode(districts)).withColumn(
        "b", explode(districts)
    )
    return pairs.filter("a < b").drop(districts)


def find_neighbours(boundaries: DataFrame) -> DataFrame:
    """Find pairs of districts that share an edge, with their border's edge count and length."""
    edges = extract_upward_edges(boundaries.select("adm2_pcode", "adm1_pcode", "geom"))
    edge_districts = expr("collect_set(struct(adm2_pcode, adm1_pcode)) AS owners")
    shared_edges = (
        edges.groupBy(*ENDPOINT_COLUMNS)
        .agg(edge_districts)
        .transform(_explode_district_pairs, "owners")
        .selectExpr("*", "a.adm2_pcode AS pcode_a", "b.adm2_pcode AS pcode_b")
    )
    borders = shared_edges.groupBy(*PAIR_KEYS).agg(
        *aliased_exprs(
            shared_edges="count_if(x1 != x2 OR y1 != y2)",
            border_length="sum(hypot(x2 - x1, y2 - y1))",
            same_province="every(a.adm1_pcode = b.adm1_pcode)",
        )
    )
    return borders.filter("shared_edges > 0")


def find_overlaps(boundaries: DataFrame, places: DataFrame) -> DataFrame:
    """Find overlapping district pairs and count the events in both. `places` must be distinct."""
    shapes = boundaries.selectExpr("adm2_pcode AS label", "geom")
    index = ShapeIndex(shapes)
    shared_events = (
        index.locate_places(places.select("x", "y", "events"), "x", "y", "inner")
        .groupBy("x", "y", "events")
        .agg(collect_set("label").alias("codes"))
        .transform(_explode_district_pairs, "codes")
        .select("a", "b", "events")
    )
    overlaps = shared_events.union(
        find_overlapping_pairs(shapes, index).withColumn("events", lit(0))
    )
    return (
        overlaps.groupBy("a", "b")
        .agg(F.sum("events"))
        .toDF(*PAIR_KEYS, "shared_events")
    )


def compute_area_and_centroid(shapes: DataFrame, key: str) -> DataFrame:
    """Compute the planar `area` and centroid for each `key` that has a shape."""
    # Use each ring's first point as its origin to preserve precision for very small rings.
    rings = explode_rings(shapes.select(key, "geom")).selectExpr(
        "*", "ring[0][0] AS x0", "ring[0][1] AS y0"
    )
    triangles = explode_edges(rings).selectExpr(
        "*", "((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) / 2 AS triangle"
    )
    ring_totals = triangles.groupBy(key, "polygon_no", "ring_no").agg(
        *aliased_exprs(
            signed_area="sum(triangle)",
            moment_x="sum(triangle * (x0 + x1 + x2) / 3)",
            moment_y="sum(triangle * (y0 + y1 + y2) / 3)",
        )
    )
    # Add exterior rings and subtract holes, regardless of winding order.
    signed_rings = ring_totals.selectExpr(
        "*", "signum(signed_area) * if(ring_no = 1, 1, -1) AS sense"
    )
    return signed_rings.groupBy(key).agg(
        *aliased_exprs(
            area="sum(sense * signed_area)",
            centre_long="try_divide(sum(sense * moment_x), sum(sense * signed_area))",
            centre_lat="try_divide(sum(sense * moment_y), sum(sense * signed_area))",
        )
    )


def aggregate_all_districts(scored: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compute unrounded period totals for every district, zero-filling those with no events."""
    totals = aggregate_periods(scored, ["adm2_pcode"], get_latest_date(scored))
    return boundaries.select("adm2_pcode").join(totals, "adm2_pcode", "left").fillna(0)


def build_choropleth(scored: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compute each district's centroid for labelling, area and current intensity per unit area."""
    totals = aggregate_all_districts(scored, boundaries)
    return totals.join(
        compute_area_and_centroid(boundaries, "adm2_pcode"), "adm2_pcode", "left"
    ).selectExpr(
        "adm2_pcode",
        "area",
        "centre_long",
        "centre_lat",
        "curr_intensity",
        "curr_intensity - prev_intensity AS intensity_change",
        "try_divide(curr_intensity, area) AS density",
    )


def cluster_rising_districts(scored: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Group upward-trending districts into connected components based on shared borders."""
    trends = with_change_and_trend(
        aggregate_periods(scored, ["adm2_pcode"], get_latest_date(scored))
    )
    upward_trends = trends.filter("trend = 'up'").select("adm2_pcode", "curr_intensity")
    rising_districts = materialise(boundaries.join(upward_trends, "adm2_pcode"))
    components = connected_components(
        find_neighbours(rising_districts).select(*PAIR_KEYS).toDF("a", "b")
    )
    members = rising_districts.join(
        components.toDF("adm2_pcode", "region"), "adm2_pcode", "left"
    ).selectExpr(
        "adm2_pcode", "curr_intensity", "nvl(region, adm2_pcode) AS cluster_id"
    )
    cluster_window = Window.partitionBy("cluster_id")
    return members.withColumns(
        {
            "cluster_size": count("*").over(cluster_window).cast("int"),
            "cluster_intensity": F.sum("curr_intensity").over(cluster_window),
        }
    )


def smooth_district_intensity(scored: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Blend each district's current intensity 50/50 with its neighbours' smoothed intensity."""
    node_values = aggregate_all_districts(scored, boundaries).selectExpr(
        "adm2_pcode AS node", "curr_intensity AS value"
    )
    edges = find_neighbours(boundaries).select(*PAIR_KEYS).toDF("a", "b")
    return smooth_over_graph(node_values, edges).toDF(
        "adm2_pcode", "curr_intensity", "smoothed"
    )


def simplify_rings(
    boundaries: DataFrame, tolerance: float = MAP_TOLERANCE
) -> DataFrame:
    """Return one row per simplified ring, with its vertex count before and after."""
    shapes = boundaries.selectExpr(
        "adm2_pcode",
        "geom",
        "transform(geom, rings -> transform(rings, r -> size(r))) AS sizes",
    )
    return explode_rings(simplify_shapes(shapes, tolerance)).selectExpr(
        "adm2_pcode",
        "polygon_no",
        "ring_no",
        "sizes[polygon_no - 1][ring_no - 1] AS vertices_before",
        "size(ring) AS vertices_after",
        "ring",
    )


def find_reassignments(
    events: DataFrame, boundaries: DataFrame, tolerance: float = MAP_TOLERANCE
) -> DataFrame:
    """Find events whose district assignment changes when the boundaries are simplified.

    `counted_in` (original) and `shown_in` (simplified) hold comma-separated district codes, or
    null if unmatched. `effect` is 'lost' if the event matches no simplified district, 'gained' if
    it matches no original district, and 'moved' otherwise.
    """
    original = boundaries.select("adm2_pcode", "geom")
    both_versions = original.withColumn("on_map", lit(False)).unionByName(
        simplify_shapes(original, tolerance).withColumn("on_map", lit(True))
    )
    points = events.select("event_id", LAT, LONG)
    joined = ShapeIndex(both_versions).locate(points, LONG, LAT, "inner")
    codes_template = "nullif(array_join(sort_array(collect_list(adm2_pcode) FILTER (WHERE {})), ','), '')"
    assignments = joined.groupBy(*points.columns).agg(
        expr(codes_template.format("NOT on_map")).alias("counted_in"),
        expr(codes_template.format("on_map")).alias("shown_in"),
    )
    effect = when(isnull("shown_in"), "lost").when(isnull("counted_in"), "gained")
    changed = assignments.filter(~equal_null("counted_in", "shown_in"))
    return changed.withColumn("effect", effect.otherwise("moved"))


def load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the district boundaries in `data_dir`, repartitioned to use all cores."""
    row_bytes = array_size(flatten(flatten("geom"))) * POINT_BYTES
    return repartition_scan(
        load(spark, data_dir, "district_boundaries"), "adm2_pcode", row_bytes
    )


def district_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of districts that share a border."""
    return find_neighbours(load_boundaries(spark, data_dir))


def overlapping_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping districts and the number of events double-counted in each overlap."""
    places = count_events_by_place(
        load(spark, data_dir, "news_events").filter(has_coordinates())
    )
    return find_overlaps(load_boundaries(spark, data_dir), places)


def choropleth_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise intensity by area so that large districts do not dominate the map."""
    boundaries = load(spark, data_dir, "district_boundaries")
    return build_choropleth(load_scored_events(spark, data_dir), boundaries)


def rising_district_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent districts with rising unrest."""
    boundaries = load(spark, data_dir, "district_boundaries")
    return cluster_rising_districts(load_scored_events(spark, data_dir), boundaries)


def smoothed_district_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth 30-day intensity over adjacent districts to separate regional patterns from noise."""
    return smooth_district_intensity(
        load_scored_events(spark, data_dir), load_boundaries(spark, data_dir)
    )


def simplify_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the district boundaries for the web map, keeping every shape valid."""
    return simplify_rings(load_boundaries(spark, data_dir))


def simplification_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean events whose district on the web map differs from their assigned district."""
    return find_reassignments(
        load_best_reports(spark, data_dir), load_boundaries(spark, data_dir)
    )
