"""Change detection and validation for boundary releases across territories.

The transforms take the output of `decode_archives`, including header rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, isnull, lit, struct, when

from eventatlas.functions.events import LAT, LONG, has_coordinates
from eventatlas.operators.containment import ShapeIndex
from eventatlas.operators.edges import (
    EDGES_CROSS,
    find_intersecting_edges,
    extract_upward_edges,
)
from eventatlas.parallel import repartition_by_keys
from eventatlas.sources.archives import (
    decode_archives,
    select_latest_releases,
    read_archives,
)
from eventatlas.sources.tables import load, table_path
from eventatlas.sources.workspace import materialise

RECORD_KEYS = ["archive_id", "feature_no"]


def compare_releases(records: DataFrame) -> DataFrame:
    """Find the district codes that differ between each territory's two latest releases.

    Outlines are compared by their digests, so no geometry is shuffled.
    """
    latest_releases = select_latest_releases(records.drop("geom"), 2)
    with_release_count = latest_releases.withColumn(
        "releases", F.max("recency").over(Window.partitionBy("territory"))
    )
    record = struct("feature_no", "adm2_en", "outline_digest")
    district_versions = (
        with_release_count.filter("releases = 2 AND adm2_pcode IS NOT NULL")
        .groupBy("territory", "adm2_pcode")
        .agg(
            F.min(when(col("recency") == 2, record)).alias("old"),
            F.min(when(col("recency") == 1, record)).alias("new"),
        )
    )
    name_changed = ~equal_null("old.adm2_en", "new.adm2_en")
    geometry_changed = col("old.outline_digest") != col("new.outline_digest")
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(name_changed & geometry_changed, "both")
        .when(name_changed, "renamed")
        .when(geometry_changed, "reshaped")
    )
    return district_versions.select(
        "territory",
        "adm2_pcode",
        change_type.alias("change_type"),
        col("old.adm2_en").alias("old_name"),
        col("new.adm2_en").alias("new_name"),
    ).filter("change_type IS NOT NULL")


def find_defects(records: DataFrame) -> DataFrame:
    """Return one row per record and defect that would break district assignment or the map."""
    is_feature = col("feature_no") > 0
    records = materialise(
        records.select(
            *RECORD_KEYS, "territory", "adm2_pcode", "adm2_en", "geom"
        ).filter(is_feature)
    )
    # Repartition by record first so that the edges need no additional shuffle.
    edges = extract_upward_edges(
        repartition_by_keys(records.select(*RECORD_KEYS, "geom"), *RECORD_KEYS)
    )
    intersections = find_intersecting_edges(edges, EDGES_CROSS, RECORD_KEYS)
    self_intersecting = intersections.groupBy(*RECORD_KEYS).agg(
        lit(True).alias("self_crossing")
    )

    # Reduce geometry to flags before the records are shuffled.
    flags = records.selectExpr(
        *RECORD_KEYS,
        "territory",
        "adm2_pcode",
        "geom IS NULL AS no_geometry",
        "adm2_pcode IS NULL AS no_code",
        "adm2_en IS NULL AS no_name",
        """exists(flatten(geom), ring -> size(ring) < 4 OR get(ring, 0) != try_element_at(ring, -1))
           AS open_ring""",
        """exists(flatten(geom), ring -> size(filter(ring, (p, i) -> p = get(ring, i + 1))) > 0)
           AS repeated_point""",
    )
    pcode_count = count("adm2_pcode").over(
        Window.partitionBy("archive_id", "adm2_pcode")
    )
    flags = flags.withColumn("repeated_code", pcode_count > 1).join(
        self_intersecting, RECORD_KEYS, "left"
    )
    unpivoted = flags.unpivot(
        [*RECORD_KEYS, "territory", "adm2_pcode"], None, "defect", "applies"
    )
    return unpivoted.filter("applies").select(
        *RECORD_KEYS, "defect", "territory", "adm2_pcode"
    )


def locate_in_releases(feed: DataFrame, records: DataFrame) -> DataFrame:
    """Left-join each geolocated event to every boundary in the latest releases that contains it."""
    shapes = select_latest_releases(records).select(
        "territory", "feature_no", "adm2_pcode", "geom"
    )
    events = feed.filter(has_coordinates()).select("event_id", LONG, LAT).distinct()
    return ShapeIndex(shapes).locate(events, LONG, LAT).drop(LONG, LAT)


def load_boundary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the boundary archives in a data directory."""
    return decode_archives(
        read_archives(spark, table_path(data_dir, "boundary_archives"))
    )


def boundary_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the districts added, removed, renamed or reshaped in each territory's latest release."""
    return compare_releases(load_boundary_records(spark, data_dir))


def validate_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the defects in all downloaded boundary records."""
    return find_defects(load_boundary_records(spark, data_dir))


def locate_events_worldwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match events from all countries to the current districts of all archived territories."""
    return locate_in_releases(
        load(spark, data_dir, "news_events"), load_boundary_records(spark, data_dir)
    )
