"""Jobs that migrate stored events to a new release of the district boundaries.

Events with coordinates are reassigned. Those without are apportioned by the intersection area of
the old and new districts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, collect_set, expr, lit, struct

from eventatlas.config import UNKNOWN_CODE
from eventatlas.functions.events import LAT, LONG
from eventatlas.functions.numbers import aliased_exprs, sums_or_zero
from eventatlas.jobs import outputs
from eventatlas.jobs.outputs import Report, report
from eventatlas.jobs.updates import open_clean_table
from eventatlas.operators.containment import ShapeIndex
from eventatlas.operators.edges import extract_upward_edges
from eventatlas.operators.lookup import LookupTable
from eventatlas.operators.overlay import compute_intersection_area
from eventatlas.parallel import repartition_by_keys
from eventatlas.plans.cleaning import (
    assign_districts,
    build_district_index,
    load_clean_events,
)
from eventatlas.plans.districts import compute_area_and_centroid
from eventatlas.plans.scoring import DISTRICT_KEYS, score, sum_aggregates
from eventatlas.sources import schemas
from eventatlas.sources.archives import read_boundaries
from eventatlas.sources.files import join
from eventatlas.sources.tables import load, read_table, table_path, write_table
from eventatlas.sources.versioned import VersionedTable
from eventatlas.sources.workspace import (
    materialise,
    materialise_with_metrics,
    new_work_folder,
)

# Minimum fraction of an old district that a new one must cover to inherit part of its history.
MIN_OVERLAP_SHARE = 1e-6

# Geometries are equal if at most this fraction of their area differs, to allow for rounding error.
SAME_GEOMETRY_TOLERANCE = 1e-10

CROSSWALK_SCHEMA = schemas.schema(
    old_pcode=schemas.TEXT,
    new_pcode=schemas.TEXT,
    shared_area=schemas.DOUBLE,
    weight=schemas.DOUBLE,
    events=schemas.DOUBLE,
    intensity=schemas.DOUBLE,
)


def _symmetric_difference(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows found in only one input, tagged with `side` (0 left, 1 right)."""
    union_df = left_df.withColumn("side", lit(0)).unionByName(
        right_df.withColumn("side", lit(1))
    )
    sides_df = union_df.groupBy(*left_df.columns).agg(
        *aliased_exprs(side="min(side)", last_side="max(side)")
    )
    return sides_df.filter("side = last_side").drop("last_side")


def apply_boundary_release(
    table: VersionedTable, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Update a clean table's district assignments from the `old_df` to the `new_df` boundaries.

    Only events inside the old or new geometry of a changed district are reassigned, and only daily
    partitions with changed rows are rewritten. Returns the deleted (`side` 0) and inserted
    (`side` 1) rows. Applying a release is idempotent.
    """
    changed_index = ShapeIndex(
        _symmetric_difference(old_df, new_df).selectExpr(
            "adm2_pcode AS changed", "geom"
        )
    )
    affected_df = materialise(
        changed_index.locate(table.read(), LONG, LAT, "semi", stored=True)
    )
    events_df = affected_df.drop(*schemas.AREA.names).distinct()
    reassigned_df = assign_districts(events_df, build_district_index(new_df))
    changes_df, metrics = materialise_with_metrics(
        _symmetric_difference(affected_df, reassigned_df),
        days=collect_set(table.partition),
    )
    if changed_days := metrics["days"]:
        row_key = struct("event_id", *schemas.AREA.names)
        deleted_keys = LookupTable(
            changes_df.filter("side = 0").select(row_key.alias("row")), ["row"]
        )
        retained_df = deleted_keys.join(
            table.read(changed_days).withColumn("row", row_key), "anti", hot_keys=False
        )
        table.commit(
            retained_df.drop("row").unionByName(
                changes_df.filter("side = 1").drop("side")
            ),
            changed_days,
        )
    return changes_df


def summarise_reassignments(
    changes_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Count events gained and lost per affected week and district, with old and new totals."""
    keys = ["week", *DISTRICT_KEYS]
    deleted_df, inserted_df = (
        score(changes_df.filter(f"side = {side}")).select(*keys, "event_id")
        for side in (0, 1)
    )
    count_exprs = aliased_exprs(gained="count_if(side = 1)", lost="count_if(side = 0)")
    union_df = before_df.withColumn("is_new", lit(False)).union(
        after_df.withColumn("is_new", lit(True))
    )
    sum_exprs = sums_or_zero(
        old_count="if(is_new, 0, events)",
        new_count="if(is_new, events, 0)",
        old_intensity="if(is_new, 0, intensity)",
        new_intensity="if(is_new, intensity, 0)",
    )
    change_counts_df = (
        _symmetric_difference(deleted_df, inserted_df).groupBy(*keys).agg(*count_exprs)
    )
    return change_counts_df.join(score(union_df).groupBy(*keys).agg(*sum_exprs), keys)


def _explode_to_grid_cells(shapes_df: DataFrame, alias: str) -> DataFrame:
    """Emit each shape's label, area, bounds and edge hash per grid cell in its bounding box."""
    edges_df = extract_upward_edges(shapes_df).filter("x1 != x2 OR y1 != y2")
    outlines_df = edges_df.groupBy("label").agg(
        *aliased_exprs(
            west="min(least(x1, x2))",
            east="max(greatest(x1, x2))",
            south="min(y1)",
            north="max(y2)",
            outline="bit_xor(xxhash64(x1, y1, x2, y2))",
        )
    )
    return (
        outlines_df.join(
            compute_area_and_centroid(shapes_df, "label").select("label", "area"),
            "label",
        )
        .selectExpr(
            f"struct(*) AS {alias}", "explode(sequence(floor(west), floor(east))) AS x"
        )
        .selectExpr(
            "*", f"explode(sequence(floor({alias}.south), floor({alias}.north))) AS y"
        )
    )


def build_district_crosswalk(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Map each `old_pcode` to its overlapping `new_pcode`s, with `shared_area` and `weight`.

    An old district with exact geometry matches maps only to those, ignoring any other overlaps.
    Most districts are unchanged and are matched by their edge hash alone.
    """
    old_shapes_df, new_shapes_df = (
        materialise(
            repartition_by_keys(
                districts_df.selectExpr("adm2_pcode AS label", "geom"), "label"
            )
        )
        for districts_df in (old_df, new_df)
    )
    cell_pairs_df = _explode_to_grid_cells(old_shapes_df, "o").join(
        _explode_to_grid_cells(new_shapes_df, "n"), ["x", "y"]
    )
    candidates_df = materialise(
        cell_pairs_df.filter("o.west < n.east AND n.west < o.east")
        .filter("o.south < n.north AND n.south < o.north")
        .selectExpr(
            "o.label AS a",
            "n.label AS b",
            "o.area",
            "o.outline = n.outline AS same_edges",
            f"abs(o.area - n.area) <= {SAME_GEOMETRY_TOLERANCE}D * o.area AS same_size",
        )
        .distinct()
        .withColumn("is_unchanged", bool_or("same_edges").over(Window.partitionBy("a")))
        .filter("same_size OR NOT is_unchanged")
    )
    overlaps_df = compute_intersection_area(
        candidates_df.filter("NOT same_edges").select("a", "b"),
        old_shapes_df,
        new_shapes_df,
    )
    return (
        candidates_df.join(overlaps_df, ["a", "b"], "left")
        .withColumn("shared_area", expr("if(same_edges, area, shared_area)"))
        .filter(f"shared_area > 0 AND shared_area >= {MIN_OVERLAP_SHARE}D * area")
        .withColumn(
            "is_twin",
            expr(
                f"same_size AND area - shared_area <= {SAME_GEOMETRY_TOLERANCE}D * area"
            ),
        )
        .withColumn("has_twin", bool_or("is_twin").over(Window.partitionBy("a")))
        .filter("is_twin OR NOT has_twin")
        .selectExpr(
            "a AS old_pcode",
            "b AS new_pcode",
            "shared_area",
            "shared_area / sum(shared_area) OVER (PARTITION BY a) AS weight",
        )
    )


def run_rebase(
    spark: SparkSession,
    events_path: str,
    boundaries_path: str,
    revised_path: str,
    output_dir: str,
) -> Report:
    """Overwrite the district crosswalk and the weekly history apportioned to the new districts.

    Codes with no matching new district map to `UNKNOWN`, so all totals are preserved.
    """
    old_df = read_boundaries(spark, boundaries_path)
    new_df = read_boundaries(spark, revised_path)
    scored_df = score(read_table(spark, events_path, schemas.TAGGED_EVENTS))
    weekly_df = materialise(
        sum_aggregates(scored_df, "week", col("pcode").alias("old_pcode"))
    )
    all_codes_df = weekly_df.unionByName(
        old_df.selectExpr("adm2_pcode AS old_pcode"), allowMissingColumns=True
    )
    weighted_exprs = ["weight * events AS events", "weight * intensity AS intensity"]
    crosswalk_df = materialise(
        sum_aggregates(all_codes_df, "old_pcode")
        .join(build_district_crosswalk(old_df, new_df), "old_pcode", "left")
        .fillna({"new_pcode": UNKNOWN_CODE, "shared_area": 0.0, "weight": 1.0})
        .selectExpr("old_pcode", "new_pcode", "shared_area", "weight", *weighted_exprs)
    )
    mapped_df = weekly_df.join(crosswalk_df.drop("events", "intensity"), "old_pcode")
    history_df = sum_aggregates(
        mapped_df.selectExpr("week", "new_pcode", *weighted_exprs), "week", "new_pcode"
    )
    crosswalk_metrics = write_table(crosswalk_df, join(output_dir, outputs.CROSSWALK))
    history_metrics = write_table(history_df, join(output_dir, outputs.REBASED_HISTORY))
    return report(
        "rebase",
        pairs=crosswalk_metrics["row_count"],
        district_weeks=history_metrics["row_count"],
    )


def run_reassign(
    spark: SparkSession, path: str, boundaries_path: str, revised_path: str
) -> Report:
    """Run `apply_boundary_release` on the clean table at `path` and count the changed events."""
    table = open_clean_table(spark, path)
    old_df = read_boundaries(spark, boundaries_path)
    new_df = read_boundaries(spark, revised_path)
    changed_ids_df = (
        apply_boundary_release(table, old_df, new_df).select("event_id").distinct()
    )
    return report("reassign", version=table.version, events=changed_ids_df.count())


def reassign_after_boundary_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the revised boundaries to a stored clean table and summarise the weekly changes."""
    table = open_clean_table(spark, new_work_folder(spark, "clean"))
    table.commit(load_clean_events(spark, data_dir))
    before_df = table.read()
    old_df = load(spark, data_dir, "district_boundaries")
    new_df = load(spark, data_dir, "revised_boundaries")
    return summarise_reassignments(
        apply_boundary_release(table, old_df, new_df), before_df, table.read()
    )


def rebase_district_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosswalk apportioning events and intensity from old to revised districts."""
    output_dir = new_work_folder(spark, "rebase")
    table_names = ("district_events", "district_boundaries", "revised_boundaries")
    run_rebase(spark, *(table_path(data_dir, name) for name in table_names), output_dir)
    return read_table(spark, join(output_dir, outputs.CROSSWALK), CROSSWALK_SCHEMA)
