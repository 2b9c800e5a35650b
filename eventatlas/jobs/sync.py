"""Job that syncs a clean table with the latest full snapshot of a feed that has no event IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct
from pyspark.sql.types import StructType

from eventatlas.config import BoundingBox
from eventatlas.functions.events import in_box
from eventatlas.functions.numbers import nan_to_null
from eventatlas.jobs.outputs import Report, report
from eventatlas.operators.containment import ShapeIndex
from eventatlas.operators.ranking import keep_best_per_key
from eventatlas.plans.cleaning import DEDUP_KEYS, assign_districts, build_district_index
from eventatlas.sources import schemas
from eventatlas.sources.archives import read_boundaries
from eventatlas.sources.tables import read_table
from eventatlas.sources.versioned import VersionedTable
from eventatlas.sources.workspace import materialise_with_metrics

PULL_SCHEMA = StructType(
    [column for column in schemas.RAW_EVENTS if column.name != "event_id"]
)
SYNCED_EVENTS_SCHEMA = schemas.schema(PULL_SCHEMA, schemas.AREA)


def open_synced_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a clean table without event IDs, partitioned by day and stored in monthly folders."""
    return VersionedTable(
        spark, path, SYNCED_EVENTS_SCHEMA, col("sqldate"), per_folder=100
    )


def deduplicate_reports_without_ids(
    snapshot_df: DataFrame, bbox: BoundingBox
) -> DataFrame:
    """Keep the report with the most sources for each event inside the bounding box.

    Ties are broken by location name, Goldstein scale and mention count, ascending with nulls last.
    The ordering covers all non-key columns, so the result is independent of input order.
    """
    sort_exprs = ("-numsources", "actiongeo_fullname", "goldsteinscale", "nummentions")
    sort_key = F.expr(
        f"struct({', '.join(f'isnull({expr}), {expr}' for expr in sort_exprs)})"
    )
    valid_df = snapshot_df.filter(in_box(bbox)).withColumn(
        "goldsteinscale", nan_to_null("goldsteinscale")
    )
    return keep_best_per_key(valid_df, DEDUP_KEYS, sort_key, choose=min_by)


def sync_pull(
    table: VersionedTable,
    snapshot_df: DataFrame,
    district_index: ShapeIndex,
    bbox: BoundingBox,
) -> DataFrame:
    """Sync the table to the cleaned snapshot, rewriting only the daily partitions that differ.

    Returns the rows of both sides with an `outcome`: 'inserted', 'expired', 'replaced' or 'kept'.
    """

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        # A struct join key is null-safe, so events without a district still match.
        join_key = struct(*DEDUP_KEYS, "adm2_pcode").alias("key")
        return df.select(join_key, struct(*SYNCED_EVENTS_SCHEMA.names).alias(alias))

    clean_df = assign_districts(
        deduplicate_reports_without_ids(snapshot_df, bbox), district_index
    )
    outcome_expr = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'expired'
                      WHEN old = new THEN 'kept' ELSE 'replaced' END AS outcome"""
    joined_df = to_keyed_struct(table.read(), "old").join(
        to_keyed_struct(clean_df, "new"), "key", "full"
    )
    diff_df, metrics = materialise_with_metrics(
        joined_df.selectExpr("nvl(new, old) AS row", outcome_expr).select(
            "row.*", "outcome"
        ),
        days="collect_set(if(outcome = 'kept', NULL, sqldate))",
    )
    if changed_days := metrics["days"]:
        current_df = diff_df.filter("outcome != 'expired'").filter(
            col("sqldate").isin(changed_days)
        )
        table.commit(current_df, changed_days)
    return diff_df


def run_sync(
    spark: SparkSession,
    raw_path: str,
    boundaries_path: str,
    path: str,
    bbox: BoundingBox,
    layer: str | None = None,
) -> tuple[DataFrame, Report]:
    """Run `sync_pull` on the table at `path`. A snapshot missing a column leaves it unchanged."""
    snapshot_df = read_table(spark, raw_path, PULL_SCHEMA)
    table = open_synced_table(spark, path)
    district_index = build_district_index(
        read_boundaries(spark, boundaries_path, layer)
    )
    diff_df = sync_pull(table, snapshot_df, district_index, bbox)
    outcome_counts = dict(diff_df.groupBy("outcome").count().collect())
    return diff_df, report("sync", version=table.version, **outcome_counts)
