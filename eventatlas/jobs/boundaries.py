"""Jobs that convert zipped boundary releases to a Parquet table or GeoJSON web maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from eventatlas.config import MAP_TOLERANCE
from eventatlas.functions.geometry import ring_counts
from eventatlas.jobs import outputs
from eventatlas.jobs.outputs import Report, report
from eventatlas.operators.simplify import simplify_shapes
from eventatlas.plans.releases import RECORD_KEYS
from eventatlas.sources import schemas
from eventatlas.sources.archives import (
    decode_archives,
    read_archives,
    select_rejected_archives,
)
from eventatlas.sources.files import join
from eventatlas.sources.geojson import (
    PROPERTIES,
    district_feature,
    feature_collection,
    read_features,
)
from eventatlas.sources.tables import read_table, table_path, write_table
from eventatlas.sources.workspace import (
    materialise,
    materialise_with_metrics,
    new_work_folder,
)


def _write_rejected_archives(records: DataFrame, output_dir: str) -> int:
    write_metrics = write_table(
        select_rejected_archives(records), join(output_dir, outputs.REJECTED_ARCHIVES)
    )
    return write_metrics["row_count"]


def run_ingest(
    spark: SparkSession, archives_path: str, output_dir: str, layer: str | None = None
) -> Report:
    """Overwrite the boundary table with records from valid archives, and list rejected archives.

    See `read_archives` for `archives_path` and `layer`. The table can be passed to `run_clean`.
    """
    records = materialise(decode_archives(read_archives(spark, archives_path, layer)))
    write_metrics = write_table(
        records.filter("feature_no > 0"), join(output_dir, outputs.BOUNDARIES)
    )
    return report(
        "ingest",
        records=write_metrics["row_count"],
        rejected=_write_rejected_archives(records, output_dir),
    )


def run_export(
    spark: SparkSession,
    archives_path: str,
    output_dir: str,
    layer: str | None = None,
    tolerance: float = MAP_TOLERANCE,
) -> Report:
    """Overwrite the simplified maps with one FeatureCollection partition per valid archive."""
    simplified = simplify_shapes(
        decode_archives(read_archives(spark, archives_path, layer)), tolerance
    )
    records, metrics = materialise_with_metrics(
        simplified, maps=expr("count_if(status = 'ok' AND feature_no = 0)")
    )
    feature = when(col("feature_no") > 0, district_feature())
    features = records.filter("status = 'ok'").select(
        *RECORD_KEYS, feature.alias("feature")
    )
    # Opening files dominates the cost, so pin the count to stop AQE coalescing small partitions.
    num_partitions = max(records.rdd.getNumPartitions(), 1)
    collections = (
        features.repartition(num_partitions, "archive_id")
        .groupBy("archive_id")
        .agg(*feature_collection("feature", "feature_no"))
    )
    writer = collections.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("archive_id").json(
        join(output_dir, outputs.BOUNDARY_MAPS), ignoreNullFields=False
    )
    return report(
        "export", **metrics, rejected=_write_rejected_archives(records, output_dir)
    )


def ingest_boundary_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from valid archives, plus a `feature_no` 0 row per rejected archive."""
    output_dir = new_work_folder(spark, "ingest")
    run_ingest(spark, table_path(data_dir, "boundary_archives"), output_dir)
    records = read_table(
        spark, join(output_dir, outputs.BOUNDARIES), schemas.BOUNDARY_RECORDS
    )
    rejected_schema = schemas.schema(archive_id=schemas.LONG, status=schemas.TEXT)
    rejected = read_table(
        spark, join(output_dir, outputs.REJECTED_ARCHIVES), rejected_schema
    )
    return records.unionByName(rejected.withColumn("feature_no", lit(0)), True).select(
        *RECORD_KEYS,
        "status",
        *schemas.AREA.names,
        "shells",
        "holes",
        "vertices",
        "area"
    )


def export_boundaries_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the GeoJSON maps and return the features read back from the output files."""
    output_dir = new_work_folder(spark, "export")
    run_export(spark, table_path(data_dir, "boundary_archives"), output_dir)
    features = read_features(
        spark, join(output_dir, outputs.BOUNDARY_MAPS), "archive_id bigint"
    )
    return features.select(
        *RECORD_KEYS, *PROPERTIES, *ring_counts("geom"), "geometry_json"
    )
