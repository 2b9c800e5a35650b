"""Job that dissolves districts into provinces for a province-level map."""

from pyspark.sql import DataFrame, SparkSession

from eventatlas.functions.geometry import ring_counts
from eventatlas.functions.numbers import aliased_exprs
from eventatlas.jobs import outputs
from eventatlas.jobs.outputs import Report, report
from eventatlas.operators.edges import extract_upward_edges
from eventatlas.operators.overlay import dissolve
from eventatlas.parallel import repartition_by_keys
from eventatlas.plans.districts import compute_area_and_centroid
from eventatlas.sources.archives import read_boundaries
from eventatlas.sources.documents import write_files
from eventatlas.sources.geojson import collection_writer, district_feature
from eventatlas.sources.tables import table_path
from eventatlas.sources.workspace import materialise_with_metrics, new_work_folder

GEOJSON_PROPERTIES = {"pcode": "adm1_pcode", "province": "adm1_en"}


def dissolve_provinces(boundaries_df: DataFrame) -> DataFrame:
    """Return each province's name (first in sort order), district count and dissolved geometry.

    The geometry is null if none of the province's districts has one.
    """
    shapes_df = boundaries_df.selectExpr("adm1_pcode", "adm2_pcode AS label", "geom")
    attributes_df = boundaries_df.groupBy("adm1_pcode").agg(
        *aliased_exprs(adm1_en="min(adm1_en)", districts="int(count(*))")
    )
    return attributes_df.join(
        dissolve(repartition_by_keys(shapes_df, "label"), "adm1_pcode"),
        "adm1_pcode",
        "left",
    )


def run_provinces(
    spark: SparkSession, boundaries_path: str, output_dir: str, layer: str | None = None
) -> tuple[DataFrame, Report]:
    """Overwrite the unsimplified province GeoJSON map and return the provinces and job report."""
    districts_df = read_boundaries(spark, boundaries_path, layer)
    provinces_df, metrics = materialise_with_metrics(
        dissolve_provinces(districts_df), provinces="count(*)"
    )
    writer = collection_writer(
        provinces_df, district_feature(GEOJSON_PROPERTIES), by="adm1_pcode"
    )
    write_files(spark, {outputs.PROVINCE_MAP: writer}, output_dir)
    return provinces_df, report("provinces", **metrics)


def province_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's geometry, polygon and hole counts, area and perimeter."""
    boundaries_path = table_path(data_dir, "district_boundaries")
    provinces_df, _ = run_provinces(
        spark, boundaries_path, new_work_folder(spark, "provinces")
    )
    edges_df = extract_upward_edges(provinces_df.select("adm1_pcode", "geom"))
    perimeters_df = edges_df.groupBy("adm1_pcode").agg(
        *aliased_exprs(perimeter="sum(hypot(x2 - x1, y2 - y1))")
    )
    measurements_df = compute_area_and_centroid(provinces_df, "adm1_pcode").join(
        perimeters_df, "adm1_pcode"
    )
    attribute_cols, (shells, holes, _) = provinces_df.drop("geom").columns, ring_counts(
        "geom"
    )
    return (
        provinces_df.join(measurements_df, "adm1_pcode", "left")
        .select(
            *attribute_cols,
            shells.alias("polygons"),
            holes,
            "area",
            "perimeter",
            "geom"
        )
        .fillna(0)
    )
