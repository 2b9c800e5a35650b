"""Build and parse district GeoJSON features using Spark column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    from_json,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from eventatlas.functions.nesting import collect_ordered_array
from eventatlas.parallel import get_core_count
from eventatlas.session import cap_spark_conf
from eventatlas.sources.documents import to_json_sql
from eventatlas.sources.schemas import GEOMETRY

# Maps published property names to their source boundary columns.
PROPERTIES = {"pcode": "adm2_pcode", "district": "adm2_en", "province": "adm1_en"}

# Declaring `geometry` as a string keeps its raw JSON, so geometries can differ in nesting depth.
_COLLECTION_SCHEMA = """features array<struct<
    properties: struct<pcode: string, district: string, province: string>, geometry: string>>"""

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def district_feature(property_cols: Mapping[str, str] = PROPERTIES) -> Column:
    """Build a boundary row's feature: a Polygon if it has one part, else a MultiPolygon or null."""
    geom = col("geom")
    is_single_part = array_size(geom) == 1
    coordinates = when(is_single_part, geom[0].cast("variant")).otherwise(
        geom.cast("variant")
    )
    geometry = struct(
        when(is_single_part, "Polygon").otherwise("MultiPolygon").alias("type"),
        coordinates.alias("coordinates"),
    )
    properties = struct(
        *(col(source).alias(name) for name, source in property_cols.items())
    )
    return struct(
        lit("Feature").alias("type"),
        properties.alias("properties"),
        when(geom.isNotNull(), geometry).alias("geometry"),
    )


def feature_collection(feature: str, by: str) -> list[Column]:
    """Return the aggregate columns of a FeatureCollection, with features ordered by column `by`."""
    return [
        lit("FeatureCollection").alias("type"),
        collect_ordered_array(feature, by).alias("features"),
    ]


def collection_writer(df: DataFrame, feature: Column, by: str) -> DataFrameWriter:
    """Return a writer for `write_files` of one FeatureCollection, ordered by column `by`.

    Features are serialised in parallel and streamed to the file, so no row ever holds them all.
    """
    features = df.withColumn("feature", feature).selectExpr(
        "1", by, to_json_sql("feature")
    )
    header_and_footer = df.sparkSession.range(1, numPartitions=1).selectExpr(
        """stack(2, 0, '', '{"type":"FeatureCollection","features":[', 2, '', ']}')"""
    )
    lines = (
        features.union(header_and_footer)
        .toDF("section", "place", "line")
        .repartition(1)
    )
    ordered = lines.sortWithinPartitions(*lines.columns)
    numbered = ordered.withColumn("number", monotonically_increasing_id())
    delimited_line_sql = "if(section = 1 AND number > 1, ',' || line, line) AS line"
    return numbered.selectExpr(delimited_line_sql).write.format("text")


def read_features(
    spark: SparkSession, path: str, partition_ddl: str | None = None
) -> DataFrame:
    """Read one row per feature: `feature_no`, its properties, `geometry_json` and `geom`.

    `partition_ddl` declares the partition column of `path`, such as "archive_id bigint".
    """
    reader = spark.read.schema(
        f"{_COLLECTION_SCHEMA}, {partition_ddl}"
        if partition_ddl
        else _COLLECTION_SCHEMA
    )
    # Cap listing parallelism, or Spark launches one task per partition directory.
    with cap_spark_conf(spark, _LISTING_PARALLELISM_KEY, get_core_count(spark)):
        collections = reader.json(path, mode="FAILFAST", multiLine=True)
    partition_cols = collections.drop("features").columns
    features = collections.select(
        *partition_cols, posexplode("features").alias("position", "feature")
    )
    geometry = from_json("feature.geometry", "type string, coordinates string")
    polygons_json = when(
        geometry["type"] == "Polygon",
        concat(lit("["), geometry["coordinates"], lit("]")),
    ).otherwise(geometry["coordinates"])
    return features.select(
        *partition_cols,
        (col("position") + 1).alias("feature_no"),
        "feature.properties.*",
        col("feature.geometry").alias("geometry_json"),
        from_json(polygons_json, GEOMETRY).alias("geom"),
    )
