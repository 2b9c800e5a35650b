"""Read zipped boundary releases into a DataFrame, decoding them in parallel on the executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    desc,
    length,
    lit,
    regexp_extract,
    shiftrightunsigned,
    substring_index,
    try_to_date,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from eventatlas.functions.dates import utc_date
from eventatlas.parallel import repartition_scan
from eventatlas.sources import schemas
from eventatlas.sources.shapefile import read_layer
from eventatlas.sources.tables import read_table
from eventatlas.sources.workspace import materialise_with_metrics, distribute_package

# Approximate number of points in each Arrow batch of decoded records.
POINTS_PER_BATCH = 200_000

# Opening an archive and writing a file for it cost about as much as decoding this many bytes.
ARCHIVE_OVERHEAD_BYTES = 16 * 1024


def read_archives(
    spark: SparkSession, path: str, layer: str | None = None
) -> DataFrame:
    """Read archives from a table or, if `layer` is given, from a ZIP file or a directory of them.

    `layer` is the path of the district layer inside each ZIP, or "*" followed by a path suffix,
    as in "*_adm2.shp". Territory and release date are parsed from TERRITORY_yyyymmdd.zip names.
    Other files use their stem as the territory and their modification date as the release date.
    """
    if layer is None:
        table = read_table(spark, path, schemas.BOUNDARY_ARCHIVES)
        cost_bytes = zeroifnull(length("zip_bytes")) + ARCHIVE_OVERHEAD_BYTES
        return repartition_scan(table, "archive_id", cost_bytes)
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.[zZ][iI][pP]", recursiveFileLookup=True
    )
    file_name = substring_index("path", "/", -1)
    pattern = r"^(.*?)(?:_(\d{8}))?\.\w+$"
    parsed_date = try_to_date(regexp_extract(file_name, pattern, 2), "yyyyMMdd")
    return files.select(
        shiftrightunsigned(xxhash64("path"), 1).alias("archive_id"),
        regexp_extract(file_name, pattern, 1).alias("territory"),
        coalesce(parsed_date, utc_date("modificationTime")).alias("released_on"),
        file_name.alias("file_name"),
        lit(layer).alias("layer_name"),
        col("content").alias("zip_bytes"),
    )


def decode_archives(archives: DataFrame) -> DataFrame:
    """Decode each archive into `schemas.BOUNDARY_RECORDS` rows: a header, then its records.

    The header has `feature_no` 0 and carries the archive's `status`, so rejected and empty
    archives still appear in the output. A bad archive never fails the job.
    """
    release_cols = schemas.RELEASE.names
    attribute_cols = [*schemas.AREA.names, "adm0_pcode"]
    arrow_schema = to_arrow_schema(schemas.BOUNDARY_RECORDS)

    def to_list_array(
        groups: list, values: pa.Array, mask: pa.Array | None = None
    ) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, groups)]), values, mask=mask
        )

    def to_batch(rows: list[dict]) -> pa.RecordBatch:
        # Convert points from NumPy to Arrow in bulk, without creating Python objects for them.
        shapes = [row.pop("geom", None) or [] for row in rows]
        polygons = [polygon for shape in shapes for polygon in shape]
        rings = [ring for polygon in polygons for ring in polygon]
        coordinates = np.concatenate([np.empty((0, 2)), *rings]).ravel()
        points = pa.ListArray.from_arrays(
            np.arange(0, len(coordinates) + 1, 2), coordinates
        )
        null_mask = pa.array([not shape for shape in shapes])
        geom = to_list_array(
            shapes, to_list_array(polygons, to_list_array(rings, points)), null_mask
        )
        batch = pa.RecordBatch.from_pylist(rows, arrow_schema)
        return batch.set_column(arrow_schema.get_field_index("geom"), "geom", geom)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, point_count = [], 0
        for archive in (row for batch in batches for row in batch.to_pylist()):
            status, records = read_layer(
                archive["zip_bytes"], archive["layer_name"], attribute_cols
            )
            header = {name: archive[name] for name in release_cols} | {"status": status}
            for feature_no, record in enumerate([{}, *records]):
                rows.append(header | record | {"feature_no": feature_no})
                point_count += 1 + record.get("vertices", 0)
                if point_count >= POINTS_PER_BATCH:
                    yield to_batch(rows)
                    rows, point_count = [], 0
        if rows:
            yield to_batch(rows)

    distribute_package(archives.sparkSession)
    source = archives.select(*schemas.BOUNDARY_ARCHIVES.names)
    return source.mapInArrow(decode_partition, schemas.BOUNDARY_RECORDS)


def select_latest_releases(records: DataFrame, num_releases: int = 1) -> DataFrame:
    """Select the rows of each territory's latest valid releases; `recency` 1 is the current one.

    Each task keeps only its own latest `num_releases` before the shuffle, so a territory with
    many releases does not cause skew.
    """
    recency_window = Window.partitionBy("territory").orderBy(
        desc("released_on"), desc("archive_id")
    )
    ranked = records.where("status = 'ok'").withColumn(
        "recency", dense_rank().over(recency_window)
    )
    return ranked.where(col("recency") <= num_releases)


def select_rejected_archives(records: DataFrame) -> DataFrame:
    """Select the rejected archives, with the reason in `status`."""
    return records.where("status != 'ok'").select(
        "archive_id", "territory", "file_name", "status"
    )


def read_boundaries(
    spark: SparkSession, path: str, layer: str | None = None
) -> DataFrame:
    """Read district boundaries from a table or, if `layer` is given, from zipped shapefiles.

    Only the latest release of each territory is kept, to avoid double-counting its events.
    """
    if layer is None:
        table = read_table(
            spark, path, schemas.DISTRICT_BOUNDARIES, schemas.RELEASE_RECORD
        )
    else:
        records = decode_archives(read_archives(spark, path, layer))
        table, metrics = materialise_with_metrics(
            records, statuses="collect_set(status)"
        )
        if "ok" not in metrics["statuses"]:
            raise ValueError(
                f"{path} has no usable layer {layer}: {metrics['statuses']}"
            )
    if set(schemas.RELEASE_RECORD.names) <= set(table.columns):
        table = select_latest_releases(table).where("feature_no > 0")
    return table.select(*schemas.DISTRICT_BOUNDARIES.names)
