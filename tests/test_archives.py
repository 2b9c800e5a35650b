"""Tests for boundary archives: ingest, export, validation, releases and the worldwide spatial join."""

import json
import random
import zipfile
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from eventatlas.jobs import outputs
from eventatlas.jobs.boundaries import (
    export_boundaries_geojson,
    ingest_boundary_archives,
    run_export,
    run_ingest,
)
from eventatlas.jobs.updates import (
    open_boundary_table,
    upsert_releases,
    upsert_boundary_releases,
)
from eventatlas.plans.releases import (
    boundary_release_changes,
    load_boundary_records,
    locate_events_worldwide,
    validate_boundaries,
)
from eventatlas.sources.archives import read_archives, select_rejected_archives
from eventatlas.sources.shapefile import read_layer
from eventatlas.sources.tables import table_path
from tests.support import brute
from tests.support.archives import (
    make_archive_row,
    make_shape_record,
    make_shapefile_zip,
)
from tests.support.rows import (
    assert_same_rows,
    make_dataframe,
    read_rows,
    rectangle,
    ring,
    write_tables,
)

SQUARE = [rectangle(0, 0, 1, 1)]
SHELL = rectangle(0, 0, 8, 8)
LAKE = rectangle(1, 1, 7, 7)[::-1]
ISLAND = rectangle(2, 2, 6, 6)
POND = rectangle(3, 3, 4, 4)[::-1]


def decode(zip_bytes):
    return read_layer(zip_bytes, "maps/x_adm2.shp", ["adm2_pcode", "adm2_en"])


def get_polygons(record):
    return [[points.tolist() for points in polygon] for polygon in record["geom"]]


def collect_usable_records(spark, data_dir):
    return load_boundary_records(spark, data_dir).filter("feature_no > 0").collect()


def collect_current_records(spark, data_dir):
    records = collect_usable_records(spark, data_dir)
    sorted_records = sorted(records, key=lambda row: (row.released_on, row.archive_id))
    latest_archive_ids = {row.territory: row.archive_id for row in sorted_records}
    return [
        row for row in records if latest_archive_ids[row.territory] == row.archive_id
    ]


# The malformed archives below are synthetic.
@pytest.mark.parametrize(
    ("status", "zip_bytes"),
    [
        ("unreadable", None),
        ("unreadable", make_shapefile_zip([make_shape_record("A", SQUARE)])[:-30]),
        (
            "unreadable",
            make_shapefile_zip([make_shape_record("A", SQUARE)], dbf=b"short"),
        ),
        ("missing", make_shapefile_zip([], shp=None)),
        ("missing", make_shapefile_zip([], dbf=None, prj="PROJCS[]")),
        ("projected", make_shapefile_zip([], shape_type=3, prj="PROJCS[]")),
        (
            "not_polygon",
            make_shapefile_zip([make_shape_record("A", SQUARE)], shape_type=3),
        ),
        ("ok", make_shapefile_zip([], prj=None, cpg=None)),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_archive_gets_first_applicable_status(status, zip_bytes):
    assert decode(zip_bytes) == (status, [])


@pytest.mark.parametrize(
    "method", ["ZIP_STORED", "ZIP_DEFLATED", "ZIP_BZIP2", "ZIP_LZMA"]
)
def test_corrupt_archive_does_not_raise(method):
    # Simulate corruption by overwriting one random byte per iteration.
    records = [make_shape_record("A", [SHELL, LAKE]), make_shape_record("B", SQUARE)]
    rng = random.Random(4)
    valid_zip = make_shapefile_zip(records, compression=getattr(zipfile, method))
    for _ in range(3000):
        corrupt_zip = bytearray(valid_zip)
        corrupt_zip[rng.randrange(len(valid_zip))] = rng.randrange(256)
        assert decode(bytes(corrupt_zip))[0] in {"ok", "unreadable", "missing"}


@pytest.mark.parametrize(
    ("encoding", "cpg"),
    [
        ("utf-8", "UTF-8\n"),
        ("cp1252", "ANSI 1252"),
        *(
            ("latin-1", invalid_cpg)
            for invalid_cpg in (None, "hex", "rot13", "idna", "undefined", "a\0b")
        ),
    ],
)
def test_decodes_names_with_cpg_encoding_or_fallback(encoding, cpg):
    _, (record,) = decode(
        make_shapefile_zip(
            [make_shape_record("", SQUARE, " Crénölzãr ")], encoding=encoding, cpg=cpg
        )
    )
    assert (record["adm2_pcode"], record["adm2_en"]) == (None, " Crénölzãr")


def test_assigns_each_hole_to_smallest_enclosing_shell():
    _, (record,) = decode(
        make_shapefile_zip([make_shape_record("A", [POND, LAKE, SHELL, ISLAND])])
    )
    assert get_polygons(record) == [[SHELL, LAKE], [ISLAND, POND]]


def test_keeps_orphan_hole_as_polygon():
    _, (record,) = decode(make_shapefile_zip([make_shape_record("A", [*SQUARE, POND])]))
    assert (record["shells"], record["holes"], get_polygons(record)) == (
        1,
        1,
        [SQUARE, [POND]],
    )


def test_assigns_holes_to_shells_in_large_multipolygon():
    corners = [(4 * x, 4 * y) for x in range(40) for y in range(40)]
    shells = [rectangle(x, y, x + 3, y + 3) for x, y in corners]
    holes = [rectangle(x + 1, y + 1, x + 2, y + 2)[::-1] for x, y in corners]
    _, (record,) = decode(
        make_shapefile_zip([make_shape_record("A", holes[::-1] + shells)])
    )
    assert get_polygons(record) == [
        list(pair) for pair in zip(shells, holes, strict=True)
    ]


def test_ingest_lists_records_and_rejected_archives(spark, tmp_path):
    valid_zip = make_shapefile_zip(
        [
            make_shape_record("A", [POND, LAKE, SHELL, ISLAND], "Ōsa 岛"),
            make_shape_record("A", [], ""),
        ]
    )
    archives = [
        make_archive_row(1, valid_zip),
        make_archive_row(2, None),
        make_archive_row(3, make_shapefile_zip([])),
    ]
    assert_same_rows(
        ingest_boundary_archives(
            spark, write_tables(tmp_path, boundary_archives=archives)
        ),
        [
            (1, 1, "ok", "Ōsa 岛", "A", "Province", "P", 2, 2, 20, 64.0 - 36 + 16 - 1),
            (1, 2, "ok", None, "A", "Province", "P", 0, 0, 0, 0.0),
            (2, 0, "unreadable", *[None] * 8),
        ],
    )


def test_ingests_and_exports_directory_of_zip_files(spark, tmp_path):
    input_dir = tmp_path / "zips"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    records = [
        make_shape_record("A", [SHELL, LAKE, ISLAND], "Ōsa 岛"),
        make_shape_record("B", SQUARE),
        make_shape_record("", []),
    ]
    (input_dir / "north_20240301.zip").write_bytes(make_shapefile_zip(records))
    (input_dir / "bare.zip").write_bytes(make_shapefile_zip([]))
    (input_dir / "broken.zip").write_bytes(b"made up for the test, not a ZIP file")

    job_args = (spark, str(input_dir), str(output_dir), "*_adm2.shp")
    assert run_ingest(*job_args) == {"records": 3, "rejected": 1}
    first_record = (
        spark.read.parquet(str(output_dir / outputs.BOUNDARIES))
        .filter("feature_no = 1")
        .first()
    )
    assert (first_record.territory, first_record.released_on) == (
        "north",
        date(2024, 3, 1),
    )
    assert first_record.geom == [[SHELL, LAKE], [ISLAND]]

    for _ in range(2):
        assert run_export(*job_args) == {"maps": 2, "rejected": 1}
    files = (output_dir / outputs.BOUNDARY_MAPS).glob("*/*.json")
    empty_geojson, populated_geojson = sorted(
        (file.read_text(encoding="utf-8") for file in files), key=len
    )
    assert json.loads(empty_geojson) == {"type": "FeatureCollection", "features": []}
    assert "Ōsa 岛" in populated_geojson
    features = json.loads(populated_geojson)["features"]
    assert features[0]["properties"] == {
        "pcode": "A",
        "district": "Ōsa 岛",
        "province": "Province",
    }
    assert [feature["geometry"] for feature in features] == [
        {"type": "MultiPolygon", "coordinates": [[SHELL, LAKE], [ISLAND]]},
        {"type": "Polygon", "coordinates": SQUARE},
        None,
    ]
    rejected_df = spark.read.parquet(str(output_dir / outputs.REJECTED_ARCHIVES))
    assert_same_rows(
        rejected_df.select("file_name", "status"), [("broken.zip", "unreadable")]
    )


def test_export_includes_every_record_with_simplified_geometry(spark, data_dir):
    features = {
        row[:2]: row for row in export_boundaries_geojson(spark, data_dir).collect()
    }
    source_records = collect_usable_records(spark, data_dir)
    assert len(features) == len(source_records)
    for source in source_records:
        feature = features[source.archive_id, source.feature_no]
        assert feature[2:5] == (source.adm2_pcode, source.adm2_en, source.adm1_en)
        assert (feature.shells, feature.holes) == (source.shells, source.holes)
        if source.geom is None:
            assert (feature.vertices, feature.geometry_json) == (0, None)
            continue
        geometry = json.loads(feature.geometry_json)
        simplified = geometry["coordinates"]
        simplified = [simplified] if geometry["type"] == "Polygon" else simplified
        assert feature.vertices == sum(
            len(points) for polygon in simplified for points in polygon
        )
        brute.assert_valid_simplification(source.geom, simplified, 0.01)


@pytest.mark.parametrize(
    ("count", "size", "most"), [(6000, 0, 400), (300, 200_000, 40)]
)
def test_limits_archives_per_partition_for_single_input_split(
    spark, tmp_path, configure, count, size, most
):
    configure(
        {
            "spark.sql.files.minPartitionNum": "64",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    # The payload is synthetic; only its size matters.
    archives = [make_archive_row(n, bytes(size) or None) for n in range(count)]
    archives_path = table_path(
        write_tables(tmp_path, boundary_archives=archives), "boundary_archives"
    )
    partition_counts = (
        read_archives(spark, archives_path)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == count
    assert max(row["count"] for row in partition_counts) <= most


def test_validation_detects_each_defect_type(spark, tmp_path):
    records = [
        make_shape_record("sound", [SHELL, ring((0, 4), (2, 3), (2, 5))]),
        make_shape_record("", [], ""),
        make_shape_record("twice", SQUARE),
        make_shape_record("twice", [SHELL[:-1]]),
        make_shape_record("short", [ring((0, 0), (1, 1))]),
        make_shape_record("stutter", [[SHELL[0], *SHELL]]),
        make_shape_record("bow", [ring((0, 0), (3, 3), (3, 0), (0, 1))]),
        make_shape_record("pierced", [SHELL, rectangle(7, 1, 9, 2)[::-1]]),
        make_shape_record("", SQUARE),
    ]
    archives = [
        make_archive_row(1, make_shapefile_zip(records)),
        make_archive_row(2, make_shapefile_zip([make_shape_record("sound", SQUARE)])),
    ]
    defects_df = validate_boundaries(
        spark, write_tables(tmp_path, boundary_archives=archives)
    )
    expected = {
        2: ["no_geometry", "no_code", "no_name"],
        3: ["repeated_code"],
        4: ["repeated_code", "open_ring"],
        5: ["open_ring"],
        6: ["repeated_point"],
        7: ["self_crossing"],
        8: ["self_crossing"],
        9: ["no_code"],
    }
    assert_same_rows(
        defects_df.select("archive_id", "feature_no", "defect"),
        [
            (1, feature_no, defect)
            for feature_no, defects in expected.items()
            for defect in defects
        ],
    )


def test_self_intersections_match_brute_force(spark, sample_dir):
    self_intersecting = [
        row
        for row in collect_usable_records(spark, sample_dir)
        if brute.has_self_intersection(row.geom)
    ]
    actual_df = validate_boundaries(spark, sample_dir).filter(
        "defect = 'self_crossing'"
    )
    expected = [(row.archive_id, row.feature_no) for row in self_intersecting]
    assert_same_rows(actual_df.select("archive_id", "feature_no"), expected)


def test_detects_changes_between_two_latest_usable_releases(spark, tmp_path):
    codes = ["same", "renamed", "reshaped", "both", "removed", ""]
    old_records = [make_shape_record(code, SQUARE, "old") for code in codes] + [
        make_shape_record("blank", [], "")
    ]
    new_records = [
        make_shape_record("same", SQUARE, "old"),
        make_shape_record("same", [SHELL], "a repeat that does not count"),
        make_shape_record("renamed", SQUARE, ""),
        make_shape_record("reshaped", [SHELL], "old"),
        make_shape_record("both", [], "new"),
        make_shape_record("added", SQUARE, "new"),
        make_shape_record("blank", [], ""),
    ]
    archives = [
        make_archive_row(
            9, make_shapefile_zip([make_shape_record("ancient", SQUARE)]), year=2020
        ),
        make_archive_row(1, make_shapefile_zip(old_records)),
        make_archive_row(2, make_shapefile_zip(new_records)),
        make_archive_row(3, None, year=2025),
        make_archive_row(4, make_shapefile_zip(old_records), "single"),
        make_archive_row(
            5, make_shapefile_zip([make_shape_record("last", SQUARE, "old")]), "emptied"
        ),
        make_archive_row(6, make_shapefile_zip([]), "emptied"),
    ]
    assert_same_rows(
        boundary_release_changes(
            spark, write_tables(tmp_path, boundary_archives=archives)
        ),
        [
            ("T", "renamed", "renamed", "old", None),
            ("T", "reshaped", "reshaped", "old", "old"),
            ("T", "both", "both", "old", "new"),
            ("T", "removed", "removed", "old", None),
            ("T", "added", "added", None, "new"),
            ("emptied", "last", "removed", "old", None),
        ],
    )


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 1)])
def test_release_upsert_is_idempotent_and_order_independent(spark, tmp_path, order):
    old_zip = make_shapefile_zip(
        [make_shape_record("A", SQUARE), make_shape_record("B", SQUARE)]
    )
    new_zip = make_shapefile_zip([make_shape_record("A", [SHELL])])
    batches = [
        [
            make_archive_row(1, old_zip),
            make_archive_row(2, old_zip, "kept"),
            make_archive_row(3, old_zip, "emptied"),
        ],
        [
            make_archive_row(4, new_zip),
            make_archive_row(5, None, "kept", 2025),
            make_archive_row(6, make_shapefile_zip([]), "emptied"),
        ],
    ]
    for batch_index in order:
        batch_df = make_dataframe(spark, "boundary_archives", batches[batch_index])
        upsert_releases(open_boundary_table(spark, str(tmp_path)), batch_df)
    stored_df = open_boundary_table(spark, str(tmp_path)).read()
    assert_same_rows(
        stored_df.filter("feature_no > 0").select(
            "territory", "archive_id", "adm2_pcode", "geom"
        ),
        [
            ("T", 4, "A", [[SHELL]]),
            ("kept", 2, "A", [SQUARE]),
            ("kept", 2, "B", [SQUARE]),
        ],
    )
    assert_same_rows(
        select_rejected_archives(stored_df), [(5, "kept", "5.zip", "unreadable")]
    )


def test_release_upsert_rewrites_only_affected_territory(spark, tmp_path):
    table = open_boundary_table(spark, str(tmp_path))
    zip_bytes = make_shapefile_zip([make_shape_record("A", SQUARE)])
    archives = [make_archive_row(n, zip_bytes, f"T{n}") for n in range(100)]
    for batch in (archives, [make_archive_row(100, zip_bytes, "T7", 2025)]):
        upsert_releases(table, make_dataframe(spark, "boundary_archives", batch))
    (v2_dir,) = tmp_path.glob("v2-*")
    assert_same_rows(
        spark.read.parquet(str(v2_dir)).select("archive_id").distinct(), [(100,)]
    )
    assert table.read().filter("feature_no > 0").count() == 100


def test_upsert_boundary_releases(spark, data_dir):
    actual_df = upsert_boundary_releases(spark, data_dir)
    expected = [
        [row[name] for name in actual_df.columns]
        for row in collect_current_records(spark, data_dir)
    ]
    assert_same_rows(actual_df, expected)


def test_locate_events_worldwide(spark, data_dir, any_size):
    records = collect_current_records(spark, data_dir)
    record_edges = [(row, brute.get_edges(row.geom)) for row in records if row.geom]
    bounding_boxes = [
        (row, *edges[:, :2].min(axis=0), *edges[:, :2].max(axis=0))
        for row, edges in record_edges
    ]
    expected = set()
    for event in read_rows(data_dir, "news_events"):
        x, y = event["actiongeo_long"], event["actiongeo_lat"]
        if x is None or y is None or x != x or y != y:
            continue
        matches = [
            (row.territory, row.feature_no, row.adm2_pcode)
            for row, west, south, east, north in bounding_boxes
            if west < x < east and south < y < north and brute.contains(row.geom, x, y)
        ]
        expected |= {
            (event["event_id"], *match) for match in matches or [(None, None, None)]
        }
    assert any(row[1] for row in expected)
    assert_same_rows(locate_events_worldwide(spark, data_dir), expected)
