"""Builds zipped shapefiles for the tests."""

import io
import struct
import zipfile
from datetime import date
from itertools import accumulate

DBF_FIELD_WIDTHS = {
    "ADM0_PCODE": 4,
    "ADM1_PCODE": 8,
    "ADM2_EN": 60,
    "ADM1_EN": 40,
    "ADM2_PCODE": 12,
}
WGS84_WKT = 'GEOGCS["WGS 84"]'


def make_shape_record(code, rings, name=None):
    """Return a shapefile record as (attributes, rings). A record with no rings is a null shape."""
    attributes = {
        "ADM0_PCODE": "XX",
        "ADM1_PCODE": "P",
        "ADM1_EN": "Province",
        "ADM2_PCODE": code,
        "ADM2_EN": f"District {code}" if name is None else name,
    }
    return attributes, rings


def _encode_shp(records, shape_type):
    body = b""
    for record_number, (_, rings) in enumerate(records, start=1):
        content = struct.pack("<i", 0)
        if rings:
            *ring_offsets, num_points = accumulate(map(len, rings), initial=0)
            coords = [value for ring in rings for point in ring for value in point]
            struct_format = f"<i32xii{len(ring_offsets)}i{len(coords)}d"
            content = struct.pack(
                struct_format,
                shape_type,
                len(rings),
                num_points,
                *ring_offsets,
                *coords,
            )
        body += struct.pack(">ii", record_number, len(content) // 2) + content
    header_prefix = struct.pack(">i20xi", 9994, 50 + len(body) // 2)
    return header_prefix + struct.pack("<ii64x", 1000, shape_type) + body


def _encode_dbf(records, encoding):
    sizes = (
        len(records),
        33 + 32 * len(DBF_FIELD_WIDTHS),
        1 + sum(DBF_FIELD_WIDTHS.values()),
    )
    dbf_bytes = struct.pack("<B3xIHH20x", 3, *sizes)
    for name, width in DBF_FIELD_WIDTHS.items():
        dbf_bytes += struct.pack("<11sc4xB15x", name.encode(), b"C", width)
    dbf_bytes += b"\r"
    for attributes, _ in records:
        values = (
            attributes[name].encode(encoding).ljust(width)
            for name, width in DBF_FIELD_WIDTHS.items()
        )
        dbf_bytes += b" " + b"".join(values)
    return dbf_bytes


def make_shapefile_zip(
    records,
    shape_type=5,
    encoding="utf-8",
    compression=zipfile.ZIP_DEFLATED,
    **overrides,
):
    """Return the bytes of a ZIP archive containing the layer `maps/x_adm2`.

    `overrides` replaces the layer's files by extension; a value of None omits that file.
    """
    layer_files = {
        "shp": _encode_shp(records, shape_type),
        "dbf": _encode_dbf(records, encoding),
        "prj": WGS84_WKT,
        "cpg": encoding.upper(),
    } | overrides
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        zip_file.writestr("maps/x_adm1.shp", _encode_shp([], 5))
        zip_file.writestr("maps/x_adm1.dbf", _encode_dbf([], encoding))
        for extension, content in layer_files.items():
            if content is not None:
                zip_file.writestr(f"maps/x_adm2.{extension}", content)
    return buffer.getvalue()


def make_archive_row(archive_id, zip_bytes, territory="T", year=2022):
    return {
        "archive_id": archive_id,
        "territory": territory,
        "released_on": date(year, 1, 1),
        "file_name": f"{archive_id}.zip",
        "layer_name": "maps/x_adm2.shp",
        "zip_bytes": zip_bytes,
    }
