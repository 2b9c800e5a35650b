"""Decode one polygon layer of a zipped shapefile. Called on the executors by `archives`."""

import codecs
import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np

from eventatlas.functions.rings import group_rings, signed_area

# Constants of the shapefile and dBASE formats.
FILE_CODE = 9994
SHP_HEADER_BYTES = 100
NULL_SHAPE, POLYGON = 0, 5
DBF_BLOCK_BYTES = 32
DBF_HEADER_END = 0x0D
DEFAULT_ENCODING = "iso-8859-1"

# Exceptions that the ZIP, struct and NumPy decoders can raise on corrupt input.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _read_rings(shp: bytes) -> Iterator[list[np.ndarray]]:
    """Yield each record's rings in file order, or an empty list for a null shape."""
    file_code, length_in_words = struct.unpack_from(">i20xi", shp)
    if file_code != FILE_CODE or 2 * length_in_words > len(shp):
        raise ValueError("not a whole shapefile")
    offset = SHP_HEADER_BYTES
    while offset < 2 * length_in_words:
        (record_words,) = struct.unpack_from(">4xI", shp, offset)
        record = shp[offset + 8 : offset + 8 + 2 * record_words]
        offset += 8 + 2 * record_words
        (shape_type,) = struct.unpack_from("<i", record)
        if shape_type == NULL_SHAPE:
            yield []
            continue
        ring_count, point_count = struct.unpack_from("<II", record, 36)
        ring_starts = np.frombuffer(record, "<i4", ring_count, 44)
        points = np.frombuffer(
            record, "<f8", 2 * point_count, 44 + 4 * ring_count
        ).reshape(-1, 2)
        if shape_type != POLYGON or not np.isfinite(points).all():
            raise ValueError("a record is no polygon")
        rings = (
            points[start:stop] for start, stop in pairwise([*ring_starts, point_count])
        )
        yield [ring for ring in rings if len(ring)]


def _read_fields(
    dbf: bytes, field_names: Sequence[str], encoding: str
) -> list[dict[str, str | None]]:
    """Read the named text fields of each record. Blank or missing fields are None."""
    record_count, header_bytes, record_bytes = struct.unpack_from("<4xIHH", dbf)
    if record_bytes == 0 or header_bytes + record_count * record_bytes > len(dbf):
        raise ValueError("the attribute table is cut off")
    field_spans, field_offset = {}, 1
    for offset in range(DBF_BLOCK_BYTES, header_bytes, DBF_BLOCK_BYTES):
        if dbf[offset] == DBF_HEADER_END:
            break
        name, width = struct.unpack_from("<11s5xB", dbf, offset)
        field_spans[name.split(b"\0")[0].decode(DEFAULT_ENCODING).lower()] = (
            field_offset,
            field_offset + width,
        )
        field_offset += width

    def read_field(record_index: int, name: str) -> str | None:
        start, stop = (
            header_bytes + record_index * record_bytes + n
            for n in field_spans.get(name, (0, 0))
        )
        return dbf[start:stop].decode(encoding, "replace").rstrip(" \0") or None

    return [
        {name: read_field(record_index, name) for name in field_names}
        for record_index in range(record_count)
    ]


def _parse_cpg_encoding(cpg: bytes) -> str:
    """Parse the codec name from a .cpg value such as "UTF-8", "1252", "ANSI 1252" or "88591"."""
    encoding = (
        cpg.decode("ascii", "ignore").strip().upper().removeprefix("ANSI").strip()
    )
    if encoding.isdigit():
        encoding = (
            f"iso-8859-{encoding[4:]}"
            if encoding.startswith("8859")
            else f"cp{encoding}"
        )
    try:
        # Probe the codec: some are not text encodings or do not support errors="replace".
        b"\xff".decode(encoding, "replace")
    except (LookupError, ValueError):
        return DEFAULT_ENCODING
    return encoding


def _describe_shape(rings: list[np.ndarray]) -> dict[str, Any]:
    """Return ring and vertex counts, area, a digest of the points, and `geom` as ring arrays."""
    areas = [signed_area(ring) for ring in rings]
    ring_bytes = b"".join(
        struct.pack("<I", len(ring)) + (ring + 0.0).tobytes() for ring in rings
    )
    return {
        "shells": sum(area < 0 for area in areas),
        "holes": sum(area >= 0 for area in areas),
        "vertices": sum(map(len, rings)),
        "area": 0.0 - sum(areas),
        "outline_digest": hashlib.sha256(ring_bytes).hexdigest(),
        "geom": group_rings(rings, [-area for area in areas]) or None,
    }


def read_layer(
    zip_bytes: bytes | None, layer_name: str, fields: Sequence[str]
) -> tuple[str, list[dict[str, Any]]]:
    """Return an archive's status and, if it is 'ok', the records of its layer.

    `layer_name` is the path of the .shp member, or "*" followed by a path suffix.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes or b"")) as archive:
            members = archive.namelist()
            if layer_name.startswith("*"):
                layer_name = min(
                    (m for m in members if m.endswith(layer_name[1:])), default=""
                )
            base = layer_name.rpartition(".")[0]
            members_by_suffix = {
                m[len(base) :].lower(): m for m in members if m.startswith(base)
            }
            if layer_name not in members or ".dbf" not in members_by_suffix:
                return "missing", []
            shp = archive.read(layer_name)
            dbf, prj, cpg = (
                (
                    archive.read(members_by_suffix[suffix])
                    if suffix in members_by_suffix
                    else b""
                )
                for suffix in (".dbf", ".prj", ".cpg")
            )
        if prj.removeprefix(codecs.BOM_UTF8).startswith(b"PROJCS"):
            return "projected", []
        if struct.unpack_from("<i", shp, 32) != (POLYGON,):
            return "not_polygon", []
        records = zip(
            _read_fields(dbf, fields, _parse_cpg_encoding(cpg)),
            _read_rings(shp),
            strict=True,
        )
        return "ok", [
            attributes | _describe_shape(rings) for attributes, rings in records
        ]
    except _CORRUPT_ARCHIVE_ERRORS:
        return "unreadable", []
