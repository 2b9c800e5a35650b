"""Row factories with valid defaults for the standard tables, and helpers for comparing results."""

import math
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from eventatlas import definitions
from eventatlas.sources.tables import STANDARD_TABLES

LATEST_DATE = date(2026, 6, 11)
LATEST_DATE_NOON = datetime(2026, 6, 11, 12, tzinfo=UTC)


def make_news_row(event_id, x=100.5, y=0.5, **overrides):
    return {
        "event_id": event_id,
        "sqldate": 20260611,
        "eventcode": "190",
        "actiongeo_fullname": "Place, Province, Country",
        "actiongeo_countrycode": "ID",
        "actiongeo_lat": y,
        "actiongeo_long": x,
        "goldsteinscale": -10.0,
        "nummentions": 1,
        "numsources": 1,
        "numarticles": 1,
        "avgtone": -1.0,
        "sourceurl": f"https://news.example/{event_id}",
        "added_at": LATEST_DATE_NOON,
    } | overrides


def make_incident_row(incident_id=1, **overrides):
    return {
        "incident_id": incident_id,
        "event_date": LATEST_DATE,
        "eventcode": "190",
        "goldsteinscale": -10.0,
        "nummentions": 1,
        "numsources": 1,
        "adm2_en": "District A",
        "adm2_pcode": "A",
        "adm1_en": "Province",
        "adm1_pcode": "P",
        "added_at": LATEST_DATE_NOON,
    } | overrides


def make_district_row(code, geom, **overrides):
    return {
        "adm2_pcode": code,
        "adm2_en": f"District {code}",
        "adm1_pcode": "P",
        "adm1_en": "Province",
        "geom": geom,
    } | overrides


def ring(*points):
    """Return a closed ring through the given points."""
    return [[float(x), float(y)] for x, y in (*points, points[0])]


def rectangle(west, south, east, north):
    """Return a rectangular ring in clockwise order, the shapefile winding order for shells."""
    return ring((west, south), (west, north), (east, north), (east, south))


def write_rows(path, table_name, rows):
    """Write rows of a standard table as one Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(STANDARD_TABLES[table_name])),
        path,
    )
    return str(path)


def write_tables(data_dir, **tables):
    """Write all standard tables to `data_dir`. Omitted tables are written empty."""
    for table_name in STANDARD_TABLES:
        write_rows(
            Path(data_dir) / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def make_dataframe(spark, table_name, rows):
    """Create a DataFrame from rows using a standard table's schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(STANDARD_TABLES[table_name]))
    )


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in STANDARD_TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir, name):
    """Run one of the library's SQL definitions and return its rows as dicts."""
    return run_sql(data_dir, definitions.sql(name)).to_pylist()


def _order(row):
    return [
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in row
    ]


def assert_same_rows(actual_df, expected, tolerance=1e-9):
    """Assert that a DataFrame matches the expected rows (tuples or dicts), ignoring row order."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_order)
    expected_rows = sorted(
        (tuple(r.values() if isinstance(r, dict) else r) for r in expected), key=_order
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for a, b in zip(actual_row, expected_row, strict=True):
            use_tolerance = isinstance(a, float) and isinstance(b, (int, float))
            is_equal = (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
                if use_tolerance
                else a == b
            )
            assert is_equal, f"{actual_row} instead of {expected_row}"
