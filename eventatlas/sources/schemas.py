"""Explicit schemas for every table that a job reads. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()

# Nested arrays, outermost first: polygons, rings (shell first), points, [x, y].
GEOMETRY = ArrayType(ArrayType(ArrayType(ArrayType(DOUBLE))))


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


AREA = schema(adm2_en=TEXT, adm2_pcode=TEXT, adm1_en=TEXT, adm1_pcode=TEXT)

NEWS_EVENTS = schema(
    event_id=LONG,
    sqldate=LONG,
    eventcode=TEXT,
    actiongeo_fullname=TEXT,
    actiongeo_countrycode=TEXT,
    actiongeo_lat=DOUBLE,
    actiongeo_long=DOUBLE,
    goldsteinscale=DOUBLE,
    nummentions=LONG,
    numsources=LONG,
    numarticles=LONG,
    avgtone=DOUBLE,
    sourceurl=TEXT,
    added_at=TIMESTAMP,
)

# Feed columns kept by extraction.
REPORT = schema(
    event_id=LONG,
    sqldate=LONG,
    eventcode=TEXT,
    actiongeo_fullname=TEXT,
    actiongeo_lat=DOUBLE,
    actiongeo_long=DOUBLE,
    goldsteinscale=DOUBLE,
    nummentions=LONG,
    numsources=LONG,
)

# Feed columns required by batch extraction; streaming and merge jobs also need `added_at`.
WORLD_REPORT = schema(REPORT, actiongeo_countrycode=TEXT)
ARRIVING_REPORT = schema(WORLD_REPORT, added_at=TIMESTAMP)

RAW_EVENTS = schema(REPORT, event_date=DATE)
CLEAN_EVENTS = schema(RAW_EVENTS, AREA)

# Input to the index and dashboard jobs, provided by both the clean table and district event store.
TAGGED_EVENTS = schema(
    AREA, event_date=DATE, eventcode=TEXT, goldsteinscale=DOUBLE, nummentions=LONG
)
ARRIVING_EVENT = schema(TAGGED_EVENTS, added_at=TIMESTAMP)
DISTRICT_EVENTS = schema(ARRIVING_EVENT, incident_id=LONG, numsources=LONG)

DISTRICT_BOUNDARIES = schema(AREA, geom=GEOMETRY)

RELEASE = schema(archive_id=LONG, territory=TEXT, released_on=DATE, file_name=TEXT)
BOUNDARY_ARCHIVES = schema(RELEASE, layer_name=TEXT, zip_bytes=BinaryType())
RELEASE_RECORD = schema(RELEASE, feature_no=INT, status=TEXT)
BOUNDARY_RECORDS = schema(
    RELEASE_RECORD,
    AREA,
    adm0_pcode=TEXT,
    shells=INT,
    holes=INT,
    vertices=INT,
    area=DOUBLE,
    outline_digest=TEXT,
    geom=GEOMETRY,
)

INDEX_MEASURES = schema(
    total_intensity=DOUBLE,
    event_count=LONG,
    mean_goldstein=DOUBLE,
    intensity_per_event=DOUBLE,
)
WEEKLY_INDEX = schema(schema(week=DATE, province_name=TEXT), INDEX_MEASURES)
DISTRICT_SUMMARY = schema(
    schema(pcode=TEXT, district_name=TEXT, province_name=TEXT), INDEX_MEASURES
)
PERIOD_COMPARISON = schema(
    pcode=TEXT,
    curr_intensity=DOUBLE,
    curr_events=LONG,
    prev_intensity=DOUBLE,
    prev_events=LONG,
    intensity_change=DOUBLE,
)
NATIONAL_TREND = schema(
    week=DATE,
    intensity=DOUBLE,
    rolling4=DOUBLE,
    grand_mean=DOUBLE,
    is_peak=BooleanType(),
)

# Unrounded partial aggregates used to derive the index measures; additive across batches.
TALLY = schema(intensity=DOUBLE, events=LONG, scale_sum=DOUBLE, scale_count=LONG)
