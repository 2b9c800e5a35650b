"""Read and write event and boundary tables stored as Parquet or in the session catalog."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventatlas.functions.dates import month_key
from eventatlas.sources import schemas
from eventatlas.sources.files import HadoopFolder, join, split
from eventatlas.sources.versioned import VERSIONS_DIR, VersionedTable
from eventatlas.sources.workspace import observe

CATALOG_PREFIX = "table:"
MONTH_COLUMN = "event_month"

# Schemas of the standard tables in a data directory, each stored as NAME.parquet.
STANDARD_TABLES = {
    "news_events": schemas.NEWS_EVENTS,
    "district_events": schemas.DISTRICT_EVENTS,
    "district_boundaries": schemas.DISTRICT_BOUNDARIES,
    "revised_boundaries": schemas.DISTRICT_BOUNDARIES,
    "boundary_archives": schemas.BOUNDARY_ARCHIVES,
}


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has an unexpected type."""


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    optional: StructType | None = None,
) -> DataFrame:
    """Read the `schema` columns from a Parquet path, versioned table or catalog `table:NAME`.

    Parquet would read a missing column as nulls, so it raises an error unless listed in `optional`.
    """

    def resolve_schema(stored_names: list[str] | None) -> StructType:
        available = {name.lower() for name in stored_names or schema.names}
        if missing := [name for name in schema.names if name not in available]:
            raise SchemaMismatchError(f"{location} has no column {', '.join(missing)}")
        return StructType(
            [*schema, *(field for field in optional or () if field.name in available)]
        )

    if location.startswith(CATALOG_PREFIX):
        df = spark.table(location.removeprefix(CATALOG_PREFIX))
        return df.to(resolve_schema(df.columns))
    folder = HadoopFolder(spark, location)
    if folder.exists(VERSIONS_DIR):
        stored_names = VersionedTable(spark, location, schema).stored_names
        return VersionedTable(spark, location, resolve_schema(stored_names)).read()
    stored_names = None if set(location) & set("*?[{") else folder.parquet_columns()
    if stored_names is None and not folder.exists("_SUCCESS"):
        # Not a successfully written empty table, so let Spark discover the files or fail.
        stored_names = spark.read.parquet(location).columns
    read_schema = resolve_schema(stored_names)
    return (
        spark.read.schema(read_schema).parquet(location).selectExpr(*read_schema.names)
    )


def read_validated_table(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read all columns of a table, validating its merged file schema against `schema`."""
    if location.startswith(CATALOG_PREFIX):
        df = spark.table(location.removeprefix(CATALOG_PREFIX))
    else:
        df = spark.read.parquet(location, mergeSchema=True)
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'absent')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{location}: {'; '.join(mismatches)}")
    return df


def write_table(
    df: DataFrame, path: str, by_month: bool = False, **metrics: Column | str
) -> dict[str, Any]:
    """Overwrite a Parquet table and return its `row_count` and any additional `metrics`.

    The existing table stays in place until the write completes. With `by_month`, the output is
    partitioned by the month of `sqldate`.
    """
    if by_month:
        df = df.withColumn(MONTH_COLUMN, month_key("sqldate")).hint(
            "rebalance", MONTH_COLUMN
        )
    observed_df, observation = observe(df, row_count="count(*)", **metrics)
    parent, name = split(path)
    folder = HadoopFolder(df.sparkSession, parent)
    with folder.staging() as staging:
        observed_df.write.parquet(
            join(parent, staging, name), partitionBy=MONTH_COLUMN if by_month else None
        )
        folder.swap_in(join(staging, name), name)
    return observation.get


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table in `data_dir`."""
    return join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table from `data_dir`."""
    return read_table(spark, table_path(data_dir, name), STANDARD_TABLES[name])
