"""Read and write CSV with a header, in a dialect that round-trips names exactly.

Each table is a single named file, so use this only for summaries, which grow with weeks and areas.
"""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from eventatlas.sources.documents import write_files
from eventatlas.sources.files import split

# Quotes are doubled as in RFC 4180, and whitespace around values is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An empty field is null and a quoted empty field is an empty string. Spark only distinguishes them
# when `nullValue` is set to something else, here a Unicode noncharacter.
_NULL_SENTINEL = "\uffff"


def sort_into_single_partition(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Repartition a summary into a single partition sorted by `sort_cols`."""
    return df.repartition(1).sortWithinPartitions(*sort_cols)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer for `write_files`. Prepare `df` with `sort_into_single_partition`."""
    return df.write.format("csv").options(header=True, **CSV_OPTIONS)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a single CSV file, replacing `path` only once the new file is complete."""
    directory, file_name = split(path)
    write_files(df.sparkSession, {file_name: csv_writer(df.coalesce(1))}, directory)


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        mode="FAILFAST", multiLine=True, nullValue=_NULL_SENTINEL, **CSV_OPTIONS
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    by_position: bool = False,
    only: str | None = None,
) -> DataFrame:
    """Read CSV files, optionally filtered by the `only` glob, failing on malformed values.

    The header must also match the schema's column names, unless `by_position` is set.
    """
    reader = _csv_reader(spark)
    return reader.csv(
        path, schema, header=True, enforceSchema=by_position, pathGlobFilter=only
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return a CSV file's column names exactly as written, including duplicate or empty ones."""
    return list(_csv_reader(spark).csv(path).first() or ())
