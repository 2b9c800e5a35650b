"""Single-file outputs, including JSON documents, with fixed names that a web page can request."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, regexp_replace

from eventatlas.parallel import run_concurrently
from eventatlas.sources.files import HadoopFolder, join


def to_json_sql(expr: str) -> str:
    """Return SQL serialising `expr` as compact JSON, with nulls kept and non-ASCII unescaped."""
    return f"to_json({expr}, map('ignoreNullFields', 'false'))"


def write_files(
    spark: SparkSession,
    writers: Mapping[str, DataFrameWriter],
    output_dir: str,
    per: str | None = None,
) -> None:
    """Save each writer's single-partition data to `output_dir`, using its key as the file name.

    `per` is an optional partition column. Each value gets its own subdirectory, and its rows must
    be in one partition. Executors write to a staging directory first, and published files are
    replaced only after every write succeeds, so a failed run leaves the previous output in place.
    """
    folder = HadoopFolder(spark, output_dir)

    def list_entries(directory: str, prefix: str) -> list[str]:
        return [entry for entry in folder.names(directory) if entry.startswith(prefix)]

    with folder.staging() as staging_dir:

        def stage_file(name: str) -> None:
            writers[name].save(join(output_dir, staging_dir, name), partitionBy=per)

        run_concurrently(spark, [partial(stage_file, name) for name in writers])
        for name in writers:
            for partition_dir in (
                list_entries(join(staging_dir, name), f"{per}=") if per else ["."]
            ):
                staged_path = join(staging_dir, name, partition_dir)
                folder.rename(
                    join(staged_path, list_entries(staged_path, "part-")[-1]),
                    join(partition_dir, name),
                )


def json_writer(documents: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer for `write_files` of `partition_cols` and the last column as JSON."""
    with_body = documents.toDF(*documents.columns[:-1], "body")
    return with_body.selectExpr(
        *partition_cols, f"{to_json_sql('body')} AS json"
    ).write.format("text")


def write_documents(
    spark: SparkSession, documents: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write each one-row, one-column DataFrame as a JSON file using `write_files`."""
    write_files(
        spark, {name: json_writer(df) for name, df in documents.items()}, output_dir
    )


def read_documents(
    spark: SparkSession, directory: str, file_names: Sequence[str]
) -> DataFrame:
    """Read one row per file, with its stem in `document` and its contents in `json`."""
    files = spark.read.text(
        [join(directory, name) for name in file_names], wholetext=True
    )
    file_stem = regexp_replace("_metadata.file_name", r"\.\w+$", "")
    return files.select(file_stem.alias("document"), col("value").alias("json"))
