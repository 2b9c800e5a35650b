"""Text table loading and column helpers shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    length,
    lit,
    nvl,
    struct,
    transform,
    xxhash64,
)

from eventatlas.sources.tables import table_path


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table with all its stored columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`.

    Evaluates to false for a null id.
    """
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def document_key() -> Column:
    """Return a composite key of `doc_id` and text hash that sorts by id, nulls first.

    The hash distinguishes documents with duplicate or null ids.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores as needed to avoid a collision with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_text(documents_df: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if that column exists."""
    updated_df = documents_df.withColumn("text", text)
    if "n_chars" not in documents_df.columns:
        return updated_df
    return updated_df.withColumn("n_chars", nvl(length("text"), lit(0)).cast("long"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Otherwise, an expression used inside a higher-order array function is re-evaluated per element.
    """
    return transform(array(value), lambda bound: func(bound))[0]
