"""Lookup joins for large, possibly skewed inputs, with the strategy chosen by lookup table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from eventatlas.parallel import get_shuffle_partitions
from eventatlas.sources.workspace import materialise_with_metrics

BROADCAST_LIMIT_KEY = "spark.eventatlas.broadcastLimitBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_WORD_BYTES = 8


def _fixed_size_bytes(data_type: DataType) -> int | None:
    """Return the size in bytes of a fixed-width type, or None for a variable-width type."""
    if isinstance(data_type, StructType):
        field_sizes = [_fixed_size_bytes(field.dataType) for field in data_type]
        return None if None in field_sizes else 2 * _WORD_BYTES + sum(field_sizes)
    return (
        None
        if isinstance(data_type, (ArrayType, StringType, BinaryType))
        else _WORD_BYTES
    )


def _size_bytes_sql(value: str, data_type: DataType) -> str:
    """Return SQL for the size in bytes of a value in Spark's binary row format, rounded up."""
    if fixed_size := _fixed_size_bytes(data_type):
        return f"{fixed_size}L"
    if isinstance(data_type, StructType):
        payload_size = " + ".join(
            _size_bytes_sql(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
    elif not isinstance(data_type, ArrayType):
        payload_size = f"octet_length({value})"
    elif fixed_size := _fixed_size_bytes(data_type.elementType):
        payload_size = f"array_size({value}) * {fixed_size}L"
    else:
        element_size = _size_bytes_sql("item", data_type.elementType)
        payload_size = f"aggregate({value}, 0L, (seen, item) -> seen + {element_size})"
    return f"coalesce({payload_size}, 0) + {3 * _WORD_BYTES}L"


class LookupTable:
    """A materialised table of known size that can be reused across joins.

    Up to `spark.eventatlas.broadcastLimitBytes` it is broadcast, and the other side is not
    shuffled. Above that limit both sides are shuffled, with hot keys salted. Any additional
    aggregates passed as `metrics` are computed along with the size and exposed as `figures`.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], **metrics: Column | str
    ) -> None:
        row_bytes = " + ".join(
            _size_bytes_sql(f"`{field.name}`", field.dataType) for field in table.schema
        )
        self.table, self.figures = materialise_with_metrics(
            table, _bytes=f"sum({row_bytes})", **metrics
        )
        self.size = self.figures.pop("_bytes") or 0
        self.keys = list(keys)
        broadcast_limit = table.sparkSession.conf.get(
            BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
        self.fits_broadcast = self.size <= int(broadcast_limit)

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        condition: Column | None = None,
        hot_keys: bool = True,
    ) -> DataFrame:
        """Join `df` (the left side) to the table on the join keys and an optional extra condition.

        Apart from the keys, the two sides must have no column name in common. A shuffle join
        scans the keys of `df` an extra time to detect hot keys; pass `hot_keys=False` to skip
        this when the keys are not skewed.
        """
        if self.fits_broadcast:
            return _join(df, broadcast(self.table), self.keys, how, condition)
        if not hot_keys:
            return _join(df, self.table.hint("merge"), self.keys, how, condition)
        key_counts, metrics = materialise_with_metrics(
            df.groupBy(*self.keys).count(), total="sum(count)"
        )
        hot_key_splits = find_hot_keys(key_counts, self.keys, metrics["total"] or 0)
        return salted_join(df, self.table, self.keys, hot_key_splits, how, condition)


def _join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in key_aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    return df.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def find_hot_keys(key_counts: DataFrame, keys: Sequence[str], total: int) -> DataFrame:
    """Return the keys whose `count` exceeds one shuffle partition's share of `total` rows.

    There are always fewer hot keys than partitions, so the result is safe to broadcast. A key
    with n partitions' worth of rows is assigned n salt buckets.
    """
    rows_per_partition = max(total / get_shuffle_partitions(key_counts.sparkSession), 1)
    return key_counts.filter(col("count") > rows_per_partition).select(
        struct(*keys).alias("_hot_key"),
        ceil(col("count") / rows_per_partition).alias("_splits"),
    )


def salt_hot_keys(
    df: DataFrame, table: DataFrame, keys: Sequence[str], hot_key_splits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` column to both sides of a join, so that no hot key overloads a task.

    Only the rows of `table` with hot keys are replicated. The salt is a hash of the row and its
    source partition ID, so duplicate rows are distributed too, and a retried task assigns each
    row the same salt.
    """

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        # Struct comparison is null-safe, so skewed null keys are salted too.
        with_splits = side.join(
            broadcast(hot_key_splits), struct(*keys) == col("_hot_key"), "left"
        )
        return with_splits.select(*side.columns, salt.alias("_salt"))

    bucket_count = coalesce("_splits", lit(1))
    return (
        with_salt(df, pmod(xxhash64(spark_partition_id(), *df.columns), bucket_count)),
        with_salt(table, explode(sequence(lit(0), bucket_count - 1))),
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_key_splits: DataFrame,
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Sort-merge join `df` to `table`, salting hot keys to distribute them over several tasks."""
    salted_df, salted_table = salt_hot_keys(df, table, keys, hot_key_splits)
    join_keys = [*keys, "_salt"]
    return _join(salted_df, salted_table.hint("merge"), join_keys, how, condition).drop(
        "_salt"
    )
