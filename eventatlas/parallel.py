"""Parallelism helpers for workloads where Spark's size-based partitioning leaves cores idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_CONCURRENT_ACTIONS = 8

# Target input size for compute-heavy rows, so that each task takes a few seconds.
BYTES_PER_TASK = 4 * 1024 * 1024


def get_core_count(spark: SparkSession) -> int:
    """Return the cluster's number of task slots, or `spark.default.parallelism` if it is set."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(
    df: DataFrame, *keys: Column | str, at_least: int = 1
) -> DataFrame:
    """Hash-partition compute-heavy rows into at least as many partitions as there are cores.

    Unlike with Spark's implicit shuffles, AQE does not coalesce these partitions when small.
    """
    spark = df.sparkSession
    return df.repartition(
        max(get_core_count(spark), get_shuffle_partitions(spark), at_least), *keys
    )


def repartition_scan(df: DataFrame, key: str, row_bytes: Column) -> DataFrame:
    """Apply `repartition_by_keys` to a file scan, with a task per `BYTES_PER_TASK` of `row_bytes`.

    The scan's input splits are a poor guide. Each row group is assigned to a single split, so most
    splits may be empty, and they grow with the table to a size that only suits cheap rows.
    """
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return repartition_by_keys(df, key, at_least=total_bytes // BYTES_PER_TASK + 1)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently, since none saturates the cluster on its own.

    Returns their results in order, or raises the first failure once all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
