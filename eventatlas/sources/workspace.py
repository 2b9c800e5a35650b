"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import io
import re
import shutil
import tempfile
import zipfile
from pathlib import Path
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from eventatlas.session import overridden
from eventatlas.sources.files import HadoopFolder, join

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PACKAGE_DIR = Path(__file__).parents[1]
_shipping, _shipped_to = Lock(), WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`.

    Only a local session may leave the setting out. It gets a temporary folder, removed at exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="eventatlas-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return join(get_shared_folder(spark), f"{prefix}-{uuid4().hex}")


def distribute_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so that tasks can import it without installation.

    Skipped if the package was imported from a ZIP file, as `--py-files` has already distributed it.
    """
    with _shipping:
        if spark.sparkContext in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        folder = new_work_folder(spark, "code")
        name = f"{_PACKAGE_DIR.name}-code.zip"
        HadoopFolder(spark, folder).write_bytes(name, buffer.getvalue())
        spark.sparkContext.addPyFile(join(folder, name))
        _shipped_to.add(spark.sparkContext)


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint to avoid recomputing a result that is reused."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def observe(df: DataFrame, **metrics: Column | str) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics, as Columns or SQL expressions, to collect during the next action.

    Call this immediately before the action, so that each partition is counted exactly once despite
    retries and adaptive query execution cannot prune the observation.
    """
    observation = Observation()
    metric_columns = [
        expr(f"{metric} AS `{name}`") if isinstance(metric, str) else metric.alias(name)
        for name, metric in metrics.items()
    ]
    return df.observe(observation, *metric_columns), observation


def materialise_with_metrics(
    df: DataFrame, **metrics: Column | str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise `df` and collect small aggregate metrics in the same pass."""
    observed_df, observation = observe(df, **metrics)
    return materialise(observed_df), observation.get


def write_intermediate_table(
    df: DataFrame, **metrics: Column | str
) -> tuple[DataFrame, dict[str, Any]]:
    """Write an intermediate result to Parquet and return it with `row_count` and other `metrics`.

    A checkpoint inherits its plan's size estimate. With iterative self-joins, the number of digits
    in that estimate multiplies until planning stalls. A Parquet table reports its actual size and
    is smaller. The write's shuffle files are never reused, so Spark can delete them immediately.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, "pass")
    observed_df, observation = observe(df, row_count="count(*)", **metrics)
    with overridden(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        observed_df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), observation.get
