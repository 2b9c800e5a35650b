"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Long-running streams checkpoint every batch, so let Spark delete unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The pipeline and streams rerun the same stages; the default cache evicts their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one given to spark-submit."""
    builder = SparkSession.builder.appName("eventatlas")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_CONF, **(extra_conf or {})}).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def cap_spark_conf(
    spark: SparkSession, key: str, limit: int
) -> AbstractContextManager[None]:
    """Temporarily cap a numeric session config value at `limit`."""
    return overridden(spark, key, min(int(spark.conf.get(key)), limit))
