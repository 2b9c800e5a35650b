"""Read incoming files as a stream and apply its micro-batches to a target table."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventatlas.parallel import get_core_count
from eventatlas.sources.files import HadoopFolder, join
from eventatlas.sources.tables import read_table
from eventatlas.sources.versioned import VersionedTable
from eventatlas.sources.workspace import new_work_folder

CHECKPOINT_DIR = "_checkpoint"

# A replay uses at least this many batches, and more if needed to meet the per-core byte limit.
MIN_REPLAY_BATCHES = 3
REPLAY_BYTES_PER_CORE = 256 * 1024 * 1024


@dataclass(frozen=True)
class LiveTable:
    """A streaming DataFrame and the target table that it maintains.

    The checkpoint is stored inside the table's folder. After a restart, Spark may replay the last
    micro-batch with the same batch id, so `apply` must be idempotent.
    """

    stream: DataFrame
    table: VersionedTable
    apply: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query. Without a trigger `interval`, it processes available data and stops."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.outputMode(self.output_mode).trigger(**trigger)
        writer = writer.foreachBatch(self.apply)
        return writer.option(
            "checkpointLocation", join(self.table.path, CHECKPOINT_DIR)
        ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the updated table."""
        self.start().awaitTermination()
        return self.table.read()


def upsert_aggregates(
    aggregates_df: DataFrame, table: VersionedTable, keys: Sequence[str]
) -> LiveTable:
    """Upsert the updated groups of a streaming aggregation into `table`, matching on `keys`."""

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        staged_df, affected_partitions = table.stage(updates_df)
        unchanged_df = table.read(affected_partitions).join(
            staged_df, list(keys), "anti"
        )
        table.commit(unchanged_df.unionByName(staged_df), affected_partitions)

    return LiveTable(aggregates_df, table, upsert_batch, output_mode="update")


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Replay the `schema` columns of an event table as a stream to backfill a `LiveTable`.

    Micro-batches are limited by size in bytes. A file is never split across batches, so a table
    with too few files is first range-partitioned by `added_at` into smaller ones.
    """
    df = read_table(spark, path, schema)
    max_batch_bytes = REPLAY_BYTES_PER_CORE * get_core_count(spark)
    num_batches = max(
        math.ceil(HadoopFolder(spark, path).size() / max_batch_bytes),
        MIN_REPLAY_BATCHES,
    )
    if len(df.inputFiles()) < num_batches:
        path = new_work_folder(spark, "replay")
        df.repartitionByRange(num_batches, "added_at").write.parquet(path)
    batch_bytes = math.ceil(HadoopFolder(spark, path).size() / num_batches)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
