"""A partitioned Parquet table with atomic commits.

A commit writes its rows to a new folder and then adds a small version manifest that lists the
folders of each partition. A run that stops before writing the manifest leaves the table unchanged.
The manifest also stores the writer's progress markers, so data and progress are committed together
and no batch is applied twice. Concurrent writers are not supported. Files are never deleted.

A partition is the unit of overwrite and can be as small as a day. To avoid writing one file per
partition in each commit, adjacent partitions share a folder, sorted by partition.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, floor, lit
from pyspark.sql.types import StructType

from eventatlas.sources.files import HadoopFolder, join
from eventatlas.sources.workspace import materialise_with_metrics, observe

VERSIONS_DIR = "_versions"

# A partition is compacted into one folder once appends have spread it over this many.
MAX_FOLDERS_PER_PARTITION = 32


class VersionedTable:
    """A versioned table at `path`. Writers also pass `partition`, an integer partition expression.

    Partitions with the same value of `key // per_folder` are written to the same folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column | None = None,
        per_folder: int = 1,
    ) -> None:
        self._per_folder = per_folder
        self.path = str(path)
        self._spark = spark
        self._schema = schema
        self.partition = lit(0) if partition is None else partition
        self._folder = HadoopFolder(spark, path)
        self._state = {"version": 0, "partitions": {}, "marks": {}}
        if versions := self._folder.names(VERSIONS_DIR):
            self._state = json.loads(
                self._folder.read_text(join(VERSIONS_DIR, versions[-1]))
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def stored_names(self) -> list[str] | None:
        """Column names written by the latest commit, or None if there are no commits."""
        return self._state.get("columns")

    @property
    def marks(self) -> Mapping[str, Any]:
        """Progress markers recorded by writers."""
        return self._state["marks"]

    @property
    def partitions(self) -> dict[int, list[str]]:
        """The folders of each non-empty partition. Data folders not listed are superseded."""
        return {
            int(key): list(folders)
            for key, folders in self._state["partitions"].items()
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of some or all partitions. Later commits do not change the result."""
        requested_keys = None if partitions is None else set(partitions)
        paths, keys_by_commit = set(), defaultdict(list)
        for key, folders in self.partitions.items():
            for folder in (
                folders if requested_keys is None or key in requested_keys else ()
            ):
                paths.add(join(self.path, folder))
                keys_by_commit[folder.partition("/")[0]].append(str(key))
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        # A folder may still contain stale rows from partitions overwritten by a later commit.
        is_current = " OR ".join(
            f"_commit = '{commit_id}' AND _part IN ({', '.join(keys)})"
            for commit_id, keys in keys_by_commit.items()
        )
        reader = self._spark.read.schema(
            f"{self._schema.toDDL()}, _commit string, _part long"
        )
        return (
            reader.parquet(*sorted(paths))
            .filter(is_current)
            .selectExpr(*self._schema.names)
        )

    def stage(self, df: DataFrame) -> tuple[DataFrame, list[int]]:
        """Materialise a batch and return it with the keys of the affected partitions."""
        staged_df, metrics = materialise_with_metrics(
            df, touched=collect_set(self.partition)
        )
        return staged_df, metrics["touched"]

    def commit(
        self,
        df: DataFrame,
        replacing: Collection[int] = (),
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically drop the partitions in `replacing`, append `df` and record `marks`."""
        live_partitions = {
            key: folders
            for key, folders in self.partitions.items()
            if key not in replacing
        }
        df = df.select(*self._schema.names)
        if keys_to_compact := [
            key
            for key in live_partitions
            if len(live_partitions[key]) >= MAX_FOLDERS_PER_PARTITION
        ]:
            df = df.unionByName(self.read(keys_to_compact))
            live_partitions = {
                key: folders
                for key, folders in live_partitions.items()
                if key not in keys_to_compact
            }

        version = self.version + 1
        commit_id = f"v{version}-{uuid4().hex[:12]}"
        tagged_df = df.withColumns(
            {"_commit": lit(commit_id), "_part": self.partition.cast("long")}
        )
        with_folder_df = tagged_df.withColumn(
            "folder", floor(col("_part") / self._per_folder)
        )
        # Rebalancing coalesces a small folder into one file and splits a large one across tasks.
        sorted_df = with_folder_df.hint("rebalance", "folder").sortWithinPartitions(
            "folder", "_part"
        )
        observed_df, observation = observe(sorted_df, partitions="collect_set(_part)")
        observed_df.write.partitionBy("folder").parquet(join(self.path, commit_id))
        for key in observation.get["partitions"]:
            live_partitions.setdefault(key, []).append(
                join(commit_id, f"folder={key // self._per_folder}")
            )

        state = {
            "version": version,
            "columns": self._schema.names,
            "partitions": live_partitions,
            "marks": {**self.marks, **(marks or {})},
        }
        manifest_path = join(VERSIONS_DIR, f"{version:012d}.json")
        self._folder.write_text(manifest_path, json.dumps(state), replace=False)
        self._state = state
