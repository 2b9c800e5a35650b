"""File utilities built on the Hadoop FileSystem API, so they work on any store Spark writes to."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

BACKUP_NAME = "_replaced"


def join(base: str, *parts: str) -> str:
    """Join path components onto a base path or URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def split(path: str) -> tuple[str, str]:
    """Split a path or URI into its parent directory and base name."""
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    return parent + separator or ".", name


class HadoopFolder:
    """A directory on a Hadoop file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop.Path(self.path).getFileSystem(self._settings)

    def _locate(self, name: str):
        return self._system.makeQualified(self._hadoop.Path(join(self.path, name)))

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists. Always False if `self.path` is a file."""
        is_directory = self._system.isDirectory(self._locate(""))
        return is_directory and self._system.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._locate(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory, recursively."""
        return self._system.getContentSummary(self._locate("")).getLength()

    def parquet_columns(self) -> list[str] | None:
        """Return one data file's columns plus its partition columns, or None if no file is found.

        Reading a footer on the driver is much faster than the job Spark would launch to do it.
        """
        current_path, partition_cols = self._locate(""), []
        while self._system.isDirectory(current_path):
            children = (
                entry.getPath() for entry in self._system.listStatus(current_path)
            )
            current_path = next(
                (path for path in children if path.getName()[0] not in "_."), None
            )
            if current_path is None:
                return None
            partition_cols += current_path.getName().split("=")[:-1]
        parquet = self._gateway.jvm.org.apache.parquet.hadoop
        footer = parquet.ParquetFileReader.readFooter(
            self._settings, current_path
        ).getFileMetaData()
        return [
            field.getName() for field in footer.getSchema().getFields()
        ] + partition_cols

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str, replace: bool = True) -> None:
        """Write `text` as UTF-8 using `write_bytes`."""
        self.write_bytes(name, text.encode(), replace)

    def write_bytes(self, name: str, content: bytes, replace: bool = True) -> None:
        """Write a small file atomically by renaming a temporary file."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name, replace)

    def rename(self, source: str, target: str, replace: bool = True) -> None:
        """Rename `source` to `target`. Fail if the target exists and `replace` is False."""
        source_path = self._locate(source)
        target_path = self._locate(target)
        self._system.mkdirs(target_path.getParent())
        if not self._system.exists(target_path) and self._system.rename(
            source_path, target_path
        ):
            return
        if not replace:
            raise FileExistsError(f"{target_path} already exists")
        # Overwrite on rename varies by file system; the slower FileContext API is consistent.
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            target_path.toUri(), self._settings
        )
        context.rename(source_path, target_path, options)

    def swap_in(self, source: str, target: str) -> None:
        """Move directory `source` to `target`, backing up any existing target in `BACKUP_NAME`."""
        if self.exists(target):
            self.rename(
                target,
                join(BACKUP_NAME, f"{target}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"),
            )
        self.rename(source, target, replace=False)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield the name of a new hidden staging directory, and delete the directory on exit."""
        name = f"_staging-{uuid4().hex}"
        try:
            yield name
        finally:
            self._system.delete(self._locate(name), True)
