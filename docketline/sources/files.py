"""Utilities for Hadoop file system paths and plain Parquet datasets."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class TableError(RuntimeError):
    """A table is missing or does not match its declared schema."""


class WriteConflictError(RuntimeError):
    """Another job wrote the same version or batch first. Nothing was changed, so it is safe to retry."""


class Location:
    """A file or folder accessed with the session's Hadoop configuration. No operation overwrites existing data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, suitable for persisting."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """List the entry names in this folder, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        ]

    def partition_values(self, column: str) -> list[str]:
        """Return the sorted raw partition values from this folder's ``<column>=<value>`` subfolders."""
        return sorted(
            name.removeprefix(f"{column}=")
            for name in self.names()
            if name.startswith(f"{column}=")
        )

    def create_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def pending(self) -> Location:
        """Return a unique sibling path, hidden from readers, to write to and then rename to this path."""
        return Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"
        )

    def move_to(self, target: Location) -> None:
        """Rename atomically, failing if another writer created the target first."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise WriteConflictError(
                f"{target.path} was written by another job; run again"
            )

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> dict:
        return json.loads(self.read_bytes())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_file = self.pending()
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def create_json(self, content: dict) -> None:
        self.create_bytes(json.dumps(content, indent=1).encode())

    def new_session_folder(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the Spark application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.create_folder()
        self._file_system.deleteOnExit(folder._hadoop_path)
        return folder

    @contextmanager
    def temporary_folder(self) -> Iterator[Location]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        folder = self / f"temporary-{uuid.uuid4().hex}"
        folder.create_folder()
        try:
            yield folder
        finally:
            self._file_system.delete(folder._hadoop_path, True)


class Journal:
    """An append-only log stored as a folder of small JSON files, numbered consecutively from 1."""

    def __init__(self, folder: Location):
        self._folder = folder

    def entry(self, sequence_number: int) -> Location:
        return self._folder / f"{sequence_number:010d}.json"

    def length(self) -> int:
        """Return the last sequence number, or 0 if empty. Uses exponential search to avoid listing every entry."""
        upper = 1
        while self.entry(upper).exists():
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                lo=upper // 2 + 1,
                key=lambda n: not self.entry(n).exists(),
            )
            - 1
        )

    def append(self, content: dict, max_attempts: int = 20) -> None:
        """Append an entry, retrying with the next free sequence number on a write conflict."""
        for _ in range(max_attempts - 1):
            with suppress(WriteConflictError):
                return self.entry(self.length() + 1).create_json(content)
        self.entry(self.length() + 1).create_json(content)


def column_types(schema: str | StructType) -> dict[str, str]:
    """Map column names to their data types, ignoring nullability."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return {field.name: field.dataType.simpleString() for field in struct}


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells Catalyst it is empty, so joins with it are optimised away."""
    return spark.createDataFrame([], schema).limit(0)


def rebalance_by(df: DataFrame, column: str) -> DataFrame:
    """Repartition by the output partition column to reduce the number of files per folder.

    Adaptive query execution (AQE) still splits a large partition across tasks. Without AQE, Spark ignores
    the rebalance hint, so this falls back to ``repartition``.
    """
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return df.hint("rebalance", column) if aqe_enabled else df.repartition(column)


def require_columns(
    actual_schema: str | StructType, expected_schema: str, table: str
) -> None:
    """Raise ``TableError`` if an expected column is missing or has the wrong type."""
    types = column_types(actual_schema)
    mismatches = [
        f"{name} {type_}"
        for name, type_ in column_types(expected_schema).items()
        if types.get(name) != type_
    ]
    if mismatches:
        raise TableError(f"{table} lacks the declared columns: {', '.join(mismatches)}")


def require_parquet(location: Location, expected_schema: str) -> dict[str, str]:
    """Validate that a Parquet dataset exists with the expected columns, and return all its column types by name."""
    if not location.exists():
        raise TableError(f"{location.path} does not exist")
    actual_schema = location.spark.read.parquet(location.path).schema
    require_columns(actual_schema, expected_schema, location.path)
    return column_types(actual_schema)


def stream_parquet(
    location: Location, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or all files that arrive anywhere under a folder, as a streaming DataFrame."""
    # By default, Spark skips late-arriving files with a modification time more than a week old.
    reader = location.spark.readStream.schema(schema).options(
        recursiveFileLookup="true", maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not location.is_file():
        return reader.parquet(location.path)
    # The file source accepts only folders and glob patterns, so match a single file with a glob.
    folder, _, name = location.qualified().rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}")
