"""Append-only Parquet tables with idempotent, exactly-once writes of named batches."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import suppress
from datetime import date, datetime
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketline.functions.columns import dataset_fingerprint
from docketline.functions.times import as_utc, at
from docketline.sources.files import (
    Journal,
    Location,
    TableError,
    WriteConflictError,
    column_types,
    empty_dataframe,
    require_columns,
    require_parquet,
    stream_parquet,
)

_BATCH_NAME_PATTERN = re.compile(r"[\w.-]+")


def validate_batch_name(batch_name: str) -> str:
    if not _BATCH_NAME_PATTERN.fullmatch(batch_name):
        raise ValueError(
            f"a batch name has only letters, digits, '_', '.' and '-': {batch_name!r}"
        )
    return batch_name


class LogTable:
    """An append-only table stored as ``batch=<name>`` folders, each written to a temporary path and then renamed.

    Each batch therefore becomes visible atomically, and a rerun skips the batches it already wrote.
    Unlike with the streaming file sink, streaming and batch jobs can share one table.
    This class can also read plain Parquet data, but appends require a created table.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark = spark
        self.location = Location(spark, location)
        self.schema = schema
        self._definition = self.location / "_table.json"

    def create(
        self, adopt: str | None = None, adopted_schema: str | None = None
    ) -> Self:
        """Create the table if it does not exist, registering any existing data at ``adopt`` without copying it."""
        if not self._definition.exists():
            if any(not name.startswith("_") for name in self.location.names()):
                raise TableError(
                    f"{self.location.path} is not empty; adopt its rows into a table elsewhere"
                )
            adopted = Location(self.spark, adopt) if adopt else None
            if adopted:
                require_parquet(adopted, adopted_schema or self.schema)
            self._definition.create_json(
                {"schema": self.schema, "adopted": adopted and adopted.qualified()}
            )
        return self.require()

    def require(self) -> Self:
        """Validate that the table exists and has the declared schema."""
        if not self._definition.exists():
            raise TableError(f"no table has been created at {self.location.path}")
        require_columns(
            self._definition.read_json()["schema"], self.schema, self.location.path
        )
        return self

    def append(self, df: DataFrame, batch_name: str) -> bool:
        """Append ``df`` as a named batch. Skip the write and return False if the batch already exists."""
        require_columns(df.schema, self.schema, f"batch {batch_name}")
        return self._add(
            df.select(*column_types(self.schema)), validate_batch_name(batch_name)
        )

    def append_or_verify(self, df: DataFrame, batch_name: str) -> DataFrame:
        """Append ``df`` and return the stored batch. Raise if the batch already exists with different rows."""
        is_new = self.append(df, batch_name)
        stored_df = self.read_batch(batch_name)
        fingerprint = dataset_fingerprint(*column_types(self.schema))
        if (
            not is_new
            and df.agg(fingerprint).first() != stored_df.agg(fingerprint).first()
        ):
            raise ValueError(
                f"run id {batch_name} was used for other rows; choose a new one"
            )
        return stored_df

    def read(self) -> DataFrame:
        return reduce(
            DataFrame.union,
            [self._scan([location]) for location in (self.location, *self._adopted())],
        )

    def read_batch(self, batch_name: str) -> DataFrame:
        return self._scan([self.location / f"batch={validate_batch_name(batch_name)}"])

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of all existing and future rows."""
        locations = (self.location, *self._adopted())
        return reduce(
            DataFrame.union,
            [
                stream_parquet(source, self.schema, files_per_batch)
                for source in locations
            ],
        )

    def _add(self, df: DataFrame, batch_name: str) -> bool:
        folder = self.location / f"batch={batch_name}"
        if folder.exists():
            return False
        temp_folder = folder.pending()
        df.write.parquet(temp_folder.path)
        temp_folder.move_to(folder)
        return True

    def _adopted(self) -> list[Location]:
        adopted_path = (
            self._definition.exists() and self._definition.read_json()["adopted"]
        )
        return [Location(self.spark, adopted_path)] if adopted_path else []

    def _scan(self, locations: Iterable[Location]) -> DataFrame:
        if paths := [location.path for location in locations]:
            return (
                self.spark.read.schema(self.schema)
                .parquet(*paths)
                .select(*column_types(self.schema))
            )
        return empty_dataframe(self.spark, self.schema)


class PartitionedLogTable(LogTable):
    """A log table stored as ``<partition_col>=<value>/batch=<name>``, so reads list only the partitions they need.

    A batch is written to a temporary folder, recorded in a per-batch manifest and appended to a numbered
    journal. Each of its partitions is then renamed into place. Any reader or writer that finds a
    partially committed batch completes the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partition_col: str,
        partition_expr: Column,
    ):
        super().__init__(spark, location, schema)
        self._split = partition_col
        self._part = partition_expr
        self._journal = Journal(self.location / "_journal")

    def parts(self) -> list[str]:
        return self.location.partition_values(self._split)

    def read_parts(self, partitions: Iterable[str]) -> DataFrame:
        existing_partitions = sorted(set(self.parts()).intersection(partitions))
        if not existing_partitions:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(
            *(
                (self.location / f"{self._split}={value}").path
                for value in existing_partitions
            )
        )

    def read_batch(self, batch_name: str) -> DataFrame:
        return self._scan(self._folders(self._receipt(batch_name).read_json()).values())

    def position(self) -> int:
        """Return the latest journal offset."""
        return self._journal.length()

    def added_between(self, start_offset: int, end_offset: int) -> DataFrame:
        """Return the rows of the batches with journal offsets in ``(start_offset, end_offset]``."""
        manifests = [
            self._journal.entry(offset + 1).read_json()
            for offset in range(start_offset, end_offset)
        ]
        return self._scan(
            {
                folder.path: folder
                for manifest in manifests
                for folder in self._finish(manifest)
            }.values()
        )

    def _add(self, df: DataFrame, batch_name: str) -> bool:
        is_new = not self._receipt(batch_name).exists() and self._write_aside(
            df, batch_name
        )
        manifest = self._receipt(batch_name).read_json()
        if not all(folder.exists() for folder in self._folders(manifest).values()):
            self._journal.append(manifest)
            self._finish(manifest)
        return is_new

    def _write_aside(self, df: DataFrame, batch_name: str) -> bool:
        """Write a batch to a temporary folder and create its manifest. Return False if another writer did so first."""
        temp_folder = self._receipt(batch_name).pending()
        df.withColumn(self._split, self._part).write.partitionBy(self._split).parquet(
            temp_folder.path
        )
        manifest = {
            "batch": batch_name,
            "aside": temp_folder.name,
            "parts": temp_folder.partition_values(self._split),
        }
        try:
            self._receipt(batch_name).create_json(manifest)
        except WriteConflictError:
            return False
        return True

    def _finish(self, manifest: dict) -> Iterable[Location]:
        """Move a batch's pending partitions into place and return all of its final locations."""
        folders = self._folders(manifest)
        for partition, folder in folders.items():
            if not folder.exists():
                (self.location / f"{self._split}={partition}").create_folder()
                with suppress(WriteConflictError):
                    (
                        self.location
                        / f"_batches/{manifest['aside']}/{self._split}={partition}"
                    ).move_to(folder)
                if not folder.exists():
                    raise TableError(
                        f"{folder.path} could not be moved into place; run again"
                    )
        return folders.values()

    def _folders(self, manifest: dict) -> dict[str, Location]:
        return {
            value: self.location / f"{self._split}={value}/batch={manifest['batch']}"
            for value in manifest["parts"]
        }

    def _receipt(self, batch_name: str) -> Location:
        return self.location / f"_batches/{validate_batch_name(batch_name)}.json"


class DatePartitionedLogTable(PartitionedLogTable):
    """A log table partitioned by the date of a timestamp column."""

    def __init__(self, spark: SparkSession, location: str, schema: str, dated_by: str):
        super().__init__(spark, location, schema, "day", F.to_date(dated_by))
        self._time = F.col(dated_by)

    def read(
        self, after: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to timestamps in ``(after, until]``."""
        if (after or until) and self._definition.exists():
            start = as_utc(after or datetime.min).date()
            end = as_utc(until or datetime.max).date()
            pruned_df = self.read_parts(
                day for day in self.parts() if start <= date.fromisoformat(day) <= end
            )
            df = pruned_df.union(self._scan(self._adopted()))
        else:
            df = super().read()
        if after:
            df = df.filter(self._time > at(after))
        return df.filter(self._time <= at(until)) if until else df
