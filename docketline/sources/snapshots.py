"""Versioned Parquet tables with atomic multi-table commits.

Parquet has no row-level updates, and overwriting a folder while reading it destroys the data. Each write
therefore goes to a new folder, and a small numbered manifest lists the folders in each version. A job that
fails before writing its manifest leaves the tables unchanged. The listed folders contain exactly the table's
rows in its declared columns, so any Parquet reader can read them directly.

Keyed tables are bucketed by a hash of the first key column. Reading or updating a subset of keys
accesses only their buckets.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketline import settings
from docketline.operators.joins import lookup
from docketline.sources.files import (
    Journal,
    Location,
    TableError,
    WriteConflictError,
    column_types,
    rebalance_by,
    empty_dataframe,
    require_parquet,
)
from docketline.sources.scratch import materialize

_WRITE_NAME_PATTERN = re.compile(r"v(?P<version>\d+)-[0-9a-f]+")
_BUCKET_COLUMN = "hash_bucket"


@dataclass
class _ManifestEntry:
    """A table's manifest entry. Managed folder paths are relative to the location, so it can be moved."""

    columns: dict[str, str]
    key: list[str]
    n_buckets: int = 1
    buckets: dict[str, list[str]] = field(default_factory=dict)
    """The folders of each non-empty bucket. A table without a key has one bucket."""
    adopted: str | None = None
    """Path to external data included in the table, until an update rewrites it into buckets."""

    def bucket(self) -> Column:
        """Return Spark's hash partitioning expression, so ``repartition(n_buckets, key)`` gives one bucket per task."""
        return F.pmod(F.hash(self.key[0]), F.lit(self.n_buckets))


class Snapshot:
    """A version of the tables at a location (the latest by default), plus any uncommitted changes.

    Writes are visible to this object immediately, and to other readers after ``commit``. ``marks`` tracks
    job progress and is committed atomically with the data, so the two stay consistent.
    """

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self.spark = spark
        self.location = Location(spark, location)
        self._manifests = Journal(self.location / "_versions")
        self.version = version or self._manifests.length()
        manifest = (
            self._manifests.entry(self.version).read_json()
            if self.version
            else {"tables": {}, "marks": {}}
        )
        self._tables = {
            name: _ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }
        self.marks: dict = manifest["marks"]

    @property
    def tables(self) -> list[str]:
        return list(self._tables)

    def time_mark(self, name: str) -> datetime | None:
        """Parse an entry in ``marks`` as an ISO-8601 timestamp, or return None if it is missing."""
        return datetime.fromisoformat(self.marks[name]) if name in self.marks else None

    def schema(self, name: str) -> str:
        return ", ".join(
            f"`{column}` {data_type}"
            for column, data_type in self._table(name).columns.items()
        )

    def folders(self, name: str) -> list[str]:
        """Return the paths of all of the table's Parquet folders."""
        table = self._table(name)
        return ([table.adopted] if table.adopted else []) + self._own_folders(
            table, table.buckets
        )

    def adopted(self, name: str) -> str | None:
        return self._table(name).adopted

    def declare(
        self, name: str, schema: str, key: Sequence[str] = (), adopt: str | None = None
    ) -> None:
        """Define a table with ``key`` as its upsert key.

        The table starts empty, or references the data at ``adopt`` in place, including any extra columns.
        """
        table = self._tables[name] = _ManifestEntry(column_types(schema), list(key))
        if adopt:
            external_location = Location(self.spark, adopt)
            table.columns |= require_parquet(external_location, schema)
            table.adopted = external_location.qualified()
        if key:
            table.n_buckets = estimate_bucket_count(self.read(name))

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally semi-joined to ``only``, whose columns must be a prefix of the key.

        ``only`` is evaluated twice: once to prune buckets and once to filter rows.
        """
        table = self._table(name)
        if only is None or not self.folders(name):
            return self._scan(name, table.buckets)
        buckets = self._buckets_of(table, only) if table.buckets else []
        return lookup(self._scan(name, buckets), only, only.columns, "left_semi")

    def replace(
        self,
        name: str,
        df: DataFrame,
        n_buckets: int | None = None,
        is_partitioned: bool = False,
    ) -> None:
        """Overwrite a table with ``df``, creating the table if needed.

        A keyed table uses ``n_buckets``, which defaults to an estimate from its current size. Set ``is_partitioned``
        to skip the shuffle if ``df`` is already hash partitioned into that many partitions by the first key column.
        """
        table = _ManifestEntry(
            column_types(df.schema),
            key=self._tables[name].key if name in self._tables else [],
        )
        if table.key:
            table.n_buckets = n_buckets or estimate_bucket_count(self.read(name))
        self._write(name, table, df, is_partitioned=is_partitioned)
        self._tables[name] = table

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows. Existing data is rewritten only to compact buckets that exceed the folder limit."""
        table = self._widened(name, df)
        if df.isEmpty():
            return
        self._write(name, table, df)
        max_folders = settings.MAX_BUCKET_FOLDERS.get(self.spark)
        if fragmented := [
            bucket
            for bucket, folders in table.buckets.items()
            if len(folders) > max_folders
        ]:
            self._write(
                name,
                table,
                self._read_folders(name, self._own_folders(table, fragmented)),
                fragmented,
            )

    def upsert(self, name: str, df: DataFrame, remove: DataFrame | None = None) -> bool:
        """Delete existing rows whose key is in ``df`` or ``remove``, then insert ``df``.

        The affected buckets are rewritten. If there are none, skip the write and return False.
        """
        table = self._widened(name, df)
        if not table.key:
            raise TableError(f"table {name} was declared without a key")
        changes = df.withColumn("_is_row", F.lit(True))
        if remove is not None and self.folders(name):
            changes = changes.unionByName(
                remove.select(*table.key), allowMissingColumns=True
            )
        changes = materialize(changes)
        affected_buckets = self._buckets_of(table, changes)
        if not affected_buckets:
            return False
        stale_buckets = list(table.buckets) if table.adopted else affected_buckets
        unchanged = lookup(
            self._scan(name, stale_buckets),
            changes.select(*table.key).distinct(),
            table.key,
            "left_anti",
        )
        upserts = changes.filter("_is_row").drop("_is_row")
        self._write(
            name,
            table,
            unchanged.unionByName(upserts, allowMissingColumns=True),
            stale_buckets,
        )
        table.adopted = None
        return True

    def commit(self) -> None:
        """Commit the changes as the next version. Raise if a concurrent writer committed that version first."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        self._manifests.entry(self.version + 1).create_json(
            {"tables": tables, "marks": self.marks}
        )
        self.version += 1

    def _table(self, name: str) -> _ManifestEntry:
        if name not in self._tables:
            raise TableError(
                f"no table {name} has been created at {self.location.path}"
            )
        return self._tables[name]

    def _widened(self, name: str, df: DataFrame) -> _ManifestEntry:
        """Merge any new columns from ``df`` into the table's schema and return its manifest entry."""
        table = self._table(name)
        for column, data_type in column_types(df.schema).items():
            if table.columns.setdefault(column, data_type) != data_type:
                raise TableError(
                    f"{name}.{column} is {table.columns[column]}, not {data_type}"
                )
        return table

    @staticmethod
    def _buckets_of(table: _ManifestEntry, df: DataFrame) -> list[str]:
        return [
            str(bucket) for bucket in df.agg(F.collect_set(table.bucket())).first()[0]
        ]

    def _own_folders(self, table: _ManifestEntry, buckets: Iterable[str]) -> list[str]:
        return [
            (self.location / folder).path
            for bucket in buckets
            for folder in table.buckets.get(bucket, [])
        ]

    def _scan(self, name: str, buckets: Iterable[str]) -> DataFrame:
        """Read the given buckets plus any adopted data, which is scanned separately as its partitioning may differ."""
        table = self._table(name)
        folder_groups = (
            [table.adopted] if table.adopted else [],
            self._own_folders(table, buckets),
        )
        scans = [
            self._read_folders(name, folders) for folders in folder_groups if folders
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else empty_dataframe(self.spark, self.schema(name))
        )

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema(name))
            .parquet(*folders)
            .select(*self._table(name).columns)
        )

    def _write(
        self,
        name: str,
        table: _ManifestEntry,
        df: DataFrame,
        stale_buckets: Iterable[str] = (),
        is_partitioned: bool = False,
    ) -> None:
        """Write rows to their buckets, overwriting ``stale_buckets`` and appending to the others."""
        folder = f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        target = self.location / folder
        if table.key:
            bucketed_df = df.withColumn(_BUCKET_COLUMN, table.bucket())
            partitioned_df = (
                bucketed_df
                if is_partitioned
                else rebalance_by(bucketed_df, _BUCKET_COLUMN)
            )
            partitioned_df.sortWithinPartitions(
                _BUCKET_COLUMN, *table.key
            ).write.partitionBy(_BUCKET_COLUMN).parquet(target.path)
            new_folders = {
                bucket: f"{folder}/{_BUCKET_COLUMN}={bucket}"
                for bucket in target.partition_values(_BUCKET_COLUMN)
            }
        else:
            df.write.parquet(target.path)
            new_folders = {"0": folder}
        for bucket in stale_buckets:
            table.buckets.pop(bucket, None)
        for bucket, bucket_folder in new_folders.items():
            table.buckets.setdefault(bucket, []).append(bucket_folder)


def estimate_bucket_count(scan: DataFrame) -> int:
    """Estimate the bucket count from a scan's file size, with the session's shuffle partition count as the minimum."""
    spark = scan.sparkSession
    size_bytes = int(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_buckets = math.ceil(size_bytes / settings.BUCKET_BYTES.get(spark))
    return max(n_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))


def commit_change(
    spark: SparkSession,
    location: str,
    apply_change: Callable[[Snapshot], None],
    max_attempts: int = 5,
) -> Snapshot:
    """Apply a change to the latest version and commit it, retrying on write conflicts."""
    for attempts_left in reversed(range(max_attempts)):
        snapshot = Snapshot(spark, location)
        apply_change(snapshot)
        try:
            snapshot.commit()
            return snapshot
        except WriteConflictError:
            if not attempts_left:
                raise


def rebucket(spark: SparkSession, location: str) -> None:
    """Rewrite all tables at a location with bucket counts based on their current size."""
    snapshot = Snapshot(spark, location)
    for name in snapshot.tables:
        snapshot.replace(name, snapshot.read(name))
    if snapshot.tables:
        snapshot.commit()


def list_unreferenced_folders(
    spark: SparkSession, location: str, keep_versions: int
) -> list[str]:
    """List data folders not referenced by the latest ``keep_versions`` versions, for an operator to delete.

    Folders of uncommitted versions are never listed, as a job may still be writing them.
    """
    latest = Snapshot(spark, location)
    older_versions = range(max(1, latest.version - keep_versions + 1), latest.version)
    retained = [
        latest,
        *(Snapshot(spark, location, version) for version in older_versions),
    ]
    referenced = {
        folder
        for snapshot in retained
        for table in snapshot.tables
        for folder in snapshot.folders(table)
    }
    outputs = [
        latest.location / table / name
        for table in latest.tables
        for name in (latest.location / table).names()
        if (match := _WRITE_NAME_PATTERN.fullmatch(name))
        and int(match["version"]) <= latest.version
    ]
    candidates = set()
    for output in outputs:
        candidates |= {
            f"{output.path}/{_BUCKET_COLUMN}={bucket}"
            for bucket in output.partition_values(_BUCKET_COLUMN)
        } or {output.path}
    return sorted(candidates - referenced)
