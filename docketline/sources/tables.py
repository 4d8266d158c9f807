"""Definitions and helpers for the master, staging and supporting log tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketline import schemas
from docketline.functions.times import as_utc, at
from docketline.sources.files import Location, TableError, require_columns
from docketline.sources.log_table import (
    DatePartitionedLogTable,
    LogTable,
    PartitionedLogTable,
)
from docketline.sources.snapshots import Snapshot

# Tables at a master location: the cases, and the updates held because their ref is unknown or ambiguous.
CASES = "cases"
HELD = "held"

_SAME_REGISTRY = "same_registry"
_REGISTRY_SEEN = "registry_seen"
_RETRACTED = "retracted_periods"


def staging_table(spark: SparkSession, location: str) -> DatePartitionedLogTable:
    return DatePartitionedLogTable(
        spark, location, schemas.STAGING, dated_by="ingestion_timestamp"
    )


def quarantine_table(spark: SparkSession, location: str) -> LogTable:
    return LogTable(spark, location, schemas.QUARANTINE)


def recoveries_table(spark: SparkSession, location: str) -> LogTable:
    return LogTable(spark, location, schemas.RECOVERIES)


def court_feeds_table(spark: SparkSession, location: str) -> PartitionedLogTable:
    return PartitionedLogTable(
        spark,
        location,
        schemas.ROUTED,
        "court",
        court_partition_value(F.col("juzgado")),
    )


def court_partition_value(court: Column) -> Column:
    """Build a path-safe partition value from a court's name prefix and hash. Handles null and empty names."""
    prefix = F.left(F.regexp_replace(court, "[^A-Za-z0-9]+", "-"), F.lit(32))
    return F.coalesce(
        F.concat(prefix, F.lit("-"), F.left(F.sha2(court, 256), F.lit(16))),
        F.lit("none"),
    )


def outbox_table(spark: SparkSession, location: str) -> LogTable:
    return LogTable(spark, location, schemas.OUTBOX)


def refused_lines_table(spark: SparkSession, location: str) -> LogTable:
    return LogTable(spark, location, schemas.REFUSED_LINES)


def audit_table(spark: SparkSession, location: str) -> LogTable:
    return LogTable(spark, location, schemas.MERGE_AUDIT)


def merge_runs_table(spark: SparkSession, location: str) -> LogTable:
    return LogTable(spark, location, schemas.MERGE_RUNS)


def transitions_table(spark: SparkSession, location: str) -> LogTable:
    return LogTable(spark, location, schemas.TRANSITIONS)


def create_staging(
    spark: SparkSession, location: str, adopt: str | None = None
) -> DatePartitionedLogTable:
    """Create the staging table if it does not exist, optionally registering the existing updates at ``adopt``."""
    return staging_table(spark, location).create(adopt, schemas.UPDATES)


def get_latest_ingestion_time(updates: DataFrame) -> datetime | None:
    """Return the latest ingestion timestamp in ``updates``, or None if it is empty."""
    return updates.agg(F.max("ingestion_timestamp")).first()[0]


def create_master(
    spark: SparkSession, location: str, adopt: str | None = None
) -> Snapshot:
    """Create the master if it does not exist, optionally registering the existing cases at ``adopt``."""
    master = Snapshot(spark, location)
    if not master.version:
        master.declare(CASES, schemas.MASTER, key=["case_ref"], adopt=adopt)
        master.declare(HELD, schemas.STAGING, key=["case_ref"])
        master.commit()
    return master


def open_master(
    spark: SparkSession, location: str, version: int | None = None
) -> Snapshot:
    """Open a master version (the latest by default), validating its schema and that its data folders exist."""
    master = Snapshot(spark, location, version)
    require_columns(master.schema(CASES), schemas.MASTER, location)
    # The bucket count can be very large, so check only one bucket folder per write.
    for folder in {
        folder.rpartition("/")[0]: folder for folder in master.folders(CASES)
    }.values():
        if not Location(spark, folder).exists():
            raise TableError(
                f"the master at {location} cannot be read: {folder} is gone"
            )
    return master


def mark_registry_unchanged(master: Snapshot) -> None:
    """Record that the next version only updates histories and does not insert or delete cases."""
    master.marks[_SAME_REGISTRY] = {
        "since": _get_registry_version(master),
        "through": master.version + 1,
    }


def registry_changed(consumer: Snapshot, master: Snapshot) -> bool:
    """Return whether cases may have been inserted or deleted since the last check that ``consumer`` committed."""
    last_seen, consumer.marks[_REGISTRY_SEEN] = consumer.marks.get(
        _REGISTRY_SEEN
    ), _get_registry_version(master)
    return last_seen != consumer.marks[_REGISTRY_SEEN]


def record_retraction(master: Snapshot, start: datetime, end: datetime) -> bool:
    """Mark rows staged in ``[start, end)`` as retracted from this master. Return False if already recorded."""
    periods = master.marks.setdefault(_RETRACTED, [])
    period = [as_utc(start).isoformat(), as_utc(end).isoformat()]
    if is_new := period not in periods:
        periods.append(period)
    return is_new


def get_retracted_periods(master: Snapshot) -> list[tuple[datetime, datetime]]:
    return [
        tuple(map(datetime.fromisoformat, period))
        for period in master.marks.get(_RETRACTED, [])
    ]


def exclude_retracted(updates: DataFrame, master: Snapshot) -> DataFrame:
    ingestion_time = F.col("ingestion_timestamp")
    for start, end in get_retracted_periods(master):
        updates = updates.filter(
            (ingestion_time < at(start)) | (ingestion_time >= at(end))
        )
    return updates


def _get_registry_version(master: Snapshot) -> int:
    unchanged = master.marks.get(_SAME_REGISTRY)
    return (
        unchanged["since"]
        if unchanged and unchanged["through"] >= master.version
        else master.version
    )
