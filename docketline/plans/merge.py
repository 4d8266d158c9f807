"""Scheduled full and incremental merges of staging into the master."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketline.functions.times import as_utc, at
from docketline.operators.merge import merge_updates
from docketline.operators.merge_runs import FAILED, SUCCEEDED
from docketline.sources.scratch import materialize, short_lived_scratch
from docketline.sources.snapshots import Snapshot, estimate_bucket_count
from docketline.sources.tables import (
    CASES,
    HELD,
    mark_registry_unchanged,
    merge_runs_table,
    get_latest_ingestion_time,
    open_master,
    registry_changed,
    staging_table,
    exclude_retracted,
)

log = logging.getLogger(__name__)

CONFLICTS = "conflicts"
_CUTOFF_KEY = "merged_until"
_JOURNAL_POSITION_KEY = "merged_batches"


class DuplicateRefError(RuntimeError):
    """Raised when staged updates target refs that are duplicated in the master."""


@dataclass(frozen=True)
class MergeReport:
    """The new master version, with counts of duplicate refs and of the staged rows they blocked from merging."""

    version: int
    shared_refs: int
    blocked_rows: int


def merge_staging(
    spark: SparkSession,
    master_location: str,
    staging_location: str,
    strict: bool = False,
    before_writing: Callable[[DataFrame, DataFrame], object] | None = None,
) -> MergeReport:
    """Merge all of staging and commit a new master version, with a bucket count based on its size.

    Duplicate refs are logged before any case is written and recorded in the ``conflicts`` table. Their
    rows are left unchanged; with ``strict``, any staged update for them fails the run instead.
    If the run proceeds, the ``before_writing`` hook receives the cases and updates, e.g. for auditing.
    """
    master = open_master(spark, master_location)
    cases = master.read(CASES)
    updates = exclude_retracted(staging_table(spark, staging_location).read(), master)
    n_buckets = estimate_bucket_count(cases)
    with short_lived_scratch(spark):
        result = merge_updates(cases, updates, n_buckets)
        n_duplicate_refs, n_blocked_rows = result.conflicts.agg(
            F.count("*"), F.zeroifnull(F.sum("staged_rows"))
        ).first()
        if n_duplicate_refs:
            log.warning(
                "%d refs are on several master rows, which blocks %d staged rows",
                n_duplicate_refs,
                n_blocked_rows,
            )
        if strict and n_blocked_rows:
            raise DuplicateRefError(
                f"{n_blocked_rows} staged rows have a ref that several master rows share"
            )
        if before_writing:
            before_writing(cases, updates)
        master.replace(CONFLICTS, result.conflicts)
        master.replace(CASES, result.cases, n_buckets, is_partitioned=True)
    mark_registry_unchanged(master)
    master.commit()
    return MergeReport(master.version, n_duplicate_refs, n_blocked_rows)


def merge_new_staging(
    spark: SparkSession,
    master_location: str,
    staging_location: str,
    until: datetime | None = None,
) -> datetime | None:
    """Merge rows ingested after the previous cutoff and up to ``until``, and return the new cutoff.

    ``until`` defaults to the latest ingestion time in staging. Late-arriving batches are included even if
    their timestamps precede the previous cutoff, so multiple jobs can write to staging concurrently.
    Nothing is written if there is no new data.
    """
    if until and as_utc(until) > as_utc(datetime.now(UTC)):
        raise ValueError(
            f"a cut-off in the future would skip the rows staged until then: {until}"
        )
    master = open_master(spark, master_location)
    staging = staging_table(spark, staging_location)
    prev_marks = dict(master.marks)
    prev_cutoff = master.time_mark(_CUTOFF_KEY)
    position = staging.position()
    new_rows = staging.added_between(
        master.marks.get(_JOURNAL_POSITION_KEY, 0), position
    )
    until = until or get_latest_ingestion_time(staging.read(prev_cutoff))
    cutoff = max((as_utc(ts) for ts in (prev_cutoff, until) if ts), default=None)
    if not cutoff:
        return None

    late_rows = new_rows.filter(
        F.col("ingestion_timestamp") <= at(prev_cutoff) if prev_cutoff else F.lit(False)
    )
    with short_lived_scratch(spark):
        apply_updates(master, staging.read(prev_cutoff, cutoff).union(late_rows))
    master.marks |= {_CUTOFF_KEY: cutoff.isoformat(), _JOURNAL_POSITION_KEY: position}
    if master.marks != prev_marks:
        mark_registry_unchanged(master)
        master.commit()
    return cutoff


def apply_updates(master: Snapshot, updates: DataFrame) -> None:
    """Apply new and previously held updates to the master. The caller is responsible for committing.

    Only buckets containing the affected refs are read, and only those with merged cases are rewritten. A master
    still backed by adopted data is bucketed once as part of the merge. Updates for unknown or duplicate
    refs are stored in the held table, because later runs will not reread them from staging. They are retried
    only after another job, such as a load, has added or removed cases.
    """
    if retry_held := registry_changed(master, master) and bool(master.folders(HELD)):
        updates = updates.unionByName(master.read(HELD), allowMissingColumns=True)
    updates = exclude_retracted(updates, master)
    if updates.isEmpty():
        return

    if master.adopted(CASES):
        cases = master.read(CASES)
        n_buckets = estimate_bucket_count(cases)
        result = merge_updates(cases, updates, n_buckets)
        master.replace(CASES, result.cases, n_buckets, is_partitioned=True)
    else:
        result = merge_updates(
            materialize(master.read(CASES, only=updates.select("case_ref").distinct())),
            updates,
        )
        master.upsert(CASES, result.merged)
    write_held = master.replace if retry_held else master.append
    write_held(HELD, result.held)


@contextmanager
def recorded_run(spark: SparkSession, runs_location: str) -> Iterator[None]:
    """Record the block's start time and outcome in the merge run history, which is used to measure freshness."""
    runs = merge_runs_table(spark, runs_location).require()
    started_at = datetime.now(UTC)
    run_id = round(started_at.timestamp() * 1000)
    outcome = FAILED
    try:
        yield
        outcome = SUCCEEDED
    finally:
        run_cols = {
            "run_id": F.lit(run_id),
            "started_at": at(started_at),
            "outcome": F.lit(outcome),
        }
        runs.append(spark.range(1, numPartitions=1).withColumns(run_cols), str(run_id))
