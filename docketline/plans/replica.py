"""A downstream replica of the master, kept in sync using only the change feed."""

from pyspark.sql import DataFrame, SparkSession

from docketline import schemas
from docketline.plans.change_feed import CHANGED_ROWS
from docketline.sources.scratch import short_lived_scratch
from docketline.sources.snapshots import Snapshot, estimate_bucket_count
from docketline.sources.tables import CASES, open_master


def create_replica(cases: DataFrame, replica_location: str) -> None:
    """Create a replica from a stored master if none exists, with a bucket count based on its size."""
    replica = Snapshot(cases.sparkSession, replica_location)
    if not replica.version:
        replica.declare(CASES, schemas.MASTER, key=["case_ref"])
        replica.replace(
            CASES, cases, estimate_bucket_count(cases) if cases.inputFiles() else None
        )
        replica.commit()


def sync_replica(spark: SparkSession, feed_location: str, replica_location: str) -> int:
    """Apply the feed's latest changes to the replica and return the replica's version."""
    return apply_changes(
        Snapshot(spark, feed_location).read(CHANGED_ROWS), replica_location
    )


def apply_changes(changed_rows: DataFrame, replica_location: str) -> int:
    """Upsert the after-image of each changed ref, remove deleted refs and return the replica's version.

    Only affected buckets are rewritten, and an empty change set is a no-op. A ref's rows are replaced
    in full, so the operation is idempotent and refs can be applied individually in any order.
    """
    replica = open_master(changed_rows.sparkSession, replica_location)
    after_image = changed_rows.filter("image = 'after'").drop("image", "change_type")
    with short_lived_scratch(replica.spark):
        if replica.upsert(
            CASES, after_image, remove=changed_rows.filter("change_type = 'delete'")
        ):
            replica.commit()
    return replica.version
