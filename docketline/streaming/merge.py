"""Streaming merge that reduces the master's latency from hours to minutes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docketline.plans.merge import apply_updates
from docketline.sources.snapshots import Snapshot
from docketline.sources.tables import mark_registry_unchanged, open_master
from docketline.streaming.runner import Schedule, maintain_tables


def merge_continuously(
    updates: DataFrame, master_location: str, schedule: Schedule
) -> StreamingQuery:
    """Merge each batch of updates into the existing master, rewriting only the affected buckets.

    Updates for unknown or duplicate case refs stay in the master's ``held`` table until cases are registered.
    """

    def merge_batch(master: Snapshot, batch_df: DataFrame) -> None:
        apply_updates(master, batch_df)
        mark_registry_unchanged(master)

    open_master(updates.sparkSession, master_location)
    return maintain_tables(updates, master_location, [], merge_batch, schedule)
