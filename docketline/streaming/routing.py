"""Route messages from the queue to per-court feeds.

Routing depends on the current master snapshot, so replaying a batch could produce different results.
Each batch therefore commits its routing decisions and ``outgoing`` updates first, then publishes those
updates to the feeds under a batch name that makes the write idempotent (the outbox pattern).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docketline import schemas
from docketline.operators.messages import (
    accepted,
    parse_messages,
    rejected,
    without_accepted_payloads,
)
from docketline.operators.skew import HotCases
from docketline.sources.files import column_types, rebalance_by, empty_dataframe
from docketline.sources.scratch import materialize, short_lived_scratch
from docketline.sources.snapshots import Snapshot, commit_change
from docketline.sources.tables import (
    CASES,
    court_feeds_table,
    court_partition_value,
    open_master,
    registry_changed,
)
from docketline.streaming.ingest import deduplicate_deliveries
from docketline.streaming.runner import (
    MicroBatch,
    LiveTable,
    Schedule,
    create_missing_tables,
    for_each_batch,
)

OUTGOING = LiveTable("outgoing", schemas.ROUTED)
HELD = LiveTable("held", schemas.ROUTED, key=["case_ref"])
CONFLICTS = LiveTable("conflicts", schemas.ROUTED, key=["case_ref"])
REJECTED = LiveTable("rejected", schemas.QUARANTINE, key=["message_id"])


def route_updates(
    deliveries: DataFrame, master_location: str, location: str, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate messages and route them by looking up ``case_ref`` in the latest master snapshot.

    A message is 'routed' to its court's feed if exactly one row matches, stored as a 'conflict' if several
    match, and 'held' if none do. After cases are registered, the next batch retries all held messages, and
    those that now have a unique match are 'released' to their feed. The source limits the batch size.
    """
    spark = deliveries.sparkSession
    open_master(spark, master_location)
    create_missing_tables(spark, location, [OUTGOING, HELD, CONFLICTS, REJECTED])
    court_feeds_table(spark, _feeds_location(location)).create()

    def parse_and_route(snapshot: Snapshot, batch_df: DataFrame) -> None:
        parsed = materialize(without_accepted_payloads(parse_messages(batch_df)))
        snapshot.append(REJECTED.name, rejected(parsed))
        _route_batch(snapshot, open_master(spark, master_location), accepted(parsed))

    def process_batch(batch: MicroBatch) -> None:
        _publish_outgoing(batch.apply_once(location, parse_and_route))

    return for_each_batch(deduplicate_deliveries(deliveries), process_batch, schedule)


def release_held_updates(
    spark: SparkSession, master_location: str, location: str
) -> None:
    """Retry held messages immediately. Useful when cases are registered while the queue is idle."""

    def release_held(snapshot: Snapshot) -> None:
        _route_batch(
            snapshot,
            open_master(spark, master_location),
            empty_dataframe(spark, schemas.STAGING),
        )

    with short_lived_scratch(spark):
        _publish_outgoing(commit_change(spark, location, release_held))


def read_court_feed(spark: SparkSession, location: str, court: str | None) -> DataFrame:
    """Read a court's routed and released updates, listing only its partition. ``None`` selects cases with no court."""
    partition = (
        spark.range(1)
        .select(court_partition_value(F.lit(court).cast("string")))
        .first()[0]
    )
    return court_feeds_table(spark, _feeds_location(location)).read_parts([partition])


def read_routed_messages(spark: SparkSession, location: str) -> DataFrame:
    """Read all accepted messages with their ``status`` from the feeds and the held and conflicts tables."""
    snapshot = Snapshot(spark, location)
    published = court_feeds_table(spark, _feeds_location(location)).read()
    return published.union(snapshot.read(HELD.name)).union(
        snapshot.read(CONFLICTS.name)
    )


def _route_batch(snapshot: Snapshot, master: Snapshot, new_updates: DataFrame) -> None:
    _publish_outgoing(snapshot)
    updates = new_updates.withColumn("status", F.lit("routed"))
    if retry_held := registry_changed(snapshot, master):
        held = snapshot.read(HELD.name).withColumn("status", F.lit("released"))
        updates = updates.union(held.select(*updates.columns))

    update_counts = materialize(
        updates.groupBy("case_ref").agg(F.count("*").alias("weight"))
    )
    is_unique = F.count("*") == 1
    attributes = [
        F.when(is_unique, F.min(column)).alias(column)
        for column in ("procedimiento", "juzgado")
    ]
    cases = master.read(CASES, only=update_counts.select("case_ref"))
    case_lookup = cases.groupBy("case_ref").agg(is_unique.alias("is_sole"), *attributes)
    status = (
        F.when(F.col("is_sole"), F.col("status"))
        .when(~F.col("is_sole"), "conflict")
        .otherwise("held")
    )
    classified = (
        HotCases(update_counts)
        .join(updates, materialize(case_lookup), "left")
        .withColumn("status", status)
    )
    classified = materialize(classified.select(*column_types(schemas.ROUTED)))

    snapshot.replace(
        OUTGOING.name, classified.filter("status IN ('routed', 'released')")
    )
    snapshot.marks["outgoing_batch"] = f"{snapshot.version + 1:010d}"
    snapshot.append(CONFLICTS.name, classified.filter("status = 'conflict'"))
    write_held = snapshot.replace if retry_held else snapshot.append
    write_held(HELD.name, classified.filter("status = 'held'"))


def _publish_outgoing(snapshot: Snapshot) -> None:
    """Append the committed outgoing updates to the feeds, unless they are already published."""
    if batch_name := snapshot.marks.get("outgoing_batch"):
        outgoing = rebalance_by(snapshot.read(OUTGOING.name), "juzgado")
        court_feeds_table(
            snapshot.spark, _feeds_location(snapshot.location.path)
        ).append(outgoing, batch_name)


def _feeds_location(location: str) -> str:
    return f"{location}/feeds"
