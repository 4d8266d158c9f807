"""Helpers for starting streaming queries and applying their micro-batches to tables exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docketline.sources.scratch import short_lived_scratch
from docketline.sources.snapshots import Snapshot, commit_change

# State is unbounded without watermarks, so store it on disk in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval (e.g. '5 minutes') for a streaming query.

    If ``every`` is unset, the query processes all available data and stops, which suits an external scheduler.
    """

    checkpoint: str
    every: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _temporary_conf_defaults(spark, _STATE_STORE_DEFAULTS):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Its query ID (``stream``) and batch ID (``number``) are stable when replayed after a restart."""

    rows: DataFrame
    stream: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.stream}-{self.number:010d}"

    def discard(self) -> None:
        """Send an already written batch to the no-op sink. It must still run for Spark's state store to advance."""
        self.rows.write.format("noop").mode("append").save()

    def apply_once(
        self, location: str, update_fn: Callable[[Snapshot, DataFrame], None]
    ) -> Snapshot:
        """Commit the changes made by ``update_fn`` together with the batch ID, which is used to detect replays."""

        def apply_if_new(snapshot: Snapshot) -> None:
            last_batch_ids = snapshot.marks.setdefault("streams", {})
            if self.number <= last_batch_ids.get(self.stream, -1):
                self.discard()
            else:
                update_fn(snapshot, self.rows)
                last_batch_ids[self.stream] = self.number

        return commit_change(self.rows.sparkSession, location, apply_if_new)


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by a streaming query."""

    name: str
    schema: str
    key: Sequence[str] = ()

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        return Snapshot(spark, location).read(self.name)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], object],
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` at least once per micro-batch."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID comes from the checkpoint, so a new query's batch 0 is not mistaken for a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_scratch(batch_df.sparkSession):
            handler(MicroBatch(batch_df, query_id, batch_id))

    return schedule.start(
        stream.sparkSession,
        stream.writeStream.outputMode(output_mode).foreachBatch(on_batch),
    )


def maintain_tables(
    stream: DataFrame,
    location: str,
    tables: Sequence[LiveTable],
    update_fn: Callable[[Snapshot, DataFrame], None],
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that uses ``update_fn`` to apply each batch to the tables at ``location`` exactly once."""
    create_missing_tables(stream.sparkSession, location, tables)
    return for_each_batch(
        stream,
        lambda batch: batch.apply_once(location, update_fn),
        schedule,
        output_mode,
    )


def create_missing_tables(
    spark: SparkSession, location: str, tables: Sequence[LiveTable]
) -> None:
    """Create each table if it does not already exist."""
    snapshot = Snapshot(spark, location)
    missing = [table for table in tables if table.name not in snapshot.tables]
    for table in missing:
        snapshot.declare(table.name, table.schema, table.key)
    if missing:
        snapshot.commit()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
