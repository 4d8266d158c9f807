"""Streaming ingestion from the message queue into staging, quarantine and the raw archive."""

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
from docketline.operators.skew import repartition_small_input
from docketline.sources.files import rebalance_by
from docketline.sources.tables import quarantine_table, staging_table
from docketline.streaming.runner import MicroBatch, Schedule, for_each_batch


def stage_deliveries(
    deliveries: DataFrame,
    staging_location: str,
    quarantine_location: str,
    schedule: Schedule,
    deduplicate: bool = False,
) -> StreamingQuery:
    """Append each delivery exactly once: to staging if it is accepted, to the quarantine if not.

    Staging must already exist with the declared schema. With ``deduplicate``, a message is taken once
    however often, and however much later, the queue delivers it again.
    """
    spark = deliveries.sparkSession
    staging = staging_table(spark, staging_location).require()
    quarantine = quarantine_table(spark, quarantine_location).create()

    def stage_batch(batch: MicroBatch) -> None:
        parsed = without_accepted_payloads(
            parse_messages(repartition_small_input(batch.rows))
        ).persist()
        try:
            n_rejected, n_accepted = parsed.agg(
                F.count("reason"), F.count_if(F.isnull("reason"))
            ).first()
            if n_rejected:
                quarantine.append(rejected(parsed), batch.name)
            if n_accepted:
                staging.append(accepted(parsed), batch.name)
        finally:
            parsed.unpersist()

    return for_each_batch(
        deduplicate_deliveries(deliveries) if deduplicate else deliveries,
        stage_batch,
        schedule,
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate the stream by ``message_id``.

    Only the IDs are kept in state. All duplicates of a message are shuffled to the same task, so the
    source's batch size limit also bounds that task's load during a burst of redeliveries.
    """
    return deliveries.dropDuplicates(["message_id"])


def archive_deliveries(
    deliveries: DataFrame, archive_location: str, schedule: Schedule
) -> StreamingQuery:
    """Archive every delivery unmodified and exactly once, partitioned by publish date.

    Each batch writes one file per date it contains, or more if that date's data volume requires it.
    """
    rebalanced = rebalance_by(
        deliveries.withColumn("publish_date", F.to_date("publish_time")), "publish_date"
    )
    writer = (
        rebalanced.writeStream.format("parquet")
        .partitionBy("publish_date")
        .option("path", archive_location)
    )
    return schedule.start(deliveries.sparkSession, writer)


def read_archive(spark: SparkSession, archive_location: str) -> DataFrame:
    """Read the archived deliveries, including the ``publish_date`` partition column."""
    return spark.read.schema(f"{schemas.MESSAGES}, publish_date DATE").parquet(
        archive_location
    )
