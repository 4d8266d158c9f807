"""Stream message queue deliveries from a landing folder or a Kafka topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketline import schemas
from docketline.functions.times import to_utc_ntz
from docketline.sources.files import Location, stream_parquet

# Default limits on the files or records per micro-batch when processing a backlog.
FILES_PER_BATCH = 1_000
RECORDS_PER_BATCH = 10_000_000

_OFFSET_BITS = 48


def read_file_deliveries(
    spark: SparkSession, location: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream deliveries from Parquet files with the declared message schema."""
    return stream_parquet(Location(spark, location), schemas.MESSAGES, files_per_batch)


def read_kafka_deliveries(
    spark: SparkSession,
    servers: str,
    topic: str,
    records_per_batch: int = RECORDS_PER_BATCH,
) -> DataFrame:
    """Stream deliveries from a topic's earliest offsets. Requires Spark's Kafka connector on the classpath."""
    options = kafka_options(servers, topic, records_per_batch)
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def kafka_options(servers: str, topic: str, records_per_batch: int) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(records_per_batch),
        "includeHeaders": "true",
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, deriving ``message_id`` from the partition and offset."""
    content_type = F.get(
        F.filter("headers", lambda header: header.key == "content_type"), 0
    ).value
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
            + F.col("offset")
        ).alias("message_id"),
        to_utc_ntz("timestamp").alias("publish_time"),
        content_type.cast("string").alias("content_type"),
        F.coalesce("value", F.lit(b"")).alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert outbox rows to the Kafka sink schema. Records have no key, so hot cases cause no partition skew."""
    header = F.struct(
        F.lit("content_type").alias("key"),
        F.col("content_type").cast("binary").alias("value"),
    )
    return messages.select(
        F.col("payload").alias("value"), F.array(header).alias("headers")
    )


def send_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish outbox rows with at-least-once delivery. Requires Spark's Kafka connector on the classpath."""
    to_kafka_records(messages).write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).save(topic=topic)
