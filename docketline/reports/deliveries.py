"""Reports that profile the raw deliveries received from publishers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketline.functions.arrays import sorted_distinct
from docketline.functions.json_values import as_object, as_objects, json_type
from docketline.functions.timelines import HISTORIES
from docketline.operators.messages import dropped_content, with_payload_json
from docketline.operators.skew import repartition_small_input

# The declared message schema, as (parent, field name, JSON type) tuples.
DECLARED_FIELDS = (
    ("message", "Ref", "string"),
    ("message", "Cuantia", "array"),
    ("message", "Estado", "array"),
    ("Cuantia", "importe", "number"),
    ("Cuantia", "timestamp", "string"),
    ("Estado", "estado", "string"),
    ("Estado", "timestamp", "string"),
)


def normalisation_losses(deliveries: DataFrame) -> DataFrame:
    """Count the content that ingestion drops from accepted messages, by day, field and loss type."""
    grouped = dropped_content(repartition_small_input(deliveries)).groupBy(
        _publish_date(), "field", "loss"
    )
    return grouped.agg(
        F.sum("times").alias("occurrences"), F.count("*").alias("deliveries")
    )


def payload_schema_drift(deliveries: DataFrame) -> DataFrame:
    """List each key and JSON type in messages or their array elements, whether it is declared, and when it was seen."""
    message = F.col("message")
    observed_fields = [_keys_and_types("message", F.map_entries(message))]
    for history in HISTORIES:
        objects = F.array_compact(as_objects(message[history.json_key]))
        entries = F.flatten(F.transform(objects, F.map_entries))
        observed_fields.append(
            F.coalesce(_keys_and_types(history.json_key, entries), F.array())
        )

    group_cols = ("place", "field", "json_type")
    is_declared = F.array(*group_cols).isin(
        *(F.lit(list(declared)) for declared in DECLARED_FIELDS)
    )
    return (
        with_payload_json(repartition_small_input(deliveries))
        .withColumn("message", as_object(F.col("json")))
        .select("publish_time", F.inline(sorted_distinct(F.concat(*observed_fields))))
        .groupBy(*group_cols)
        .agg(
            is_declared.alias("declared"),
            F.count("*").alias("deliveries"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
    )


def redelivery_report(deliveries: DataFrame) -> DataFrame:
    """Count daily queue redeliveries (same message id) and republished messages (same payload, new id).

    Payloads are hashed with SHA-256 before the shuffle. Every message after the first with a given digest is
    republished, so only the digest's first date is needed; duplicates are counted, never compared or ranked.
    """
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    message_counts = deliveries.groupBy("message_id", _publish_date(), digest).count()
    payload_counts = message_counts.groupBy("publish_date", "digest").agg(
        F.count("*").alias("ids"),
        F.sum("count").alias("copies"),
        F.max("count").alias("most_copies"),
    )
    first_publish_date = F.min("publish_date").over(Window.partitionBy("digest"))
    return (
        payload_counts.withColumn(
            "has_original", F.col("publish_date") == first_publish_date
        )
        .groupBy("publish_date")
        .agg(
            F.sum("copies").alias("deliveries"),
            F.sum("ids").alias("messages"),
            (F.sum("copies") - F.sum("ids")).alias("redeliveries"),
            F.max("most_copies").alias("max_deliveries"),
            (F.sum("ids") - F.count_if("has_original")).alias("republished"),
        )
    )


def _publish_date() -> Column:
    return F.to_date("publish_time").alias("publish_date")


def _keys_and_types(parent: str, entries: Column) -> Column:
    def describe_entry(entry: Column) -> Column:
        type_ = json_type(entry.value)
        return F.struct(
            F.lit(parent).alias("place"),
            entry.key.alias("field"),
            type_.alias("json_type"),
        )

    return F.transform(entries, describe_entry)
