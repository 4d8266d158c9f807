"""Publish updates as messages for replay or for downstream systems."""

from pyspark.sql import DataFrame

from docketline.operators.messages import to_messages
from docketline.sources.tables import outbox_table


def publish_updates(
    updates: DataFrame, outbox_location: str, run_id: str, dry_run: bool = False
) -> DataFrame:
    """Write one message per update to the outbox and return the messages. Idempotent per ``run_id``.

    Reusing an id with different updates raises an error. A dry run builds the messages without writing them.
    """
    messages = to_messages(updates)
    if dry_run:
        return messages
    return (
        outbox_table(updates.sparkSession, outbox_location)
        .create()
        .append_or_verify(messages, run_id)
    )
