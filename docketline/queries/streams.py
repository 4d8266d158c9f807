"""Trial runs of the streaming jobs. Each processes all available input, stops, and returns its output."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketline.functions.timelines import AMOUNT, STATE, n_elements
from docketline.functions.times import at
from docketline.operators.cases import summarise_cases
from docketline.operators.elements import elements
from docketline.plans.load import load_cases
from docketline.queries import periods
from docketline.queries.tables import Tables
from docketline.sources.files import Location
from docketline.sources.queue import read_file_deliveries
from docketline.sources.scratch import new_scratch_path
from docketline.sources.tables import CASES, open_master, staging_table
from docketline.streaming import alerts, ingest, live_tables, merge, routing
from docketline.streaming.runner import Schedule


def stream_ingest_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, normalise and stream messages into staging; return one row per staged element."""
    return elements(
        _run_staging_ingest(spark, data_dir, deduplicate=False),
        "message_id",
        "case_ref",
        keep_empty=True,
    )


def stream_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages, deduplicating redeliveries; return one row per staged message."""
    return _run_staging_ingest(spark, data_dir, deduplicate=True).select(
        "message_id",
        "publish_time",
        "case_ref",
        STATE.length().alias("n_states"),
        AMOUNT.length().alias("n_amounts"),
    )


def archive_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw deliveries for audit and replay; return each payload's length and SHA-256 hash."""
    archive_path, schedule = _create_scratch_run(spark)
    ingest.archive_deliveries(
        Tables(spark, data_dir).message_stream, archive_path, schedule
    ).awaitTermination()
    return ingest.read_archive(spark, archive_path).select(
        "publish_date",
        "message_id",
        "publish_time",
        "content_type",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_sha256"),
    )


def stream_merge_into_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates as they are staged rather than on a schedule; return the resulting case summaries."""
    tables = Tables(spark, data_dir)
    master_path = tables.trial_master()
    schedule = Schedule(new_scratch_path(spark, "checkpoint"))
    merge.merge_continuously(
        tables.staging_stream, master_path, schedule
    ).awaitTermination()
    return summarise_cases(open_master(spark, master_path).read(CASES))


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest state and amount per case ref for consumers that cannot wait for a merge."""
    output, schedule = _create_scratch_run(spark)
    live_tables.track_latest_state(
        Tables(spark, data_dir).staging_stream, output, schedule
    ).awaitTermination()
    return live_tables.LATEST_STATE.read(spark, output)


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and rejections in sliding three-hour windows to detect faulty publishers quickly."""
    output, schedule = _create_scratch_run(spark)
    live_tables.track_ingest_health(
        Tables(spark, data_dir).message_stream, output, schedule
    ).awaitTermination()
    return live_tables.INGEST_HEALTH.read(spark, output)


def stream_court_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each court's steps and judgments in three-hour windows for a live dashboard."""
    tables = Tables(spark, data_dir)
    output, schedule = _create_scratch_run(spark)
    query = live_tables.track_court_activity(
        tables.staging_stream, tables.readable_master(), output, schedule
    )
    query.awaitTermination()
    return live_tables.COURT_ACTIVITY.read(spark, output)


def stream_transition_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on staged steps that are invalid transitions given the case history; return the active alerts."""
    tables = Tables(spark, data_dir)
    output, schedule = _create_scratch_run(spark)
    master_path = tables.readable_master()
    alerts.watch_transitions(
        tables.staging_stream, master_path, tables.transitions, output, schedule
    ).awaitTermination()
    return alerts.TRANSITION_ALERTS.read(spark, output)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on pending cases with no updates for more than 30 days, and record when activity resumes."""
    output, schedule = _create_scratch_run(spark)
    alerts.watch_silences(
        Tables(spark, data_dir).staging_stream, output, schedule
    ).awaitTermination()
    return alerts.SILENCE_ALERTS.read(spark, output)


def stream_update_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of ten or more updates to one case, which indicate a publisher retry loop."""
    output, schedule = _create_scratch_run(spark)
    alerts.watch_bursts(
        Tables(spark, data_dir).staging_stream, output, schedule
    ).awaitTermination()
    return alerts.read_bursts(spark, output)


def stream_route_updates_to_courts(
    spark: SparkSession, data_dir: str, load_time: datetime = periods.LOAD_TIME
) -> DataFrame:
    """Route each update to its court's feed, or buffer it until its case is loaded; return each message's status.

    A single streaming query processes the deliveries published before ``load_time``, stays running
    while the cases are loaded, and then processes the remaining deliveries.
    """
    tables = Tables(spark, data_dir)
    queue = Location(spark, new_scratch_path(spark, "queue"))
    master_path = tables.trial_master()
    output = new_scratch_path(spark, "output")
    schedule = Schedule(new_scratch_path(spark, "checkpoint"), every="100 milliseconds")
    queue.create_folder()
    query = routing.route_updates(
        read_file_deliveries(spark, queue.path), master_path, output, schedule
    )

    def deliver_batch(batch_name: str, condition: Column) -> None:
        temp_location = (queue / batch_name).pending()
        tables.messages.filter(condition).write.parquet(temp_location.path)
        temp_location.move_to(queue / batch_name)
        query.processAllAvailable()

    try:
        deliver_batch("earlier", F.col("publish_time") < at(load_time))
        load_cases(
            spark,
            tables.location("case_load_lines"),
            master_path,
            new_scratch_path(spark, "refused"),
            "trial",
        )
        deliver_batch("later", F.col("publish_time") >= at(load_time))
    finally:
        query.stop()
    routed = routing.read_routed_messages(spark, output).withColumn(
        "n_elements", n_elements()
    )
    return routed.select(
        "message_id", "case_ref", "status", "n_elements", "procedimiento", "juzgado"
    )


def _create_scratch_run(spark: SparkSession) -> tuple[str, Schedule]:
    """Return a new scratch output path and a schedule with a fresh checkpoint."""
    return new_scratch_path(spark, "output"), Schedule(
        new_scratch_path(spark, "checkpoint")
    )


def _run_staging_ingest(
    spark: SparkSession, data_dir: str, deduplicate: bool
) -> DataFrame:
    tables = Tables(spark, data_dir)
    staging = tables.trial_staging(empty=True)
    quarantine, schedule = _create_scratch_run(spark)
    ingest.stage_deliveries(
        tables.message_stream, staging, quarantine, schedule, deduplicate
    ).awaitTermination()
    return staging_table(spark, staging).read()
