"""CLI commands for streaming jobs. Each processes available data and stops, or keeps running with ``--every``."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from docketline.cli.commands import Commands, add_output_option, write_or_show
from docketline.sources.queue import (
    FILES_PER_BATCH,
    RECORDS_PER_BATCH,
    read_file_deliveries,
    read_kafka_deliveries,
)
from docketline.sources.tables import staging_table, transitions_table
from docketline.streaming import alerts, live_tables, routing
from docketline.streaming.ingest import archive_deliveries, stage_deliveries
from docketline.streaming.merge import merge_continuously
from docketline.streaming.runner import Schedule

_LIVE_TABLE_READERS = {
    "ingest-health": live_tables.INGEST_HEALTH.read,
    "latest-state": live_tables.LATEST_STATE.read,
    "court-activity": live_tables.COURT_ACTIVITY.read,
    "transition-alerts": alerts.TRANSITION_ALERTS.read,
    "silence-alerts": alerts.SILENCE_ALERTS.read,
    "bursts": alerts.read_bursts,
    "route": routing.read_routed_messages,
}


def add_commands(registry: Commands) -> None:
    for message_command in (ingest, archive, ingest_health, route):
        parser = _add_schedule_options(registry.add(message_command))
        source = parser.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--source", help="the folder in which deliveries land as Parquet files"
        )
        source.add_argument(
            "--kafka",
            nargs=2,
            metavar=("SERVERS", "TOPIC"),
            help="the topic to read from",
        )
        parser.add_argument(
            "--records-per-batch",
            type=int,
            default=RECORDS_PER_BATCH,
            help="the bound for a topic",
        )
        if message_command is ingest:
            parser.add_argument(
                "--deduplicate",
                action="store_true",
                help="take a redelivered message only once",
            )

    for staging_command in (
        merge_stream,
        latest_state,
        court_activity,
        transition_alerts,
        silence_alerts,
        bursts,
    ):
        _add_schedule_options(registry.add(staging_command))

    registry.add(release)

    parser = registry.add(show)
    parser.add_argument("stream", choices=_LIVE_TABLE_READERS)
    add_output_option(parser)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Stream valid messages into staging and quarantine rejected ones."""
    staging = options.warehouse.staging
    quarantine = options.warehouse.quarantine
    deliveries = _read_delivery_stream(spark, options)
    stage_deliveries(
        deliveries, staging, quarantine, _build_schedule(options), options.deduplicate
    ).awaitTermination()


def archive(spark: SparkSession, options: Namespace) -> None:
    """Stream every raw delivery into the date-partitioned archive."""
    archive_deliveries(
        _read_delivery_stream(spark, options),
        options.warehouse.archive,
        _build_schedule(options),
    ).awaitTermination()


def route(spark: SparkSession, options: Namespace) -> None:
    """Route messages to per-court feeds, holding those whose case is not registered yet."""
    routing.route_updates(
        _read_delivery_stream(spark, options),
        options.warehouse.master,
        *_get_live_table_args(options)
    ).awaitTermination()


def release(spark: SparkSession, options: Namespace) -> None:
    """Release held messages whose case is now registered, without waiting for a new message."""
    routing.release_held_updates(
        spark, options.warehouse.master, options.warehouse.live_table("route")
    )


def merge_stream(spark: SparkSession, options: Namespace) -> None:
    """Stream staged updates into the master table."""
    merge_continuously(
        _read_staging_stream(spark, options),
        options.warehouse.master,
        _build_schedule(options),
    ).awaitTermination()


def ingest_health(spark: SparkSession, options: Namespace) -> None:
    """Maintain a live table of deliveries and rejections per three-hour sliding window."""
    live_tables.track_ingest_health(
        _read_delivery_stream(spark, options), *_get_live_table_args(options)
    ).awaitTermination()


def latest_state(spark: SparkSession, options: Namespace) -> None:
    """Maintain a live table of the latest state and amount per ref."""
    live_tables.track_latest_state(
        _read_staging_stream(spark, options), *_get_live_table_args(options)
    ).awaitTermination()


def court_activity(spark: SparkSession, options: Namespace) -> None:
    """Maintain a live table of steps and judgments per court and three-hour window."""
    master = options.warehouse.master
    live_tables.track_court_activity(
        _read_staging_stream(spark, options), master, *_get_live_table_args(options)
    ).awaitTermination()


def transition_alerts(spark: SparkSession, options: Namespace) -> None:
    """Alert on staged state transitions that are invalid given the case's history."""
    master = options.warehouse.master
    transitions = transitions_table(spark, options.warehouse.transitions).read()
    alerts.watch_transitions(
        _read_staging_stream(spark, options),
        master,
        transitions,
        *_get_live_table_args(options)
    ).awaitTermination()


def silence_alerts(spark: SparkSession, options: Namespace) -> None:
    """Alert on undecided cases with no updates for more than 30 days."""
    alerts.watch_silences(
        _read_staging_stream(spark, options), *_get_live_table_args(options)
    ).awaitTermination()


def bursts(spark: SparkSession, options: Namespace) -> None:
    """Maintain a live table of update bursts per case."""
    alerts.watch_bursts(
        _read_staging_stream(spark, options), *_get_live_table_args(options)
    ).awaitTermination()


def show(spark: SparkSession, options: Namespace) -> None:
    """Read the output table of a streaming job."""
    write_or_show(
        _LIVE_TABLE_READERS[options.stream](
            spark, options.warehouse.live_table(options.stream)
        ),
        options,
    )


def _add_schedule_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch this often, e.g. '1 minute'",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="the most files in one batch",
    )
    return parser


def _read_delivery_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.kafka:
        return read_kafka_deliveries(spark, *options.kafka, options.records_per_batch)
    return read_file_deliveries(spark, options.source, options.files_per_batch)


def _read_staging_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return (
        staging_table(spark, options.warehouse.staging)
        .require()
        .stream(options.files_per_batch)
    )


def _build_schedule(options: Namespace) -> Schedule:
    return Schedule(options.warehouse.checkpoint(options.command), options.every)


def _get_live_table_args(options: Namespace) -> tuple[str, Schedule]:
    return options.warehouse.live_table(options.command), _build_schedule(options)
