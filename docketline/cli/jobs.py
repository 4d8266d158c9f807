"""CLI commands for batch jobs."""

from argparse import ArgumentParser, Namespace
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from docketline.cli.commands import Commands, add_output_option, write_or_show
from docketline.plans.audit import log_merge
from docketline.plans.backfill import backfill_staging
from docketline.plans.change_feed import capture_changes
from docketline.plans.dashboard import refresh_dashboard
from docketline.plans.export import export_master
from docketline.plans.load import load_cases
from docketline.plans.merge import merge_new_staging, merge_staging, recorded_run
from docketline.plans.publish import publish_updates
from docketline.plans.recover import recover_messages
from docketline.plans.refresh import refresh_cases
from docketline.plans.repair import remove_repeated_inserts
from docketline.plans.replay import replay_timelines
from docketline.plans.replica import create_replica, sync_replica
from docketline.plans.retract import retract_updates
from docketline.sources import snapshots
from docketline.sources.queue import send_to_kafka
from docketline.sources.tables import (
    CASES,
    open_master,
    staging_table,
    exclude_retracted,
)
from docketline.streaming.ingest import read_archive


def add_commands(registry: Commands) -> None:
    parser = registry.add(create)
    parser.add_argument(
        "--adopt-master", metavar="PARQUET", help="existing cases to start from"
    )
    parser.add_argument(
        "--adopt-staging",
        metavar="PARQUET",
        help="existing staged updates to start from",
    )

    _add_load_options(registry.add(load))

    parser = registry.add(merge)
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--incremental",
        action="store_true",
        help="take only what was staged since the last such run",
    )
    mode.add_argument(
        "--strict",
        action="store_true",
        help="fail if updates are staged for a shared ref",
    )
    parser.add_argument(
        "--until", type=datetime.fromisoformat, help="the cut-off of an incremental run"
    )
    parser.add_argument(
        "--audit", metavar="RUN_ID", help="first log what the merge does to each case"
    )

    parser = registry.add(refresh)
    _add_load_options(parser)
    parser.add_argument(
        "--source",
        required=True,
        help="the folder in which deliveries land as Parquet files",
    )

    registry.add(dashboard)
    add_output_option(registry.add(repair))

    parser = registry.add(changes)
    parser.add_argument(
        "--since-version",
        type=int,
        required=True,
        help="the master version to compare with",
    )

    parser = registry.add(replicate)
    parser.add_argument("--replica", required=True, help="the folder of the copy")
    parser.add_argument(
        "--from-version",
        type=int,
        help="create the copy, unless it exists, from this master version",
    )

    registry.add(export).add_argument(
        "--output", required=True, help="the folder that holds the numbered exports"
    )

    parser = registry.add(retract)
    parser.add_argument(
        "--start",
        type=datetime.fromisoformat,
        required=True,
        help="the first bad ingestion time",
    )
    parser.add_argument(
        "--end",
        type=datetime.fromisoformat,
        required=True,
        help="the first good one after it",
    )
    parser.add_argument(
        "--trusted-version",
        type=int,
        required=True,
        help="a master version from before the fault",
    )
    add_output_option(parser)

    add_output_option(registry.add(recover))

    parser = registry.add(replay)
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        required=True,
        help="a time, UTC if it has no zone",
    )
    parser.add_argument(
        "--output", required=True, help="where to keep the rebuilt timelines"
    )

    parser = registry.add(backfill)
    parser.add_argument("--run-id", required=True, help="a name for this backfill")
    parser.add_argument(
        "--first-day",
        type=date.fromisoformat,
        required=True,
        help="the first publish date to replay",
    )
    parser.add_argument(
        "--last-day",
        type=date.fromisoformat,
        required=True,
        help="the last publish date to replay",
    )

    parser = registry.add(publish)
    parser.add_argument(
        "--run-id",
        required=True,
        help="a name under which the outbox takes the messages once",
    )
    parser.add_argument(
        "--after",
        type=datetime.fromisoformat,
        help="only updates ingested after this time",
    )
    parser.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="only updates ingested up to this time",
    )
    target = parser.add_mutually_exclusive_group()
    target.add_argument(
        "--dry-run",
        action="store_true",
        help="show the first messages and write nothing",
    )
    target.add_argument(
        "--kafka",
        nargs=2,
        metavar=("SERVERS", "TOPIC"),
        help="also send the messages to a topic",
    )

    registry.add(rebucket)

    parser = registry.add(unused)
    parser.add_argument(
        "--keep-versions",
        type=int,
        default=8,
        help="how many of the newest versions stay readable",
    )


def create(spark: SparkSession, options: Namespace) -> None:
    """Create the master, staging and the standard procedure rules."""
    options.warehouse.create(spark, options.adopt_master, options.adopt_staging)
    options.warehouse.add_standard_rules(spark)


def load(spark: SparkSession, options: Namespace) -> None:
    """Append JSON case files to the master table."""
    warehouse = options.warehouse
    load_cases(
        spark,
        options.lines,
        warehouse.master,
        warehouse.refused_lines,
        options.load_id,
        options.text,
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge staged updates into the master table and record the run."""
    warehouse = options.warehouse
    if options.until and not options.incremental:
        raise SystemExit("--until needs --incremental")
    audit_hook = options.audit and partial(
        log_merge, audit_location=warehouse.merge_audit, run_id=options.audit
    )
    with recorded_run(spark, warehouse.merge_runs):
        if not options.incremental:
            merge_staging(
                spark,
                warehouse.master,
                warehouse.staging,
                options.strict,
                before_writing=audit_hook,
            )
            return
        if audit_hook:
            master = open_master(spark, warehouse.master)
            staging = staging_table(spark, warehouse.staging)
            audit_hook(
                master.read(CASES),
                exclude_retracted(staging.read(until=options.until), master),
            )
        merge_new_staging(spark, warehouse.master, warehouse.staging, options.until)


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Load new cases, ingest pending messages and merge in a single run."""
    options.warehouse.add_standard_rules(spark)
    refresh_cases(
        spark,
        options.warehouse,
        options.lines,
        options.source,
        options.load_id,
        as_text=options.text,
    )


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the dashboard tables from the latest master snapshot."""
    refresh_dashboard(spark, options.warehouse.master, options.warehouse.dashboard)


def repair(spark: SparkSession, options: Namespace) -> None:
    """Remove exact duplicate rows from the master table, since they block merges for their ref."""
    write_or_show(remove_repeated_inserts(spark, options.warehouse.master), options)


def changes(spark: SparkSession, options: Namespace) -> None:
    """Publish a change feed of inserts, updates and deletes since an earlier master version."""
    old_snapshot = open_master(spark, options.warehouse.master, options.since_version)
    new_snapshot = open_master(spark, options.warehouse.master)
    capture_changes(
        old_snapshot.read(CASES),
        new_snapshot.read(CASES),
        options.warehouse.change_feed,
    )


def replicate(spark: SparkSession, options: Namespace) -> None:
    """Apply the latest published change feed to a replica of the master table."""
    if options.from_version:
        create_replica(
            open_master(spark, options.warehouse.master, options.from_version).read(
                CASES
            ),
            options.replica,
        )
    sync_replica(spark, options.warehouse.change_feed, options.replica)


def export(spark: SparkSession, options: Namespace) -> None:
    """Export the master table as plain Parquet and JSON Lines, and print the output paths."""
    export_paths = export_master(spark, options.warehouse.master, options.output)
    print(export_paths.cases, export_paths.lines, sep="\n")


def retract(spark: SparkSession, options: Namespace) -> None:
    """Permanently remove data from the master table that came only from a faulty ingestion window."""
    warehouse = options.warehouse
    trusted = open_master(spark, warehouse.master, options.trusted_version).read(CASES)
    write_or_show(
        retract_updates(
            trusted, warehouse.master, warehouse.staging, options.start, options.end
        ),
        options,
    )


def recover(spark: SparkSession, options: Namespace) -> None:
    """Stage quarantined messages whose only errors are known encoding, timestamp format or decimal comma issues."""
    warehouse = options.warehouse
    write_or_show(
        recover_messages(
            spark, warehouse.quarantine, warehouse.staging, warehouse.recoveries
        ),
        options,
    )


def replay(spark: SparkSession, options: Namespace) -> None:
    """Rebuild timelines from staging as of a given point in time."""
    replay_timelines(spark, options.warehouse.staging, options.output, options.as_of)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill archived messages whose content is missing from staging."""
    archived = read_archive(spark, options.warehouse.archive)
    deliveries = archived.filter(
        F.col("publish_date").between(options.first_day, options.last_day)
    )
    backfill_staging(deliveries, options.warehouse.staging, options.run_id)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Write staged updates to the outbox as JSON messages."""
    updates = staging_table(spark, options.warehouse.staging).read(
        options.after, options.until
    )
    messages = publish_updates(
        updates, options.warehouse.outbox, options.run_id, options.dry_run
    )
    if options.dry_run:
        messages.select(F.col("payload").cast("string")).show(truncate=False)
    if options.kafka:
        send_to_kafka(messages, *options.kafka)


def rebucket(spark: SparkSession, options: Namespace) -> None:
    """Rewrite each versioned table with a bucket count suited to its current size."""
    for location in options.warehouse.versioned_locations(spark):
        snapshots.rebucket(spark, location)


def unused(spark: SparkSession, options: Namespace) -> None:
    """List directories referenced only by old table versions. Nothing is deleted."""
    for location in options.warehouse.versioned_locations(spark):
        for folder in snapshots.list_unreferenced_folders(
            spark, location, options.keep_versions
        ):
            print(folder)


def _add_load_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lines",
        required=True,
        help="the case files, as a Parquet table of line_id and line_text",
    )
    parser.add_argument(
        "--text",
        action="store_true",
        help="the case files are JSON Lines files instead",
    )
    parser.add_argument(
        "--load-id",
        required=True,
        help="a name under which the master takes this load once",
    )
