"""Trial runs of the batch jobs. Each runs the production job against scratch tables and returns its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketline.functions.timelines import AMOUNT, STATE, n_elements
from docketline.operators.cases import summarise_cases
from docketline.operators.elements import elements, explode_with_latest_flag
from docketline.operators.joins import lookup
from docketline.plans import (
    audit,
    backfill,
    change_feed,
    dashboard,
    export,
    load,
    merge,
    publish,
    recover,
    refresh,
    repair,
    replay,
    replica,
    retract,
)
from docketline.queries import periods
from docketline.queries.tables import Tables
from docketline.sources.scratch import new_scratch_path
from docketline.sources.tables import CASES, open_master
from docketline.sources.warehouse import Warehouse

_RUN_ID = "trial"


def merge_staging_into_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all staged updates into the case histories and return the new master, one row per element."""
    tables = Tables(spark, data_dir)
    master_path = tables.trial_master()
    merge.merge_staging(spark, master_path, tables.location("case_staging"))
    cases = open_master(spark, master_path).read(CASES)
    return elements(
        cases, "case_ref", "procedimiento", "juzgado", "fecha_creacion", keep_empty=True
    )


def incremental_merge_with_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the prior master up to date with three incremental merges and return a summary of each case.

    Newer cases are appended after the first merge, so their early updates are orphaned and must be held.
    """
    tables = Tables(spark, data_dir)
    master_path = tables.trial_master("case_master_prior")
    staging_path = tables.location("case_staging")
    merge.merge_new_staging(spark, master_path, staging_path, periods.PRIOR_MASTER_TIME)

    master = open_master(spark, master_path)
    master.append(
        CASES, tables.master.join(tables.prior_master, "case_ref", "left_anti")
    )
    master.commit()

    merge.merge_new_staging(
        spark, master_path, staging_path, periods.INTERIM_MERGE_TIME
    )
    merge.merge_new_staging(spark, master_path, staging_path)
    return summarise_cases(open_master(spark, master_path).read(CASES)).drop(
        "procedimiento", "juzgado"
    )


def load_cases_into_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cases from a bulk file and return each line's parsed case or rejection error."""
    tables = Tables(spark, data_dir)
    lines_path = tables.location("case_load_lines")
    rejected_path = new_scratch_path(spark, "refused")
    return load.load_cases(
        spark, lines_path, tables.trial_master(), rejected_path, _RUN_ID
    ).lines


def end_to_end_case_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new cases, ingest pending messages, merge and return a summary of each case."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(new_scratch_path(spark, "warehouse"))
    warehouse.create(
        spark, tables.adoptable("case_master"), tables.adoptable("case_staging")
    )
    lines_path = tables.location("case_load_lines")
    messages_path = tables.location("case_messages")
    return refresh.refresh_cases(spark, warehouse, lines_path, messages_path, _RUN_ID)


def refresh_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge, rebuild the four dashboard tables from the resulting version and return their rows."""
    tables = Tables(spark, data_dir)
    master_path = tables.trial_master()
    merge.merge_staging(spark, master_path, tables.location("case_staging"))
    return dashboard.refresh_dashboard(
        spark, master_path, new_scratch_path(spark, "dashboard")
    )


def replay_timelines_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = periods.AUDIT_TIME
) -> DataFrame:
    """Rebuild point-in-time timelines from staging for an audit and return one row per element."""
    staging_path = Tables(spark, data_dir).location("case_staging")
    timelines = replay.replay_timelines(
        spark, staging_path, new_scratch_path(spark, "replay"), as_of
    )
    return explode_with_latest_flag(timelines, "case_ref")


def publish_case_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every staged update to the outbox in the ingest message format and return the messages."""
    messages = publish.publish_updates(
        Tables(spark, data_dir).staging, new_scratch_path(spark, "outbox"), _RUN_ID
    )
    return messages.withColumn("payload", F.col("payload").cast("string"))


def quarantine_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside each delivery that the ingest refuses; returns the reasons, for its publisher to act on."""
    rejected = backfill.quarantine_rejected(
        Tables(spark, data_dir).messages, new_scratch_path(spark, "rejects"), _RUN_ID
    )
    payload_bytes = F.length("payload").cast("bigint").alias("payload_bytes")
    return rejected.select("message_id", "publish_time", "reason", payload_bytes)


def backfill_staging_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the archived messages whose content is missing from staging after an outage."""
    tables = Tables(spark, data_dir)
    backfilled = backfill.backfill_staging(
        tables.messages, tables.trial_staging(), _RUN_ID
    )
    return backfilled.select(
        "message_id",
        "case_ref",
        "publish_time",
        n_elements().alias("n_elements"),
        "n_missing",
    )


def merge_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the next merge's changes to each case for traceability and return the audit entries."""
    tables = Tables(spark, data_dir)
    entries = audit.log_merge(
        tables.master,
        tables.mergeable_staging,
        new_scratch_path(spark, "audit"),
        _RUN_ID,
    )
    return entries.drop("run_id")


def master_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the changes since the prior master for downstream replicas and return one row per changed ref."""
    tables = Tables(spark, data_dir)
    return change_feed.capture_changes(
        tables.prior_master, tables.master, new_scratch_path(spark, "changes")
    )


def remove_repeated_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate master rows, which block the merge, and return the affected refs."""
    return repair.remove_repeated_inserts(spark, Tables(spark, data_dir).trial_master())


def export_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge, export the master as Parquet and JSON Lines for downstream tools and return the exported lines."""
    tables = Tables(spark, data_dir)
    master_path = tables.trial_master()
    merge.merge_staging(spark, master_path, tables.location("case_staging"))
    lines = spark.read.text(
        export.export_master(
            spark, master_path, new_scratch_path(spark, "export")
        ).lines
    )
    parsed_case = F.from_json(
        "value", "Ref STRING, Estado ARRAY<STRUCT<>>, Cuantia ARRAY<STRUCT<>>"
    )
    return lines.withColumn("case", parsed_case).select(
        F.col("case.Ref").alias("case_ref"),
        F.array_size("case.Estado").cast("bigint").alias("n_states"),
        F.array_size("case.Cuantia").cast("bigint").alias("n_amounts"),
        F.col("value").alias("line_text"),
    )


def sync_master_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a replica of the prior master from the change feed and return its rows with their change types."""
    tables = Tables(spark, data_dir)
    feed_path = new_scratch_path(spark, "changes")
    replica_path = new_scratch_path(spark, "replica")
    replica.create_replica(tables.prior_master, replica_path)
    changes = change_feed.capture_changes(tables.prior_master, tables.master, feed_path)
    cases = open_master(
        spark, replica_path, replica.sync_replica(spark, feed_path, replica_path)
    ).read(CASES)
    length_cols = (STATE.length().alias("n_states"), AMOUNT.length().alias("n_amounts"))
    summaries = cases.select(
        "case_ref", "procedimiento", "juzgado", "fecha_creacion", *length_cols
    )
    return lookup(summaries, changes.select("case_ref", "change_type"), ["case_ref"])


def retract_bad_updates(
    spark: SparkSession,
    data_dir: str,
    start: datetime = periods.FAULTY_RUN_START,
    end: datetime = periods.FAULTY_RUN_END,
) -> DataFrame:
    """Remove master elements that came only from a faulty publisher run and return the affected cases."""
    tables = Tables(spark, data_dir)
    master_path = tables.trial_master()
    staging_path = tables.location("case_staging")
    return retract.retract_updates(
        tables.prior_master, master_path, staging_path, start, end
    )


def recover_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and stage quarantined messages with known defects, and return each one's rejection reasons and elements."""
    tables = Tables(spark, data_dir)
    quarantine_path = new_scratch_path(spark, "rejects")
    backfill.quarantine_rejected(tables.messages, quarantine_path, _RUN_ID)
    attempts = recover.recover_messages(
        spark,
        quarantine_path,
        tables.trial_staging(),
        new_scratch_path(spark, "recoveries"),
    )
    return elements(
        attempts,
        "message_id",
        "first_reason",
        "final_reason",
        "case_ref",
        keep_empty=True,
    )
