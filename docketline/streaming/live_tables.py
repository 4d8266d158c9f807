"""Stateful streaming aggregations. Each micro-batch writes only the buckets that changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docketline.functions.states import is_pending
from docketline.functions.timelines import AMOUNT, STATE, latest_columns
from docketline.operators.elements import STEP_KEY, explode_steps
from docketline.operators.messages import parse_messages
from docketline.sources.files import empty_dataframe
from docketline.sources.scratch import materialize
from docketline.sources.snapshots import Snapshot
from docketline.sources.tables import CASES, open_master, registry_changed
from docketline.streaming.runner import LiveTable, Schedule, maintain_tables

LATEST_STATE = LiveTable(
    "latest_state",
    "case_ref STRING, last_estado STRING, last_estado_ts TIMESTAMP_NTZ, "
    "last_importe DOUBLE, last_importe_ts TIMESTAMP_NTZ, last_ingested TIMESTAMP_NTZ",
    key=["case_ref"],
)
INGEST_HEALTH = LiveTable(
    "ingest_health",
    "window_start TIMESTAMP_NTZ, deliveries BIGINT, n_rejected BIGINT, rejected_share DOUBLE, payload_bytes BIGINT",
    key=["window_start"],
)
COURT_ACTIVITY = LiveTable(
    "court_activity",
    "window_start TIMESTAMP_NTZ, juzgado STRING, n_steps BIGINT, n_judgments BIGINT",
    key=["window_start", "juzgado"],
)
UNREGISTERED_ACTIVITY = LiveTable(
    "unregistered_activity",
    "case_ref STRING, window_start TIMESTAMP_NTZ, n_steps BIGINT, n_judgments BIGINT",
    key=["case_ref"],
)

_COUNT_COLUMNS = ("n_steps", "n_judgments")


def track_latest_state(
    updates: DataFrame, location: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain the latest state and amount per case by event time. Older updates never overwrite newer values."""
    latest = updates.groupBy("case_ref").agg(
        F.max(STATE.latest()).alias("state"),
        F.max(AMOUNT.latest()).alias("amount"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )
    flattened = latest.select(
        "case_ref", *latest_columns("state", "amount"), "last_ingested"
    )
    return _upsert_aggregate(flattened, LATEST_STATE, location, schedule)


def track_ingest_health(
    deliveries: DataFrame, location: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain volume and rejection metrics over three-hour publish-time windows that slide hourly."""
    window_metrics = (
        parse_messages(deliveries)
        .select("publish_time", "reason", F.length("payload").alias("bytes"))
        .groupBy(
            F.window("publish_time", "3 hours", "1 hour").start.alias("window_start")
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.count("reason").alias("n_rejected"),
            (F.count("reason") / F.count("*")).alias("rejected_share"),
            F.sum("bytes").alias("payload_bytes"),
        )
    )
    return _upsert_aggregate(window_metrics, INGEST_HEALTH, location, schedule)


def track_court_activity(
    updates: DataFrame, master_location: str, location: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain distinct step and judgment counts per court and three-hour event-time window.

    Each step is attributed to its case's court in the latest master snapshot: the minimum value if rows
    conflict, or null if there is none. Counts for an unregistered case are reassigned to its court in the
    first batch after it is registered.
    """
    # Read the master in the caller's session, because AQE is disabled in a stateful stream's session.
    spark = updates.sparkSession

    def update_counts(snapshot: Snapshot, steps: DataFrame) -> None:
        master = open_master(spark, master_location)
        case_counts = steps.groupBy(
            "case_ref", F.window("ts", "3 hours").start.alias("window_start")
        ).agg(
            F.count("*").alias("n_steps"),
            F.count_if(~is_pending("estado")).alias("n_judgments"),
        )
        needs_recount = registry_changed(snapshot, master)
        backlog = (
            snapshot.read(UNREGISTERED_ACTIVITY.name)
            if needs_recount
            else empty_dataframe(spark, case_counts.schema)
        )
        case_counts = materialize(case_counts.unionByName(backlog))

        cases = master.read(CASES, only=case_counts.select("case_ref").distinct())
        courts = cases.groupBy("case_ref").agg(
            F.min("juzgado").alias("juzgado"), F.lit(True).alias("is_known")
        )
        enriched = materialize(courts.join(case_counts, "case_ref", "right"))
        write_unmatched = snapshot.replace if needs_recount else snapshot.append
        write_unmatched(
            UNREGISTERED_ACTIVITY.name,
            enriched.filter(F.isnull("is_known")).select(*case_counts.columns),
        )

        retractions = backlog.withColumns(
            {column: -F.col(column) for column in _COUNT_COLUMNS}
        )
        existing_totals = snapshot.read(
            COURT_ACTIVITY.name, only=case_counts.select("window_start").distinct()
        )
        totals = (
            enriched.unionByName(retractions, allowMissingColumns=True)
            .unionByName(existing_totals, allowMissingColumns=True)
            .groupBy(*COURT_ACTIVITY.key)
            .agg(*(F.sum(column).alias(column) for column in _COUNT_COLUMNS))
        )
        snapshot.upsert(
            COURT_ACTIVITY.name, totals.filter("n_steps > 0"), remove=existing_totals
        )

    tables = [COURT_ACTIVITY, UNREGISTERED_ACTIVITY]
    return maintain_tables(
        _deduplicate_steps(updates), location, tables, update_counts, schedule, "update"
    )


def _deduplicate_steps(updates: DataFrame) -> DataFrame:
    """Emit each distinct step only in the batch where it first appears.

    Uses an aggregation instead of ``dropDuplicates`` so duplicates are combined before the shuffle.
    ``current_timestamp`` is the same for all rows in a batch, including when the batch is replayed.
    """
    return (
        explode_steps(updates)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*STEP_KEY)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )


def _upsert_aggregate(
    aggregate: DataFrame, table: LiveTable, location: str, schedule: Schedule
) -> StreamingQuery:
    def upsert_batch(snapshot: Snapshot, changed_rows: DataFrame) -> None:
        snapshot.upsert(table.name, changed_rows)

    return maintain_tables(
        aggregate, location, [table], upsert_batch, schedule, "update"
    )
