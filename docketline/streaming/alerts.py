"""Alerts that depend on the order of a case's updates and may be retracted when late data arrives.

Keyed streaming state would put a mass claim's entire history into one task and one state row. These
jobs store their state in tables instead, and recompute only the cases affected by each micro-batch.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docketline.functions.states import flow, is_pending
from docketline.functions.timelines import latest_state_element, n_elements
from docketline.functions.times import DAY, MINUTE, at
from docketline.operators.cases import TRANSITION_KEY, filter_unique_refs
from docketline.operators.elements import STEP_KEY, explode_steps
from docketline.operators.joins import lookup
from docketline.operators.rules import rules_by_flow
from docketline.operators.sessions import merge_sessions
from docketline.operators.skew import HotCases, with_preceding_max
from docketline.sources.scratch import materialize
from docketline.sources.snapshots import Snapshot
from docketline.sources.tables import (
    CASES,
    get_latest_ingestion_time,
    open_master,
    registry_changed,
)
from docketline.streaming.runner import LiveTable, Schedule, maintain_tables

_SPAN_SCHEMA = "case_ref STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ"

# Sessions are split at midnight and keyed by day, so a batch reads and writes only the days it contains.
BURSTS = LiveTable(
    "bursts",
    f"day DATE, {_SPAN_SCHEMA}, n_rows BIGINT, n_elements BIGINT",
    key=["day", "case_ref"],
)
ACTIVE_SPELLS = LiveTable(
    "active_spells",
    f"{_SPAN_SCHEMA}, step STRUCT<ts: TIMESTAMP_NTZ, estado: STRING>",
    key=["case_ref"],
)
# Cases that may still time out, keyed by the date of their last activity.
LAST_HEARD = LiveTable(
    "last_heard",
    "day DATE, case_ref STRING, last_at TIMESTAMP_NTZ",
    key=["day", "case_ref"],
)
SILENCE_ALERTS = LiveTable(
    "silence_alerts",
    "case_ref STRING, silent_since TIMESTAMP_NTZ, woke_at TIMESTAMP_NTZ, last_estado STRING",
    key=["case_ref"],
)
STAGED_STEPS = LiveTable(
    "staged_steps", "case_ref STRING, estado STRING, ts TIMESTAMP_NTZ", key=STEP_KEY
)
UNWATCHED_REFS = LiveTable(
    "unwatched_refs",
    "case_ref STRING, since TIMESTAMP_NTZ, weight BIGINT",
    key=["case_ref"],
)
TRANSITION_ALERTS = LiveTable(
    "transition_alerts",
    "case_ref STRING, to_ts TIMESTAMP_NTZ, to_state STRING, from_state STRING, flow STRING",
    key=["case_ref", "to_ts", "to_state"],
)


def watch_bursts(
    updates: DataFrame, location: str, schedule: Schedule, gap: timedelta = 10 * MINUTE
) -> StreamingQuery:
    """Sessionize each ref's rows ingested at most ``gap`` apart. Keep short sessions, as late rows may extend them."""

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> None:
        snapshot.marks["gap_seconds"] = gap.total_seconds()
        spans = _to_spans(
            batch_df,
            day=F.to_date("ingestion_timestamp"),
            n_rows=F.lit(1),
            n_elements=n_elements(),
        )
        spans = spans.unionByName(
            snapshot.read(BURSTS.name, only=spans.select(*BURSTS.key).distinct())
        )
        snapshot.upsert(
            BURSTS.name,
            merge_sessions(spans, gap, BURSTS.key, n_rows=F.sum, n_elements=F.sum),
        )

    return maintain_tables(updates, location, [BURSTS], process_batch, schedule)


def read_bursts(spark: SparkSession, location: str, min_rows: int = 10) -> DataFrame:
    """Return ongoing and completed bursts of at least ``min_rows`` rows, which may indicate a runaway publisher."""
    snapshot = Snapshot(spark, location)
    has_min_rows = F.col("n_rows") >= min_rows
    gap = timedelta(seconds=snapshot.marks.get("gap_seconds", 1))
    near_midnight = F.to_date(F.col("first_at") - gap) < F.to_date(
        F.col("last_at") + gap
    )
    bursts = merge_sessions(
        snapshot.read(BURSTS.name).filter(has_min_rows | near_midnight),
        gap,
        n_rows=F.sum,
        n_elements=F.sum,
    )
    return bursts.filter(has_min_rows).withColumnsRenamed(
        {"first_at": "burst_start", "last_at": "burst_end"}
    )


def watch_silences(
    updates: DataFrame,
    location: str,
    schedule: Schedule,
    patience: timedelta = 30 * DAY,
) -> StreamingQuery:
    """Maintain an alert for each period in which a pending case was inactive for longer than ``patience``.

    Stream time is the latest ingestion time across all cases, so a case that is never updated again still
    triggers an alert. Each case is stored as a few activity sessions; its inactive periods are the gaps after them.
    """

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> None:
        latest_ingestion_time = get_latest_ingestion_time(batch_df)
        if latest_ingestion_time is None:
            return
        previous_stream_time = snapshot.time_mark("clock") or latest_ingestion_time
        stream_time = max(previous_stream_time, latest_ingestion_time)
        snapshot.marks["clock"] = stream_time.isoformat()

        days = F.sequence(
            *(
                F.to_date(at(timestamp - patience))
                for timestamp in (previous_stream_time, stream_time)
            )
        )
        days_to_check = snapshot.spark.range(1, numPartitions=1).select(
            F.explode(days).alias("day")
        )
        is_timed_out = F.col("last_at") < at(stream_time - patience)
        timed_out = snapshot.read(LAST_HEARD.name, only=days_to_check).filter(
            is_timed_out
        )
        affected_refs = materialize(
            batch_df.select("case_ref").union(timed_out.select("case_ref")).distinct()
        )

        spans = _to_spans(batch_df, step=latest_state_element()).unionByName(
            snapshot.read(ACTIVE_SPELLS.name, only=affected_refs)
        )
        sessions = materialize(merge_sessions(spans, patience, step=F.max))
        open_sessions = sessions.filter(~is_timed_out).select(
            F.to_date("last_at").alias("day"), "case_ref", "last_at"
        )
        existing_alerts = snapshot.read(SILENCE_ALERTS.name, only=affected_refs)
        snapshot.upsert(ACTIVE_SPELLS.name, sessions)
        snapshot.upsert(LAST_HEARD.name, open_sessions, remove=timed_out)
        snapshot.upsert(
            SILENCE_ALERTS.name,
            _find_inactivity_gaps(sessions, stream_time, patience),
            remove=existing_alerts,
        )

    return maintain_tables(
        updates,
        location,
        [ACTIVE_SPELLS, LAST_HEARD, SILENCE_ALERTS],
        process_batch,
        schedule,
    )


def watch_transitions(
    updates: DataFrame,
    master_location: str,
    transitions: DataFrame,
    location: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Maintain an alert for each invalid transition into a staged step that is not in the latest master.

    Only refs matching exactly one master row are validated; others are deferred to the first batch after they
    do. A batch can only affect a case's results from its earliest incoming step onwards, so those alerts are
    retracted and recomputed while earlier ones are unchanged. Only the buckets of the batch's refs are read.
    """
    spark = updates.sparkSession

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> None:
        master = open_master(spark, master_location)
        affected_refs = _record_new_steps(snapshot, batch_df).select(
            "case_ref", F.col("ts").alias("since"), F.lit(1).alias("weight")
        )
        if needs_recheck := registry_changed(snapshot, master):
            affected_refs = affected_refs.union(snapshot.read(UNWATCHED_REFS.name))
        affected_refs = materialize(
            affected_refs.groupBy("case_ref").agg(
                F.min("since").alias("since"), F.sum("weight").alias("weight")
            )
        )

        hot_cases = HotCases(affected_refs)
        master_cases = master.read(CASES, only=affected_refs.select("case_ref"))
        cases = materialize(
            filter_unique_refs(master_cases.select("case_ref", flow())).join(
                affected_refs.drop("weight"), "case_ref"
            )
        )
        write_unwatched = snapshot.replace if needs_recheck else snapshot.append
        write_unwatched(
            UNWATCHED_REFS.name, affected_refs.join(cases, "case_ref", "left_anti")
        )

        staged_steps = snapshot.read(
            STAGED_STEPS.name, only=cases.select("case_ref")
        ).withColumn("is_new", F.lit(True))
        steps = hot_cases.join(
            staged_steps.unionByName(
                explode_steps(master_cases).withColumn("is_new", F.lit(False))
            ),
            cases,
            "inner",
        )
        violations = lookup(
            _find_new_transitions(steps),
            rules_by_flow(transitions),
            TRANSITION_KEY,
            "left_anti",
        )
        existing_alerts = snapshot.read(
            TRANSITION_ALERTS.name, only=cases.select("case_ref")
        )
        stale_alerts = hot_cases.join(existing_alerts, cases, "inner").filter(
            "to_ts >= since"
        )
        snapshot.upsert(TRANSITION_ALERTS.name, violations, remove=stale_alerts)

    return maintain_tables(
        updates,
        location,
        [STAGED_STEPS, UNWATCHED_REFS, TRANSITION_ALERTS],
        process_batch,
        schedule,
    )


def _record_new_steps(snapshot: Snapshot, updates: DataFrame) -> DataFrame:
    """Deduplicate incoming steps against those already staged, then append and return the new ones."""
    incoming = materialize(explode_steps(updates).distinct())
    new_steps = materialize(
        incoming.join(
            snapshot.read(STAGED_STEPS.name, only=incoming), list(STEP_KEY), "left_anti"
        )
    )
    snapshot.append(STAGED_STEPS.name, new_steps)
    return new_steps


def _find_inactivity_gaps(
    sessions: DataFrame, stream_time: datetime, patience: timedelta
) -> DataFrame:
    case_window = Window.partitionBy("case_ref").orderBy("first_at")
    gaps = sessions.select(
        "case_ref",
        F.col("last_at").alias("silent_since"),
        F.lead("first_at").over(case_window).alias("woke_at"),
        F.max("step").over(case_window).estado.alias("last_estado"),
    )
    exceeds_timeout = (
        F.coalesce("woke_at", at(stream_time)) > F.col("silent_since") + patience
    )
    return gaps.filter(exceeds_timeout & is_pending("last_estado"))


def _find_new_transitions(steps: DataFrame) -> DataFrame:
    """Return the transition into each new step at or after its case's ``since`` timestamp.

    Only the latest step before ``since`` matters, so older steps are reduced to the latest per state
    before the shuffle.
    """
    is_recent = F.col("ts") >= F.col("since")
    deduplicated = materialize(
        steps.groupBy("case_ref", "flow", "estado", F.when(is_recent, F.col("ts")))
        .agg(
            F.max("ts").alias("ts"),
            F.bool_and(F.col("is_new") & is_recent).alias("to_judge"),
        )
        .select("case_ref", "flow", F.struct("ts", "estado").alias("step"), "to_judge")
    )
    transitions = with_preceding_max(
        deduplicated,
        ["step"],
        "step",
        "previous",
        HotCases.among(deduplicated, F.lit(1)),
    )
    return transitions.filter("to_judge").select(
        "case_ref",
        F.col("step.ts").alias("to_ts"),
        F.col("step.estado").alias("to_state"),
        F.col("previous.estado").alias("from_state"),
        "flow",
    )


def _refs(df: DataFrame) -> DataFrame:
    return df.select("case_ref").distinct()


def _to_spans(updates: DataFrame, **extra_columns: Column) -> DataFrame:
    """Convert each update to a zero-length span at its ingestion timestamp."""
    columns = {
        "first_at": F.col("ingestion_timestamp"),
        "last_at": F.col("ingestion_timestamp"),
        **extra_columns,
    }
    return updates.withColumns(columns).select("case_ref", *columns)
