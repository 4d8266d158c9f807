"""Test that streaming results are independent of micro-batch boundaries, input order and restarts."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from docketline.functions.times import MINUTE
from docketline.operators.cases import summarise_cases
from docketline.queries import streams
from docketline.queries.tables import Tables
from docketline.sources.files import TableError
from docketline.sources.log_table import LogTable
from docketline.sources.procedures import standard_transitions
from docketline.sources.queue import read_file_deliveries
from docketline.sources.snapshots import Snapshot, commit_change
from docketline.sources.tables import (
    CASES,
    create_master,
    open_master,
    quarantine_table,
    staging_table,
)
from docketline.streaming import alerts, live_tables
from docketline.streaming.ingest import (
    archive_deliveries,
    read_archive,
    stage_deliveries,
)
from docketline.streaming.merge import merge_continuously
from docketline.streaming.runner import Schedule
from tests import brute_force
from tests.made_up import case, day_timestamp, make_delivery, make_states, update
from tests.support import assert_same_rows, folders_read, rows_of, read_table_rows


def merge_into_copy(updates, tables: Tables, location: str, schedule: Schedule):
    create_master(tables.spark, location, tables.location("case_master"))
    return merge_continuously(updates, location, schedule)


def read_positions(spark, location: str):
    return summarise_cases(open_master(spark, location).read(CASES))


# Streams that read from staging, as name -> (start function, static input getter, output table reader).
STAGING_STREAMS = {
    "stream_merge_into_master": (merge_into_copy, lambda t: [t], read_positions),
    "stream_latest_state": (
        live_tables.track_latest_state,
        lambda t: [],
        live_tables.LATEST_STATE.read,
    ),
    "stream_court_activity": (
        live_tables.track_court_activity,
        lambda t: [t.readable_master()],
        live_tables.COURT_ACTIVITY.read,
    ),
    "stream_silence_alerts": (
        alerts.watch_silences,
        lambda t: [],
        alerts.SILENCE_ALERTS.read,
    ),
    "stream_update_bursts": (alerts.watch_bursts, lambda t: [], alerts.read_bursts),
    "stream_transition_alerts": (
        alerts.watch_transitions,
        lambda t: [t.readable_master(), t.transitions],
        alerts.TRANSITION_ALERTS.read,
    ),
}


def test_ingest_health_metrics_after_restart_match_single_batch(
    spark, feed, awkward_dir
):
    def start_query():
        return live_tables.track_ingest_health(
            feed.deliveries, feed.output, feed.schedule
        )

    start_query().awaitTermination()
    feed.in_interrupted_batches(
        "case_messages",
        read_table_rows(awkward_dir, "case_messages"),
        start_query,
        Snapshot,
        "commit",
    )
    single_batch_df = streams.stream_ingest_health(spark, awkward_dir)
    assert_same_rows(
        live_tables.INGEST_HEALTH.read(spark, feed.output), single_batch_df
    )


@pytest.mark.parametrize(
    "deduplicate", [False, True], ids=["each delivery", "each message"]
)
def test_ingest_is_exactly_once_across_restarts(
    spark, feed, warehouse, awkward_dir, deduplicate
):
    def start_query():
        return stage_deliveries(
            feed.deliveries,
            warehouse.staging,
            warehouse.quarantine,
            feed.schedule,
            deduplicate,
        )

    warehouse.create(spark)
    start_time = datetime.now(UTC)
    deliveries = read_table_rows(awkward_dir, "case_messages")
    feed.in_interrupted_batches(
        "case_messages", deliveries, start_query, LogTable, "append", 2
    )

    expected_deliveries = (
        list({row["message_id"]: row for row in deliveries}.values())
        if deduplicate
        else deliveries
    )
    classified_rows = [
        row | {"reason": brute_force.parse_message(row["payload"])["reason"]}
        for row in expected_deliveries
    ]
    assert_same_rows(
        quarantine_table(spark, warehouse.quarantine).read(),
        [row for row in classified_rows if row["reason"]],
    )
    staging_df = staging_table(spark, warehouse.staging).read()
    assert_same_rows(
        staging_df.select("case_ref", "cuantia", "estado"),
        brute_force.parse_accepted_messages(expected_deliveries),
    )
    assert all(
        start_time
        <= row["ingestion_timestamp"].replace(tzinfo=UTC)
        <= datetime.now(UTC)
        for row in rows_of(staging_df)
    )


def test_running_stream_processes_new_files_and_uses_rocksdb_state_store(spark, feed):
    query = live_tables.track_latest_state(
        feed.updates, feed.output, Schedule(feed.schedule.checkpoint, "1 second")
    )
    try:
        for state, event_day in (("newer", 2), ("older", 1)):
            feed.add(
                "case_staging",
                [update("a", make_states((state, event_day)), ingested=10 - event_day)],
            )
            query.processAllAvailable()
        state_metrics = query.recentProgress[-1].stateOperators[0].customMetrics
    finally:
        query.stop()
    latest_df = live_tables.LATEST_STATE.read(spark, feed.output)
    assert latest_df.select("last_estado", "last_ingested").collect() == [
        ("newer", day_timestamp(9))
    ]
    assert any(metric.startswith("rocksdb") for metric in state_metrics)


def test_ingest_requires_existing_staging_table(feed, warehouse):
    with pytest.raises(TableError):
        stage_deliveries(
            feed.deliveries, warehouse.staging, warehouse.quarantine, feed.schedule
        )


def test_archive_preserves_raw_deliveries_across_restarts(spark, feed, awkward_dir):
    deliveries = read_table_rows(awkward_dir, "case_messages")
    for batch in (deliveries[:700], [], deliveries[700:]):
        feed.add("case_messages", batch)
        archive_deliveries(
            feed.deliveries, feed.output, feed.schedule
        ).awaitTermination()
    assert_same_rows(read_archive(spark, feed.output).drop("publish_date"), deliveries)


def test_late_arriving_intermediate_step_retracts_transition_alert(
    spark, feed, warehouse, stored
):
    master_path = warehouse.master
    create_master(
        spark,
        master_path,
        stored("case_master", [case("a", make_states(("Demanda", 1)))]),
    )

    def process_and_collect_alerts(state: str, event_day: int) -> list[tuple]:
        feed.add("case_staging", [update("a", make_states((state, event_day)))])
        query = alerts.watch_transitions(
            feed.updates,
            master_path,
            standard_transitions(spark),
            feed.output,
            feed.schedule,
        )
        query.awaitTermination()
        return (
            alerts.TRANSITION_ALERTS.read(spark, feed.output)
            .select("from_state", "to_state")
            .collect()
        )

    assert process_and_collect_alerts("Vista", 20) == [("Demanda", "Vista")]
    assert process_and_collect_alerts("Contestación", 10) == []


def test_updates_to_other_cases_advance_time_for_inactivity_alerts(spark, feed):
    def process_and_collect_alerts(ref: str, ingestion_day: int) -> list[tuple]:
        feed.add("case_staging", [update(ref, ingested=ingestion_day)])
        alerts.watch_silences(
            feed.updates, feed.output, feed.schedule
        ).awaitTermination()
        return (
            alerts.SILENCE_ALERTS.read(spark, feed.output)
            .select("case_ref", "silent_since", "woke_at")
            .collect()
        )

    assert process_and_collect_alerts("quiet", 0) == []
    assert process_and_collect_alerts("busy", 30) == []
    assert process_and_collect_alerts("busy", 31) == [("quiet", day_timestamp(0), None)]
    assert process_and_collect_alerts("quiet", 40) == [
        ("quiet", day_timestamp(0), day_timestamp(40))
    ]
    assert process_and_collect_alerts("quiet", 20) == []


def test_running_streams_pick_up_case_registered_after_its_first_step(
    spark, feed, warehouse, frame
):
    warehouse.create(spark)
    activity_path = warehouse.live_table("courts")
    alerts_path = warehouse.live_table("warnings")
    rules_df, (activity_schedule, alerts_schedule) = standard_transitions(spark), (
        Schedule(warehouse.checkpoint(n), "1 second") for n in "12"
    )
    active_queries = [
        live_tables.track_court_activity(
            feed.updates, warehouse.master, activity_path, activity_schedule
        ),
        alerts.watch_transitions(
            feed.updates, warehouse.master, rules_df, alerts_path, alerts_schedule
        ),
    ]

    def process_and_collect_outputs(*updates: dict) -> tuple[list, list]:
        feed.add("case_staging", list(updates))
        for query in active_queries:
            query.processAllAvailable()
        activity_df = live_tables.COURT_ACTIVITY.read(spark, activity_path).select(
            "juzgado", "n_steps"
        )
        return activity_df.collect(), sorted(
            alerts.TRANSITION_ALERTS.read(spark, alerts_path)
            .select("case_ref")
            .collect()
        )

    try:
        assert process_and_collect_outputs(
            update("early", make_states(("Vista", 1)))
        ) == ([(None, 1)], [])
        new_cases_df = frame("case_master", [case("early"), case("later")])
        commit_change(
            spark, warehouse.master, lambda master: master.append(CASES, new_cases_df)
        )
        assert process_and_collect_outputs(
            update("later", make_states(("Vista", 1)))
        ) == ([("Juzgado 1", 2)], [("early",), ("later",)])
    finally:
        for query in active_queries:
            query.stop()


@pytest.mark.parametrize("name", list(STAGING_STREAMS)[1:])
def test_single_ref_batch_reads_one_bucket_per_table(spark, feed, busy_warehouse, name):
    busy_warehouse.add_standard_rules(spark)
    start_query, get_static_inputs, _ = STAGING_STREAMS[name]

    def process_batch(*updates: dict) -> None:
        feed.add("case_staging", list(updates))
        static_inputs = get_static_inputs(Tables(spark, busy_warehouse.root))
        start_query(
            feed.updates, *static_inputs, feed.output, feed.schedule
        ).awaitTermination()

    process_batch(
        *(update(f"c{i}", make_states(("Vista", i)), ingested=i) for i in range(50))
    )
    with folders_read() as scanned_folders:
        process_batch(update("c7", make_states(("Recurso", 49)), ingested=49))
    bucket_counts = {
        table: len({Path(folder).name for folder in folders})
        for table, folders in scanned_folders.items()
    }
    # Allow two daily buckets: the day the case was seen, and the day that just passed the inactivity threshold.
    assert bucket_counts.pop(alerts.LAST_HEARD.name, 0) <= 2
    assert set(bucket_counts.values()) == {1}


def test_burst_spans_midnight_and_gaps_of_exactly_ten_minutes(spark, feed):
    def process_and_collect_bursts(
        ref: str, minute_offsets: list[float]
    ) -> list[tuple]:
        feed.add(
            "case_staging",
            [
                update(ref, ingested=day_timestamp(1) + offset * MINUTE)
                for offset in minute_offsets
            ],
        )
        alerts.watch_bursts(feed.updates, feed.output, feed.schedule).awaitTermination()
        return (
            alerts.read_bursts(spark, feed.output)
            .select("case_ref", "burst_start", "n_rows")
            .collect()
        )

    assert process_and_collect_bursts("just apart", [0] * 5 + [10.0001] * 5) == []
    assert (
        process_and_collect_bursts("joined", [-40, -30, -20, -10, 10, 20, 30, 40, 50])
        == []
    )
    assert process_and_collect_bursts("joined", [0]) == [
        ("joined", day_timestamp(1) - 40 * MINUTE, 10)
    ]


def test_valid_batch_skips_quarantine_write_and_uses_one_state_store(
    spark, feed, warehouse
):
    warehouse.create(spark)
    feed.add("case_messages", [make_delivery(1, '{"Ref": "a"}')] * 2)
    query = stage_deliveries(
        feed.deliveries,
        warehouse.staging,
        warehouse.quarantine,
        feed.schedule,
        deduplicate=True,
    )
    query.awaitTermination()
    assert staging_table(spark, warehouse.staging).read().count() == 1
    assert not list(Path(warehouse.quarantine).glob("batch=*"))
    assert len(query.lastProgress.stateOperators) == 1


def test_batch_writes_one_archive_file_per_date_partition(spark, feed, stored):
    files = [
        stored(
            "case_messages",
            [make_delivery(message_id, "{}", publish_day) for publish_day in range(5)],
        )
        for message_id in range(4)
    ]
    single_batch_df = read_file_deliveries(spark, str(Path(files[0]).parent))
    archive_deliveries(single_batch_df, feed.output, feed.schedule).awaitTermination()
    assert len(read_archive(spark, feed.output).inputFiles()) == 5
