"""Tests for the output and rerun behaviour of the batch jobs upstream and downstream of the merge."""

from pathlib import Path

import pytest

from docketline.operators.elements import elements
from docketline.plans import change_feed
from docketline.plans.change_feed import CHANGED_ROWS, capture_changes
from docketline.plans.dashboard import refresh_dashboard
from docketline.plans.merge import merge_staging
from docketline.plans.publish import publish_updates
from docketline.plans.refresh import refresh_cases
from docketline.plans.replay import replay_timelines
from docketline.queries import jobs
from docketline.queries.tables import Tables
from docketline.sources.log_table import LogTable
from docketline.sources.snapshots import Snapshot
from docketline.sources.tables import outbox_table, quarantine_table, staging_table
from tests import brute_force
from tests.made_up import case, day_timestamp, make_delivery, make_states, update
from tests.support import (
    assert_same_rows,
    read_master_cases,
    rows_of,
    stopped_at,
    read_table_rows,
)


def test_end_to_end_refresh_matches_reference_implementation(spark, data_dir):
    master = read_table_rows(data_dir, "case_master") + brute_force.parse_valid_cases(
        read_table_rows(data_dir, "case_load_lines")
    )
    staging = read_table_rows(
        data_dir, "case_staging"
    ) + brute_force.parse_accepted_messages(read_table_rows(data_dir, "case_messages"))
    expected = map(brute_force.position, brute_force.merged(master, staging))
    assert_same_rows(jobs.end_to_end_case_refresh(spark, data_dir), expected)


def test_refresh_is_idempotent_after_failure_in_each_stage(
    spark, warehouse, awkward_dir
):
    def run_refresh():
        input_paths = (
            f"{awkward_dir}/{table}.parquet"
            for table in ("case_load_lines", "case_messages")
        )
        refresh_cases(spark, warehouse, *input_paths, load_id="first")

    with stopped_at(LogTable, "append", afterwards=True):
        run_refresh()
    with stopped_at(LogTable, "append", call=3, afterwards=True):
        run_refresh()
    with stopped_at(Snapshot, "upsert", afterwards=True):
        run_refresh()
    run_refresh()

    deliveries = read_table_rows(awkward_dir, "case_messages")
    staged = brute_force.parse_accepted_messages(deliveries)
    cases = brute_force.parse_valid_cases(
        read_table_rows(awkward_dir, "case_load_lines")
    )
    assert_same_rows(
        read_master_cases(spark, warehouse), brute_force.merged(cases, staged)
    )
    assert staging_table(spark, warehouse.staging).read().count() == len(staged)
    assert quarantine_table(spark, warehouse.quarantine).read().count() == len(
        deliveries
    ) - len(staged)


def test_dashboard_refresh_is_atomic(spark, warehouse, stored):
    def get_panel_totals() -> dict[str, int]:
        dashboard = Snapshot(spark, warehouse.dashboard)
        return {
            panel: sum(row["n"] for row in rows_of(dashboard.read(panel)))
            for panel in dashboard.tables
        }

    master = [case("a", make_states(("Demanda", 1)))]
    staging = [update("a", make_states(("Vista", 40)))]
    warehouse.create(
        spark, stored("case_master", master), stored("case_staging", staging)
    )
    refresh_dashboard(spark, warehouse.master, warehouse.dashboard)
    merge_staging(spark, warehouse.master, warehouse.staging)
    with stopped_at(Snapshot, "replace", call=4):
        refresh_dashboard(spark, warehouse.master, warehouse.dashboard)
    assert get_panel_totals() == {"procedure": 1, "court": 1, "state": 1, "month": 1}
    refresh_dashboard(spark, warehouse.master, warehouse.dashboard)
    assert get_panel_totals() == {"procedure": 1, "court": 1, "state": 2, "month": 2}


def test_change_feed_contains_before_and_after_images(spark, warehouse, frame):
    states = make_states(("a", 1), ("b", 2))
    before = [case("reordered", states), case("moved"), case("deleted")]
    after = [
        case("reordered", states[::-1] * 2),
        case("moved", juzgado="Juzgado 2"),
        case("inserted"),
    ]
    capture_changes(
        frame("case_master", before), frame("case_master", after), warehouse.change_feed
    )
    assert_same_rows(
        Snapshot(spark, warehouse.change_feed).read(CHANGED_ROWS),
        [
            before[1] | {"image": "before", "change_type": "update"},
            after[1] | {"image": "after", "change_type": "update"},
            before[2] | {"image": "before", "change_type": "delete"},
            after[2] | {"image": "after", "change_type": "insert"},
        ],
    )


def test_change_feed_explodes_only_changed_rows(monkeypatch, warehouse, frame):
    exploded_refs = set()

    def elements_spy(df, *keep_cols):
        exploded_refs.update(row["case_ref"] for row in rows_of(df))
        return elements(df, *keep_cols)

    monkeypatch.setattr(change_feed, "elements", elements_spy)
    unchanged = case("same", make_states(("a", 1)))
    microsecond = 1 / 86_400e6
    before = [unchanged, case("shifted", make_states(("a", 1)))]
    after = [unchanged, unchanged, case("shifted", make_states(("a", 1 + microsecond)))]
    changes_df = capture_changes(
        frame("case_master", before), frame("case_master", after), warehouse.change_feed
    )
    assert (
        exploded_refs == {row["case_ref"] for row in rows_of(changes_df)} == {"shifted"}
    )


def test_replay_filters_by_ingestion_time_not_event_time(spark, stored, tmp_path):
    staged = [
        update("a", make_states(("dated later", 9)), ingested=5),
        update("a", make_states(("sent later", 1)), ingested=6),
    ]
    timelines_df = replay_timelines(
        spark,
        stored("case_staging", staged),
        str(tmp_path / "replay"),
        as_of=day_timestamp(5),
    )
    assert_same_rows(
        timelines_df,
        [{"case_ref": "a", "cuantia": [], "estado": make_states(("dated later", 9))}],
    )


def test_publish_is_idempotent_and_matches_dry_run(spark, warehouse, awkward_dir):
    updates_df = Tables(spark, awkward_dir).staging
    dry_run_rows = rows_of(
        publish_updates(updates_df, warehouse.outbox, "first", dry_run=True)
    )
    assert not Path(warehouse.outbox).exists()
    for _ in range(2):
        publish_updates(updates_df, warehouse.outbox, "first")
    with pytest.raises(ValueError, match="choose a new one"):
        publish_updates(updates_df.limit(1), warehouse.outbox, "first")
    assert_same_rows(outbox_table(spark, warehouse.outbox).read(), dry_run_rows)
