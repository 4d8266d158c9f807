"""Tests for merging staged updates into the master table: merge rules, jobs and failure recovery."""

import math

import pytest
from pyspark.sql import functions as F

from docketline import settings
from docketline.operators.merge import merge_updates
from docketline.plans.audit import log_merge, compute_merge_audit
from docketline.plans.merge import (
    CONFLICTS,
    DuplicateRefError,
    merge_new_staging,
    merge_staging,
    recorded_run,
)
from docketline.plans.repair import remove_repeated_inserts
from docketline.queries.tables import Tables
from docketline.sources.scratch import materialize
from docketline.sources.snapshots import Snapshot, commit_change
from docketline.sources.tables import (
    CASES,
    HELD,
    audit_table,
    merge_runs_table,
    open_master,
)
from tests import brute_force
from tests.made_up import make_amounts, case, day_timestamp, make_states, update
from tests.support import (
    assert_same_rows,
    configured,
    snapshot_files,
    folders_read,
    read_master_cases,
    read_as_plain_parquet,
    rows_of,
    stopped_at,
    read_table_rows,
)

UNSORTED_DUPLICATE_STATES = make_states(("b", 2), ("a", 1), ("a", 1))


@pytest.fixture
def awkward_warehouse(spark, warehouse, awkward_dir):
    warehouse.create(
        spark,
        f"{awkward_dir}/case_master.parquet",
        f"{awkward_dir}/case_staging.parquet",
    )
    return warehouse


def compute_expected_merge(data_dir: str) -> list[dict]:
    return brute_force.merged(
        read_table_rows(data_dir, "case_master"),
        read_table_rows(data_dir, "case_staging"),
    )


def test_merge_updates_applies_merge_rules(frame):
    scenarios = {
        "overlap": (
            make_states(("a", 1), ("b", 2)),
            make_states(("a", 1), ("b", 2), ("c", 3)),
        ),
        "late": (make_states(("a", 2)), make_states(("z", 1), ("a", 2))),
        "nulls": (
            make_states(("a", 1), (None, 1)),
            make_states(("x", None), (None, 1), ("a", 1)),
        ),
        "empty update": (UNSORTED_DUPLICATE_STATES, make_states(("a", 1), ("b", 2))),
        "no update": (UNSORTED_DUPLICATE_STATES, UNSORTED_DUPLICATE_STATES),
    }
    duplicate_ref_cases = [
        case("shared", UNSORTED_DUPLICATE_STATES),
        case("shared", juzgado=None),
    ]
    updates = [
        update("overlap", make_states(("c", 3), ("b", 2))),
        update("late", make_states(("z", 1))),
        update("nulls", make_states((None, 1), ("x", None), ("x", None))),
        update("empty update"),
        update("shared", make_states(("c", 3))),
        update("unknown", make_states(("a", 1))),
    ]
    master = [
        case(ref, before) for ref, (before, _) in scenarios.items()
    ] + duplicate_ref_cases
    result = merge_updates(frame("case_master", master), frame("case_staging", updates))
    assert_same_rows(
        result.cases,
        [case(ref, after) for ref, (_, after) in scenarios.items()]
        + duplicate_ref_cases,
    )
    assert_same_rows(
        result.conflicts, [{"case_ref": "shared", "master_rows": 2, "staged_rows": 1}]
    )
    assert_same_rows(result.held, updates[-2:])


def test_amounts_with_equal_timestamps_sort_null_first_and_nan_last(frame):
    staged = make_amounts(
        (math.nan, 1), (5.0, 2), (None, 1), (math.inf, 1), (math.nan, 1)
    )
    master = [case("a", cuantia=make_amounts((5.0, 1)))]
    updates = [update("a", cuantia=staged)]
    expected = make_amounts((None, 1), (5.0, 1), (math.inf, 1), (math.nan, 1), (5.0, 2))
    result = merge_updates(frame("case_master", master), frame("case_staging", updates))
    assert_same_rows(result.cases, [case("a", cuantia=expected)])


@pytest.mark.usefixtures("small_limits")
def test_incremental_and_replayed_merges_match_single_merge(spark, awkward_dir, frame):
    staged = read_table_rows(awkward_dir, "case_staging")
    master_df = Tables(spark, awkward_dir).master
    for batch in (staged[1::2], staged[::-2] + staged[:-1:2], staged):
        master_df = materialize(
            merge_updates(master_df, frame("case_staging", batch)).cases
        )
    assert_same_rows(master_df, compute_expected_merge(awkward_dir))


def test_hot_case_is_range_partitioned_and_merged_into_one_row(spark, frame):
    n_states = 60_000
    ts = F.timestamp_add(
        "SECOND", F.col("id") % n_states, F.expr("TIMESTAMP_NTZ '2024-06-01'")
    )
    state = F.struct(F.lit("Vista").alias("estado"), ts.alias("ts"))
    hot_updates_df = spark.range(2 * n_states).select(
        F.lit("mass"), F.array(), F.array(state), ts
    )
    updates_df = frame(
        "case_staging", [update("small", UNSORTED_DUPLICATE_STATES)]
    ).union(hot_updates_df)
    history = make_states(*(("Vista", second / 86_400) for second in range(n_states)))
    with configured(
        spark,
        {settings.HOT_CASE_THRESHOLD.key: 5_000, "spark.sql.adaptive.enabled": "false"},
    ):
        merged_df = merge_updates(
            frame("case_master", [case("mass"), case("small")]), updates_df
        ).cases
        assert (
            "rangepartitioning"
            in merged_df._jdf.queryExecution().executedPlan().toString()
        )
        assert_same_rows(
            merged_df,
            [case("mass", history), case("small", make_states(("a", 1), ("b", 2)))],
        )


@pytest.mark.usefixtures("small_limits")
def test_case_with_many_empty_updates_is_preserved(frame):
    result = merge_updates(
        frame("case_master", [case("a")]), frame("case_staging", [update("a")] * 50)
    )
    assert_same_rows(result.cases, [case("a")])


def test_interrupted_merge_leaves_master_unchanged_and_can_be_retried(
    spark, awkward_warehouse, awkward_dir
):
    warehouse = awkward_warehouse
    input_files = snapshot_files(awkward_dir) | snapshot_files(warehouse.staging)
    with stopped_at(Snapshot, "commit"), recorded_run(spark, warehouse.merge_runs):
        merge_staging(spark, warehouse.master, warehouse.staging)
    assert_same_rows(
        read_master_cases(spark, warehouse), read_table_rows(awkward_dir, "case_master")
    )

    with recorded_run(spark, warehouse.merge_runs):
        report = merge_staging(spark, warehouse.master, warehouse.staging)
    assert_same_rows(
        read_master_cases(spark, warehouse), compute_expected_merge(awkward_dir)
    )
    assert (
        report.shared_refs
        == open_master(spark, warehouse.master).read(CONFLICTS).count()
        > 0
    )
    assert (
        snapshot_files(awkward_dir) | snapshot_files(warehouse.staging) == input_files
    )
    runs_df = merge_runs_table(spark, warehouse.merge_runs).read().orderBy("started_at")
    assert [run["outcome"] for run in rows_of(runs_df)] == ["failed", "succeeded"]


@pytest.mark.usefixtures("small_limits")
def test_merge_preserves_extra_columns_of_existing_master(
    spark, warehouse, frame, stored, tmp_path
):
    master = [case("small"), case("mass")]
    staged = [
        update("small", UNSORTED_DUPLICATE_STATES),
        *[update("mass", UNSORTED_DUPLICATE_STATES)] * 30,
    ]
    frame("case_master", master).withColumn(
        "file note", F.upper("case_ref")
    ).write.parquet(str(tmp_path / "existing"))
    warehouse.create(spark, str(tmp_path / "existing"), stored("case_staging", staged))
    merge_staging(spark, warehouse.master, warehouse.staging)
    expected = [
        row | {"file note": row["case_ref"].upper()}
        for row in brute_force.merged(master, staged)
    ]
    assert_same_rows(read_master_cases(spark, warehouse), expected)


def test_strict_merge_rejects_updates_for_duplicate_ref(spark, awkward_warehouse):
    files_before = snapshot_files(awkward_warehouse.master)
    with pytest.raises(DuplicateRefError):
        merge_staging(
            spark, awkward_warehouse.master, awkward_warehouse.staging, strict=True
        )
    assert snapshot_files(awkward_warehouse.master) == files_before


def test_unmatched_updates_are_held_across_retries_until_case_exists(
    spark, warehouse, stored, frame
):
    staged = [
        update("new", make_states(("a", 1)), ingested=1),
        update("old", make_states(("a", 1)), ingested=2),
        update("new", make_states(("b", 2)), ingested=3),
        update("never", make_states(("a", 1)), ingested=4),
    ]
    warehouse.create(
        spark, stored("case_master", [case("old")]), stored("case_staging", staged)
    )

    def merge_until(cutoff):
        return merge_new_staging(spark, warehouse.master, warehouse.staging, cutoff)

    def get_held_refs() -> list[str]:
        return sorted(
            row["case_ref"]
            for row in rows_of(open_master(spark, warehouse.master).read(HELD))
        )

    assert (merge_until(day_timestamp(2)), get_held_refs()) == (
        day_timestamp(2),
        ["new"],
    )
    with stopped_at(Snapshot, "commit"):
        merge_until(None)
    assert (merge_until(None), get_held_refs()) == (
        day_timestamp(4),
        ["never", "new", "new"],
    )

    commit_change(
        spark,
        warehouse.master,
        lambda master: master.append(CASES, frame("case_master", [case("new")])),
    )
    assert (merge_until(day_timestamp(3)), get_held_refs()) == (
        day_timestamp(4),
        ["never"],
    )
    expected = [
        case("old", make_states(("a", 1))),
        case("new", make_states(("a", 1), ("b", 2))),
    ]
    assert_same_rows(read_master_cases(spark, warehouse), expected)


def test_future_cutoff_is_rejected(spark, awkward_warehouse):
    with pytest.raises(ValueError, match="future"):
        merge_new_staging(
            spark,
            awkward_warehouse.master,
            awkward_warehouse.staging,
            until=day_timestamp(100_000),
        )


def test_repair_releases_held_updates_for_exact_duplicates_but_not_key_collisions(
    spark, warehouse, stored
):
    colliding_cases = [case("collision"), case("collision", juzgado="Juzgado 2")]
    master = [case("twice"), case("twice"), colliding_cases[0], *colliding_cases]
    staged = [update(ref, make_states(("a", 1))) for ref in ("twice", "collision")]
    warehouse.create(
        spark, stored("case_master", master), stored("case_staging", staged)
    )
    merge_new_staging(spark, warehouse.master, warehouse.staging)
    remove_repeated_inserts(spark, warehouse.master)
    merge_new_staging(spark, warehouse.master, warehouse.staging)
    assert_same_rows(
        read_master_cases(spark, warehouse),
        [case("twice", make_states(("a", 1))), *colliding_cases],
    )


def test_single_case_update_reads_and_writes_one_bucket(spark, busy_warehouse, stage):
    warehouse = busy_warehouse
    dirs_before = set(open_master(spark, warehouse.master).folders(CASES))
    stage(update("c7", make_states(("Vista", 3)), ingested=101))
    with folders_read() as scanned_dirs:
        merge_new_staging(spark, warehouse.master, warehouse.staging)

    dirs_after = set(open_master(spark, warehouse.master).folders(CASES))
    assert len(dirs_before) == len(dirs_after) == 8
    assert (
        scanned_dirs[CASES] == dirs_before - dirs_after
        and len(dirs_after - dirs_before) == 1
    )
    changed_df = read_as_plain_parquet(spark, warehouse.master).filter(
        F.size("estado") > 1
    )
    assert_same_rows(
        changed_df, [case("c7", make_states(("Demanda", 1), ("Vista", 3)))]
    )


def test_merge_without_new_updates_is_noop(spark, busy_warehouse, stage):
    stage(update("unknown", ingested=101))
    merge_new_staging(spark, busy_warehouse.master, busy_warehouse.staging)
    files_before = snapshot_files(busy_warehouse.root)
    with folders_read() as scanned_dirs:
        merge_new_staging(spark, busy_warehouse.master, busy_warehouse.staging)
    assert snapshot_files(busy_warehouse.root) == files_before and not scanned_dirs


def test_late_committed_batch_older_than_watermark_is_merged(
    spark, busy_warehouse, stage
):
    warehouse = busy_warehouse
    stage(update("c1", ingested=105))
    assert merge_new_staging(
        spark, warehouse.master, warehouse.staging
    ) == day_timestamp(105)
    stage(update("c2", make_states(("late", 2)), ingested=50))
    assert merge_new_staging(
        spark, warehouse.master, warehouse.staging
    ) == day_timestamp(105)
    changed_df = read_master_cases(spark, warehouse).filter(F.size("estado") > 1)
    assert_same_rows(changed_df, [case("c2", make_states(("Demanda", 1), ("late", 2)))])


@pytest.mark.usefixtures("small_limits")
def test_late_update_to_hot_case_is_merged_in_event_time_order(
    spark, warehouse, stored
):
    history = make_states(("undated", None), *(("Vista", i / 2) for i in range(60)))
    master = [case("mass", history)]
    staged = [update("mass", ingested=1), update("mass", make_states(("late", 7.25)))]
    warehouse.create(
        spark, stored("case_master", master), stored("case_staging", staged)
    )
    merge_new_staging(
        spark, warehouse.master, warehouse.staging, until=day_timestamp(1)
    )
    merge_new_staging(spark, warehouse.master, warehouse.staging)
    assert_same_rows(
        read_as_plain_parquet(spark, warehouse.master),
        brute_force.merged(master, staged),
    )


@pytest.mark.usefixtures("small_limits")
def test_audit_logging_and_merge_are_idempotent(spark, awkward_warehouse, awkward_dir):
    warehouse = awkward_warehouse
    tables = Tables(spark, awkward_dir)
    first_audit = rows_of(
        log_merge(tables.master, tables.staging, warehouse.merge_audit, "run-1")
    )
    log_merge(tables.master, tables.staging, warehouse.merge_audit, "run-1")
    assert_same_rows(audit_table(spark, warehouse.merge_audit).read(), first_audit)

    merge_staging(spark, warehouse.master, warehouse.staging)
    assert (
        first_audit
        and compute_merge_audit(
            open_master(spark, warehouse.master).read(CASES), tables.staging
        ).isEmpty()
    )
