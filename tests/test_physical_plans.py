"""Tests for the physical plan properties needed to run at scale."""

import re

import pytest

from docketline import queries
from docketline.plans.merge import merge_new_staging
from docketline.queries import reports
from tests.made_up import make_states, update
from tests.support import configured

REPORTS = {
    name: query
    for name, query in queries.get_query_registry().items()
    if query.__module__ == reports.__name__
}
PER_CASE_REPORTS = [
    "latest_state_and_amount",
    "case_status",
    "stalled_cases",
    "state_timeline",
    "case_milestones",
    "amount_at_each_step",
    "amount_reductions",
    "monthly_case_snapshots",
    "transition_violations",
    "first_state_violations",
    "amount_violations",
    "conformance_distance",
    "next_state_candidates",
]


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_cartesian_joins_and_python_udfs(
    spark, awkward_dir, plan_of, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas",
        plan_of(REPORTS[name](spark, awkward_dir)),
    )


@pytest.mark.parametrize("name", PER_CASE_REPORTS)
def test_per_case_report_avoids_shuffles_and_redundant_array_sorts(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(REPORTS[name](spark, awkward_dir))
    assert not re.search(r"\bExchange\b", plan)
    assert plan.count("sort_array") <= (3 if name == "amount_at_each_step" else 1)


def test_cases_by_procedure_prunes_unused_columns(spark, awkward_dir, plan_of):
    assert "ReadSchema: struct<procedimiento:string>" in plan_of(
        reports.cases_by_procedure(spark, awkward_dir)
    )


def test_ingest_latency_prunes_nested_value_fields(spark, awkward_dir, plan_of):
    read_schema = re.search(
        "ReadSchema: .*", plan_of(reports.ingest_latency_by_day(spark, awkward_dir))
    )[0]
    assert "importe" not in read_schema and "estado:string" not in read_schema


@pytest.mark.parametrize("name", ["top_pending_claims", "top_states"])
def test_top_n_report_uses_partial_window_group_limit(
    spark, awkward_dir, plan_of, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(REPORTS[name](spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "name, most_scans",
    [
        ("reconcile_staging_with_master", {"case_staging": 1, "case_master": 2}),
        ("conflicting_updates", {"case_staging": 1, "case_master": 1}),
        ("staged_element_audit_trail", {"case_staging": 1}),
        ("timeline_gap_anomalies", {"case_master": 0}),
    ],
)
def test_table_is_not_rescanned_per_array_column(
    spark, awkward_dir, plan_of, name, most_scans
):
    plan = plan_of(REPORTS[name](spark, awkward_dir))
    assert {
        table: plan.count(f"/{table}.parquet") for table in most_scans
    } == most_scans


def test_per_case_report_avoids_shuffles_after_repeated_merges(
    spark, busy_warehouse, stage, plan_of
):
    for i in range(20):
        stage(update(f"c{i}", make_states(("Vista", 2)), ingested=101 + i))
        merge_new_staging(spark, busy_warehouse.master, busy_warehouse.staging)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        latest_df = reports.latest_state_and_amount(spark, busy_warehouse.root)
        assert not re.search("Exchange|Join", plan_of(latest_df))
    assert latest_df.where("last_estado = 'Vista'").count() == 20
