"""End-to-end CLI tests that run the daily operations on a few synthetic cases."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docketline import queries
from docketline.cli import main
from docketline.plans.change_feed import CHANGES
from docketline.plans.merge import DuplicateRefError
from docketline.plans.replay import TIMELINES
from docketline.sources.snapshots import Snapshot
from docketline.sources.tables import (
    audit_table,
    open_master,
    outbox_table,
    quarantine_table,
    refused_lines_table,
)
from tests.made_up import day_timestamp, make_delivery, write_table
from tests.support import read_as_plain_parquet


def make_message(ref: str, state: str, day: int, **attributes: str) -> str:
    return json.dumps(
        {
            "Ref": ref,
            "Estado": [{"estado": state, "timestamp": day_timestamp(day).isoformat()}],
            **attributes,
        }
    )


@pytest.fixture
def run(spark, warehouse, capsys):
    """Provide a function that runs a CLI command against the test warehouse and returns its stdout."""

    def run_command(command: str, *args) -> str:
        main([command, warehouse.root, *map(str, args)])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def lines(tmp_path):
    path = tmp_path / "cases.jsonl"
    path.write_text(
        "\n".join(
            [
                *(
                    make_message(ref, "Demanda", 0, Procedimiento="Verbal")
                    for ref in "ab"
                ),
                "{broken",
            ]
        )
    )
    return path


@pytest.fixture
def landing(tmp_path):
    payloads = [
        make_message("a", "Contestación", 5),
        make_message("b", "Sentencia", 6),
        "[]",
    ]
    deliveries = [
        make_delivery(message_id, payload)
        for message_id, payload in enumerate(payloads)
    ]
    write_table(
        tmp_path / "landing" / "first.parquet",
        "case_messages",
        deliveries + deliveries[:1],
    )
    return tmp_path / "landing"


def get_latest_states(run, output_path) -> dict[str, str]:
    run("query", "latest_state_and_amount", "--output", output_path)
    return {
        row["case_ref"]: row["last_estado"]
        for row in pq.read_table(output_path).to_pylist()
    }


def test_scheduled_jobs_run_in_sequence(
    spark, run, warehouse, lines, landing, tmp_path
):
    run("create")
    run("load", "--lines", lines, "--text", "--load-id", "first")
    run("ingest", "--source", landing, "--deduplicate")
    version = open_master(spark, warehouse.master).version
    run("merge", "--audit", "morning")
    run("changes", "--since-version", version)
    run("dashboard")
    run("repair")
    run("replay", "--as-of", "2100-01-01", "--output", tmp_path / "replay")
    run("publish", "--run-id", "first")

    assert get_latest_states(run, tmp_path / "result") == {
        "a": "Contestación",
        "b": "Sentencia",
    }
    row_counts = {
        "refused": refused_lines_table(spark, warehouse.refused_lines).read().count(),
        "quarantined": quarantine_table(spark, warehouse.quarantine).read().count(),
        "audited": audit_table(spark, warehouse.merge_audit).read().count(),
        "changed": Snapshot(spark, warehouse.change_feed).read(CHANGES).count(),
        "charted": Snapshot(spark, warehouse.dashboard).read("state").count(),
        "replayed": Snapshot(spark, str(tmp_path / "replay")).read(TIMELINES).count(),
        "published": outbox_table(spark, warehouse.outbox).read().count(),
    }
    assert row_counts == dict.fromkeys(row_counts, 2) | {
        "refused": 1,
        "quarantined": 1,
        "charted": 3,
    }
    assert "Sentencia" in run("query", "transition_violations")
    assert "Contestación" in run(
        "query", "stalled_cases", "--as-of", day_timestamp(36).isoformat()
    )
    assert "Contestación" not in run(
        "query", "stalled_cases", "--as-of", day_timestamp(35).isoformat()
    )
    assert '"Ref":"a"' in run("publish", "--run-id", "second", "--dry-run")
    pre_merge_folders = open_master(spark, warehouse.master, version).folders("cases")
    assert run("unused", "--keep-versions", 1).splitlines() == sorted(pre_merge_folders)

    run("query", "merge_freshness_lag", "--output", tmp_path / "lag")
    assert pq.read_table(tmp_path / "lag")["still_waiting"].to_pylist() == [0]


def test_recover_replicate_retract_and_export_commands(
    spark, run, warehouse, lines, tmp_path
):
    recoverable_payload = '{"Ref": "a", "Estado": [{"estado": "Contestación", "timestamp": "06/06/2024 10:00"}]}'
    write_table(
        tmp_path / "queue" / "first.parquet",
        "case_messages",
        [make_delivery(1, recoverable_payload.encode("latin-1"))],
    )
    run(
        "refresh",
        "--lines",
        lines,
        "--text",
        "--load-id",
        "first",
        "--source",
        tmp_path / "queue",
    )
    version = open_master(spark, warehouse.master).version
    assert "invalid_utf8" in run("recover")
    run("merge", "--incremental", "--audit", "noon")
    run("changes", "--since-version", version)
    run("replicate", "--replica", tmp_path / "replica", "--from-version", version)
    assert (
        read_as_plain_parquet(spark, str(tmp_path / "replica"))
        .filter("size(estado) = 2")
        .count()
        == 1
    )

    period_args = ("--start", "2025-01-01", "--end", "2100-01-01")
    assert "Contestación" in run("retract", *period_args, "--trusted-version", version)
    run("rebucket")
    cases_path, _ = run("export", "--output", tmp_path / "export").splitlines()
    assert [
        len(states) for states in pq.read_table(cases_path)["estado"].to_pylist()
    ] == [1, 1]


def test_held_messages_are_released_after_load(run, lines, landing):
    run("create")
    run("route", "--source", landing)
    assert run("show", "route").count("held") == 2
    run("load", "--lines", lines, "--text", "--load-id", "first")
    run("release")
    assert run("show", "route").count("released") == 2


def test_failed_strict_merge_writes_no_audit(run, warehouse, awkward_dir):
    table_paths = (
        f"{awkward_dir}/case_{table}.parquet" for table in ("master", "staging")
    )
    run(
        "create",
        "--adopt-master",
        next(table_paths),
        "--adopt-staging",
        next(table_paths),
    )
    with pytest.raises(DuplicateRefError):
        run("merge", "--strict", "--audit", "morning")
    assert not Path(warehouse.merge_audit).exists()


def test_refresh_runs_full_pipeline_and_models_train_on_output(
    run, lines, landing, tmp_path
):
    run(
        "refresh", "--lines", lines, "--text", "--load-id", "first", "--source", landing
    )
    assert get_latest_states(run, tmp_path / "result") == {
        "a": "Contestación",
        "b": "Sentencia",
    }
    assert "Sentencia" in run("query", "transition_violations")
    for model, column in (("duration", "predicted_days"), ("appeal", "appeal_prob")):
        assert json.loads(run("train", model, tmp_path / model))["test_cases"] == 0
        assert column in run("score", model, tmp_path / model)


def test_streams_process_rows_backfilled_from_archive(run, lines, landing, tmp_path):
    run("create")
    run("load", "--lines", lines, "--text", "--load-id", "first")
    run("archive", "--source", landing)
    run(
        "backfill",
        "--run-id",
        "outage",
        "--first-day",
        "2024-06-01",
        "--last-day",
        "2024-06-01",
    )
    run("transition-alerts")
    run("merge-stream")
    assert "Sentencia" in run("show", "transition-alerts")
    assert "not_object" in run("query", "quarantine_rejected_messages")
    assert get_latest_states(run, tmp_path / "result") == {
        "a": "Contestación",
        "b": "Sentencia",
    }


@pytest.mark.parametrize(
    "stream",
    ["ingest-health", "latest-state", "court-activity", "silence-alerts", "bursts"],
)
def test_each_stream_writes_readable_table(run, awkward_dir, landing, tmp_path, stream):
    run("create", "--adopt-staging", f"{awkward_dir}/case_staging.parquet")
    run(stream, *(["--source", landing] if stream == "ingest-health" else []))
    run("show", stream, "--output", tmp_path / "table")
    assert pq.read_table(tmp_path / "table").num_rows > 0


def test_docs_list_every_registered_query():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert (
        set(re.findall(r"^\| `(\w+)` ", query_docs, re.MULTILINE))
        == queries.get_query_registry().keys()
    )
