"""Tests for the export, the replica and the court feeds. All cases and messages are synthetic."""

import json
import math
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docketline.plans.change_feed import CHANGED_ROWS, capture_changes
from docketline.plans.export import export_master
from docketline.plans.replica import apply_changes, create_replica, sync_replica
from docketline.queries import jobs, streams
from docketline.queries.tables import Tables
from docketline.sources.files import Location
from docketline.sources.snapshots import Snapshot, commit_change
from docketline.sources.tables import CASES
from docketline.streaming import routing
from tests import brute_force
from tests.made_up import make_amounts, case, day_timestamp, make_delivery, make_states
from tests.support import (
    assert_same_rows,
    snapshot_files,
    read_as_plain_parquet,
    rows_of,
    stopped_at,
    read_table_rows,
)


def with_finite_amounts(row: dict) -> dict:
    cleaned = (
        amount if math.isfinite(amount["importe"] or 0) else amount | {"importe": None}
        for amount in row["cuantia"]
    )
    return row | {"cuantia": list(cleaned)}


def parse_case_line(line: str) -> dict:
    """Parse a line using the bulk load rules, but also accept an empty ref."""
    fields = brute_force.parse_strict_json(line.encode())
    return brute_force.read_case_file(json.dumps(fields | {"Ref": "any"})) | {
        "case_ref": fields["Ref"]
    }


def test_exported_lines_round_trip_to_merged_master(spark, data_dir):
    rows = rows_of(jobs.export_case_files(spark, data_dir))
    cases = [parse_case_line(row["line_text"]) for row in rows]
    merged = brute_force.merged(
        read_table_rows(data_dir, "case_master"),
        read_table_rows(data_dir, "case_staging"),
    )
    assert_same_rows(cases, map(with_finite_amounts, merged))
    for row, parsed in zip(rows, cases):
        assert list(row.values())[:3] == [
            parsed["case_ref"],
            len(parsed["estado"]),
            len(parsed["cuantia"]),
        ]
        assert len(json.loads(row["line_text"])) == 6


def test_export_is_readable_as_plain_files_after_later_export_fails(
    spark, warehouse, stored, tmp_path
):
    master = [
        case(
            '"a"\n\u2028\x85ñ',
            make_states((None, 1e-9)),
            make_amounts((math.nan, None)),
            created=day_timestamp(1e-9),
        )
    ] * 2
    warehouse.create(spark, stored("case_master", master))
    first_export = export_master(spark, warehouse.master, str(tmp_path / "export"))
    with stopped_at(Location, "move_to", call=2):
        export_master(spark, warehouse.master, str(tmp_path / "export"))

    assert [folder.name for folder in (tmp_path / "export").glob("[0-9]*")] == [
        "0000000001"
    ]
    assert_same_rows(pq.read_table(first_export.cases).to_pylist(), master)
    lines = [
        line
        for part in Path(first_export.lines).glob("part-*")
        for line in part.read_text("utf-8").splitlines()
    ]
    assert list(map(brute_force.read_case_file, lines)) == list(
        map(with_finite_amounts, master)
    )
    assert (
        "0000000002"
        in export_master(spark, warehouse.master, str(tmp_path / "export")).cases
    )


def test_replica_sync_is_idempotent_across_batches_and_failures(
    spark, awkward_dir, tmp_path
):
    tables, (feed, full_replica, batched_replica) = Tables(spark, awkward_dir), (
        str(tmp_path / name) for name in "abc"
    )
    capture_changes(tables.prior_master, tables.master, feed)
    for replica in (full_replica, batched_replica):
        create_replica(tables.prior_master, replica)
    with stopped_at(Snapshot, "commit"):
        sync_replica(spark, feed, full_replica)
    assert_same_rows(read_as_plain_parquet(spark, full_replica), tables.prior_master)

    sync_replica(spark, feed, full_replica)
    for remainder in (1, 0, 1):
        apply_changes(
            Snapshot(spark, feed)
            .read(CHANGED_ROWS)
            .filter(f"crc32(case_ref) % 2 = {remainder}"),
            batched_replica,
        )
    assert_same_rows(
        read_as_plain_parquet(spark, batched_replica),
        read_as_plain_parquet(spark, full_replica),
    )
    assert capture_changes(
        read_as_plain_parquet(spark, full_replica), tables.master, feed
    ).isEmpty()

    files_before = snapshot_files(full_replica)
    sync_replica(spark, feed, full_replica)
    assert snapshot_files(full_replica) == files_before


def test_deleting_case_rewrites_one_replica_bucket(spark, frame, tmp_path):
    cases = [case(f"c{i}") for i in range(50)]
    feed = str(tmp_path / "a")
    replica = str(tmp_path / "b")
    create_replica(frame("case_master", cases), replica)
    folders_before = set(Snapshot(spark, replica).folders(CASES))
    capture_changes(frame("case_master", cases), frame("case_master", cases[1:]), feed)
    sync_replica(spark, feed, replica)
    assert len(set(Snapshot(spark, replica).folders(CASES)) - folders_before) == 1
    assert_same_rows(read_as_plain_parquet(spark, replica), cases[1:])


def test_routing_uses_master_as_of_publish_time(spark, data_dir):
    messages = {
        row["message_id"]: row for row in read_table_rows(data_dir, "case_messages")
    }
    load_time = sorted(row["publish_time"] for row in messages.values())[
        len(messages) // 2
    ]
    master_before = defaultdict(list)
    master_after = defaultdict(list)
    for row in (master := read_table_rows(data_dir, "case_master")):
        master_before[row["case_ref"]].append(row)
    for row in master + brute_force.parse_valid_cases(
        read_table_rows(data_dir, "case_load_lines")
    ):
        master_after[row["case_ref"]].append(row)

    def build_expected_row(
        message_id: int, publish_time: datetime, parsed: dict
    ) -> dict:
        is_before_load = publish_time < load_time
        ref = parsed["case_ref"]
        matches_on_arrival = master_before[ref] if is_before_load else master_after[ref]
        matches, single_match_status = (
            (matches_on_arrival, "routed")
            if matches_on_arrival
            else (master_after[ref], "released")
        )
        attributes = {
            name: matches[0][name] if len(matches) == 1 else None
            for name in ("procedimiento", "juzgado")
        }
        status = ("held", single_match_status, "conflict")[min(len(matches), 2)]
        n_elements = len(parsed["cuantia"] + parsed["estado"])
        return {
            "message_id": message_id,
            "case_ref": ref,
            "status": status,
            "n_elements": n_elements,
            **attributes,
        }

    parsed_messages = (
        (key, row["publish_time"], brute_force.parse_message(row["payload"]))
        for key, row in messages.items()
    )
    expected = [
        build_expected_row(*message)
        for message in parsed_messages
        if not message[-1]["reason"]
    ]
    assert_same_rows(
        streams.stream_route_updates_to_courts(spark, data_dir, load_time), expected
    )


@pytest.mark.parametrize(
    "afterwards", [False, True], ids=["before its commit", "before its feeds"]
)
def test_update_is_delivered_exactly_once_when_case_is_loaded_during_outage(
    spark, feed, warehouse, frame, afterwards
):
    def run_routing() -> None:
        routing.route_updates(
            feed.deliveries, warehouse.master, feed.output, feed.schedule
        ).awaitTermination()

    def append_cases(*cases: dict) -> None:
        commit_change(
            spark,
            warehouse.master,
            lambda master: master.append(CASES, frame("case_master", list(cases))),
        )

    def collect_court_feed(court: str | None) -> list[tuple]:
        return (
            routing.read_court_feed(spark, feed.output, court)
            .select("message_id", "status")
            .collect()
        )

    warehouse.create(spark)
    append_cases(case("nowhere", juzgado=None), case("blank", juzgado=""))
    messages = [
        make_delivery(i, f'{{"Ref": "{ref}"}}')
        for i, ref in enumerate(["nowhere", "blank", "new", ""])
    ]
    feed.add("case_messages", messages[:1])
    run_routing()
    feed.add("case_messages", messages)
    feed.add("case_messages", messages)
    with stopped_at(Snapshot, "commit", afterwards=afterwards):
        run_routing()
    append_cases(case("new", juzgado="Juzgado/2 " * 40))
    run_routing()

    assert collect_court_feed(None) == [(0, "routed")]
    assert collect_court_feed("") == [(1, "routed")]
    assert collect_court_feed("Juzgado/2 " * 40) == [
        (2, "released" if afterwards else "routed")
    ]
    assert routing.read_routed_messages(spark, feed.output).count() == 3
    assert_same_rows(
        routing.REJECTED.read(spark, feed.output), [messages[3] | {"reason": "bad_ref"}]
    )
