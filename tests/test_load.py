"""Tests for the bulk load. All case files are synthetic, and many are deliberately corrupted."""

import random
from pathlib import Path

import pytest

from docketline.operators.case_files import parse_case_files
from docketline.plans.load import load_cases
from docketline.queries import jobs
from docketline.schemas import MASTER_COLUMNS
from docketline.sources.files import TableError
from docketline.sources.snapshots import Snapshot
from docketline.sources.tables import refused_lines_table
from tests import brute_force, made_up
from tests.support import (
    assert_same_rows,
    snapshot_files,
    read_master_cases,
    rows_of,
    stopped_at,
    read_table_rows,
)


def read_line(line: dict) -> dict:
    try:
        return line | {"error": None} | brute_force.read_case_file(line["line_text"])
    except brute_force.RejectedInputError as exc:
        return line | {"error": str(exc)} | dict.fromkeys(MASTER_COLUMNS)


def make_line_rows(texts) -> list[dict]:
    return [
        {"line_id": line_id, "line_text": text} for line_id, text in enumerate(texts)
    ]


def test_rejected_lines_have_expected_error_codes(frame):
    expected_errors = {
        '{"Ref": "a"': "malformed",
        '["a"]': "malformed",
        '{"Ref": 7}': "no_ref",
        '{"Ref": "", "Sala": 1}': "no_ref",
        '{"Ref": "a", "Sala": null}': "bad_field",
        '{"Ref": "a", "Juzgado": 3}': "bad_field",
        '{"Ref": "a", "Estado": [null]}': "bad_field",
        '{"Ref": "a", "Cuantia": [{"importe": "12"}]}': "bad_field",
        '{"Ref": "a", "FechaCreacion": "2024-06-01"}': "bad_field",
        '{"Ref": "a", "Juzgado": null, "Cuantia": [{}], "Estado": null}': None,
    }
    parsed_df = parse_case_files(
        frame("case_load_lines", make_line_rows(expected_errors))
    ).orderBy("line_id")
    assert [row["error"] for row in rows_of(parsed_df)] == list(
        expected_errors.values()
    )


def test_parsing_fuzzed_lines_matches_strict_parser(frame):
    rng = random.Random(2)
    lines = make_line_rows(made_up.fuzz_case_line(rng) for _ in range(20_000))
    assert_same_rows(
        parse_case_files(frame("case_load_lines", lines)), map(read_line, lines)
    )


def test_load_report_includes_every_line(spark, data_dir):
    known_refs = {row["case_ref"] for row in read_table_rows(data_dir, "case_master")}
    expected = []
    for line in map(read_line, read_table_rows(data_dir, "case_load_lines")):
        outcome = dict.fromkeys(["n_amounts", "n_states", "known_ref"])
        if not line["error"]:
            outcome = dict(
                zip(
                    outcome,
                    (
                        len(line["cuantia"]),
                        len(line["estado"]),
                        line["case_ref"] in known_refs,
                    ),
                )
            )
        expected.append(
            {key: line[key] for key in line.keys() - {"line_text", "cuantia", "estado"}}
            | outcome
        )
    assert_same_rows(jobs.load_cases_into_master(spark, data_dir), expected)


def test_load_is_idempotent_after_failure(spark, warehouse, awkward_dir):
    def run_load():
        lines_location = f"{awkward_dir}/case_load_lines.parquet"
        return load_cases(
            spark, lines_location, warehouse.master, warehouse.refused_lines, "first"
        )

    warehouse.create(spark)
    with stopped_at(Snapshot, "commit"):
        run_load()
    run_load()
    report = run_load()

    lines = list(map(read_line, read_table_rows(awkward_dir, "case_load_lines")))
    cases = [
        {column: line[column] for column in MASTER_COLUMNS}
        for line in lines
        if not line["error"]
    ]
    rejected = [
        {key: line[key] for key in ("line_id", "line_text", "error")}
        for line in lines
        if line["error"]
    ]
    assert (report.loaded, report.refused) == (len(cases), len(rejected))
    assert_same_rows(read_master_cases(spark, warehouse), cases)
    assert_same_rows(
        refused_lines_table(spark, warehouse.refused_lines).read(), rejected
    )


def test_reused_load_id_returns_original_report_and_rejects_different_input(
    spark, warehouse, stored
):
    def run_load(load_id: str, *refs: str):
        lines_location = stored(
            "case_load_lines",
            make_line_rows([*(f'{{"Ref": "{ref}"}}' for ref in refs), "broken"]),
        )
        return load_cases(
            spark, lines_location, warehouse.master, warehouse.refused_lines, load_id
        ).lines.orderBy("line_id")

    warehouse.create(spark, stored("case_master", [made_up.case("old")]))
    first_report = rows_of(run_load("first", "old", "new"))
    run_load("second", "newer")
    files_before = snapshot_files(warehouse.root)
    assert [line["known_ref"] for line in first_report] == [True, False, None]
    assert rows_of(run_load("first", "old", "new")) == first_report
    with pytest.raises(ValueError, match="choose a new one"):
        run_load("first", "old", "other")
    assert snapshot_files(warehouse.root) == files_before


def test_load_writes_nothing_when_master_is_missing(spark, warehouse, stored):
    with pytest.raises(TableError):
        load_cases(
            spark,
            stored("case_load_lines", make_line_rows(["{}"])),
            warehouse.master,
            warehouse.refused_lines,
            "1",
        )
    assert not Path(warehouse.root).exists()
