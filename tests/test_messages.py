"""Tests for message ingestion and publishing. All payloads are synthetic, and many are deliberately malformed."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from docketline.queries import jobs, reports, streams
from docketline.reports.deliveries import DECLARED_FIELDS
from tests import brute_force, made_up
from tests.support import assert_same_rows, rows_of, read_table_rows

NOON_JSON = '"2024-06-01T12:00:00"'


def make_amount_payload(amount: str, timestamp: str = NOON_JSON) -> str:
    return f'{{"Ref": "a", "Cuantia": [{{"importe": {amount}, "timestamp": {timestamp}}}]}}'


def make_deliveries(payloads) -> list[dict]:
    return [made_up.make_delivery(i, payload) for i, payload in enumerate(payloads)]


def read_deliveries(data_dir: str) -> list[dict]:
    return [
        row | brute_force.parse_message(row["payload"])
        for row in read_table_rows(data_dir, "case_messages")
    ]


def get_deduplicated_valid_messages(data_dir: str) -> list[dict]:
    return list(
        {
            row["message_id"]: row
            for row in read_deliveries(data_dir)
            if not row["reason"]
        }.values()
    )


def test_ingest_stages_each_valid_element(spark, data_dir):
    expected = []
    for row in read_deliveries(data_dir):
        if row["reason"]:
            continue
        base_row = dict.fromkeys(["kind", "pos", "estado", "importe", "ts"])
        base_row |= {"message_id": row["message_id"], "case_ref": row["case_ref"]}
        arrays = {"amount": row["cuantia"], "state": row["estado"]}
        exploded = [
            base_row | e | {"kind": kind, "pos": pos}
            for kind in arrays
            for pos, e in enumerate(arrays[kind], 1)
        ]
        expected += exploded or [base_row]
    assert_same_rows(streams.stream_ingest_to_staging(spark, data_dir), expected)


def test_deduplicating_ingest_stages_each_message_once(spark, data_dir):
    expected = [
        {key: row[key] for key in ("message_id", "publish_time", "case_ref")}
        | {"n_states": len(row["estado"]), "n_amounts": len(row["cuantia"])}
        for row in get_deduplicated_valid_messages(data_dir)
    ]
    assert_same_rows(streams.stream_dedup_ingest(spark, data_dir), expected)


def test_quarantine_lists_each_rejected_delivery(spark, data_dir):
    expected = [
        {key: row[key] for key in ("message_id", "publish_time", "reason")}
        | {"payload_bytes": len(row["payload"])}
        for row in read_deliveries(data_dir)
        if row["reason"]
    ]
    assert_same_rows(jobs.quarantine_rejected_messages(spark, data_dir), expected)


def test_normalisation_losses_are_counted_per_element_and_per_delivery(spark, data_dir):
    loss_counts = defaultdict(list)
    for row in read_deliveries(data_dir):
        for (field, loss), count in Counter(row.get("losses", [])).items():
            loss_counts[row["publish_time"].date(), field, loss].append(count)
    expected = [
        {
            "publish_date": date,
            "field": field,
            "loss": loss,
            "occurrences": sum(counts),
            "deliveries": len(counts),
        }
        for (date, field, loss), counts in loss_counts.items()
    ]
    assert_same_rows(reports.normalisation_losses(spark, data_dir), expected)


def test_schema_drift_lists_each_key_and_type(spark, data_dir):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    publish_times = defaultdict(list)
    for row in read_deliveries(data_dir):
        if row["reason"] in ("invalid_utf8", "malformed_json", "not_object"):
            continue
        document = brute_force.parse_strict_json(row["payload"])
        objects = [("message", document)]
        for key in ("Cuantia", "Estado"):
            if type(document.get(key)) is list:
                objects += [(key, item) for item in document[key] if type(item) is dict]
        signatures = {
            (path, key, json_types.get(type(value), "null"))
            for path, item in objects
            for key, value in item.items()
        }
        for signature in signatures:
            publish_times[signature].append(row["publish_time"])
    expected = [
        dict(zip(("place", "field", "json_type"), signature))
        | {"declared": signature in DECLARED_FIELDS, "deliveries": len(timestamps)}
        | {"first_seen": min(timestamps), "last_seen": max(timestamps)}
        for signature, timestamps in publish_times.items()
    ]
    assert_same_rows(reports.payload_schema_drift(spark, data_dir), expected)


def test_ingest_health_counts_each_delivery_in_three_sliding_windows(spark, data_dir):
    windows = defaultdict(list)
    for row in read_deliveries(data_dir):
        for hours in range(3):
            windows[
                row["publish_time"].replace(minute=0, second=0, microsecond=0)
                - timedelta(hours=hours)
            ].append(row)
    expected = []
    for start, rows in windows.items():
        n_rejected = sum(bool(row["reason"]) for row in rows)
        metrics = {
            "deliveries": len(rows),
            "n_rejected": n_rejected,
            "rejected_share": n_rejected / len(rows),
        }
        expected.append(
            {
                "window_start": start,
                **metrics,
                "payload_bytes": sum(len(row["payload"]) for row in rows),
            }
        )
    assert_same_rows(streams.stream_ingest_health(spark, data_dir), expected)


def test_backfill_selects_messages_with_elements_missing_from_staging(spark, data_dir):
    def get_element_keys(row: dict) -> list[tuple]:
        return [
            (row["case_ref"], c, brute_force.timeline_order(e))
            for c in ("cuantia", "estado")
            for e in row[c]
        ]

    staged_keys = {
        key
        for row in read_table_rows(data_dir, "case_staging")
        for key in get_element_keys(row)
    }
    message_stats = [
        {key: row[key] for key in ("message_id", "case_ref", "publish_time")}
        | {
            "n_elements": len(get_element_keys(row)),
            "n_missing": sum(key not in staged_keys for key in get_element_keys(row)),
        }
        for row in get_deduplicated_valid_messages(data_dir)
    ]
    expected = [row for row in message_stats if row["n_missing"]]
    assert_same_rows(jobs.backfill_staging_from_archive(spark, data_dir), expected)


def test_published_payloads_match_staged_values(spark, data_dir):
    def serialize_element(element: dict, field: str) -> dict:
        value, ts = element[field], element["ts"]
        is_json_safe = not isinstance(value, float) or math.isfinite(value)
        return {
            field: value if is_json_safe else None,
            "timestamp": ts and ts.isoformat(timespec="microseconds") + "Z",
        }

    expected = [
        {
            "case_ref": row["case_ref"],
            "ingestion_timestamp": row["ingestion_timestamp"],
            "content_type": "application/json",
            "payload": {"Ref": row["case_ref"]}
            | {
                key: [serialize_element(e, field) for e in row[column]]
                for key, column, field in brute_force.ARRAY_FIELDS
            },
        }
        for row in read_table_rows(data_dir, "case_staging")
    ]
    published = rows_of(jobs.publish_case_events(spark, data_dir))
    assert_same_rows(
        [row | {"payload": json.loads(row["payload"])} for row in published], expected
    )
