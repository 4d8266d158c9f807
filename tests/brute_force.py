"""Naive reference implementations of rules that SQL cannot express, used to verify the Spark code."""

import json
import math
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import UTC, datetime

ARRAY_FIELDS = (("Cuantia", "cuantia", "importe"), ("Estado", "estado", "estado"))

_NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?")
_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT[01]\d:\d\d:\d\d|\d{4}-\d\d-\d\dT2[0-3]:\d\d:\d\d", re.ASCII
)
_TIMESTAMP_SUFFIX_PATTERN = re.compile(r"(\.\d{1,6})?(Z|[-+]\d\d:[0-5]\d)?", re.ASCII)


class RejectedInputError(Exception):
    """Raised with the rejection reason when a message or line fails validation."""


def parse_strict_json(payload: bytes):
    def reject_constant(name: str):
        raise ValueError(name)

    try:
        return json.loads(payload.decode(), parse_constant=reject_constant)
    except UnicodeDecodeError:
        raise RejectedInputError("invalid_utf8") from None
    except ValueError:
        raise RejectedInputError("malformed_json") from None


def parse_message(payload: bytes) -> dict:
    """Return a rejection ``reason``, or case_ref, cuantia, estado and (field, reason) pairs for dropped data."""
    try:
        document = parse_strict_json(payload)
    except RejectedInputError as error:
        return {"reason": str(error)}
    if type(document) is not dict:
        return {"reason": "not_object"}
    if type(document.get("Ref")) not in (str, int) or document["Ref"] in ("", 0):
        return {"reason": "bad_ref"}

    message = {"reason": None, "case_ref": str(document["Ref"]), "losses": []}
    error_codes = set()
    for key, column, field in ARRAY_FIELDS:
        raw_items = document.get(key)
        results = (
            [_parse_element(item, field) for item in raw_items]
            if type(raw_items) is list
            else []
        )
        if raw_items is not None and type(raw_items) is not list:
            results.append("not_array")
        message[column] = [result for result in results if type(result) is dict]
        message["losses"] += [
            (key, result) for result in results if type(result) is str
        ]
        error_codes |= {result for result in results if type(result) is str}
    reason = next(
        (
            reason
            for reason in ("bad_element", "bad_value", "bad_timestamp")
            if reason in error_codes
        ),
        None,
    )
    return {"reason": reason} if reason else message


def read_case_file(line: str) -> dict:
    """Parse a JSON line into a master row. Raise ``RejectedInputError`` if it is invalid."""
    try:
        document = parse_strict_json(line.encode())
    except RejectedInputError:
        document = None
    if type(document) is not dict:
        raise RejectedInputError("malformed")
    if not _text(document.get("Ref")):
        raise RejectedInputError("no_ref")

    def make_array_parser(field: str, parse_value):
        def parse_array(sent):
            if type(sent) is not list:
                return None
            return [
                dict(
                    zip(
                        (field, "ts"),
                        _parse_fields(item, {field: parse_value, "timestamp": _time}),
                    )
                )
                for item in sent
            ]

        return parse_array

    parsers = {
        "Ref": _text,
        "Procedimiento": _text,
        "Juzgado": _text,
        "Cuantia": make_array_parser("importe", _parse_number),
        "Estado": make_array_parser("estado", _text),
        "FechaCreacion": _time,
    }
    columns = (
        "case_ref",
        "procedimiento",
        "juzgado",
        "cuantia",
        "estado",
        "fecha_creacion",
    )
    row = dict(zip(columns, _parse_fields(document, parsers)))
    return row | {"cuantia": row["cuantia"] or [], "estado": row["estado"] or []}


def parse_accepted_messages(deliveries: list[dict]) -> list[dict]:
    messages = (parse_message(delivery["payload"]) for delivery in deliveries)
    return [
        {key: msg[key] for key in ("case_ref", "cuantia", "estado")}
        for msg in messages
        if not msg["reason"]
    ]


def parse_valid_cases(lines: list[dict]) -> list[dict]:
    cases = []
    for line in lines:
        with suppress(RejectedInputError):
            cases.append(read_case_file(line["line_text"]))
    return cases


def timeline_order(element: dict) -> tuple:
    """Return a sort key by timestamp, then value, with nulls first and NaN last. Equal elements have equal keys."""
    value, ts = element.values()
    value_key = (0, 0) if value is None else (2, 0) if value != value else (1, value)
    return (ts is not None, ts or datetime.min, value_key)


def merged(master: list[dict], staging: list[dict]) -> list[dict]:
    ref_counts = Counter(row["case_ref"] for row in master)
    updates_by_ref = defaultdict(list)
    for row in staging:
        updates_by_ref[row["case_ref"]].append(row)

    def merge_timeline(row: dict, column: str) -> list[dict]:
        distinct = {
            timeline_order(e): e
            for source in [row, *updates_by_ref[row["case_ref"]]]
            for e in source[column]
        }
        return [distinct[key] for key in sorted(distinct)]

    return [
        (
            row | {column: merge_timeline(row, column) for _, column, _ in ARRAY_FIELDS}
            if ref_counts[row["case_ref"]] == 1 and row["case_ref"] in updates_by_ref
            else row
        )
        for row in master
    ]


def position(row: dict) -> dict:
    latest_state = max(row["estado"], key=timeline_order, default={})
    return {
        **{column: row[column] for column in ("case_ref", "procedimiento", "juzgado")},
        "n_states": len(row["estado"]),
        "n_amounts": len(row["cuantia"]),
        "last_estado": latest_state.get("estado"),
        "last_estado_ts": latest_state.get("ts"),
        "last_importe": max(row["cuantia"], key=timeline_order, default={}).get(
            "importe"
        ),
    }


def get_distinct_steps(row: dict) -> list[tuple[datetime, str]]:
    return sorted(
        {(e["ts"], e["estado"]) for e in row["estado"] if None not in e.values()}
    )


def flow(row: dict) -> str:
    return "Verbal" if row["procedimiento"] == "Verbal" else "Ordinario"


def _parse_element(item, field: str) -> dict | str:
    if type(item) is not dict:
        return "bad_element"
    for key, drop_reason in ((field, "no_value"), ("timestamp", "no_timestamp")):
        if item.get(key) is None:
            return drop_reason
    element = {
        field: (_coerce_number if field == "importe" else _text)(item[field]),
        "ts": _time(item["timestamp"]),
    }
    return (
        "bad_value"
        if element[field] is None
        else "bad_timestamp" if element["ts"] is None else element
    )


def _parse_fields(sent, parsers: dict) -> list:
    if type(sent) is not dict or sent.keys() - parsers.keys():
        raise RejectedInputError("bad_field")
    values = [
        None if sent.get(key) is None else parse(sent[key])
        for key, parse in parsers.items()
    ]
    if any(
        value is None and sent.get(key) is not None
        for key, value in zip(parsers, values)
    ):
        raise RejectedInputError("bad_field")
    return values


def _text(sent) -> str | None:
    return sent if type(sent) is str else None


def _parse_number(sent) -> float | None:
    return float(sent) if type(sent) in (int, float) and math.isfinite(sent) else None


def _coerce_number(sent) -> float | None:
    is_convertible = type(sent) is bool or (
        type(sent) is str and _NUMBER_PATTERN.fullmatch(sent)
    )
    return _parse_number(float(sent) if is_convertible else sent)


def _time(sent) -> datetime | None:
    if type(sent) is not str or not (
        _TIMESTAMP_PATTERN.fullmatch(sent[:19])
        and _TIMESTAMP_SUFFIX_PATTERN.fullmatch(sent[19:])
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(sent)
        return (
            timestamp.astimezone(UTC).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )
    except (ValueError, OverflowError):
        return None
