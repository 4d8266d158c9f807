"""Synthetic test data: every case, message and corrupted payload in this file is fictitious."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP_TYPE = pa.timestamp("us")
_ARRAY_FIELDS = {
    "cuantia": pa.list_(pa.struct({"importe": pa.float64(), "ts": _TIMESTAMP_TYPE})),
    "estado": pa.list_(pa.struct({"estado": pa.string(), "ts": _TIMESTAMP_TYPE})),
}
_MASTER_SCHEMA = {
    "case_ref": "string",
    "procedimiento": "string",
    "juzgado": "string",
    **_ARRAY_FIELDS,
    "fecha_creacion": _TIMESTAMP_TYPE,
}
SCHEMAS = {
    "case_master": _MASTER_SCHEMA,
    "case_master_prior": _MASTER_SCHEMA,
    "case_staging": {
        "case_ref": "string",
        **_ARRAY_FIELDS,
        "ingestion_timestamp": _TIMESTAMP_TYPE,
    },
    "case_messages": {
        "message_id": "int64",
        "publish_time": _TIMESTAMP_TYPE,
        "content_type": "string",
        "payload": "binary",
    },
    "case_load_lines": {"line_id": "int64", "line_text": "string"},
    "procedure_transitions": {
        "rule_id": "int64",
        "procedimiento": "string",
        "from_state": "string",
        "to_state": "string",
        "prob": "double",
    },
    "merge_runs": {
        "run_id": "int64",
        "started_at": _TIMESTAMP_TYPE,
        "outcome": "string",
    },
}


def write_table(path: Path, table: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table].items())), path)
    return str(path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to a data directory and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def day_timestamp(day_offset: float) -> datetime:
    return datetime(2024, 6, 1) + timedelta(days=day_offset)


def make_states(*elements: tuple[str | None, float | None]) -> list[dict]:
    return [
        {"estado": name, "ts": None if day is None else day_timestamp(day)}
        for name, day in elements
    ]


def make_amounts(*elements: tuple[float | None, float | None]) -> list[dict]:
    return [
        {"importe": value, "ts": None if day is None else day_timestamp(day)}
        for value, day in elements
    ]


def case(
    ref: str,
    estado=(),
    cuantia=(),
    procedimiento="Verbal",
    juzgado="Juzgado 1",
    created=None,
) -> dict:
    return {
        "case_ref": ref,
        "procedimiento": procedimiento,
        "juzgado": juzgado,
        "cuantia": list(cuantia),
        "estado": list(estado),
        "fecha_creacion": created,
    }


def update(ref: str, estado=(), cuantia=(), ingested: float | datetime = 100) -> dict:
    ingestion_ts = (
        ingested if isinstance(ingested, datetime) else day_timestamp(ingested)
    )
    return {
        "case_ref": ref,
        "cuantia": list(cuantia),
        "estado": list(estado),
        "ingestion_timestamp": ingestion_ts,
    }


def make_delivery(message_id: int, payload: str | bytes, published: float = 0) -> dict:
    raw = payload.encode() if isinstance(payload, str) else payload
    return {
        "message_id": message_id,
        "publish_time": day_timestamp(published),
        "content_type": None,
        "payload": raw,
    }


# Report boundary timestamps, plus one that does not exist in time zones with daylight saving.
_BOUNDARY_TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 10, 27, 2, 30),
    datetime(2024, 12, 1),
    datetime(2024, 12, 8),
    datetime(2025, 1, 1),
    datetime(2025, 1, 6),
    datetime(2025, 1, 30),
    datetime(2025, 2, 1),
    datetime(2025, 3, 1),
    datetime(2025, 3, 15),
]
_FAULTY_RUN_BOUNDARIES = [
    datetime(2025, 2, day) - timedelta(microseconds=offset)
    for day in (10, 17)
    for offset in (0, 1)
]
_STATE_SEQUENCE = [
    "Demanda",
    "Contestación",
    "Vista",
    "Sentencia",
    "Recurso",
    "Oposición a recurso",
    "Sentencia definitiva",
]
_EDGE_CASE_STATE_NAMES = [
    *(None, "", "demanda", "Vista ", "Contestación", "Juicio"),
    *('it\'s "odd"\n\\${x}', "ｚ", "\U0001f600"),
]
_EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -12.5,
    1e15,
    100.0,
    100.0,
]

# Unlike the real rules, these include a cycle, a self-loop, two initial states, an unreachable state and an unused procedure.
_TRANSITION_RULES = [
    ("Verbal", None, "Demanda", 1.0),
    *(
        ("Verbal", from_state, to_state, 0.75)
        for from_state, to_state in zip(_STATE_SEQUENCE, _STATE_SEQUENCE[1:])
    ),
    ("Verbal", "Contestación", "Sentencia", 0.25),
    ("Verbal", "Vista", "Vista", 0.25),
    ("Verbal", "Recurso", "Contestación", 0.25),
    ("Verbal", "Sentencia", None, 0.25),
    ("Ordinario", None, "Demanda", 0.5),
    ("Ordinario", None, _EDGE_CASE_STATE_NAMES[6], 0.5),
    ("Ordinario", "Demanda", "Contestación", 1.0),
    ("Ordinario", "Contestación", "Juicio", 0.0),
    ("Ordinario", "Juicio", "Sentencia", 1.0),
    ("Ordinario", "Recurso", "Oposición a recurso", 1.0),
    ("Monitorio", None, "Demanda", 1.0),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with many ties, nulls, duplicates and boundary timestamps. One hot key holds a third of staging."""
    rng = random.Random(seed)
    refs = [f"c{i:03d}" for i in range(260)]
    master = [_random_case(rng, ref) for ref in refs[:220] + refs[:8] + [""]]
    master += master[8:14] + [_random_case(rng, "mass", length=60)]
    prior = [row for row in master if rng.random() < 0.6]
    prior += [_random_case(rng, ref) for ref in rng.sample(refs, 60)]

    staging = [
        _random_update(rng, rng.choice([*refs, "C020", " c021 ", ""]))
        for _ in range(500)
    ]
    staging += [
        update(
            row["case_ref"], row["estado"][::-1], row["cuantia"], _random_timestamp(rng)
        )
        for row in master[::4]
    ]
    ingestion_ts = datetime(2024, 12, 31, 12)
    for _ in range(300):
        ingestion_ts += rng.choice(
            [timedelta(0), timedelta(minutes=3), timedelta(minutes=10)] * 6
            + [timedelta(0, 600, 1)]
        )
        staging.append(
            _random_update(rng, "mass") | {"ingestion_timestamp": ingestion_ts}
        )
    staging += rng.sample(staging, 40)
    rng.shuffle(staging)

    payloads = [fuzz_payload(rng) for _ in range(1500)] + [
        _to_payload(row) for row in staging[:150]
    ]
    messages = [
        make_delivery(i, payload) | {"publish_time": _random_timestamp(rng)}
        for i, payload in enumerate(payloads)
    ]
    messages += rng.choices(messages, k=100)
    rng.shuffle(messages)
    staging += [
        update(
            row["case_ref"],
            row["estado"][-2:],
            row["cuantia"][:2],
            _FAULTY_RUN_BOUNDARIES[i % 4],
        )
        for i, row in enumerate(master[1::4])
    ]
    outcomes = ["succeeded", "succeeded", "failed", "Succeeded"]
    return {
        "case_master": master,
        "case_master_prior": prior,
        "case_staging": staging,
        "case_messages": messages,
        "case_load_lines": [
            {"line_id": line_id, "line_text": fuzz_case_line(rng)}
            for line_id in range(300)
        ],
        "procedure_transitions": [
            dict(zip(SCHEMAS["procedure_transitions"], (i, *rule)))
            for i, rule in enumerate(_TRANSITION_RULES)
        ],
        "merge_runs": [
            {
                "run_id": run_id,
                "started_at": min(_random_timestamp(rng), _BOUNDARY_TIMESTAMPS[-2]),
                "outcome": rng.choice(outcomes),
            }
            for run_id in range(40)
        ],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.5:
        return rng.choice(_BOUNDARY_TIMESTAMPS) + timedelta(
            microseconds=rng.choice([-1, 0, 0, 1])
        )
    return datetime(2023, 11, 1) + timedelta(hours=rng.randrange(540 * 24))


def _random_state(rng: random.Random) -> dict:
    return {
        "estado": rng.choice(_STATE_SEQUENCE * 2 + _EDGE_CASE_STATE_NAMES),
        "ts": _random_timestamp(rng) if rng.random() < 0.9 else None,
    }


def _random_amount(rng: random.Random) -> dict:
    value = (
        rng.choice(_EDGE_CASE_AMOUNTS)
        if rng.random() < 0.5
        else rng.randrange(1, 20) * 50.25
    )
    return {
        "importe": value,
        "ts": _random_timestamp(rng) if rng.random() < 0.9 else None,
    }


def _random_case(rng: random.Random, ref: str, length: int | None = None) -> dict:
    event_ts, states = _random_timestamp(rng), []
    for name in _STATE_SEQUENCE[: rng.randrange(len(_STATE_SEQUENCE) + 1)]:
        states.append({"estado": name, "ts": event_ts})
        event_ts += timedelta(
            days=rng.choice([0, 5, 5, 5, 6, 6, 7, 90]), microseconds=rng.randrange(3)
        )
    states += [_random_state(rng) for _ in range(length or rng.choice([0, 0, 1, 3]))]
    amounts = [_random_amount(rng) for _ in range(length or rng.randrange(5))]
    for elements in (states, amounts):
        if elements and rng.random() < 0.3:
            elements.append(rng.choice(elements))
            rng.shuffle(elements)
    procedure = rng.choice(["Verbal", "Verbal", "Ordinario", "verbal", None])
    court = (
        rng.choice(["Juzgado 1", "Juzgado 1", "Juzgado 2", "", None])
        if states
        else "Juzgado 3"
    )
    return case(
        ref,
        states,
        amounts,
        procedure,
        court,
        rng.choice([None, _random_timestamp(rng)]),
    )


def _random_update(rng: random.Random, ref: str) -> dict:
    new_states = [_random_state(rng) for _ in range(rng.choice([0, 1, 1, 1, 3]))]
    return update(
        ref,
        new_states,
        [_random_amount(rng) for _ in range(rng.choice([0, 0, 1, 2]))],
        _random_timestamp(rng),
    )


def _to_payload(row: dict) -> str:
    def serialize_elements(elements: list[dict], field: str) -> list[dict]:
        return [
            {field: e[field], "timestamp": e["ts"] and e["ts"].isoformat()}
            for e in elements
        ]

    arrays = {
        "Cuantia": serialize_elements(row["cuantia"], "importe"),
        "Estado": serialize_elements(row["estado"], "estado"),
    }
    return json.dumps({"Ref": row["case_ref"], **arrays})


# Raw JSON fragments for fuzzing: values of every JSON type, plus borderline values for each field.
_FUZZ_JSON_VALUES = [
    "null",
    "true",
    "false",
    "0",
    "7",
    "1.5",
    '""',
    '"x"',
    "[]",
    "{}",
    "[1]",
    '{"a":1,"A":[1,"b"]}',
    '"[]"',
]
_FUZZ_REFS = [
    '"0"',
    '" c001"',
    "-7",
    "-0",
    "5.0",
    "5e0",
    "10E1",
    "9" * 25,
    "1" + "0" * 45,
    r'"\u00f1\ud83d\ude00"',
    "007",
]
_FUZZ_NUMBERS = [
    *(
        "1e3",
        "1E-2",
        "-0.5",
        "1e999",
        "0.1234567890123456789012345678901234567890123",
        "9" * 30,
        "100.0",
        "NaN",
    ),
    *(
        "-Infinity",
        "+1",
        ".5",
        "1.",
        '"12.5"',
        '"-1e2"',
        '"1e999"',
        '"NaN"',
        '" 1"',
        r'"1\n"',
        '"01"',
        '"1d"',
        '"1,5"',
    ),
]
_FUZZ_NAMES = [
    '"Contestación"',
    r'"Contestaci\u00f3n"',
    r'"a\"b\n"',
    '"tab\there"',
    r'"\x41"',
    '"null"',
    r'"\u0000"',
]
_FUZZ_TIMESTAMPS = [
    *(
        "2024-03-31T02:30:00",
        "2024-02-29T23:59:59.999999Z",
        "2024-06-01T00:00:00.5+02:00",
        "2024-06-01T23:30:00-00:45",
    ),
    *(
        "2024-06-01T00:00:00+23:59",
        "1500-03-01T00:00:00",
        "2023-02-29T00:00:00",
        "2024-13-01T00:00:00",
        "2024-06-01",
    ),
    *(
        "2024-06-01T24:00:00",
        "2024-06-01T23:59:60",
        "2024-06-01 10:00:00",
        "2024-06-01T10:00",
        "2024-06-01T10:00:00z",
    ),
    *(
        "2024-06-01T10:00:00.",
        "2024-06-01T10:00:00.1234567",
        "2024-06-01T10:00:00+0200",
        "2024-06-01T10:00:00+24:00",
    ),
    *(
        "2024-06-01T10:00:00+01:60",
        "0000-01-01T00:00:00",
        r"2024-06-01T10:00:00\n",
        "٢٠٢٤-06-01T10:00:00",
    ),
    *("0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-01:00"),
]
_FUZZ_WRAPPER_TEMPLATES = [
    *("{} x", "{}]", "{}}}", "{},", "{0}{0}", "{0},{0}"),
    *("[{}]", " \n{}\t\r", "﻿{}", "{}/**/", '{},"', "{}\0"),
]


def fuzz_payload(rng: random.Random) -> bytes:
    """Generate a message payload in which any part may be mistyped, missing, duplicated or invalid JSON."""
    raw = _fuzz_json_document(rng, {}).encode()
    return (
        rng.choice([raw.replace(b'"c', b'"\xe9', 1), raw + b"\xed\xa0\x80"])
        if rng.random() < 0.02
        else raw
    )


def fuzz_case_line(rng: random.Random) -> str:
    """Generate a case file line with the same kinds of JSON corruption as `fuzz_payload`."""
    attributes = {
        "Procedimiento": _fuzz_value(rng, '"Verbal"', _FUZZ_NAMES),
        "Juzgado": _fuzz_value(rng, '"Juzgado 9"', []),
        "FechaCreacion": _fuzz_timestamp(rng),
    }
    return _fuzz_json_document(rng, attributes)


def _fuzz_value(rng: random.Random, default: str, edge_cases: list[str]) -> str:
    return (
        default if rng.random() < 0.88 else rng.choice(edge_cases + _FUZZ_JSON_VALUES)
    )


def _fuzz_timestamp(rng: random.Random) -> str:
    return _fuzz_value(
        rng,
        f'"{_random_timestamp(rng).isoformat()}"',
        [f'"{ts}"' for ts in _FUZZ_TIMESTAMPS],
    )


def _fuzz_json_object(rng: random.Random, fields: dict[str, str]) -> str:
    pairs = [(key, value) for key, value in fields.items() if rng.random() < 0.95]
    if rng.random() < 0.1:
        key = rng.choice(list(fields))
        pairs.append(
            (
                rng.choice([key, key, key.swapcase(), key + " ", ""]),
                rng.choice(_FUZZ_JSON_VALUES),
            )
        )
        rng.shuffle(pairs)
    return "{" + ", ".join(f'"{key}": {value}' for key, value in pairs) + "}"


def _fuzz_json_document(rng: random.Random, attributes: dict[str, str]) -> str:
    def fuzz_array(field: str, default: str, edge_cases: list[str]) -> str:
        items = [
            (
                _fuzz_json_object(
                    rng,
                    {
                        field: _fuzz_value(rng, default, edge_cases),
                        "timestamp": _fuzz_timestamp(rng),
                    },
                )
                if rng.random() < 0.97
                else rng.choice(_FUZZ_JSON_VALUES)
            )
            for _ in range(rng.randrange(3))
        ]
        return _fuzz_value(rng, f"[{', '.join(items)}]", [])

    fields = {
        "Ref": _fuzz_value(rng, f'"c{rng.randrange(400):03d}"', _FUZZ_REFS),
        "Cuantia": fuzz_array(
            "importe", str(rng.randrange(100_000) / 100), _FUZZ_NUMBERS
        ),
        "Estado": fuzz_array(
            "estado", json.dumps(rng.choice(_STATE_SEQUENCE)), _FUZZ_NAMES
        ),
    }
    text = _fuzz_json_object(rng, fields | attributes)
    if rng.random() < 0.9:
        return text
    corrupted = [
        text[: rng.randrange(len(text))],
        text.replace('"', "'"),
        text[:-1] + ",}",
        "",
        rng.choice(_FUZZ_JSON_VALUES),
    ]
    return rng.choice(
        corrupted + [template.format(text) for template in _FUZZ_WRAPPER_TEMPLATES]
    )
