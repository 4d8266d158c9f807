"""Declared table schemas. All timestamps are UTC and stored without a time zone."""

AMOUNTS = "ARRAY<STRUCT<importe: DOUBLE, ts: TIMESTAMP_NTZ>>"
STATES = "ARRAY<STRUCT<estado: STRING, ts: TIMESTAMP_NTZ>>"

MESSAGES = (
    "message_id BIGINT, publish_time TIMESTAMP_NTZ, content_type STRING, payload BINARY"
)
QUARANTINE = f"{MESSAGES}, reason STRING"
RECOVERIES = (
    "message_id BIGINT, publish_time TIMESTAMP_NTZ, first_reason STRING, final_reason STRING, "
    f"case_ref STRING, cuantia {AMOUNTS}, estado {STATES}"
)
OUTBOX = "case_ref STRING, ingestion_timestamp TIMESTAMP_NTZ, content_type STRING, payload BINARY"

UPDATES = f"case_ref STRING, cuantia {AMOUNTS}, estado {STATES}, ingestion_timestamp TIMESTAMP_NTZ"
# Staging also records each update's source message; these columns are null for rows adopted from existing data.
STAGING = f"{UPDATES}, message_id BIGINT, publish_time TIMESTAMP_NTZ"
ROUTED = f"{STAGING}, status STRING, procedimiento STRING, juzgado STRING"

MASTER = (
    "case_ref STRING, procedimiento STRING, juzgado STRING, "
    f"cuantia {AMOUNTS}, estado {STATES}, fecha_creacion TIMESTAMP_NTZ"
)
MASTER_COLUMNS = (
    "case_ref",
    "procedimiento",
    "juzgado",
    "cuantia",
    "estado",
    "fecha_creacion",
)

LOAD_LINES = "line_id BIGINT, line_text STRING"
REFUSED_LINES = f"{LOAD_LINES}, error STRING"

TRANSITIONS = "rule_id BIGINT, procedimiento STRING, from_state STRING, to_state STRING, prob DOUBLE"
MERGE_RUNS = "run_id BIGINT, started_at TIMESTAMP_NTZ, outcome STRING"
MERGE_AUDIT = (
    "run_id STRING, case_ref STRING, states_added BIGINT, amounts_added BIGINT, "
    "repeats_removed BIGINT, estado_before STRING, estado_after STRING"
)
