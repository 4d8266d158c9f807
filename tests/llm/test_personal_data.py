"""Tests for PII detection and masking. All names, addresses, numbers and keys are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from docketline.llm import queries
from docketline.llm.pii.detection import find_personal_data, mask_personal_data
from docketline.llm.pii.label_model import SpanClassifier
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows, rows_of, read_table_rows

MASKING_CASES = {
    "😀é write to jo.77@mail.example.com.": "😀é write to [EMAIL].",
    "from 10.0.0.1, not 10.0.0.256": "from [IP], not 10.0.0.256",
    "pay 4111-1111-1111-1111 or call +1 (202) 555-0143!": "pay [CARD] or call [PHONE]!",
    "1.2.3.4@example.com": "[EMAIL][IP]",
    "mail jo [at] example [dot] com today": "mail [EMAIL] today",
    "phone: (202) 555-0188": "phone: [PHONE]",
    "the SSN is 219-09-9999": "the SSN is [SSN]",
    "IBAN GB82 WEST 1234 5698 7654 32 ok": "IBAN [IBAN] ok",
    'token = "00ab12cd34ef56ab78cd90ef12ab34cd"': 'token = "[SECRET]"',
    "she lives at 12 Mill Brook Road, alone": "she lives at [ADDRESS], alone",
    "a letter from María García and Dr. Quill Farrow": "a letter from [NAME] and Dr. [NAME]",
}
NON_PII_TEXTS = [
    "order 9541066823582205 has shipped",
    "commit 00ab12cd34ef56ab78cd90ef12ab34cd is out",
    "ask John Doe, or fly to New York",
    "invoice 202.555.0188 and part 000-12-3456",
]


def get_certain_spans(spans: list[dict]) -> list[tuple]:
    return [
        (span["kind"], span["start"], span["end"])
        for span in spans
        if span["is_certain"]
    ]


def test_high_confidence_spans_match_reference_patterns(spark, corpus_dir):
    rows_by_id = {
        row["doc_id"]: row for row in rows_of(queries.personal_data(spark, corpus_dir))
    }
    docs = read_table_rows(corpus_dir, "documents")
    assert len(rows_by_id) == len(docs)
    for doc in docs:
        row, spans = rows_by_id[doc["doc_id"]], brute_force.find_high_confidence_spans(
            doc["text"]
        )
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row["base_sha256"] == brute_force.sha256(",".join(expected))
        assert [
            span for span in row["spans"].split(",") if span in expected
        ] == expected
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_spans_in_fuzzed_texts_match_reference_patterns(documents):
    rng = random.Random(0)
    alphabets = [
        "0012559....",
        "0123456789 -",
        "+0123456 ().-",
        "ab1._@@.-é😀",
        "0123456789.. -+@a\n",
    ]
    texts = ["".join(rng.choices(alphabet, k=80)) for alphabet in alphabets * 300]
    actual = rows_of(find_personal_data(documents(texts)).sort("doc_id"))
    assert [get_certain_spans(row["spans"]) for row in actual] == [
        brute_force.find_high_confidence_spans(text) for text in texts
    ]


def test_handles_long_character_runs_and_many_spans(documents):
    runs = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "+1" + "(" * 300_000,
        "a@b" + ".c" * 150_000,
    ]
    masked = mask_personal_data(documents([*runs, "é a@b.c" * 20_000])).sort("doc_id")
    assert [row["text"] for row in rows_of(masked)] == [
        *runs[:-1],
        "[EMAIL]",
        "é [EMAIL]" * 20_000,
    ]


def test_classifier_adds_spans_without_false_positives(documents):
    masked = mask_personal_data(
        documents([*MASKING_CASES, *NON_PII_TEXTS, *made_up.EDGE_CASE_TEXTS])
    ).sort("doc_id")
    assert [row["text"] for row in rows_of(masked)] == [
        *MASKING_CASES.values(),
        *NON_PII_TEXTS,
        *made_up.EDGE_CASE_TEXTS,
    ]


def test_label_model_estimates_reliabilities_from_vote_agreement(spark):
    rng = random.Random(0)
    reliabilities = {"sharp": 0.95, "fair": 0.8, "weak": 0.65, "guessing": 0.5}
    true_labels = rng.choices([1, -1], k=5_000)
    rows = [
        (
            "name",
            False,
            [
                label if rng.random() < prob else -label
                for prob in reliabilities.values()
            ],
            [0],
            label > 0,
        )
        for label in true_labels
    ]
    vote_fields = ", ".join(f"{name}: INT" for name in reliabilities)
    schema = f"kind STRING, is_certain BOOLEAN, votes STRUCT<{vote_fields}>, traits STRUCT<odd: INT>, truth BOOLEAN"
    candidates = spark.createDataFrame(rows, schema)
    classifier = SpanClassifier.fit(candidates)
    assert classifier.reliabilities["name"] == pytest.approx(reliabilities, abs=0.04)
    is_accepted = classifier.probability(F.struct(*candidates.columns)) > 0.5
    assert candidates.filter(is_accepted == candidates["truth"]).count() > 0.93 * len(
        rows
    )


def test_handles_null_ids_duplicate_rows_and_extra_columns(table):
    def make_docs(texts: list) -> object:
        rows = [
            {"doc_id": doc_id, "text": text}
            for doc_id in (None, 1, 1)
            for text in texts
        ]
        return made_up.with_clashing_columns(table("documents", rows))

    masked = mask_personal_data(make_docs(["a@b.c and d@e.f", "x 1.2.3.4", None]))
    assert_same_rows(masked, make_docs(["[EMAIL] and [EMAIL]", "x [IP]", None]))
