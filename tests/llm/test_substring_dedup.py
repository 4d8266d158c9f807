import random

import pytest

from docketline.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows, rows_of


@pytest.mark.parametrize("window, period", [(7, 7), (9, 3), (16, 13)])
def test_two_word_vocabulary_matches_brute_force(table, window, period):
    rng = random.Random(window)
    docs = made_up.make_documents(
        [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(150)]
    )
    deduped = remove_repeated_passages(table("documents", docs), window, period)
    assert_same_rows(deduped, brute_force.remove_duplicate_passages(docs, window))


def test_removes_full_windows_at_any_offset_and_keeps_shorter_matches(documents):
    passage = [f"w{i}" for i in range(50)]
    texts = [
        " ".join([*[f"x{offset}"] * offset, *passage[: 50 - offset % 2], f"y{offset}"])
        for offset in range(64)
    ]
    rows = rows_of(remove_repeated_passages(documents(texts)).sort("doc_id"))
    assert [row["n_removed"] for row in rows] == [0, 0, *[50, 0] * 31]
    assert (
        rows[2]["spans"] == [{"start": 2, "end": 52}] and rows[2]["text"] == "x2 x2 y2"
    )


def test_handles_null_ids_duplicate_rows_and_extra_columns(table):
    text = made_up.generate_text(60, 1)
    docs = table(
        "documents",
        [{"doc_id": doc_id, "text": text} for doc_id in (None, -3, -3, 2, 2)],
    )
    rows = rows_of(
        remove_repeated_passages(made_up.with_clashing_columns(docs)).sort("doc_id")
    )
    assert [(row["doc_id"], row["n_removed"]) for row in rows] == [
        (None, 0),
        (-3, 0),
        (-3, 0),
        (2, 60),
        (2, 60),
    ]


def test_removes_spans_per_text_when_doc_ids_collide(table):
    text = made_up.generate_text(60, 1)
    rows = [(1, text), (2, f"first {text}"), (2, "only three words"), (2, None)]
    deduped = remove_repeated_passages(
        table("documents", [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    )
    assert sorted(row["text"] for row in rows_of(deduped.filter("doc_id = 2"))) == [
        "",
        "first",
        "only three words",
    ]


def test_skewed_doc_ids_match_brute_force(table):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 30))) for _ in range(80)]
    docs = [
        {"doc_id": rng.choice([3, 3, rng.randrange(40)]), "text": rng.choice(texts)}
        for _ in range(200)
    ]
    deduped = remove_repeated_passages(table("documents", docs), window=11, period=7)
    assert_same_rows(deduped, brute_force.remove_duplicate_passages(docs, 11))
