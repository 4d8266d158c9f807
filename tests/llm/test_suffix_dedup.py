import random

import pytest

from docketline.llm import queries
from docketline.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows, read_table_rows


def test_digests_match_brute_force(spark, corpus_dir):
    expected = brute_force.remove_duplicate_byte_spans(
        read_table_rows(corpus_dir, "documents"), 400
    )
    for row in expected:
        row |= {
            "n_spans": len(row.pop("spans")),
            "kept_sha256": brute_force.sha256(row.pop("kept")),
        }
    assert_same_rows(queries.repeated_bytes(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "length, period, max_pieces_per_key", [(20, 7, 4_000), (20, 7, 2), (11, 3, 1)]
)
def test_small_alphabet_matches_brute_force_regardless_of_sharding(
    table, length, period, max_pieces_per_key
):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aaaé\x00", k=rng.randint(0, 200))) for _ in range(80)]
    docs = made_up.make_documents(
        [*texts, *made_up.EDGE_CASE_TEXTS, "q" * length, "r" * (length + 1)]
    )
    deduped = remove_repeated_bytes(
        table("documents", docs), length, period, max_pieces_per_key
    )
    assert_same_rows(deduped, brute_force.remove_duplicate_byte_spans(docs, length))


def test_handles_null_ids_duplicate_rows_and_extra_columns(table):
    text_a, text_b, text_c = (made_up.generate_text(100, seed) for seed in range(3))
    rows = [
        (None, text_a),
        (None, text_b),
        (1, text_c),
        (1, text_c),
        (1, text_a[:420]),
        (1, None),
    ]
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    deduped = remove_repeated_bytes(
        made_up.with_clashing_columns(table("documents", docs))
    )
    assert_same_rows(deduped, brute_force.remove_duplicate_byte_spans(docs, 400))


def test_length_threshold_counts_bytes_not_words(spark, tmp_path):
    # Two synthetic 100-word passages: the 399-byte one is kept and the 400-byte one is removed.
    short, long = (
        " ".join(f"{letter}{n:02}" for n in range(100)) + end
        for letter, end in (("a", ""), ("b", "."))
    )
    texts = [f"({short})", f"[{short}]", f"({long})", f"[{long}]"]
    expected_values = [
        (401, 0, 0, texts[0]),
        (401, 0, 0, texts[1]),
        (402, 400, 1, "()"),
        (402, 400, 1, "[]"),
    ]
    expected = [
        {
            "doc_id": n,
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "n_spans": n_spans,
            "kept_sha256": brute_force.sha256(text),
        }
        for n, (n_bytes, n_removed, n_spans, text) in enumerate(expected_values)
    ]
    data_dir = made_up.write_tables(
        tmp_path, {"documents": made_up.make_documents(texts)}
    )
    assert_same_rows(queries.repeated_bytes(spark, data_dir), expected)
