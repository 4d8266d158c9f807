import random

import pytest

from docketline.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    benchmark_overlap,
    drop_contaminated,
)
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows, configured, rows_of


@pytest.mark.parametrize(
    "item_lengths, gram, max_broadcast_bytes",
    [
        (range(10, 30), 5, MAX_BROADCAST_BYTES),
        (range(3, 14), 5, 0),
        ((1, 8, 12), 2, 0),
        (range(8, 14), 10, 0),
    ],
)
def test_small_vocabulary_overlap_matches_brute_force(
    spark, table, item_lengths, gram, max_broadcast_bytes
):
    rng = random.Random(gram)

    def random_text(n_words: int) -> str:
        return "".join(
            word + rng.choice([" ", "_", ", "])
            for word in rng.choices("aAAAÉé", k=n_words)
        )

    docs = made_up.make_documents([random_text(rng.randint(0, 80)) for _ in range(120)])
    items = [
        {"item_id": item_id, "text": random_text(length)}
        for item_id, length in enumerate(item_lengths)
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = benchmark_overlap(
            table("documents", docs),
            table("benchmark", items),
            10,
            gram,
            max_broadcast_bytes,
        )
        assert_same_rows(result, brute_force.benchmark_overlap(docs, items, 10))


def test_detects_every_full_window_and_ignores_shorter_overlaps(documents, table):
    item_words = [f"w{i}" for i in range(40)]
    texts = [
        f"x {' '.join(item_words[start : start + length])} y"
        for length in (10, 9)
        for start in range(31)
    ]
    result = benchmark_overlap(
        documents(texts),
        table("benchmark", [{"item_id": 1, "text": " ".join(item_words)}]),
    )
    assert [row["spans"] for row in rows_of(result.sort("doc_id"))] == [
        [{"start": 1, "end": 11}]
    ] * 31 + [[]] * 31


def test_handles_null_ids_duplicate_rows_and_extra_columns(table):
    leaked = made_up.generate_text(20, 1)
    clean = made_up.generate_text(20, 2)
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id in (None, 1, 1)
        for text in (leaked, clean, None)
    ]
    items = [{"item_id": item_id, "text": leaked} for item_id in (None, 4, 4)]
    docs, benchmark = map(
        made_up.with_clashing_columns,
        (table("documents", rows), table("benchmark", items)),
    )
    assert_same_rows(
        benchmark_overlap(docs, benchmark),
        brute_force.benchmark_overlap(rows, items, 10),
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark),
        docs.filter(~docs["text"].eqNullSafe(leaked)),
    )


def test_scales_to_half_million_word_document(documents, table):
    item = "one two three four five six seven eight nine ten"
    filler = made_up.generate_text(250_000, 1)
    result = benchmark_overlap(
        documents([f"{filler} {item} {filler}"]), table("benchmark", [{"text": item}])
    )
    assert [row["spans"] for row in rows_of(result)] == [
        [{"start": 250_000, "end": 250_010}]
    ]


def test_detects_windows_across_block_boundaries(documents, table):
    item = "one two three four five six seven eight nine ten"
    offsets = range(985, 1_005)
    result = benchmark_overlap(
        documents(["x " * n + item for n in offsets]),
        table("benchmark", [{"text": item}]),
    )
    assert [row["spans"] for row in rows_of(result.sort("doc_id"))] == [
        [{"start": n, "end": n + 10}] for n in offsets
    ]
