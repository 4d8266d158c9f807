from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from docketline.llm import queries
from docketline.llm.mixing import MAX_BROADCAST_BYTES, MixConfig, plan_mix, build_mix
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows, rows_of, read_table_rows


def test_sources_reach_brute_force_allocation_targets(spark, corpus_dir):
    docs = {doc["doc_id"]: doc for doc in read_table_rows(corpus_dir, "documents")}
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc in docs.values():
        source_sizes[doc["source"]] += len(brute_force.split_words(doc["text"]))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = brute_force.allocate_source_targets(
        source_sizes, weights, Fraction(3, 2), max_epochs=2
    )

    rows = rows_of(queries.source_mix(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(docs)
    for row in rows:
        source, size = docs[row["doc_id"]]["source"], len(
            brute_force.split_words(docs[row["doc_id"]]["text"])
        )
        assert (row["size"], row["source_size"]) == (size, source_sizes[source])
        assert row["target"] == pytest.approx(float(targets[source]), rel=1e-12)
        assert row["taken"] in (0, size, 2 * size)
        sampled_sizes[source] += row["taken"]
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    assert all(
        abs(sampled_sizes[source] - target) <= (max_doc_sizes[source] + 1) / 2
        for source, target in targets.items()
    )


def test_meets_budget_exactly_where_greedy_selection_fails(documents):
    plan = plan_mix(
        documents(["w " * size for size in (60, 50, 50, 40)]),
        MixConfig({"web": 1}, volume=0.45),
    )
    assert sorted(row["size"] for row in rows_of(plan) if row["copies"]) == [40, 50]


def test_sampling_depends_on_seed_but_not_partitioning(table):
    docs = table(
        "documents",
        made_up.make_documents(["a b c"] * 3_000, ("hot", "hot", "cold", "unwanted")),
    )
    config = MixConfig({"hot": 1, "cold": 2}, volume=0.6, max_epochs=2)
    plan = rows_of(plan_mix(docs, config))
    copies = Counter(row["source"] for row in plan for _ in range(row["copies"]))
    assert copies == {"hot": 600, "cold": 1_200}
    assert_same_rows(plan_mix(docs.repartition(5), config), plan)
    assert rows_of(
        plan_mix(docs, MixConfig(config.weights, 0.6, 2, seed=1)).sort("doc_id")
    ) != sorted(plan, key=lambda row: row["doc_id"])


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_mix_matches_plan_with_and_without_broadcast_cutoffs(
    table, max_broadcast_bytes
):
    rows = made_up.make_documents(
        ["w " * (i % 4) for i in range(6_000)], ("hot", "hot", None, "cold", "unwanted")
    )
    docs = table(
        "documents",
        [
            *rows,
            *rows[:40],
            *({"text": f"no id {n}", "source": "hot"} for n in range(30)),
        ],
    )
    config = MixConfig({"hot": 1, "cold": 2, None: 1}, volume=0.7, max_epochs=2)
    plan = rows_of(plan_mix(docs, config))
    mix = rows_of(build_mix(docs, config, None, max_broadcast_bytes))
    planned_counts = Counter(
        (row["doc_id"], row["size"]) for row in plan for _ in range(row["copies"])
    )
    assert (
        Counter((row["doc_id"], len(row["text"].split())) for row in mix)
        == planned_counts
    )


def test_handles_null_ids_duplicate_rows_and_extra_columns(table):
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id in (None, None, 1, 1)
        for text in ("a b", None)
    ]
    docs = made_up.with_clashing_columns(table("documents", rows)).withColumn(
        "copy", F.lit("replaced")
    )
    mix = build_mix(docs, MixConfig({None: 1}, volume=1.75, max_epochs=2))
    assert mix.columns == docs.columns
    assert sorted((row["text"], row["copy"]) for row in rows_of(mix)) == [
        ("a b", n) for n in (1, 1, 2, 2, 3, 3, 4)
    ]


def test_duplicate_text_is_sampled_independently_per_source(table):
    docs = table(
        "documents",
        [{"text": "a b", "source": source} for source in ("books", "web", None)],
    )
    mix = build_mix(docs, MixConfig({"books": 2, "web": 1}, volume=1.0, max_epochs=2))
    assert sorted((row["source"], row["copy"]) for row in rows_of(mix)) == [
        ("books", 1),
        ("books", 2),
        ("web", 1),
    ]


@pytest.mark.parametrize(
    "languages", [("de", "en", "fr"), ("fr", "de", "en"), ("en", "fr", "de")]
)
def test_tie_breaking_on_extra_columns_is_independent_of_row_order(table, languages):
    docs = table(
        "documents", [{"doc_id": 1, "text": "a b", "lang": lang} for lang in languages]
    )
    mix = build_mix(
        docs.withColumn("tags", F.create_map("lang", "doc_id")), MixConfig({None: 1})
    )
    assert [row["lang"] for row in rows_of(mix)] == ["de"] * 3
