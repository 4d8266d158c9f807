import itertools
import random

import numpy as np
import pytest

from docketline.llm import queries
from docketline.llm.components import connected_components
from docketline.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows, configured, rows_of, read_table_rows


def test_groups_match_brute_force(spark, corpus_dir):
    expected = brute_force.simhash_groups(read_table_rows(corpus_dir, "documents"))
    assert_same_rows(queries.simhash_groups(spark, corpus_dir), expected)


def test_fingerprints_use_configured_shingle_length(documents):
    texts = [*made_up.EDGE_CASE_TEXTS, made_up.generate_text(50, 1)]
    rows = (
        documents(texts)
        .select("doc_id", simhash("text", shingle_words=5))
        .sort("doc_id")
        .collect()
    )
    assert [fingerprint % 2**64 for _, fingerprint in rows] == [
        brute_force.compute_simhash(text, 5) for text in texts
    ]


@pytest.mark.parametrize("max_distance", range(5))
def test_finds_each_pair_within_hamming_distance_once(spark, max_distance):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bits = [0, 1, 10, 11, 20, 31, 32, 40, 62, 63]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        for centre in centres * 150
    }
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    pairs = find_near_duplicate_pairs(
        spark.createDataFrame(zip(signed), "fingerprint BIGINT"), max_distance
    ).collect()
    expected = [
        pair
        for pair in itertools.combinations(signed, 2)
        if _hamming_distance(*pair) <= max_distance
    ]
    assert sorted(map(tuple, pairs)) == sorted(expected)


def test_connected_components_merges_path_and_star_graphs_across_partitions(spark):
    path_nodes = random.Random(0).sample(range(-500, 500), 1_000)
    edges = [
        *itertools.pairwise(path_nodes),
        *((9_000, leaf) for leaf in range(1_000, 3_000)),
        (7_000, 7_000),
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components = connected_components(
            spark.createDataFrame(edges, "a BIGINT, b BIGINT").repartition(8)
        ).collect()
    expected = dict.fromkeys(range(-499, 500), -500) | dict.fromkeys(
        [*range(1_001, 3_000), 9_000], 1_000
    )
    assert sorted(map(tuple, components)) == list(expected.items())


def test_handles_null_ids_duplicate_rows_and_extra_columns(table):
    text_a, text_b, text_c = (made_up.generate_text(100, seed) for seed in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (9, text_a.upper()),
        (5, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs = made_up.with_clashing_columns(
        table("documents", [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    )
    groups = [
        (row["doc_id"], row["component_id"])
        for row in rows_of(near_duplicate_groups(docs))
    ]
    assert sorted(groups, key=str) == [
        (5, 5),
        (5, 5),
        (5, 5),
        (9, 9),
        (None, 5),
        (None, None),
        (None, None),
    ]

    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    actual = [(row["doc_id"], row["text"]) for row in rows_of(deduped)]
    assert sorted(actual, key=str) == sorted(
        [(5, text_a), (9, text_a.upper()), (5, text_b), (None, text_c)], key=str
    )


def _hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()
