import math
from itertools import accumulate

import pytest

from docketline.llm import queries
from docketline.llm.embeddings import crowds
from docketline.llm.embeddings.dedup import near_duplicate_embeddings
from docketline.llm.embeddings.descent import NNDescentConfig, run_nn_descent
from docketline.llm.embeddings.points import distinct_points
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows, rows_of, read_table_rows


def make_embeddings(clusters: list[list]) -> list[dict]:
    vectors = [vector for cluster in clusters for vector in cluster]
    return [
        {"vec_id": vec_id, "embedding": vector, "label": 0}
        for vec_id, vector in enumerate(vectors)
    ]


def test_groups_match_brute_force(spark, corpus_dir):
    expected = brute_force.embedding_groups(read_table_rows(corpus_dir, "embeddings"))
    expected = [
        row | {"kept": row["vec_id"] == row["component_id"], "audited_recall": 1.0}
        for row in expected
    ]
    assert_same_rows(queries.embedding_duplicates(spark, corpus_dir), expected)


def test_recall_is_high_near_threshold_and_dense_cluster_counts_are_exact(
    monkeypatch, table
):
    monkeypatch.setattr(crowds, "TILE_POINTS", 64)
    pairs = [made_up.generate_vector_cluster(2, 0.13, seed) for seed in range(1_500)]
    large = made_up.generate_vector_cluster(1_000, 0.1, 9_001)
    small = made_up.generate_vector_cluster(20, 0.1, 9_002)
    vectors = table("embeddings", make_embeddings([large, small, *pairs]))
    groups = near_duplicate_embeddings(vectors)
    actual = rows_of(groups.rows.sort("vec_id"))
    expected = brute_force.embedding_groups(rows_of(vectors.sort("vec_id")))
    recalls = [
        row["n_links"] / ref_row["n_links"]
        for row, ref_row in zip(actual, expected)
        if ref_row["n_links"]
    ]
    assert all(
        row["n_links"] <= ref_row["n_links"] for row, ref_row in zip(actual, expected)
    )
    assert actual[:1_020] == expected[:1_020]
    assert sum(recalls) / len(recalls) >= 0.98
    assert groups.recall == pytest.approx(sum(recalls) / len(recalls), abs=0.01)


def test_scalar_multiples_exceeding_pool_size_form_one_component(table):
    size = 4 * NNDescentConfig().pool_size
    groups = near_duplicate_embeddings(
        table("embeddings", make_embeddings([[[n, 2 * n] for n in range(1, size + 1)]]))
    )
    assert groups.rows.select("n_links", "component_id").distinct().collect() == [
        (size - 1, 0)
    ]


def test_bridge_edge_merges_dense_clusters_with_truncated_edge_lists(table):
    step, gap = 1e-3, math.acos(0.98) - 5e-4
    angles = [*(-i * step for i in range(150)), *(gap + i * step for i in range(150))]
    vectors = table(
        "embeddings",
        make_embeddings([[[math.cos(angle), math.sin(angle)] for angle in angles]]),
    )
    graph, _ = run_nn_descent(
        distinct_points(vectors), 0.98, NNDescentConfig(projections=1, max_passes=0)
    )
    assert graph.links.count() < 2 * NNDescentConfig().pool_size * len(angles)

    expected = brute_force.embedding_groups(rows_of(vectors))
    assert sorted(row["n_links"] for row in expected) == [149] * 298 + [150] * 2
    assert_same_rows(near_duplicate_embeddings(vectors).rows, expected)


def test_finds_outgoing_cluster_edges_missing_from_candidate_pools(monkeypatch, table):
    monkeypatch.setattr(crowds, "TILE_POINTS", 64)
    step, gap = 1e-3, math.acos(0.98) - 5e-4
    # Four dense clusters, then two single vectors, chained along an arc by one edge each. The last is duplicated.
    angles = list(accumulate([*[gap, *[step] * 59] * 4, gap, gap, 0]))
    vectors = table(
        "embeddings",
        make_embeddings([[[math.cos(angle), math.sin(angle)] for angle in angles]]),
    )
    config = NNDescentConfig(pool_size=4, projections=1, max_passes=0)
    groups = near_duplicate_embeddings(vectors, descent=config)
    expected = brute_force.embedding_groups(rows_of(vectors))
    assert {row["component_id"] for row in expected} == {0}
    assert_same_rows(groups.rows, expected)
    assert groups.recall == 1.0


def test_audit_warns_on_low_recall_and_more_passes_improve_recall(table):
    vectors = table(
        "embeddings",
        make_embeddings(
            [made_up.generate_vector_cluster(2, 0.12, seed) for seed in range(1_000)]
        ),
    )

    def measure_recall(max_passes: int) -> float:
        with pytest.warns(UserWarning, match="audited recall"):
            config = NNDescentConfig(
                neighbours=2, pool_size=3, projections=1, max_passes=max_passes
            )
            return near_duplicate_embeddings(vectors, descent=config).recall

    assert measure_recall(0) + 0.2 < measure_recall(2)


def test_finds_rare_pairs_when_first_audit_block_shows_no_misses(table):
    clusters = [
        made_up.generate_vector_cluster(2 if seed < 6 else 1, 0.12, seed)
        for seed in range(300)
    ]
    vectors = table("embeddings", make_embeddings(clusters))
    config = NNDescentConfig(neighbours=2, pool_size=3, projections=1, audit_size=24)
    groups = near_duplicate_embeddings(vectors, descent=config)
    assert_same_rows(groups.rows, brute_force.embedding_groups(rows_of(vectors)))
    assert groups.recall == 1.0


def test_refines_distant_neighbours_until_convergence_after_audit_passes(table):
    points = distinct_points(
        table(
            "embeddings",
            make_embeddings(
                [made_up.generate_vector_cluster(1, 0.1, seed) for seed in range(500)]
            ),
        )
    )

    def sum_similarities(**overrides) -> float:
        graph, _ = run_nn_descent(
            points, 0.98, NNDescentConfig(pool_size=10, projections=2, **overrides)
        )
        return sum(
            neighbour["similarity"]
            for row in graph.lists.collect()
            for neighbour in row["runners_up"]
        )

    assert sum_similarities(max_passes=1) * 1.005 < sum_similarities()


def test_handles_null_ids_duplicate_rows_and_extra_columns(table):
    rows = [
        (None, [1, 0]),
        (4, [1, 0]),
        (4, [1, 0]),
        (7, [1, 0.01]),
        (None, [0, 1]),
        (4, [-1, 0]),
    ]
    vectors = table(
        "embeddings",
        [
            {"vec_id": vec_id, "embedding": vector, "label": 0}
            for vec_id, vector in rows
        ],
    )
    actual = (
        near_duplicate_embeddings(made_up.with_clashing_columns(vectors))
        .rows.sort("vec_id", "n_links")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (None, 0, None),
        (None, 3, 4),
        (4, 0, 4),
        (4, 3, 4),
        (4, 3, 4),
        (7, 3, 4),
    ]
