"""NN-descent: approximate nearest-neighbour graph construction by comparing neighbours of neighbours.

Based on Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic similarity
measures" (2011). Each point keeps a list of its nearest neighbours found so far. In each pass, a sample of a
point's neighbours and reverse neighbours forms a small candidate *pool*, whose members are compared pairwise
to update their lists. The initial pools are larger blocks of points sorted by random-projection signatures.

A *link* is a neighbour at or above the similarity threshold. A list that fills up with links doubles its
capacity, so links are never evicted. Each pass explores the listed neighbours regardless of distance, and
passes continue until the lists converge and recall, measured against an exact search for a sample of the
points, meets its target. While recall is below target, each pass also adds new random projections.

A vector is shuffled once per pool it belongs to, which costs far more than the comparisons within the pool.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketline.functions.columns import integer_divide
from docketline.llm.components import find_component_roots
from docketline.llm.embeddings.audit import sample_ground_truth, mean_recall
from docketline.llm.embeddings.points import iter_normalized_blocks
from docketline.llm.kernels.chunks import group_aligned_chunks
from docketline.llm.ranks import with_rank
from docketline.llm.workers import Batches, Columns, map_batches
from docketline.operators.joins import lookup
from docketline.sources.scratch import materialize

_ROWS_PER_CHUNK = 2_048
_COSINE_SENTINEL = -2.0
_VECTOR_COLUMNS = ("point", "group", "vector", "norm")


@dataclass(frozen=True)
class NNDescentConfig:
    neighbours: int = 8
    """Initial capacity of each neighbour list."""
    pool_size: int = 24
    """Maximum size of a neighbour pool. Projection pools use the square of this value."""
    projections: int = 4
    audit_size: int = 2_048
    """Number of points per exact-search batch. Only their vectors are broadcast."""
    target_recall: float = 0.99
    min_gain: float = 0.01
    """Keep iterating while more than this fraction of the links, or of the below-threshold neighbours, is new."""
    max_passes: int | None = None
    """Optional limit on passes. By default, runs until the lists converge and recall meets its target."""
    seed: int = 0
    audit_evidence: int = 300
    """Linked, non-dense points required in the audit sample. 300 detect a 1% recall loss with 95% probability."""


@dataclass(frozen=True)
class NeighbourGraph:
    links: DataFrame
    """Edge list of ``point`` and ``other``, with each link in both directions."""
    lists: DataFrame
    """Per ``point``: ``n_links``, ``runners_up`` (below-threshold neighbours) and ``floor`` (similarity cutoff)."""


def run_nn_descent(
    points: DataFrame, threshold: float, descent: NNDescentConfig
) -> tuple[NeighbourGraph, DataFrame]:
    """Run NN-descent and return the neighbour graph and the ground-truth sample used to measure recall."""
    ground_truth = sample_ground_truth(
        points,
        threshold,
        descent.audit_size,
        descent.audit_evidence,
        descent.pool_size,
        descent.seed,
    )
    iteration = 0
    pools = _build_projection_pools(points, descent, iteration).withColumn(
        "floor", F.lit(_COSINE_SENTINEL)
    )
    edges, graph = _keep_nearest(_compare(points, pools, threshold, descent), descent)
    n_links, _, recall = _measure_convergence(graph, ground_truth, descent)
    while descent.max_passes is None or iteration < descent.max_passes:
        iteration += 1
        pools = _build_neighbour_pools(graph, descent, iteration)
        if recall < descent.target_recall:
            pools = pools.union(_build_projection_pools(points, descent, iteration))
        pools = lookup(pools, graph.lists.select("point", "floor"), ["point"]).fillna(
            _COSINE_SENTINEL, "floor"
        )
        prev_edges = edges.withColumn("is_new", F.lit(False))
        edges, graph = _keep_nearest(
            prev_edges.union(_compare(points, materialize(pools), threshold, descent)),
            descent,
        )
        prev_n_links, (n_links, update_rate, recall) = n_links, _measure_convergence(
            graph, ground_truth, descent
        )
        has_converged = (
            update_rate <= descent.min_gain
            and n_links - prev_n_links <= descent.min_gain * n_links
        )
        if has_converged and recall >= descent.target_recall:
            break
    return graph, ground_truth


def _build_projection_pools(
    points: DataFrame, descent: NNDescentConfig, iteration: int
) -> DataFrame:
    """For each projection, sort the points by a 64-bit random-hyperplane signature and split them into pools."""
    compute_signatures = partial(
        _compute_signatures,
        seed=(descent.seed, iteration),
        projections=descent.projections,
    )
    schema = "projection BIGINT, group BIGINT, signature BIGINT, point BIGINT"
    # Break ties differently each time, or points with equal signatures would always form the same pools.
    sort_keys = (
        "projection",
        "group",
        "signature",
        F.xxhash64(F.lit(iteration), "projection", "point"),
        "point",
    )
    ranked = with_rank(
        map_batches(points.select(*_VECTOR_COLUMNS), compute_signatures, schema),
        *sort_keys,
    )
    # Negative ids avoid collisions with neighbour pools, which use point ids. Each projection starts a new pool.
    return ranked.select(
        (
            -1 - F.col("projection") - integer_divide("rank", descent.pool_size**2)
        ).alias("pool"),
        "point",
    )


def _build_neighbour_pools(
    graph: NeighbourGraph, descent: NNDescentConfig, iteration: int
) -> DataFrame:
    """Build one pool per point from a new sample of its neighbours and reverse neighbours."""
    non_links = graph.lists.select("point", F.inline("runners_up"))
    edges = graph.links.union(non_links.select("point", "other"))
    both_directions = F.arrays_zip(
        F.array("point", "other").alias("pool"),
        F.array("other", "point").alias("point"),
    )
    sample_window = Window.partitionBy("pool").orderBy(
        F.xxhash64(F.lit(descent.seed), F.lit(iteration), "pool", "point")
    )
    members = edges.select(F.inline(both_directions)).withColumn(
        "rank", F.dense_rank().over(sample_window)
    )
    return (
        members.filter(F.col("rank") <= descent.pool_size)
        .select("pool", "point")
        .distinct()
    )


def _compare(
    points: DataFrame, pools: DataFrame, threshold: float, descent: NNDescentConfig
) -> DataFrame:
    """Return (``point``, ``other``) pairs within each pool that are links or exceed the point's ``floor``.

    ``is_link`` is computed in double precision. ``similarity`` is only used for ranking, so a float is enough.
    """
    members = lookup(pools, points.select(*_VECTOR_COLUMNS), ["point"], "inner")
    local_join = partial(_local_joins, threshold=threshold, descent=descent)
    schema = "point BIGINT, other BIGINT, is_link BOOLEAN, similarity FLOAT"
    # Edge pruning in dense pools depends on row order, which must be deterministic across task retries.
    candidates = map_batches(
        members.repartition("pool").sortWithinPartitions("pool", "group", "point"),
        local_join,
        schema,
    )
    return candidates.withColumn("is_new", F.lit(True))


def _keep_nearest(
    candidates: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, NeighbourGraph]:
    """Materialize all links and each point's nearest below-threshold neighbours, and build the neighbour lists."""
    is_link = F.col("is_link")
    # Each link gets its own window partition, so none is dropped and high-degree points do not cause skew.
    partitioned = candidates.withColumn(
        "link", F.when(is_link, F.col("other"))
    ).repartition("point", "link")
    similarity_window = Window.partitionBy("point", "link").orderBy(
        F.desc("similarity"), "other"
    )
    deduplicated = partitioned.groupBy("point", "link", "other", "is_link").agg(
        F.max("similarity").alias("similarity"), F.every("is_new").alias("is_new")
    )
    ranked = deduplicated.withColumn("rank", F.row_number().over(similarity_window))
    edges = materialize(
        ranked.filter(F.col("rank") <= descent.neighbours).select(*candidates.columns)
    )

    non_links = F.sort_array(
        F.collect_list(F.when(~is_link, F.struct("similarity", "other", "is_new"))),
        asc=False,
    )
    lists = edges.groupBy("point").agg(
        F.count_if(is_link).alias("n_links"), non_links.alias("runners_up")
    )
    doublings = F.greatest(
        F.lit(0), F.ceil(F.log2((F.col("n_links") + 1) / descent.neighbours))
    )
    capacity = descent.neighbours * F.pow(2, doublings)
    free_slots = F.least(capacity - F.col("n_links"), F.lit(descent.neighbours)).cast(
        "int"
    )
    lists = lists.select(
        "point",
        "n_links",
        F.slice("runners_up", 1, free_slots).alias("runners_up"),
        F.get("runners_up.similarity", free_slots - 1).alias("floor"),
    )
    return edges, NeighbourGraph(
        edges.filter(is_link).select("point", "other"), materialize(lists)
    )


def _measure_convergence(
    graph: NeighbourGraph, ground_truth: DataFrame, descent: NNDescentConfig
) -> tuple[int, float, float]:
    """Return the link count, the fraction of below-threshold neighbours that are new, and the recall.

    Link counts are capped at ``pool_size`` per point, since the exact search in ``crowds`` then finds all the rest.
    """
    found_links, true_links = (
        F.least(F.zeroifnull(name), F.lit(descent.pool_size))
        for name in ("n_links", "true_links")
    )
    new_neighbours = F.filter("runners_up", lambda neighbour: neighbour["is_new"])
    update_rate = F.try_divide(
        F.sum(F.array_size(new_neighbours)), F.sum(F.array_size("runners_up"))
    )
    metrics = (
        F.zeroifnull(F.sum(found_links)),
        F.zeroifnull(update_rate),
        mean_recall(F.try_divide(found_links, true_links)),
    )
    return tuple(graph.lists.join(ground_truth, "point", "full").agg(*metrics).first())


def _compute_signatures(
    batches: Batches, seed: tuple[int, int], projections: int
) -> Iterator[Columns]:
    hyperplanes = {}
    for batch in batches:
        batch, sign_bits = batch.sort_by("group"), []
        for _, unit_vectors in iter_normalized_blocks(batch, ["group"]):
            if (dimension := unit_vectors.shape[1]) not in hyperplanes:
                hyperplanes[dimension] = np.random.default_rng(seed).standard_normal(
                    (dimension, projections * 64)
                )
            sign_bits.append(np.packbits(unit_vectors @ hyperplanes[dimension] > 0))
        yield {
            "projection": np.tile(np.arange(projections), len(batch)),
            "signature": np.concatenate(sign_bits).view(np.int64),
            **{
                name: np.repeat(batch[name].to_numpy(), projections)
                for name in ("group", "point")
            },
        }


def _local_joins(
    batches: Batches, threshold: float, descent: NNDescentConfig
) -> Iterator[Columns]:
    for chunk in group_aligned_chunks(batches, ["pool"], _ROWS_PER_CHUNK):
        points, floors, candidates = (
            chunk["point"].to_numpy(),
            chunk["floor"].to_numpy(),
            [],
        )
        for rows, unit_vectors in iter_normalized_blocks(chunk, ["pool", "group"]):
            similarities = unit_vectors @ unit_vectors.T
            np.fill_diagonal(similarities, _COSINE_SENTINEL)
            linked = similarities >= threshold
            rounded = similarities.astype(np.float32)
            top_k_cutoff = np.sort(rounded)[
                :, -min(descent.neighbours + 1, len(unit_vectors))
            ]
            is_closer = ~linked & (
                rounded > np.maximum(floors[rows], top_k_cutoff)[:, None]
            )
            pair_idx = np.nonzero(is_closer | _prune_edges(linked, descent.pool_size))
            candidates.append(
                (
                    *(points[rows][idx] for idx in pair_idx),
                    linked[pair_idx],
                    rounded[pair_idx],
                )
            )
        yield dict(
            zip(
                ("point", "other", "is_link", "similarity"),
                map(np.concatenate, zip(*candidates)),
            )
        )


def _prune_edges(linked: np.ndarray, min_degree: int) -> np.ndarray:
    """Sparsify a pool's links, preserving connectivity and ``min_degree`` links per point (or all, if it has fewer).

    Any point that loses a link therefore still counts as dense, so ``crowds`` counts all its links exactly.
    """
    degrees = linked.sum(axis=1, keepdims=True)
    if degrees.max() <= min_degree:
        return linked
    # Each point keeps the next neighbours on either side in circular order, so most selections are mutual.
    ranks = linked.cumsum(axis=1)
    keep_mask = linked & (
        (ranks - ranks.diagonal()[:, None] - 1 + min_degree // 2)
        % np.maximum(degrees, 1)
        < min_degree
    )
    roots = find_component_roots(len(linked), *np.nonzero(keep_mask))
    left, right = np.nonzero(linked & (roots[:, None] < roots))
    _, cross_edge_idx = np.unique(
        roots[left] * len(roots) + roots[right], return_index=True
    )
    keep_mask[left[cross_edge_idx], right[cross_edge_idx]] = True
    return keep_mask | keep_mask.T
