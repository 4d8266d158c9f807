"""Exact link counts for dense components, where some point has too many links to store.

A cluster of a thousand near-duplicates has half a million links. NN-descent finds enough of them to connect
the cluster, and this module counts the rest without materializing them. Members within half the threshold
angle of the centroid form the *core*, and are all linked to each other by the triangle inequality. Only pairs
involving the remaining *boundary* members are compared, in tiles of bounded size.

NN-descent may also miss links that leave a component. Their outer endpoints lie within the component's radius
plus the threshold angle of its centroid, so all external points in that range are compared in the same tiles.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketline.llm.embeddings.points import ROUNDING_MARGIN, iter_normalized_blocks
from docketline.llm.kernels.chunks import group_aligned_chunks
from docketline.llm.workers import Batches, Columns, map_batches
from docketline.operators.joins import lookup
from docketline.sources.scratch import materialize

TILE_POINTS = 1_024

_BLOCK_COLUMNS = ("seeker_block", "target_block")


def search_dense_components(
    points: DataFrame, membership: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Run an exact search on components with a ``crowded`` point, and on all components reachable from them.

    The first DataFrame has each searched ``point`` and its ``reach``: the number of rows, including its own, that
    meet the similarity threshold. The second has ``root`` and ``other_root`` for components found to be linked.
    """
    frontier = membership.filter("crowded").select("root").distinct()
    results = None
    while True:
        new_results = _search_components(
            points, membership.select("point", "root"), frontier, threshold
        )
        results = materialize(
            new_results if results is None else results.union(new_results)
        )
        cross_edges = results.filter("root != other_root").select("root", "other_root")
        linked_roots = cross_edges.select(F.col("other_root").alias("root")).distinct()
        frontier = lookup(
            linked_roots, results.select("root").distinct(), ["root"], "left_anti"
        )
        if frontier.isEmpty():
            return (
                results.filter("root = other_root").select("point", "reach"),
                cross_edges,
            )


def _search_components(
    points: DataFrame, membership: DataFrame, roots: DataFrame, threshold: float
) -> DataFrame:
    """Return each member's ``reach`` in a row where ``other_root`` equals ``root``, plus rows for linked components."""
    points = points.select("point", "group", "copies", "vector", "norm")
    members = lookup(membership, roots, ["root"], "left_semi").join(points, "point")
    centroids = materialize(_compute_centroids(members))
    members = lookup(members, centroids.drop("group"), ["root"])
    members = members.withColumn(
        "cosine",
        _dot_product("vector", "centre") / F.col("norm") / F.col("centre_norm"),
    )
    is_core = F.col("cosine") >= math.cos(math.acos(threshold) / 2) + ROUNDING_MARGIN
    members = materialize(
        members.withColumn("is_core", is_core).drop("centre", "centre_norm")
    )

    nearby_points = _find_candidates(points, members, centroids, threshold)
    non_members = lookup(
        nearby_points, membership.withColumnRenamed("root", "other_root"), ["point"]
    ).filter("root != other_root")
    non_members = materialize(
        lookup(non_members, points, ["point"], "inner").withColumn(
            "is_core", F.lit(False)
        )
    )
    candidates = (
        members.drop("cosine")
        .withColumn("other_root", F.col("root"))
        .unionByName(non_members)
    )
    count_neighbours = partial(_count_neighbours_in_tiles, threshold=threshold)
    schema = "point BIGINT, root BIGINT, other_root BIGINT, reach BIGINT"
    tile_counts = _map_tiles(
        _assign_search_roles(candidates),
        ["root", "among_core"],
        count_neighbours,
        schema,
    )

    core_sizes = (
        members.filter("is_core").groupBy("root").agg(F.sum("copies").alias("reach"))
    )
    core_counts = lookup(members.filter("is_core"), core_sizes, ["root"], "inner")
    core_counts = core_counts.select(
        "point", "root", F.col("root").alias("other_root"), "reach"
    )
    return (
        core_counts.union(tile_counts)
        .groupBy("point", "root", "other_root")
        .agg(F.sum("reach").alias("reach"))
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute each component's centroid. A zero centroid gets a norm of 1, so its cosine with any vector is 0."""
    coordinates = members.select(
        "root", "group", "norm", F.posexplode("vector").alias("axis", "value")
    )
    mean = F.avg(F.col("value") / F.col("norm")).cast("float")
    means = coordinates.groupBy("root", "group", "axis").agg(mean.alias("mean"))
    centroid = F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"]
    norm = F.coalesce(
        F.nullifzero(F.sqrt(_dot_product("centre", "centre"))), F.lit(1.0)
    )
    return (
        means.groupBy("root", "group")
        .agg(centroid.alias("centre"))
        .withColumn("centre_norm", norm)
    )


def _dot_product(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _find_candidates(
    points: DataFrame, members: DataFrame, centroids: DataFrame, threshold: float
) -> DataFrame:
    """Return (``root``, ``point``) pairs where the point is close enough to the centroid to possibly link to a member."""
    radius = F.acos(F.greatest(F.min("cosine") - ROUNDING_MARGIN, F.lit(-1.0)))
    min_cosine = F.cos(F.least(radius + math.acos(threshold), F.pi())) - ROUNDING_MARGIN
    with_bounds = centroids.join(
        members.groupBy("root").agg(min_cosine.alias("min_cosine")), "root"
    )
    queries = with_bounds.withColumnsRenamed(
        {"root": "point", "centre": "vector", "centre_norm": "norm"}
    )
    targets = points.drop("copies").withColumn("seeks", F.lit(False))
    entries = queries.withColumn("seeks", F.lit(True)).unionByName(
        targets, allowMissingColumns=True
    )
    return _map_tiles(
        entries, ["group"], _find_candidates_in_tiles, "root BIGINT, point BIGINT"
    )


def _assign_search_roles(candidates: DataFrame) -> DataFrame:
    """Assign query and target roles. All members query non-core candidates; boundary members also query the core."""

    def role_when(condition: Column, is_query: bool, among_core: Column) -> Column:
        return F.when(
            condition,
            F.struct(
                F.lit(is_query).alias("seeks"),
                among_core.cast("int").alias("among_core"),
            ),
        )

    is_member = F.col("root") == F.col("other_root")
    is_core = F.col("is_core")
    roles = F.array(
        role_when(F.lit(True), is_query=False, among_core=is_core),
        role_when(is_member, is_query=True, among_core=F.lit(False)),
        role_when(is_member & ~is_core, is_query=True, among_core=F.lit(True)),
    )
    return candidates.select("*", F.inline(F.array_compact(roles))).drop(
        "group", "is_core"
    )


def _map_tiles(
    entries: DataFrame, keys: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to tiles that pair each query (``seeks``) with each target sharing its keys exactly once."""
    is_query = F.col("seeks")
    tile = (*keys, *_BLOCK_COLUMNS)
    block_counts = entries.groupBy(*keys).agg(
        F.ceil(F.count_if(is_query) / TILE_POINTS).alias("seeker_blocks"),
        F.ceil(F.count_if(~is_query) / TILE_POINTS).alias("target_blocks"),
    )
    tiled = lookup(
        entries,
        block_counts.filter("seeker_blocks > 0 AND target_blocks > 0"),
        keys,
        "inner",
    )
    for side, is_own_side in (("seeker", is_query), ("target", ~is_query)):
        n_blocks = F.col(f"{side}_blocks")
        hashed_block = F.array(F.pmod(F.xxhash64("point"), n_blocks))
        all_blocks = F.sequence(F.lit(0), n_blocks - 1)
        tiled = tiled.withColumn(
            f"{side}_block",
            F.explode(F.when(is_own_side, hashed_block).otherwise(all_blocks)),
        )
    tiled = (
        tiled.select(*entries.columns, *_BLOCK_COLUMNS)
        .repartition(*tile)
        .sortWithinPartitions(*tile)
    )
    return map_batches(tiled, partial(func, tile=tile), schema)


def _find_candidates_in_tiles(
    batches: Batches, tile: Sequence[str]
) -> Iterator[Columns]:
    for chunk in group_aligned_chunks(batches, tile, TILE_POINTS):
        for rows, unit_vectors in iter_normalized_blocks(chunk, tile):
            is_query, points, bounds = (
                np.asarray(chunk[name][rows])
                for name in ("seeks", "point", "min_cosine")
            )
            centroid_idx, target_idx = np.nonzero(
                unit_vectors[is_query] @ unit_vectors[~is_query].T
                >= bounds[is_query, None]
            )
            yield {
                "root": points[is_query][centroid_idx],
                "point": points[~is_query][target_idx],
            }


def _count_neighbours_in_tiles(
    batches: Batches, tile: Sequence[str], threshold: float
) -> Iterator[Columns]:
    for chunk in group_aligned_chunks(batches, tile, TILE_POINTS):
        for rows, unit_vectors in iter_normalized_blocks(chunk, tile):
            columns = ("seeks", "point", "copies", "other_root")
            is_query, points, copies, roots = (
                np.asarray(chunk[name][rows]) for name in columns
            )
            query_ids = points[is_query]
            query_roots = roots[is_query]
            target_roots = roots[~is_query]
            linked = (
                unit_vectors[is_query] @ unit_vectors[~is_query].T >= threshold
            ) | (query_ids[:, None] == points[~is_query])
            yield {
                "point": query_ids,
                "root": query_roots,
                "other_root": query_roots,
                "reach": linked @ copies[~is_query],
            }
            query_idx, target_idx = np.nonzero(
                linked & (query_roots[:, None] != target_roots)
            )
            linked_roots, first_idx = np.unique(
                target_roots[target_idx], return_index=True
            )
            source_idx = query_idx[first_idx]
            yield {
                "point": query_ids[source_idx],
                "root": query_roots[source_idx],
                "other_root": linked_roots,
                "reach": np.zeros_like(linked_roots),
            }
