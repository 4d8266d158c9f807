"""Clustering of near-duplicate embeddings."""

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketline.llm.components import connected_components
from docketline.llm.embeddings.audit import mean_recall
from docketline.llm.embeddings.crowds import search_dense_components
from docketline.llm.embeddings.descent import (
    NNDescentConfig,
    NeighbourGraph,
    run_nn_descent,
)
from docketline.llm.embeddings.points import (
    embedding_content_hash,
    distinct_points,
    is_valid_embedding,
)
from docketline.operators.joins import lookup
from docketline.sources.scratch import materialize


@dataclass(frozen=True)
class EmbeddingGroups:
    rows: DataFrame
    """One row per input row: ``vec_id``, ``n_links`` to other rows, and ``component_id``, its component's minimum id."""
    recall: float
    """Mean link recall of ``rows`` on the audit sample, over dense or sparse points, whichever is lower."""


def near_duplicate_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    descent: NNDescentConfig = NNDescentConfig(),
) -> EmbeddingGroups:
    """Link rows (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``threshold``.

    There are no false positives, but links may be missed; a warning is issued if the audited recall is below target.
    Rows with a null label, or a vector that is null, empty, zero, or has null or non-finite elements, are never
    linked. Vectors of different lengths are not linked to each other, while duplicate rows are. Rows with a
    null id are linked normally, and ``component_id`` is null if every id in the component is null.
    Extra columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    vectors = vectors.select("vec_id", "embedding", "label")
    points = distinct_points(vectors)
    graph, ground_truth = run_nn_descent(points, threshold, descent)

    components = connected_components(
        graph.links.filter("point < other")
    ).withColumnRenamed("node", "point")
    is_dense = F.zeroifnull("n_links") >= descent.pool_size
    membership = (
        points.drop("vector", "norm")
        .join(components, "point", "left")
        .join(graph.lists, "point", "left")
    )
    membership = membership.withColumns(
        {"root": F.coalesce("root", "point"), "crowded": is_dense}
    )
    membership = materialize(
        membership.select("point", "content", "copies", "first_id", "root", "crowded")
    )
    membership, neighbour_counts = _merge_dense_components(
        points, membership, graph, threshold
    )
    component_ids = membership.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    point_results = lookup(
        membership.join(neighbour_counts, "point"), component_ids, ["root"]
    )
    point_results = materialize(
        point_results.select("point", "content", "copies", "reach", "component_id")
    )

    point_recall = (F.col("reach") - F.col("copies")) / F.col("true_rows")
    recall = (
        point_results.join(ground_truth, "point")
        .agg(mean_recall(point_recall))
        .first()[0]
    )
    if recall < descent.target_recall:
        warnings.warn(
            f"the audited recall is only {recall:.3f}, not {descent.target_recall}",
            stacklevel=2,
        )

    rows = lookup(
        vectors.select(
            "vec_id",
            F.when(is_valid_embedding(), embedding_content_hash()).alias("content"),
        ),
        point_results,
        ["content"],
    )
    n_links = F.zeroifnull(F.col("reach") - 1)
    component_id = F.coalesce("component_id", "vec_id")
    return EmbeddingGroups(
        rows.select(
            "vec_id", n_links.alias("n_links"), component_id.alias("component_id")
        ),
        recall,
    )


def _merge_dense_components(
    points: DataFrame, membership: DataFrame, graph: NeighbourGraph, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Merge components connected to dense ones. Return the updated ``membership`` and each point's ``reach``."""
    if membership.filter("crowded").isEmpty():
        return membership, _count_neighbour_rows(membership, membership, graph)
    exact_counts, cross_edges = search_dense_components(points, membership, threshold)
    neighbour_counts = _count_neighbour_rows(
        membership.join(exact_counts, "point", "left_anti"), membership, graph
    ).union(exact_counts)
    if cross_edges.isEmpty():
        return membership, neighbour_counts
    merged = lookup(
        membership,
        connected_components(cross_edges).toDF("root", "merged_root"),
        ["root"],
    )
    return (
        merged.withColumn("root", F.coalesce("merged_root", "root")).drop(
            "merged_root"
        ),
        neighbour_counts,
    )


def _count_neighbour_rows(
    query_points: DataFrame, membership: DataFrame, graph: NeighbourGraph
) -> DataFrame:
    """Return each query point's ``reach``: its own row count plus the row counts of its linked points."""
    neighbours = lookup(
        graph.links, query_points.select("point"), ["point"], "left_semi"
    )
    neighbours = lookup(
        neighbours,
        membership.select(F.col("point").alias("other"), "copies"),
        ["other"],
    )
    with_self = neighbours.select("point", "copies").union(
        query_points.select("point", "copies")
    )
    return with_self.groupBy("point").agg(F.sum("copies").alias("reach"))
