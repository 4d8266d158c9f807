"""Exact search over a sample of points, used as ground truth for NN-descent recall.

Only points with links contribute to recall, and recall in dense regions says nothing about isolated pairs. The
sample therefore grows until it has enough linked points outside dense regions. The rarer these are, the higher
the cost: if the table has too few, every point is compared with all others in its group.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketline.llm.embeddings.points import ROUNDING_MARGIN, iter_normalized_blocks
from docketline.llm.workers import Batches, Columns, map_batches
from docketline.sources.scratch import materialize

_ROWS_PER_CHUNK = 2_048


def sample_ground_truth(
    points: DataFrame,
    threshold: float,
    block_size: int,
    min_sparse_points: int,
    min_dense_degree: int,
    seed: int,
) -> DataFrame:
    """Return ``true_links``, ``true_rows`` and ``in_crowd`` for each sampled ``point`` that has links.

    ``true_rows`` counts the input rows behind the linked points, and ``in_crowd`` flags dense points, which have
    at least ``min_dense_degree`` links. Blocks of points are sampled until ``min_sparse_points`` are linked but
    not dense, or no points remain.
    """
    vectors = points.select("point", "group", "copies", "vector", "norm")
    hashed = points.select(
        *vectors.columns, F.xxhash64(F.lit(seed), "content").alias("draw")
    )
    remaining, ground_truth = hashed, None
    while True:
        block = remaining.orderBy("draw", "point").limit(block_size).toArrow()
        sample = points.sparkSession.sparkContext.broadcast(_index_by_group(block))
        search = partial(_find_exact_edges, sample=sample, threshold=threshold)
        counts = map_batches(vectors, search, "point BIGINT, links BIGINT, rows BIGINT")
        counts = counts.groupBy("point").agg(
            F.sum("links").alias("true_links"), F.sum("rows").alias("true_rows")
        )
        counts = counts.withColumn("in_crowd", F.col("true_links") >= min_dense_degree)
        ground_truth = materialize(
            counts if ground_truth is None else ground_truth.union(counts)
        )
        sample.destroy()
        if (
            len(block) < block_size
            or ground_truth.filter("NOT in_crowd").count() >= min_sparse_points
        ):
            return ground_truth
        last_hash, last_point = (block[name][-1].as_py() for name in ("draw", "point"))
        remaining = hashed.filter(
            (F.col("draw") > last_hash)
            | ((F.col("draw") == last_hash) & (F.col("point") > last_point))
        )


def mean_recall(point_recall: Column) -> Column:
    """Average ``point_recall`` separately over dense and sparse sampled points, and return the lower mean.

    Defaults to 1 if the sample has no linked points: every point was then searched, so there were no links to miss.
    """
    capped = F.when(point_recall > 1, 1.0).otherwise(point_recall)
    means = (
        F.avg(F.when(F.col("in_crowd") == is_dense, capped))
        for is_dense in (True, False)
    )
    return F.coalesce(F.least(*means), F.lit(1.0))


def _index_by_group(block: pa.Table) -> dict:
    return {
        batch["group"][rows.start].as_py(): (
            batch["point"][rows].to_numpy(),
            unit_vectors,
        )
        for batch in block.sort_by("group").combine_chunks().to_batches()
        for rows, unit_vectors in iter_normalized_blocks(batch, ["group"])
    }


def _find_exact_edges(
    batches: Batches, sample: Broadcast, threshold: float
) -> Iterator[Columns]:
    for chunk in (
        part
        for batch in batches
        for part in pa.table(batch.sort_by("group")).to_batches(_ROWS_PER_CHUNK)
    ):
        for rows, unit_vectors in iter_normalized_blocks(chunk, ["group"]):
            if group_sample := sample.value.get(chunk["group"][rows.start].as_py()):
                points, queries = group_sample
                not_self = points[:, None] != chunk["point"][rows].to_numpy()
                # A pair linked here only by rounding error may never link in a pool, so NN-descent would never converge.
                linked = (
                    queries @ unit_vectors.T >= threshold + ROUNDING_MARGIN
                ) & not_self
                has_links = linked.any(axis=1)
                copies = chunk["copies"][rows].to_numpy()
                yield {
                    "point": points[has_links],
                    "links": linked[has_links].sum(axis=1),
                    "rows": linked[has_links] @ copies,
                }
