"""Validation, exact deduplication and normalization of embeddings.

A *point* represents all rows with the same label and vector. Its ``group`` is a hash of its label and vector
dimension; points are only compared within a group.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketline.functions.columns import is_finite
from docketline.llm.kernels.chunks import group_starts
from docketline.sources.scratch import materialize

ROUNDING_MARGIN = 1e-9


def embedding_content_hash() -> Column:
    """Return a 128-bit hash of a row's label and embedding."""
    return F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("low", "high")
        )
    )


def distinct_points(vectors: DataFrame) -> DataFrame:
    """Deduplicate valid embeddings and materialize the result.

    Returns ``point``, ``content``, ``group``, ``vector``, ``norm``, ``copies`` and ``first_id``.
    """
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    valid_vectors = vectors.select(
        "vec_id",
        embedding_content_hash().alias("content"),
        F.xxhash64("label", F.size("embedding")).alias("group"),
        F.col("embedding").alias("vector"),
    ).filter(is_valid_embedding())
    points = valid_vectors.groupBy("content", "group").agg(
        F.first("vector").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    # Sorting by a unique key keeps point ids deterministic across task retries.
    with_ids = points.sortWithinPartitions("content").withColumn(
        "point", F.monotonically_increasing_id()
    )
    return materialize(
        with_ids.withColumn("norm", norm).withColumnRenamed("embedding", "vector")
    )


def is_valid_embedding() -> Column:
    """Check that a row has a non-null label and a finite, non-zero vector."""
    all_finite = F.forall("embedding", lambda x: is_finite(x))
    return F.isnotnull("label") & all_finite & F.exists("embedding", lambda x: x != 0)


def iter_normalized_blocks(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and float64 unit vectors for each run of equal ``keys``, which must include ``group``."""
    dimensions = pc.list_value_length(batch["vector"]).to_numpy()
    values = batch["vector"].flatten().to_numpy().astype(np.float64) / np.repeat(
        batch["norm"].to_numpy(), dimensions
    )
    offsets = [0, *np.cumsum(dimensions).tolist()]
    for start, end in pairwise([*group_starts(batch, keys).tolist(), len(batch)]):
        yield slice(start, end), values[offsets[start] : offsets[end]].reshape(
            end - start, -1
        )
