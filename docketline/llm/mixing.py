"""Mix sources to target weights by sampling whole documents that add up to each source's target.

Each source is first repeated for as many full epochs as fit in its target. To fill the remaining budget, its
documents are counted by exact length, a bounded knapsack (``kernels.knapsack``) sets a quota for each length,
and seeded sampling selects the documents.

The knapsack sees only a source's distinct lengths, fewer than sqrt(2 * word count). Sampling uses
``NUM_BUCKETS`` hash buckets per length, so neither a large source nor a heavily duplicated text skews a task.

Sampling follows a sort order, so its result reduces to one *cutoff* per source and length. Each row can be
compared with its cutoff in its own partition, which builds the mix without shuffling any text.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketline.llm.kernels.knapsack import fit_budget
from docketline.llm.ranks import with_rank
from docketline.llm.summaries import materialize_summary
from docketline.llm.texts import (
    quoted_columns,
    document_join_key,
    join_results_and_deduplicate,
    join_results,
    exclude_documents,
    word_count,
)
from docketline.llm.workers import Batches, Columns, map_batches
from docketline.operators.joins import lookup
from docketline.sources.scratch import materialize

NUM_BUCKETS = 1024
MAX_BROADCAST_BYTES = 64 << 20

_BYTES_PER_CUTOFF = 160


@dataclass(frozen=True)
class MixConfig:
    """Controls how many words are sampled from each source."""

    weights: Mapping[str | None, float] | Sequence[float]
    """Weights by source (0 if unlisted), or a list cycled over the sources in code point order, nulls last."""
    volume: float = 1.0
    """Size of the mix, as a multiple of the total word count."""
    max_epochs: int = 1
    """Maximum copies per document. A source's shortfall is redistributed to the other sources by weight."""
    seed: int = 0


def plan_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return doc_id, source, ``size``, ``source_size``, the source's ``target`` and ``copies`` for each row.

    ``size`` defaults to the word count, but can be another measure such as a token count. A null source is
    treated as its own source. Null and empty texts have size 0 and are never sampled. Duplicate rows count as
    separate documents, and ids may be null. Length ties are broken by a seeded hash, so the result depends only
    on the rows and the seed. Texts are never truncated, so a very long one can make its source miss the target
    by up to half the text's size. Extra columns are ignored, and empty input produces an empty plan.
    """
    return _build_plan(docs, config, size).select(
        "document.doc_id", "source", "size", "source_size", "target", "copies"
    )


def build_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per copy selected by ``plan_mix``, numbered from 1 in ``copy``.

    Any existing ``copy`` column is replaced. Rows with the same id, text and source are numbered as one
    document, and only their texts are shuffled. If the cutoffs exceed ``max_broadcast_bytes``, all texts are
    joined to the plan on the document key instead, with the same result.
    """

    def explode_copies(df: DataFrame, copies: Column) -> DataFrame:
        copy_numbers = F.when(copies > 0, F.sequence(F.lit(1), copies))
        return df.select(
            *quoted_columns(docs.drop("copy")), F.explode(copy_numbers).alias("copy")
        )

    by_document = _build_plan(docs, config, size).groupBy("document", "source", "size")
    plan = materialize_summary(
        by_document.agg(F.sum("copies").alias("copies"), F.count("*").alias("n_rows"))
    )
    duplicates = materialize(plan.filter("n_rows > 1").select("document", "copies"))
    unique_docs = exclude_documents(docs, duplicates, "source")
    unique_mix = explode_copies(
        *_with_copies(
            unique_docs,
            plan.filter("n_rows = 1"),
            size,
            config.seed,
            max_broadcast_bytes,
        )
    )
    joined, result = join_results_and_deduplicate(docs, duplicates, "source")
    return unique_mix.union(explode_copies(joined, result["copies"]))


def source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` column to a DataFrame with one row per ``source`` and its ``source_size``.

    Each target is the source's weight times a common scale factor, capped at the source's capacity. The factor
    is increased until no more sources are exhausted (water-filling), which takes a few aggregations.
    """
    weight = F.col("weight")
    capacity = F.col("supply")
    max_size = F.when(weight > 0, F.col("source_size") * config.max_epochs).otherwise(0)
    weighted = materialize(
        _with_weight(sources, config.weights).withColumn("supply", max_size)
    )
    scale, n_exhausted = 0.0, -1
    while True:
        is_exhausted = capacity <= weight * scale
        remaining_budget = config.volume * F.sum("source_size") - F.sum(
            F.when(is_exhausted, capacity).otherwise(0)
        )
        scale_expr = F.try_divide(
            remaining_budget, F.sum(F.when(~is_exhausted, weight))
        )
        count, next_scale = weighted.agg(F.count_if(is_exhausted), scale_expr).first()
        if count <= n_exhausted or next_scale is None:
            return weighted.select(
                *sources.columns, F.least(capacity, weight * scale).alias("target")
            )
        scale, n_exhausted = next_scale, count


def _with_weight(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    cycled_weight = F.lit([float(weight) for weight in weights])[
        F.col("rank") % len(weights)
    ]
    return with_rank(sources, F.asc_nulls_last("source")).withColumn(
        "weight", cycled_weight
    )


def _source_and_size(size: Column | None) -> tuple[Column, Column]:
    size = word_count("text") if size is None else F.zeroifnull(size).cast("bigint")
    return F.col("source").cast("string").alias("source"), size.alias("size")


def _bucket_and_sort_key(key: Column, seed: int) -> tuple[Column, Column]:
    """Return the bucket and hash that define sampling order within a source and size. The key breaks ties."""
    key_hash = F.xxhash64(F.lit(seed), key)
    return F.pmod(key_hash, F.lit(NUM_BUCKETS)).alias("lot"), key_hash.alias("draw")


def _with_copies(
    docs: DataFrame,
    plan: DataFrame,
    size: Column | None,
    seed: int,
    max_broadcast_bytes: int,
) -> tuple[DataFrame, Column]:
    """Return the rows and a column of copy counts from the materialized plan. ``docs`` must have no duplicates."""

    def build_sort_key(key: Column) -> Column:
        return F.struct(*_bucket_and_sort_key(key, seed), key.alias("document"))

    # Documents up to and including the cutoff get the maximum copy count. Later ones get one fewer.
    cutoff_expr = F.max(
        F.struct("copies", build_sort_key(F.col("document")).alias("turn"))
    ).alias("last")
    cutoffs = materialize_summary(
        plan.groupBy(F.struct("source", "size").alias("length")).agg(cutoff_expr)
    )
    n_bytes = F.zeroifnull(
        F.sum(_BYTES_PER_CUTOFF + 2 * F.zeroifnull(F.octet_length("length.source")))
    )
    if cutoffs.agg(n_bytes).first()[0] > max_broadcast_bytes:
        joined, result = join_results(
            docs,
            plan.filter("copies > 0").select("document", "copies"),
            "source",
            how="inner",
        )
        return joined, result["copies"]

    column_name = f"cutoff_{uuid.uuid4().hex}"
    cutoff = F.col(column_name)
    cutoffs = F.broadcast(cutoffs.select(F.struct("*").alias(column_name)))
    joined = docs.join(cutoffs, F.struct(*_source_and_size(size)) == cutoff["length"])
    return joined, cutoff["last"]["copies"] - (
        build_sort_key(document_join_key("source")) > cutoff["last"]["turn"]
    ).cast("bigint")


def _build_plan(docs: DataFrame, config: MixConfig, size: Column | None) -> DataFrame:
    doc_sizes = materialize_summary(
        docs.select(
            document_join_key("source").alias("document"), *_source_and_size(size)
        )
    )
    bucketed = doc_sizes.select(
        "*", *_bucket_and_sort_key(F.col("document"), config.seed)
    )

    bucket_counts = materialize_summary(
        bucketed.groupBy("source", "size", "lot").count()
    )
    sources = bucket_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    targets = source_targets(sources, config).withColumn("epochs", epochs)

    bucket_keys = ["source", "size", "lot"]
    ranked = bucketed.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*bucket_keys).orderBy("draw", "document")
        ),
    )
    with_quotas = lookup(
        ranked,
        _allocate_bucket_quotas(
            bucket_counts, _compute_quotas(bucket_counts, targets, config.seed)
        ),
        bucket_keys,
    )
    is_sampled = (F.col("rank") <= F.zeroifnull("seats")).cast("bigint")
    copies = F.when(F.col("size") > 0, F.col("epochs") + is_sampled).otherwise(0)
    return lookup(with_quotas, targets, ["source"]).withColumn("copies", copies)


def _compute_quotas(
    bucket_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute the ``quota`` of documents per source and size that get one extra copy beyond the full epochs."""
    counts = (
        bucket_counts.filter("size > 0")
        .groupBy("source", "size")
        .agg(F.sum("count").alias("count"))
    )
    histograms = counts.groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("size", "count"))).alias("lengths")
    )
    budget = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast(
        "bigint"
    )
    with_budgets = lookup(
        histograms, targets.select("source", budget.alias("budget")), ["source"]
    )
    return map_batches(
        with_budgets,
        partial(_fit_budgets, seed=seed),
        "source STRING, size BIGINT, quota BIGINT",
    )


def _fit_budgets(batches: Batches, seed: int) -> Iterator[Columns]:
    for batch in batches:
        for source, histogram, budget in zip(
            batch["source"], batch["lengths"], batch["budget"]
        ):
            sizes, counts = (column.to_numpy() for column in histogram.values.flatten())
            quotas = fit_budget(sizes, counts, budget.as_py(), seed)
            has_quota = quotas > 0
            yield {
                "source": [source.as_py()] * has_quota.sum(),
                "size": sizes[has_quota],
                "quota": quotas[has_quota],
            }


def _allocate_bucket_quotas(bucket_counts: DataFrame, quotas: DataFrame) -> DataFrame:
    """Allocate the quota for each source and size across its buckets, filling them in order."""
    preceding_count = F.sum("count").over(
        Window.partitionBy("source", "size").orderBy("lot")
    ) - F.col("count")
    remaining_quota = F.col("quota") - preceding_count
    with_quotas = lookup(bucket_counts, quotas, ["source", "size"], "inner")
    return with_quotas.select(
        "source", "size", "lot", remaining_quota.alias("seats")
    ).filter("seats > 0")
