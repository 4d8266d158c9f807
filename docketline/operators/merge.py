"""Merge staged updates into case histories.

For a case with updates, each history array becomes the deduplicated union of its existing and staged
elements, sorted by timestamp. Other columns never change. Cases without updates are left unchanged, as
are rows that share a ref, because the target of an update would be ambiguous. Updates never insert a
case. As a set union, the merge is idempotent, and updates can be applied in any order or batching.

Every case is output as one row in the master schema regardless of size; only the execution strategy differs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketline import settings
from docketline.functions.timelines import HISTORIES, HistorySpec, n_elements
from docketline.operators.elements import elements
from docketline.operators.skew import HotCases
from docketline.sources.scratch import materialize

_ARRAY_COLUMNS = ("cuantia", "estado")


@dataclass(frozen=True)
class MergeResult:
    """The DataFrames produced by a merge."""

    cases: DataFrame
    """The full master table after the merge."""
    merged: DataFrame
    """The subset of ``cases`` that had updates."""
    conflicts: DataFrame
    """case_ref, master_rows and staged_rows for refs that appear in more than one master row."""
    held: DataFrame
    """The updates that could not be applied because their ref is missing from or duplicated in the master."""


def merge_updates(
    master: DataFrame, updates: DataFrame, num_partitions: int | None = None
) -> MergeResult:
    """Merge nested updates into the master.

    An initial count over a narrow projection finds unmatched, duplicate and hot refs. Regular cases then need
    one shuffle of each table by ref (into ``num_partitions`` partitions, if given) and a per-row array sort.
    Hot cases are deduplicated and sorted across all tasks.
    """
    exceptional_refs = materialize(_find_exceptional_refs(master, updates))
    conflicts = exceptional_refs.filter("master_rows > 1").drop("weight")
    hot_keys = HotCases(exceptional_refs)
    regular_cases, hot_cases = hot_keys.split(master)
    regular_updates, hot_updates = hot_keys.split(updates)
    if num_partitions:
        regular_cases = regular_cases.repartition(num_partitions, "case_ref")
        regular_updates = regular_updates.repartition(num_partitions, "case_ref")

    result_df = _merge_regular_cases(
        regular_cases,
        _aggregate_updates_by_ref(regular_updates).join(
            conflicts, "case_ref", "left_anti"
        ),
    )
    if hot_keys:
        mergeable_refs = exceptional_refs.filter(
            "master_rows = 1 AND staged_rows > 0"
        ).select("case_ref")
        result_df = result_df.unionByName(
            _merge_hot_cases(hot_cases, hot_updates, mergeable_refs, hot_keys)
        )
    return MergeResult(
        cases=result_df.drop("is_merged"),
        merged=result_df.filter("is_merged").drop("is_merged"),
        conflicts=conflicts,
        held=hot_keys.join(
            updates, exceptional_refs.filter("master_rows != 1"), "left_semi"
        ),
    )


def build_timelines(updates: DataFrame) -> DataFrame:
    """Build sorted, deduplicated history arrays for each ref from the updates alone."""
    hot_keys = HotCases.among(updates, 1 + n_elements())
    regular_updates, hot_updates = hot_keys.split(updates)
    timelines = _aggregate_updates_by_ref(regular_updates).withColumns(
        {history.column: history.tidied() for history in HISTORIES}
    )
    return (
        timelines.unionByName(_deduplicate_and_sort_distributed(hot_updates))
        if hot_keys
        else timelines
    )


def _find_exceptional_refs(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Return refs that are missing from the master, duplicated in it, or above the hot-case threshold."""

    def select_weights(df: DataFrame, is_case: bool) -> DataFrame:
        return df.select(
            "case_ref",
            F.lit(is_case).alias("is_case"),
            (1 + n_elements()).alias("weight"),
        )

    totals = (
        select_weights(master, is_case=True)
        .union(select_weights(updates, is_case=False))
        .groupBy("case_ref")
        .agg(
            F.count_if("is_case").alias("master_rows"),
            F.count_if(~F.col("is_case")).alias("staged_rows"),
            F.sum("weight").alias("weight"),
        )
    )
    is_hot = F.col("weight") > settings.HOT_CASE_THRESHOLD.get(master.sparkSession)
    return totals.filter((F.col("master_rows") != 1) | is_hot)


def _aggregate_updates_by_ref(updates: DataFrame) -> DataFrame:
    """Concatenate the staged arrays for each ref. Only safe for refs at or below the hot-case threshold."""
    return updates.groupBy("case_ref").agg(
        *(F.flatten(F.collect_list(name)).alias(name) for name in _ARRAY_COLUMNS)
    )


def _merge_regular_cases(master: DataFrame, updates_by_ref: DataFrame) -> DataFrame:
    """Append staged elements to matching cases, then deduplicate and sort. Other cases stay as is, even if unsorted."""
    # The arrays take far more memory than their Parquet size suggests, so force a sort-merge join over a broadcast.
    staged = updates_by_ref.select(
        "case_ref", F.struct(*_ARRAY_COLUMNS).alias("staged")
    ).hint("merge")
    is_merged = F.isnotnull("staged")
    combined_arrays = {
        name: F.coalesce(F.concat(name, f"staged.{name}"), name)
        for name in _ARRAY_COLUMNS
    }
    normalised_arrays = {
        history.column: F.when(is_merged, history.tidied()).otherwise(
            F.col(history.column)
        )
        for history in HISTORIES
    }
    return (
        master.join(staged, "case_ref", "left")
        .withColumns(combined_arrays)
        .withColumns({**normalised_arrays, "is_merged": is_merged})
        .drop("staged")
    )


def _merge_hot_cases(
    master: DataFrame, updates: DataFrame, mergeable_refs: DataFrame, hot_keys: HotCases
) -> DataFrame:
    """Merge the hot cases in ``mergeable_refs`` and pass the other rows through unchanged."""
    combined = master.select("case_ref", *_ARRAY_COLUMNS).union(
        updates.select("case_ref", *_ARRAY_COLUMNS)
    )
    timelines = _deduplicate_and_sort_distributed(
        hot_keys.join(combined, mergeable_refs, "left_semi")
    ).hint("merge")
    merged = hot_keys.join(
        master.drop(*_ARRAY_COLUMNS), mergeable_refs, "left_semi"
    ).join(timelines, "case_ref")
    unchanged = hot_keys.join(master, mergeable_refs, "left_anti")
    return unchanged.withColumn("is_merged", F.lit(False)).unionByName(
        merged.withColumn("is_merged", F.lit(True))
    )


def _deduplicate_and_sort_distributed(df: DataFrame) -> DataFrame:
    """Return one row per ref with its array elements deduplicated and sorted.

    Duplicates are combined map-side, then each task sorts one range partition. Only the final concatenation
    of a case's sorted slices runs in a single task, which is unavoidable with one output row per case.
    """
    sort_cols = ("case_ref", "ts", "kind", "estado", "importe")
    distinct_df = (
        elements(df, "case_ref", keep_empty=True).select(*sort_cols).distinct()
    )
    partitioned_df = distinct_df.repartitionByRange(*sort_cols).withColumn(
        "slice", F.spark_partition_id()
    )

    def collect_sorted_slice(history: HistorySpec) -> Column:
        items = F.collect_list(
            F.when(F.col("kind") == history.kind, F.struct("ts", history.field))
        )
        return history.as_stored(F.sort_array(items)).alias(history.column)

    def concat_slices(name: str) -> Column:
        return F.flatten(
            F.sort_array(F.collect_list(F.struct("slice", name)))[name]
        ).alias(name)

    slices = partitioned_df.groupBy("case_ref", "slice").agg(
        *map(collect_sorted_slice, HISTORIES)
    )
    return slices.groupBy("case_ref").agg(*map(concat_slices, _ARRAY_COLUMNS))
