"""Exact per-case operations that stay parallel when a mass claim skews the data.

Regular cases use a plain window or aggregation. Hot cases, detected by counting, are range-partitioned
into slices that are processed independently and then combined using one aggregate row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docketline import settings
from docketline.operators.joins import lookup
from docketline.sources.scratch import materialize


class HotCases:
    """Hot keys: the cases too large for a single task. Falsy when there are none."""

    def __init__(self, weights: DataFrame):
        """Detect hot cases from a DataFrame with one ``weight`` per case_ref.

        There are usually only a few hot refs, so they are collected to the driver and used as a filter.
        Above the configured limit, they are materialized as a table and joined instead.
        """
        spark = weights.sparkSession
        max_refs = settings.MAX_NAMED_HOT_CASES.get(spark)
        hot_df = weights.filter(
            F.col("weight") > settings.HOT_CASE_THRESHOLD.get(spark)
        )
        self._refs = [
            row.case_ref for row in hot_df.orderBy(F.desc("weight")).take(max_refs + 1)
        ]
        self._table = (
            materialize(hot_df.select("case_ref"))
            if len(self._refs) > max_refs
            else None
        )

    @classmethod
    def among(cls, df: DataFrame, weight: Column) -> HotCases:
        """Detect hot cases by summing ``weight`` per case_ref."""
        return cls(df.groupBy("case_ref").agg(F.sum(weight).alias("weight")))

    def __bool__(self) -> bool:
        return bool(self._refs)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into regular-case rows and hot-case rows."""
        if self._table is not None:
            return df.join(self._table, "case_ref", "left_anti"), df.join(
                self._table, "case_ref", "left_semi"
            )
        is_hot = F.col("case_ref").isin(self._refs)
        return df.filter(~is_hot), df.filter(is_hot)

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join ``df`` to a table with one row per case, salting the hot keys to avoid skewed partitions."""
        if not self:
            return lookup(df, lookup_df, ["case_ref"], how)
        salted = self._with_salt_count(df.withColumn("salt", F.spark_partition_id()))
        salted = salted.withColumn("salt", F.col("salt") % F.col("n_salts")).drop(
            "n_salts"
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
        replicated = (
            self._with_salt_count(lookup_df)
            .withColumn("salt", all_salts)
            .drop("n_salts")
        )
        return lookup(salted, replicated, ["case_ref", "salt"], how).drop("salt")

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        cores = df.sparkSession.sparkContext.defaultParallelism
        if self._table is not None:
            return lookup(
                df, self._table.withColumn("n_salts", F.lit(cores)), ["case_ref"]
            ).fillna(1, "n_salts")
        return df.withColumn(
            "n_salts", F.when(F.col("case_ref").isin(self._refs), cores).otherwise(1)
        )


def with_preceding_max(
    df: DataFrame,
    order_by: Sequence[str],
    input_col: str,
    output_col: str,
    hot: HotCases,
) -> DataFrame:
    """Add ``output_col``: the maximum ``input_col`` over the case's preceding rows, or null for its first row."""
    regular_df, hot_df = hot.split(df)
    regular_result = regular_df.withColumn(
        output_col,
        F.max(input_col).over(_preceding_rows_window(["case_ref"], order_by)),
    )
    if not hot:
        return regular_result

    # Range boundaries are sampled, so materialize the slices to keep them consistent across both uses.
    sliced = materialize(
        hot_df.repartitionByRange("case_ref", *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    slice_keys = ["case_ref", "slice"]
    preceding_slice_max = (
        sliced.groupBy(*slice_keys)
        .agg(F.max(input_col).alias("greatest"))
        .select(
            *slice_keys,
            F.max("greatest")
            .over(_preceding_rows_window(["case_ref"], ["slice"]))
            .alias("carried"),
        )
    )
    hot_result = (
        sliced.withColumn(
            "within",
            F.max(input_col).over(_preceding_rows_window(slice_keys, order_by)),
        )
        .join(preceding_slice_max, slice_keys)
        .select(*df.columns, F.greatest("carried", "within").alias(output_col))
    )
    return regular_result.unionByName(hot_result)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input's partitions would leave at least half the cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
