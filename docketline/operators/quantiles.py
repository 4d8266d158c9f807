"""Compute exact duration quantiles for groups of any size without sorting a whole group."""

import operator
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketline import settings
from docketline.functions.columns import integer_divide
from docketline.operators.joins import lookup
from docketline.sources.scratch import materialize

# Bin widths in microseconds: 10 minutes and 25 milliseconds.
_COARSE_BIN_WIDTH = 600_000_000
_FINE_BIN_WIDTH = 25_000

_GROUP_STAT_COLUMNS = ("n_rows", "n", "mean", "max")


def duration_quantiles(
    rows: DataFrame, group_keys: Sequence[str], micros: str, **quantiles: Fraction
) -> DataFrame:
    """Return ``n_rows`` per group, plus ``n``, ``mean``, ``max`` and each named quantile of its non-null durations.

    Quantile q is the value at rank ceil(q * n). Spark's ``percentile`` would collect all of a group's values
    in one task. Instead, a histogram locates the bin containing each rank, and only that bin's distinct
    values are sorted. Bins too large for one task are subdivided first.
    """
    durations = rows.select(*group_keys, F.col(micros).alias("duration"))
    is_target_bin = reduce(
        operator.or_, map(_contains_quantile, quantiles.values()), F.col("n") == 0
    )
    bins = materialize(_build_histogram(durations, group_keys).filter(is_target_bin))
    width = _COARSE_BIN_WIDTH
    if not bins.filter(
        F.col("here") > settings.HOT_CASE_THRESHOLD.get(rows.sparkSession)
    ).isEmpty():
        bins = materialize(
            _refine_histogram(
                bins, width, _FINE_BIN_WIDTH, durations, group_keys
            ).filter(is_target_bin)
        )
        width = _FINE_BIN_WIDTH

    value_counts = _refine_histogram(bins, width, 1, durations, group_keys)
    quantile_exprs = [
        F.max(F.when(_contains_quantile(share), F.col("bin"))).alias(name)
        for name, share in quantiles.items()
    ]
    return value_counts.groupBy(*group_keys, *_GROUP_STAT_COLUMNS).agg(*quantile_exprs)


def _build_histogram(durations: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count each group's durations per bin (``here``) and in all lower bins (``below``), and add group statistics."""
    bins = durations.groupBy(
        *group_keys, integer_divide("duration", _COARSE_BIN_WIDTH).alias("bin")
    ).agg(
        F.count("*").alias("bin_rows"),
        F.count("duration").alias("here"),
        F.sum(F.col("duration").cast("double")).alias("bin_total"),
        F.max("duration").alias("bin_max"),
    )
    group_window = Window.partitionBy(*group_keys)
    n = F.sum("here").over(group_window)
    return bins.select(
        *group_keys,
        "bin",
        "here",
        (F.sum("here").over(group_window.orderBy("bin")) - F.col("here")).alias(
            "below"
        ),
        F.sum("bin_rows").over(group_window).alias("n_rows"),
        n.alias("n"),
        F.try_divide(F.sum("bin_total").over(group_window), n).alias("mean"),
        F.max("bin_max").over(group_window).alias("max"),
    )


def _refine_histogram(
    bins: DataFrame,
    width: int,
    new_width: int,
    durations: DataFrame,
    group_keys: Sequence[str],
) -> DataFrame:
    """Subdivide ``bins`` into bins of ``new_width`` and recount the durations that fall within them."""
    cumulative_window = Window.partitionBy(*group_keys, "bin").orderBy("new_bin")
    return (
        lookup(
            durations.withColumn("bin", integer_divide("duration", width)),
            bins,
            [*group_keys, "bin"],
            "inner",
        )
        .groupBy(
            *group_keys,
            *_GROUP_STAT_COLUMNS,
            "bin",
            "below",
            integer_divide("duration", new_width).alias("new_bin"),
        )
        .agg(F.count("duration").alias("here"))
        .withColumn(
            "below",
            F.col("below") + F.sum("here").over(cumulative_window) - F.col("here"),
        )
        .drop("bin")
        .withColumnRenamed("new_bin", "bin")
    )


def _contains_quantile(share: Fraction) -> Column:
    """Check whether the quantile's rank falls in this bin, which covers ranks ``below + 1`` to ``below + here``."""
    rank = integer_divide(
        F.col("n") * share.numerator + (share.denominator - 1), share.denominator
    )
    return (rank - F.col("below")).between(1, F.col("here"))
