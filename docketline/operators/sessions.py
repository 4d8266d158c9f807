"""Incremental sessionisation of case activity. Rows arriving in any order can extend or merge sessions."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketline.functions.times import at, full_periods_between


def merge_sessions(
    intervals: DataFrame,
    max_gap: timedelta,
    group_keys: Sequence[str] = ("case_ref",),
    **measures: Callable[[str], Column]
) -> DataFrame:
    """Merge (``first_at``, ``last_at``) intervals that share ``group_keys`` and are at most ``max_gap`` apart.

    ``measures`` maps additional columns to their aggregate functions, such as ``sum`` or ``max``.
    The output has the same columns, so stored sessions can be merged incrementally with new rows.

    Intervals that start in the same fixed time bucket of width ``max_gap`` always share a session. They are
    pre-aggregated map-side, so the window processes at most one row per bucket, even for hot keys.
    """
    agg_funcs = {"first_at": F.min, "last_at": F.max, **measures}
    agg_exprs = [
        agg_func(column).alias(column) for column, agg_func in agg_funcs.items()
    ]
    window_spec = Window.partitionBy(*group_keys).orderBy("first_at")
    previous_max_end = F.max("last_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(
            *group_keys,
            full_periods_between(at(datetime.min), "first_at", max_gap).alias("cell")
        )
        .agg(*agg_exprs)
        .withColumn("starts_anew", F.col("first_at") > previous_max_end + max_gap)
        .withColumn("session", F.count_if("starts_anew").over(window_spec))
        .groupBy(*group_keys, "session")
        .agg(*agg_exprs)
        .drop("session")
    )
