"""General-purpose column expression helpers."""

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``select`` or ``withColumn`` expression so that downstream filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining expressions into it, but stops at a generator.
    """
    return F.explode(F.array(expr))


def is_finite(col: ColumnOrName) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null input."""
    return F.abs(col) < math.inf


def integer_divide(dividend: ColumnOrName, divisor: object) -> Column:
    """Return the integer quotient of an integer or interval and a constant; exact where ``/`` would round."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def share_of_total(count_col: str, *partition_cols: str) -> Column:
    """Return each row's fraction of the ``count_col`` total, optionally partitioned by ``partition_cols``.

    Uses a window function, so it is intended for pre-aggregated rows.
    """
    return F.try_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(*partition_cols))
    )


def dataset_fingerprint(*columns: ColumnOrName) -> Column:
    """Aggregate rows into an order-independent fingerprint, to distinguish a rerun from a run on different input."""
    hash_sum = F.zeroifnull(F.sum(F.xxhash64(*columns).cast("decimal(20, 0)")))
    return F.concat_ws("_", F.count("*"), hash_sum).alias("fingerprint")
