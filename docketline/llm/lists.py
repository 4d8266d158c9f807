"""Array column expressions whose cost is near-linear in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. ``combine`` must be associative, with zero as its identity.

    Each pass doubles the stride. Appending to an accumulator array instead would copy it for every element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda value, idx: combine(value, F.zeroifnull(F.get(acc, idx - stride))),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1))), values, scan_step
    )


def sort_by_keys(values: Column, key_func: Callable[[Column], list[Column]]) -> Column:
    """Sort an array in ascending order of the keys returned by ``key_func``."""
    return F.sort_array(
        F.transform(
            values, lambda value: F.struct(*key_func(value), value.alias("value"))
        )
    )["value"]
