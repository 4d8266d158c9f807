"""Array column helpers that run in at most O(n log n) time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketline.functions.columns import ColumnOrName


def bind_once(expr: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(expr)``, evaluating ``expr`` once. Inside a lambda, Spark would re-evaluate every reference."""
    return F.transform(F.array(expr), lambda x: fn(x))[0]


def sorted_distinct(structs: ColumnOrName) -> Column:
    """Sort an array of structs in ascending order and deduplicate it using null-safe equality.

    ``array_distinct`` is quadratic for structs, which is too slow for the long history of a mass claim.
    """

    def deduplicate(sorted_array: Column) -> Column:
        return F.filter(
            sorted_array,
            lambda item, index: ~item.eqNullSafe(F.get(sorted_array, index - 1)),
        )

    return bind_once(F.sort_array(structs), deduplicate)


def neighbours(array_col: str) -> Column:
    """Return the n + 1 adjacent (before, after) pairs of an n-element array, padded with null at both ends."""
    return F.arrays_zip(
        F.concat(F.array(F.lit(None)), array_col).alias("before"),
        F.col(array_col).alias("after"),
    )


def last_element(array_col: ColumnOrName) -> Column:
    """Return the last element of an array, or null if it is empty."""
    return F.try_element_at(array_col, F.lit(-1))


def has_null(array_col: ColumnOrName) -> Column:
    return F.exists(array_col, F.isnull)
