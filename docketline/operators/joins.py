"""Lookup join that tolerates skew on the large side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution cannot split a skewed join that shares its shuffle with an upstream or downstream
    aggregation. Null-safe keys are hashed differently from grouping keys, so this join never shares that shuffle.
    """
    key_aliases = {key: f"_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
