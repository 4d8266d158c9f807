"""Global row numbering without moving all rows to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketline.sources.scratch import materialize


def with_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a zero-based ``rank`` column. The ``order_by`` columns must define an ordering without ties.

    Each task numbers one range partition. The partition sizes, one row per shuffle partition, then give
    each partition's offset, so the ranks do not depend on the sampled range boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = materialize(
        sorted_df.withColumns(
            {"slice": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
    )
    partition_sizes = numbered_df.groupBy("slice").agg(
        F.count("*").alias("size"), F.min("row").alias("first_row")
    )
    offset = (
        F.sum("size").over(Window.orderBy("slice")) - F.col("size") - F.col("first_row")
    )
    joined_df = numbered_df.join(
        F.broadcast(partition_sizes.select("slice", offset.alias("shift"))), "slice"
    )
    return joined_df.select(*df.columns, (F.col("row") + F.col("shift")).alias("rank"))
