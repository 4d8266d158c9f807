"""Materialize narrow summary tables of a corpus, such as fingerprints, sizes and per-document results."""

from pyspark.sql import DataFrame

from docketline.sources.scratch import materialize

# A summary is assumed to be at least this many times smaller than the texts.
_PARTITION_REDUCTION_FACTOR = 16


def compact_partitions(summary: DataFrame) -> DataFrame:
    """Repartition a summary into fewer partitions, keeping enough to use all cores.

    The session's shuffle partition count is sized for the texts, so using it here would write many small files.
    """
    spark = summary.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return summary.repartition(
        min(
            shuffle_partitions,
            max(
                spark.sparkContext.defaultParallelism,
                shuffle_partitions // _PARTITION_REDUCTION_FACTOR,
            ),
        )
    )


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize a summary as a scratch table with a small number of files."""
    return materialize(compact_partitions(summary))
