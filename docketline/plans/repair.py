"""Deduplicate master rows so that the updates they block can be merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketline.operators.cases import shared_refs
from docketline.sources.scratch import materialize
from docketline.sources.tables import CASES, open_master


def remove_repeated_inserts(spark: SparkSession, master_location: str) -> DataFrame:
    """Drop exact duplicate rows from the master and return the affected refs.

    Distinct cases that share a ref are all kept because they need manual review; such a ref is
    not ``is_mergeable``. The next full or incremental merge applies the updates held for the other refs.
    """
    master = open_master(spark, master_location)
    cases = master.read(CASES)
    duplicate_refs = materialize(shared_refs(cases).select("case_ref"))
    row_counts = materialize(
        master.read(CASES, only=duplicate_refs)
        .groupBy(*cases.columns)
        .agg(F.count("*").alias("copies"))
    )
    repaired_refs = (
        row_counts.groupBy("case_ref")
        .agg(
            (F.sum("copies") - F.count("*")).alias("rows_removed"),
            (F.count("*") == 1).alias("is_mergeable"),
        )
        .filter("rows_removed > 0")
    )
    if master.upsert(
        CASES, row_counts.drop("copies").join(repaired_refs, "case_ref", "left_semi")
    ):
        master.commit()
    return repaired_refs
