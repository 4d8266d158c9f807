"""Audit log of the changes a merge makes to each case."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketline.operators.elements import ELEMENT_KEY, elements
from docketline.sources.tables import audit_table


def compute_merge_audit(master: DataFrame, staging: DataFrame) -> DataFrame:
    """Return elements added, duplicates removed and the before/after state for each case a merge would change.

    Aggregates by element and then by ref instead of running the merge, so no history arrays are rebuilt.
    """
    element_counts = (
        _explode_with_row_markers(master)
        .withColumn("is_stored", F.lit(True))
        .unionByName(_explode_with_row_markers(staging), allowMissingColumns=True)
        .groupBy(*ELEMENT_KEY)
        .agg(F.count("is_stored").alias("stored"), F.count("*").alias("copies"))
    )
    kind, n_stored = F.col("kind"), F.col("stored")
    state = F.when(kind == "state", F.struct("ts", "estado"))
    case_changes = element_counts.groupBy("case_ref").agg(
        F.bool_or(kind.isNull() & (n_stored == 1) & (F.col("copies") > 1)).alias(
            "is_merged"
        ),
        F.count_if((kind == "state") & (n_stored == 0)).alias("states_added"),
        F.count_if((kind == "amount") & (n_stored == 0)).alias("amounts_added"),
        F.sum(
            F.when(kind.isNotNull() & (n_stored > 1), n_stored - 1).otherwise(0)
        ).alias("repeats_removed"),
        F.max(F.when(n_stored > 0, state)).estado.alias("estado_before"),
        F.max(state).estado.alias("estado_after"),
    )
    return case_changes.filter(
        "is_merged AND states_added + amounts_added + repeats_removed > 0"
    ).drop("is_merged")


def log_merge(
    master: DataFrame, staging: DataFrame, audit_location: str, run_id: str
) -> DataFrame:
    """Append the pending merge's changes to the audit table and return the run's rows. Idempotent per ``run_id``."""
    audit = audit_table(master.sparkSession, audit_location).create()
    audit.append(
        compute_merge_audit(master, staging).withColumn("run_id", F.lit(run_id)), run_id
    )
    return audit.read_batch(run_id)


def _explode_with_row_markers(df: DataFrame) -> DataFrame:
    """Explode the histories and add a null-kind marker per input row, so one aggregation counts elements and rows."""
    return elements(df, "case_ref").unionByName(
        df.select("case_ref"), allowMissingColumns=True
    )
