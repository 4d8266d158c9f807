"""Reconciliation of staging with the master: merged, pending and unmergeable updates.

Staging is aggregated per ref or per element before joining the master, so hot cases do not skew the joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketline.functions.timelines import AMOUNT, STATE
from docketline.functions.times import truncate_to_month
from docketline.operators.cases import count_rows_per_ref, shared_refs
from docketline.operators.elements import ELEMENT_KEY, elements
from docketline.operators.merge_runs import last_successful_run_start
from docketline.operators.skew import HotCases
from docketline.schemas import MASTER_COLUMNS
from docketline.sources.scratch import materialize


def orphan_staged_events(staging: DataFrame, master: DataFrame) -> DataFrame:
    """Return staged refs missing from the master, with their row and element counts and ingestion time range."""
    staged = staging.groupBy("case_ref").agg(
        F.count("*").alias("staged_rows"),
        F.sum(STATE.length()).alias("n_states"),
        F.sum(AMOUNT.length()).alias("n_amounts"),
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )
    return staged.join(master.select("case_ref").distinct(), "case_ref", "left_anti")


def duplicate_master_refs(master: DataFrame, staging: DataFrame) -> DataFrame:
    """Return refs with multiple master rows. One version means a duplicate insert; more mean a key collision.

    Refs are counted first, so full rows are compared only for duplicate refs.
    """
    duplicate_refs = materialize(shared_refs(master))
    hot_cases = HotCases(duplicate_refs.withColumnRenamed("master_rows", "weight"))
    versions = (
        hot_cases.join(master, duplicate_refs, "left_semi")
        .groupBy(*MASTER_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    staged_rows = F.zeroifnull("staged_rows")
    return (
        versions.groupBy("case_ref")
        .agg(F.sum("copies").alias("master_rows"), F.count("*").alias("versions"))
        .join(
            staging.groupBy("case_ref").agg(F.count("*").alias("staged_rows")),
            "case_ref",
            "left",
        )
        .withColumns({"staged_rows": staged_rows, "blocks_merge": staged_rows > 0})
    )


def live_case_view(master: DataFrame, staging: DataFrame) -> DataFrame:
    """Preview each case's latest state and amount after the next merge, and flag stale master rows."""
    duplicate_refs = materialize(shared_refs(master))
    staged = (
        staging.groupBy("case_ref")
        .agg(
            F.max(STATE.latest()).alias("staged_state"),
            F.max(AMOUNT.latest()).alias("staged_amount"),
        )
        .join(duplicate_refs, "case_ref", "left_anti")
    )
    stored = master.select(
        "case_ref",
        "juzgado",
        STATE.latest().alias("state"),
        AMOUNT.latest().alias("amount"),
    )
    live_state = F.greatest("state", "staged_state")
    live_amount = F.greatest("amount", "staged_amount")
    hot_cases = HotCases(duplicate_refs.withColumnRenamed("master_rows", "weight"))
    return hot_cases.join(stored, staged, "left").select(
        "case_ref",
        "juzgado",
        F.col("state.estado").alias("master_estado"),
        live_state.estado.alias("live_estado"),
        live_state.ts.alias("live_estado_ts"),
        live_amount.importe.alias("live_importe"),
        (
            ~F.equal_null(live_state, "state") | ~F.equal_null(live_amount, "amount")
        ).alias("is_stale"),
    )


def reconcile_staging_with_master(
    staging: DataFrame, master: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count distinct staged elements per month and kind as orphan, merged, conflict, pending or missing.

    Alert on 'missing': the element is mergeable and predates the last successful merge, but is not in the master.
    """
    master_elements = elements(master, "case_ref").withColumn("is_stored", F.lit(True))
    staged_elements = (
        elements(staging, "case_ref", "ingestion_timestamp")
        .unionByName(master_elements, allowMissingColumns=True)
        .groupBy(*ELEMENT_KEY)
        .agg(
            F.min("ingestion_timestamp").alias("first_ingested"),
            F.bool_or("is_stored").alias("is_stored"),
        )
        .filter(F.isnotnull("first_ingested"))
    )
    counts_per_ref = (
        staged_elements.withColumn(
            "was_due", F.col("first_ingested") <= last_successful_run_start(runs)
        )
        .groupBy(
            "case_ref",
            truncate_to_month("first_ingested").alias("ingestion_month"),
            "kind",
            "is_stored",
            "was_due",
        )
        .count()
    )
    status = (
        F.when(F.isnull("master_rows"), "orphan")
        .when(F.col("is_stored"), "merged")
        .when(F.col("master_rows") > 1, "conflict")
        .when(F.col("was_due"), "missing")
        .otherwise("pending")
    )
    return (
        counts_per_ref.join(count_rows_per_ref(master), "case_ref", "left")
        .groupBy("ingestion_month", "kind", status.alias("status"))
        .agg(
            F.sum("count").alias("n_elements"),
            F.count_distinct("case_ref").alias("n_refs"),
        )
    )
