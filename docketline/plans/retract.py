"""Roll back a faulty publisher run by removing master elements that came only from its time range."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketline.functions.timelines import AMOUNT, HISTORIES, STATE, HistorySpec
from docketline.functions.times import MICROSECOND
from docketline.operators.cases import filter_unique_refs
from docketline.operators.elements import ELEMENT_KEY, elements
from docketline.operators.joins import lookup
from docketline.sources.scratch import materialize
from docketline.sources.tables import (
    CASES,
    mark_registry_unchanged,
    open_master,
    record_retraction,
    staging_table,
    exclude_retracted,
)


def retract_updates(
    trusted_master: DataFrame,
    master_location: str,
    staging_location: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Remove elements staged in ``[start, end)`` that do not appear in any other valid source.

    An element is kept if it appears in a non-retracted staged row or in ``trusted_master``, an earlier snapshot.
    Order and duplicates are preserved in the remaining elements, and rows with duplicate refs are left
    unchanged. Staging is not modified; the master records the time range so that later merges exclude it.

    Returns one row per affected case, with removal counts and its state and amount before and after.
    """
    spark = trusted_master.sparkSession
    master = open_master(spark, master_location)
    staging = staging_table(spark, staging_location)
    is_new_period = record_retraction(master, start, end)
    candidates = materialize(
        _distinct_elements(staging.read(start - MICROSECOND, end - MICROSECOND))
    )
    columns = ("case_ref", AMOUNT.column, STATE.column)
    valid_rows = (
        exclude_retracted(staging.read(), master)
        .select(*columns)
        .union(trusted_master.select(*columns))
    )
    valid_elements = _distinct_elements(
        lookup(
            valid_rows,
            candidates.select("case_ref").distinct(),
            ["case_ref"],
            "left_semi",
        )
    )
    retracted = materialize(
        lookup(candidates, valid_elements, ELEMENT_KEY, "left_anti")
    )

    cases = materialize(
        filter_unique_refs(
            master.read(CASES, only=retracted.select("case_ref").distinct())
        )
    )
    corrected = materialize(_remove_retracted_elements(cases, retracted))
    if master.upsert(CASES, corrected.drop("before")) or is_new_period:
        mark_registry_unchanged(master)
        master.commit()
    return corrected.select(
        "case_ref",
        (F.col("before.n_states") - STATE.length()).alias("states_removed"),
        (F.col("before.n_amounts") - AMOUNT.length()).alias("amounts_removed"),
        F.col("before.estado").alias("estado_before"),
        STATE.latest().estado.alias("estado_after"),
        F.col("before.importe").alias("importe_before"),
        AMOUNT.latest().importe.alias("importe_after"),
    )


def _distinct_elements(df: DataFrame) -> DataFrame:
    return elements(df, "case_ref").select(*ELEMENT_KEY).distinct()


def _remove_retracted_elements(cases: DataFrame, retracted: DataFrame) -> DataFrame:
    """Return the affected cases with retracted elements removed and their previous values summarised in ``before``."""
    occurrences = lookup(
        elements(cases, "case_ref"), retracted, ELEMENT_KEY, "left_semi"
    )
    index_aggs = [
        F.collect_list(F.when(F.col("kind") == spec.kind, F.col("pos") - 1)).alias(
            spec.kind
        )
        for spec in HISTORIES
    ]
    retracted_indices = occurrences.groupBy("case_ref").agg(
        F.struct(*index_aggs).alias("lost")
    )

    def filter_history(spec: HistorySpec) -> Column:
        indices = F.transform(spec.column, lambda _, index: index.cast("bigint"))
        return F.transform(
            F.array_except(indices, f"lost.{spec.kind}"),
            lambda index: F.col(spec.column)[index],
        )

    before_summary = F.struct(
        STATE.length().alias("n_states"),
        AMOUNT.length().alias("n_amounts"),
        STATE.latest().estado.alias("estado"),
        AMOUNT.latest().importe.alias("importe"),
    )
    updated_cols = {"before": before_summary} | {
        spec.column: filter_history(spec) for spec in HISTORIES
    }
    return (
        cases.join(retracted_indices, "case_ref").withColumns(updated_cols).drop("lost")
    )
