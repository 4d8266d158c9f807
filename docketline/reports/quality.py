"""Data quality reports for the master and staging tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketline.functions.arrays import sorted_distinct
from docketline.functions.columns import is_finite
from docketline.functions.states import ORAL, ORDINARY
from docketline.functions.timelines import AMOUNT, STATE, HistorySpec, ordered_states
from docketline.operators.cases import shared_refs
from docketline.operators.elements import ELEMENT_KEY, elements
from docketline.operators.rules import known_states


def master_quality_profile(master: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return one row per documented data quality rule for the master, with its count of failing rows."""
    unknown_states = F.array_except(F.array_compact("estado.estado"), "known_states")
    row_checks = {
        "unknown_procedure": F.isnull("procedimiento")
        | ~F.col("procedimiento").isin(ORAL, ORDINARY),
        "no_court": F.isnull("juzgado") | (F.col("juzgado") == ""),
        "no_states": F.size("estado") == 0,
        "no_amounts": F.size("cuantia") == 0,
        "null_field": _has_null_field(STATE) | _has_null_field(AMOUNT),
        "repeated_element": _has_repeats(STATE) | _has_repeats(AMOUNT),
        "out_of_order": _is_out_of_order(STATE) | _is_out_of_order(AMOUNT),
        "unknown_state": F.size(unknown_states) > 0,
    }
    return (
        master.withColumn("known_states", known_states(transitions))
        .withColumns(row_checks)
        .agg(
            F.count("*").alias("total_rows"),
            *(F.count_if(check).alias(check) for check in row_checks),
        )
        .withColumn(
            "shared_ref",
            shared_refs(master).agg(F.zeroifnull(F.sum("master_rows"))).scalar(),
        )
        .unpivot("total_rows", None, "check_name", "failing_rows")
        .select("check_name", "failing_rows", "total_rows")
    )


def conflicting_updates(master: DataFrame, staging: DataFrame) -> DataFrame:
    """Find timestamps at which a ref has conflicting states or amounts across master and staging."""
    master_elements = elements(master, "case_ref").withColumn("is_stored", F.lit(True))
    distinct_elements = (
        master_elements.unionByName(
            elements(staging, "case_ref"), allowMissingColumns=True
        )
        .filter(F.isnotnull("ts") & (F.isnotnull("estado") | is_finite("importe")))
        .groupBy(*ELEMENT_KEY)
        .agg(F.bool_or("is_stored").alias("is_stored"))
    )
    per_timestamp = distinct_elements.groupBy("case_ref", "kind", "ts").agg(
        F.count("*").alias("n_values"),
        F.min("estado").alias("min_estado"),
        F.max("estado").alias("max_estado"),
        F.min("importe").alias("min_importe"),
        F.max("importe").alias("max_importe"),
        (F.count("is_stored") > 1).alias("in_master"),
    )
    return per_timestamp.filter("n_values > 1")


def misspelt_states(master: DataFrame, transitions: DataFrame) -> DataFrame:
    """Match state names absent from the transition rules to known states, ignoring case, accents and spacing.

    ``likely_state`` is null if no known state matches.
    """
    normalised_state = F.collate(
        F.trim(F.regexp_replace("estado", r"[\s\p{Z}]+", " ")), "UNICODE_CI_AI"
    )
    likely_state = F.array_min(
        F.filter("known_states", lambda known_state: known_state == normalised_state)
    )
    return (
        master.select(F.inline(ordered_states()))
        .groupBy("estado")
        .agg(
            F.count("*").alias("n_steps"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("known_states", known_states(transitions))
        .filter(~F.array_contains("known_states", F.col("estado")))
        .select(
            "estado",
            likely_state.alias("likely_state"),
            "n_steps",
            "first_ts",
            "last_ts",
        )
    )


def mistyped_refs(staging: DataFrame, master: DataFrame) -> DataFrame:
    """Find orphan staged refs that match a master ref after trimming and lowercasing.

    Their updates would otherwise stay unmerged indefinitely. ``likely_ref`` is null if multiple refs match.
    """
    master_refs = master.select("case_ref").distinct()
    normalised_ref = F.lower(F.trim("case_ref")).alias("spelling")
    candidates = master_refs.groupBy(normalised_ref).agg(
        F.when(F.count("*") == 1, F.min("case_ref")).alias("likely_ref"),
        F.count("*").alias("n_candidates"),
    )
    return (
        staging.groupBy("case_ref")
        .agg(F.count("*").alias("staged_rows"))
        .join(master_refs, "case_ref", "left_anti")
        .select("*", normalised_ref)
        .join(candidates, "spelling")
        .select("case_ref", "likely_ref", "n_candidates", "staged_rows")
    )


def _has_null_field(history: HistorySpec) -> Column:
    return F.exists(
        history.column,
        lambda element: F.isnull(element[history.field]) | F.isnull(element.ts),
    )


def _has_repeats(history: HistorySpec) -> Column:
    return F.size(sorted_distinct(history.column)) < F.size(history.column)


def _is_out_of_order(history: HistorySpec) -> Column:
    timestamps = F.array_compact(f"{history.column}.ts")
    return timestamps != F.sort_array(timestamps)
