"""Deterministic case state forecasts based on the configured transition probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketline.functions.states import flow
from docketline.functions.timelines import latest_state_element
from docketline.operators.joins import lookup
from docketline.operators.rules import TransitionGraph, rules_by_flow

_CURRENT_STATE_KEY = ("flow", "from_state")


def next_state_candidates(master: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return one row per case and possible next state, with its transition probability.

    A null ``next_state`` means the case ends, which has probability 1 when no rule applies.
    """
    return lookup(
        _with_current_state(master), rules_by_flow(transitions), _CURRENT_STATE_KEY
    ).select(
        "case_ref",
        "flow",
        F.col("from_state").alias("last_estado"),
        F.col("to_state").alias("next_state"),
        F.coalesce("prob", F.lit(1.0)).alias("prob"),
    )


def caseload_projection(
    master: DataFrame, transitions: DataFrame, horizon: int = 8
) -> DataFrame:
    """Project the expected case count per court and state, 1 to ``horizon`` steps ahead.

    Cases are counted once per court, flow and current state, then weighted by the probability of each future state.
    """
    current_counts = (
        _with_current_state(master).groupBy("juzgado", *_CURRENT_STATE_KEY).count()
    )
    return (
        lookup(
            current_counts,
            TransitionGraph(transitions).outlook(horizon),
            _CURRENT_STATE_KEY,
            "inner",
        )
        .groupBy("juzgado", "steps_ahead", "estado")
        .agg(F.sum(F.col("count") * F.col("chance")).alias("expected_cases"))
        .filter("expected_cases > 0")
    )


def _with_current_state(master: DataFrame) -> DataFrame:
    return master.select(
        "case_ref", "juzgado", flow(), latest_state_element().estado.alias("from_state")
    )
