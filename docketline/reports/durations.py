"""Duration statistics for state transitions and whole cases."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketline.functions.states import is_pending
from docketline.functions.times import (
    DAY,
    MICROSECOND,
    at,
    micros_to_unit,
    full_periods_between,
)
from docketline.operators.cases import (
    TRANSITION_KEY,
    get_filed_cases,
    moves,
    with_states_as_of,
)
from docketline.operators.quantiles import duration_quantiles
from docketline.operators.rules import rules_by_flow
from docketline.sources.scratch import materialize

_MEDIAN_AND_P90 = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}


def step_durations(master: DataFrame) -> DataFrame:
    """Compute the exact mean, median, 90th percentile and maximum duration of each state transition."""
    gap_stats = duration_quantiles(
        moves(master), TRANSITION_KEY, "gap", **_MEDIAN_AND_P90
    )
    return gap_stats.select(
        *TRANSITION_KEY,
        F.col("n").alias("n_gaps"),
        *_micros_to_days("mean", "median", "p90", "max"),
    )


def timeline_gap_anomalies(
    master: DataFrame, min_samples: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return outlier gaps that exceed Q3 + ``iqr_multiplier`` * IQR for the same transition and flow.

    Transitions observed fewer than ``min_samples`` times are skipped because their quartiles are unreliable.
    """
    gaps = materialize(
        moves(master).select("case_ref", *TRANSITION_KEY, "to_ts", "gap")
    )
    quartiles = duration_quantiles(
        gaps, TRANSITION_KEY, "gap", q1=Fraction(1, 4), q3=Fraction(3, 4)
    )
    threshold = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    thresholds = materialize(
        quartiles.filter(F.col("n") >= min_samples).select(
            *TRANSITION_KEY, threshold.alias("limit")
        )
    )
    outliers = gaps.join(thresholds, list(TRANSITION_KEY)).filter(
        F.col("gap") > F.col("limit")
    )
    return outliers.select(
        "case_ref", *TRANSITION_KEY, "to_ts", *_micros_to_days("gap", "limit")
    )


def time_to_judgment_by_court(master: DataFrame) -> DataFrame:
    """Count filed and judged cases per court and flow, with the exact mean, median and p90 time to judgment."""
    cases = get_filed_cases(master).withColumn(
        "wait", full_periods_between("filed_ts", "judged_ts", MICROSECOND)
    )
    wait_stats = duration_quantiles(
        cases, ["juzgado", "flow"], "wait", **_MEDIAN_AND_P90
    )
    summary = wait_stats.withColumnsRenamed({"n_rows": "n_filed", "n": "n_judged"})
    return summary.select(
        "juzgado",
        "flow",
        "n_filed",
        "n_judged",
        *_micros_to_days("mean", "median", "p90"),
    )


def judgment_survival_curve(master: DataFrame, observed_until: datetime) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of time to judgment for each flow, in whole days.

    Cases with no judgment by ``observed_until`` are right-censored rather than excluded.
    """
    n_days = full_periods_between(
        "filed_ts", F.coalesce("judged_ts", at(observed_until)), DAY
    )
    duration_counts = (
        get_filed_cases(with_states_as_of(master, observed_until))
        .groupBy("flow", n_days.alias("n_days"))
        .agg(F.count("*").alias("n_cases"), F.count("judged_ts").alias("n_judged"))
    )
    flow_window = Window.partitionBy("flow")
    conditional_survival = 1 - F.col("n_judged") / F.col("at_risk")
    return duration_counts.withColumn(
        "at_risk", F.sum("n_cases").over(flow_window.orderBy(F.desc("n_days")))
    ).select(
        "flow",
        "n_days",
        "at_risk",
        "n_judged",
        (F.col("n_cases") - F.col("n_judged")).alias("n_censored"),
        F.product(conditional_survival)
        .over(flow_window.orderBy("n_days"))
        .alias("still_waiting"),
    )


def expected_days_to_decision(
    master: DataFrame, transitions: DataFrame, iterations: int = 50
) -> DataFrame:
    """Estimate the days from each pending state to the next judgment by value iteration over allowed transitions.

    Cases are scanned once and aggregated to a count and total duration per rule. The iteration then runs
    on those small aggregates within a single row per flow.
    """
    per_rule = (
        moves(master)
        .filter(is_pending("from_state"))
        .groupBy(*TRANSITION_KEY)
        .agg(
            F.count("*").alias("moves"), F.sum(micros_to_unit("gap", DAY)).alias("days")
        )
        .join(rules_by_flow(transitions), list(TRANSITION_KEY), "left_semi")
    )
    out_edges = F.collect_list(F.struct("to_state", "moves", "days")).alias("exits")
    per_state = (
        per_rule.repartition("flow")
        .groupBy("flow", "from_state")
        .agg(F.sum("moves").alias("moves"), out_edges)
    )
    states = F.map_from_entries(
        F.collect_list(F.struct("from_state", F.struct("moves", "exits")))
    )
    per_flow = per_state.groupBy("flow").agg(states.alias("states"))

    def update_estimates(estimates: Column, iteration: Column) -> Column:
        def add_edge_days(acc: Column, edge: Column) -> Column:
            return (
                acc
                + edge.days
                + edge.moves * F.coalesce(estimates[edge.to_state], F.lit(0.0))
            )

        return F.transform_values(
            "states",
            lambda _, state: F.aggregate(state.exits, F.lit(0.0), add_edge_days)
            / state.moves,
        )

    initial_estimates = F.create_map().cast("map<string, double>")
    estimates = F.aggregate(
        F.sequence(F.lit(1), F.lit(iterations)), initial_estimates, update_estimates
    )
    exploded = per_flow.select(
        "*", F.explode(estimates).alias("estado", "expected_days")
    )
    return exploded.select(
        "flow",
        "estado",
        F.col("states")[F.col("estado")].moves.alias("moves"),
        "expected_days",
    )


def _micros_to_days(*columns: str) -> list[Column]:
    return [micros_to_unit(column, DAY).alias(f"{column}_days") for column in columns]
