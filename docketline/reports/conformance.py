"""Conformance checks of case histories against their procedure's rules."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketline.functions.arrays import neighbours, sorted_distinct
from docketline.functions.columns import with_pushdown_barrier, share_of_total
from docketline.functions.states import FILING, flow
from docketline.functions.timelines import (
    first_reached_at,
    ordered_states,
    valid_amounts,
    valid_states,
)
from docketline.operators.cases import TRANSITION_KEY, moves
from docketline.operators.joins import lookup
from docketline.operators.rules import TransitionGraph, rules_by_flow


def transition_violations(master: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return transitions between consecutive steps that match no rule for the case's flow."""
    violations = moves(master).join(
        rules_by_flow(transitions), list(TRANSITION_KEY), "left_anti"
    )
    return violations.select(
        "case_ref", "flow", "step_no", "from_state", "from_ts", "to_state", "to_ts"
    )


def first_state_violations(master: DataFrame) -> DataFrame:
    """Return cases that do not start with a filing; ``demanda_ts`` distinguishes misdated from missing filings."""
    cases = master.withColumn(
        "step", with_pushdown_barrier(F.array_min(valid_states()))
    )
    return cases.filter(F.col("step.estado") != FILING).select(
        "case_ref",
        "juzgado",
        F.col("step.estado").alias("first_estado"),
        F.col("step.ts").alias("first_ts"),
        first_reached_at(FILING).alias("demanda_ts"),
    )


def amount_violations(master: DataFrame) -> DataFrame:
    """Return amounts that are negative or exceed the previous one. Timestamp ties sort by descending amount."""
    sortable_amounts = F.transform(
        valid_amounts(), lambda e: F.struct(e.ts, (-e.importe).alias("rank"), e.importe)
    )
    amount = F.col("after.importe")
    previous_amount = F.col("before.importe")
    return (
        master.select("case_ref", sorted_distinct(sortable_amounts).alias("amounts"))
        .select("case_ref", F.inline(neighbours("amounts")))
        .select(
            "case_ref",
            "after.ts",
            "after.importe",
            previous_amount.alias("previous_importe"),
            F.coalesce(amount > previous_amount, F.lit(False)).alias("rises"),
            (amount < 0).alias("is_negative"),
        )
        .filter("rises OR is_negative")
    )


def transition_matrix(master: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compare observed transition frequencies with their configured probabilities.

    A null ``from_state`` marks the start of a case; a null ``to_state`` means there is no next step yet.
    """
    combined = moves(master, with_ends=True).unionByName(
        rules_by_flow(transitions), allowMissingColumns=True
    )
    matrix = combined.groupBy(*TRANSITION_KEY).agg(
        F.count("step_no").alias("moves"), F.max("prob").alias("configured_prob")
    )
    observed_share = share_of_total("moves", "flow", "from_state").alias(
        "observed_share"
    )
    return matrix.select(*TRANSITION_KEY, "moves", observed_share, "configured_prob")


def skipped_states(master: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return invalid transitions with the minimum number of skipped states (null if the target is unreachable).

    A transition that only skips states suggests missing updates rather than an incorrect one.
    """
    observed_transitions = moves(master, with_ends=True).filter(F.isnotnull("to_state"))
    counts = observed_transitions.groupBy(*TRANSITION_KEY).agg(
        F.count("*").alias("moves")
    )
    return lookup(counts, TransitionGraph(transitions).chains(), TRANSITION_KEY).filter(
        "n_skipped IS DISTINCT FROM 0"
    )


def conformance_distance(master: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute each case's edit distance (insertions and deletions) to a valid history for its flow.

    Deleting every step is always valid, so the algorithm maximises the savings over that baseline.
    Keeping a step saves one edit, minus the insertions needed since the previous kept step. A single
    dynamic programming pass tracks the best savings per last kept state, so the cost is linear in the
    number of steps, even for a mass claim.
    """
    cost_map, n_states = _build_insertion_cost_map(TransitionGraph(transitions))
    initial_savings = F.concat(F.array(F.lit(0)), F.array_repeat(F.lit(None), n_states))

    def update_savings(savings: Column, entry: Column) -> Column:
        candidate = 1 + F.array_max(
            F.zip_with(savings, entry.inserted, lambda saving, cost: saving - cost)
        )
        return F.transform(
            savings,
            lambda saving, index: F.greatest(
                saving, F.when(index == entry.slot, candidate)
            ),
        )

    cost_entries = F.transform(
        "steps.estado", lambda state: cost_map[F.col("flow")][state]
    )
    n_steps = F.size("steps").cast("bigint")
    deviations = n_steps - F.array_max(
        F.aggregate(cost_entries, initial_savings, update_savings)
    )
    cases = master.select("case_ref", flow(), ordered_states().alias("steps"))
    return cases.select(
        "case_ref", "flow", n_steps.alias("n_steps"), deviations.alias("deviations")
    )


def _build_insertion_cost_map(graph: TransitionGraph) -> tuple[Column, int]:
    """Return a constant map of insertion costs keyed by flow and target state, and the number of states.

    ``slot`` is the target state's index, with 0 reserved for the start of a case. ``inserted`` holds, for
    each source index, the number of intermediate states on the shortest path, or null if there is no path.
    """
    path_costs = graph.shortest_chains()
    states = [None, *sorted({state for _, _, state in path_costs})]
    cost_map = {flow_name: {} for flow_name, _, _ in path_costs}
    for flow_name, _, state in path_costs:
        insertion_costs = [
            path_costs.get((flow_name, from_state, state)) for from_state in states
        ]
        cost_map[flow_name][state] = {
            "slot": states.index(state),
            "inserted": insertion_costs,
        }
    schema = "map<string, map<string, struct<slot: int, inserted: array<int>>>>"
    return F.from_json(F.lit(json.dumps(cost_map)), schema), len(states) - 1
