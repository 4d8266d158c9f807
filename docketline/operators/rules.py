"""State transition rules for each procedure, and the lookup tables derived from them.

The rules are configuration: a few dozen rows, independent of case volume. Properties of the
transition graph are computed once and then joined to the cases as small lookup tables.
"""

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 1_000

# A state name. None marks the start of a case in from_state and the end of a case in to_state.
State = str | None


def rules_by_flow(transitions: DataFrame) -> DataFrame:
    """Return flow, from_state, to_state and prob for each rule."""
    return transitions.select(
        F.col("procedimiento").alias("flow"), "from_state", "to_state", "prob"
    )


def known_states(transitions: DataFrame) -> Column:
    """Return an array of the distinct state names referenced by the rules."""
    state_names = transitions.select(
        F.explode(F.array("from_state", "to_state")).alias("name")
    )
    return state_names.agg(F.collect_set("name")).scalar()


class TransitionGraph:
    """Directed graph of the state transition rules for each flow."""

    def __init__(self, transitions: DataFrame):
        self._spark = transitions.sparkSession
        rules = rules_by_flow(transitions).take(MAX_RULES + 1)
        if len(rules) > MAX_RULES:
            raise ValueError(
                f"more than {MAX_RULES} procedure rules: this is not the configuration table"
            )
        self._next: dict[tuple[str, State], list[tuple[str, float]]] = defaultdict(list)
        for rule in rules:
            if rule.to_state is not None:
                self._next[rule.flow, rule.from_state].append(
                    (rule.to_state, rule.prob)
                )

    def shortest_chains(self) -> dict[tuple[str, State, str], int]:
        """Map each reachable (flow, from_state, to_state) to the number of intermediate states on its shortest path."""
        intermediate_counts = {}
        for flow, source in self._next:
            frontier, depth = {source}, 0
            while frontier:
                successors = {
                    target
                    for state in frontier
                    for target, _ in self._next.get((flow, state), [])
                }
                frontier = {
                    state
                    for state in successors
                    if (flow, source, state) not in intermediate_counts
                }
                intermediate_counts |= {
                    (flow, source, state): depth for state in sorted(frontier)
                }
                depth += 1
        return intermediate_counts

    def chains(self) -> DataFrame:
        """Return ``shortest_chains`` as a DataFrame of flow, from_state, to_state and n_skipped."""
        rows = [
            (*path_key, n_skipped)
            for path_key, n_skipped in self.shortest_chains().items()
        ]
        return self._table(rows, to_state="string", n_skipped="int64")

    def outlook(self, horizon: int) -> DataFrame:
        """Return, per flow, the probability (``chance``) of being in estado exactly steps_ahead steps after from_state."""
        rows = []
        for flow, source in self._next:
            state_probs = {source: 1.0}
            for steps_ahead in range(1, horizon + 1):
                next_probs = Counter()
                for state, state_prob in state_probs.items():
                    for target, transition_prob in self._next.get((flow, state), []):
                        next_probs[target] += state_prob * transition_prob
                state_probs = next_probs
                rows += [
                    (flow, source, steps_ahead, state, state_prob)
                    for state, state_prob in state_probs.items()
                ]
        return self._table(rows, steps_ahead="int64", estado="string", chance="double")

    def _table(self, rows: list[tuple], **extra_column_types: str) -> DataFrame:
        """Build a DataFrame via Arrow so Spark embeds the rows in the plan and knows their size for join planning."""
        column_types = {"flow": "string", "from_state": "string", **extra_column_types}
        records = [dict(zip(column_types, row, strict=True)) for row in rows]
        return self._spark.createDataFrame(
            pa.Table.from_pylist(records, pa.schema(column_types.items()))
        )
