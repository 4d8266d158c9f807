"""Tests comparing reports that search or iterate over transition rules with pure-Python reference implementations."""

import heapq
from collections import defaultdict
from datetime import timedelta
from itertools import count, pairwise
from statistics import fmean

import pytest

from docketline.operators.rules import MAX_RULES, TransitionGraph
from docketline.queries import reports
from docketline.reports.conformance import conformance_distance
from docketline.sources.procedures import standard_transitions
from tests import brute_force
from tests.made_up import case, make_states
from tests.support import assert_same_rows, rows_of, read_table_rows


def get_allowed_transitions(data_dir: str) -> dict[tuple, set]:
    allowed = defaultdict(set)
    for rule in read_table_rows(data_dir, "procedure_transitions"):
        allowed[rule["procedimiento"], rule["from_state"]] |= {rule["to_state"]} - {
            None
        }
    return allowed


def compute_min_edit_distance(states: list[str], flow: str, allowed: dict) -> int:
    """Return the minimum number of insertions and deletions, using Dijkstra over (steps consumed, last state)."""
    tie_breaker = count()
    queue = [(0, next(tie_breaker), 0, None)]
    visited = set()
    while True:
        cost, _, consumed, state = heapq.heappop(queue)
        if consumed == len(states):
            return cost
        if (consumed, state) not in visited:
            visited.add((consumed, state))
            edits = [
                (1, consumed + 1, state),
                *((1, consumed, inserted) for inserted in allowed[flow, state]),
            ]
            edits += [
                (0, consumed + 1, matched)
                for matched in allowed[flow, state] & {states[consumed]}
            ]
            for edit_cost, *next_node in edits:
                heapq.heappush(queue, (cost + edit_cost, next(tie_breaker), *next_node))


def test_conformance_distance_for_common_deviations(spark, frame):
    distances = {
        "": 0,
        "Demanda, Contestación, Sentencia": 0,
        "Demanda, Vista, Sentencia": 1,
        "Demanda, Demanda, Contestación": 1,
        "Demanda, contestación, Vista, Sentencia": 2,
        "Recurso": 1,
    }
    master = [
        case(route, make_states(*zip(filter(None, route.split(", ")), count())))
        for route in distances
    ]
    scored_df = conformance_distance(
        frame("case_master", master), standard_transitions(spark)
    )
    assert {
        row["case_ref"]: row["deviations"] for row in rows_of(scored_df)
    } == distances


def test_conformance_distance_matches_min_edit_distance(spark, data_dir):
    allowed = get_allowed_transitions(data_dir)
    expected = []
    for row in read_table_rows(data_dir, "case_master"):
        flow = brute_force.flow(row)
        states = [state for _, state in brute_force.get_distinct_steps(row)]
        deviations = compute_min_edit_distance(states, flow, allowed)
        expected.append(
            {
                "case_ref": row["case_ref"],
                "flow": flow,
                "n_steps": len(states),
                "deviations": deviations,
            }
        )
    assert_same_rows(reports.conformance_distance(spark, data_dir), expected)


def test_expected_days_to_decision_matches_value_iteration(spark, data_dir):
    allowed = get_allowed_transitions(data_dir)
    transitions = defaultdict(list)
    for row in read_table_rows(data_dir, "case_master"):
        flow = brute_force.flow(row)
        for (start, state), (end, target) in pairwise(
            brute_force.get_distinct_steps(row)
        ):
            if target in allowed[flow, state] and state not in (
                "Sentencia",
                "Sentencia definitiva",
            ):
                transitions[flow, state].append(
                    ((end - start) / timedelta(days=1), (flow, target))
                )

    days = {}
    for _ in range(50):
        days = {
            source: fmean(gap + days.get(target, 0) for gap, target in outgoing)
            for source, outgoing in transitions.items()
        }
    expected = [
        {
            "flow": flow,
            "estado": state,
            "moves": len(transitions[flow, state]),
            "expected_days": value,
        }
        for (flow, state), value in days.items()
    ]
    assert_same_rows(reports.expected_days_to_decision(spark, data_dir), expected)


def test_transition_graph_rejects_table_exceeding_max_rules(frame):
    rules = [
        {"rule_id": rule_id, "procedimiento": "Verbal", "prob": 1.0}
        for rule_id in range(MAX_RULES + 1)
    ]
    with pytest.raises(ValueError, match="procedure rules"):
        TransitionGraph(frame("procedure_transitions", rules))
