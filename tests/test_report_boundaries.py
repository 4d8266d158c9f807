"""Test each report's boundary conditions on small synthetic datasets with hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from docketline import queries
from docketline.functions.times import DAY, HOUR, MICROSECOND, MINUTE
from docketline.queries.periods import REPORTING_TIME as NOW
from docketline.sources.procedures import STANDARD_RULES
from tests.made_up import (
    make_amounts,
    case,
    day_timestamp,
    make_delivery,
    make_states,
    update,
    write_tables,
)
from tests.support import assert_same_rows

JUNE, JULY, AUGUST = (date(2024, month, 1) for month in (6, 7, 8))
TRANSITION_RULES = [
    {
        "rule_id": 0,
        "procedimiento": flow,
        "from_state": source,
        "to_state": target,
        "prob": prob,
    }
    for flow, rules in STANDARD_RULES.items()
    for source, target, prob in rules
]

# A judgment and a hearing with the same timestamp leave the case pending, since "Vista" sorts after "Sentencia".
TIED_CASE = case(
    "tied",
    make_states(("Vista", 4), ("Demanda", 0), ("Sentencia", 4), ("Demanda", 0)),
    make_amounts((5.0, 1), (7.0, 1)),
)
JUDGED_CASE = case(
    "judged",
    make_states(("Demanda", 0), ("Sentencia", 2), (None, 9)),
    make_amounts((-2.0, 0), (math.nan, 1)),
)
BLANK_CASE = case(
    "blank", make_states(("Demanda", None)), procedimiento=None, juzgado=None
)
CASES = [TIED_CASE, JUDGED_CASE, BLANK_CASE, BLANK_CASE]


def make_state_history(*steps: tuple[str, datetime]) -> list[dict]:
    return [{"estado": state, "ts": ts} for state, ts in steps]


def make_runs(**hours_by_outcome: list[float]) -> list[dict]:
    starts = [
        (outcome, hour) for outcome, hours in hours_by_outcome.items() for hour in hours
    ]
    return [
        {"run_id": 0, "started_at": day_timestamp(0) + hour * HOUR, "outcome": outcome}
        for outcome, hour in starts
    ]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on the given tables with the standard transition rules."""

    def run_report(name: str, master=(), staging=(), **tables):
        tables |= {
            "case_master": list(master),
            "case_staging": list(staging),
            "procedure_transitions": TRANSITION_RULES,
        }
        return queries.get_query_registry()[name](
            spark, write_tables(tmp_path / name, tables)
        )

    return run_report


def assert_columns_equal(df, columns: str, *expected: tuple) -> None:
    assert_same_rows(
        df.select(*columns.split()),
        [dict(zip(columns.split(), row, strict=True)) for row in expected],
    )


def test_dashboard_kpis(report):
    columns = (
        "n_cases n_pending n_steps steps_per_case total_current_amount mean_gap_days"
    )
    assert_columns_equal(
        report("dashboard_kpis", CASES), columns, (4, 3, 5, 1.25, 5.0, 2.0)
    )


def test_null_procedure_is_grouped_separately(report):
    assert_columns_equal(
        report("cases_by_procedure", CASES),
        "procedimiento n_cases share",
        ("Verbal", 2, 0.5),
        (None, 2, 0.5),
    )


def test_courts_with_equal_workloads_share_a_rank(report):
    df = report("court_workload", [*CASES, case("other", juzgado="")])
    expected = (None, 2, 2, 0, 1), ("Juzgado 1", 2, 1, 5, 2), ("", 1, 1, 0, 2)
    assert_columns_equal(
        df, "juzgado n_cases n_pending n_steps workload_rank", *expected
    )


def test_top_states_breaks_ties_by_name_and_computes_shares_before_limit(report):
    df = report(
        "top_states",
        [case("a", make_states(*((state, 0) for state in "fedcba"), ("f", 1)))],
    )
    expected = (1, "f", 2 / 7), *(
        (rank, state, 1 / 7) for rank, state in enumerate("abcd", 2)
    )
    assert_columns_equal(
        df.filter("grouping_level = 'all'"), "state_rank estado share", *expected
    )


def test_funnel_includes_unreached_states(report):
    df = report("state_funnel", CASES).filter("estado = 'Sentencia'")
    assert_columns_equal(
        df,
        "flow n_reached n_current share_reached",
        ("Verbal", 2, 1, 1.0),
        ("Ordinario", 0, 0, 0.0),
    )


def test_month_without_steps_counts_as_zero(report):
    df = report(
        "steps_by_month",
        [case("a", make_states(("Vista", 0), ("Vista", 29.999), ("Vista", 61)))],
    )
    columns = "step_month n_steps n_cases cumulative_steps change_from_previous"
    assert_columns_equal(df, columns, (JUNE, 2, 1, 2, 2), (AUGUST, 1, 1, 3, 1))


def test_cube_distinguishes_null_court_from_grand_total(report):
    df = report("caseload_cube", CASES).filter(
        "rolled_up IN (5, 7) AND juzgado IS NULL"
    )
    assert_columns_equal(
        df, "rolled_up n_cases n_priced total_amount", (5, 2, 0, None), (7, 4, 2, 5.0)
    )


def test_incomplete_elements_count_for_latest_values_but_not_case_status(report):
    expected_latest = (
        ("tied", "Vista", 7.0),
        ("judged", None, math.nan),
        *[("blank", "Demanda", None)] * 2,
    )
    assert_columns_equal(
        report("latest_state_and_amount", CASES),
        "case_ref last_estado last_importe",
        *expected_latest
    )
    extra_cases = [
        case("odd", make_states(("sentencia", 1))),
        case("final", make_states(("Sentencia definitiva", 1))),
    ]
    expected_statuses = (
        ("tied", "open"),
        ("judged", "appealable"),
        ("blank", "open"),
        ("odd", "unknown"),
        ("final", "closed"),
    )
    assert_columns_equal(
        report("case_status", CASES[:3] + extra_cases),
        "case_ref status",
        *expected_statuses
    )


def test_steps_with_equal_timestamps_are_ordered_by_name(report):
    expected = (
        (1, "Demanda", day_timestamp(4), None),
        (2, "Sentencia", day_timestamp(4), 4.0),
        (3, "Vista", None, 0.0),
    )
    assert_columns_equal(
        report("state_timeline", [TIED_CASE, BLANK_CASE]),
        "step_no estado valid_to days_since_previous",
        *expected
    )
    expected_routes = ("Demanda > Sentencia > Vista", 4.0), ("", None)
    assert_columns_equal(
        report("procedure_variants", [TIED_CASE, BLANK_CASE]),
        "route mean_days",
        *expected_routes
    )


def test_milestones_use_earliest_timestamp_regardless_of_state_order(report):
    master = [
        case(
            "a",
            make_states(("Vista", 5), ("Juicio", 3), ("Demanda", 8), ("Recurso", None)),
        )
    ]
    assert_columns_equal(
        report("case_milestones", master),
        "filed_ts hearing_ts appeal_ts",
        (day_timestamp(8), day_timestamp(3), None),
    )


def test_case_idle_for_exactly_thirty_days_is_not_stalled(report):
    master = [
        case("exactly", make_state_history(("Demanda", NOW - 30 * DAY))),
        case(
            "longer",
            make_state_history(
                ("Demanda", NOW - 30 * DAY - MICROSECOND),
                ("Sentencia", NOW + MICROSECOND),
            ),
        ),
        case("judged", make_state_history(("Sentencia", NOW - 90 * DAY))),
    ]
    assert_columns_equal(
        report("stalled_cases", master), "case_ref last_estado", ("longer", "Demanda")
    )


def test_top_ten_pending_claims_break_ties_by_ref(report):
    df = report(
        "top_pending_claims",
        [
            JUDGED_CASE,
            *(case(ref, cuantia=make_amounts((1.0, 0))) for ref in "kjihgfedcba"),
        ],
    )
    assert_columns_equal(df, "claim_rank case_ref", *enumerate("abcdefghij", 1))


def test_as_of_amount_lookup_includes_equal_timestamps(report):
    master = [
        case(
            "a",
            make_states(("Demanda", 0), ("Vista", 1)),
            make_amounts((7.0, 1), (5.0, 1), (9.0, 2)),
        )
    ]
    assert_columns_equal(
        report("amount_at_each_step", master),
        "estado importe",
        ("Demanda", None),
        ("Vista", 7.0),
    )


def test_amounts_with_equal_timestamps_are_not_increases_and_zero_is_valid(report):
    master = [
        case(
            "a",
            cuantia=make_amounts(
                (5.0, 1), (7.0, 1), (6.0, 2), (0.0, 3), (0.0, 4), (-1.0, 5)
            ),
        )
    ]
    expected = (6.0, 5.0, True, False), (-1.0, 0.0, False, True)
    assert_columns_equal(
        report("amount_violations", master),
        "importe previous_importe rises is_negative",
        *expected
    )
    master += [
        case("same", cuantia=make_amounts((1.0, 1), (1.0, 2))),
        case("zero", cuantia=make_amounts((0.0, 1), (2.0, 2))),
    ]
    expected = ("a", 4, 6.0, 1.2), ("zero", 1, -2.0, None)
    assert_columns_equal(
        report("amount_reductions", master),
        "case_ref n_changes reduction reduction_share",
        *expected
    )


def test_reports_invalid_transitions(report):
    expected = ("Demanda", "Sentencia", 1), ("Sentencia", "Vista", None)
    assert_columns_equal(
        report("transition_violations", [TIED_CASE]),
        "step_no to_state",
        (2, "Sentencia"),
        (3, "Vista"),
    )
    assert_columns_equal(
        report("skipped_states", [TIED_CASE]),
        "from_state to_state n_skipped",
        *expected
    )
    df = report("transition_matrix", CASES).filter(
        "flow = 'Verbal' AND from_state = 'Sentencia'"
    )
    expected = ("Vista", 1, 0.5, None), (None, 1, 0.5, 0.8), ("Recurso", 0, 0.0, 0.2)
    assert_columns_equal(df, "to_state moves observed_share configured_prob", *expected)


def test_first_state_check_breaks_timestamp_ties_by_name(report):
    master = [
        BLANK_CASE,
        *(
            case(state, make_states(("Demanda", 0), (state, 0)))
            for state in ("Contestación", "Vista")
        ),
    ]
    assert_columns_equal(
        report("first_state_violations", master),
        "first_estado demanda_ts",
        ("Contestación", day_timestamp(0)),
    )


def test_projections_for_new_judged_and_invalid_state_cases(report):
    master = [BLANK_CASE, JUDGED_CASE, case("lost", make_states(("Juicio", 1)))]
    expected = (
        ("blank", "Demanda", 1.0),
        ("judged", "Recurso", 0.2),
        ("judged", None, 0.8),
        ("lost", None, 1.0),
    )
    assert_columns_equal(
        report("next_state_candidates", master), "case_ref next_state prob", *expected
    )
    expected = (
        (1, "Recurso", 0.2),
        (2, "Oposición a recurso", 0.2),
        (3, "Sentencia definitiva", 0.2),
    )
    assert_columns_equal(
        report("caseload_projection", master[1:]),
        "steps_ahead estado expected_cases",
        *expected
    )


@pytest.mark.parametrize("n_gaps, flagged", [(19, []), (20, [("above", 1.0)])])
def test_gap_anomaly_requires_twenty_samples_and_gap_strictly_above_threshold(
    report, n_gaps, flagged
):
    at_threshold = case("at the limit", make_states(("Demanda", 0), ("Vista", 1)))
    above_threshold = case(
        "above",
        make_state_history(
            ("Demanda", day_timestamp(0)), ("Vista", day_timestamp(1) + MICROSECOND)
        ),
    )
    assert_columns_equal(
        report(
            "timeline_gap_anomalies", [at_threshold] * (n_gaps - 1) + [above_threshold]
        ),
        "case_ref limit_days",
        *flagged
    )


def test_duration_quantiles_are_not_interpolated(report):
    master = [
        case("a", make_states(("Demanda", 0), ("Sentencia", days)))
        for days in range(1, 11)
    ]
    assert_columns_equal(
        report("step_durations", master),
        "mean_days median_days p90_days max_days",
        (5.5, 5.0, 9.0, 10.0),
    )
    master.append(
        case(
            "judged before its filing",
            make_states(("Sentencia", 0), ("Demanda", 1)),
            juzgado=None,
        )
    )
    expected = ("Juzgado 1", 10, 10, 5.0), (None, 1, 0, None)
    assert_columns_equal(
        report("time_to_judgment_by_court", master),
        "juzgado n_filed n_judged median_days",
        *expected
    )


def test_appeal_must_be_strictly_after_judgment(report):
    master = [
        case("a", make_states(("Sentencia", 1), ("Recurso", appeal_day)), juzgado=court)
        for appeal_day, court in ((1, ""), (2, None))
    ]
    assert_columns_equal(
        report("appeal_rate_by_court", master),
        "juzgado appeal_rate overall_rate",
        ("", 0.0, 0.5),
        (None, 1.0, 0.5),
    )


def test_case_judged_after_reporting_time_is_censored(report):
    def make_judged_case(days_since_filing: float, judgment_ts: datetime) -> dict:
        return case(
            "a",
            make_state_history(
                ("Demanda", NOW - days_since_filing * DAY), ("Sentencia", judgment_ts)
            ),
        )

    df = report(
        "judgment_survival_curve",
        [
            make_judged_case(1.99, NOW),
            make_judged_case(2, NOW + MICROSECOND),
            make_judged_case(3, NOW),
        ],
    )
    expected = (1, 3, 1, 0, 2 / 3), (2, 2, 0, 1, 2 / 3), (3, 1, 1, 0, 0.0)
    assert_columns_equal(
        df, "n_days at_risk n_judged n_censored still_waiting", *expected
    )


def test_months_begin_at_midnight(report):
    february = datetime(2025, 2, 1)
    steps = (
        ("Demanda", february - MICROSECOND),
        ("Sentencia", february),
        ("Recurso", NOW + MICROSECOND),
    )
    master = [case("a", make_state_history(*steps))]
    assert_columns_equal(
        report("filing_cohort_outcomes", master),
        "months_after n_judged",
        (0, 0),
        (1, 1),
    )
    expected = (february.date(), "Sentencia"), (NOW.date(), "Sentencia")
    assert_columns_equal(
        report("monthly_case_snapshots", master), "snapshot_date estado", *expected
    )
    expected = (date(2025, 1, 1), 1, 0, 0.0, 1), (february.date(), 0, 1, None, 0)
    columns = "report_month n_filed n_judged clearance_rate n_waiting"
    assert_columns_equal(report("clearance_rate_by_court", master), columns, *expected)


def test_appeal_returns_case_to_backlog(report):
    steps = (
        ("Demanda", -400),
        ("Sentencia", 0),
        ("Recurso", 30),
        ("Sentencia", 61),
        ("Recurso", 61.5),
    )
    master = [case("a", make_states(*steps))]
    df = report("court_backlog_by_day", master).filter(
        "n_entered + n_left > 0 OR backlog_date = '2024-01-01'"
    )
    assert_columns_equal(
        df,
        "backlog_date backlog n_entered n_left",
        (date(2024, 1, 1), 1, 0, 0),
        (JUNE, 0, 0, 1),
        (JULY, 1, 1, 0),
    )


def test_ninety_day_age_threshold_is_exclusive(report):
    ages = (90 * DAY, 90 * DAY + MICROSECOND, 366 * DAY)
    pending_cases = [
        case("a", make_state_history(("Demanda", NOW - age))) for age in ages
    ]
    df = report("pending_age_by_court", [JUDGED_CASE, BLANK_CASE, *pending_cases])
    assert_columns_equal(
        df,
        "n_pending n_over_90_days n_over_180_days n_over_365_days max_age_days",
        (3, 2, 1, 1, 366.0),
    )


def test_transfers_include_null_courts_and_exclude_duplicate_refs(report):
    prior_master = [
        TIED_CASE,
        JUDGED_CASE | {"juzgado": None},
        BLANK_CASE | {"juzgado": "Juzgado 2"},
        case("lost its court"),
    ]
    df = report(
        "court_transfers",
        [*CASES, case("lost its court", juzgado=None)],
        case_master_prior=prior_master,
    )
    assert_columns_equal(
        df,
        "from_juzgado to_juzgado n_cases n_pending",
        (None, "Juzgado 1", 1, 0),
        ("Juzgado 1", None, 1, 1),
    )


def test_suggests_matches_for_misspelt_states_and_mistyped_refs(report):
    master = [
        case("ab", make_states((" CONTESTACION", 1), ("Vista", 2), ("Vistas", 3))),
        case("cd"),
        case("CD"),
    ]
    expected = (" CONTESTACION", "Contestación"), ("Vistas", None)
    assert_columns_equal(
        report("misspelt_states", master), "estado likely_state", *expected
    )
    staging = [update(ref) for ref in ("ab", " AB", " AB", "Cd", "a")]
    expected = (" AB", "ab", 1, 2), ("Cd", None, 2, 1)
    assert_columns_equal(
        report("mistyped_refs", master, staging),
        "case_ref likely_ref n_candidates staged_rows",
        *expected
    )
    assert_columns_equal(
        report("orphan_staged_events", master, staging),
        "case_ref staged_rows",
        (" AB", 2),
        ("Cd", 1),
        ("a", 1),
    )


def test_each_quality_check_counts_a_row_once(report):
    expected_failures = {
        "shared_ref": 2,
        "unknown_procedure": 2,
        "no_court": 2,
        "no_states": 0,
        "no_amounts": 2,
    }
    expected_failures |= {
        "null_field": 3,
        "repeated_element": 1,
        "out_of_order": 1,
        "unknown_state": 0,
    }
    assert_columns_equal(
        report("master_quality_profile", CASES),
        "check_name failing_rows",
        *expected_failures.items()
    )


def test_reconciles_staging_with_master(report):
    staging = [
        update("tied", make_states(("Demanda", 0), ("Contestación", 1)), ingested=0),
        update(
            "judged",
            make_states(("Vista", 2)),
            make_amounts((1.0, 5)),
            ingested=day_timestamp(0) + MICROSECOND,
        ),
        update("blank", make_states(("Vista", 1)), ingested=0),
        update("unknown", make_states(("Vista", 1)), ingested=0),
    ]
    df = report(
        "reconcile_staging_with_master",
        CASES,
        staging * 2,
        merge_runs=make_runs(succeeded=[0], failed=[3]),
    )
    expected_statuses = [
        (status, 1) for status in ("merged", "missing", "pending", "conflict", "orphan")
    ]
    assert_columns_equal(
        df.filter("kind = 'state'"), "status n_elements", *expected_statuses
    )
    expected_stale_flags = (
        ("tied", False),
        ("judged", True),
        ("blank", False),
        ("blank", False),
    )
    assert_columns_equal(
        report("live_case_view", CASES, staging),
        "case_ref is_stale",
        *expected_stale_flags
    )
    assert_columns_equal(
        report("duplicate_master_refs", CASES, staging),
        "case_ref versions blocks_merge",
        ("blank", 1, True),
    )
    expected_conflicts = (
        ("tied", "state", True),
        ("tied", "amount", True),
        ("judged", "state", False),
    )
    assert_columns_equal(
        report("conflicting_updates", CASES, staging),
        "case_ref kind in_master",
        *expected_conflicts
    )


def test_late_arrivals_exclude_redeliveries_and_same_batch_elements(report):
    staging = [
        update("a", make_states(("new", 5), ("old", 1)), ingested=6),
        update("a", make_states(("old", 1), ("late", 4), ("tie", 5)), ingested=100),
    ]
    assert_columns_equal(
        report("late_arriving_states", staging=staging),
        "estado newest_known_ts",
        ("late", day_timestamp(5)),
    )
    df = report("staged_element_audit_trail", staging=staging).filter("estado = 'old'")
    assert_columns_equal(
        df,
        "copies first_ingested last_ingested",
        (2, day_timestamp(6), day_timestamp(100)),
    )


def test_step_ingested_exactly_at_month_close_is_a_restatement(report):
    ingestion_times = [
        day_timestamp(30) - MICROSECOND,
        day_timestamp(30),
        day_timestamp(37) - MICROSECOND,
        day_timestamp(37),
    ]
    staging = [
        update(str(ts), make_states(("Vista", 1)), ingested=ts)
        for ts in ingestion_times
    ]
    df = report("restated_monthly_steps", staging=staging)
    assert_columns_equal(
        df, "known_at_close known_after_week known_now late_share", (1, 3, 4, 0.75)
    )


def test_latency_equal_to_threshold_is_not_a_breach(report):
    delays = [-MICROSECOND, timedelta(), MINUTE, 3 * HOUR, 3 * HOUR + MICROSECOND]
    staging = [
        update("a", make_states((None, 0.5)), ingested=day_timestamp(0.5) + delay)
        for delay in delays
    ]
    df = report("ingest_latency_by_day", staging=staging)
    assert_columns_equal(
        df, "n_elements n_negative n_over_minute n_over_cycle", (5, 1, 2, 1)
    )


def test_merge_run_includes_rows_staged_at_its_start_time(report):
    staging = [
        update("a", ingested=day_timestamp(0) + hours * HOUR) for hours in (0, 1, 4, 5)
    ]
    df = report(
        "merge_freshness_lag",
        staging=staging,
        merge_runs=make_runs(succeeded=[4, 4], failed=[2, 6]),
    )
    assert_columns_equal(
        df,
        "staged_rows still_waiting over_cycle mean_wait_minutes max_wait_minutes",
        (4, 1, 1, 140.0, 240.0),
    )


def test_redelivery_is_not_counted_as_republished(report):
    messages = [
        *[make_delivery(1, "")] * 3,
        make_delivery(2, ""),
        make_delivery(0, "", published=1),
        make_delivery(3, "{}", published=1),
    ]
    df = report("redelivery_report", case_messages=messages)
    assert_columns_equal(
        df,
        "deliveries messages redeliveries max_deliveries republished",
        (4, 2, 2, 3, 1),
        (2, 2, 0, 1, 1),
    )


@pytest.mark.parametrize(
    "history, outages",
    [
        pytest.param(
            make_runs(failed=[3, 6, 9]),
            [(None, None, 8.0, 3, 2, 1)],
            id="never succeeded",
        ),
        pytest.param(
            make_runs(failed=[0], succeeded=[12]),
            [(None, day_timestamp(0.5), 12.0, 1, 2, 1)],
            id="a late first success",
        ),
        pytest.param(
            make_runs(succeeded=[0], failed=[3, 6, 9]),
            [(day_timestamp(0), None, 9.0, 3, 2, 1)],
            id="still failing",
        ),
        pytest.param(
            make_runs(succeeded=[0, 6.1], failed=[3]), [], id="a single failed run"
        ),
        pytest.param(
            make_runs(succeeded=[0, 12]),
            [(day_timestamp(0), day_timestamp(0.5), 12.0, 0, 2, 1)],
            id="the scheduler slept",
        ),
    ],
)
def test_merge_outages(report, history, outages):
    df = report(
        "merge_outages",
        staging=[update("a", ingested=day_timestamp(0) + HOUR)] * 2,
        merge_runs=history,
    )
    assert_columns_equal(
        df,
        "last_success recovered_at hours failed_runs delayed_rows delayed_cases",
        *outages
    )


def test_court_activity_window_includes_start_and_excludes_end(report):
    steps = make_state_history(
        ("Vista", day_timestamp(0)),
        ("Sentencia", day_timestamp(0) + 3 * HOUR - MICROSECOND),
        ("Recurso", day_timestamp(0) + 3 * HOUR),
    )
    master = [case("a", juzgado=court) for court in ("Juzgado 2", "Juzgado 10", None)]
    df = report(
        "stream_court_activity",
        master,
        [update("a", steps)] * 2 + [update("unknown", steps[:1])],
    )
    expected = (
        (day_timestamp(0), "Juzgado 10", 2, 1),
        (day_timestamp(0) + 3 * HOUR, "Juzgado 10", 1, 0),
        (day_timestamp(0), None, 1, 0),
    )
    assert_columns_equal(df, "window_start juzgado n_steps n_judgments", *expected)


def test_distinct_cases_with_same_ref_are_ranked_independently(report):
    normal_cases = [JUDGED_CASE | {"case_ref": str(i)} for i in range(30)]
    route_outlier = JUDGED_CASE | {"estado": TIED_CASE["estado"]}
    amount_outlier = JUDGED_CASE | {"cuantia": TIED_CASE["cuantia"]}
    unique_ref_outliers = [
        route_outlier | {"case_ref": "route"},
        amount_outlier | {"case_ref": "amounts"},
    ]
    ranked_df = report(
        "learned_timeline_anomalies",
        [*normal_cases, route_outlier, amount_outlier, *unique_ref_outliers],
    ).drop("case_hash")
    duplicate_ref_df = ranked_df.filter("case_ref = 'judged'")
    unique_ref_df = ranked_df.filter("case_ref IN ('route', 'amounts')")
    assert_same_rows(duplicate_ref_df.drop("case_ref"), unique_ref_df.drop("case_ref"))
