"""Entry points that run each report against the tables in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from docketline.queries import periods
from docketline.queries.tables import Tables
from docketline.reports import (
    arrivals,
    caseload,
    conformance,
    current,
    deliveries,
    durations,
    freshness,
    histories,
    merging,
    outlook,
    quality,
    trends,
)


def latest_state_and_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's latest state and claim amount, which the master stores only as history arrays."""
    return current.latest_state_and_amount(Tables(spark, data_dir).master)


def case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each case as open, appealable, closed or unknown based on its latest step."""
    return current.case_status(Tables(spark, data_dir).master)


def stalled_cases(
    spark: SparkSession, data_dir: str, as_of: datetime = periods.REPORTING_TIME
) -> DataFrame:
    """Return pending cases with no new step for more than 30 days, for court follow-up."""
    return current.stalled_cases(Tables(spark, data_dir).master, as_of)


def pending_age_by_court(
    spark: SparkSession, data_dir: str, as_of: datetime = periods.REPORTING_TIME
) -> DataFrame:
    """Summarise the age of pending cases per court."""
    return current.pending_age_by_court(Tables(spark, data_dir).master, as_of)


def top_pending_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pending claims by amount for each court."""
    return current.top_pending_claims(Tables(spark, data_dir).master)


def cases_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of cases per procedure for the dashboard."""
    return caseload.cases_by_procedure(Tables(spark, data_dir).master)


def court_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases, pending cases and steps per court, and rank courts by pending cases."""
    return caseload.court_workload(Tables(spark, data_dir).master)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent states, overall and per procedure, for the dashboard."""
    return caseload.top_states(Tables(spark, data_dir).master)


def state_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases that reached each state and those currently in it, to identify bottlenecks."""
    tables = Tables(spark, data_dir)
    return caseload.state_funnel(tables.master, tables.transitions)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard KPIs for cases, steps, claim amounts and time between steps."""
    return caseload.dashboard_kpis(Tables(spark, data_dir).master)


def caseload_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate case counts and amounts for every dashboard filter combination to avoid rescans."""
    return caseload.caseload_cube(Tables(spark, data_dir).master)


def appeal_rate_by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each court's appeal rate alongside the overall rate."""
    return caseload.appeal_rate_by_court(Tables(spark, data_dir).master)


def procedure_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed state sequences with their frequency and mean duration."""
    return caseload.procedure_variants(Tables(spark, data_dir).master)


def court_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count case transfers by source and destination court since the prior snapshot."""
    tables = Tables(spark, data_dir)
    return caseload.court_transfers(tables.prior_master, tables.master)


def state_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's ordered steps and the time between them for the dashboard timeline."""
    return histories.state_timeline(Tables(spark, data_dir).master)


def case_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each case first reached each milestone, flattened for tools without array support."""
    return histories.case_milestones(Tables(spark, data_dir).master)


def amount_at_each_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim amount as of each step by combining the state and amount histories."""
    return histories.amount_at_each_step(Tables(spark, data_dir).master)


def amount_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reduction from the first to the latest amount for each changed claim."""
    return histories.amount_reductions(Tables(spark, data_dir).master)


def monthly_case_snapshots(
    spark: SparkSession,
    data_dir: str,
    first_day: date = periods.FIRST_SNAPSHOT,
    last_day: date = periods.LAST_SNAPSHOT,
) -> DataFrame:
    """Return each case's state and amount at the start of each month for point-in-time reporting."""
    return histories.monthly_case_snapshots(
        Tables(spark, data_dir).master, first_day, last_day
    )


def steps_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count steps per month, flow and state, with running totals."""
    return trends.steps_by_month(Tables(spark, data_dir).master)


def court_backlog_by_day(
    spark: SparkSession,
    data_dir: str,
    first_day: date = periods.FIRST_DAY,
    last_day: date = periods.LAST_DAY,
) -> DataFrame:
    """Return each court's daily pending case count, inflow and outflow."""
    return trends.court_backlog_by_day(
        Tables(spark, data_dir).master, first_day, last_day
    )


def clearance_rate_by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cases judged with cases received per court and month."""
    return trends.clearance_rate_by_court(Tables(spark, data_dir).master)


def filing_cohort_outcomes(
    spark: SparkSession, data_dir: str, last_day: date = periods.LAST_DAY
) -> DataFrame:
    """Return the share of each monthly filing cohort judged over time, to compare cohorts at the same age."""
    return trends.filing_cohort_outcomes(Tables(spark, data_dir).master, last_day)


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise durations by step type to identify procedure bottlenecks."""
    return durations.step_durations(Tables(spark, data_dir).master)


def timeline_gap_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier steps that took far longer than the same step in other cases."""
    return durations.timeline_gap_anomalies(Tables(spark, data_dir).master)


def time_to_judgment_by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time from filing to first judgment per court and flow."""
    return durations.time_to_judgment_by_court(Tables(spark, data_dir).master)


def judgment_survival_curve(
    spark: SparkSession, data_dir: str, as_of: datetime = periods.REPORTING_TIME
) -> DataFrame:
    """Return the share of cases still awaiting judgment by elapsed days, accounting for pending cases."""
    return durations.judgment_survival_curve(Tables(spark, data_dir).master, as_of)


def expected_days_to_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days remaining until the next judgment for a case in each state."""
    tables = Tables(spark, data_dir)
    return durations.expected_days_to_decision(tables.master, tables.transitions)


def transition_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state transitions that the case's procedure does not allow."""
    tables = Tables(spark, data_dir)
    return conformance.transition_violations(tables.master, tables.transitions)


def first_state_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases that do not start with a filing because it is missing or misdated."""
    return conformance.first_state_violations(Tables(spark, data_dir).master)


def amount_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return increased or negative amounts; a claim may only decrease and cannot go below zero."""
    return conformance.amount_violations(Tables(spark, data_dir).master)


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed transition frequencies with their configured probabilities."""
    tables = Tables(spark, data_dir)
    return conformance.transition_matrix(tables.master, tables.transitions)


def skipped_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the states each invalid transition skips, to distinguish missing updates from incorrect ones."""
    tables = Tables(spark, data_dir)
    return conformance.skipped_states(tables.master, tables.transitions)


def conformance_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each history's edit distance to a valid history, to prioritise corrections."""
    tables = Tables(spark, data_dir)
    return conformance.conformance_distance(tables.master, tables.transitions)


def next_state_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's possible next states with their configured probabilities."""
    tables = Tables(spark, data_dir)
    return outlook.next_state_candidates(tables.master, tables.transitions)


def caseload_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the expected case count per court and state after further transitions."""
    tables = Tables(spark, data_dir)
    return outlook.caseload_projection(tables.master, tables.transitions)


def normalisation_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data dropped from accepted messages during ingestion, which never appears in quarantine."""
    return deliveries.normalisation_losses(Tables(spark, data_dir).messages)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payload keys and JSON types with when they were first seen, to detect schema drift."""
    return deliveries.payload_schema_drift(Tables(spark, data_dir).messages)


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily duplicate traffic from queue redeliveries and publisher resends."""
    return deliveries.redelivery_report(Tables(spark, data_dir).messages)


def ingest_latency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily event-to-staging latency and how often it exceeds a merge cycle."""
    return arrivals.ingest_latency_by_day(Tables(spark, data_dir).staging)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly median and tail ingestion latency for service level monitoring."""
    return arrivals.approx_latency_quantiles(Tables(spark, data_dir).staging)


def approx_active_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cases updated per day, per month and overall."""
    return arrivals.approx_active_cases(Tables(spark, data_dir).staging)


def approx_hot_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot cases that dominate update traffic and therefore merge cost."""
    return arrivals.approx_hot_cases(Tables(spark, data_dir).staging)


def staged_element_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and how often each state and amount was staged, to trace its lineage."""
    return arrivals.staged_element_audit_trail(Tables(spark, data_dir).staging)


def late_arriving_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order states that arrived after a newer state for the same case."""
    return arrivals.late_arriving_states(Tables(spark, data_dir).staging)


def restated_monthly_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late updates changed step counts for closed months, to show when counts stabilise."""
    return arrivals.restated_monthly_steps(Tables(spark, data_dir).staging)


def orphan_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged updates that cannot be merged because their case is not in the master."""
    tables = Tables(spark, data_dir)
    return merging.orphan_staged_events(tables.staging, tables.master)


def duplicate_master_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate case refs in the master and the updates they block."""
    tables = Tables(spark, data_dir)
    return merging.duplicate_master_refs(tables.master, tables.staging)


def live_case_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a current view of each case, including unmerged updates, for use between merges."""
    tables = Tables(spark, data_dir)
    return merging.live_case_view(tables.master, tables.mergeable_staging)


def reconcile_staging_with_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged elements with the master to verify that the merge lost no data."""
    tables = Tables(spark, data_dir)
    return merging.reconcile_staging_with_master(
        tables.mergeable_staging, tables.master, tables.merge_runs
    )


def merge_freshness_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from staging to merge, which determines dashboard freshness."""
    tables = Tables(spark, data_dir)
    return freshness.merge_freshness_lag(tables.staging, tables.merge_runs)


def merge_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods without a successful merge and the backlog accumulated in each."""
    tables = Tables(spark, data_dir)
    return freshness.merge_outages(tables.staging, tables.merge_runs)


def master_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the master rows that violate each documented data quality rule."""
    tables = Tables(spark, data_dir)
    return quality.master_quality_profile(tables.master, tables.transitions)


def conflicting_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps at which a case has conflicting states or amounts, making their order ambiguous."""
    tables = Tables(spark, data_dir)
    return quality.conflicting_updates(tables.master, tables.staging)


def misspelt_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown state names with their most likely valid match."""
    tables = Tables(spark, data_dir)
    return quality.misspelt_states(tables.master, tables.transitions)


def mistyped_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unregistered refs that match a registered ref when letter case and spaces are ignored."""
    tables = Tables(spark, data_dir)
    return quality.mistyped_refs(tables.staging, tables.master)
