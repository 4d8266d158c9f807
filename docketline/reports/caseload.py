"""Dashboard summaries of the caseload.

Per-case values are computed within each row and then aggregated map-side, so only one row per task and
group is shuffled. Shares and ranks are computed on the aggregates, never on individual cases.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketline.functions.arrays import last_element
from docketline.functions.columns import with_pushdown_barrier, share_of_total
from docketline.functions.states import APPEAL, JUDGMENT, flow, is_pending
from docketline.functions.timelines import (
    first_reached_at,
    latest_amount_element,
    latest_state_element,
    ordered_states,
    valid_states,
)
from docketline.functions.times import DAY, elapsed
from docketline.operators.cases import filter_unique_refs, count_cases_per_flow
from docketline.operators.rules import rules_by_flow


def cases_by_procedure(master: DataFrame) -> DataFrame:
    """Return the count and share of cases per procedure, without normalising procedure names."""
    counts = master.groupBy("procedimiento").agg(F.count("*").alias("n_cases"))
    return counts.withColumn(
        "share", F.col("n_cases") / counts.agg(F.sum("n_cases")).scalar()
    )


def court_workload(master: DataFrame) -> DataFrame:
    """Count cases, pending cases and steps per court, and rank courts by pending cases."""
    cases = master.select("juzgado", ordered_states().alias("steps"))
    court_counts = cases.groupBy("juzgado").agg(
        F.count("*").alias("n_cases"),
        F.count_if(is_pending(last_element("steps").estado)).alias("n_pending"),
        F.sum(F.size("steps")).alias("n_steps"),
    )
    # An unpartitioned window is safe here because there is only one row per court.
    rank = F.rank().over(Window.orderBy(F.desc("n_pending")))
    return court_counts.withColumns(
        {"share": share_of_total("n_cases"), "workload_rank": rank.cast("bigint")}
    )


def top_states(master: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most frequent states, overall and per procedure.

    Each group's total is an extra row with a null state, which always ranks first. Spark can therefore
    keep only the top rows in each task and compute their shares without the remaining states.
    """
    counts = (
        master.select("procedimiento", F.inline(ordered_states()))
        .groupBy("procedimiento", "estado")
        .count()
    )
    level = F.when(F.grouping("procedimiento") == 1, "all").otherwise("procedure")
    cube = counts.cube("procedimiento", "estado").agg(
        level.alias("grouping_level"), F.sum("count").alias("n_steps")
    )

    group_window = Window.partitionBy("grouping_level", "procedimiento")
    row_number = F.row_number().over(
        group_window.orderBy(F.desc("n_steps"), F.asc_nulls_first("estado"))
    )
    top_rows = cube.withColumn("place", row_number).filter(F.col("place") <= top_n + 1)
    return top_rows.select(
        "grouping_level",
        "procedimiento",
        (F.col("place") - 1).cast("bigint").alias("state_rank"),
        "estado",
        "n_steps",
        (F.col("n_steps") / F.max("n_steps").over(group_window)).alias("share"),
    ).filter("state_rank > 0")


def state_funnel(master: DataFrame, transitions: DataFrame) -> DataFrame:
    """Count the cases that ever reached each configured state of a flow and those currently in it."""
    state_counts = (
        master.select(flow(), valid_states().alias("states"))
        .select("flow", "states", F.array_max("states").estado.alias("current"))
        .select(
            "flow",
            "current",
            F.explode(F.array_distinct("states.estado")).alias("estado"),
        )
        .groupBy("flow", "estado")
        .agg(
            F.count("*").alias("n_reached"),
            F.count_if(F.col("estado") == F.col("current")).alias("n_current"),
        )
    )
    configured_states = (
        rules_by_flow(transitions)
        .select("flow", F.col("to_state").alias("estado"))
        .dropna()
        .distinct()
    )
    return (
        configured_states.join(state_counts, ["flow", "estado"], "left")
        .fillna(0)
        .join(count_cases_per_flow(master), "flow", "left")
        .withColumn("share_reached", F.col("n_reached") / F.col("flow_cases"))
        .drop("flow_cases")
    )


def dashboard_kpis(master: DataFrame) -> DataFrame:
    """Return a single row of KPIs. The gaps between a case's steps sum to the time from first step to last."""
    cases = master.select(
        ordered_states().alias("steps"),
        latest_amount_element().importe.alias("importe"),
    )
    n_steps = F.size("steps")
    n_gaps = F.greatest(n_steps - 1, F.lit(0))
    return cases.agg(
        F.count("*").alias("n_cases"),
        F.count_if(is_pending(last_element("steps").estado)).alias("n_pending"),
        F.zeroifnull(F.sum(n_steps)).alias("n_steps"),
        F.avg(n_steps).alias("steps_per_case"),
        F.zeroifnull(F.sum("importe")).alias("total_current_amount"),
        F.try_divide(F.sum(_days_spanned("steps")), F.sum(n_gaps)).alias(
            "mean_gap_days"
        ),
    )


def caseload_cube(master: DataFrame) -> DataFrame:
    """Aggregate case counts and claim amounts for every subset of procedure, court and current state.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively). The input is
    pre-aggregated at the finest grain, so the cube's eightfold expansion applies to groups, not cases.
    """
    dimensions = ("procedimiento", "juzgado", "last_estado")
    cases = master.withColumns(
        {
            "last_estado": latest_state_element().estado,
            "importe": latest_amount_element().importe,
        }
    )
    base_aggregates = cases.groupBy(*dimensions).agg(
        F.count("*").alias("n_cases"),
        F.count("importe").alias("n_priced"),
        F.sum("importe").alias("total_amount"),
    )
    measures = ("n_cases", "n_priced", "total_amount")
    sum_exprs = [F.sum(measure).alias(measure) for measure in measures]
    cube = base_aggregates.cube(*dimensions).agg(
        F.grouping_id().alias("rolled_up"), *sum_exprs
    )
    return cube.select("rolled_up", *dimensions, *measures)


def appeal_rate_by_court(master: DataFrame) -> DataFrame:
    """Return the share of judged cases appealed after their first judgment, per court and overall."""
    counts = (
        master.withColumn(
            "judged_ts", with_pushdown_barrier(first_reached_at(JUDGMENT))
        )
        .filter(F.isnotnull("judged_ts"))
        .withColumn(
            "appealed_ts",
            first_reached_at(APPEAL, when=lambda ts: ts > F.col("judged_ts")),
        )
        .groupBy("juzgado")
        .agg(F.count("*").alias("n_judged"), F.count("appealed_ts").alias("n_appealed"))
    )
    overall_rate = counts.agg(F.sum("n_appealed") / F.sum("n_judged")).scalar()
    return counts.withColumns(
        {
            "appeal_rate": F.col("n_appealed") / F.col("n_judged"),
            "overall_rate": overall_rate,
        }
    )


def procedure_variants(master: DataFrame) -> DataFrame:
    """Return each observed state sequence per flow with its case count, share and mean duration."""
    variants = (
        master.select(flow(), ordered_states().alias("steps"))
        .groupBy("flow", F.array_join("steps.estado", " > ").alias("route"))
        .agg(
            F.count("*").alias("n_cases"),
            F.avg(_days_spanned("steps")).alias("mean_days"),
        )
    )
    # The number of variants grows with the case count, so a window partitioned by flow would not scale.
    share = (F.col("n_cases") / F.col("flow_cases")).alias("share")
    return variants.join(count_cases_per_flow(master), "flow").select(
        "flow", "route", "n_cases", share, "mean_days"
    )


def court_transfers(prior_master: DataFrame, master: DataFrame) -> DataFrame:
    """Count cases transferred between two snapshots, and those still pending, per pair of courts.

    Refs duplicated in either snapshot are excluded because they do not identify a single case.
    """
    court = F.col("juzgado")
    prior = filter_unique_refs(
        prior_master.select("case_ref", court.alias("from_juzgado"))
    )
    current = filter_unique_refs(
        master.select(
            "case_ref",
            court.alias("to_juzgado"),
            latest_state_element().estado.alias("state"),
        )
    )
    return (
        prior.join(current, "case_ref")
        .filter("from_juzgado IS DISTINCT FROM to_juzgado")
        .groupBy("from_juzgado", "to_juzgado")
        .agg(
            F.count("*").alias("n_cases"),
            F.count_if(is_pending("state")).alias("n_pending"),
        )
    )


def _days_spanned(steps_col: str) -> Column:
    return elapsed(F.get(steps_col, 0).ts, last_element(steps_col).ts, DAY)
