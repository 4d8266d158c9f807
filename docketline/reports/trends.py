"""Caseload trends over time. Cases are aggregated first, so windows and arrays span only days or months."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketline.functions.arrays import neighbours, sorted_distinct
from docketline.functions.states import flow, is_pending
from docketline.functions.timelines import STATE, ordered_states, valid_states
from docketline.functions.times import DAY, calendar_months_between, truncate_to_month
from docketline.operators.cases import get_filed_cases


def steps_by_month(master: DataFrame) -> DataFrame:
    """Count steps and cases per flow, state and month, with the running total and month-over-month change in steps.

    Each case's steps are sorted by state and timestamp. Comparing adjacent steps then identifies the
    first one per state and month, so cases are counted without a distinct aggregate.
    """
    is_repeat = (F.col("before.estado") == F.col("after.estado")) & (
        truncate_to_month("before.ts") == truncate_to_month("after.ts")
    )
    monthly_counts = (
        master.select(
            flow(),
            sorted_distinct(STATE.as_stored(valid_states())).alias("steps_by_name"),
        )
        .select("flow", F.inline(neighbours("steps_by_name")))
        .filter(F.isnotnull("after"))
        .groupBy(
            "flow", "after.estado", truncate_to_month("after.ts").alias("step_month")
        )
        .agg(
            F.count("*").alias("n_steps"),
            (F.count("*") - F.count_if(is_repeat)).alias("n_cases"),
        )
    )
    window = Window.partitionBy("flow", "estado").orderBy("step_month")
    is_consecutive_month = F.lag("step_month").over(window) == F.add_months(
        "step_month", -1
    )
    prev_month_steps = F.when(
        is_consecutive_month, F.lag("n_steps").over(window)
    ).otherwise(0)
    return monthly_counts.withColumns(
        {
            "cumulative_steps": F.sum("n_steps").over(window),
            "change_from_previous": F.col("n_steps") - prev_month_steps,
        }
    )


def court_backlog_by_day(
    master: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each court's end-of-day pending cases, inflow and outflow from ``start_date`` to ``end_date``.

    A case emits a row only on days when it enters or leaves the backlog, which is the running sum of those
    deltas. Earlier changes are assigned to the day before ``start_date`` to form the opening backlog.
    """
    opening_date = F.lit(start_date - DAY)
    changes = (
        _backlog_changes(master)
        .filter(F.col("day") <= end_date)
        .withColumn("day", F.greatest("day", opening_date))
    )
    date_spine = (
        master.select("juzgado")
        .distinct()
        .withColumn("day", F.explode(F.sequence(opening_date, F.lit(end_date))))
    )
    change = F.col("change")
    daily_counts = (
        changes.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("juzgado", F.col("day").alias("backlog_date"))
        .agg(
            F.count_if(change > 0).alias("n_entered"),
            F.count_if(change < 0).alias("n_left"),
        )
    )
    backlog = F.sum(F.col("n_entered") - F.col("n_left")).over(
        Window.partitionBy("juzgado").orderBy("backlog_date")
    )
    daily_backlog = daily_counts.select(
        "juzgado", "backlog_date", backlog.alias("backlog"), "n_entered", "n_left"
    )
    return daily_backlog.filter(F.col("backlog_date") >= start_date)


def clearance_rate_by_court(master: DataFrame) -> DataFrame:
    """Count filings, first judgments and cases awaiting a first judgment at month end, per court and month.

    Months with neither filings nor first judgments are omitted.
    ``clearance_rate`` is judgments divided by filings. A rate that stays below 1 means a growing backlog.
    """
    events = get_filed_cases(master).select(
        "juzgado", F.posexplode(F.array("filed_ts", "judged_ts")).alias("stage", "ts")
    )
    is_filing = F.col("stage") == 0
    monthly_counts = (
        events.filter(F.isnotnull("ts"))
        .groupBy("juzgado", truncate_to_month("ts").alias("report_month"))
        .agg(
            F.count_if(is_filing).alias("n_filed"),
            F.count_if(~is_filing).alias("n_judged"),
        )
    )
    backlog = F.sum(F.col("n_filed") - F.col("n_judged")).over(
        Window.partitionBy("juzgado").orderBy("report_month")
    )
    return monthly_counts.withColumns(
        {"clearance_rate": F.try_divide("n_judged", "n_filed"), "n_waiting": backlog}
    )


def filing_cohort_outcomes(master: DataFrame, end_month: date) -> DataFrame:
    """Compute the cumulative share of cases judged per flow and filing cohort, for each month up to ``end_month``."""
    cohort_key = ("flow", "cohort_month")
    months_observed = calendar_months_between("cohort_month", F.lit(end_month))
    cohorts = (
        get_filed_cases(master)
        .withColumn("cohort_month", truncate_to_month("filed_ts"))
        .filter(months_observed >= 0)
        .groupBy(
            *cohort_key,
            calendar_months_between("filed_ts", "judged_ts").alias("months"),
        )
        .agg(F.count("*").alias("cases"))
        .groupBy(*cohort_key)
        .agg(
            F.sum("cases").alias("cohort_cases"),
            F.collect_list(F.struct("months", "cases")).alias("outcomes"),
        )
    )
    zero = F.lit(0).cast("bigint")
    outcomes_to_date = F.filter(
        "outcomes", lambda outcome: outcome.months <= F.col("months_after")
    )
    n_judged = F.aggregate(
        outcomes_to_date, zero, lambda acc, outcome: acc + outcome.cases
    )
    return (
        cohorts.withColumn("months_after", F.explode(F.sequence(zero, months_observed)))
        .select(*cohort_key, "months_after", "cohort_cases", n_judged.alias("n_judged"))
        .withColumn("share_judged", F.col("n_judged") / F.col("cohort_cases"))
    )


def _backlog_changes(master: DataFrame) -> DataFrame:
    """Return end-of-day deltas as (juzgado, day, change): 1 for a newly pending case, -1 for a newly decided one."""

    def is_day_boundary(pair: Column) -> Column:
        return F.isnotnull(pair.before) & ~F.equal_null(
            F.to_date(pair.before.ts), F.to_date(pair.after.ts)
        )

    def in_backlog(step_col: str) -> Column:
        return (F.isnotnull(step_col) & is_pending(f"{step_col}.estado")).cast("int")

    change = in_backlog("after") - in_backlog("before")
    return (
        master.select("juzgado", ordered_states().alias("steps"))
        .select(
            "juzgado",
            F.filter(neighbours("steps"), is_day_boundary).before.alias("day_ends"),
        )
        .select("juzgado", F.inline(neighbours("day_ends")))
        .select("juzgado", F.to_date("after.ts").alias("day"), change.alias("change"))
        .filter("day IS NOT NULL AND change != 0")
    )
