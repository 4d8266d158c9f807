"""Case history reports. All transformations are row-local, so none requires a shuffle."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketline.functions import states
from docketline.functions.arrays import last_element, neighbours
from docketline.functions.columns import with_pushdown_barrier
from docketline.functions.timelines import (
    first_reached_at,
    latest_as_of,
    ordered_amounts,
    ordered_states,
    valid_amounts,
    valid_states,
)
from docketline.functions.times import DAY, elapsed

# Maps each milestone column to the states that mark it.
MILESTONES = {
    "filed_ts": (states.FILING,),
    "answered_ts": (states.ANSWER,),
    "pretrial_ts": (states.PRETRIAL,),
    "hearing_ts": (states.HEARING, states.TRIAL),
    "judgment_ts": (states.JUDGMENT,),
    "appeal_ts": (states.APPEAL,),
    "opposition_ts": (states.OPPOSITION,),
    "final_ts": (states.FINAL_JUDGMENT,),
}


def state_timeline(master: DataFrame) -> DataFrame:
    """Return one row per step, with its end time and the days since the previous and first steps."""

    def enrich_step(step: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).cast("bigint").alias("step_no"),
            step.estado,
            step.ts,
            F.get("steps", index + 1).ts.alias("valid_to"),
            F.get("steps", index - 1).ts.alias("previous_ts"),
            F.get("steps", 0).ts.alias("first_ts"),
        )

    return (
        master.withColumn("steps", ordered_states())
        .select(
            "case_ref", "procedimiento", F.inline(F.transform("steps", enrich_step))
        )
        .withColumn("days_since_previous", elapsed("previous_ts", "ts", DAY))
        .withColumn("days_since_first", elapsed("first_ts", "ts", DAY))
        .drop("previous_ts", "first_ts")
    )


def case_milestones(master: DataFrame) -> DataFrame:
    """Return one row per case with the time at which it first reached each milestone."""
    milestones = [
        first_reached_at(*state_names).alias(column)
        for column, state_names in MILESTONES.items()
    ]
    return master.select("case_ref", "procedimiento", "juzgado", *milestones)


def amount_at_each_step(master: DataFrame) -> DataFrame:
    """Return one row per step, with the latest amount at or before it (an as-of join within the row).

    Both timelines are sorted together, with amounts first on timestamp ties. The k-th step at position p then
    has p - k amounts before it, which avoids scanning a mass claim's large amounts array for every step.
    """

    def tag_events(timeline: str, is_step: bool) -> Column:
        return F.transform(
            f"{timeline}.ts",
            lambda ts: F.struct(ts.alias("ts"), F.lit(is_step).alias("is_step")),
        )

    def attach_amount(position: Column, step_index: Column) -> Column:
        step = F.get("steps", step_index)
        amount = F.get("amounts", position - step_index - 1)
        step_no = (step_index + 1).cast("bigint").alias("step_no")
        return F.struct(
            step_no, step.estado, step.ts, amount.importe, amount.ts.alias("importe_ts")
        )

    sorted_events = F.sort_array(
        F.concat(
            tag_events("amounts", is_step=False), tag_events("steps", is_step=True)
        )
    )
    step_positions = F.array_compact(
        F.transform(sorted_events, lambda event, pos: F.when(event.is_step, pos))
    )
    cases = master.withColumns(
        {"steps": ordered_states(), "amounts": ordered_amounts()}
    )
    return cases.select(
        "case_ref", F.inline(F.transform(step_positions, attach_amount))
    )


def amount_reductions(master: DataFrame) -> DataFrame:
    """Return the first and last amount, change count and net reduction for cases whose claim amount changed."""
    n_changes = F.size(
        F.filter(neighbours("amounts"), lambda pair: pair.before != pair.after)
    )
    first_amount = F.get("amounts", 0)
    last_amount = last_element("amounts")
    return (
        master.withColumn("amounts", ordered_amounts().importe)
        .withColumn("n_changes", with_pushdown_barrier(n_changes.cast("bigint")))
        .filter("n_changes > 0")
        .select(
            "case_ref",
            "juzgado",
            first_amount.alias("first_importe"),
            last_amount.alias("last_importe"),
            "n_changes",
            (first_amount - last_amount).alias("reduction"),
            F.when(first_amount > 0, (first_amount - last_amount) / first_amount).alias(
                "reduction_share"
            ),
        )
    )


def monthly_case_snapshots(
    master: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Snapshot each started case's state and amount at 00:00 on ``start_date``, then monthly up to ``end_date``."""

    def build_snapshot(snapshot_ts: Column) -> Column:
        step = latest_as_of("states", snapshot_ts)
        amount = latest_as_of("amounts", snapshot_ts)
        return F.struct(snapshot_ts.alias("moment"), step.alias("step"), amount.importe)

    timestamps = F.sequence(
        F.lit(start_date), F.lit(end_date), F.expr("INTERVAL 1 MONTH")
    ).cast("array<timestamp_ntz>")
    return (
        master.withColumns({"states": valid_states(), "amounts": valid_amounts()})
        .select(
            "case_ref", "juzgado", F.inline(F.transform(timestamps, build_snapshot))
        )
        .filter(F.isnotnull("step") | F.isnotnull("importe"))
        .select(
            F.to_date("moment").alias("snapshot_date"),
            "case_ref",
            "juzgado",
            "step.estado",
            F.col("step.ts").alias("estado_since"),
            "importe",
        )
    )
