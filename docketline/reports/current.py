"""Current case status reports. Each report scans the master table once."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketline.functions.columns import with_pushdown_barrier
from docketline.functions.states import is_pending, status_of
from docketline.functions.timelines import (
    AMOUNT,
    STATE,
    latest_amount_element,
    latest_state_element,
    latest_columns,
    valid_states,
)
from docketline.functions.times import DAY, at, elapsed
from docketline.operators.cases import with_states_as_of


def latest_state_and_amount(master: DataFrame) -> DataFrame:
    """Return the latest state and amount element for each case.

    Ties are broken by the greatest value. An element with a null timestamp is chosen only if none has a timestamp.
    """
    latest = master.withColumns({"state": STATE.latest(), "amount": AMOUNT.latest()})
    return latest.select(
        "case_ref", "procedimiento", *latest_columns("state", "amount")
    )


def case_status(master: DataFrame) -> DataFrame:
    """Return each case's last step and the resulting status: open, appealable, closed or unknown."""
    cases = _with_last_step(master).select(
        "case_ref", "procedimiento", "juzgado", "last_estado", "last_ts"
    )
    return cases.withColumn("status", status_of(F.col("last_estado")))


def stalled_cases(
    master: DataFrame, now: datetime, idle_threshold: timedelta = 30 * DAY
) -> DataFrame:
    """Return pending cases whose last step as of ``now`` is older than ``idle_threshold``."""
    return (
        _with_last_step(with_states_as_of(master, now))
        .filter(
            is_pending("last_estado") & (F.col("last_ts") < at(now - idle_threshold))
        )
        .select(
            "case_ref",
            "juzgado",
            "last_estado",
            "last_ts",
            elapsed("last_ts", at(now), DAY).alias("idle_days"),
        )
    )


def pending_age_by_court(
    master: DataFrame, now: datetime, age_thresholds: Sequence[int] = (90, 180, 365)
) -> DataFrame:
    """Summarise the age of each court's pending cases as of ``now``, measured from their first step.

    Each threshold, in days, adds a column that counts the cases older than it.
    """
    ages = (
        _with_last_step(with_states_as_of(master, now))
        .filter(F.isnotnull("last_estado") & is_pending("last_estado"))
        .select(
            "juzgado",
            elapsed(F.array_min(valid_states()).ts, at(now), DAY).alias("age"),
        )
    )
    return ages.groupBy("juzgado").agg(
        F.count("*").alias("n_pending"),
        *(
            F.count_if(F.col("age") > days).alias(f"n_over_{days}_days")
            for days in age_thresholds
        ),
        F.avg("age").alias("mean_age_days"),
        F.max("age").alias("max_age_days"),
    )


def top_pending_claims(master: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each court's largest pending claims. Spark applies the rank limit in each task before the shuffle."""
    rank_window = Window.partitionBy("juzgado").orderBy(
        F.desc("importe"), "case_ref", "last_estado"
    )
    return (
        _with_last_step(master)
        .filter(is_pending("last_estado"))
        .withColumn("importe", with_pushdown_barrier(latest_amount_element().importe))
        .filter(F.isnotnull("importe"))
        .withColumn("claim_rank", F.row_number().over(rank_window))
        .filter(F.col("claim_rank") <= top_n)
        .select(
            "juzgado",
            F.col("claim_rank").cast("bigint"),
            "case_ref",
            "last_estado",
            "importe",
        )
    )


def _with_last_step(master: DataFrame) -> DataFrame:
    cases = master.withColumn("step", with_pushdown_barrier(latest_state_element()))
    return cases.withColumns(
        {"last_estado": F.col("step.estado"), "last_ts": F.col("step.ts")}
    )
