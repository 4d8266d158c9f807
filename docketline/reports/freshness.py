"""Dashboard data freshness, measured as the lag between staging and the scheduled merge."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketline.functions.times import HOUR, MINUTE, elapsed
from docketline.operators.merge_runs import MERGE_CYCLE, SUCCEEDED, with_pickup_time


def merge_freshness_lag(
    staging: DataFrame, runs: DataFrame, merge_interval: timedelta = MERGE_CYCLE
) -> DataFrame:
    """Summarise the lag from ingestion to the next successful merge, by ingestion date."""
    wait_times = with_pickup_time(staging, "ingestion_timestamp", runs).select(
        F.to_date("ingestion_timestamp").alias("ingestion_date"),
        elapsed("ingestion_timestamp", "picked_up_at", MINUTE).alias("minutes"),
    )
    return wait_times.groupBy("ingestion_date").agg(
        F.count("*").alias("staged_rows"),
        F.count_if(F.isnull("minutes")).alias("still_waiting"),
        F.count_if(F.col("minutes") > merge_interval / MINUTE).alias("over_cycle"),
        F.avg("minutes").alias("mean_wait_minutes"),
        F.max("minutes").alias("max_wait_minutes"),
    )


def merge_outages(
    staging: DataFrame, runs: DataFrame, max_gap: timedelta = 2.5 * MERGE_CYCLE
) -> DataFrame:
    """Return each interval longer than ``max_gap`` without a successful merge, with the rows and cases delayed.

    The default tolerates one missed run but not two, regardless of scheduler jitter. An outage before the
    first success has a null ``last_success`` and is measured from the earliest run or staged row. An ongoing
    outage has a null ``recovered_at`` and is measured up to the latest one. A high ``failed_runs`` count
    suggests a problem with the job; zero suggests a problem with the scheduler.
    """
    updates = staging.select(F.col("ingestion_timestamp").alias("moment"), "case_ref")
    attempts = runs.select(F.col("started_at").alias("moment"), "outcome")
    intervals = (
        with_pickup_time(
            updates.unionByName(attempts, allowMissingColumns=True), "moment", runs
        )
        .groupBy(F.col("picked_up_at").alias("recovered_at"))
        .agg(
            F.min("moment").alias("since"),
            F.max("moment").alias("until"),
            F.count_if(F.col("outcome") != SUCCEEDED).alias("failed_runs"),
            F.count("case_ref").alias("delayed_rows"),
            F.count_distinct("case_ref").alias("delayed_cases"),
        )
    )
    last_success = F.lag("recovered_at").over(
        Window.orderBy(F.asc_nulls_last("recovered_at"))
    )
    return (
        intervals.withColumn("last_success", last_success)
        .withColumn(
            "hours", elapsed(F.coalesce("last_success", "since"), "until", HOUR)
        )
        .filter(F.col("hours") > max_gap / HOUR)
        .select(
            "last_success",
            "recovered_at",
            "hours",
            "failed_runs",
            "delayed_rows",
            "delayed_cases",
        )
    )
