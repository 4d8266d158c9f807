"""Query the scheduler's merge run history, which has a few rows per day regardless of case volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketline.functions.times import HOUR

MERGE_CYCLE = 3 * HOUR
SUCCEEDED = "succeeded"
FAILED = "failed"


def last_successful_run_start(runs: DataFrame) -> Column:
    """Return the start time of the latest successful merge, or null if there is none."""
    return _filter_successful_runs(runs).agg(F.max("started_at")).scalar()


def with_pickup_time(df: DataFrame, timestamp_col: str, runs: DataFrame) -> DataFrame:
    """Add ``picked_up_at``, the start time of the first successful run at or after ``timestamp_col``, if any.

    The run history is reshaped to one row per day, listing the candidate runs for that day's rows. This
    turns an as-of join into an equi-join on date against a small lookup table.
    """
    successful_runs = _filter_successful_runs(runs)
    previous_start = F.coalesce(
        F.lag("started_at").over(Window.orderBy("started_at")), "started_at"
    )
    runs_by_day = (
        successful_runs.withColumn("since", F.to_date(previous_start))
        .select(
            "started_at",
            F.explode(F.sequence("since", F.to_date("started_at"))).alias("day"),
        )
        .groupBy("day")
        .agg(F.collect_set("started_at").alias("starts"))
    )
    next_start = F.array_min(
        F.filter("starts", lambda start: start >= F.col(timestamp_col))
    )
    first_start = F.col("first_start")
    return (
        df.join(runs_by_day, F.to_date(timestamp_col) == F.col("day"), "left")
        .withColumn("first_start", successful_runs.agg(F.min("started_at")).scalar())
        .withColumn(
            "picked_up_at",
            F.when(F.col(timestamp_col) <= first_start, first_start).otherwise(
                next_start
            ),
        )
        .select(*df.columns, "picked_up_at")
    )


def _filter_successful_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("outcome") == SUCCEEDED).select("started_at")
