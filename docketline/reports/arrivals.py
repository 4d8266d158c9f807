"""Reports on the arrival time and frequency of updates in the staging log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketline.functions.timelines import STATE
from docketline.functions.times import DAY, MINUTE, SECOND, elapsed, truncate_to_month
from docketline.operators.elements import (
    ELEMENT_KEY,
    elements,
    deduplicate_staged_steps,
)
from docketline.operators.merge_runs import MERGE_CYCLE
from docketline.operators.skew import HotCases, with_preceding_max


def ingest_latency_by_day(
    staging: DataFrame, merge_cycle: timedelta = MERGE_CYCLE
) -> DataFrame:
    """Summarise latency of timestamped elements per ingestion date, counting those that exceed a merge cycle."""
    latency_seconds = F.col("seconds")
    return (
        _compute_latencies(
            staging, F.to_date("ingestion_timestamp").alias("ingestion_date")
        )
        .groupBy("ingestion_date")
        .agg(
            F.count("*").alias("n_elements"),
            F.count_if(latency_seconds < 0).alias("n_negative"),
            F.count_if(latency_seconds > MINUTE / SECOND).alias("n_over_minute"),
            F.count_if(latency_seconds > merge_cycle / SECOND).alias("n_over_cycle"),
            F.avg(latency_seconds).alias("mean_seconds"),
            F.max(latency_seconds).alias("max_seconds"),
        )
    )


def approx_latency_quantiles(
    staging: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate monthly p50, p95 and p99 ingestion latency using mergeable quantile sketches."""
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "seconds", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    monthly_stats = (
        _compute_latencies(
            staging, truncate_to_month("ingestion_timestamp").alias("ingestion_month")
        )
        .groupBy("ingestion_month")
        .agg(F.count("*").alias("n_elements"), quantiles.alias("quantiles"))
    )
    percentile_cols = {
        f"p{p}_seconds": F.get("quantiles", index)
        for index, p in enumerate(percentiles)
    }
    return monthly_stats.withColumns(percentile_cols).drop("quantiles")


def approx_active_cases(staging: DataFrame, log_sketch_size: int = 14) -> DataFrame:
    """Estimate the number of distinct case refs updated per day, per month and overall.

    Daily theta sketches are built in a single scan and unioned to coarser grains. A sketch is exact up to
    2 ** ``log_sketch_size`` refs, has about 1% error beyond that, and is unaffected by duplicate rows.
    """
    daily_sketches = staging.groupBy(F.to_date("ingestion_timestamp").alias("day")).agg(
        F.count("*").alias("staged_rows"),
        F.theta_sketch_agg(F.xxhash64("case_ref"), log_sketch_size).alias("refs"),
    )
    period_starts = F.create_map(
        F.lit("day"),
        "day",
        F.lit("month"),
        truncate_to_month("day"),
        F.lit("all"),
        F.lit(None),
    )
    period_sketches = daily_sketches.select(
        F.explode(period_starts).alias("grain", "period_start"), "staged_rows", "refs"
    )
    default_total = staging.sparkSession.sql("SELECT 'all' AS grain, 0L AS staged_rows")
    estimate = F.theta_sketch_estimate(F.theta_union_agg("refs", log_sketch_size))
    return (
        period_sketches.unionByName(default_total, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(F.sum("staged_rows").alias("staged_rows"), estimate.alias("approx_refs"))
    )


def approx_hot_cases(staging: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the case refs that account for at least ``min_share`` of all staged rows.

    A Misra-Gries summary yields at most 1 / ``min_share`` + 1 candidates with no false negatives. Only the
    candidates are then broadcast and counted, so the long tail of refs is never shuffled.
    """
    frequent_items = staging.freqItems(
        ["case_ref"], support=min_share / (1 + min_share)
    )
    candidates = frequent_items.select(
        F.explode("case_ref_freqItems").alias("case_ref")
    )
    return (
        staging.join(F.broadcast(candidates), "case_ref", "left_semi")
        .groupBy("case_ref")
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("total_rows", staging.agg(F.count("*")).scalar())
        .filter(F.col("approx_rows") >= min_share * F.col("total_rows"))
    )


def staged_element_audit_trail(staging: DataFrame) -> DataFrame:
    """Return each distinct staged state and amount with its count and first and last ingestion times."""
    staged_elements = elements(staging, "case_ref", "ingestion_timestamp")
    return staged_elements.groupBy(*ELEMENT_KEY).agg(
        F.count("*").alias("copies"),
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )


def late_arriving_states(staging: DataFrame) -> DataFrame:
    """Return states first ingested after a newer state for the same case.

    Ties on ingestion time are ordered by event time, so states ingested together are never late
    relative to each other.
    """
    hot_cases = HotCases.among(staging, STATE.length())
    steps = with_preceding_max(
        deduplicate_staged_steps(staging),
        ["first_ingested", "ts"],
        "ts",
        "newest_known_ts",
        hot_cases,
    )
    return steps.filter("newest_known_ts > ts")


def restated_monthly_steps(staging: DataFrame) -> DataFrame:
    """Count each month's steps ingested as of month end, one week later, and now."""
    month_end = F.to_timestamp_ntz(F.add_months("step_month", 1))
    first_ingested = F.col("first_ingested")
    return (
        deduplicate_staged_steps(staging)
        .withColumn("step_month", truncate_to_month("ts"))
        .groupBy("step_month", "estado")
        .agg(
            F.count_if(first_ingested < month_end).alias("known_at_close"),
            F.count_if(first_ingested < month_end + 7 * DAY).alias("known_after_week"),
            F.count("*").alias("known_now"),
        )
        .withColumn(
            "late_share",
            (F.col("known_now") - F.col("known_at_close")) / F.col("known_now"),
        )
    )


def _compute_latencies(staging: DataFrame, period: Column) -> DataFrame:
    """Return each timestamped element's period and ingestion latency in seconds, reading only timestamps."""
    times = staging.select(
        "ingestion_timestamp",
        F.explode(F.concat("cuantia.ts", "estado.ts")).alias("ts"),
    )
    return times.filter(F.isnotnull("ts")).select(
        period, elapsed("ts", "ingestion_timestamp", SECOND).alias("seconds")
    )
