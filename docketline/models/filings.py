"""Forecast weekly filings per court.

A single court's weekly counts are too noisy to show a trend, so the trend is fitted across all courts
and allocated by each court's share of historical filings. The trend line passes through the medians
of the oldest and newest thirds of the history, making it robust to outliers such as court holidays.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketline.functions.states import FILING
from docketline.functions.timelines import first_reached_at
from docketline.sources.scratch import materialize


def forecast_court_filings(
    master: DataFrame, first_week: date, horizon_weeks: int, history_weeks: int = 52
) -> DataFrame:
    """Return predicted and actual filings per court and week from ``first_week``, fitting only on earlier filings."""
    filing_week = F.floor(
        F.date_diff(F.to_date(first_reached_at(FILING)), F.lit(first_week)) / 7
    ).cast("int")
    weekly_counts = materialize(
        master.groupBy("juzgado", filing_week.alias("week")).agg(
            F.count("*").alias("filings")
        )
    )

    week = F.col("week")
    is_history = week.between(-history_weeks, -1)
    courts = weekly_counts.groupBy("juzgado").agg(
        F.sum(F.when(is_history, F.col("filings"))).alias("past_filings"),
        F.map_from_entries(
            F.collect_list(
                F.when(week.between(0, horizon_weeks), F.struct("week", "filings"))
            )
        ).alias("actual"),
    )
    total_forecast = F.greatest(
        F.col("trend.level") + F.col("trend.slope") * week, F.lit(0.0)
    )
    return (
        courts.withColumn(
            "trend", _fit_linear_trend(weekly_counts.filter(is_history), history_weeks)
        )
        .withColumn("week", F.explode(F.lit(list(range(horizon_weeks)))))
        .select(
            "juzgado",
            F.date_add(F.lit(first_week), 7 * week).alias("week_start"),
            F.zeroifnull(F.col("actual")[week]).alias("actual_filings"),
            F.zeroifnull(
                F.try_divide("past_filings", "trend.filings") * total_forecast
            ).alias("predicted_filings"),
        )
    )


def _fit_linear_trend(history: DataFrame, history_weeks: int) -> Column:
    """Return a struct of the trend's ``level`` at week 0, its weekly ``slope``, and total historical ``filings``."""
    week_spine = (
        history.sparkSession.range(-history_weeks, 0, numPartitions=1)
        .toDF("week")
        .withColumn("filings", F.lit(0))
    )
    totals = (
        history.drop("juzgado")
        .unionByName(week_spine)
        .groupBy("week")
        .agg(F.sum("filings").alias("filings"))
    )

    segment_weeks = history_weeks // 3
    oldest_median = F.median(
        F.when(F.col("week") < segment_weeks - history_weeks, F.col("filings"))
    )
    newest_median = F.median(F.when(F.col("week") >= -segment_weeks, F.col("filings")))
    slope = (newest_median - oldest_median) / (history_weeks - segment_weeks)
    level = newest_median + slope * (segment_weeks + 1) / 2
    return totals.agg(
        F.struct(
            level.alias("level"),
            slope.alias("slope"),
            F.sum("filings").alias("filings"),
        )
    ).scalar()
