"""Queries that train models on the master table in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from docketline.models import anomalies, appeal, duration, filings
from docketline.queries import periods
from docketline.queries.tables import Tables
from docketline.sources.scratch import materialize, new_scratch_path


def predict_case_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict case duration at filing time and return predicted and actual days to judgment."""
    return duration.train(
        Tables(spark, data_dir).master, new_scratch_path(spark, "duration-model")
    ).predictions


def predict_appeal(
    spark: SparkSession,
    data_dir: str,
    judged_until: datetime = periods.APPEALS_KNOWN_UNTIL,
) -> DataFrame:
    """Train an appeal classifier and return each judgment's appeal probability and actual outcome."""
    return appeal.train(
        Tables(spark, data_dir).master,
        new_scratch_path(spark, "appeal-model"),
        judged_until,
    ).predictions


def forecast_court_filings(
    spark: SparkSession, data_dir: str, first_week: date = periods.FIRST_FORECAST_WEEK
) -> DataFrame:
    """Forecast each court's weekly filings for staffing and return the forecasts with the held-out actuals."""
    return filings.forecast_court_filings(
        Tables(spark, data_dir).master, first_week, periods.FORECAST_WEEKS
    )


def learned_timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cases for review by how anomalous their state transitions, durations and amounts are."""
    observations = materialize(
        anomalies.extract_observations(Tables(spark, data_dir).master)
    )
    return anomalies.rank_anomalies(
        observations, anomalies.fit_surprisal_model(observations)
    )
