"""Predict the number of days until judgment at the time of filing.

Procedure, court and claim amount each have a multiplicative effect on duration, so the model is a
ridge regression on log-transformed days. Its predictions approximate the median, which keeps the
absolute error low.
"""

import math

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketline.functions.times import DAY, elapsed
from docketline.models import supervised
from docketline.operators.cases import get_filed_cases, with_filing_and_judgment

_PRIOR_DAYS = 30


def train(master: DataFrame, model_location: str) -> supervised.TrainingResult:
    """Fit on the judged training cases, save the model, and score each filed case with a unique ref.

    Reports the mean absolute error on judged test cases for both the model and a training-median baseline.
    """
    actual_days = elapsed("filed_ts", "judged_ts", DAY).alias("actual_days")
    cases = supervised.build_labelled_dataset(
        with_filing_and_judgment(master), "filed_ts", actual_days
    )
    train_df = cases.filter("data_split = 'train' AND actual_days IS NOT NULL")
    examples = train_df.groupBy(*supervised.FEATURES).agg(
        F.avg(F.log1p("actual_days")).alias("label"), F.count("*").alias("weight")
    )
    regression = LinearRegression(
        weightCol="weight", regParam=1e-4, standardization=False, maxIter=30, tol=1e-4
    )
    model = supervised.fit(regression, examples, prior_labels=[math.log1p(_PRIOR_DAYS)])
    predictions = _with_prediction(model, cases).select(
        "case_ref", "data_split", "actual_days", "predicted_days"
    )

    median_days = train_df.agg(F.percentile_approx("actual_days", 0.5)).scalar()
    metrics = _compute_metrics(
        predictions.filter("data_split = 'test'").withColumn(
            "baseline_days", median_days
        )
    )
    supervised.save(master.sparkSession, model, metrics, model_location)
    return supervised.TrainingResult(metrics, predictions)


def score(master: DataFrame, model_location: str) -> DataFrame:
    """Load a saved model and return case_ref and predicted_days for each filed case."""
    cases = supervised.with_features(get_filed_cases(master), "filed_ts")
    return _with_prediction(LinearRegressionModel.load(model_location), cases).select(
        "case_ref", "predicted_days"
    )


def _with_prediction(model: LinearRegressionModel, cases: DataFrame) -> DataFrame:
    predictions = model.transform(supervised.with_feature_vector(cases))
    return predictions.withColumn(
        "predicted_days", F.greatest(F.expm1("prediction"), F.lit(0.0))
    )


def _compute_metrics(test_df: DataFrame) -> dict[str, float | None]:
    actual_days = F.col("actual_days")
    metrics = test_df.agg(
        F.count(actual_days).alias("test_cases"),
        F.avg(F.abs(F.col("predicted_days") - actual_days)).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.col("baseline_days") - actual_days)).alias(
            "baseline_mean_absolute_error"
        ),
    )
    return metrics.first().asDict()
