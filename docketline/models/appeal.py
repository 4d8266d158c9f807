"""Predict the probability of an appeal at the time of a case's first judgment."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketline.functions.columns import with_pushdown_barrier
from docketline.functions.states import APPEAL, JUDGMENT
from docketline.functions.timelines import first_reached_at
from docketline.functions.times import DAY, at
from docketline.models import supervised

# Only appeals within this interval after the judgment count as positive labels.
APPEAL_WINDOW = 90 * DAY


def train(
    master: DataFrame, model_location: str, label_cutoff: datetime
) -> supervised.TrainingResult:
    """Fit and save a logistic regression, then score each judged case with a unique ref.

    Judgments after ``label_cutoff`` are too recent to label. They are scored but excluded
    from training and evaluation.
    """
    judged_ts = F.col("judged_ts")
    appeal_ts = first_reached_at(
        APPEAL, when=lambda ts: (ts > judged_ts) & (ts <= judged_ts + APPEAL_WINDOW)
    )
    appealed = F.when(judged_ts <= at(label_cutoff), F.isnotnull(appeal_ts)).alias(
        "appealed"
    )
    cases = supervised.build_labelled_dataset(
        _with_judgment_ts(master), "judged_ts", appealed
    )
    examples = (
        cases.filter("data_split = 'train' AND appealed IS NOT NULL")
        .groupBy(*supervised.FEATURES, F.col("appealed").cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=3e-4, standardization=False, maxIter=30, tol=1e-4
    )
    model = supervised.fit(regression, examples, prior_labels=[0.0, 1.0])
    predictions = _with_appeal_probability(model, cases).select(
        "case_ref", "data_split", "appealed", "appeal_prob"
    )

    metrics = _compute_metrics(
        predictions.filter("data_split = 'test' AND appealed IS NOT NULL")
    )
    supervised.save(master.sparkSession, model, metrics, model_location)
    return supervised.TrainingResult(metrics, predictions)


def score(master: DataFrame, model_location: str) -> DataFrame:
    """Load a saved model and return case_ref and appeal_prob for each judged case."""
    cases = supervised.with_features(
        _with_judgment_ts(master).filter(F.isnotnull("judged_ts")), "judged_ts"
    )
    return _with_appeal_probability(
        LogisticRegressionModel.load(model_location), cases
    ).select("case_ref", "appeal_prob")


def _with_judgment_ts(master: DataFrame) -> DataFrame:
    return master.withColumn(
        "judged_ts", with_pushdown_barrier(first_reached_at(JUDGMENT))
    )


def _with_appeal_probability(
    model: LogisticRegressionModel, cases: DataFrame
) -> DataFrame:
    return model.transform(supervised.with_feature_vector(cases)).withColumn(
        "appeal_prob", vector_to_array("probability")[1]
    )


def _compute_metrics(test_df: DataFrame) -> dict[str, float | None]:
    """Compute the test counts and ROC AUC. The AUC is None unless both classes are present."""
    case_count, appeal_count = test_df.agg(F.count("*"), F.count_if("appealed")).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="appeal_prob")
    labelled_df = test_df.withColumn("label", F.col("appealed").cast("double"))
    auc = evaluator.evaluate(labelled_df) if 0 < appeal_count < case_count else None
    return {
        "test_cases": case_count,
        "test_appeals": appeal_count,
        "area_under_roc": auc,
    }
