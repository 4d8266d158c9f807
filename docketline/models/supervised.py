"""Train/test split, features, training and persistence shared by the duration and appeal models.

All features have low cardinality, so cases are aggregated by feature combination in one pass and the
optimiser iterates over the weighted combinations instead of individual cases.
"""

import logging
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketline.functions.timelines import latest_as_of, valid_amounts
from docketline.operators.cases import filter_unique_refs
from docketline.sources.files import Location
from docketline.sources.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ("procedimiento", "juzgado", "amount_band")

_BANDS_PER_LOG_UNIT = 4
_NUM_HASHED_FEATURES = 1 << 14


@dataclass(frozen=True)
class TrainingResult:
    """Test-set metrics and per-case predictions from a training run."""

    quality: dict[str, float | None]
    predictions: DataFrame = field(repr=False)


def with_features(cases: DataFrame, as_of_col: str) -> DataFrame:
    """Add ``amount_band``, the claim amount as of ``as_of_col`` in bands about 28% wide. Later amounts are ignored."""
    with_amount = cases.withColumn(
        "importe", latest_as_of(valid_amounts(), F.col(as_of_col)).importe
    )
    log_amount = F.when(F.col("importe") < 0, 0).otherwise(F.log1p("importe"))
    return with_amount.withColumn(
        "amount_band", F.floor(log_amount * _BANDS_PER_LOG_UNIT)
    )


def build_labelled_dataset(
    cases: DataFrame, as_of_col: str, label: Column
) -> DataFrame:
    """Return case_ref, the features, the label and ``data_split`` for cases with a non-null ``as_of_col``.

    The split is derived from the ref, so it is stable across runs. Cases that share a ref are excluded.
    """
    features_df = filter_unique_refs(
        with_features(cases, as_of_col).select("case_ref", as_of_col, *FEATURES, label)
    )
    split = F.when(
        F.substring("case_ref", -1, 1).isin("0", "1", "2"), "test"
    ).otherwise("train")
    return materialize(
        features_df.filter(F.isnotnull(as_of_col)).withColumn("data_split", split)
    )


def fit(estimator: Estimator, examples: DataFrame, prior_labels: list[float]) -> Model:
    """Fit the estimator on examples containing the feature columns, ``label`` and ``weight``.

    Each prior label adds one example with null features, so a model can be fitted even with no labelled cases.
    """
    priors = (
        examples.sparkSession.tvf.explode(F.lit(prior_labels))
        .toDF("label")
        .withColumn("weight", F.lit(1))
    )
    training_set = materialize(
        examples.unionByName(priors, allowMissingColumns=True).orderBy(
            *FEATURES, "label"
        )
    )
    return estimator.fit(with_feature_vector(training_set))


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Feature hashing gives it a fixed size and handles missing or unseen courts.

    The amount is encoded twice: numerically for the trend, and categorically for each band's deviation from it.
    """
    amount_category = F.coalesce(F.col("amount_band").cast("string"), F.lit("none"))
    hasher = FeatureHasher(
        inputCols=[*FEATURES, "amount_category"],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(df.withColumn("amount_category", amount_category))


def save(spark: SparkSession, model: Model, metrics: dict, location: str) -> None:
    """Save the model and its test metrics to ``location``, which must not already exist."""
    model.save(location)
    (Location(spark, location) / "quality.json").create_json(metrics)
    log.info("saved model at %s with test quality %s", location, metrics)
