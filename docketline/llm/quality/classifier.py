"""Train the quality model on a bounded sample of labels, and score a corpus with it in a single scan.

Features are extracted on the executors; only the sample's feature rows are collected for fitting. The fitted
tables take a few kilobytes regardless of corpus size. A score depends only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketline.functions.columns import ColumnOrName
from docketline.llm.quality.additive_model import AdditiveModel, BoostingConfig
from docketline.llm.quality.features import ReferenceRanges, as_matrix, text_features
from docketline.llm.workers import map_texts

MAX_TRAINING_ROWS = 100_000


@dataclass(frozen=True)
class QualityModel:
    usual: ReferenceRanges
    additive: AdditiveModel

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> QualityModel:
        reference_ranges = ReferenceRanges.of(features[labels > 0.5])
        return cls(
            reference_ranges,
            AdditiveModel.fit(
                reference_ranges.with_strangeness(features), labels, config
            ),
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.additive.probabilities(
            self.usual.with_strangeness(as_matrix(text_features(texts)))
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> QualityModel:
    """Train on the binary ``quality`` label of at most ``max_training_rows`` documents, sampled by id hash.

    Null labels, null ids and labels without a matching document are ignored. Duplicate ids count once: their
    labels are averaged and one of their texts is used. With no labelled documents, as for an empty table, every
    score is 0.5. Extra columns in either table are ignored.
    """
    valid_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sampled_labels = mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_training_rows
    )
    training_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    training_docs = training_docs.withColumn(
        "features", map_texts("text", text_features, "ARRAY<FLOAT>")
    )
    rows = (
        training_docs.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return QualityModel.fit(
        as_matrix(rows["features"].combine_chunks()), rows["label"].to_numpy(), config
    )


def quality_score(text: ColumnOrName, model: QualityModel) -> Column:
    """Return the probability that a text is high quality. Long texts are not truncated.

    A null text is scored as an empty one. No other column is used, so identical texts get identical scores.
    """
    return map_texts(text, model.scores, "DOUBLE")
