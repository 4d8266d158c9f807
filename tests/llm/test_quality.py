import zlib
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docketline.llm import queries
from docketline.llm.quality.additive_model import AdditiveModel, BoostingConfig
from docketline.llm.quality.classifier import quality_score, train_quality_model
from docketline.llm.quality.features import (
    FEATURES,
    ReferenceRanges,
    as_matrix,
    text_features,
)
from tests.llm import made_up
from tests.support import rows_of, read_table_rows


def test_every_document_gets_a_score(spark, corpus_dir):
    rows = rows_of(queries.quality_scores(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(
        doc["doc_id"] for doc in read_table_rows(corpus_dir, "documents")
    )
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.3)


def test_held_out_recall_is_high_for_each_class(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    rows = rows_of(queries.quality_scores(spark, sample_dir).filter("held_out"))
    for quality in (0, 1):
        is_correct = [
            row["predicted"] == quality
            for row in rows
            if labels.get(row["doc_id"]) == quality
        ]
        assert np.mean(is_correct) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped = labels.withColumn(
        "quality", F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    model = queries.quality_model(docs, labels)
    flipped_model = queries.quality_model(docs.repartition(3), flipped)
    np.testing.assert_equal(asdict(model), asdict(flipped_model))


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (6_000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def accuracy(model: AdditiveModel) -> float:
        return np.mean((model.probabilities(features[4_000:]) > 0.5) == labels[4_000:])

    baseline, pairwise = (
        AdditiveModel.fit(features[:4_000], labels[:4_000], BoostingConfig(pairs=n))
        for n in (0, 1)
    )
    assert (1, 3) in pairwise.tables
    assert accuracy(baseline) < 0.6 and accuracy(pairwise) > 0.95


def test_extracts_features_from_short_text():
    empty_row, row = as_matrix(text_features(pa.array(["", "Go on.\nGo on.\n#1 go"])))
    actual = dict(zip(FEATURES, row))
    expected = {
        "words": 6,
        "symbols": 1 / 19,
        "upper_case": 2 / 19,
        "repeated_1_grams": 2 / 6,
        "repeated_lines": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not empty_row.any()


def test_doubled_words_are_not_counted_across_documents():
    rows = as_matrix(text_features(pa.array(["so so so far", "far", "", "far so far"])))
    assert rows[:, FEATURES.index("doubled_words")].tolist() == [0.5, 0, 0, 0]


def test_outlier_score_reflects_any_out_of_range_feature():
    reference_ranges = ReferenceRanges.of(
        np.random.default_rng(0).uniform(0, [1, 100], (10_000, 2))
    )
    outlier_scores = reference_ranges.with_strangeness(
        np.array([[0.5, 50], [3, 50], [0.5, -200]])
    )[:, -1]
    assert outlier_scores == pytest.approx([-0.5, 2, 2], abs=0.1)


def test_training_sample_is_capped_with_nulls_duplicates_and_extra_columns(
    monkeypatch, table
):
    captured_labels = []
    monkeypatch.setattr(
        AdditiveModel,
        "fit",
        lambda features, labels, boosting: captured_labels.append(labels.tolist()),
    )
    docs = table(
        "documents",
        [{"text": "no id"}, *made_up.make_documents([None, *"abcdefgh"]) * 3],
    )
    doc_ids = [None, *range(50)]
    labels = table(
        "labels",
        [
            {"doc_id": doc_id, "quality": quality}
            for doc_id in doc_ids
            for quality in (0, 1, None)
        ],
    )
    train_quality_model(
        *map(made_up.with_clashing_columns, (docs, labels)), max_training_rows=4
    )
    assert captured_labels == [[0.5] * 4]


def test_scores_default_to_one_half_without_labels(documents, table):
    docs = documents(made_up.EDGE_CASE_TEXTS)
    scores = docs.select(
        quality_score("text", train_quality_model(docs, table("labels", [])))
    ).collect()
    assert [score for score, in scores] == [0.5] * len(made_up.EDGE_CASE_TEXTS)
