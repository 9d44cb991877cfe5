"""Test the quality and toxicity classifiers on held-out labels and edge-case rows."""

import random

import numpy as np
import pytest

from tests.llm.corpora import create_documents_df, prose, results, collect_labeled_rows
from tillhouse.llm.logistic import Logistic, sigmoid
from tillhouse.llm.quality import QualityModel
from tillhouse.llm.queries import compression_toxicity, cotrained_quality
from tillhouse.llm.toxicity import ToxicityModel

_LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def _get_holdout_scores_and_labels(scored_df, data_dir, label_col):
    held_out = [
        row for row in collect_labeled_rows(scored_df, data_dir) if row["held_out"]
    ]
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in held_out)
    return np.array([row["score"] for row in held_out]), np.array(
        [row[label_col] for row in held_out]
    )


def test_toxicity_on_held_out_labels(spark, large_sample_dir):
    scores, labels = _get_holdout_scores_and_labels(
        compression_toxicity(spark, large_sample_dir), large_sample_dir, "toxic"
    )
    assert np.mean(scores[labels == 1] >= 0.5) > 0.85
    assert np.mean(scores[labels == 0] >= 0.5) < 0.01
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_quality_on_held_out_labels(spark, large_sample_dir):
    scores, labels = _get_holdout_scores_and_labels(
        cotrained_quality(spark, large_sample_dir), large_sample_dir, "quality"
    )
    assert np.mean(scores[labels == 1] >= 0.5) > 0.99
    assert np.mean(scores[labels == 0] >= 0.5) < 0.05
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_cotraining_on_metadata_lowers_content_score_of_unlabeled_spam(spark):
    rng = random.Random(9)
    transforms = {
        "prose": lambda text: text,
        "shouting": lambda text: text.replace(" ", "!! "),
        "digits": _prefix_word_lengths,
    }
    doc_specs = [("prose", "press"), ("shouting", "farm")] * 150 + [
        ("prose", "press"),
        ("digits", "farm"),
    ] * 100
    rows = [
        (doc_id, transforms[style](prose(rng, 60)), source)
        for doc_id, (style, source) in enumerate(doc_specs)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    labels = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2, 0) for doc_id in range(300)], _LABELS_SCHEMA
    )

    def score_digit_docs(rounds):
        model = QualityModel.train(
            docs, labels, metadata=["source"], rounds=rounds, confidence=0.9
        )
        digit_docs = model.score(docs).filter("doc_id >= 300 AND source = 'farm'")
        return digit_docs.selectExpr("avg(quality.content_score)").first()[0]

    assert score_digit_docs(rounds=0) > 0.5
    assert score_digit_docs(rounds=2) < 0.1


def _prefix_word_lengths(text):
    return " ".join(f"{len(word)}{word}" for word in text.split())


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
@pytest.mark.parametrize(
    "values", [(0, 1, None, 7), (1,), ()], ids=["odd_labels", "one_class", "no_labels"]
)
def test_scores_are_valid_probabilities_on_edge_cases(spark, odd, model, values):
    labels = [
        (doc_id, value, value)
        for (doc_id, _), value in zip(odd * 2, values * 30, strict=False)
    ]
    docs = create_documents_df(spark, odd)
    trained_model = model.train(docs, spark.createDataFrame(labels, _LABELS_SCHEMA))
    scores = [row["score"] for row in results(docs, trained_model.score(docs))]
    assert all(0 <= score <= 1 for score in scores)
    if values == (1,):
        assert min(scores) > 0.9
    if not values:
        assert set(scores) == {0.5}


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(10)
    features = rng.normal(size=(20_000, 2))
    model = Logistic.fit(
        features, (rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)).astype(int)
    )
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.1)
