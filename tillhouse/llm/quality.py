"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and the other its metadata. In each round, each pseudo-labels
the unlabelled documents it is most confident about, and the other trains on them. Both are calibrated on
held-out labels, and their log odds are then combined.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import fold, make_struct_array, unpack_rows
from tillhouse.llm.corpus import sample_labels, store
from tillhouse.llm.logistic import Logistic, sigmoid
from tillhouse.llm.views import FEATURE_DIMS, extract_view_features, map_view_features
from tillhouse.operators.keyed import top_n_per_key

_STUDENT_BY_TEACHER = {"content": "metadata", "metadata": "content"}
_RIDGE_PENALTIES = {"content": 0.05, "metadata": 2.0}
_CALIBRATION_SHARE = 3
_PSEUDO_LABEL_SCHEMA = (
    "teacher string, label int, confidence double, lot bigint, features binary"
)
_RESULT_SCHEMA = (
    "score double, kept boolean, content_score double, metadata_score double"
)


@dataclass(frozen=True)
class ViewClassifier:
    """Classifier for a single view, with Platt scaling to calibrate its margins."""

    classifier: Logistic
    calibration: Logistic

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds that each document is high quality."""
        return self.calibration.margins(self.classifier.margins(features)[:, None])


@dataclass(frozen=True)
class QualityModel:
    """Ensemble of both view classifiers. ``taught`` holds the number of pseudo-labels each view produced per round."""

    metadata: Sequence[str]
    views: Mapping[str, ViewClassifier]
    combination: Logistic
    taught: Sequence[Mapping[str, int]]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        metadata: Sequence[str] = ("source", "lang", "n_chars"),
        max_labelled: int = 9000,
        rounds: int = 3,
        labels_per_round: int = 300,
        confidence: float = 0.95,
    ) -> "QualityModel":
        """Co-train on up to ``max_labelled`` rows sampled from ``labels``, treating other documents as unlabelled.

        Every round scores all unlabelled documents. Each view then pseudo-labels those with a calibrated
        probability of at least ``confidence``, up to a quota that grows by ``labels_per_round`` and follows
        the class proportions. Pseudo-labels are reselected each round, so early mistakes do not persist.

        Null labels are ignored, and confidence ties are broken by hash. With fewer than two classes, all
        documents get about the same score.
        """
        features_df = extract_view_features(docs, metadata).join(
            sample_labels(labels, label, max_labelled), "doc_id", "left"
        )
        materialized_df = store(features_df.drop("doc_id"))
        labelled = (
            materialized_df.filter("label IS NOT NULL")
            .orderBy("lot")
            .limit(max_labelled)
            .toArrow()
        )
        calibration_mask = np.arange(len(labelled)) % _CALIBRATION_SHARE == 0
        train_set = labelled.filter(~calibration_mask)
        calibration_set = labelled.filter(calibration_mask)
        positive_rate = (labelled["label"].to_numpy().sum() + 1) / (len(labelled) + 2)

        views = {
            name: _fit_view(name, [_select_examples(train_set, name)], calibration_set)
            for name in FEATURE_DIMS
        }
        pseudo_label_counts = []
        for round_number in range(1, rounds + 1):
            quotas = [
                math.ceil(round_number * labels_per_round * prior)
                for prior in (1 - positive_rate, positive_rate)
            ]
            pseudo_labels = _select_most_confident(
                materialized_df.filter("label IS NULL"), views, quotas, confidence
            )
            by_teacher = {
                name: pseudo_labels.filter(pc.field("teacher") == name)
                for name in views
            }
            pseudo_label_counts.append(
                {name: len(examples) for name, examples in by_teacher.items()}
            )
            views = {
                student: _fit_view(
                    student,
                    [
                        _select_examples(train_set, student),
                        _select_examples(by_teacher[teacher], "features"),
                    ],
                    calibration_set,
                )
                for teacher, student in _STUDENT_BY_TEACHER.items()
            }
        view_log_odds = _predict_view_log_odds(
            views,
            {
                name: unpack_rows(calibration_set[name], dim)
                for name, dim in FEATURE_DIMS.items()
            },
        )
        return cls(
            metadata,
            views,
            Logistic.fit(view_log_odds, calibration_set["label"].to_numpy()),
            pseudo_label_counts,
        )

    def score(self, docs: DataFrame, output: str = "quality") -> DataFrame:
        """Add each document's ``score``, the probability that it is high quality, without a shuffle.

        ``output`` also contains ``kept`` (score >= 0.5) and each view's probability. Null text is treated as
        empty, and null metadata as a distinct value. Rows with identical text and metadata get the same score.
        """
        predict = partial(
            _predict_quality, views=self.views, combination=self.combination
        )
        return docs.withColumn(
            output, map_view_features(docs, self.metadata, predict, _RESULT_SCHEMA)
        )


def _predict_quality(
    features: Mapping[str, np.ndarray],
    views: Mapping[str, ViewClassifier],
    combination: Logistic,
) -> pa.StructArray:
    view_log_odds = _predict_view_log_odds(views, features)
    scores = combination.chances(view_log_odds)
    view_scores = {
        f"{name}_score": sigmoid(log_odds)
        for name, log_odds in zip(FEATURE_DIMS, view_log_odds.T, strict=True)
    }
    return make_struct_array(score=scores, kept=scores >= 0.5, **view_scores)


def _select_examples(table: pa.Table, features_col: str) -> pa.Table:
    return pa.table({"features": table[features_col], "label": table["label"]})


def _fit_view(
    name: str, examples: list[pa.Table], calibration_set: pa.Table
) -> ViewClassifier:
    train_set = pa.concat_tables(examples)
    classifier = Logistic.fit(
        unpack_rows(train_set["features"], FEATURE_DIMS[name]),
        train_set["label"].to_numpy(),
        _RIDGE_PENALTIES[name],
    )
    margins = classifier.margins(unpack_rows(calibration_set[name], FEATURE_DIMS[name]))
    return ViewClassifier(
        classifier, Logistic.fit(margins[:, None], calibration_set["label"].to_numpy())
    )


def _predict_view_log_odds(
    views: Mapping[str, ViewClassifier], features: Mapping[str, np.ndarray]
) -> np.ndarray:
    return np.column_stack(
        [views[name].log_odds(features[name]) for name in FEATURE_DIMS]
    )


def _select_most_confident(
    unlabelled_df: DataFrame,
    views: Mapping[str, ViewClassifier],
    quotas: Sequence[int],
    confidence: float,
) -> pa.Table:
    """Return the most confident pseudo-labels per teacher and class, up to the quota, with the student's features."""
    min_log_odds = math.log(confidence / (1 - confidence))

    def generate_pseudo_labels(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for name, view in views.items():
            log_odds = view.log_odds(unpack_rows(batch[name], FEATURE_DIMS[name]))
            columns = {
                "teacher": pa.repeat(name, len(batch)),
                "label": (log_odds > 0).astype(np.int32),
                "confidence": np.abs(log_odds).round(6),
                "lot": batch["lot"],
                "features": batch[_STUDENT_BY_TEACHER[name]],
            }
            yield pa.table(columns).filter(np.abs(log_odds) >= min_log_odds)

    def apply_quotas(pseudo_labels: pa.Table) -> pa.Table:
        ranked = pseudo_labels.sort_by(
            [("confidence", "descending"), ("lot", "ascending")]
        )
        return pa.concat_tables(
            ranked.filter((pc.field("teacher") == name) & (pc.field("label") == label))[
                :quota
            ]
            for name in views
            for label, quota in enumerate(quotas)
        )

    def select_partition_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for candidates in fold(
            (
                pseudo_labels
                for batch in batches
                for pseudo_labels in generate_pseudo_labels(batch)
            ),
            apply_quotas,
            2 * sum(quotas),
        ):
            yield from candidates.to_batches()

    top_candidates = top_n_per_key(
        unlabelled_df.mapInArrow(select_partition_candidates, _PSEUDO_LABEL_SCHEMA),
        ["teacher", "label"],
        "confidence DESC, lot",
        max(quotas),
        "rank",
    )
    return apply_quotas(top_candidates.toArrow())
