"""A semi-supervised quality classifier trained on a few labels and many unlabelled documents.

Two classifiers, one per feature view, exchange high-confidence predictions as pseudo-labels. See
Blum and Mitchell, "Combining labeled and unlabeled data with co-training" (1998).
"""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmark.llm.frames import hash_to_uniform
from rowmark.llm.text import text_or_empty
from rowmark.llm.views import content_features, metadata_features
from rowmark.plans.joins import skew_aware_lookup
from rowmark.plans.lineage import materialize_to_parquet
from rowmark.schema import col

_log = logging.getLogger(__name__)

VIEWS = ("content", "metadata")

_CALIBRATION_FOLDS = 4
# Sample weight of a pseudo-label relative to a true label.
_PSEUDO_WEIGHT = 0.3


class LogisticModel(NamedTuple):
    """A logistic regression model whose margin is the log odds that a document is good."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        row_weights: np.ndarray,
        ridge: float,
    ):
        """Fit by Newton's method on standardised features.

        The ridge penalty keeps the coefficients finite on single-class or separable data.
        """
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.05
        design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
        penalties = np.append(np.full(len(mean), ridge), 0.1)
        coefficients = np.zeros(len(penalties))
        for _ in range(50):
            predicted = (1 + np.tanh(design @ coefficients / 2)) / 2
            gradient = (
                design.T @ (row_weights * (labels - predicted))
                - penalties * coefficients
            )
            hessian = (design.T * (row_weights * predicted * (1 - predicted))) @ design
            step = np.linalg.solve(hessian + np.diag(penalties), gradient)
            coefficients += step
            if np.abs(step).max() < 1e-8:
                break
        weights = coefficients[:-1] / scale
        return cls(weights, float(coefficients[-1] - weights @ mean))

    def margins(self, features: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", features, self.weights) + self.bias


class Classifier(NamedTuple):
    """A calibrated model per view, plus a model stacked on their two margins."""

    views: dict[str, LogisticModel]
    combined: LogisticModel

    def probabilities(self) -> Column:
        """Return a struct of the per-view and ``combined`` probabilities of a good document."""

        @F.arrow_udf("struct<content: double, metadata: double, combined: double>")
        def predict(content: pa.Array, metadata: pa.Array) -> pa.Array:
            features = dict(zip(VIEWS, (content, metadata)))
            margins = [
                self.views[view].margins(_to_matrix(features[view])) for view in VIEWS
            ]
            margins.append(self.combined.margins(np.column_stack(margins)))
            probabilities = [(1 + np.tanh(margin / 2)) / 2 for margin in margins]
            return pa.StructArray.from_arrays(probabilities, [*VIEWS, "combined"])

        return predict(*VIEWS)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata_columns: Sequence[str] = ("source", "lang"),
    exchanges: int = 3,
    confidence: float = 0.95,
    max_labelled: int = 20_000,
    pseudo_labels: int = 2_000,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Score every document, given ``labels`` of 1 (good) or 0 for a subset of the ids.

    One classifier uses the words of the text, the other the ``metadata_columns`` and page layout.
    Both are fitted eagerly on a hash-based sample of at most ``max_labelled`` labelled documents.
    In each of the ``exchanges`` rounds, both score all unlabelled documents. Of those that one
    classifies with a calibrated probability of at least ``confidence``, about ``pseudo_labels`` are
    added to the other's training set, matching the class balance of the true labels.
    ``max_labelled`` and ``pseudo_labels`` bound the data collected to the driver.

    Returns one row per input row: the id, ``labelled``, ``content_score``, ``metadata_score``,
    the combined ``score``, and ``kept``, which is true when ``score`` is at least ``threshold``.

    Null text is treated as empty, and null metadata as a distinct value. Null ids, and ids whose
    labels are null, conflicting, or neither 0 nor 1, are treated as unlabelled. Duplicate rows are
    deduplicated for training and get identical scores. Without any labels, all scores are 0.5.
    Other columns are ignored, and empty input produces empty output.
    """
    text = text_or_empty(text_column)
    features = docs.select(
        col(id_column).alias("id"),
        F.xxhash64(text).alias("text_hash"),
        content_features(text).alias("content"),
        metadata_features(text, [col(name) for name in metadata_columns]).alias(
            "metadata"
        ),
    )
    valid_labels = _get_unanimous_labels(labels, id_column, label_column)
    dataset = skew_aware_lookup(
        materialize_to_parquet(features, "views"), valid_labels, "id", measure=False
    )
    dataset = materialize_to_parquet(dataset, "labelled-views")

    examples = _sample_stratified(
        dataset.filter("label IS NOT NULL").withColumn("stratum", F.lit(0)),
        {0: max_labelled},
    )
    if len(examples):
        unlabelled = dataset.filter("label IS NULL")
        classifier = co_train(
            examples, unlabelled, exchanges, confidence, pseudo_labels
        )
        probabilities = classifier.probabilities()
    else:
        probabilities = F.struct(
            *(F.lit(0.5).alias(name) for name in [*VIEWS, "combined"])
        )
    return dataset.withColumn("chances", probabilities).select(
        F.col("id").alias(id_column),
        F.isnotnull("label").alias("labelled"),
        *(F.col(f"chances.{view}").alias(f"{view}_score") for view in VIEWS),
        F.col("chances.combined").alias("score"),
        (F.col("chances.combined") >= threshold).alias("kept"),
    )


def co_train(
    examples: pa.Table,
    unlabelled: DataFrame,
    exchanges: int,
    confidence: float,
    pseudo_labels: int,
) -> Classifier:
    """Fit both views on the labelled ``examples``, then refit with each other's pseudo-labels."""
    positive_rate = pc.mean(examples["label"]).as_py()
    # Strata are encoded as 2 * teacher view index + predicted label.
    quotas = dict(
        enumerate(
            [round(pseudo_labels * p) for p in (1 - positive_rate, positive_rate)] * 2
        )
    )
    pseudo_examples = {view: examples.slice(0, 0) for view in VIEWS}
    classifier = _fit(examples, pseudo_examples)
    for exchange in range(1, exchanges + 1):
        sampled = _sample_stratified(
            _select_pseudo_labels(unlabelled, classifier, confidence), quotas, exchange
        )
        teachers = sampled["stratum"].to_numpy() // 2
        for view_index, view in enumerate(VIEWS):
            seen = np.isin(sampled["text_hash"], pseudo_examples[view]["text_hash"])
            added = sampled.filter((teachers != view_index) & ~seen).cast(
                examples.schema
            )
            pseudo_examples[view] = pa.concat_tables([pseudo_examples[view], added])
            _log.info(
                "exchange %d gives the %s view %d pseudo-labels",
                exchange,
                view,
                len(added),
            )
        classifier = _fit(examples, pseudo_examples)
    return classifier


def _get_unanimous_labels(
    labels: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    raw_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("given")
    )
    valid_labels = raw_labels.filter("id IS NOT NULL AND given IN (0, 1)")
    return (
        valid_labels.groupBy("id")
        .agg(F.avg("given").alias("label"))
        .filter("label IN (0, 1)")
    )


def _select_pseudo_labels(
    unlabelled: DataFrame, classifier: Classifier, confidence: float
) -> DataFrame:
    """Return a row per document and confident view, unless the other view confidently disagrees."""
    scored = unlabelled.drop("label").withColumn("chances", classifier.probabilities())
    predictions = scored.selectExpr(
        "*",
        "stack(2, 0, chances.content, chances.metadata, 1, chances.metadata, chances.content)"
        " AS (teacher, own, other)",
    )
    teacher_score = F.col("own")
    other_score = F.col("other")
    positive = (teacher_score >= confidence) & (1 - other_score < confidence)
    negative = (1 - teacher_score >= confidence) & (other_score < confidence)
    return predictions.filter(positive | negative).withColumns(
        {
            "label": positive.cast("double"),
            "stratum": 2 * F.col("teacher") + positive.cast("int"),
        }
    )


def _sample_stratified(
    df: DataFrame, quotas: Mapping[int, int], seed: int = 0
) -> pa.Table:
    """Sample roughly the quota of distinct rows per ``stratum``, capped at the total quota."""
    counts = dict(df.groupBy("stratum").count().collect())
    fractions = [
        quotas[stratum] / counts.get(stratum, 1) for stratum in range(len(quotas))
    ]
    sample_key = hash_to_uniform(F.xxhash64("text_hash", F.lit(seed)))
    sampled = df.filter(sample_key < F.get(F.lit(fractions), F.col("stratum")))
    distinct = sampled.select("text_hash", "stratum", "label", *VIEWS).distinct()
    return (
        distinct.orderBy(sample_key, *distinct.columns)
        .limit(sum(quotas.values()))
        .toArrow()
    )


def _fit(examples: pa.Table, pseudo_examples: Mapping[str, pa.Table]) -> Classifier:
    """Fit each view, then calibrate and combine them using out-of-fold margins and true labels.

    Folds are assigned by text hash, so duplicate texts cannot leak across folds.
    """
    labels = examples["label"].to_numpy()
    ones = np.ones(len(examples))
    views, calibrated_margins = {}, []
    for view in VIEWS:
        training_set = pa.concat_tables([examples, pseudo_examples[view]])
        features, targets = (
            _to_matrix(training_set[view]),
            training_set["label"].to_numpy(),
        )
        weights = np.append(ones, np.full(len(pseudo_examples[view]), _PSEUDO_WEIGHT))
        folds = training_set["text_hash"].to_numpy() % _CALIBRATION_FOLDS
        models = [
            LogisticModel.fit(features, targets, weights * (folds != fold), ridge=3.0)
            for fold in range(_CALIBRATION_FOLDS)
        ]
        oof_margins = np.choose(folds, [model.margins(features) for model in models])[
            : len(ones), None
        ]
        platt = LogisticModel.fit(oof_margins, labels, ones, ridge=0.3)
        mean_weights, mean_bias = (np.mean(params, axis=0) for params in zip(*models))
        slope = platt.weights[0]
        views[view] = LogisticModel(
            slope * mean_weights, slope * mean_bias + platt.bias
        )
        calibrated_margins.append(platt.margins(oof_margins))
    return Classifier(
        views, LogisticModel.fit(np.column_stack(calibrated_margins), labels, ones, 0.3)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
