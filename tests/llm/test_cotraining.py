"""Test the co-trained classifier's accuracy on held-out labels. Low-quality text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from rowmark.llm import classify_quality
from rowmark.llm.cotraining import LogisticModel, co_train
from rowmark.llm.queries import quality_scores
from tests.llm.support import by_id, generate_text, with_conflicting_columns
from tests.support import assert_rows, collect_rows, sample_folder

SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_logistic_fit_recovers_known_coefficients():
    rng = np.random.default_rng(1)
    features = rng.normal(5, 2, (20_000, 2))
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(features @ [1, -0.5] - 2)))
    model = LogisticModel.fit(features, labels, np.ones(20_000), ridge=1.0)
    assert [*model.weights, model.bias] == pytest.approx([1, -0.5, -2], abs=0.12)


def test_held_out_accuracy_and_calibration(sample):
    labels = sample("labels")
    scored = classify_quality(
        sample("documents"), labels.filter("doc_id % 2 = 0"), max_labelled=150
    )
    rows = scored.filter("NOT labelled").join(labels, "doc_id").collect()
    for quality, min_recall in ((0, 0.85), (1, 0.98)):
        assert (
            np.mean(
                [row.kept == bool(quality) for row in rows if row.quality == quality]
            )
            >= min_recall
        )
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.02


def test_content_view_learns_unlabelled_negative_cluster_from_metadata_view(spark):
    rng = np.random.default_rng(2)
    # Clusters are (content, metadata, label). Only metadata identifies the third as low quality.
    good = ([0, 0], [0], 1.0)
    known_bad = ([1, 0], [1], 0.0)
    novel_bad = ([0.2, 1], [1], 0.0)

    def make_examples(clusters: list[tuple]) -> pa.Table:
        def noisy_features(view: int) -> pa.Array:
            return pa.array(
                [rng.normal(cluster[view], 0.05) for cluster in clusters]
            ).cast(pa.list_(pa.float32()))

        columns = {
            "text_hash": rng.integers(2**62, size=len(clusters)),
            "stratum": np.zeros(len(clusters), np.int32),
            "label": [cluster[2] for cluster in clusters],
        }
        return pa.table(
            {**columns, "content": noisy_features(0), "metadata": noisy_features(1)}
        )

    labelled = make_examples([good, known_bad] * 60)
    unlabelled = spark.createDataFrame(make_examples([good, novel_bad] * 300))
    baseline, co_trained = (
        co_train(labelled, unlabelled, exchanges, 0.9, 400) for exchanges in (0, 2)
    )
    margins = [
        model.views["content"].margins(np.array([novel_bad[0]]))[0]
        for model in (baseline, co_trained)
    ]
    assert margins[0] > 0 and margins[1] < -2


def test_handles_edge_case_rows_and_invalid_labels(table):
    rows = [
        (n, generate_text(n, 60).replace(" ", "$$$ " if n % 2 else " "), "en", None)
        for n in range(40)
    ]
    edge_cases = [
        (40, None, None, None),
        (41, "", "en", "s"),
        (42, generate_text(42, 50_000), "en", None),
    ]
    docs = table(
        SCHEMA, *rows, rows[39], *edge_cases, (None, rows[0][1], "en", None)
    ).coalesce(2)
    invalid_labels = [(30, 1), (30, 0), (31, None), (32, 7), (None, 1), (99, 1)]
    labels = table(
        LABELS_SCHEMA, *((n, 1 - n % 2) for n in range(30)), (0, 1), *invalid_labels
    ).coalesce(1)
    scored = classify_quality(
        with_conflicting_columns(docs, "score"),
        with_conflicting_columns(labels),
        exchanges=1,
    )
    result = by_id(scored)
    assert [row["labelled"] for row in result] == [True] * 30 + [False] * 15
    assert [row["kept"] for row in result[:40]] == [True, False] * 20
    assert result[39] == result[40] and result[-1]["score"] == result[0]["score"]
    assert all(0 <= row["score"] <= 1 for row in result)
    assert_rows(
        classify_quality(docs.repartition(3), labels, exchanges=1), collect_rows(scored)
    )


def test_too_few_labels_or_no_documents(table):
    docs = table(SCHEMA, (1, "a b", "en", "s"), (2, "c", "de", "s")).coalesce(1)
    assert (
        collect_rows(
            classify_quality(docs, table(LABELS_SCHEMA)).select("score", "kept")
        )
        == [(0.5, True)] * 2
    )
    assert all(
        row.kept
        for row in classify_quality(
            docs, table(LABELS_SCHEMA, (1, 1)), exchanges=1
        ).collect()
    )
    assert classify_quality(docs.limit(0), table(LABELS_SCHEMA, (1, 1))).count() == 0


def test_every_sample_document_is_scored(spark, sample):
    scored = quality_scores(spark, sample_folder("sf0.001")).filter(
        "score BETWEEN 0 AND 1"
    )
    assert scored.count() == sample("documents", "sf0.001").count()
