import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbside.llm import quality_classifier
from kerbside.llm.fitting import PlattCalibration, sigmoid
from kerbside.llm.jobs import quality_scores
from kerbside.llm.quality_classifier import (
    dual_coordinate_descent,
    extract_features,
    log_count_ratios,
    score_quality,
    train_quality_model,
)
from kerbside.sources.tables import local_table
from tests.llm.support import documents, edge_case_documents, random_text
from tests.support.compare import assert_rows

# Synthetic documents; every third one is deliberately corrupted.
EXAMPLES = [
    (n, random_text(n, 40).replace(" ", " " if n % 3 else "$$ "))
    for n in range(10, 130)
]
LABELS = [(n, int(n % 3 > 0)) for n, _ in EXAMPLES]


def labels(spark, rows):
    rows_with_conflicting_column = [(*row, "other") for row in rows]
    return local_table(
        spark, rows_with_conflicting_column, "doc_id long, quality int, text string"
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    label_rows = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    scored = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert all(row.held_out == is_held_out(doc_id) for doc_id, row in scored.items())
    assert all(row.predicted == (row.score >= 0.3) for row in scored.values())
    held_out_rows = [row for row in label_rows if is_held_out(row["doc_id"])]
    assert (
        np.mean(
            [scored[row["doc_id"]].predicted == row["quality"] for row in held_out_rows]
        )
        > 0.97
    )

    for row in held_out_rows:
        row["quality"] ^= 1
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    assert_rows(quality_scores(spark, str(tmp_path)), scored.values())


def test_handles_edge_case_documents_and_labels(spark, as_if_large):
    rows = edge_case_documents() + EXAMPLES
    edge_case_labels = [
        (None, 1),
        (1, 0),
        (2, None),
        (3, 7),
        (4, 1),
        (4, 1),
        (4, 0),
        (5, 0),
        (5, 1),
    ]
    docs = documents(spark, rows)
    scored = score_quality(
        docs, train_quality_model(docs, labels(spark, LABELS[:90] + edge_case_labels))
    )
    scored = scored.collect()
    assert len(scored) == len(rows) and all(0 < row.score < 1 for row in scored)
    assert all((dict(scored)[doc_id] > 0.5) == label for doc_id, label in LABELS[90:])


def test_all_scores_are_one_half_without_labels(spark):
    model = train_quality_model(documents(spark, []), labels(spark, []))
    scored = score_quality(documents(spark, edge_case_documents()), model)
    assert {row.score for row in scored.collect()} == {0.5}
    assert score_quality(documents(spark, []), model).count() == 0


def test_sample_is_bounded_but_ratios_use_all_labelled_rows(spark, monkeypatch):
    calls = []

    def solver_spy(rows, signs, ratios, cost):
        calls.append((len(rows), sum(map(len, rows)), ratios))
        return dual_coordinate_descent(rows, signs, ratios, cost)

    monkeypatch.setattr(quality_classifier, "dual_coordinate_descent", solver_spy)
    for sample_limit in ({"sample_rows": 20}, {"sample_indicators": 500}):
        train_quality_model(
            documents(spark, EXAMPLES), labels(spark, LABELS), **sample_limit
        )
    assert calls[0][0] == 20 and 400 < calls[1][1] <= 500
    assert (calls[0][2] == calls[1][2]).all() and np.count_nonzero(calls[0][2]) > 5000


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b", "b b c", "", "A", "a b"]
    features, offsets = extract_features(pa.array(texts))
    expected = [extract_features(pa.array([text]))[0].tolist() for text in texts]
    assert [part.tolist() for part in np.split(features, offsets[1:-1])] == expected


def test_log_count_ratios_ignore_unseen_features():
    ratios = log_count_ratios(np.array([[3, 0, 0], [1, 5, 0]]))
    assert ratios == pytest.approx(
        [np.log((2 / 8) / (4 / 5)), np.log((6 / 8) / (1 / 5)), 0]
    )


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    rows = [np.sort(rng.choice(12, 4, replace=False)) for _ in range(60)]
    signs = rng.choice([-1, 1], 60)
    ratios = rng.normal(size=12)
    model = dual_coordinate_descent(rows, signs, ratios, cost=1.0, sweeps=2000)
    dense = np.array([np.isin(np.arange(12), row) * ratios for row in rows])
    dense = np.column_stack(
        [dense / np.linalg.norm(dense, axis=1, keepdims=True), np.ones(60)]
    )

    def objective(weights):
        return (
            weights @ weights / 2 + np.maximum(1 - signs * (dense @ weights), 0).sum()
        )

    fitted_weights = np.append(model.weights, model.bias)
    min_perturbed_loss = min(
        objective(fitted_weights + rng.normal(0, 0.02, 13)) for _ in range(2000)
    )
    assert objective(fitted_weights) < min_perturbed_loss + 0.01


def test_calibration_recovers_logistic_curve():
    rng = np.random.default_rng(2)
    margins = rng.normal(size=20_000)
    calibration = PlattCalibration.fit(
        margins, rng.random(20_000) < sigmoid(2 * margins - 1)
    )
    assert tuple(calibration) == pytest.approx((2, -1), abs=0.1)
