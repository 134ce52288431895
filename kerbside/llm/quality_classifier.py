"""Text quality classifier: an SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Features are binary indicators of hashed word and word-shape n-grams. Their log-count ratios come
from one distributed aggregation. A hinge-loss model is fitted to a bounded sample of the scaled
features by dual coordinate descent (Hsieh et al., 2008). Scoring requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    length,
    monotonically_increasing_id,
    xxhash64,
)

from kerbside.llm.batches import (
    MEGABYTE,
    to_binary_array,
    from_binary_array,
    hash_ngrams,
    hash_words,
    parent_indices,
    broadcast_factory,
    split_batches,
    split_words,
)
from kerbside.llm.corpus import document_id, sample_by_hash, texts
from kerbside.llm.fitting import PlattCalibration
from kerbside.operators.joins import broadcast_if_small, join_broadcast_or_salted
from kerbside.workspace import materialize

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS
WORD_NGRAMS, SHAPE_NGRAMS = (1, 2), (1, 2, 3)

# Limits on the SVM training sample: labelled rows, and total feature indicators.
SAMPLE_ROWS = 10_000
SAMPLE_INDICATORS = 10_000_000

# One in this many labelled texts is held out from the ratios and the SVM for calibration.
CALIBRATION_FOLDS = 8


def _word_shape_features(
    words: pa.Array, hashes: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return a bitmask per word: its character classes and whether it repeats the previous word."""
    char_class_bits = np.full(256, 2, np.uint64)
    for bit, char_class in enumerate(
        [string.ascii_uppercase, string.digits, *string.punctuation], 2
    ):
        char_class_bits[list(char_class.encode())] = 1 << bit
    data, offsets = from_binary_array(words)
    shapes = np.bitwise_or.reduceat(char_class_bits[data], offsets[:-1])
    shapes[1:] |= (hashes[1:] == hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    return shapes


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct feature indices, and the per-text offsets."""
    words, offsets = split_words(texts)
    hashes = hash_words(words)
    doc_indices = parent_indices(np.diff(offsets))
    key_chunks = []
    for tokens, ngram_sizes in (
        (hashes, WORD_NGRAMS),
        (_word_shape_features(words, hashes, doc_indices), SHAPE_NGRAMS),
    ):
        for n in ngram_sizes:
            features = (hash_ngrams(tokens, n) >> np.uint64(64 - FEATURE_BITS)).view(
                np.int64
            )
            start_docs = doc_indices[: len(features)]
            key_chunks.append(
                (start_docs << FEATURE_BITS | features)[
                    start_docs == doc_indices[n - 1 :]
                ]
            )
    keys = np.sort(np.concatenate(key_chunks))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    text_offsets = np.searchsorted(keys, np.arange(len(offsets)) << FEATURE_BITS)
    return (keys & NUM_FEATURES - 1).astype(np.int32), text_offsets


@dataclass(frozen=True)
class QualityModel:
    """Linear model on a text's feature ``ratios``, L2-normalised to remove the effect of length."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: PlattCalibration = PlattCalibration(1.0, 0.0)

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        doc_indices = parent_indices(np.diff(offsets))
        ratios = self.ratios[features]
        num_docs = len(offsets) - 1
        norms = np.sqrt(np.bincount(doc_indices, ratios * ratios, num_docs))
        dot_products = np.bincount(
            doc_indices, ratios * self.weights[features], num_docs
        )
        return dot_products / np.maximum(norms, 1e-12) + self.bias


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed log-count ratios from document frequencies, one row per label (0, 1)."""
    smoothed = np.where(counts.any(axis=0), counts + 1.0, np.nan)
    negative_probs, positive_probs = smoothed / np.maximum(
        np.nansum(smoothed, axis=1, keepdims=True), 1
    )
    return np.nan_to_num(np.log(positive_probs / negative_probs)).astype(np.float32)


def dual_coordinate_descent(
    rows: list[np.ndarray],
    signs: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    sweeps: int = 30,
) -> QualityModel:
    """Fit a linear SVM by minimising ``(||weights||^2 + bias^2) / 2 + cost * total hinge loss``."""
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(rows))
    vectors = [ratios[row] / max(np.linalg.norm(ratios[row]), 1e-12) for row in rows]
    rng = np.random.default_rng(0)
    for _ in range(sweeps):
        max_step = 0.0
        for index in rng.permutation(len(rows)):
            row, vector, sign = rows[index], vectors[index], signs[index]
            gradient = sign * (weights[row] @ vector + bias) - 1
            if gradient < 0 or duals[index] > 0:
                dual = min(
                    max(duals[index] - gradient / (vector @ vector + 1), 0), cost
                )
                step, duals[index] = (dual - duals[index]) * sign, dual
                weights[row] += step * vector
                bias = bias + step
                max_step = max(max_step, abs(step))
        if max_step < 1e-3 * cost:
            break
    return QualityModel(ratios, weights.astype(np.float32), float(bias))


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        features = to_binary_array(*extract_features(batch["text"]))
        yield batch.drop_columns("text").append_column("features", features)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * NUM_FEATURES, np.int64)
    for batch in split_batches(batches, 8 * MEGABYTE, "features"):
        features, offsets = from_binary_array(batch["features"], np.int32)
        flat_indices = features + np.repeat(
            batch["label"].to_numpy() * NUM_FEATURES, np.diff(offsets)
        )
        counts += np.bincount(flat_indices, minlength=len(counts))
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})


def _count_features_by_class(examples: DataFrame) -> np.ndarray:
    partial_counts = examples.select("label", "features").mapInArrow(
        _count_features, "cell bigint, n bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        totals["cell"].to_numpy(), totals["n"].to_numpy(), 2 * NUM_FEATURES
    )
    return counts.reshape(2, NUM_FEATURES)


def _sample_examples(
    examples: DataFrame, rows: int, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features, offsets and labels of a sample capped at ``rows`` rows and ``size`` features."""
    example_sizes = examples.select(
        "row_id", "lot", (length("features") / 4).alias("size")
    )
    cumulative_size = F.sum("size").over(Window.orderBy("lot", "row_id"))
    sampled = sample_by_hash(example_sizes, rows).select(
        "row_id", cumulative_size.alias("running")
    )
    selected_ids = broadcast_if_small(sampled.filter(col("running") <= size))
    table = examples.join(selected_ids, "row_id", "left_semi").toArrow().sort_by("lot")
    return (
        *from_binary_array(table["features"].combine_chunks(), np.int32),
        table["label"].to_numpy(),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    sample_indicators: int = SAMPLE_INDICATORS,
    cost: float = 1.0,
) -> QualityModel:
    """Train a classifier on the 0/1 column ``label`` of ``labels``, joined to ``docs`` on ``doc_id``.

    ``sample_rows`` and ``sample_indicators`` limit the random samples used to fit the SVM and the
    calibration. Other label values and null ids are ignored. Multiple labels for one id are resolved
    by majority vote, and ties are dropped. With no labels, the model scores every text 0.5.
    """
    majority_labels = (
        labels.filter(col(label).cast("double").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy(document_id())
        .agg(avg(col(label).cast("double")).alias("vote"))
        .filter("vote <> 0.5")
        .selectExpr("doc_id", "int(vote > 0.5) AS label")
    )
    labelled = join_broadcast_or_salted(
        texts(docs), materialize(majority_labels), ["doc_id"]
    ).select(
        "label",
        xxhash64("doc_id", "text").alias("lot"),
        (xxhash64("text") % CALIBRATION_FOLDS == 0).alias("kept_back"),
        "text",
    )
    examples = materialize(
        labelled.mapInArrow(
            _featurize, "label int, lot bigint, kept_back boolean, features binary"
        ).withColumn("row_id", monotonically_increasing_id())
    )
    training = examples.filter("NOT kept_back")
    holdout = examples.filter("kept_back")
    ratios = log_count_ratios(_count_features_by_class(training))
    features, offsets, targets = _sample_examples(
        training, sample_rows, sample_indicators
    )
    rows = np.split(features, offsets[1:])[:-1]
    model = dual_coordinate_descent(rows, 2 * targets - 1, ratios, cost)
    features, offsets, targets = _sample_examples(
        holdout, sample_rows, sample_indicators // 4
    )
    calibration = PlattCalibration.fit(
        model.margins(features, offsets), targets, prior_slope=3.0
    )
    return replace(model, calibration=calibration)


def _score(
    batches: Iterator[pa.RecordBatch], model: Callable[[], QualityModel]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        scores = model().calibration.probability(
            model().margins(*extract_features(batch["text"]))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 given the text alone.

    Null or empty texts have no features and are scored from the bias. Long texts are not truncated,
    and identical texts get the same score. Rows with null or duplicate ids are each scored, other
    columns are ignored, and empty input returns no rows.
    """
    get_model = broadcast_factory(docs.sparkSession, lambda: model)
    return texts(docs).mapInArrow(
        partial(_score, model=get_model), "doc_id bigint, score double"
    )
