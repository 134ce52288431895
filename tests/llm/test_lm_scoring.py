import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from kerbside.llm import attention, lm_scoring
from kerbside.llm.attention import ModelShape, ForwardPass
from kerbside.llm.batches import lengths_to_offsets
from kerbside.llm.jobs import language_model_scores
from kerbside.llm.lm_scoring import LanguageModel, score_documents
from tests.llm.support import (
    ascii_lower,
    assert_gradients,
    documents,
    edge_case_documents,
    random_text,
    read_stored_documents,
    split_words,
)
from tests.support.compare import assert_rows

SMALL_SHAPE = ModelShape(width=6, window=5, stride=3, groups=3, group_size=4)
END = 19


@pytest.fixture
def model():
    rng = np.random.default_rng(3)
    model = LanguageModel.untrained(rng.integers(0, 50, END + 1), SMALL_SHAPE)
    model.weights.update(
        {name: rng.normal(0, 0.5, w.shape) for name, w in model.weights.items()}
    )
    return model


def word_frequency_scores(rows):
    held_out_flags = [
        doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in rows
    ]
    doc_tokens = [[*split_words(ascii_lower(text)), None] for _, text in rows]
    counts = Counter(
        word
        for tokens, held_out in zip(doc_tokens, held_out_flags)
        if not held_out
        for word in tokens
    )
    total = counts.total()
    for (doc_id, _), tokens, held_out in zip(rows, doc_tokens, held_out_flags):
        log_probs = [
            math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for w in tokens
        ]
        yield doc_id, held_out, len(tokens), sum(
            word in counts for word in tokens
        ), total, math.fsum(log_probs)


def test_job_matches_reference_counts_and_scores_every_document(spark, corpus_dir):
    scores = language_model_scores(spark, corpus_dir)
    expected = word_frequency_scores(read_stored_documents(corpus_dir))
    assert_rows(scores.drop("score", "n_subwords"), expected)
    assert all(-8 * row.n_subwords < row.score < 0 for row in scores.collect())


def test_joined_and_broadcast_words_match_reference_and_training_uses_all_rows(
    spark, as_if_large, monkeypatch
):
    stage_row_counts = []

    def train_stage_spy(model, encoded, rate, train=lm_scoring._train_stage):
        stage_row_counts.append(encoded.count())
        return train(model, encoded, rate)

    monkeypatch.setattr(lm_scoring, "_train_stage", train_stage_spy)
    rows = edge_case_documents() + [(n, random_text(n, 9)) for n in range(10, 400)]
    scores = score_documents(documents(spark, rows), common_words=30)
    expected = list(word_frequency_scores(rows))
    assert_rows(scores.drop("score", "n_subwords"), expected)
    assert sum(stage_row_counts) == sum(not row[1] for row in expected)


def test_token_distribution_is_uniform_without_training_data(spark):
    scores = score_documents(
        documents(spark, [(1, None), (2, "The cat")]), held_out=lit(True)
    )
    for row in scores.collect():
        assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
        assert row.score == pytest.approx(-row.n_tokens * math.log10(50_258), rel=1e-5)


def test_held_out_predictions_use_context_beyond_previous_word(spark):
    colours = "red green blue black white brown pink grey".split()

    def make_text(seed, repeat_first):
        rng = random.Random(seed)
        pairs = (rng.sample(colours, 2) for _ in range(200))
        return " ".join(
            f"{first} and {first if repeat_first else other} ."
            for first, other in pairs
        )

    rows = [(n, make_text(n, repeat_first=n != 0)) for n in range(1500)]
    docs = documents(spark, rows).coalesce(1)
    scores = score_documents(docs, held_out=col("doc_id") < 2).filter("held_out")
    non_repeating, repeating = scores.orderBy("doc_id").collect()
    best_bigram_score = 400 * math.log10(1 / 16)
    assert (
        repeating.score > 0.75 * best_bigram_score
        and non_repeating.score < 1.5 * repeating.score
    )


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(4)
    inputs, targets = rng.integers(0, SMALL_SHAPE.symbols, (2, 7, SMALL_SHAPE.window))
    loss_weights = rng.random(inputs.shape)
    assert_gradients(
        model.weights,
        ForwardPass(model.weights, inputs, targets).gradients(loss_weights),
        lambda: -(
            loss_weights
            * ForwardPass(model.weights, inputs, targets).log_probabilities()
        ).sum(),
    )


def test_next_token_probabilities_sum_to_one(model):
    sequences = np.array(
        [[4, 2, 7, 7, 1, 3, next_id, END] for next_id in range(END + 1)]
    )
    log_probs = model.token_log_probabilities(
        sequences.ravel(), lengths_to_offsets([8] * len(sequences))
    )
    assert np.exp(log_probs.reshape(sequences.shape)[:, -2]).sum() == pytest.approx(1)


def test_each_token_is_scored_once_from_its_causal_window(model):
    rng = np.random.default_rng(5)
    sequences = [
        np.append(rng.integers(0, END, length), END)
        for length in (0, 3, 4, 5, 7, 8, 30)
    ]
    expected = []
    for ids in sequences:
        symbols = model.symbol_of[np.append(END, ids)][None]
        for position, token_id in enumerate(ids):
            start = (
                max(
                    math.ceil((position + 1 - SMALL_SHAPE.window) / SMALL_SHAPE.stride),
                    0,
                )
                * SMALL_SHAPE.stride
            )
            window = symbols[:, start : position + 2]
            log_probs = ForwardPass(
                model.weights, window[:, :-1], window[:, 1:]
            ).log_probabilities()
            expected.append(log_probs[0, -1] + model.within_symbol[token_id])
    actual = model.token_log_probabilities(
        np.concatenate(sequences), lengths_to_offsets([*map(len, sequences)])
    )
    assert actual == pytest.approx(expected)


def test_results_are_independent_of_matmul_and_scoring_batch_sizes(model, monkeypatch):
    rng = np.random.default_rng(6)
    inputs, targets = rng.integers(0, SMALL_SHAPE.symbols, (2, 7, SMALL_SHAPE.window))
    ids = np.append(rng.integers(0, END, 99), END)

    def compute_results():
        gradients = ForwardPass(model.weights, inputs, targets).gradients(
            np.ones(inputs.shape)
        )
        log_probs = model.token_log_probabilities(ids, lengths_to_offsets([len(ids)]))
        return np.concatenate([log_probs, *gradients.values()], axis=None)

    expected = compute_results()
    monkeypatch.setattr(attention, "SMALL_PRODUCT", 100)
    monkeypatch.setattr(lm_scoring, "SCORING_TOKENS", 10)
    assert compute_results() == pytest.approx(expected)


def test_skips_limit_check_when_score_bound_is_below_limit(model, monkeypatch):
    score_bounds, to_odds = [], attention._to_odds

    def to_odds_spy(scores, reach=math.inf):
        assert abs(scores).max() <= reach + 1e-6
        score_bounds.append(reach)
        return to_odds(scores, reach)

    model.weights.update({name: values / 10 for name, values in model.weights.items()})
    monkeypatch.setattr(attention, "_to_odds", to_odds_spy)
    model.token_log_probabilities(np.arange(END + 1), lengths_to_offsets([END + 1]))
    assert max(score_bounds) < attention.SCORE_LIMIT


def test_scores_are_finite_with_large_weights(model):
    model.weights.update(
        {name: 1e4 * model.weights[name] for name in ("query_key", "member")}
    )
    log_probs = model.token_log_probabilities(
        np.arange(END + 1), lengths_to_offsets([END + 1])
    )
    assert np.isfinite(log_probs).all()
