"""Score documents with a self-attention language model trained on the corpus itself.

Texts are tokenized into subword ids once and materialized. Training runs for one epoch, split into
a few stages. In each stage, every task starts from the same weights and trains on its own
partition, and the resulting weights are averaged. A smoothed unigram model provides a baseline.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from kerbside.llm.attention import ModelShape, ForwardPass, Scorer, init_weights
from kerbside.llm.batches import (
    MEGABYTE,
    to_binary_array,
    from_binary_array,
    parent_indices,
    broadcast_factory,
    concat_ranges,
    split_batches,
)
from kerbside.llm.corpus import (
    document_id,
    in_first_fold,
    read_tokenizer_file,
    text_or_empty,
)
from kerbside.llm.fitting import Adam, Weights
from kerbside.llm.subwords import DEFAULT_RANKS, SubwordEncoder
from kerbside.llm.word_counts import (
    COMMON_WORDS,
    PARTIAL_SCORE_SCHEMA,
    SMOOTHING,
    WordCounts,
    split_lowercase_words,
    score_common_words,
)
from kerbside.workspace import materialize

# (cumulative percentage of documents, learning rate) per stage. Early stages are short so that
# tasks converge on a shared representation before training independently for longer.
TRAINING_SCHEDULE = ((4, 0.03), (16, 0.02), (44, 0.01), (100, 0.004))

# Tokens per training step and per scoring batch. The scoring batch size only affects speed.
BATCH_TOKENS, SCORING_TOKENS = 6000, 96_000


def token_id_dtype(n_ids: int) -> str:
    """Return the dtype for token ids in a binary column: uint16 if they fit, otherwise uint32."""
    return "<u2" if n_ids <= 2**16 else "<u4"


@dataclass(frozen=True)
class LanguageModel:
    """Language model over a reduced vocabulary of symbols.

    Each frequent token id has its own symbol. The rest share one, weighted by their frequency.
    ``within_symbol`` is the log probability of an id given its symbol, so the probabilities of all
    ids sum to one. The last id is the end-of-sequence (EOS) token and doubles as the start token.
    """

    shape: ModelShape
    symbol_of: np.ndarray
    within_symbol: np.ndarray
    weights: Weights

    @classmethod
    def untrained(cls, id_counts: np.ndarray, shape: ModelShape) -> LanguageModel:
        rank = np.argsort(np.argsort(-id_counts, kind="stable"))
        id_to_symbol = np.minimum(rank, shape.symbols - 1)
        smoothed_counts = id_counts + SMOOTHING
        frequencies = np.maximum(
            np.bincount(id_to_symbol, smoothed_counts, shape.symbols), SMOOTHING
        )
        conditional_log_probs = np.log(smoothed_counts / frequencies[id_to_symbol])
        id_to_symbol = id_to_symbol.astype(np.min_scalar_type(shape.symbols))
        return cls(
            shape, id_to_symbol, conditional_log_probs, init_weights(shape, frequencies)
        )

    def _batches(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        size: int,
        overlap: int = 0,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (inputs, targets, target positions, mask) for each batch of windows.

        A batch holds about ``size`` tokens. The first ``overlap`` tokens of each window are context
        only, and positions past the end of its text are masked out.
        """
        offsets = np.arange(self.shape.window)
        windows_per_batch = -(-size // self.shape.window)
        for batch_start in range(0, len(starts), windows_per_batch):
            rows = slice(batch_start, batch_start + windows_per_batch)
            positions = starts[rows, None] + offsets
            inputs = symbols.take(positions - 1, mode="wrap")
            positions = positions[:, overlap:]
            targets = symbols.take(positions, mode="wrap")
            yield inputs, targets, positions, positions < ends[rows, None]

    def token_log_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each token, using overlapping windows.

        Each token is scored in exactly one window and attends only to earlier tokens of its text.
        """
        window = self.shape.window
        stride = self.shape.stride
        starts, ends, is_first = _sliding_windows(offsets, window, stride)
        log_probs = self.within_symbol.take(ids)
        symbols = self.symbol_of.take(ids)
        scorer = Scorer(self.weights)
        for selected, overlap in ((is_first, 0), (~is_first, window - stride)):
            batches = self._batches(
                symbols, starts[selected], ends[selected], SCORING_TOKENS, overlap
            )
            for inputs, targets, positions, mask in batches:
                log_probs[positions[mask]] += scorer.log_probabilities(inputs, targets)[
                    mask
                ]
        return log_probs

    def learn(
        self, ids: np.ndarray, offsets: np.ndarray, optimiser: Adam, rate: float
    ) -> None:
        """Train in place for one epoch over the given texts, with their windows shuffled."""
        starts, ends, _ = _sliding_windows(
            offsets, self.shape.window, self.shape.window
        )
        order = np.random.default_rng(0).permutation(len(starts))
        batches = self._batches(
            self.symbol_of.take(ids), starts[order], ends[order], BATCH_TOKENS
        )
        for inputs, targets, _, mask in batches:
            gradients = ForwardPass(self.weights, inputs, targets).gradients(
                mask / BATCH_TOKENS
            )
            optimiser.step(gradients, rate)


def _sliding_windows(
    offsets: np.ndarray, window: int, stride: int
) -> tuple[np.ndarray, ...]:
    """Return each window's start, the end of its text, and whether it is first in that text."""
    n_windows = 1 - (-np.maximum(np.diff(offsets) - window, 0) // stride)
    text_idx = parent_indices(n_windows)
    window_idx = concat_ranges(0, n_windows)
    return (
        offsets[text_idx] + window_idx * stride,
        offsets[text_idx + 1],
        window_idx == 0,
    )


def _encode(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], SubwordEncoder],
    common: Callable[[], pa.Table],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 8 * MEGABYTE):
        words, word_offsets = split_lowercase_words(batch["text"])
        space_prefixed = pc.binary_join_element_wise(b" ", words.dictionary, b"")
        ids_per_word = encoder().encode_distinct(space_prefixed).take(words.indices)
        id_offsets = ids_per_word.offsets.to_numpy()[word_offsets]
        ids = np.insert(ids_per_word.values.to_numpy(), id_offsets[1:], encoder().size)
        ids = ids.astype(token_id_dtype(encoder().size + 1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "ids": to_binary_array(ids, id_offsets + np.arange(len(word_offsets))),
                **score_common_words(words, word_offsets, common()),
            }
        )


def _count_ids(
    batches: Iterator[pa.RecordBatch], n_ids: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_ids, np.int64)
    for batch in split_batches(batches, column="ids"):
        counts += np.bincount(
            from_binary_array(batch["ids"], token_id_dtype(n_ids))[0], minlength=n_ids
        )
    yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _train_locally(
    batches: Iterator[pa.RecordBatch], start: LanguageModel, rate: float
) -> Iterator[pa.RecordBatch]:
    model = replace(
        start, weights={name: values.copy() for name, values in start.weights.items()}
    )
    optimiser, n_tokens = Adam(model.weights), 0
    for batch in split_batches(batches, column="ids"):
        ids, offsets = from_binary_array(
            batch["ids"], token_id_dtype(len(model.symbol_of))
        )
        model.learn(ids, offsets, optimiser, rate)
        n_tokens += len(ids)
    if n_tokens:
        weights = np.concatenate(
            [values.ravel() for values in model.weights.values()], dtype=float
        )
        yield pa.record_batch(
            {
                "place": np.arange(len(weights)),
                "value": weights,
                "tokens": np.full(len(weights), n_tokens),
            }
        )


def _train_stage(
    model: LanguageModel, encoded: DataFrame, rate: float
) -> LanguageModel:
    """Train on each partition and average the resulting weights, weighted by token count.

    The average is computed in a shuffle so that the driver collects only one copy of the weights.
    """
    train_partition = partial(_train_locally, start=model, rate=rate)
    averaged = (
        encoded.mapInArrow(train_partition, "place bigint, value double, tokens bigint")
        .groupBy("place")
        .agg(expr("sum(value * tokens) / sum(tokens) AS value"))
        .toArrow()
    )
    if not len(averaged):
        return model
    flat_weights = averaged.sort_by("place")["value"].to_numpy().astype(np.float32)
    parts = np.split(
        flat_weights, np.cumsum([values.size for values in model.weights.values()])
    )
    reshaped = (
        part.reshape(old.shape) for part, old in zip(parts, model.weights.values())
    )
    return replace(model, weights=dict(zip(model.weights, reshaped)))


def train_language_model(
    encoded: DataFrame, n_ids: int, shape: ModelShape
) -> LanguageModel:
    """Train a model on every row of a materialized DataFrame.

    Each value of the binary ``ids`` column must end with the EOS id, ``n_ids - 1``.
    """
    encoded = encoded.select("ids")
    partial_counts = encoded.mapInArrow(
        partial(_count_ids, n_ids=n_ids), "id bigint, n bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    id_counts = np.bincount(totals["id"].to_numpy(), totals["n"].to_numpy(), n_ids)
    model = LanguageModel.untrained(id_counts, shape)
    start_pct = 0
    bucket = pmod(xxhash64("ids"), lit(100))
    for end_pct, rate in TRAINING_SCHEDULE:
        model = _train_stage(
            model, encoded.filter(bucket.between(start_pct, end_pct - 1)), rate
        )
        start_pct = end_pct
    return model


def _score(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, MEGABYTE, "ids"):
        ids, offsets = from_binary_array(
            batch["ids"], token_id_dtype(len(model.symbol_of))
        )
        scores = np.add.reduceat(
            model.token_log_probabilities(ids, offsets), offsets[:-1]
        )
        scored = batch.drop_columns("ids").append_column(
            "score", pa.array(scores / np.log(10))
        )
        yield scored.append_column("n_subwords", pa.array(np.diff(offsets)))


def score_encoded(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``ids`` with ``score`` (log10 probability) and ``n_subwords`` (token count)."""
    schema = encoded.drop("ids").schema.add("score", "double").add("n_subwords", "long")
    return encoded.mapInArrow(partial(_score, model=model), schema)


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    shape: ModelShape = ModelShape(),
    ranks_path: str | None = None,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` (90% by default) and score all rows.

    Each text is split into words, ASCII-lowercased and terminated with EOS. ``score`` is the
    attention model's log10 probability of its ``n_subwords`` ids. ``base_score`` is the unigram
    log10 probability of its ``n_tokens`` whole words (including EOS), based on their frequency
    among the ``train_tokens`` training tokens; ``n_known`` of them appear in the training set.
    ``common_words`` limits the broadcast size and does not affect the result.

    Null or empty text is scored as EOS alone, and long text is not truncated. Rows with a null id
    are held out by default. Duplicate rows are kept for both training and scoring. With no training
    data, all ids are equally likely. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    held_out = coalesce(in_first_fold(10) if held_out is None else held_out, lit(True))
    input_df = docs.select(document_id(), held_out.alias("held_out"), text_or_empty())
    word_counts = WordCounts.of(input_df)
    definition = read_tokenizer_file(ranks_path, DEFAULT_RANKS)
    encode = partial(
        _encode,
        encoder=broadcast_factory(spark, SubwordEncoder.from_ranks, definition),
        common=broadcast_factory(spark, pa.table, word_counts.commonest(common_words)),
    )
    encoded = materialize(
        input_df.mapInArrow(
            encode,
            f"doc_id bigint, held_out boolean, ids binary, {PARTIAL_SCORE_SCHEMA}",
        ).withColumn("row_id", monotonically_increasing_id())
    )
    n_ids = SubwordEncoder.from_ranks(definition).size + 1
    model = train_language_model(encoded.filter("NOT held_out"), n_ids, shape)
    scored = word_counts.complete_scores(
        score_encoded(encoded.drop("rare_words"), model), encoded
    )
    return scored.select(
        *("doc_id", "held_out", "n_tokens", "n_known", "train_tokens"),
        *("base_score", "score", "n_subwords"),
    )
