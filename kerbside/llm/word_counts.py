"""Exact corpus word counts and the smoothed unigram score derived from them.

The vocabulary grows with the corpus, so it is kept as a DataFrame. A bounded number of the most
frequent words is broadcast for lookup within tasks, and the rest are resolved with a join. Only a
word too long to broadcast can then be a hot key, which Spark's skew join optimisation handles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
)

from kerbside.llm.batches import (
    MEGABYTE,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    split_batches,
    split_words,
)
from kerbside.workspace import materialize

SMOOTHING = 0.1

# Maximum number of words to broadcast, and maximum length of each in bytes.
COMMON_WORDS, COMMON_WORD_BYTES = 250_000, 64

PARTIAL_SCORE_SCHEMA = (
    "n_words bigint, n_known bigint, log_counts double, rare_words array<binary>"
)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into ASCII-lowercased UTF-8 words, returning the words and per-text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    return words.cast(pa.binary()).dictionary_encode(), offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 8 * MEGABYTE):
        words, offsets = split_lowercase_words(batch["text"])
        is_training = ~np.asarray(batch["held_out"])
        word_ids = words.indices.to_numpy()
        vocab_size = len(words.dictionary)
        training_counts = np.bincount(
            word_ids[np.repeat(is_training, np.diff(offsets))], minlength=vocab_size
        )
        yield pa.record_batch(
            {
                "word": pa.concat_arrays([words.dictionary, pa.array([b""])]),
                "n": np.append(training_counts, is_training.sum()),
                "uses": np.append(
                    np.bincount(word_ids, minlength=vocab_size), len(batch)
                ),
            }
        )


def score_common_words(
    words: pa.DictionaryArray, offsets: np.ndarray, common: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's common-word sums and rare-word list, matching ``PARTIAL_SCORE_SCHEMA``."""
    common_ids = pc.index_in(common["word"], words.dictionary).fill_null(-1).to_numpy()
    count_by_id = np.full(len(words.dictionary), -1)
    count_by_id[common_ids[common_ids >= 0]] = common["n"].to_numpy()[common_ids >= 0]
    log_count_by_id = np.log10(np.where(count_by_id < 0, 1, count_by_id + SMOOTHING))
    word_ids = words.indices.to_numpy()
    n_words = np.diff(offsets)
    is_rare = (count_by_id < 0)[word_ids]
    log_counts = np.bincount(
        parent_indices(n_words), log_count_by_id[word_ids], len(n_words)
    )
    return {
        "n_words": n_words,
        "n_known": np.diff(lengths_to_offsets((count_by_id > 0)[word_ids])[offsets]),
        "log_counts": log_counts.astype(float),
        "rare_words": to_list_array(
            words.dictionary.take(word_ids[is_rare]),
            lengths_to_offsets(is_rare)[offsets],
        ),
    }


@dataclass(frozen=True)
class WordCounts:
    """``table`` holds each ``word``, its training count ``n`` and its overall count ``uses``.

    The empty word is the end-of-text token. The other fields are the total, distinct and
    end-of-text token counts in the training set.
    """

    table: DataFrame
    tokens: int
    distinct: int
    ends: int

    @classmethod
    def of(cls, docs: DataFrame) -> WordCounts:
        """Count the words in ``docs``, which needs non-null ``text`` and ``held_out`` columns."""
        partial_counts = docs.select("held_out", "text").mapInArrow(
            _count_words, "word binary, n bigint, uses bigint"
        )
        table = materialize(
            partial_counts.groupBy("word").agg(
                F.sum("n").alias("n"), F.sum("uses").alias("uses")
            )
        )
        totals = table.selectExpr(
            "sum(n)", "count_if(n > 0)", "sum(IF(length(word) = 0, n, 0))"
        )
        return cls(table, *(total or 0 for total in totals.first()))

    def commonest(self, limit: int = COMMON_WORDS) -> pa.Table:
        """Return up to ``limit`` of the most frequent words, using a histogram to avoid a sort."""
        short_words = self.table.filter(length("word") <= COMMON_WORD_BYTES)
        frequency_bin = floor(8 * log2("uses"))
        min_bin, remaining = math.inf, limit
        for bin_id, n_words in sorted(
            short_words.groupBy(frequency_bin).count().collect(), reverse=True
        ):
            if (remaining := remaining - n_words) >= 0:
                min_bin = bin_id
        return (
            short_words.filter(frequency_bin >= min_bin).select("word", "n").toArrow()
        )

    def complete_scores(
        self, partial_scores: DataFrame, rare_words: DataFrame
    ) -> DataFrame:
        """Add ``n_tokens``, ``train_tokens`` and ``base_score``, and finalise ``n_known``.

        ``partial_scores`` holds the sum columns of ``PARTIAL_SCORE_SCHEMA`` and ``rare_words``
        holds its array column. Both are keyed by ``row_id``.
        """
        rare_sums = (
            rare_words.select("row_id", explode("rare_words").alias("word"))
            .join(self.table, "word")
            .groupBy("row_id")
            .agg(
                count_if(col("n") > 0).alias("rare_known"),
                F.sum(log10(col("n") + SMOOTHING)).alias("rare_logs"),
            )
        )
        joined = partial_scores.join(rare_sums, "row_id", "left").fillna(
            0, ["rare_known", "rare_logs"]
        )
        n_tokens = col("n_words") + 1
        log_counts = (
            col("log_counts") + col("rare_logs") + math.log10(self.ends + SMOOTHING)
        )
        log_total = math.log10(self.tokens + SMOOTHING * (self.distinct + 1))
        return joined.withColumns(
            {
                "n_tokens": n_tokens,
                "n_known": col("n_known") + col("rare_known") + int(self.ends > 0),
                "train_tokens": lit(self.tokens).cast("bigint"),
                "base_score": log_counts - n_tokens * log_total,
            }
        )
