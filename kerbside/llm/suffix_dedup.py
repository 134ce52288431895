"""Substring deduplication of a corpus (Lee et al., 2022) using a sparse suffix array.

About one suffix in sixteen is sampled, and initially only its seed is shuffled, since a suffix with
a unique seed cannot match another. The remaining suffixes are joined to their surrounding words,
then sorted and compared. Skewed seeds are split into blocks whose results are merged afterwards, so
no task holds more than one block and no duplicate is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    isnull,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm import minimisers
from kerbside.llm.batches import split_batches
from kerbside.llm.corpus import DOCUMENT_KEY, document_id, text_hash, text_or_empty
from kerbside.llm.minimisers import SamplingConfig
from kerbside.operators.joins import join_null_safe, join_salted
from kerbside.workspace import materialize

MIN_WORDS = 50
SEED_WORDS = 19
BLOCK_SUFFIXES = 1000

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "repeated_words": pa.int64(),
        "removed_words": pa.int64(),
        "repeated_spans": _SPANS_TYPE,
        "removed_spans": _SPANS_TYPE,
        "text": pa.string(),
    }
)


def _find_candidate_suffixes(
    docs: DataFrame, sampling: SamplingConfig, block_size: int
) -> DataFrame:
    """Collect each document's suffixes with a non-unique seed into a ``wanted`` array."""
    list_seeds = partial(minimisers.list_seeds, sampling=sampling)
    seeds = materialize(docs.mapInArrow(list_seeds, minimisers.SEED_SCHEMA))
    seed_counts = seeds.groupBy("seed").count().where("count > 1")
    duplicate_seeds = materialize(
        seed_counts.select("seed", ceil(col("count") / block_size).alias("blocks"))
    )
    suffix = struct(
        "position",
        pmod(xxhash64(*DOCUMENT_KEY, "position"), "blocks").cast("int").alias("block"),
        (col("blocks") > 1).alias("divided"),
    )
    candidates_by_doc = join_salted(seeds, duplicate_seeds, ["seed"]).groupBy(
        *DOCUMENT_KEY
    )
    return candidates_by_doc.agg(collect_set(suffix).alias("wanted"))


def _resolve_cross_block_matches(matches: DataFrame) -> DataFrame:
    """Keep each passage's earliest first-occurrence candidate, and deduplicate all other rows."""
    is_null_id = isnull("doc_id").alias("nameless")
    match = struct(is_null_id, *DOCUMENT_KEY, "position", "repeated", "later")
    return (
        matches.groupBy("passage", when(isnull("passage"), match))
        .agg(F.min(match).alias("earliest"), count("passage").alias("appeals"))
        .select("earliest.*", "appeals")
        .withColumn("repeated", expr("IF(appeals > 1, 0, repeated)"))
    )


def _merge_marked_spans(
    positions: np.ndarray, bitmasks: np.ndarray, min_words: int
) -> np.ndarray:
    """Merge overlapping or adjacent marked passages into ``[start, end)`` word ranges.

    A second mark identifies the first occurrence across blocks and cancels the original mark.
    """
    suffix_indices, left_offsets = np.nonzero(bitmasks[:, None] >> np.arange(63) & 1)
    starts, mark_counts = np.unique(
        positions[suffix_indices] - left_offsets, return_counts=True
    )
    starts = starts[mark_counts == 1]
    boundaries = np.flatnonzero(
        np.diff(starts, prepend=-np.inf, append=np.inf) > min_words
    )
    return np.column_stack(
        [starts[boundaries[:-1]], starts[boundaries[1:] - 1] + min_words]
    )


def _deduplicate_text(
    text: str, matches: pa.StructArray | None, min_words: int
) -> dict[str, object]:
    if matches is None:
        return dict(zip(_RESULT_SCHEMA.names[1:], (0, 0, [], [], text)))
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    in_word = (code_points != 0x20) & ((code_points < 0x09) | (code_points > 0x0D))
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    positions, *mask_fields = (field.to_numpy() for field in matches.flatten())
    repeated, removed = (
        _merge_marked_spans(positions, bitmasks, min_words) for bitmasks in mask_fields
    )

    slice_bounds = [0, *np.append(word_starts, len(text))[removed.ravel()], len(text)]
    result = {
        "text": "".join(
            text[start:end] for start, end in zip(slice_bounds[::2], slice_bounds[1::2])
        )
    }
    for name, (start, end) in {"repeated": repeated.T, "removed": removed.T}.items():
        result[f"{name}_words"] = (end - start).sum()
        result[f"{name}_spans"] = list(zip(word_starts[start], word_ends[end - 1]))
    return result


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows = zip(
            batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["matches"]
        )
        results = [
            {"doc_id": doc_id, **_deduplicate_text(text, matches.values, min_words)}
            for doc_id, text, matches in rows
        ]
        yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    block_suffixes: int = BLOCK_SUFFIXES,
) -> DataFrame:
    """Return each row's ``doc_id``, repeated and removed word counts and spans, and remaining text.

    A sequence of ``min_words`` words is repeated if it occurs more than once in the corpus,
    ignoring whitespace differences. All occurrences except the first, ordered by id and then
    position, are removed along with their trailing whitespace. Spans are merged, end-exclusive
    code point ranges. Words are compared using hashes of at least 32 bits. ``seed_words`` and
    ``block_suffixes`` only affect performance.

    Null text is treated as empty, and long text is not truncated. Null ids sort last. Rows with the
    same id and text count as one document and each receive its result. Other columns are ignored,
    and empty input produces no rows.
    """
    sampling = SamplingConfig(min_words, seed_words)
    keyed_docs = docs.select(document_id(), text_hash(), text_or_empty())
    candidates = _find_candidate_suffixes(keyed_docs, sampling, block_suffixes)
    matches = (
        join_null_safe(keyed_docs, candidates, DOCUMENT_KEY, "inner")
        .mapInArrow(
            partial(minimisers.cut_suffixes, sampling=sampling),
            minimisers.SUFFIX_SCHEMA,
        )
        .repartition("seed", "block")
        .sortWithinPartitions("seed", "block", "after")
        .mapInArrow(
            partial(minimisers.compare_neighbours, sampling=sampling),
            minimisers.MATCH_SCHEMA,
        )
    )
    matches_by_doc = (
        _resolve_cross_block_matches(matches)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list(struct("position", "repeated", "later")).alias("matches"))
    )
    # Keep both document joins in one query plan so they reuse a single shuffle of the texts.
    return join_null_safe(keyed_docs, matches_by_doc, DOCUMENT_KEY, "left").mapInArrow(
        partial(_deduplicate_batches, min_words=min_words),
        from_arrow_schema(_RESULT_SCHEMA),
    )
