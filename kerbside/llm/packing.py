"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Only a histogram of chunk lengths is collected to the driver. The packing plan built from it assigns
a slot to the n-th chunk of each length, so the chunks need just one shuffle, to rank them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kerbside.llm.batches import (
    MEGABYTE,
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    broadcast_factory,
    concat_ranges,
    split_batches,
)
from kerbside.llm.corpus import read_tokenizer_file, texts
from kerbside.llm.length_patterns import PackingLayout, plan_layouts
from kerbside.llm.subwords import DEFAULT_TOKENIZER, SubwordEncoder
from kerbside.operators.joins import broadcast_if_small
from kerbside.operators.sizing import shuffle_partitions
from kerbside.sources.tables import local_table
from kerbside.workspace import materialize

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0

# Frequent chunk lengths are salted into enough buckets that each ranking task gets several.
PARTS_PER_PARTITION = 8

_SLOT_SCHEMA = (
    "length bigint, first_rank bigint, last_rank bigint, copies bigint, "
    "first_sequence bigint, first_offset bigint"
)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], SubwordEncoder],
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 4 * MEGABYTE):
        ids, offsets = encoder().encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        n_chunks = -(-doc_lengths // capacity)
        doc_idx = parent_indices(n_chunks)
        chunk_idx = concat_ranges(0, n_chunks)
        end = doc_lengths[doc_idx] - capacity * (n_chunks[doc_idx] - 1 - chunk_idx)
        length = np.minimum(end, capacity)
        ids_with_eos = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": to_binary_array(ids_with_eos, lengths_to_offsets(length)),
            }
        )


def chunk_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is tokenized and terminated with ``end_id``. Documents over ``capacity`` tokens
    are split into full chunks from the end, so only the first chunk can be shorter. ``start`` is
    the chunk's token offset in the document, and ``ids`` holds little-endian uint32 values.
    """
    definition = read_tokenizer_file(tokenizer_path, DEFAULT_TOKENIZER)
    encoder = broadcast_factory(
        docs.sparkSession, SubwordEncoder.from_tokenizer, definition
    )
    return texts(docs).mapInArrow(
        partial(_chunk_batches, encoder=encoder, capacity=capacity, end_id=end_id),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _generate_slots(layouts: list[PackingLayout]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row per layout run, assigning it a rank range within its length."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for runs, repeats in layouts:
        offset = 0
        for length, copies in runs:
            first_rank = next_rank[length]
            next_rank[length] += copies * repeats
            yield length, first_rank, next_rank[length] - 1, copies, sequence_id, offset
            offset += copies * length
        sequence_id += repeats


def _rank_within_length(df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based ``rank`` among chunks of equal length, salting to handle skewed lengths."""
    rows_per_bucket = 1 + int(histogram.sum()) // (
        shuffle_partitions(df) * PARTS_PER_PARTITION
    )
    n_buckets = expr(f"array({', '.join(map(str, 1 + histogram // rows_per_bucket))})")
    salted = df.withColumn("part", pmod(xxhash64("row_id"), n_buckets[col("length")]))
    bucket_size = col("count")
    offset = (
        F.sum(bucket_size).over(Window.partitionBy("length").orderBy("part"))
        - bucket_size
    )
    bucket_offsets = (
        salted.groupBy("length", "part")
        .count()
        .withColumn("earlier", offset)
        .drop("count")
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "part").orderBy("row_id")) - 1
    )
    with_offsets = salted.join(
        broadcast_if_small(materialize(bucket_offsets)), ["length", "part"]
    )
    return with_offsets.withColumn("rank", col("earlier") + rank_in_bucket)


def assign_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row. ``length`` must be from 1 to ``capacity``.

    Sequence ids start at 0 and sequences with the same layout are adjacent, so shuffle them before
    training. Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    row_id = monotonically_increasing_id().alias("row_id")
    indexed = materialize(chunks.select("length", row_id, struct("*").alias("row")))
    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in indexed.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}."
        )

    # The plan has only a few rows per length, regardless of the number of chunks.
    slots = local_table(
        chunks.sparkSession,
        list(_generate_slots(plan_layouts(histogram))),
        _SLOT_SCHEMA,
    )
    assigned = (
        _rank_within_length(indexed, histogram)
        .join(broadcast_if_small(slots), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
    )
    return assigned.select(
        col("row")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) div copies")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % copies * length")
        )
        .alias("row")
    ).select("row.*")


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return the ``chunk_documents`` rows, each with a ``sequence_id`` and contiguous ``offset``.

    Null or empty text becomes one chunk containing only ``end_id``, and long text is not truncated.
    Rows with null or duplicate ids are all packed, and chunks of equal length are interchangeable.
    Other columns are ignored, and empty input returns no rows.
    """
    return assign_to_sequences(
        chunk_documents(docs, capacity, tokenizer_path, end_id), capacity
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate chunks by ``sequence_id`` into concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
