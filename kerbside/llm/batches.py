"""Helpers for processing Arrow batches inside tasks.

Variable-length sequences are stored as a flat array plus *offsets*: sequence ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")

MEGABYTE = 1024 * 1024

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def broadcast_factory(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast a factory and its arguments, which must be of bounded size.

    Tasks call the returned getter, which lazily builds the object once per worker.
    """
    broadcast = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps((factory, args))}
    )

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            func, func_args = cloudpickle.loads(cache["recipe"])
            cache["built"] = func(*func_args)
        return cache["built"]

    return get_or_create


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray | pa.Array) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent sequence index for each element of a flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each sequence as raw bytes, which Spark transfers much faster than numeric arrays."""
    offset_buffer = pa.array(offsets * flat.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(flat)]
    )


def from_binary_array(
    values: pa.Array, dtype: str | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy flat array and offsets for string or binary values with no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Return half-open index ranges of whole sequences, each spanning about ``size`` elements."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = 2 * MEGABYTE, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``size`` bytes of ``column``, plus one extra row."""
    for batch in batches:
        for start, end in blocks(
            lengths_to_offsets(pc.binary_length(batch[column])), size
        ):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Flag rows whose keys differ from the previous row. Keys must be numeric and non-null."""
    is_start = np.arange(len(batch)) == 0
    for key in keys:
        values = batch[key].to_numpy()
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans batches. The caller must limit group size."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        (combined,) = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        )
        last_group_start = np.flatnonzero(group_start_mask(combined, keys))[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.values, "")
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, hashing each distinct word only once."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each window of ``n`` consecutive hashes into an n-gram hash."""
    count = max(len(hashes) - n + 1, 0)
    combined = np.full(count, n, np.uint64)
    for offset in range(n):
        combined += hashes[offset : offset + count]
        combined *= GOLDEN_RATIO_64
    return combined
