"""Near-duplicate detection with SimHash (Charikar, 2002).

Each text is read once and hashed to a 64-bit fingerprint. Fingerprints are deduplicated before the
similarity search, and matches are grouped into connected components by graph contraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct

from kerbside.llm.batches import (
    lengths_to_offsets,
    from_binary_array,
    parent_indices,
    concat_ranges,
    split_batches,
    split_words,
)
from kerbside.llm.corpus import (
    document_id,
    filter_kept_documents,
    text_hash,
    text_or_empty,
)
from kerbside.llm.pigeonring import PigeonringConfig, find_spanning_edges
from kerbside.operators.components import component_labels, relabel
from kerbside.operators.joins import join_broadcast_or_salted
from kerbside.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle and the number of shingles per text."""
    words, text_offsets = split_words(pc.ascii_lower(texts))
    word_bytes, word_offsets = from_binary_array(words)
    joined_bytes = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes()
    starts = lengths_to_offsets(np.diff(word_offsets) + 1)

    n_words = np.diff(text_offsets)
    width = np.minimum(n_words, shingle_words)
    n_shingles = n_words - width + (n_words > 0)
    first_words = concat_ranges(text_offsets[:-1], n_shingles)
    spans = zip(
        starts[first_words].data,
        (starts[first_words + np.repeat(width, n_shingles)] - 1).data,
    )
    hashes = (
        xxhash.xxh64_intdigest(joined_bytes[start:end], HASH_SEED)
        for start, end in spans
    )
    return np.fromiter(hashes, "<u8", len(first_words)), n_shingles


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each text's hashes, counting votes one byte at a time."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = parent_indices(counts) * 256
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    has_majority = 2 * np.hstack(votes) > counts[:, None]
    return np.packbits(has_majority, axis=1, bitorder="little").view("<i8").ravel()


def _fingerprint(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        fingerprints = _majority_bits(*_hash_shingles(batch["text"], shingle_words))
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``fingerprint``, a signed 64-bit integer.

    ASCII letters are lowercased, and every shingle of ``shingle_words`` words counts, including
    duplicates. A shorter text forms one shingle. Null texts and texts without words hash to zero.
    """
    return docs.select(document_id(), text_hash(), text_or_empty()).mapInArrow(
        partial(_fingerprint, shingle_words=shingle_words),
        "doc_id bigint, text_hash bigint, fingerprint bigint",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``component_size`` and ``kept`` per row.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the connected component, and that document is marked ``kept``. A final column,
    ``text_hash``, breaks ties between rows with the same id.

    Null and empty texts have fingerprint zero, which is matched like any other. Long texts are not
    truncated. Null ids sort last. Duplicate rows are each counted and get the same result, other
    columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    edges = find_spanning_edges(
        distinct, PigeonringConfig.sized_for(distinct.count(), max_distance)
    )
    labels = component_labels(edges, "a", "b")
    members = materialize(
        relabel(
            fingerprints.withColumn("component", col("fingerprint")),
            "component",
            labels,
        )
    )
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    duplicate_groups = materialize(
        members.groupBy("component")
        .agg(F.min(sort_key).alias("keeper"), count("*").alias("size"))
        .filter("size > 1")
    )
    canonical_key = coalesce("keeper", sort_key)
    return join_broadcast_or_salted(
        members, duplicate_groups, ["component"], "left"
    ).select(
        "doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
        canonical_key.eqNullSafe(sort_key).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return exactly one row per ``find_near_duplicates`` component, with columns unchanged."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
