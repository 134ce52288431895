"""Shared definitions for corpus operators: document text, word delimiters, keys and folds."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    struct,
    to_json,
    xxhash64,
)

from kerbside.operators.joins import join_broadcast_or_salted
from kerbside.operators.ordering import top_k_per_group
from kerbside.workspace import materialize

# Word delimiters, for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"

# Ids may be null or duplicated, so results are joined back to documents on id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def row_struct() -> Column:
    """Pack all input columns into a struct to avoid name collisions with operator columns."""
    return struct("*").alias("row")


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(document_id(), text_or_empty())


def in_first_fold(n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id``, cast to string, is divisible by ``n_folds``.

    Null ids always fall in this fold, so documents without an id are excluded from training.
    """
    return coalesce(crc32(document_id().cast("string")) % n_folds == 0, lit(True))


def sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Randomly sample at most ``size`` distinct rows using the 64-bit hash column ``lot``.

    A plain limit would make every task send ``size`` rows. Counting first gives a hash threshold
    that only slightly more than ``size`` rows pass in total, so only those are shuffled.
    """
    fraction = min(1.2 * (size + 20) / max(df.count(), 1), 1)
    candidates = df.filter(col("lot") <= int(fraction * 2**64) - 2**63 - 1)
    return candidates.distinct().orderBy("lot").limit(size)


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as ``kept`` in ``keep_flags``, with columns unchanged.

    ``keep_flags`` has one row, with the ``DOCUMENT_KEY`` columns, per row of ``docs``. Kept rows
    are deduplicated by id and text, retaining the one that sorts first as JSON.
    """
    dropped_or_duplicate_keys = materialize(
        keep_flags.groupBy(*DOCUMENT_KEY)
        .agg(F.max("kept").alias("kept"), count("*").alias("copies"))
        .filter("NOT kept OR copies > 1")
    )
    keyed_docs = docs.select(document_id(), text_hash(), row_struct())
    joined = join_broadcast_or_salted(
        keyed_docs, dropped_or_duplicate_keys, DOCUMENT_KEY, "left"
    )
    unique_docs = joined.filter("kept IS NULL").select("row.*")
    if dropped_or_duplicate_keys.filter("kept").isEmpty():
        return unique_docs
    deduplicated = top_k_per_group(
        joined.filter("kept"), DOCUMENT_KEY, [to_json("row")], 1
    )
    return unique_docs.union(deduplicated.select("row.*"))


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at ``path``, defaulting to ``default_name`` in ``TOKENIZER_DIR``.

    The file only needs to exist on the machine that submits the job.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a tokenizer's path, or set TOKENIZER_DIR to find {default_name}."
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
