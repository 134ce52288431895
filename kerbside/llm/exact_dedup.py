"""Exact deduplication by 128-bit hash, with a byte comparison to rule out collisions.

Only built-in functions are used. Hashes are grouped without their texts, which are re-read only
for documents that share a hash. Partial aggregation before each shuffle and salted joins handle
skew, so a single text may make up any fraction of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    unhex,
)

from kerbside.llm.corpus import WHITESPACE, filter_kept_documents, text_hash, texts
from kerbside.operators.joins import join_broadcast_or_salted
from kerbside.workspace import materialize

TextTransform = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    return regexp_replace(text, f"[{WHITESPACE}]+", "")


def hash_128(content: Column) -> Column:
    return unhex(md5(content))


def _resolve_hash_collisions(candidates: DataFrame) -> DataFrame:
    """Group candidates by hash and actual content, and mark one row per group as kept."""
    df = materialize(candidates.withColumn("row_id", monotonically_increasing_id()))
    sort_key = struct(
        (-col("priority")).alias("rank"),
        isnull("doc_id").alias("nameless"),
        "doc_id",
        "text_hash",
        "row_id",
    )
    group_keys = ["digest", "content"]
    groups = df.groupBy(*group_keys).agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    return join_broadcast_or_salted(df, materialize(groups), group_keys).withColumns(
        {"keep_id": col("keeper.doc_id"), "kept": col("row_id") == col("keeper.row_id")}
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalize: TextTransform = without_whitespace,
    priority: TextTransform | None = length,
    digest: TextTransform = hash_128,
    details: Sequence[Column] = (),
) -> DataFrame:
    """Group exact duplicates and mark the row to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the ``details`` columns and
    ``text_hash`` for each input row.

    Texts are duplicates if they are identical after ``normalize``. Each group keeps the row with
    the highest ``priority`` (by default the longest text), with ties broken by smallest id.
    ``details`` are named expressions over ``doc_id`` and ``text`` to include in the output.

    Null text is treated as empty, and empty texts are duplicates. Null ids sort last. Identical
    rows are counted separately, and exactly one row per group is kept. Long texts are compared in
    full, other columns are ignored, and empty input returns no rows.
    """

    def compute_digests(df: DataFrame) -> DataFrame:
        text = col("text")
        return df.select(
            "doc_id",
            text_hash(),
            normalize(text).cast("binary").alias("content"),
            (priority(text) if priority else lit(0)).alias("priority"),
            struct(*details, text_hash()).alias("details"),
        ).withColumn("digest", digest(col("content")))

    doc_texts = texts(docs)
    hashed = materialize(
        compute_digests(doc_texts).select("doc_id", "digest", "details")
    )
    shared_digests = materialize(
        hashed.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidate_ids = materialize(
        join_broadcast_or_salted(hashed, shared_digests, ["digest"], "left_semi")
        .select("doc_id")
        .distinct()
    )
    resolved = _resolve_hash_collisions(
        compute_digests(
            join_broadcast_or_salted(doc_texts, candidate_ids, ["doc_id"], "left_semi")
        )
    )
    unique_docs = join_broadcast_or_salted(
        hashed, candidate_ids, ["doc_id"], "left_anti"
    ).withColumns(
        {
            "keep_id": col("doc_id"),
            "group_size": lit(1).cast("bigint"),
            "kept": lit(True),
        }
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "details.*"]
    return unique_docs.select(*columns).union(resolved.select(*columns))


def drop_exact_duplicates(
    docs: DataFrame, **options: TextTransform | None
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all columns unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, **options))
