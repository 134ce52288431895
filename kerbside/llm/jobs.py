"""Jobs that run each corpus operator with standard settings on a data directory's full tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from kerbside.llm.chat_format import format_conversations
from kerbside.llm.corpus import in_first_fold
from kerbside.llm.exact_dedup import find_exact_duplicates, without_whitespace
from kerbside.llm.lm_scoring import score_documents
from kerbside.llm.packing import chunk_documents, assign_to_sequences
from kerbside.llm.piece_codec import encode_documents
from kerbside.llm.quality_classifier import score_quality, train_quality_model
from kerbside.llm.quality_rules import (
    MINIMAL_POLICY,
    ablate_rules,
    apply_policy,
    evaluate_quality_rules,
)
from kerbside.llm.secret_patterns import BASE_PATTERNS
from kerbside.llm.secret_scan import find_secrets, starter_model
from kerbside.llm.simhash import find_near_duplicates
from kerbside.llm.suffix_dedup import remove_repeated_passages
from kerbside.sources.tables import read_table
from kerbside.workspace import materialize

# Below 0.5 because dropping a good document costs more than keeping a low-quality one.
QUALITY_THRESHOLD = 0.3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2048-token sequences, with a checksum."""
    chunks = chunk_documents(read_documents(spark, data_dir))
    return assign_to_sequences(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all but the first occurrence of every passage of 50 words or more."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they decode to its text."""
    return encode_documents(read_documents(spark, data_dir), verify=True)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by a SimHash Hamming distance of at most four."""
    clusters = find_near_duplicates(read_documents(spark, data_dir)).drop("text_hash")
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and keep the longest of each group."""
    checksum = sha2(without_whitespace(col("text")), 256).alias("text_sha256")
    groups = find_exact_duplicates(read_documents(spark, data_dir), details=[checksum])
    return groups.drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 80% of the labelled documents and score every document."""
    docs = read_documents(spark, data_dir)
    held_out = in_first_fold(5)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def chat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as canonical JSON. No tools are declared, so every call is flagged."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 90% of the documents and return each document's log probability."""
    return score_documents(read_documents(spark, data_dir), held_out=in_first_fold(10))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard quality rules and report documents gained without each decisive rule."""
    rule_results = materialize(evaluate_quality_rules(read_documents(spark, data_dir)))
    rule_impact = ablate_rules(rule_results).select(
        col("rule").alias("decisive_rule"),
        col("documents_gained").alias("gained_without_rule"),
    )
    decisions = apply_policy(rule_results).join(
        broadcast(rule_impact), "decisive_rule", "left"
    )
    return decisions.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~MINIMAL_POLICY.accepts()).alias("base_failed"),
        *(
            "kept",
            "failure_bits",
            "policy_version",
            "decisive_rule",
            "gained_without_rule",
        ),
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many documents and words are affected by enforcing each quality rule."""
    return ablate_rules(evaluate_quality_rules(read_documents(spark, data_dir)))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a checksum of the base pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = read_documents(spark, data_dir)
    return find_secrets(docs, starter_model(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        sha2(format_spans(filter_spans(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
