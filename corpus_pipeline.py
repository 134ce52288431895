"""From raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage consumes the full output of the previous one. Results are written to Parquet and read
back, so completed stages survive executor loss. All stages but the last preserve the input columns.

Every stage accepts null and empty texts, although the first stage filters them out. Duplicate rows
are reduced to one, null ids sort last, long texts are not truncated, and empty input produces
empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from kerbside.llm.exact_dedup import drop_exact_duplicates
from kerbside.llm.jobs import read_documents
from kerbside.llm.packing import pack_documents
from kerbside.llm.quality_rules import drop_rejected
from kerbside.llm.secret_scan import redact_secrets, starter_model
from kerbside.llm.simhash import drop_near_duplicates
from kerbside.workspace import scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return drop_rejected(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (SimHash Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, without dropping any documents."""
    return redact_secrets(docs, starter_model(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum and its position."""
    packed_df = pack_documents(docs).withColumn("ids_crc32", crc32("ids"))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``, and return the packed pieces.

    Each stage writes to a new subdirectory of ``output_dir`` named after the stage. By default,
    tables are written under ``spark.checkpoint.dir`` and kept for the lifetime of the application.
    """
    docs = read_documents(spark, sf_dir)
    base_dir = output_dir or scratch_path(spark)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the table of each stage")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus").getOrCreate(),
        args.data_dir,
        args.output_dir,
    )
