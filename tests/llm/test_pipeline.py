import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from kerbside.llm.subwords import DEFAULT_TOKENIZER
from tests.llm.support import (
    documents,
    edge_case_documents,
    random_text,
    tokenizer_file,
    write_documents,
)


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    # The text and the password are synthetic test data.
    clean_text = random_text(1, 80)
    long_text = random_text(2, 4000)
    secret_text = f"{random_text(3, 60)} password=not-a-real-one"
    rows = [
        (1, clean_text),
        (2, clean_text.replace(" ", "  ")),
        (3, long_text),
        (4, f"{long_text} more"),
        (5, secret_text),
        (5, secret_text),
        (6, "too short"),
        (7, None),
    ]
    data_dir = write_documents(tmp_path, rows)
    output_dir = f"{tmp_path}/stages"
    chunks = run(spark, data_dir, output_dir).orderBy("piece").collect()

    stage_outputs = [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in STAGES[:-1]
    ]
    doc_ids_by_stage = [
        sorted(row.doc_id for row in df.collect()) for df in stage_outputs
    ]
    assert doc_ids_by_stage == [[1, 2, 3, 4, 5, 5], [2, 3, 4, 5], [2, 3, 5], [2, 3, 5]]
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_outputs)

    tokenizer = Tokenizer.from_file(tokenizer_file(DEFAULT_TOKENIZER))
    for doc_id, text in (
        *rows[1:3],
        (5, secret_text.replace("not-a-real-one", "[REDACTED]")),
    ):
        ids = np.frombuffer(
            b"".join(row.ids for row in chunks if row.doc_id == doc_id), "<u4"
        )
        assert ids[-1] == 0 and tokenizer.decode(ids[:-1].tolist()) == text


@pytest.mark.parametrize("name", dict(STAGES))
def test_each_stage_handles_edge_cases_and_conflicting_columns(spark, name):
    docs = documents(spark, edge_case_documents())
    result = dict(STAGES)[name](spark, docs, "unused")
    assert name == STAGES[-1][0] or result.dtypes == docs.dtypes
    assert 6 in {row.doc_id for row in result.collect()}


def test_empty_corpus_produces_no_chunks(spark, empty_corpus_dir):
    assert run(spark, empty_corpus_dir).count() == 0
