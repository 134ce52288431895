"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbside.sources.tables import local_table
from kerbside.sqltext import sql_text
from tests.support.compare import assert_rows

Document = tuple[int | None, str | None]

SYLLABLES = "ka lo mi ren tu sha vor ine bel os pra dun é ñu".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row text_hash kept copies digest content fingerprint component length offset ids spans "
    "n_words failure_bits score held_out position label row_id _salt _right_doc_id a.b"
).split()


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def edge_case_documents() -> list[Document]:
    """Return nulls, empty and very long texts, duplicate rows and IDs, and unusual characters."""
    duplicate_text = random_text(1, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (None, None),
        (None, random_text(2, 60)),
        (None, duplicate_text),
        (4, duplicate_text),
        (4, duplicate_text),
        (4, random_text(3, 55)),
        (5, duplicate_text.replace(" ", "\n ")),
        (-(2**63), "One"),
        (2**63 - 1, "two  WORDS "),
        (6, random_text(4, 40_000)),
        (7, "x" * 20_000),
        (8, "again " * 300),
        (9, "É  é  \x85 a\x00b \x1c 😀 漢字 ́ it's <|endoftext|> \n\n <s> İK "),
    ]


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to test for name collisions."""
    docs = local_table(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs.select("*", *(lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def write_documents(folder: Path, rows: Sequence[Document]) -> str:
    ids, texts = ([row[index] for row in rows] for index in (0, 1))
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    pq.write_table(pa.table(columns), folder / "documents.parquet")
    return str(folder)


def read_stored_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def assert_matches_sql(actual: DataFrame, query_name: str, data_dir: str) -> None:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(sql_text(query_name))
    assert actual.columns == expected.columns
    assert_rows(actual, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_gradients(
    weights: dict, gradients: dict, loss_fn: Callable[[], float]
) -> None:
    """Check each gradient against a central finite difference along a random direction."""
    assert gradients.keys() == weights.keys()
    rng = np.random.default_rng(0)
    for name, original in list(weights.items()):
        step = rng.normal(0, 1e-7, original.shape)
        losses = []
        for sign in (1, -1, 0):
            weights[name] = original + sign * step
            losses.append(loss_fn())
        loss_delta = (losses[0] - losses[1]) / 2
        assert np.isclose(
            (gradients[name] * step).sum(), loss_delta, rtol=1e-4, atol=0
        ), name
