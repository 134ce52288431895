from pyspark.sql.functions import length, lower

from kerbside.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from kerbside.llm.jobs import exact_duplicates
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_matches_sql,
    documents,
    edge_case_documents,
    split_words,
)
from tests.support.compare import assert_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        exact_duplicates(spark, corpus_dir), "exact_duplicates", corpus_dir
    )


def test_salted_shuffle_joins_match_reference_sql(spark, odd_corpus_dir, as_if_large):
    assert_matches_sql(
        exact_duplicates(spark, odd_corpus_dir), "exact_duplicates", odd_corpus_dir
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = documents(
        spark, [(1, "ab"), (2, "a b"), (3, "ba"), (4, "cd"), (5, "cd"), (6, "e")]
    )
    actual = find_exact_duplicates(docs, digest=length).select(*RESULT_COLUMNS)
    expected = [(1, 2, 2), (2, 2, 2), (3, 3, 1), (4, 4, 2), (5, 4, 2), (6, 6, 1)]
    assert_rows(actual, [(*row, row[0] == row[1]) for row in expected])


def test_keeps_smallest_id_without_priority(spark):
    docs = documents(spark, [(None, "A"), (7, "a"), (3, "A"), (2, "a ")])
    actual = find_exact_duplicates(docs, normalize=lower, priority=None).select(
        *RESULT_COLUMNS
    )
    assert_rows(
        actual,
        [(None, 3, 3, False), (7, 3, 3, False), (3, 3, 3, True), (2, 2, 1, True)],
    )


def test_dedup_keeps_one_complete_row_per_text(spark):
    rows = edge_case_documents()
    docs = documents(spark, rows)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    deduplicated = deduplicated.collect()
    assert sorted("".join(split_words(row.text)) for row in deduplicated) == sorted(
        {"".join(split_words(text)) for _, text in rows}
    )
    assert all(
        row[:2] in rows and row[2:] == ("other",) * len(CONFLICTING_COLUMNS)
        for row in deduplicated
    )


def test_handles_skewed_duplicate_group(spark, as_if_large):
    rows = [(n, "common" if n % 4 else f"own {n}") for n in range(2000)]
    actual = find_exact_duplicates(documents(spark, rows)).select(*RESULT_COLUMNS)
    assert_rows(
        actual,
        [(n, 1, 1500, n == 1) if n % 4 else (n, n, 1, True) for n in range(2000)],
    )
