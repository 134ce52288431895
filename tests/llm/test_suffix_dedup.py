import random
import re
from collections import defaultdict
from itertools import groupby

import pyarrow as pa
import pytest
import xxhash

from kerbside.llm.jobs import repeated_passages
from kerbside.llm.minimisers import SamplingConfig, list_seeds
from kerbside.llm.suffix_dedup import remove_repeated_passages
from tests.llm.support import (
    documents,
    edge_case_documents,
    physical_plan,
    random_text,
    read_stored_documents,
    split_words,
)
from tests.support.compare import assert_rows


def corpus_order(row):
    doc_id, text = row
    return (
        doc_id is None,
        doc_id or 0,
        xxhash.xxh64_intdigest(text.encode(), 42) ^ 2**63,
    )


def brute_force_dedup(rows, min_words):
    rows = [(doc_id, text or "") for doc_id, text in rows]
    ngram_positions = defaultdict(list)
    for row in sorted(set(rows), key=corpus_order):
        words = split_words(row[1])
        for start in range(len(words) - min_words + 1):
            ngram_positions[" ".join(words[start : start + min_words])].append(
                (row, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in (
        positions for positions in ngram_positions.values() if len(positions) > 1
    ):
        for index, (row, start) in enumerate(occurrences):
            repeated[row].update(range(start, start + min_words))
            removed[row].update(range(start, start + min_words) if index else ())

    for row in rows:
        words = list(re.finditer(r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*", row[1]))
        spans = []
        for marked in (repeated[row], removed[row]):
            runs = [
                [*run]
                for is_marked, run in groupby(range(len(words)), marked.__contains__)
                if is_marked
            ]
            spans.append(
                [(words[run[0]].start(), words[run[-1]].end(1)) for run in runs]
            )
        remaining_text = "".join(
            word[0] for index, word in enumerate(words) if index not in removed[row]
        )
        leading_whitespace = row[1][: words[0].start()] if words else row[1]
        yield row[0], len(repeated[row]), len(
            removed[row]
        ), *spans, leading_whitespace + remaining_text


def test_job_matches_brute_force_dedup(spark, corpus_dir):
    expected = brute_force_dedup(read_stored_documents(corpus_dir), 50)
    assert_rows(repeated_passages(spark, corpus_dir), expected)


def test_minimum_passage_length_is_fifty_words(spark):
    long_passage = random_text(1, 50)
    short_passage = random_text(2, 49)
    rows = [
        (1, f"a {long_passage} b {short_passage} c"),
        (2, f"d {short_passage} e {long_passage.replace(' ', chr(9))}\nf"),
    ]
    result = remove_repeated_passages(documents(spark, rows))
    assert_rows(
        result.select("doc_id", "repeated_words", "removed_words", "text"),
        [(1, 50, 0, rows[0][1]), (2, 50, 50, f"d {short_passage} e f")],
    )


@pytest.mark.parametrize("block_suffixes", [20_000, 7])
def test_finds_repeats_across_non_adjacent_suffixes_and_block_boundaries(
    spark, as_if_large, block_suffixes
):
    rng = random.Random(5)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(10, 130)
    ]
    rows += [row for row in edge_case_documents() if len(row[1] or "") < 5000] + rows[
        :5
    ]
    result = remove_repeated_passages(documents(spark, rows), 14, 4, block_suffixes)
    assert_rows(result, brute_force_dedup(rows, 14))
    assert "ReusedExchange" in physical_plan(result)


def test_minimiser_sampling_retains_small_fraction_of_suffixes():
    batch = pa.record_batch(
        {"doc_id": [1], "text_hash": [1], "text": [random_text(3, 20_000)]}
    )
    (seeds,) = list_seeds([batch], SamplingConfig(50, 19))
    assert 20_000 / 20 < len(seeds) < 20_000 / 14
