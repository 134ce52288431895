import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbside.llm import subwords
from kerbside.llm.jobs import packing_manifest
from kerbside.llm.length_patterns import (
    best_fit_decreasing,
    enumerate_patterns,
    fit_repeats,
    plan_layouts,
)
from kerbside.llm.packing import assemble_sequences, pack_documents, assign_to_sequences
from kerbside.llm.subwords import DEFAULT_RANKS, DEFAULT_TOKENIZER, SubwordEncoder
from tests.llm.support import (
    documents,
    edge_case_documents,
    random_text,
    read_stored_documents,
    tokenizer_file,
)

FRAGMENTS = [*" \n\t  \x85\x1ca1.'sé漢😀", "  ", "the", " of", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return SubwordEncoder.from_tokenizer(
        Path(tokenizer_file(DEFAULT_TOKENIZER)).read_bytes()
    )


def reference_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def count_gapless_sequences(assignments, capacity):
    sequences = defaultdict(list)
    for row in assignments:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def test_job_packs_all_tokens_with_near_optimal_sequence_count(
    spark, corpus_dir, tokenizer
):
    assignments = packing_manifest(spark, corpus_dir).collect()
    chunks = reference_chunks(tokenizer, read_stored_documents(corpus_dir), 2048)
    expected = Counter((*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks)
    assert Counter(row[:5] for row in assignments) == expected
    min_sequences = -(-sum(row.length for row in assignments) // 2048)
    assert count_gapless_sequences(assignments, 2048) <= 1.005 * min_sequences + 1


def test_assembled_sequences_preserve_token_ids(spark, tokenizer, as_if_large):
    rows = edge_case_documents()
    packed = pack_documents(documents(spark, rows), capacity=64)
    assignments = packed.collect()
    assert Counter(row[:5] for row in assignments) == Counter(
        reference_chunks(tokenizer, rows, 64)
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert sorted(sequences) == list(range(count_gapless_sequences(assignments, 64)))
    for row in assignments:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert (
            len(sequence.ids) == 4 * sum(sequence.lengths)
            and row.doc_id in sequence.doc_ids
        )


def test_handles_skewed_chunk_lengths(spark, as_if_large):
    length_expr = "IF(id % 4 = 0, 1 + id % 50, 7) AS length"
    chunks = spark.range(6000).selectExpr(
        "id", length_expr, "'other' AS rank", "5 AS offset"
    )
    assignments = assign_to_sequences(chunks, 50).collect()
    assert sorted(row.id for row in assignments) == list(range(6000))
    assert (
        count_gapless_sequences(assignments, 50)
        <= 1.05 * sum(row.length for row in assignments) / 50
    )


def test_rejects_chunks_with_out_of_range_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        assign_to_sequences(spark.range(7).toDF("length"), 5)


@settings(deadline=None, max_examples=25)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=24))
def test_plan_allocates_one_slot_per_chunk(counts):
    histogram = np.array([0, *counts])
    candidate_lengths = [0, *np.flatnonzero(histogram)]
    exact_fits = {
        p
        for p in combinations_with_replacement(candidate_lengths, 3)
        if sum(p) == len(counts)
    }
    assert sorted(map(tuple, enumerate_patterns(histogram)[::-1].T)) == sorted(
        exact_fits
    )
    slot_counts = np.zeros_like(histogram)
    for runs, repeats in plan_layouts(histogram):
        assert sum(length * copies for length, copies in runs) <= len(counts)
        for length, copies in runs:
            slot_counts[length] += copies * repeats
    assert slot_counts.tolist() == histogram.tolist()


def test_fitted_patterns_find_optimal_packing_that_best_fit_misses():
    histogram = np.bincount([4, 3, 3] * 1000, minlength=11)
    assert fit_repeats(enumerate_patterns(histogram), histogram) == pytest.approx(
        [1000]
    )
    assert sum(layout.repeats for layout in plan_layouts(histogram)) == 1000
    assert (
        sum(layout.repeats for layout in best_fit_decreasing(histogram.tolist()))
        == 1167
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_word_cache_does_not_change_token_ids(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_vocabulary_formats_produce_same_token_ids(encoder):
    ranks_encoder = SubwordEncoder.from_ranks(
        Path(tokenizer_file(DEFAULT_RANKS)).read_bytes()
    )
    texts = pa.array([random_text(1, 2000), "".join(FRAGMENTS[:-1]), "x" * 100_000])
    assert ranks_encoder.encode(texts)[0].tolist() == encoder.encode(texts)[0].tolist()


@pytest.mark.parametrize("length", [1, 2, 1000, 1001, 1002, 1_100_000])
def test_vocabulary_formats_agree_on_whitespace_runs_of_any_length(encoder, length):
    ranks_encoder = SubwordEncoder.from_ranks(
        Path(tokenizer_file(DEFAULT_RANKS)).read_bytes()
    )
    whitespace = "\N{NO-BREAK SPACE}" * length
    texts = pa.array([f"a{whitespace}b", whitespace[:2000]])
    assert ranks_encoder.encode(texts)[0].tolist() == encoder.encode(texts)[0].tolist()


def test_word_cache_is_bounded(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(subwords, "MEMORY_BYTES", 2000)
    for seed in range(10):
        text = random_text(seed, 100)
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )
        assert len(encoder._words) < 250


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        SubwordEncoder.from_tokenizer(
            Path(tokenizer_file("word_bpe_49k.json")).read_bytes()
        )
