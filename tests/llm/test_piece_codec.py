from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kerbside.llm.jobs import piece_encodings
from kerbside.llm.piece_codec import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_documents,
    encode_documents,
)
from kerbside.llm.piece_lattice import Segmenter, build_suffix_array
from kerbside.sources.tables import local_table
from tests.llm.support import (
    documents,
    edge_case_documents,
    random_text,
    read_stored_documents,
    tokenizer_file,
)
from tests.support.compare import assert_rows

FRAGMENTS = [*" \n\t▁-=ae0é漢😀𐍈\x00", " " * 7, "the", "ing", "tion", "<s>", "<0x41>"]

# A second serialized trainer_spec, which overrides the model type with "unigram".
AS_UNIGRAM = b"\x12\x02\x18\x01"


def code_points(text):
    return np.array([*map(ord, text)], np.uint32)


@pytest.fixture(scope="module")
def definition():
    return Path(tokenizer_file(DEFAULT_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def codec(definition):
    return PieceCodec(definition)


def test_job_matches_sentencepiece_token_ids(spark, corpus_dir, codec):
    encoded = [
        (doc_id, codec.model.encode(text or ""))
        for doc_id, text in read_stored_documents(corpus_dir)
    ]
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert_rows(piece_encodings(spark, corpus_dir), expected)


def test_documents_round_trip(spark):
    rows = edge_case_documents()
    decoded = decode_documents(encode_documents(documents(spark, rows)))
    assert_rows(decoded, [(doc_id, text or "") for doc_id, text in rows])


def test_literal_space_marker_fails_round_trip_check(spark):
    assert (
        not encode_documents(documents(spark, [(1, "a▁b")]), verify=True)
        .first()
        .round_trip
    )


def test_invalid_ids_decode_to_fallback_text(spark, codec):
    id_lists = [
        None,
        [],
        [None],
        [99_999],
        [1, *codec.model.encode("a b"), 2],
        [3 + 0xFF],
        [3 + 0x20],
    ]
    encoded = local_table(
        spark, list(enumerate(id_lists)), "doc_id bigint, ids array<int>"
    )
    assert_rows(
        decode_documents(encoded), enumerate(["", "", " ⁇ ", " ⁇ ", "a b", "�", " "])
    )
    assert decode_documents(encoded.limit(0)).count() == 0


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@example([" " * n + "a" * n + "-" * n for n in range(70)])
def test_segmentation_matches_reference_bpe(codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == codec.model.encode(texts)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@given(st.text("ab😀", min_size=1), st.integers(1, 20))
def test_suffix_array_is_sorted_to_requested_depth(text, depth):
    prefixes = [
        text[start : start + depth]
        for start in build_suffix_array(code_points(text), depth)
    ]
    assert prefixes == sorted(text[start : start + depth] for start in range(len(text)))


@settings(deadline=None)
@given(
    st.text("abc", min_size=1),
    st.dictionaries(st.text("abc", min_size=2, max_size=5), st.integers(-20, -1)),
)
def test_unigram_lattice_contains_all_matches_and_yields_viterbi_path(
    text, multi_char_scores
):
    scores = {"a": -5, "b": -6, "c": -7} | multi_char_scores
    pieces = list(scores)
    segmenter = Segmenter(
        {piece: piece_id for piece_id, piece in enumerate(pieces)},
        np.array([*scores.values()]),
        False,
    )
    edges = [
        (start, p)
        for start in range(len(text))
        for p in pieces
        if text.startswith(p, start)
    ]
    matches = zip(*segmenter.occurrences(code_points(text)))
    assert sorted((start, pieces[piece_id]) for start, piece_id in matches) == sorted(
        edges
    )
    best_scores = [0] + [-np.inf] * len(text)
    for start, piece in edges:
        best_scores[start + len(piece)] = max(
            best_scores[start + len(piece)], best_scores[start] + scores[piece]
        )
    path = [pieces[piece_id] for piece_id in segmenter.segment(code_points(text))[1]]
    assert "".join(path) == text and sum(map(scores.get, path)) == best_scores[-1]


def test_model_type_selects_unigram_or_bpe_segmentation(definition, codec):
    unigram_codec = PieceCodec(definition + AS_UNIGRAM)
    text = pa.array([random_text(1, 300)])
    unigram_ids, bpe_ids = (encoder.encode(text) for encoder in (unigram_codec, codec))
    assert unigram_codec.decode(unigram_ids) == text
    total_scores = [
        sum(map(codec.model.get_score, ids[0].as_py()))
        for ids in (unigram_ids, bpe_ids)
    ]
    assert total_scores[0] > total_scores[1]
