"""Encode and decode documents with a SentencePiece model, without a shuffle.

Each task indexes the concatenated distinct words of its batch. Pieces never cross word boundaries,
so every occurrence of a word encodes to the same ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from kerbside.llm.batches import (
    MEGABYTE,
    to_binary_array,
    to_list_array,
    blocks,
    lengths_to_offsets,
    from_binary_array,
    broadcast_factory,
    concat_ranges,
    split_batches,
)
from kerbside.llm.corpus import document_id, read_tokenizer_file, texts
from kerbside.llm.piece_lattice import SEPARATOR, UNKNOWN, Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"

SPACE_MARK = "▁"

# Bytes of distinct words indexed per suffix array. A single longer word is still indexed whole.
INDEX_BYTES = MEGABYTE // 2

# UTF-8 byte length of the code points below each limit. The separator has length zero.
_UTF8_LIMITS = [0x80, 0x800, 0x10000, SEPARATOR]
_UTF8_BYTES = np.array([1, 2, 3, 4, 0])


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as the library does not expose the type."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=1))
    except RuntimeError:
        return False


class PieceCodec:
    """Encoder and decoder for SentencePiece BPE and unigram models.

    The model must use byte fallback, split on whitespace and have no user-defined symbols. The
    SentencePiece library is used only to load the model and apply its character normalisation.
    """

    def __init__(self, model_proto: bytes) -> None:
        self.model = model = SentencePieceProcessor(model_proto=model_proto)
        vocab, surfaces = {}, []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                vocab[piece] = piece_id
        self.surfaces = pa.array(surfaces, pa.binary())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        spans_words = any(
            re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in vocab
        )
        if spans_words or model.unk_id() in self.byte_ids:
            raise ValueError(
                "The model must fall back on bytes, and must not join words."
            )
        self.adds_space = model.normalize("a").startswith(SPACE_MARK)
        scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
        self.segmenter = Segmenter(vocab, scores, by_merges=not _is_unigram(model))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, _ = from_binary_array(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        word_ends = np.cumsum(pc.utf8_length(words.cast(pa.string())))
        code_points = np.insert(code_points, word_ends, SEPARATOR)
        starts, piece_ids = self.segmenter.segment(code_points)

        n_bytes = _UTF8_BYTES[np.searchsorted(_UTF8_LIMITS, code_points, "right")]
        is_unknown = piece_ids == UNKNOWN
        n_ids = np.where(is_unknown, n_bytes[starts], 1)
        fallback_bytes = data[
            concat_ranges(
                lengths_to_offsets(n_bytes)[starts[is_unknown]], n_ids[is_unknown]
            )
        ]
        ids = np.repeat(piece_ids, n_ids).astype(np.int32)
        ids[ids == UNKNOWN] = self.byte_ids[fallback_bytes]
        return to_list_array(
            ids, np.append(0, np.cumsum(n_ids)[code_points[starts] == SEPARATOR])
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = pa.array(map(self.model.normalize, texts.to_pylist()), pa.string())
        data, offsets = from_binary_array(normalised)
        marker = SPACE_MARK.encode()
        is_marker = np.zeros(len(data) + 3, bool)
        is_marker[:-5] = (
            (data[:-2] == marker[0])
            & (data[1:-1] == marker[1])
            & (data[2:] == marker[2])
        )
        is_word_start = is_marker & ~np.roll(is_marker, len(marker))
        is_word_start[offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_starts).dictionary_encode()
        block_ranges = blocks(from_binary_array(words.dictionary)[1], INDEX_BYTES)
        encoded = [
            self._encode_words(words.dictionary[start:stop])
            for start, stop in block_ranges
        ]
        ids = (
            pa.chunked_array(encoded, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(word_starts, offsets)]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.model.unk_id()
        )
        data, piece_offsets = from_binary_array(self.surfaces.take(ids))
        text_offsets = piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        ]
        first_ids = np.append(ids, -1)[
            np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1
        ]
        # The dummy prefix space always belongs to a normal piece, never a byte or unknown piece.
        is_literal_space = np.isin(
            first_ids, [self.byte_ids[ord(" ")], self.model.unk_id()]
        )
        prefixes = np.where(self.adds_space & ~is_literal_space, b" ", b"")
        raw_texts = map(
            bytes.removeprefix,
            to_binary_array(data, text_offsets).to_pylist(),
            prefixes,
        )
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )


def _encode(
    batches: Iterator[pa.RecordBatch], codec: Callable[[], PieceCodec], verify: bool
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 6 * MEGABYTE):
        ids = codec().encode(batch["text"])
        n_tokens = ids.value_lengths().cast(pa.int64())
        columns = {"doc_id": batch["doc_id"], "ids": ids, "n_tokens": n_tokens}
        if verify:
            columns["round_trip"] = pc.equal(codec().decode(ids), batch["text"])
        yield pa.record_batch(columns)


def _decode(
    batches: Iterator[pa.RecordBatch], codec: Callable[[], PieceCodec]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in blocks(
            lengths_to_offsets(batch["ids"].value_lengths().fill_null(0)), MEGABYTE
        ):
            block = batch[start:stop]
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "text": codec().decode(block["ids"])}
            )


def _broadcast_codec(df: DataFrame, model_path: str | None) -> Callable[[], PieceCodec]:
    return broadcast_factory(
        df.sparkSession, PieceCodec, read_tokenizer_file(model_path, DEFAULT_MODEL)
    )


def encode_documents(
    docs: DataFrame, model_path: str | None = None, verify: bool = False
) -> DataFrame:
    """Encode each row to ``doc_id``, ``ids`` and ``n_tokens``, without BOS or EOS tokens.

    With ``verify``, a ``round_trip`` column reports whether decoding restores the text. It is true
    unless the model's normalisation changes the text or the text contains ``SPACE_MARK``.

    Null or empty text has no ids, and long text is not truncated. Out-of-vocabulary characters fall
    back to bytes, and merges with equal scores are applied leftmost first. Rows with null or
    duplicate ids are all encoded, other columns are ignored, and empty input returns no rows.
    """
    schema = (
        "doc_id bigint, ids array<int>, n_tokens bigint"
        + ", round_trip boolean" * verify
    )
    encode = partial(_encode, codec=_broadcast_codec(docs, model_path), verify=verify)
    return texts(docs).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null lists are treated as empty, and null or out-of-range ids as the unknown piece. Control
    pieces are dropped, and invalid UTF-8 bytes become replacement characters.
    """
    input_df = encoded.select(
        document_id(), col("ids").cast("array<bigint>").alias("ids")
    )
    decode = partial(_decode, codec=_broadcast_codec(encoded, model_path))
    return input_df.mapInArrow(decode, "doc_id bigint, text string")
