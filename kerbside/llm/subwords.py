"""Byte-level BPE encoding with a per-word cache to avoid tokenizing repeated words."""

from __future__ import annotations

import base64
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kerbside.llm.batches import (
    MEGABYTE,
    to_binary_array,
    to_list_array,
    blocks,
    lengths_to_offsets,
    from_binary_array,
)

# The same vocabulary in the tokenizers and tiktoken file formats.
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Byte-level pre-tokenization pattern, which a ranks file does not include. Whitespace is matched
# in chunks of 1,000 characters because a million at once overflow the regex engine's stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,1000}(?!\S))+|\s+"""

# Cache size limit. Above it, the newer half is evicted, as words seen first tend to be more frequent.
MEMORY_BYTES = 32 * MEGABYTE

# Uncached words are concatenated into strings of about this size to reduce tokenizer calls.
CALL_BYTES = 4096


def _word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets no token can span: text boundaries, and spaces or newlines after visible text."""
    visible = (data > 0x20) & (data < 0x7F)
    # These UTF-8 lead bytes start two-byte characters, none of which is whitespace.
    visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = visible[:-1] & ((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip or token.rstrip or " " in token.content.strip()
            for token in added_tokens
        )
    )


class SubwordEncoder:
    """Caching encoder equivalent to ``tokenize``. ``token_bytes`` maps token ids to byte lengths."""

    def __init__(
        self, tokenize: Callable[[str], Sequence[int]], token_bytes: dict[int, int]
    ):
        self.size = max(token_bytes) + 1
        self._ids_of = tokenize
        self._token_bytes = np.array(
            [token_bytes.get(token_id, 0) for token_id in range(self.size)]
        )
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @classmethod
    def from_tokenizer(cls, contents: bytes) -> SubwordEncoder:
        """Build an encoder from the contents of a ``tokenizers`` file. It adds no special tokens."""
        tokenizer = Tokenizer.from_buffer(contents)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not _supports_wordwise_encoding(tokenizer):
            raise ValueError(
                "The tokenizer must be byte-level, and neither alter nor join words."
            )
        token_bytes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            token_bytes[token_id] = len(token.content.encode())
        return cls(
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
            token_bytes,
        )

    @classmethod
    def from_ranks(cls, contents: bytes) -> SubwordEncoder:
        """Build a lighter encoder from a ``tiktoken`` ranks file, without special token support."""
        lines = map(bytes.split, contents.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        bpe = tiktoken.Encoding(
            "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        token_bytes = {rank: len(token) for token, rank in ranks.items()}
        return cls(partial(bpe.encode_to_numpy, disallowed_special=()), token_bytes)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in concatenated chunks, then split the token ids per word by byte offset."""
        data, offsets = from_binary_array(words)
        is_chunk_boundary = ~np.isin(
            offsets, _word_starts(data, offsets[:0]), kind="table"
        )
        is_chunk_boundary[[start for start, _ in blocks(offsets, CALL_BYTES)]] = True
        chunks = (
            to_binary_array(data, offsets[is_chunk_boundary])
            .cast(pa.string())
            .to_pylist()
        )
        ids = np.concatenate(
            [np.asarray(self._ids_of(chunk), np.uint32) for chunk in chunks]
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def encode_distinct(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be distinct, non-empty and UTF-8 encoded."""
        while self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        if len(cache_misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            new_words = words.take(cache_misses)
            self._ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and the per-text offsets."""
        data, offsets = from_binary_array(texts)
        starts = _word_starts(data, offsets)
        words = to_binary_array(data, starts).dictionary_encode()
        ids = self.encode_distinct(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        return ids.values.to_numpy(), token_offsets.astype(np.int64)
