"""Per-partition steps of a word-level sparse suffix array: sampling and comparing suffixes.

A *passage* is a span of exactly ``min_words`` words. Its minimiser is its n-gram of ``seed_words``
words with the smallest hash (Roberts et al., 2004). Identical passages have their minimiser at the
same offset, so only suffixes that start at minimisers need to be kept (Grabowski and Raniszewski,
2015). Each suffix represents the passages that selected it: bit k of its ``answers_for`` bitmask
marks the passage that starts k words before the suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbside.llm.batches import (
    to_binary_array,
    from_binary_array,
    group_start_mask,
    hash_ngrams,
    hash_words,
    concat_ranges,
    split_batches,
    split_words,
    rebatch_by_group,
)
from kerbside.llm.corpus import DOCUMENT_KEY

POSITION_SCHEMA = "doc_id bigint, text_hash bigint, position int"
SEED_SCHEMA = f"{POSITION_SCHEMA}, seed bigint"
SUFFIX_SCHEMA = f"{SEED_SCHEMA}, block int, divided boolean, answers_for bigint, before binary, after binary"
MATCH_SCHEMA = f"{POSITION_SCHEMA}, repeated bigint, later bigint, passage binary"

_LOW_32_MASK = np.uint64(2**32 - 1)
_WORD_DTYPE = ">u4"
_OUTPUT_ROWS = 20_000


@dataclass(frozen=True)
class SamplingConfig:
    """Minimiser sampling settings. Shorter seeds keep fewer suffixes but collide more often."""

    min_words: int
    seed_words: int

    def __post_init__(self) -> None:
        if self.seed_words < 1 or not 0 < self.reach < 63:
            raise ValueError(
                "A seed must be from 1 to 62 words shorter than a passage."
            )

    @property
    def reach(self) -> int:
        """Maximum number of words a passage can extend on either side of its seed."""
        return self.min_words - self.seed_words


class _MinimiserSample(NamedTuple):
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    seeds: np.ndarray
    answers_for: np.ndarray


def _sample_minimisers(texts: pa.Array, sampling: SamplingConfig) -> _MinimiserSample:
    words, offsets = split_words(texts)
    hashes = hash_words(words)
    seeds = hash_ngrams(hashes, sampling.seed_words)
    window_min = seeds & ~_LOW_32_MASK | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while step := min(width, sampling.reach + 1 - width):
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step

    passage_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - sampling.min_words + 1, 0)
    )
    seed_pos = (window_min[passage_starts] & _LOW_32_MASK).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(seed_pos, prepend=-1))
    passage_bits = np.bitwise_or.reduceat(1 << (seed_pos - passage_starts), run_starts)
    return _MinimiserSample(
        hashes,
        offsets,
        seed_pos[run_starts],
        seeds[seed_pos[run_starts]].view("i8"),
        passage_bits,
    )


def list_seeds(
    batches: Iterator[pa.RecordBatch], sampling: SamplingConfig
) -> Iterator[pa.RecordBatch]:
    """Map documents to ``SEED_SCHEMA`` rows with the position and seed of each sampled suffix."""
    for batch in split_batches(batches):
        sample = _sample_minimisers(batch["text"], sampling)
        doc_idx = np.searchsorted(sample.bounds, sample.starts, "right") - 1
        position = (sample.starts - sample.bounds[doc_idx]).astype(np.int32)
        key_columns = {name: batch[name].take(doc_idx) for name in DOCUMENT_KEY}
        yield pa.record_batch(
            key_columns | {"position": position, "seed": sample.seeds}
        )


def cut_suffixes(
    batches: Iterator[pa.RecordBatch], sampling: SamplingConfig
) -> Iterator[pa.RecordBatch]:
    """Extract the suffixes listed in each document's ``wanted`` column as ``SUFFIX_SCHEMA`` rows.

    Each row holds the hashes of ``sampling.reach`` context words on each side of the seed.
    """
    context_offsets = np.arange(sampling.reach)
    for batch in split_batches(batches):
        sample = _sample_minimisers(batch["text"], sampling)
        words = sample.hashes.astype(_WORD_DTYPE)
        exploded = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        exploded = exploded.append_column(
            "row", pc.list_parent_indices(batch["wanted"])
        )
        for requested in pa.table(exploded).to_batches(_OUTPUT_ROWS):
            doc_idx = requested["row"].to_numpy()
            start = sample.bounds[doc_idx] + requested["position"].to_numpy()
            sample_idx = np.searchsorted(sample.starts, start)
            offsets = np.arange(len(doc_idx) + 1)
            before = words.take(start[:, None] - 1 - context_offsets, mode="clip")
            after = words.take(
                start[:, None] + sampling.seed_words + context_offsets, mode="clip"
            )
            yield pa.record_batch(
                {name: batch[name].take(doc_idx) for name in DOCUMENT_KEY}
                | {"position": requested["position"], "seed": sample.seeds[sample_idx]}
                | {"block": requested["block"], "divided": requested["divided"]}
                | {
                    "answers_for": sample.answers_for[sample_idx],
                    "before": to_binary_array(before.ravel(), offsets * sampling.reach),
                    "after": to_binary_array(after.ravel(), offsets * sampling.reach),
                }
            )


def _common_prefix_lengths(words: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length with the previous row; -1 at group starts."""
    lcp = np.logical_and.accumulate(words == np.roll(words, 1, axis=0), axis=1).sum(
        axis=1
    )
    return np.where(is_group_start, -1, lcp)


def _rank_in_corpus_order(batch: pa.RecordBatch) -> np.ndarray:
    """Return dense ranks ordered by ``doc_id`` (nulls last), ``text_hash`` and ``position``."""
    is_null_id = pc.is_null(batch["doc_id"]).cast(pa.int8())
    id_keys = {"nameless": is_null_id, "doc_id": batch["doc_id"].fill_null(0)}
    sort_keys = pa.record_batch(
        id_keys | {name: batch[name] for name in ("text_hash", "position")}
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    rank = np.empty(len(batch), np.int64)
    rank[order.to_numpy()] = np.cumsum(
        group_start_mask(sort_keys.take(order), sort_keys.column_names)
    )
    return rank


def _build_match_batch(
    suffixes: pa.RecordBatch,
    repeated: np.ndarray,
    later: np.ndarray,
    passage_hashes: pa.Array,
) -> pa.RecordBatch:
    key_columns = {name: suffixes[name] for name in (*DOCUMENT_KEY, "position")}
    return pa.record_batch(
        key_columns | {"repeated": repeated, "later": later, "passage": passage_hashes}
    )


def compare_neighbours(
    batches: Iterator[pa.RecordBatch], sampling: SamplingConfig
) -> Iterator[pa.RecordBatch]:
    """Map sorted ``SUFFIX_SCHEMA`` rows to ``MATCH_SCHEMA`` rows by seed-and-extend matching.

    Adjacent rows in suffix order give the longest match to the right, and adjacent rows sorted by
    ``before`` give the longest match to the left. A passage is duplicated if two suffixes fall in
    the same run in both orders. Its bit is then set in ``repeated`` for every occurrence, and in
    ``later`` for all but the first.

    When a seed is split across blocks (``divided``), a block cannot tell whether another holds an
    earlier occurrence, so it assumes one does. For each block-local first occurrence it emits a
    correction row with the ``passage`` hash and the bits to clear if no other block has an earlier
    occurrence (``later``) or any occurrence (``repeated``).
    """
    reach = sampling.reach
    for batch in rebatch_by_group(batches, ["seed", "block"]):
        n_rows = len(batch)
        is_group_start = group_start_mask(batch, ["seed", "block"])
        before = from_binary_array(batch["before"], np.uint32)[0].reshape(n_rows, reach)
        after = from_binary_array(batch["after"], np.uint32)[0].reshape(n_rows, reach)
        sort_keys = [(name, "ascending") for name in ("seed", "block", "before")]
        left_order = pc.sort_indices(batch, sort_keys).to_numpy()
        right_lcp = _common_prefix_lengths(after, is_group_start)
        left_lcp = _common_prefix_lengths(before[left_order], is_group_start)
        left_rank = np.argsort(left_order)
        corpus_rank = _rank_in_corpus_order(batch)
        passage_bits = batch["answers_for"].to_numpy()
        is_split = np.asarray(batch["divided"])
        seed = batch["seed"].to_numpy().view(np.uint32).reshape(n_rows, 2)

        repeated, later = np.zeros((2, n_rows), np.int64)
        for n_left in range(reach + 1):
            rows = np.flatnonzero(passage_bits >> n_left & 1)
            bit = 1 << n_left
            right_run = np.cumsum(right_lcp < reach - n_left)[rows]
            left_run = np.cumsum(left_lcp < n_left)[left_rank[rows]]
            _, passage_id = np.unique(
                right_run * (n_rows + 1) + left_run, return_inverse=True
            )
            first_rank = np.full(len(rows), n_rows + 1)
            np.minimum.at(first_rank, passage_id, corpus_rank[rows])
            is_later = corpus_rank[rows] > first_rank[passage_id]
            is_repeated = np.bincount(passage_id, is_later)[passage_id] > 0
            later[rows[is_later | is_split[rows]]] |= bit
            repeated[rows[is_repeated | is_split[rows]]] |= bit

            first_idx = np.flatnonzero(is_split[rows] & ~is_later)
            if len(
                first_idx := first_idx[
                    np.unique(passage_id[first_idx], return_index=True)[1]
                ]
            ):
                rows = rows[first_idx]
                bits = np.full(len(first_idx), bit)
                words = np.hstack(
                    [before[rows, :n_left], seed[rows], after[rows, : reach - n_left]]
                )
                hashes = pa.array(
                    [xxhash.xxh3_128_digest(row, n_left) for row in words]
                )
                yield _build_match_batch(
                    batch.take(rows), bits * ~is_repeated[first_idx], bits, hashes
                )
        rows = np.flatnonzero(repeated)
        yield _build_match_batch(
            batch.take(rows), repeated[rows], later[rows], pa.nulls(len(rows), "binary")
        )
