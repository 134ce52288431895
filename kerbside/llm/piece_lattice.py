"""Segment text into pieces by finding all matches in a suffix array and searching their lattice.

Unigram models use the highest-scoring (Viterbi) path. BPE models use the unique path on which no
two adjacent pieces would have merged across their boundary (Berglund and van der Merwe, 2023),
which gives exactly the same result as iterative pair merging.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbside.llm.batches import lengths_to_offsets, concat_ranges

# Sentinel outside the Unicode range: no piece matches across it, and it sorts after all characters.
SEPARATOR = 0x110000

UNKNOWN = -1

# Number of slots (a prime) in the piece-pair compatibility cache, at 8 bytes each.
PAIR_CACHE_SLOTS = 2_097_143


def build_suffix_array(code_points: np.ndarray, depth: int) -> np.ndarray:
    """Return text positions sorted by their next ``depth`` code points, using prefix doubling."""

    def shift_left(values: np.ndarray, steps: int) -> np.ndarray:
        return np.pad(values[steps:], (0, min(steps, len(values))))

    chars = code_points.astype(np.int64)
    sort_key = chars << 42 | shift_left(chars, 1) << 21 | shift_left(chars, 2)
    prefix_len = 3
    while prefix_len < depth:
        rank = np.unique(sort_key, return_inverse=True)[1] + 1
        sort_key = rank << 31 | shift_left(rank, prefix_len)
        prefix_len = 2 * prefix_len
    return np.argsort(sort_key)


class MergeOrder:
    """Merge history of each BPE piece, used to check whether one piece can follow another."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray) -> None:
        self.size = len(scores)
        max_steps = max(map(len, ids))
        self.next_score = np.full((self.size, max_steps), -np.inf, np.float32)
        self.first_part, self.last_part = np.zeros((2, self.size, max_steps), np.int64)
        self.reachable = {
            piece: ids[piece] for piece in ids if self._replay(piece, ids, scores)
        }
        merges = {
            ids[piece[:split]] * self.size + ids[piece[split:]]: scores[piece_id]
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        } | {self.size**2: -np.inf}
        self.pairs, self.pair_scores = map(np.array, zip(*sorted(merges.items())))
        self.verdicts = np.full(PAIR_CACHE_SLOTS, -2)

    def _replay(self, piece: str, ids: Mapping[str, int], scores: np.ndarray) -> bool:
        """Record the BPE merges of a piece's text and return whether they produce that piece."""
        parts, piece_id = list(piece), ids[piece]
        if not all(part in ids for part in parts):
            return False
        for step in range(len(piece)):
            self.first_part[piece_id, step] = ids[parts[0]]
            self.last_part[piece_id, step] = ids[parts[-1]]
            pairs = (left + right for left, right in pairwise(parts))
            candidates = [
                (-scores[ids[pair]], pos)
                for pos, pair in enumerate(pairs)
                if pair in ids
            ]
            if not candidates:
                break
            cost, pos = min(candidates)
            self.next_score[piece_id, step] = -cost
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return len(parts) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that BPE would not merge across their boundary.

        Replays both pieces' merges, highest score first, until a cross-boundary merge has priority.
        """
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_idx = left * self.next_score.shape[1]
        right_idx = right * self.next_score.shape[1]
        while len(active):
            left_score = self.next_score.take(left_idx)
            right_score = self.next_score.take(right_idx)
            pair_key = self.last_part.take(left_idx) * self.size + self.first_part.take(
                right_idx
            )
            pair_idx = np.searchsorted(self.pairs, pair_key)
            cross_score = np.where(
                self.pairs[pair_idx] == pair_key, self.pair_scores[pair_idx], -np.inf
            )
            is_merged = (cross_score > left_score) & (cross_score >= right_score)
            is_compatible[active[is_merged]] = False
            is_pending = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            active = active[is_pending]
            advance_left = (left_score >= right_score)[is_pending]
            left_idx = left_idx[is_pending] + advance_left
            right_idx = right_idx[is_pending] + ~advance_left
        return is_compatible

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_key = left * self.size + right
        cached = self.verdicts[pair_key % PAIR_CACHE_SLOTS]
        if (is_miss := cached >> 1 != pair_key).any():
            new_keys, inverse = np.unique(pair_key[is_miss], return_inverse=True)
            entries = new_keys << 1 | self._stay_apart(*np.divmod(new_keys, self.size))
            self.verdicts[new_keys % PAIR_CACHE_SLOTS], cached[is_miss] = (
                entries,
                entries[inverse],
            )
        return cached & 1 == 1


class Segmenter:
    """Segments code points using the vocabulary ``ids``. ``scores`` has an entry for every id."""

    def __init__(
        self, ids: Mapping[str, int], scores: np.ndarray, by_merges: bool
    ) -> None:
        self.merges = MergeOrder(ids, scores) if by_merges else None
        vocab = sorted((self.merges.reachable if by_merges else ids).items())
        pieces, self.ids = map(np.array, zip(*vocab))
        self.depth = pieces.itemsize // 4
        # The last entry of scores and lengths represents an out-of-vocabulary character.
        self.scores = np.append(scores, scores[self.ids].min() - 10)
        self.lengths = np.ones(len(self.scores), np.int64)
        self.lengths[self.ids] = [len(piece) for piece, _ in vocab]
        is_padding = np.arange(self.depth) >= self.lengths[self.ids, None]
        upper_bounds = np.where(
            is_padding, SEPARATOR, pieces.view(np.uint32).reshape(-1, self.depth)
        )
        self.lowest = pieces
        self.highest = upper_bounds.view(pieces.dtype).ravel()

    def occurrences(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of every piece occurrence, using two binary searches per piece."""
        suffix_array = build_suffix_array(code_points, self.depth)
        padded = np.pad(code_points, (0, self.depth - 1))
        suffixes = sliding_window_view(padded, self.depth).view(self.lowest.dtype)[:, 0]
        low = np.searchsorted(suffixes, self.lowest, "left", sorter=suffix_array)
        high = np.searchsorted(suffixes, self.highest, "right", sorter=suffix_array)
        return suffix_array[concat_ranges(low, high - low)], np.repeat(
            self.ids, high - low
        )

    def segment(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of each piece on the selected path.

        Out-of-vocabulary characters get the id ``UNKNOWN``. The lattice splits into independent
        segments at positions that no edge spans, and edge relaxation is vectorized across them.
        """
        starts, piece_ids = self.occurrences(code_points)
        n_chars = len(code_points)
        ends = starts + self.lengths[piece_ids]
        unknown_pos = np.flatnonzero(
            np.bincount(starts[ends - starts == 1], minlength=n_chars) == 0
        )
        starts = np.append(starts, unknown_pos)
        ends = np.append(ends, unknown_pos + 1)
        piece_ids = np.append(piece_ids, np.full(len(unknown_pos), UNKNOWN))
        is_split = np.cumsum(np.bincount(starts + 1) - np.bincount(ends)) == 0
        positions = np.arange(n_chars + 1)
        depth = np.append(
            0, positions[1:] - np.maximum.accumulate(positions * is_split)[:-1]
        )
        depth = depth.astype(np.min_scalar_type(depth.max()))[ends]
        edges_by_depth = np.argsort(depth, kind="stable")

        best_score = np.where(is_split, 0, -np.inf)
        last_piece = np.full(n_chars + 1, UNKNOWN)
        for low, high in pairwise(lengths_to_offsets(np.bincount(depth)[1:])):
            edges = edges_by_depth[low:high]
            source = starts[edges]
            target = ends[edges]
            label = piece_ids[edges]
            if self.merges:
                selected = is_split[source]
                selected[~selected] = self.merges.can_follow(
                    last_piece[source[~selected]], label[~selected]
                )
            else:
                path_score = (
                    np.where(is_split[source], 0, best_score[source])
                    + self.scores[label]
                )
                best_score[target] = -np.inf
                np.maximum.at(best_score, target, path_score)
                selected = path_score == best_score[target]
            last_piece[target[selected]] = label[selected]

        on_path = is_split.copy()
        backtrack_pos = np.flatnonzero(is_split)[1:]
        while len(backtrack_pos):
            on_path[backtrack_pos] = True
            backtrack_pos = backtrack_pos - self.lengths[last_piece[backtrack_pos]]
            backtrack_pos = backtrack_pos[~is_split[backtrack_pos]]
        boundaries = np.flatnonzero(on_path)
        return boundaries[:-1], last_piece[boundaries[1:]]
