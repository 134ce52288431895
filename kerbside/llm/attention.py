"""Forward and backward passes of a single-block causal self-attention language model.

Each token attends to itself and earlier tokens in its window, with a learned relative position
bias. With a single head, the query and key projections fuse into one matrix, and the value
projection can be applied after attention. A two-level hierarchical softmax predicts the next
symbol's group and then its index within the group (Goodman, 2001), reducing the cost to the square
root of a full softmax.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from kerbside.llm.batches import lengths_to_offsets
from kerbside.llm.fitting import Weights

# Scores are base-2 logits, since exp2 is faster than exp, and are clipped to this magnitude.
SCORE_LIMIT = 36.0
_LOG2_E = math.log2(math.e)

# Up to this many multiplications, BLAS multiplies matrices without repacking the operands.
SMALL_PRODUCT = 1_000_000


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions. Scoring slides ``window`` by ``stride`` and uses the overlap as context."""

    width: int = 16
    window: int = 16
    stride: int = 12
    groups: int = 32
    group_size: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError("The stride must be from 1 to the length of the window.")
        if self.width % 2:
            raise ValueError("The width must be even.")

    @property
    def symbols(self) -> int:
        return self.groups * self.group_size


def init_weights(shape: ModelShape, frequencies: np.ndarray, seed: int = 0) -> Weights:
    """Initialise weights to predict the unigram distribution.

    The last column of each output weight matrix holds the bias.
    """
    rng = np.random.default_rng(seed)
    width = shape.width
    grouped_freqs = frequencies.reshape(shape.groups, shape.group_size)
    weights = {
        "embedding": rng.normal(0, 0.3, (shape.symbols, width)),
        "query_key": rng.normal(0, 0.3 / width**0.5, (width, width)),
        "value": rng.normal(0, 1 / width**0.5, (width, width)),
        "distance": -np.log1p(np.arange(shape.window)),
        "group": np.zeros((shape.groups, width)),
        "member": np.zeros((shape.groups, shape.group_size, width)),
    }
    weights["group"][:, -1] = np.log(grouped_freqs.sum(axis=1) / grouped_freqs.sum())
    weights["member"][:, :, -1] = np.log(
        grouped_freqs / grouped_freqs.sum(axis=1, keepdims=True)
    )
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _to_odds(scores: np.ndarray, reach: float = math.inf) -> np.ndarray:
    """Clip and exponentiate base-2 scores in place.

    ``reach`` is an upper bound on their magnitude. A low enough bound skips the min/max scan.
    """
    if reach > SCORE_LIMIT and (
        scores.max() > SCORE_LIMIT or scores.min() < -SCORE_LIMIT
    ):
        scores.clip(-SCORE_LIMIT, SCORE_LIMIT, out=scores)
    return np.exp2(scores, out=scores)


def _build_output_layer(weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the output projections and a bound on score magnitude, given states in [-1, 1]."""
    base2_weights = weights * _LOG2_E
    return base2_weights.mT.copy(), _row_sums(abs(base2_weights)).max()


def _sort_into_group_blocks(
    group: np.ndarray, member_proj: np.ndarray
) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Return the indices that sort tokens by group, and each group's block slices in that order."""
    order = np.argsort(
        group.astype(np.min_scalar_type(len(member_proj))), kind="stable"
    )
    offsets = lengths_to_offsets(
        np.bincount(group, minlength=len(member_proj))
    ).tolist()
    block_size = _rows_per_block(member_proj[0].size)
    return order, [
        (group_id, slice(start, min(start + block_size, group_end)))
        for group_id, (group_start, group_end) in enumerate(pairwise(offsets))
        for start in range(group_start, group_end, block_size)
    ]


class _SoftmaxSelection:
    """Row-wise softmax over ``scores``, with one target index per row."""

    def __init__(self, scores: np.ndarray, targets: np.ndarray, reach: float) -> None:
        self.odds = _to_odds(scores.reshape(len(targets), -1), reach)
        self.picked = np.arange(0, scores.size, scores.shape[-1]) + targets
        self.total = self.odds @ np.ones(scores.shape[-1], scores.dtype)

    def log_probability(self) -> np.ndarray:
        return np.log(self.odds.take(self.picked) / self.total)

    def gradient(self, loss_weights: np.ndarray) -> np.ndarray:
        self.odds *= (loss_weights / self.total)[:, None]
        np.subtract.at(self.odds.ravel(), self.picked, loss_weights)
        return self.odds


class ForwardPass:
    """One forward pass over a batch of windows, given as rows of input symbols.

    ``targets`` holds the next symbol for the trailing positions of each row, or for all positions.
    """

    def __init__(
        self, weights: Weights, inputs: np.ndarray, targets: np.ndarray
    ) -> None:
        self.weights = weights
        self.inputs = inputs
        self.targets = targets
        self.windows = weights["embedding"].take(inputs, axis=0)
        self._attend(inputs[:, -targets.shape[1] :])
        state = _blocked_matmul(self.context, weights["value"])
        state += self.windows[:, -targets.shape[1] :]
        self.state = np.tanh(state, out=state).reshape(targets.size, -1)
        self.state[:, -1] = 1
        self._choose(targets.ravel())

    def _attend(self, query_ids: np.ndarray) -> None:
        positions = np.arange(self.inputs.shape[1])
        self.distance = np.subtract.outer(positions[-query_ids.shape[1] :], positions)
        query_table = self.weights["embedding"] @ (self.weights["query_key"] * _LOG2_E)
        self.queries = query_table.take(query_ids, axis=0)
        self.keys = np.ascontiguousarray(self.windows.mT)
        self.attention = _to_odds(self.queries @ self.keys)
        self.attention *= np.exp(self.weights["distance"])[self.distance] * (
            self.distance >= 0
        )
        self.attention /= _row_sums(self.attention)
        self.context = self.attention @ self.windows

    def _choose(self, targets: np.ndarray) -> None:
        group_proj, group_bound = _build_output_layer(self.weights["group"])
        member_proj, member_bound = _build_output_layer(self.weights["member"])
        group_size = member_proj.shape[-1]
        group = targets // group_size
        self.group = _SoftmaxSelection(
            _blocked_matmul(self.state, group_proj), group, group_bound
        )
        self.order, self.runs = _sort_into_group_blocks(group, member_proj)
        self.sorted_state = self.state.take(self.order, axis=0)
        scores = np.empty((len(targets), group_size), self.state.dtype)
        for group_id, block in self.runs:
            np.matmul(
                self.sorted_state[block], member_proj[group_id], out=scores[block]
            )
        self.member = _SoftmaxSelection(
            scores, (targets - group * group_size).take(self.order), member_bound
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target."""
        log_probs = self.group.log_probability()
        log_probs[self.order] += self.member.log_probability()
        return log_probs.reshape(self.targets.shape)

    def gradients(self, loss_weights: np.ndarray) -> Weights:
        """Compute the gradients of the loss ``-sum(loss_weights * log_probabilities())``.

        Requires a target for every input. Can only be called once, because it overwrites the
        forward pass buffers.
        """
        grads: Weights = {}
        d_state = self._back_through_choices(
            loss_weights.astype(self.state.dtype).ravel(), grads
        )
        tanh_grad = np.square(self.state, out=self.state)
        d_state *= np.subtract(1, tanh_grad, out=tanh_grad)
        d_windows = d_state.reshape(self.windows.shape)
        grads["value"] = _sum_outer_products(self.context, d_windows)
        d_context = _blocked_matmul(
            d_windows, self.weights["value"].T.copy(), out=self.context
        )
        d_windows += self._back_through_attention(d_context, grads)
        grads["embedding"] = _sum_rows_by_label(
            d_windows, self.inputs, len(self.weights["embedding"])
        )
        return grads

    def _back_through_choices(
        self, loss_weights: np.ndarray, grads: Weights
    ) -> np.ndarray:
        d_group = self.group.gradient(loss_weights)
        d_member = self.member.gradient(loss_weights[self.order])
        member_weights = self.weights["member"]
        d_member_weights = np.zeros(member_weights.mT.shape, member_weights.dtype)
        d_sorted = self.sorted_state
        for group_id, block in self.runs:
            states = self.sorted_state[block]
            d_scores = d_member[block]
            d_member_weights[group_id] += states.T @ d_scores
            np.matmul(d_scores, member_weights[group_id], out=d_sorted[block])
        grads["group"], grads["member"] = (
            _sum_outer_products(self.state, d_group).T,
            d_member_weights.mT.copy(),
        )
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        d_state = d_sorted.take(inverse_order, axis=0)
        d_state += _blocked_matmul(d_group, self.weights["group"], out=d_sorted)
        del self.group, self.member, self.sorted_state
        return d_state

    def _back_through_attention(
        self, d_context: np.ndarray, grads: Weights
    ) -> np.ndarray:
        d_scores = d_context @ self.keys
        d_scores -= _row_sums(d_scores * self.attention)
        d_scores *= self.attention
        d_distance = np.bincount(
            abs(self.distance).ravel(), d_scores.sum(axis=0).ravel()
        )
        grads["distance"] = d_distance.astype(d_scores.dtype)
        d_queries = np.matmul(
            d_scores, self.windows, out=self.keys.reshape(self.windows.shape)
        )
        grads["query_key"] = _sum_outer_products(self.windows, d_queries)
        d_windows = d_scores.mT @ self.queries
        d_windows /= _LOG2_E
        d_windows += _blocked_matmul(
            d_queries, self.weights["query_key"].T.copy(), out=self.queries
        )
        d_windows += np.matmul(self.attention.mT, d_context, out=d_queries)
        return d_windows


class Scorer:
    """Inference-only version of ``ForwardPass`` for frozen weights.

    Values that depend only on the weights are precomputed. No activations are saved for a backward
    pass, so each block of tokens passes through its layers while still in the CPU cache.
    """

    def __init__(self, weights: Weights) -> None:
        self.embedding = weights["embedding"]
        self.value = weights["value"]
        self.query_of = self.embedding @ (weights["query_key"] * _LOG2_E)
        blocks = _block_slices(0, len(self.embedding), self.embedding.size)
        self.reach = max(
            abs(self.query_of[block] @ self.embedding.T).max() for block in blocks
        )
        distance = np.subtract.outer(*[np.arange(len(weights["distance"]))] * 2)
        self.nearness = np.exp(weights["distance"])[distance] * (distance >= 0)
        self.to_group, self.group_reach = _build_output_layer(weights["group"])
        self.to_member, self.member_reach = _build_output_layer(weights["member"])

    def _attend(self, inputs: np.ndarray, state: np.ndarray) -> np.ndarray:
        query_ids = inputs[:, -state.shape[1] :]
        windows = self.embedding.take(inputs, axis=0)
        keys = np.ascontiguousarray(windows.mT)
        attention = _to_odds(self.query_of.take(query_ids, axis=0) @ keys, self.reach)
        attention *= self.nearness[-state.shape[1] :]
        attention /= _row_sums(attention)
        _blocked_matmul(attention @ windows, self.value, out=state)
        state += self.embedding.take(query_ids, axis=0)
        state = np.tanh(state, out=state).reshape(query_ids.size, -1)
        state[:, -1] = 1
        return state

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target."""
        group = targets // self.to_member.shape[-1]
        state = np.empty((*targets.shape, len(self.value)), self.value.dtype)
        group_log_probs = np.empty(targets.shape, state.dtype)
        for rows in _block_slices(0, len(inputs), inputs.shape[1] * self.to_group.size):
            scores = self._attend(inputs[rows], state[rows]) @ self.to_group
            softmax = _SoftmaxSelection(scores, group[rows].ravel(), self.group_reach)
            group_log_probs[rows] = softmax.log_probability().reshape(
                -1, targets.shape[1]
            )

        order, blocks = _sort_into_group_blocks(group.ravel(), self.to_member)
        member_ids = (targets - group * self.to_member.shape[-1]).take(order)
        state, member_log_probs = state.reshape(targets.size, -1), np.empty(
            targets.size, state.dtype
        )
        for group_id, block in blocks:
            scores = state.take(order[block], axis=0) @ self.to_member[group_id]
            member_log_probs[order[block]] = _SoftmaxSelection(
                scores, member_ids[block], self.member_reach
            ).log_probability()
        return group_log_probs + member_log_probs.reshape(targets.shape)


def _rows_per_block(multiplications_per_row: int) -> int:
    return max(SMALL_PRODUCT // multiplications_per_row, 1)


def _block_slices(first: int, last: int, multiplications_per_row: int) -> list[slice]:
    block_size = _rows_per_block(multiplications_per_row)
    return [
        slice(start, min(start + block_size, last))
        for start in range(first, last, block_size)
    ]


def _blocked_matmul(
    vectors: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``vectors @ matrix`` in as few blocks as ``SMALL_PRODUCT`` allows.

    ``out`` must be contiguous.
    """
    rows = vectors.reshape(-1, len(matrix))
    shape = len(rows), matrix.shape[1]
    result = np.empty(shape, rows.dtype) if out is None else out.reshape(shape)
    for block in _block_slices(0, len(rows), matrix.size):
        np.matmul(rows[block], matrix, out=result[block])
    return result.reshape(*vectors.shape[:-1], -1)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the per-token outer products of ``left`` and ``right``."""
    left, right = (vectors.reshape(-1, vectors.shape[-1]) for vectors in (left, right))
    blocks = _block_slices(0, len(left), left.shape[1] * right.shape[1])
    return sum(left[block].T @ right[block] for block in blocks)


def _row_sums(scores: np.ndarray) -> np.ndarray:
    """Broadcast each row's sum across the row. For short rows, matmul is faster than reduction."""
    return _blocked_matmul(scores, np.ones((scores.shape[-1],) * 2, scores.dtype))


def _sum_rows_by_label(
    rows: np.ndarray, labels: np.ndarray, n_labels: int
) -> np.ndarray:
    """Sum rows by label. Viewing float pairs as complex numbers halves the scatter-add steps."""
    sums = np.zeros((n_labels, rows.shape[-1]), rows.dtype)
    complex_dtype = np.result_type(rows.dtype, 1j)
    indices = np.arange(sums.size // 2).reshape(n_labels, -1).take(labels, axis=0)
    np.add.at(
        sums.view(complex_dtype).ravel(),
        indices.ravel(),
        rows.view(complex_dtype).ravel(),
    )
    return sums
