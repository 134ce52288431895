"""Character-level CNN (Zhang, Zhao and LeCun, 2015) that classifies a string in context.

Convolution outputs are pooled separately over the left context, the string and the right context,
then passed through one hidden layer. Long strings are split into windows to avoid truncation.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbside.llm.batches import lengths_to_offsets
from kerbside.llm.fitting import Adam, Weights, sigmoid
from kerbside.llm.secret_patterns import CONTEXT_AFTER, CONTEXT_BEFORE, Finding

VALUE_WIDTH = 40
EMBEDDING, KERNEL, FILTERS, HIDDEN = 12, 5, 48, 32
BATCH_SIZE = 128

_VALUE = slice(CONTEXT_BEFORE, CONTEXT_BEFORE + VALUE_WIDTH)
_REGIONS = (
    slice(0, _VALUE.start),
    _VALUE,
    slice(_VALUE.stop, _VALUE.stop + CONTEXT_AFTER),
)

# ASCII codes map to themselves, with 0 also used for padding. Non-ASCII maps to the last index.
_VOCAB_SIZE = 129


def encode_windows(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of character codes per window, and the row offsets of each finding."""
    rows, counts = [], []
    for before, value, after in findings:
        last_start = max(len(value) - VALUE_WIDTH, 0)
        chunks = [
            value[i : i + VALUE_WIDTH]
            for i in (*range(0, last_start, VALUE_WIDTH), last_start)
        ]
        left = before[-CONTEXT_BEFORE:].rjust(CONTEXT_BEFORE, "\0")
        right = after[:CONTEXT_AFTER].ljust(CONTEXT_AFTER, "\0")
        rows += [left + chunk.ljust(VALUE_WIDTH, "\0") + right for chunk in chunks]
        counts.append(len(chunks))
    code_points = np.frombuffer("".join(rows).encode("utf-32-le"), "<u4")
    codes = np.minimum(code_points, _VOCAB_SIZE - 1).astype(np.uint8)
    return codes.reshape(-1, _REGIONS[-1].stop), lengths_to_offsets(counts)


def init_weights(seed: int = 0) -> Weights:
    """Initialise random weights, clustering the lowercase, uppercase and digit embeddings."""
    rng = np.random.default_rng(seed)
    layer_shapes = {
        "filters": (EMBEDDING * KERNEL, FILTERS),
        "hidden": (FILTERS * (len(_REGIONS) + 1), HIDDEN),
        "output": (HIDDEN, 1),
    }
    weights = {"embedding": rng.normal(0, 0.3, (_VOCAB_SIZE, EMBEDDING))}
    for dim, chars in enumerate(
        [string.ascii_lowercase, string.ascii_uppercase, string.digits]
    ):
        weights["embedding"][list(chars.encode()), dim] += 2
    for name, (fan_in, fan_out) in layer_shapes.items():
        weights[name] = rng.normal(0, fan_in**-0.5, (fan_in, fan_out))
        weights[f"{name}_bias"] = np.zeros(fan_out)
    return {name: values.astype(np.float32) for name, values in weights.items()}


class CharForwardPass:
    """A forward pass over a batch of windows that caches activations for backpropagation."""

    def __init__(self, weights: Weights, codes: np.ndarray) -> None:
        self.weights, self.inputs = weights, {}
        self.codes = np.pad(codes, ((0, 0), (KERNEL // 2, KERNEL // 2)))
        patches = weights["embedding"].take(
            sliding_window_view(self.codes, KERNEL, 1), axis=0
        )
        responses = np.maximum(
            self._layer("filters", patches.reshape(codes.size, -1)), 0
        )
        self.responses = responses.reshape(*codes.shape, FILTERS)
        pooled = [self.responses[:, region].max(axis=1) for region in _REGIONS]
        pooled.append(self.responses[:, _VALUE].mean(axis=1))
        hidden = np.maximum(self._layer("hidden", np.hstack(pooled)), 0)
        self.logits = self._layer("output", hidden)[:, 0]

    def _layer(self, name: str, inputs: np.ndarray) -> np.ndarray:
        self.inputs[name] = inputs
        return inputs @ self.weights[name] + self.weights[f"{name}_bias"]

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean logistic loss with respect to the weights."""
        grads: Weights = {}

        def backprop(name: str, d_outputs: np.ndarray) -> np.ndarray:
            grads[name], grads[f"{name}_bias"] = self.inputs[
                name
            ].T @ d_outputs, d_outputs.sum(0)
            return d_outputs @ self.weights[name].T

        d_logits = ((sigmoid(self.logits) - labels) / len(labels)).astype(
            self.logits.dtype
        )
        d_hidden = backprop("output", d_logits[:, None]) * (self.inputs["output"] > 0)
        *d_maxes, d_mean = np.split(
            backprop("hidden", d_hidden)[:, None], len(_REGIONS) + 1, axis=2
        )
        d_responses = np.zeros_like(self.responses)
        for region, d_max in zip(_REGIONS, d_maxes):
            max_indices = self.responses[:, region].argmax(axis=1, keepdims=True)
            np.put_along_axis(d_responses[:, region], max_indices, d_max, axis=1)
        d_responses[:, _VALUE] += d_mean / VALUE_WIDTH
        d_responses *= self.responses > 0

        batch_size, width, _ = d_responses.shape
        d_patches = backprop("filters", d_responses.reshape(-1, FILTERS))
        d_patches = d_patches.reshape(batch_size, width, KERNEL, EMBEDDING)
        d_embedded = np.zeros((*self.codes.shape, EMBEDDING), d_patches.dtype)
        for shift in range(KERNEL):
            d_embedded[:, shift : shift + width] += d_patches[:, :, shift]
        columns = d_embedded.reshape(-1, EMBEDDING).T
        sums = [
            np.bincount(self.codes.ravel(), column, _VOCAB_SIZE) for column in columns
        ]
        return grads | {"embedding": np.stack(sums, axis=1, dtype=d_patches.dtype)}


def train(findings: Sequence[Finding], labels: np.ndarray, epochs: int = 5) -> Weights:
    codes, offsets = encode_windows(findings)
    labels = np.repeat(labels, np.diff(offsets))
    optimiser = Adam(init_weights())
    rng = np.random.default_rng(0)
    order = np.concatenate([rng.permutation(len(codes)) for _ in range(epochs)])
    for start in range(0, len(order), BATCH_SIZE):
        batch = order[start : start + BATCH_SIZE]
        gradients = CharForwardPass(optimiser.weights, codes[batch]).gradients(
            labels[batch]
        )
        optimiser.step(gradients, 0.01 * (1 - start / len(order)))
    return optimiser.weights


def logits(weights: Weights, findings: Sequence[Finding]) -> np.ndarray:
    """Return the maximum logit across each finding's windows."""
    codes, offsets = encode_windows(findings)
    window_logits = np.empty(len(codes))
    for start in range(0, len(codes), BATCH_SIZE):
        batch = slice(start, start + BATCH_SIZE)
        window_logits[batch] = CharForwardPass(weights, codes[batch]).logits
    return np.maximum.reduceat(window_logits, offsets[:-1])
