"""A small byte-level CNN text classifier and its training loop, implemented in NumPy.

Each chunk of a text passes through a byte embedding, a 1D convolution, max pooling and a hidden
layer to produce a logit. The text's probability is the sigmoid of the mean logit over its chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 128
FILTER_BYTES = 6

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PADDING = b"\xff"

_EMBEDDING_SIZE = 8
_FILTERS = 32
_HIDDEN_UNITS = 16

_CHUNK_BATCH_SIZE = 64
_TEXTS_PER_CLASS_AND_STEP = 16
_CHUNKS_PER_TEXT_AND_STEP = 4
_LEARNING_RATE = 0.01


def chunk_text(text: bytes) -> np.ndarray:
    """Split a text into byte chunks that overlap so every convolution window fits in a chunk."""
    data = np.frombuffer(text.ljust(CHUNK_BYTES, _PADDING), np.uint8)
    stride = CHUNK_BYTES - FILTER_BYTES + 1
    last_start = len(data) - CHUNK_BYTES
    starts = np.minimum(np.arange(0, last_start + stride, stride), last_start)
    return sliding_window_view(data, CHUNK_BYTES)[starts]


@dataclass
class ByteNetwork:
    """A byte-level CNN with its weights stored in layer order (about 17 KB in total)."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, prior: float, rng: np.random.Generator) -> ByteNetwork:
        """Initialize random weights with an output layer that predicts `prior` for every text."""

        def init_weights(fan_in: int, fan_out: int, scale: float) -> np.ndarray:
            return scale * rng.standard_normal((fan_in, fan_out), dtype=np.float32)

        filter_size = FILTER_BYTES * _EMBEDDING_SIZE
        return cls(
            init_weights(256, _EMBEDDING_SIZE, 0.3),
            init_weights(filter_size, _FILTERS, filter_size**-0.5),
            init_weights(_FILTERS, _HIDDEN_UNITS, _FILTERS**-0.5),
            np.zeros(_HIDDEN_UNITS, np.float32),
            np.zeros(_HIDDEN_UNITS, np.float32),
            np.log([prior / (1 - prior)], dtype=np.float32),
        )

    def probability(self, text: bytes) -> float:
        """Predict the probability that the full text has label 1."""
        chunks, logit_sum = chunk_text(text), 0.0
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            _, feature_maps = self._convolve(chunks[start : start + _CHUNK_BATCH_SIZE])
            logit_sum += float(self._judge(feature_maps.max(axis=0))[1].sum())
        return float(_sigmoid(logit_sum / len(chunks)))

    def gradients(self, texts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute gradients of the mean log loss. All texts must have the same number of chunks."""
        chunks = texts.reshape(-1, CHUNK_BYTES)
        windows, feature_maps = self._convolve(chunks)
        max_positions = feature_maps.argmax(axis=0)
        pooled = feature_maps.max(axis=0)
        activations, logits = self._judge(pooled)
        errors = _sigmoid(logits.reshape(len(texts), -1).mean(axis=1)) - labels

        d_logits = np.repeat(errors, texts.shape[1]).astype(logits.dtype) / len(chunks)
        d_hidden = np.outer(d_logits, self.output) * (1 - activations**2)
        d_pooled = d_hidden @ self.hidden.T
        # Max pooling propagates the gradient only to each filter's argmax window.
        chunk_idx = np.arange(len(chunks))[:, None]
        byte_ids = chunks[
            chunk_idx[..., None], max_positions[..., None] + np.arange(FILTER_BYTES)
        ].ravel()
        d_embedded = (d_pooled[..., None] * self.filters.T).reshape(len(byte_ids), -1)
        return {
            "embedding": np.stack(
                [np.bincount(byte_ids, d, 256) for d in d_embedded.T], axis=1
            ),
            "filters": np.einsum(
                "cfw,cf->wf", windows[max_positions, chunk_idx], d_pooled
            ),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": activations.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and feature maps, both indexed by position and chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        window_view = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        windows = np.ascontiguousarray(window_view.transpose(1, 0, 2))
        feature_maps = windows.reshape(-1, len(self.filters)) @ self.filters
        return windows, feature_maps.reshape(len(windows), len(chunks), -1)

    def _judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply the dense layers and return each chunk's hidden activations and logit."""
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        return activations, activations @ self.output + self.output_bias


def train(
    texts: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network on chunked texts using Adam and class-balanced mini-batches.

    If either class has no examples, return a network that always predicts the Laplace-smoothed
    proportion of label 1.
    """
    rng = np.random.default_rng(seed)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        return ByteNetwork.untrained(
            (len(class_indices[1]) + 1) / (len(labels) + 2), rng
        )

    network = ByteNetwork.untrained(0.5, rng)
    weights = vars(network)
    first_moments, second_moments = (dict.fromkeys(weights, 0.0) for _ in range(2))
    for step in range(1, steps + 1):
        batch_idx = np.concatenate(
            [rng.choice(idx, _TEXTS_PER_CLASS_AND_STEP) for idx in class_indices]
        )
        batch = np.stack(
            [rng.choice(texts[i], _CHUNKS_PER_TEXT_AND_STEP) for i in batch_idx]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(batch, labels[batch_idx]).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return network


def _sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)
