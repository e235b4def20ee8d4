"""A small byte-level convolutional text classifier in NumPy.

Each text is split into overlapping chunks so that every ``WIDTH``-byte window falls within one chunk. Each chunk
passes through a byte embedding, a 1D convolution and global max pooling. A hidden layer maps the pooled features
to the chunk's logit, and the length-weighted mean of the logits gives the text's probability.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from freightmart.llm.arrays import lengths_to_offsets, lengths_to_row_indices

CHUNK, WIDTH = 128, 5
_STRIDE = CHUNK - WIDTH + 1
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 16
_PADDING = 256
_CHUNKS_PER_BATCH = 64


class Weights(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Chunks:
    """Overlapping byte chunks for a batch of texts. An empty text gets a single chunk of padding."""

    def __init__(self, texts: Sequence[bytes]):
        lengths = np.array([len(text) for text in texts], np.int64)
        chunk_counts = np.maximum(-((WIDTH - 1 - lengths) // _STRIDE), 1)
        self.owners = lengths_to_row_indices(chunk_counts)
        chunk_offsets = (
            np.arange(len(self.owners)) - lengths_to_offsets(chunk_counts)[self.owners]
        ) * _STRIDE
        self.lengths = np.minimum(lengths[self.owners] - chunk_offsets, CHUNK)
        self.shares = (self.lengths + 1) / np.bincount(self.owners, self.lengths + 1)[
            self.owners
        ]
        self._starts = lengths_to_offsets(lengths)[self.owners] + chunk_offsets
        self._runs = sliding_window_view(
            np.frombuffer(b"".join([*texts, bytes(CHUNK)]), np.uint8), CHUNK
        )

    def blocks(self) -> list[slice]:
        return [
            slice(start, start + _CHUNKS_PER_BATCH)
            for start in range(0, len(self.owners), _CHUNKS_PER_BATCH)
        ]

    def symbols(self, batch: slice) -> np.ndarray:
        """Return the byte values for a batch of chunks, right-padded with the padding token."""
        mask = np.arange(CHUNK) < self.lengths[batch, None]
        return np.where(mask, self._runs[self._starts[batch]], np.int16(_PADDING))


def initialize_weights(base_rate: float, seed: int = 0) -> Weights:
    """Initialize random weights, with an output layer that predicts the base rate for every text."""
    rng = np.random.default_rng(seed)
    params = (
        rng.normal(size=(_PADDING + 1, _EMBEDDING)),
        rng.normal(size=(WIDTH * _EMBEDDING, _FILTERS)) / np.sqrt(WIDTH * _EMBEDDING),
        rng.normal(size=(_FILTERS + 1, _HIDDEN)) / np.sqrt(_FILTERS),
        np.zeros(_HIDDEN),
        np.zeros(_HIDDEN),
        np.log([base_rate / (1 - base_rate)]),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def predict(weights: Weights, texts: Sequence[bytes]) -> np.ndarray:
    """Return the probability of label 1 for each full text."""
    chunks = Chunks(texts)
    pooled = [
        _convolve(weights, chunks.symbols(batch)).max(axis=1)
        for batch in chunks.blocks()
    ]
    return _forward_head(weights, chunks, np.concatenate(pooled))[-1]


def compute_gradients(
    weights: Weights, texts: Sequence[bytes], labels: np.ndarray
) -> Weights:
    """Compute mean cross-entropy gradients. Max pooling backpropagates only through each filter's argmax window."""
    chunks = Chunks(texts)
    argmax = np.concatenate(
        [
            _convolve(weights, chunks.symbols(batch)).argmax(axis=1)
            for batch in chunks.blocks()
        ]
    )
    byte_ids = chunks.symbols(slice(None))[
        np.arange(len(argmax))[:, None, None], argmax[:, :, None] + np.arange(WIDTH)
    ]
    windows = weights.embedding.take(byte_ids, axis=0).reshape(
        len(argmax), _FILTERS, -1
    )
    inputs, hidden, probabilities = _forward_head(
        weights, chunks, np.einsum("cfw,wf->cf", windows, weights.filters)
    )

    grad_logits = (
        (probabilities - labels)[chunks.owners] * chunks.shares / len(texts)
    ).astype(hidden.dtype)
    grad_hidden = np.outer(grad_logits, weights.output) * (hidden > 0)
    grad_pooled = grad_hidden @ weights.hidden[:-1].T
    tap_indices = byte_ids.astype(np.int64) * (_FILTERS * WIDTH) + np.arange(
        _FILTERS * WIDTH
    ).reshape(_FILTERS, WIDTH)
    grad_taps = np.bincount(
        tap_indices.ravel(),
        grad_pooled.repeat(WIDTH),
        (_PADDING + 1) * _FILTERS * WIDTH,
    )
    return Weights(
        embedding=grad_taps.reshape(_PADDING + 1, -1)
        @ weights.filters.T.reshape(-1, _EMBEDDING),
        filters=np.einsum("cfw,cf->wf", windows, grad_pooled),
        hidden=inputs.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=grad_logits @ hidden,
        output_bias=grad_logits.sum(keepdims=True),
    )


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int,
    batch_size: int = 16,
    lr: float = 0.01,
) -> Weights:
    """Train with Adam and learning rate decay. If either class is absent, the model predicts the smoothed base rate."""
    weights = initialize_weights((labels.sum() + 0.5) / (len(labels) + 1))
    if len(set(labels)) < 2:
        return weights
    rng = np.random.default_rng(0)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(texts), size=batch_size)
        step_size = (
            lr * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        grads = compute_gradients(
            weights, [texts[index] for index in batch], labels[batch]
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def _convolve(weights: Weights, byte_ids: np.ndarray) -> np.ndarray:
    """Return each filter's activation at every position of each chunk."""
    embedded = weights.embedding.take(byte_ids, axis=0).reshape(len(byte_ids), -1)
    windows = sliding_window_view(embedded, WIDTH * _EMBEDDING, axis=1)[:, ::_EMBEDDING]
    return np.ascontiguousarray(windows) @ weights.filters


def _forward_head(
    weights: Weights, chunks: Chunks, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hidden layer's inputs and activations for each chunk, and the probability for each text."""
    inputs = np.column_stack([pooled, (chunks.lengths / CHUNK).astype(pooled.dtype)])
    hidden = np.maximum(inputs @ weights.hidden + weights.hidden_bias, 0)
    logits = np.bincount(
        chunks.owners, (hidden @ weights.output + weights.output_bias) * chunks.shares
    )
    return inputs, hidden, np.exp(-np.logaddexp(0, -logits))
