"""A small byte-level CNN text classifier implemented in NumPy.

Each text is split into overlapping chunks. A convolution, global max pooling and a hidden layer produce one logit per
chunk, and the sigmoid of the mean logit is the text's probability. Because logits are averaged, training can sample
a few chunks per text, and a text of any length is scored in constant memory.
"""

from typing import NamedTuple, Self

import numpy as np

from rollbook.llm.text_blocks import RaggedArray, lengths_to_offsets, concat_ranges

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
FILTER_BYTES = 5
FILTERS = 32
HIDDEN_UNITS = 32

# This byte never occurs in valid UTF-8, so filters can detect the end of a short text.
_PADDING = 0xFF
_POSITIONS = CHUNK_BYTES - FILTER_BYTES + 1
_CHUNKS_IN_CACHE = 1024


class Chunks(NamedTuple):
    """Chunk boundaries within ``data``. The chunks of text i are at indices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, max_chunks: int | None = None) -> Self:
        """Split each text into enough evenly spaced chunks to cover it, capped at ``max_chunks`` per text."""
        max_start = np.maximum(texts.lengths - CHUNK_BYTES, 0)
        counts = np.clip(-(-max_start // CHUNK_STRIDE) + 1, 1, max_chunks)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        chunk_idx = concat_ranges(np.zeros_like(counts), counts)
        starts = texts.offsets[text_idx] + chunk_idx * max_start[
            text_idx
        ] // np.maximum(counts[text_idx] - 1, 1)
        data = np.concatenate([texts.values, np.zeros(CHUNK_BYTES, np.uint8)])
        return cls(
            data,
            starts,
            np.minimum(starts + CHUNK_BYTES, texts.offsets[text_idx + 1]),
            lengths_to_offsets(counts),
        )

    def padded(self, batch_slice: slice = slice(None)) -> np.ndarray:
        """Return one row per chunk, padded to ``CHUNK_BYTES`` bytes."""
        rows = np.lib.stride_tricks.sliding_window_view(self.data, CHUNK_BYTES)[
            self.starts[batch_slice]
        ]
        rows[
            np.arange(CHUNK_BYTES)
            >= (self.ends[batch_slice] - self.starts[batch_slice])[:, None]
        ] = _PADDING
        return rows


class ByteCnn(NamedTuple):
    """Model weights. ``filters[i, b]`` holds each filter's weight for byte b at window offset i."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> Self:
        """Initialize a model that predicts a probability of 0.5 for every text."""
        weights = (
            rng.normal(0, 0.1, (FILTER_BYTES, 256, FILTERS)),
            np.full(FILTERS, -0.5),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            np.full(HIDDEN_UNITS, 0.1),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Predict the probability of label 1 for each text. An empty text is scored as one chunk of padding."""
        chunks = Chunks.of(texts)
        logits = np.empty(len(chunks.starts))
        for start in range(0, len(logits), _CHUNKS_IN_CACHE):
            batch_slice = slice(start, start + _CHUNKS_IN_CACHE)
            logits[batch_slice] = self._head(
                self._pooled(chunks.padded(batch_slice)).astype(np.float64)
            )[1]
        return _sigmoid(
            np.add.reduceat(logits, chunks.offsets[:-1]) / np.diff(chunks.offsets)
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> Self:
        """Compute the mean log loss gradients. Each text needs the same number of consecutive rows in ``chunks``."""
        windows = np.lib.stride_tricks.sliding_window_view(chunks, FILTER_BYTES, axis=1)
        activations = self._responses(np.moveaxis(windows, 2, 0))
        max_idx = activations.argmax(axis=1)
        pooled = (
            np.take_along_axis(activations, max_idx[:, None], axis=1)[:, 0]
            + self.filter_bias
        )
        hidden, logits = self._head(pooled)

        errors = _sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        grad_logits = np.repeat(errors, len(chunks) // len(labels)) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_filters = np.zeros(self.filters.shape)
        argmax_windows = windows[np.arange(len(chunks))[:, None], max_idx]
        for offset in range(FILTER_BYTES):
            np.add.at(
                grad_filters[offset],
                (argmax_windows[..., offset], np.arange(FILTERS)),
                grad_pooled,
            )
        return type(self)(
            grad_filters,
            grad_pooled.sum(axis=0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, bytes_by_offset: np.ndarray) -> np.ndarray:
        activations = self.filters[0].take(bytes_by_offset[0], axis=0)
        for offset in range(1, FILTER_BYTES):
            activations += self.filters[offset].take(bytes_by_offset[offset], axis=0)
        return activations

    def _pooled(self, chunks: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(chunks.T, dtype=np.intp)
        max_activations = self._responses(columns)
        for position in range(1, _POSITIONS):
            np.maximum(
                max_activations,
                self._responses(columns[position:]),
                out=max_activations,
            )
        return max_activations + self.filter_bias

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return hidden, hidden @ self.output + self.output_bias


def fit(
    chunks: RaggedArray,
    labels: np.ndarray,
    *,
    steps: int = 400,
    batch_size: int = 32,
    chunks_per_text: int = 2,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> ByteCnn:
    """Train with Adam and linear learning rate decay. Row i of ``chunks`` holds the padded chunks for ``labels[i]``."""
    rng = np.random.default_rng(seed)
    model = ByteCnn.untrained(rng)
    if not len(labels):
        return model
    counts = chunks.lengths
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_idx = rng.integers(len(labels), size=batch_size)
        chunk_text_idx = np.repeat(text_idx, chunks_per_text)
        batch = chunks.values[
            chunks.offsets[chunk_text_idx] + rng.integers(counts[chunk_text_idx])
        ]
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            model,
            model.gradients(batch, labels[text_idx]),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
