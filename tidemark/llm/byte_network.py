"""A small byte-level convolutional network implemented in NumPy.

Each text is split into overlapping chunks. Every chunk goes through a convolution, max pooling and a hidden layer to
produce a logit. The mean logit over all chunks determines the text's probability.

The filters are too narrow to detect repeated phrases, so a byte that continues a repeat of a recent byte sequence is
replaced with a dedicated symbol before the convolution.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidemark.llm.documents import places_within

CHUNK_BYTES, CHUNK_STRIDE = 96, 80
FILTER_BYTES, N_FILTERS, N_HIDDEN = 4, 32, 32

# Two special symbols follow the 256 byte values: one pads texts shorter than a chunk, the other marks copied bytes.
PADDING, COPIED, N_SYMBOLS = 256, 257, 258
# A byte counts as copied if the COPY_BYTES window ending at it also occurs up to COPY_REACH bytes earlier in its chunk.
COPY_BYTES, COPY_REACH = 8, 32

_N_POSITIONS = CHUNK_BYTES - FILTER_BYTES + 1
_CHUNKS_PER_BATCH = 1024
_TEXTS_PER_CLASS, _CHUNKS_PER_TEXT = 24, 2
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.05
_SATURATION_LOGIT = 20.0


@dataclass(frozen=True)
class _TextBuffer:
    """Texts stored as slices of one contiguous byte array."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TextBuffer:
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data if offsets[-1] else b"\0", np.uint8),
            offsets[:-1],
            np.diff(offsets),
        )

    def last_offsets(self, text_ids: np.ndarray | slice) -> np.ndarray:
        return np.maximum(0, self.lengths[text_ids] - CHUNK_BYTES)

    def chunks(self, text_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the symbols of the chunk at each (text, offset) pair, one chunk per column."""
        positions = offsets + np.arange(CHUNK_BYTES)[:, None]
        symbols = self.data.take(self.starts[text_ids] + positions, mode="clip").astype(
            np.int64
        )
        windows = symbols[COPY_BYTES - 1 :].copy()
        for lag in range(1, COPY_BYTES):
            windows |= symbols[COPY_BYTES - 1 - lag : -lag] << 8 * lag
        is_copied = np.zeros(windows.shape, bool)
        for lag in range(1, COPY_REACH + 1):
            is_copied[lag:] |= windows[lag:] == windows[:-lag]
        symbols[COPY_BYTES - 1 :][is_copied] = COPIED
        symbols[positions >= self.lengths[text_ids]] = PADDING
        return symbols


@dataclass(frozen=True)
class ByteNetwork:
    """The network weights. ``filters`` is indexed by kernel position, symbol and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, n_steps: int, seed: int
    ) -> ByteNetwork:
        """Train on boolean ``labels`` with AdamW, using chunks sampled at random offsets in the texts.

        If only one class is present, the network always predicts it. With no labels, it always predicts true.
        """
        rng = np.random.default_rng(seed)
        network = cls(
            rng.normal(0, 0.1, (FILTER_BYTES, N_SYMBOLS, N_FILTERS)).astype(np.float32),
            rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
            np.zeros(N_HIDDEN),
            np.zeros(N_HIDDEN),
            np.zeros(1),
        )
        if labels.all() or not labels.any():
            network.output_bias[0] = (
                _SATURATION_LOGIT if labels.all() else -_SATURATION_LOGIT
            )
            return network
        network._descend(_TextBuffer.of(texts), labels, n_steps, rng)
        # Training batches are class-balanced, so add the prior log-odds to the bias.
        network.output_bias[0] += np.log(labels.sum() / (~labels).sum())
        return network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each non-null text. The chunks cover every byte."""
        buffer = _TextBuffer.of(texts)
        last_offsets = buffer.last_offsets(slice(None))
        n_chunks = 1 - (-last_offsets // CHUNK_STRIDE)
        text_ids = np.repeat(np.arange(len(texts)), n_chunks)
        offsets = np.minimum(
            CHUNK_STRIDE * places_within(n_chunks), last_offsets[text_ids]
        )

        logits = np.empty(len(text_ids))
        for start in range(0, len(text_ids), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            symbols = buffer.chunks(text_ids[batch], offsets[batch])
            # Pool one position at a time to keep the filter responses in the CPU cache.
            pooled = self._responses(symbols[:FILTER_BYTES])[0]
            for position in range(1, _N_POSITIONS):
                np.maximum(
                    pooled,
                    self._responses(symbols[position : position + FILTER_BYTES])[0],
                    out=pooled,
                )
            logits[batch] = self._activations(pooled) @ self.output
        return _sigmoid(
            np.bincount(text_ids, logits, len(texts)) / n_chunks + self.output_bias
        )

    def _responses(self, symbols: np.ndarray) -> np.ndarray:
        """Return the convolution by position, chunk and filter. For one-hot inputs it is a sum of weight lookups."""
        n_positions = len(symbols) - FILTER_BYTES + 1
        responses = self.filters[0].take(symbols[:n_positions], axis=0)
        for shift in range(1, FILTER_BYTES):
            responses += self.filters[shift].take(
                symbols[shift : shift + n_positions], axis=0
            )
        return responses

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(0, pooled @ self.hidden + self.hidden_bias)

    def _descend(
        self,
        texts: _TextBuffer,
        labels: np.ndarray,
        n_steps: int,
        rng: np.random.Generator,
    ) -> None:
        class_indices = [np.flatnonzero(labels), np.flatnonzero(~labels)]
        weights = list(vars(self).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch = np.concatenate(
                [rng.choice(indices, _TEXTS_PER_CLASS) for indices in class_indices]
            )
            text_ids = np.repeat(batch, _CHUNKS_PER_TEXT)
            symbols = texts.chunks(
                text_ids, rng.integers(0, texts.last_offsets(text_ids), endpoint=True)
            )
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / n_steps))
            for weight, grad, m, v in zip(
                weights,
                self._gradients(symbols, labels[batch]),
                first_moments,
                second_moments,
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                weight -= learning_rate * (update + _WEIGHT_DECAY * weight)

    def _gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients in field order. Each label has the same number of consecutive chunks."""
        n_chunks = symbols.shape[1]
        responses = self._responses(symbols)
        pooled = responses.max(axis=0)
        max_positions = responses.argmax(axis=0)
        activations = self._activations(pooled)
        logits = (activations @ self.output).reshape(len(labels), -1).mean(
            axis=1
        ) + self.output_bias

        d_output = (
            np.repeat(_sigmoid(logits) - labels, n_chunks // len(labels)) / n_chunks
        )
        d_hidden = np.outer(d_output, self.output) * (activations > 0)
        d_pooled = (d_hidden @ self.hidden.T).astype(self.filters.dtype)
        d_filters = np.zeros_like(self.filters)
        for shift in range(FILTER_BYTES):
            symbols_at_max = symbols[
                max_positions + shift, np.arange(n_chunks)[:, None]
            ]
            np.add.at(
                d_filters[shift], (symbols_at_max, np.arange(N_FILTERS)), d_pooled
            )
        return [
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_output @ activations,
            d_output.sum(),
        ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
