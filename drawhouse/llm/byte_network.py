"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. Every chunk passes through a byte embedding, a 1D
convolution, max pooling and a hidden layer. The hidden activations are averaged over all chunks to
produce a single probability.

The filters are too narrow to detect repeated words, so each byte has an extra input channel that
flags whether it ends a recently seen n-gram. The weights for this channel are learned along with
the rest.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 96
FILTER_BYTES = 5
# Chunks overlap so that every filter window is fully contained in at least one chunk.
_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
# This byte never occurs in UTF-8, so it can safely pad texts shorter than a chunk.
_PADDING = b"\xff"
_EMBEDDING, _FILTERS, _HIDDEN = 7, 32, 32
_CHANNELS = _EMBEDDING + 1
_ECHO_BYTES, _ECHO_REACH = 4, 20
# For each n-gram in a chunk except the first, row ``k`` indexes the one ``k`` bytes earlier.
_LOOKBACK_INDICES = np.maximum(
    np.arange(1, CHUNK_BYTES - _ECHO_BYTES + 1) - np.arange(_ECHO_REACH + 1)[:, None], 0
)
_CHUNKS_PER_BATCH = 64

_BATCH_TEXTS, _CHUNKS_PER_TEXT = 32, 6
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.05
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


def chunks_of(text: bytes) -> np.ndarray:
    """Split a text into overlapping chunks, one per row, aligning the last with the text's end."""
    data = np.frombuffer(text.ljust(CHUNK_BYTES, _PADDING), np.uint8)
    last = len(data) - CHUNK_BYTES
    return sliding_window_view(data, CHUNK_BYTES)[
        np.append(np.arange(0, last, _STRIDE), last)
    ]


def flag_repeated_ngrams(chunks: np.ndarray) -> np.ndarray:
    """Flag each byte that ends a 4-gram also seen up to 20 bytes earlier in the same chunk."""
    ngrams = sliding_window_view(chunks, _ECHO_BYTES, axis=1).view(np.uint32)[:, :, 0].T
    lagged = np.ascontiguousarray(ngrams).take(_LOOKBACK_INDICES, axis=0)
    is_repeated = np.zeros(chunks.shape, bool)
    is_repeated[:, _ECHO_BYTES:] = (lagged[1:] == lagged[0]).any(0).T
    return is_repeated


@dataclass(frozen=True, eq=False)
class ByteNetwork:
    """The network's weights (about 4,200 parameters). Pickle an instance to save the model."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int = 0
    ) -> "ByteNetwork":
        """Train on chunked texts with 0/1 labels, using Adam and cross-entropy loss.

        Each step samples a mini-batch of texts and a few chunks from each. The model initially
        predicts the smoothed positive rate, so with no training data every probability is 0.5.
        """
        rng = np.random.default_rng(seed)
        network = cls._untrained((labels.sum() + 1) / (len(labels) + 2), rng)
        if not len(texts):
            return network
        counts = np.array([len(chunks) for chunks in texts])
        chunks = np.concatenate(texts)
        starts = np.cumsum(counts) - counts
        params = list(vars(network).values())
        exp_avgs, exp_avg_sqs = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, steps + 1):
            text_idx = rng.integers(len(texts), size=(_BATCH_TEXTS, 1))
            chunk_idx = rng.integers(
                counts[text_idx], size=(_BATCH_TEXTS, _CHUNKS_PER_TEXT)
            )
            grads = network.gradients(
                chunks[starts[text_idx] + chunk_idx], labels[text_idx[:, 0]]
            )
            lr = _LEARNING_RATE * min(step / 20, 1 - (step - 1) / steps)
            for param, grad, exp_avg, exp_avg_sq in zip(
                params, grads, exp_avgs, exp_avg_sqs
            ):
                exp_avg += (1 - _MOMENTUM) * (grad - exp_avg)
                exp_avg_sq += (1 - _SQUARE_MOMENTUM) * (grad**2 - exp_avg_sq)
                denom = np.sqrt(exp_avg_sq / (1 - _SQUARE_MOMENTUM**step)) + 1e-6
                param -= lr * (
                    exp_avg / (1 - _MOMENTUM**step) / denom + _WEIGHT_DECAY * param
                )
        return network

    def probability(self, text: bytes) -> float:
        """Return the predicted probability of label 1, using the entire text."""
        chunks, total = chunks_of(text), 0.0
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            pooled = self._responses(
                self._windows(chunks[start : start + _CHUNKS_PER_BATCH])
            ).max(0)
            total += float((self._features(pooled) @ self.output).sum())
        return float(_sigmoid(total / len(chunks) + float(self.output_bias[0])))

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradient per weight array; ``chunks[i]`` is text ``i``."""
        n_texts, n_chunks, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        windows = self._windows(chunks)
        responses = self._responses(windows)
        max_idx = responses.argmax(0)
        chunk_idx = np.arange(len(chunks))[:, None]
        pooled = np.take_along_axis(responses, max_idx[None], 0)[0]
        features = self._features(pooled)
        mean_features = features.reshape(n_texts, n_chunks, -1).mean(1)

        d_logit = (
            _sigmoid(mean_features @ self.output + self.output_bias) - labels
        ) / n_texts
        d_hidden = np.outer(np.repeat(d_logit, n_chunks) / n_chunks, self.output) * (
            features > 0
        )
        d_pooled = d_hidden @ self.hidden.T
        # Max pooling propagates the gradient only to each filter's argmax window.
        d_embedded = (
            (d_pooled[:, :, None] * self.filters.T)
            .reshape(-1, _CHANNELS)
            .T[:_EMBEDDING]
        )
        argmax_bytes = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            chunk_idx, max_idx
        ].ravel()
        return [
            np.column_stack(
                [np.bincount(argmax_bytes, column, 256) for column in d_embedded]
            ),
            np.einsum("cf,cfw->wf", d_pooled, windows[max_idx, chunk_idx]),
            pooled.T @ d_hidden,
            d_hidden.sum(0),
            mean_features.T @ d_logit,
            d_logit.sum(keepdims=True),
        ]

    @classmethod
    def _untrained(cls, prior: float, rng: np.random.Generator) -> "ByteNetwork":
        fan_in = FILTER_BYTES * _CHANNELS
        params = (
            rng.normal(0, 0.5, (256, _EMBEDDING)),
            rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
            rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
            np.zeros(_HIDDEN),
            np.zeros(_HIDDEN),
            np.log([prior / (1 - prior)]),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return the input channels of each convolution window, indexed by position and chunk."""
        channels = np.hstack([self.embedding, np.zeros((256, 1), bool)]).take(
            chunks, axis=0
        )
        channels[:, :, _EMBEDDING] = flag_repeated_ngrams(chunks)
        channels = channels.reshape(len(chunks), -1)
        windows = sliding_window_view(channels, FILTER_BYTES * _CHANNELS, axis=1)[
            :, ::_CHANNELS
        ]
        return np.ascontiguousarray(windows.swapaxes(0, 1))

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        n_positions, n_chunks, width = windows.shape
        return (windows.reshape(-1, width) @ self.filters).reshape(
            n_positions, n_chunks, -1
        )

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def _sigmoid(logit):
    return np.exp(-np.logaddexp(0, -logit))
