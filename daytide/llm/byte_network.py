"""A small convolutional classifier for byte windows, implemented in NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_PAD_ID = 256
_WINDOWS_PER_BATCH = 64


class ByteCNN:
    """Byte-level CNN with embeddings, multi-width filters, max pooling per window, ReLU and softmax.

    All filters share one weight matrix sized for the widest filter, and a mask zeroes the unused
    weights of narrower ones. Convolving a batch of windows therefore takes one matrix multiplication.
    """

    def __init__(
        self,
        num_classes: int,
        window: int = 64,
        widths: Sequence[int] = (1, 2, 3, 4),
        filters_per_width: int = 12,
        embedding: int = 8,
        seed: int = 0,
    ) -> None:
        self.window = window
        self.reach = max(widths)
        self.seed = seed
        rng = np.random.default_rng(seed)
        filter_widths = np.repeat(widths, filters_per_width)
        self.mask = (
            np.arange(self.reach * embedding)[:, None] < filter_widths * embedding
        ).astype(np.float32)
        weights = {
            "embedding": rng.normal(size=(_PAD_ID + 1, embedding)) * 0.3,
            "filters": rng.normal(size=self.mask.shape)
            / np.sqrt(filter_widths * embedding)
            * self.mask,
            "filter_bias": np.zeros(len(filter_widths)),
            "output": rng.normal(size=(len(filter_widths), num_classes)) * 0.1,
            "output_bias": np.zeros(num_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def windows(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return one column per start offset: the window plus the filters' lookahead, padded from ``stops`` on."""
        positions = np.arange(self.window + self.reach - 1)[:, None] + starts
        return np.where(
            positions < stops, data.take(positions, mode="clip"), np.int16(_PAD_ID)
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        batches = (
            windows[:, i : i + _WINDOWS_PER_BATCH]
            for i in range(0, windows.shape[1], _WINDOWS_PER_BATCH)
        )
        return self._classify(
            np.concatenate([self._convolve(batch)[2].max(axis=0) for batch in batches])
        )[1]

    def fit(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        batch_size: int = 128,
    ) -> None:
        """Train with Adam on random windows. About a third are truncated to mimic the last window of a text."""
        rng = np.random.default_rng(self.seed)
        first_moment = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moment = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        for step in range(1, steps + 1):
            text_ids = rng.integers(len(labels), size=batch_size)
            num_valid_starts = np.maximum(
                offsets[text_ids + 1] - offsets[text_ids] - self.window // 2, 1
            )
            starts = offsets[text_ids] + rng.integers(num_valid_starts)
            lengths = np.where(
                rng.random(batch_size) < 1 / 3,
                rng.integers(4, self.window, batch_size),
                2 * self.window,
            )
            windows = self.windows(
                data, starts, np.minimum(starts + lengths, offsets[text_ids + 1])
            )
            learning_rate = (
                0.02
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(windows, labels[text_ids]).items():
                first_moment[name] += 0.1 * (gradient - first_moment[name])
                second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
                self.weights[name] -= (
                    learning_rate
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax."""
        ngrams, inputs, activations = self._convolve(windows)
        max_indices = activations.argmax(axis=0), np.arange(len(labels))[:, None]
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.weights["output"].T * (features > 0)
        grad_inputs = (grad_pooled[:, :, None] * self.weights["filters"].T).reshape(
            -1, self.weights["embedding"].shape[1]
        )
        byte_ids = ngrams[max_indices].ravel()
        return {
            "embedding": np.stack(
                [
                    np.bincount(byte_ids, column, _PAD_ID + 1)
                    for column in grad_inputs.T
                ],
                axis=1,
            ),
            "filters": np.einsum("wfk,wf->kf", inputs[max_indices], grad_pooled)
            * self.mask,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings and the filter activations, indexed by position and window."""
        ngrams = sliding_window_view(windows, self.reach, axis=0)
        inputs = (
            self.weights["embedding"]
            .take(ngrams, axis=0)
            .reshape(*ngrams.shape[:2], -1)
        )
        activations = inputs.reshape(-1, inputs.shape[2]) @ self.weights["filters"]
        return ngrams, inputs, activations.reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
