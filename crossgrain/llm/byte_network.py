"""A convolutional network over windows of bytes: filters, max pooling and a softmax."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from crossgrain.llm.optimise import Adam

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16

# This byte never occurs in valid UTF-8, so it is safe for padding the last window.
_PAD = b"\xff"
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.03
# Smoothing term that prevents a single window from ruling out a class.
_MIN_VOTE = 1e-3
# Normalise case and whitespace, which carry no information about the language.
_NORMALISATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()


def split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised texts as padded rows of ``WINDOW_BYTES``, and each text's row count."""
    counts = [max(1, -(-len(text) // WINDOW_BYTES)) for text in texts]
    padded = (
        text.ljust(n * WINDOW_BYTES, _PAD)
        for text, n in zip(texts, counts, strict=True)
    )
    windows = np.frombuffer(b"".join(padded).translate(_NORMALISATION_TABLE), np.uint8)
    return windows.reshape(-1, WINDOW_BYTES), np.array(counts)


@dataclass
class ByteNetwork:
    """A byte-level convolutional classifier and its weights.

    Attributes:
        filters: per width, an array of shape (offset, byte value, filter). Bytes are one-hot
            encoded, so a convolution reduces to summing one row lookup per offset.
        weights: output layer weights of shape (pooled feature, class).
        bias: one value per class.
    """

    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[bytes],
        labels: Sequence[int],
        classes: int,
        steps: int,
        seed: int,
    ) -> "ByteNetwork":
        """Train a network by minimising cross-entropy on class-balanced samples of windows."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        filters = [
            init_weights(width, 256, FILTERS_PER_WIDTH) for width in FILTER_WIDTHS
        ]
        network = cls(
            filters,
            init_weights(len(filters) * FILTERS_PER_WIDTH, classes),
            init_weights(classes),
        )
        windows, counts = split_into_windows(texts)
        targets = np.repeat(labels, counts)
        sample_weights = 1 / np.bincount(targets)[targets]
        batches = rng.choice(
            len(windows),
            (steps, _BATCH_WINDOWS),
            p=sample_weights / sample_weights.sum(),
        )
        optimiser = Adam([*filters, network.weights, network.bias])
        for step, rows in enumerate(batches):
            # Truncate about half of the windows so that the network also learns very short texts.
            lengths = rng.integers(4, 2 * WINDOW_BYTES, (len(rows), 1))
            batch = np.where(np.arange(WINDOW_BYTES) < lengths, windows[rows], _PAD[0])
            learning_rate = _LEARNING_RATE * (1 - step / steps)
            optimiser.step(network.gradients(batch, targets[rows]), learning_rate)
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities of each window."""
        return _softmax(_max_pool(self._responses(windows)) @ self.weights + self.bias)

    def text_probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's class probabilities by combining its windows' log-probabilities.

        In log space, uninformative windows such as boilerplate do not count against the others.
        A text's windows are not independent, so the mean is scaled by the square root of their count.
        """
        windows, counts = split_into_windows(texts)
        batch_starts = range(0, len(windows), _BATCH_WINDOWS)
        window_probs = np.vstack(
            [self.probabilities(windows[i : i + _BATCH_WINDOWS]) for i in batch_starts]
        )
        fill_ratios = (
            np.maximum(1, (windows != _PAD[0]).sum(axis=1, keepdims=True))
            / WINDOW_BYTES
        )
        offsets = np.cumsum(counts) - counts
        lengths = np.add.reduceat(fill_ratios, offsets)
        mean_log_probs = (
            np.add.reduceat(np.log(window_probs + _MIN_VOTE) * fill_ratios, offsets)
            / lengths
        )
        return _softmax(mean_log_probs * np.sqrt(np.maximum(lengths, 1)))

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradients for each filter bank, the weights and the bias."""
        feature_maps = self._responses(windows)
        pooled = _max_pool(feature_maps)
        rows = np.arange(len(windows))
        logit_grad = _softmax(pooled @ self.weights + self.bias)
        logit_grad[rows, targets] -= 1
        logit_grad /= len(windows)
        pooled_grads = np.hsplit(
            (logit_grad @ self.weights.T) * (pooled > 0), len(self.filters)
        )

        filter_grads = []
        for bank, feature_map, pooled_grad in zip(
            self.filters, feature_maps, pooled_grads, strict=True
        ):
            bank_grad = np.zeros_like(bank)
            max_positions = feature_map.argmax(axis=0)
            for offset, offset_grad in enumerate(bank_grad):
                input_bytes = windows[rows[:, None], max_positions + offset]
                np.add.at(
                    offset_grad,
                    (input_bytes, np.arange(offset_grad.shape[1])),
                    pooled_grad.astype(offset_grad.dtype),
                )
            filter_grads.append(bank_grad)
        return [*filter_grads, pooled.T @ logit_grad, logit_grad.sum(axis=0)]

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map of shape (position, window, filter) per filter width."""
        inputs = np.ascontiguousarray(windows.T, dtype=np.intp)
        feature_maps = []
        for bank in self.filters:
            length = len(inputs) - len(bank) + 1
            feature_map = bank[0].take(inputs[:length], axis=0)
            for offset in range(1, len(bank)):
                feature_map += bank[offset].take(
                    inputs[offset : offset + length], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _max_pool(feature_maps: list[np.ndarray]) -> np.ndarray:
    pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
    return np.maximum(pooled, 0, dtype=np.float64)
