"""A small convolutional text classifier in NumPy (Kim, EMNLP 2014).

A word vector is the sum of the hashed embeddings of the word and its prefixes, so no vocabulary is
needed and inflected forms share parameters. Convolutional filters of several widths are applied to
the vectors, followed by global max pooling and a logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pulselake.llm import stretches
from pulselake.llm.hashing import (
    RollingHash,
    code_points,
    find_runs,
    count_runs_per_text,
)
from pulselake.llm.letters import is_word_char

_PADDING = 0
# Slope of the leaky ReLU for negative inputs.
_LEAKY_RELU_SLOPE = np.float32(0.1)


@dataclass(frozen=True)
class CnnConfig:
    """Architecture and training hyperparameters. The model takes 4 * `buckets` * `dimensions` bytes."""

    buckets: int = 2**20
    dimensions: int = 8
    stem_lengths: tuple[int, ...] = (3, 4, 6)
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.1
    word_dropout: float = 0.1
    smoothing: float = 3.0
    seed: int = 0


class TextCnn:
    """A binary CNN text classifier. An unfitted model predicts probability 0 for every text."""

    def __init__(self, config: CnnConfig = CnnConfig()):
        self.settings = config
        self._span = max(config.widths)
        widths = np.repeat(config.widths, config.filters_per_width)
        # All filters are rows of one matrix; narrower filters are zero-padded to the maximum width.
        self._reach = (
            np.arange(self._span * config.dimensions)
            < widths[:, None] * config.dimensions
        )
        self.embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
        self.filters = np.zeros(self._reach.shape, np.float32)
        self.filter_bias, self.weights = np.zeros((2, len(widths)), np.float32)
        self.bias = np.array([-np.inf], np.float32)

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return the positive-class probability of each text. Texts are not truncated."""
        features, starts = self._features(texts)
        pooled = np.full((len(texts), len(self.filters)), -np.inf, np.float32)
        for chunk in stretches.iter_overlapping_slices(
            features.shape[1], self._span - 1
        ):
            feature_maps = (
                self.filters @ self._windows(self._vectors(features[:, chunk])).T
            )
            offsets = starts - chunk.start
            text_slice = slice(
                np.searchsorted(offsets, 0, "right") - 1,
                np.searchsorted(offsets, feature_maps.shape[1]),
            )
            chunk_max = np.maximum.reduceat(
                feature_maps, offsets[text_slice].clip(0), axis=1
            ).T
            pooled[text_slice] = np.maximum(pooled[text_slice], chunk_max)
        return self._output(pooled)[1]

    def fit(
        self, texts: Sequence[str], labels: Sequence[int], prior_odds: float = 1.0
    ) -> "TextCnn":
        """Train on class-balanced batches, then adjust the bias for the positive class's `prior_odds`.

        If the training data has only one class, the model always predicts that class.
        """
        config, labels = self.settings, np.asarray(labels)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            self.bias[:] = np.inf if labels.any() else -np.inf
            return self

        rng = np.random.default_rng(config.seed)
        leave_one_out_deltas = self._initialise(
            [[texts[index] for index in indices] for indices in class_indices], rng
        )
        optimiser = _Adam(
            [self.filters, self.filter_bias, self.weights, self.bias],
            config.learning_rate,
        )
        for _ in range(config.steps):
            batch = np.concatenate(
                [
                    rng.choice(indices, config.batch_size // 2)
                    for indices in class_indices
                ]
            )
            features, starts = self._features([texts[index] for index in batch])
            stops = np.append(starts[1:], features.shape[1])
            vectors = self._vectors(features)
            vectors[:, 0] -= leave_one_out_deltas[
                np.repeat(labels[batch], stops - starts), features
            ].sum(axis=0)
            dropout_mask = rng.random(len(vectors)) < config.word_dropout
            features[:, dropout_mask], vectors[dropout_mask] = _PADDING, 0
            optimiser.step(
                self._backpropagate(
                    features, self._windows(vectors), stops, labels[batch]
                )
            )
        self.bias += np.log(prior_odds)
        return self

    def _features(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash bucket matrix (one column per word, padded around each text) and each text's start column."""
        texts = [text.lower() for text in texts]
        hashed_chunks = [
            self._words(*chunk)
            for chunk in stretches.chunk_at_whitespace(" ".join(texts))
        ]
        word_counts = sum(
            count_runs_per_text(starts, texts) for starts, _ in hashed_chunks
        )
        shape = (
            1 + len(self.settings.stem_lengths),
            word_counts.sum() + self._span * (len(texts) + 1),
        )
        features = np.full(shape, _PADDING, np.int32)
        word_offset = 0
        for starts, buckets in hashed_chunks:
            padding_blocks = np.repeat(
                np.arange(len(texts)) + 1, count_runs_per_text(starts, texts)
            )
            features[
                :, word_offset + np.arange(len(starts)) + self._span * padding_blocks
            ] = buckets
            word_offset += len(starts)
        return features, np.cumsum(word_counts + self._span) - (
            word_counts + self._span
        )

    def _words(self, offset: int, chunk: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset of each word in a chunk, and the hash buckets of the word and its stems."""
        codepoints = code_points(chunk)
        starts, stops = find_runs(is_word_char(codepoints))
        hashes = RollingHash(codepoints)
        ends = [
            stops,
            *[
                np.minimum(stops, starts + length)
                for length in self.settings.stem_lengths
            ],
        ]
        buckets = [
            1 + (hashes.spans(starts, end) >> row) % (self.settings.buckets - 1)
            for row, end in enumerate(ends)
        ]
        return offset + starts, np.array(buckets, np.int32)

    def _vectors(self, features: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(buckets, axis=0) for buckets in features)

    def _windows(self, vectors: np.ndarray) -> np.ndarray:
        """Return sliding windows of concatenated word vectors, sized to the widest filter."""
        return sliding_window_view(vectors.ravel(), self.filters.shape[1])[
            :: self.settings.dimensions
        ].copy()

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = pooled + self.filter_bias
        hidden = np.maximum(hidden, _LEAKY_RELU_SLOPE * hidden)
        logits = (hidden * self.weights).sum(axis=1, dtype=np.float64) + self.bias
        return hidden, (1 + np.tanh(logits / 2)) / 2

    def _initialise(
        self, texts_by_class: list[list[str]], rng: np.random.Generator
    ) -> np.ndarray:
        """Initialise embedding dimension 0 to each bucket's log-count ratio, and weight every filter towards it.

        Max pooling propagates gradients to only one window per filter. With random initialisation, that window
        rarely holds the one discriminative word in a long text. Returns a single text's contribution to the ratio,
        by label and bucket. Training subtracts it (leave-one-out) to prevent label leakage through rare words.
        """
        config = self.settings
        class_sizes = [len(texts) for texts in texts_by_class]
        neg_counts, pos_counts = doc_freqs = np.zeros((2, config.buckets), np.int32)
        for counts, texts in zip(doc_freqs, texts_by_class):
            for text in texts:
                # Fancy indexing increments each bucket once, even if it occurs several times in the text.
                counts[self._features([text])[0]] += 1
        doc_freqs[:, _PADDING] = 0
        seen_buckets = np.flatnonzero(neg_counts + pos_counts)
        neg_counts = neg_counts[seen_buckets]
        pos_counts = pos_counts[seen_buckets]
        smoothing = config.smoothing / min(class_sizes)

        def log_count_ratio(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
            odds = (positives.clip(0) / class_sizes[1] + smoothing) / (
                negatives.clip(0) / class_sizes[0] + smoothing
            )
            return np.log(odds).clip(0) / (1 + len(config.stem_lengths))

        self.embeddings[seen_buckets] = rng.normal(
            0, 0.02, (len(seen_buckets), config.dimensions)
        )
        self.embeddings[seen_buckets, 0] = log_count_ratio(neg_counts, pos_counts)
        self.filters[:] = rng.normal(0, 0.1, self.filters.shape) * self._reach
        self.filters[:, 0] += 1
        self.weights[:] = 1 / len(self.weights)
        self.bias[:] = -1
        leave_one_out_deltas = np.zeros((2, config.buckets), np.float32)
        leave_one_out_deltas[:, seen_buckets] = log_count_ratio(
            neg_counts, pos_counts
        ) - [
            log_count_ratio(neg_counts - 1, pos_counts),
            log_count_ratio(neg_counts, pos_counts - 1),
        ]
        return leave_one_out_deltas

    def _backpropagate(
        self,
        features: np.ndarray,
        windows: np.ndarray,
        stops: np.ndarray,
        labels: np.ndarray,
    ) -> list[np.ndarray]:
        """Backpropagate cross-entropy loss, update the argmax windows' embeddings, and return the other gradients."""
        feature_maps = self.filters @ windows.T
        starts = [0, *stops[:-1]]
        max_indices = np.array(
            [
                start + feature_maps[:, start:stop].argmax(axis=1)
                for start, stop in zip(starts, stops)
            ]
        )
        hidden, probabilities = self._output(
            feature_maps[np.arange(len(feature_maps)), max_indices]
        )

        grad_logits = ((probabilities - labels) / len(labels)).astype(np.float32)
        grad_pooled = (
            grad_logits[:, None]
            * self.weights
            * np.where(hidden > 0, 1, _LEAKY_RELU_SLOPE)
        )
        grad_vectors = (grad_pooled[:, :, None] * self.filters).reshape(
            -1, self.settings.dimensions
        )
        for buckets in features[
            :, (max_indices[:, :, None] + np.arange(self._span)).ravel()
        ]:
            np.subtract.at(
                self.embeddings, buckets, self.settings.embedding_rate * grad_vectors
            )
        self.embeddings[_PADDING] = 0
        grad_filters = (
            np.einsum("tf,tfw->fw", grad_pooled, windows[max_indices]) * self._reach
        )
        return [
            grad_filters,
            grad_pooled.sum(axis=0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        ]


class _Adam:
    """The Adam optimiser (Kingma and Ba, ICLR 2015) with the default decay rates. Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray], learning_rate: float):
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate, self._steps = learning_rate, 0

    def step(self, gradients: list[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
