"""A convolutional text classifier in NumPy (Kim, 2014) on hashed word embeddings.

A word vector is the sum of several embedding table rows: two for the word's hash, which limits the
impact of collisions, and one per stem, which shares weights with its inflections and compounds.
Filters of several widths are convolved over the full text, followed by global max pooling and a
logistic output layer.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketmine.llm.optimiser import Adam
from basketmine.llm.tasks import SLICE_BYTES, slice_by_size
from basketmine.llm.words import Characters, Words, hash_words

_ROW_BITS = 20
_STEM_LENGTHS = range(3, 8)
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Long texts are convolved in chunks of this many words.
_STRIDE = 4096
_BATCH_TEXTS = 16
_MAX_GRADIENT_NORM = 0.3
_STANDARD_ERRORS = 5
# Maximum count that one text can contribute to an embedding row during initialisation.
_REPEATS = 8


class HashedText(NamedTuple):
    """A text whose word ``i`` maps to embedding rows ``rows[:, codes[i]]``. Code 0 is padding."""

    rows: np.ndarray
    codes: np.ndarray


def hash_texts(texts: pa.Array) -> list[HashedText]:
    """Hash each text's lowercased alphanumeric words. Texts in the same slice share ``rows``."""
    slices = slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
    return [text for text_slice in slices for text in _hash_slice(texts[text_slice])]


def _hash_slice(texts: pa.Array) -> list[HashedText]:
    codes, starts, is_boundary = Characters.of(texts)
    code_points = np.arange(codes.max(initial=0) + 1, dtype="<u4")
    is_alnum = np.strings.isalnum(code_points.view("<U1"))[codes]
    is_boundary[1:] |= is_alnum[1:] != is_alnum[:-1]
    words = Words.cut(texts, starts[is_boundary], keep=is_alnum[is_boundary])
    lowercased = pc.utf8_lower(words.distinct.cast(pa.string()))
    word_hashes = hash_words(lowercased)
    hashes = [word_hashes, word_hashes >> _ROW_BITS, *_hash_stems(lowercased)]
    rows = np.pad(
        (np.stack(hashes) % (1 << _ROW_BITS)).astype(np.int32), [(0, 0), (1, 0)]
    )
    return [HashedText(rows, words.codes[a:b] + 1) for a, b in pairwise(words.offsets)]


def _hash_stems(words: pa.Array) -> Iterator[np.ndarray]:
    """Yield the words' embedding rows for each stem length, hashing one character at a time."""
    codes, _, is_word_start = Characters.of(words)
    offsets = np.append(np.flatnonzero(is_word_start), len(codes))
    hashes = np.zeros(len(words), np.uint64)
    for position in range(max(_STEM_LENGTHS)):
        idx = offsets[:-1] + position
        hashes = (
            hashes ^ hashes >> 32 ^ codes.take(idx, mode="clip") * (idx < offsets[1:])
        ) * _GOLDEN_RATIO_64
        if position + 1 in _STEM_LENGTHS:
            yield hashes >> 64 - _ROW_BITS


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0.0, -np.asarray(logits, np.float64)))


class ConvNet:
    """Text CNN with 2**20 embeddings of size ``dimensions`` and ``n_filters`` filters per width."""

    def __init__(
        self,
        widths: Sequence[int] = (1, 2, 3),
        n_filters: int = 16,
        dimensions: int = 8,
        seed: int = 0,
    ):
        self._random = np.random.default_rng(seed)
        self._width = max(widths)
        self.embeddings = np.zeros((1 << _ROW_BITS, dimensions), np.float32)
        # All filters share one matrix; positions beyond a filter's width are masked out.
        word_positions = np.arange(self._width * dimensions) // dimensions
        self._mask = word_positions < np.repeat(widths, n_filters)[:, None]
        self.filters = (
            self._random.normal(0, 0.3, self._mask.shape) * self._mask
        ).astype("f4")
        self.biases = np.zeros(len(self.filters), np.float32)
        self.output = np.zeros(len(self.filters) + 1, np.float32)

    def logits(self, texts: Sequence[HashedText]) -> np.ndarray:
        """Return the positive-class logit for each text. Shared words are embedded only once."""
        scores = []
        for _, (first, *rest) in groupby(texts, lambda text: id(text.rows)):
            vectors = self._embed(first.rows)
            for text in (first, *rest):
                chunks = (vectors.take(codes, axis=0) for codes in self._strides(text))
                pooled = np.max(
                    [self._responses(chunk).max(axis=1) for chunk in chunks], axis=0
                )
                scores.append(self._features(pooled) @ self.output)
        return np.array(scores, np.float64)

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        return self.embeddings.take(rows, axis=0).sum(axis=0)

    def _strides(self, text: HashedText) -> Iterator[np.ndarray]:
        """Yield a text's padded word codes in chunks that overlap so every window is covered."""
        padding = np.zeros(self._width, np.int64)
        padded = np.concatenate([padding, text.codes, padding])
        for start in range(0, len(padded) - self._width + 1, _STRIDE):
            yield padded[start : start + _STRIDE + self._width - 1]

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Convolve the filters over word vectors, returning a (filters, windows) array."""
        n_windows = len(vectors) - self._width + 1
        return self.filters @ np.vstack(
            [vectors[n : n + n_windows].T for n in range(self._width)]
        )

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.append(np.maximum(pooled + self.biases, 0), 1)

    def _strongest(self, text: HashedText) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled response and the word codes in its argmax window."""
        filter_indices = np.arange(len(self.filters))
        maxima = []
        windows = []
        for codes in self._strides(text):
            responses = self._responses(self._embed(text.rows.take(codes, axis=1)))
            positions = responses.argmax(axis=1)
            maxima.append(responses[filter_indices, positions])
            windows.append(codes[positions[:, None] + np.arange(self._width)])
        return (
            np.max(maxima, axis=0),
            np.array(windows)[np.argmax(maxima, axis=0), filter_indices],
        )

    def fit(
        self,
        texts: Sequence[HashedText],
        labels: np.ndarray,
        epochs: int = 5,
        min_steps: int = 400,
    ) -> "ConvNet":
        """Minimise logistic loss, using Adam for the filters and output and SGD for embeddings."""
        self._start_from_counts(texts, labels)
        epochs = max(epochs, min_steps * _BATCH_TEXTS // len(texts))
        order = np.concatenate(
            [self._random.permutation(len(texts)) for _ in range(epochs)]
        )
        batches = list(batched(order, _BATCH_TEXTS))
        optimiser = Adam([self.filters, self.biases, self.output])
        for batch, lr_scale in zip(
            batches, np.linspace(1, 0, len(batches), endpoint=False)
        ):
            gradients = [
                self._backward(texts[i], labels[i], 0.1 * lr_scale) for i in batch
            ]
            optimiser.step(
                [sum(param_grads) for param_grads in zip(*gradients)], 0.01 * lr_scale
            )
        return self

    def _start_from_counts(
        self, texts: Sequence[HashedText], labels: np.ndarray
    ) -> None:
        """Initialise each embedding from a conservative positive-class log-count ratio.

        Max pooling only passes gradients to the highest-scoring words. With random initialisation,
        a predictive word would rarely score highest among thousands, and the network would overfit.
        """
        counts = np.zeros((2, len(self.embeddings)))
        for text, label in zip(texts, labels):
            rows, row_counts = np.unique(text.rows[:, text.codes], return_counts=True)
            counts[label, rows] += np.minimum(row_counts, _REPEATS)
        priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
        negative, positive = np.log1p(counts / priors)
        error_margin = _STANDARD_ERRORS / np.sqrt(counts[1] + priors[1])
        self.embeddings[1:, 0] = (
            0.3 * np.maximum(positive - negative - error_margin, 0)[1:]
        )
        self.output[:-1] = 0.05

    def _backward(self, text: HashedText, label: int, lr: float) -> list[np.ndarray]:
        """Update the embeddings for one text and return the gradients of the other weights."""
        pooled, codes = self._strongest(text)
        vectors = self._embed(text.rows[:, codes]).reshape(self.filters.shape)
        features = self._features(pooled)
        error = _sigmoid(features @ self.output) - label
        pooled_grads = error * self.output[:-1] * (features[:-1] > 0)
        if abs(error) > 1e-3:
            word_grads = (pooled_grads[:, None] * self.filters).reshape(codes.size, -1)
            self._move(text, codes.ravel(), word_grads, lr)
        return [
            pooled_grads[:, None] * vectors * self._mask,
            pooled_grads,
            error * features,
        ]

    def _move(
        self, text: HashedText, codes: np.ndarray, word_grads: np.ndarray, lr: float
    ) -> None:
        """Apply an SGD step, clipping gradients so no single text dominates a word's embedding."""
        unique_codes = np.unique(codes)
        grads = (unique_codes[:, None] == codes) @ word_grads
        grads /= np.maximum(
            np.linalg.norm(grads, axis=1, keepdims=True) / _MAX_GRADIENT_NORM, 1
        )
        for rows in text.rows[:, unique_codes]:
            self.embeddings[rows] -= lr * grads
        # Row 0 is reserved for padding.
        self.embeddings[0] = 0
