"""Similarity digests from statistically improbable features (after Roussev, 2010).

Each 32-byte window is ranked by how rare its entropy score is in the corpus. Windows that are the
rarest in enough neighbourhoods are selected as features and inserted, in order, into a chain of
Bloom filters. Similarity is the bit overlap between two texts' filters beyond that expected by
chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from basketmine.llm.tasks import (
    Batches,
    expand_ranges,
    apply_in_slices,
    map_texts,
    sizes_to_offsets,
    slice_text_batches,
    utf8,
)

_WINDOW = 32
# A feature must be the rarest in at least this many neighbourhoods of _WINDOW consecutive windows.
_POPULARITY = 8
_FILTER_BITS = 2048
_FILTER_FEATURES = 160
_BITS_PER_FEATURE = 5
# Entropy scores range from 0 (one repeated byte) to this value (all bytes distinct).
_TOP_GRADE = 1000
# Scores below this indicate separator lines and padding, which are rare but uninformative.
_WEAK_GRADE = 300
_NO_WINDOW = _TOP_GRADE + 1
# Number of windows ranked at a time, chosen so the working arrays fit in the CPU cache.
_STRIDE = 1 << 16
_PLACE_BITS = 17

# Fixed-point lookup tables for c * log2(c) and its increment at the c-th occurrence of a byte.
_SUMS = np.rint([0, *(c * np.log2(c) * 4096 for c in range(1, _WINDOW + 1))]).astype(
    np.int32
)
_GAINS = np.diff(_SUMS)


@dataclass(frozen=True)
class Digester:
    """Builds digests from the ``ranks`` of the entropy scores, rarest first.

    Digests are only comparable if they were built with the same ranks.
    """

    ranks: tuple[int, ...]

    @classmethod
    def fit(cls, docs: DataFrame) -> "Digester":
        """Rank entropy scores by their frequency over all windows of every ``text``. Higher entropy
        ranks first on ties, including when the input is empty."""

        def count_scores(batches: Batches) -> Batches:
            counts = np.zeros(_NO_WINDOW + 1, np.int64)
            for batch in slice_text_batches(batches, "text"):
                for _, scores in _iter_stride_entropy(
                    *_concat_with_padding(batch["text"])
                ):
                    counts += np.bincount(
                        scores[_WINDOW:-_WINDOW], minlength=len(counts)
                    )
            scores = np.flatnonzero(counts[:_NO_WINDOW])
            yield pa.record_batch({"grade": scores, "n": counts[scores]})

        partial_counts = docs.select(utf8("text").alias("text")).mapInArrow(
            count_scores, "grade long, n long"
        )
        counts = dict(partial_counts.groupBy("grade").sum("n").collect())
        order = sorted(
            range(_NO_WINDOW), key=lambda s: (s < _WEAK_GRADE, counts.get(s, 0), -s)
        )
        return cls(tuple(np.argsort(order).tolist()))

    def digest(self, text: Column | str) -> Column:
        """Return a binary digest of the full text, with about one 256-byte Bloom filter per 5 KB.

        The digest depends only on the text and the ranks. A text shorter than one window, including
        null or empty text, is treated as a single feature.
        """
        return map_texts(self._digests, "binary", text)

    def compare(self, text: Column | str, digest: Column | str) -> Column:
        """Return a struct of the text's digest and its :func:`likeness` to ``digest`` in one pass."""

        def compare_batch(texts: pa.Array, references: pa.Array) -> pa.Array:
            digests = apply_in_slices(self._digests, texts)
            return pa.StructArray.from_arrays(
                [digests, _overlap_scores(digests, references)], ["digest", "likeness"]
            )

        return arrow_udf(compare_batch, "digest binary, likeness double")(
            utf8(text), digest
        )

    def _digests(self, texts: pa.Array) -> pa.Array:
        data, offsets = _concat_with_padding(texts)
        ranks = np.array([*self.ranks, _NO_WINDOW], np.int32)
        strides = _iter_stride_entropy(data, offsets)
        positions = np.concatenate(
            [start + _select_features(ranks[scores]) for start, scores in strides]
        )
        owners = offsets.searchsorted(positions, "right") - 1
        hashes = np.zeros(len(positions), np.uint64)
        for column in sliding_window_view(data, _WINDOW)[positions].view("<u8").T:
            hashes = _mix64(hashes ^ column)
        unique_indices = np.sort(
            np.unique(hashes + owners.astype(np.uint64), return_index=True)[1]
        )
        return _build_bloom_chains(hashes[unique_indices], owners[unique_indices])


def _concat_with_padding(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes, padded at both ends, and their offsets.

    Short texts are padded to one window with a byte that never occurs in UTF-8.
    """
    padded = [text.ljust(_WINDOW, b"\xff") for text in texts.to_pylist()]
    data = b"".join([bytes(_WINDOW), *padded, bytes(2 * _WINDOW)])
    return np.frombuffer(data, np.uint8), _WINDOW + sizes_to_offsets(
        [len(text) for text in padded]
    )


def _iter_stride_entropy(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each stride's start offset and entropy scores, with _WINDOW extra windows on each side.

    Windows not fully contained in a single text get the sentinel score _NO_WINDOW.
    """
    out_of_bounds = np.zeros(len(data), bool)
    out_of_bounds[expand_ranges(offsets - _WINDOW + 1, offsets)] = True
    out_of_bounds[: offsets[0]] = out_of_bounds[offsets[-1] :] = True
    for start in range(0, offsets[-1] - _WINDOW, _STRIDE):
        scores = _entropy_scores(data[start : start + _STRIDE + 3 * _WINDOW - 1])
        scores[out_of_bounds[start : start + len(scores)]] = _NO_WINDOW
        yield start, scores


def _entropy_scores(data: np.ndarray) -> np.ndarray:
    """Compute a rolling entropy score, updated as each byte enters and leaves the window.

    Each update depends only on how often that byte occurs less than a window before it (on entry)
    or after it (on exit).
    """
    n_before, n_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, _WINDOW):
        matches = (data[lag:] == data[:-lag]).view(np.uint8)
        n_before[lag:] += matches
        n_after[:-lag] += matches
    deltas = _GAINS.take(n_before)
    deltas[_WINDOW:] -= _GAINS.take(n_after[:-_WINDOW])
    sums = deltas.cumsum(dtype=np.int32)[_WINDOW - 1 :]
    return _TOP_GRADE - sums * _TOP_GRADE // _SUMS[-1]


def _select_features(ranks: np.ndarray) -> np.ndarray:
    """Return the feature positions within a stride. Rank ties go to the earliest window."""
    minima = ranks << _PLACE_BITS | np.arange(len(ranks), dtype=np.int32)
    span = 1
    while span < _WINDOW:
        minima = np.minimum(minima[:-span], minima[span:])
        span = 2 * span
    # Neighbourhoods with the same minimum are consecutive, so run length gives the popularity.
    run_starts = np.flatnonzero(np.diff(minima, prepend=-1, append=-1))
    selected = minima[run_starts[:-1][np.diff(run_starts) >= _POPULARITY]]
    positions = selected[selected < _NO_WINDOW << _PLACE_BITS].astype(np.int64) % (
        1 << _PLACE_BITS
    )
    return positions[(positions >= _WINDOW) & (positions < len(ranks) - _WINDOW)]


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _build_bloom_chains(hashes: np.ndarray, owners: np.ndarray) -> pa.Array:
    """Insert each text's features into Bloom filters, starting a new filter when one is full."""
    n_features = np.bincount(owners)
    filter_offsets = sizes_to_offsets(-(-n_features // _FILTER_FEATURES))
    ordinals = np.arange(len(owners)) - sizes_to_offsets(n_features)[owners]
    filter_indices = filter_offsets[owners] + ordinals // _FILTER_FEATURES
    bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    for _ in range(_BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, _FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    chains = np.split(np.packbits(bits, axis=1), filter_offsets[1:-1])
    return pa.array([chain.tobytes() for chain in chains], pa.binary())


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two digests, from 0 (unrelated) to 1 (identical).

    Each filter is matched to the filter in the other chain with the largest bit overlap beyond
    chance. The score is the matched fraction of all set bits. It is symmetric, and null if either
    digest is null.
    """
    return arrow_udf(_overlap_scores, "double")(left, right)


def _overlap_scores(left: pa.Array, right: pa.Array) -> pa.Array:
    pairs = zip(left.to_pylist(), right.to_pylist())
    return pa.array(
        [_overlap_score(a, b) if a and b else None for a, b in pairs], pa.float64()
    )


def _overlap_score(*digests: bytes) -> float:
    if digests[0] == digests[1]:
        return 1.0
    shorter, longer = (
        np.frombuffer(digest, np.uint64).reshape(-1, _FILTER_BITS // 64)
        for digest in sorted(digests, key=lambda digest: (len(digest), digest))
    )
    popcounts = np.bitwise_count(longer).sum(axis=1)
    density = popcounts / _FILTER_BITS
    matched_shorter = 0.0
    matched_longer = np.zeros(len(longer))
    total_bits = popcounts.sum()
    for bloom in shorter:
        popcount = np.bitwise_count(bloom).sum()
        overlap = np.bitwise_count(bloom & longer).sum(axis=1)
        max_overlap = np.minimum(popcount, popcounts)
        expected = popcount * density
        # Treat overlap within four standard deviations of that of two random filters as noise.
        threshold = 1 + 4 * np.sqrt(
            expected * (1 - density) * (1 - popcount / _FILTER_BITS)
        )
        adjusted = (
            (overlap - expected > threshold)
            * max_overlap
            * (overlap - expected)
            / (max_overlap - expected)
        )
        matched_longer = np.maximum(matched_longer, adjusted)
        matched_shorter = matched_shorter + adjusted.max()
        total_bits = total_bits + popcount
    return min(1.0, (matched_shorter + matched_longer.sum()) / total_bits)
