"""Vectorized word splitting and lookup for text batches, avoiding a Python object per word."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls, texts: pa.Array, starts: np.ndarray, keep: np.ndarray | None = None
    ) -> "Words":
        """Split texts at byte offsets ``starts``, which must include each non-empty text's start."""
        data, offsets = flatten_texts(texts)
        bounds = np.append(starts, len(data)).astype(np.int32)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        if keep is not None:
            words, starts = words.filter(keep), starts[keep]
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), starts.searchsorted(offsets)
        )

    def counts(self) -> pa.Table:
        """Return each distinct ``word`` with its count ``n``."""
        n = np.bincount(self.codes, minlength=len(self.distinct))
        return pa.table({"word": self.distinct, "n": n})


class Characters(NamedTuple):
    """Per-character code points, byte offsets and start-of-text flags for a batch of texts."""

    codes: np.ndarray
    starts: np.ndarray
    opens_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        data, offsets = flatten_texts(texts)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[starts.searchsorted(offsets)] = True
        return cls(code_points, starts, is_text_start[:-1])


def merge_word_counts(counts: Iterable[pa.Table]) -> pa.Table:
    """Merge one or more word count tables, summing ``n`` by ``word``."""
    sums = (
        pa.concat_tables(counts)
        .group_by("word", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return sums.rename_columns({"n_sum": "n"})


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    values = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(words))


class WordTable:
    """An array-backed hash table of distinct words, with at most 20 bytes of overhead per word.

    Uses open addressing with linear probing and compares whole words, so lookups are exact.
    """

    def __init__(self, words: pa.Array):
        self.words = words
        self._slots = np.full(2 << len(words).bit_length(), -1, np.int32)
        pending = np.arange(len(words))
        slot = self._home(words)
        while len(pending):
            is_empty = self._slots[slot] < 0
            self._slots[slot[is_empty]] = pending[is_empty]
            collided = self._slots[slot] != pending
            pending = pending[collided]
            slot = (slot[collided] + 1) % len(self._slots)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the index of each word in the table, or -1 if it is not found."""
        indices = np.full(len(words), -1, np.int32)
        pending = np.arange(len(words))
        slot = self._home(words)
        while len(pending):
            is_occupied = self._slots[slot] >= 0
            pending = pending[is_occupied]
            slot = slot[is_occupied]
            is_match = np.asarray(
                pc.equal(words.take(pending), self.words.take(self._slots[slot]))
            )
            indices[pending[is_match]] = self._slots[slot[is_match]]
            pending = pending[~is_match]
            slot = (slot[~is_match] + 1) % len(self._slots)
        return indices

    def _home(self, words: pa.Array) -> np.ndarray:
        return (hash_words(words) % np.uint64(len(self._slots))).astype(np.int64)
