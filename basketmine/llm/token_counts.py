"""Exact token counts in a single pass over the texts, without shuffling pre-tokens.

A text's token count is the sum over its pre-tokens. Counts for frequent pre-tokens come from a
broadcast hash table. The rest are encoded on demand and cached on each worker.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, octet_length

from basketmine.llm.tasks import (
    Batches,
    map_texts,
    sizes_to_offsets,
    share,
    slice_text_batches,
    utf8,
)
from basketmine.llm.vocabularies import (
    ByteVocabulary,
    SentencePieceVocabulary,
    load_vocabulary,
)
from basketmine.llm.words import WordTable, merge_word_counts

# Longer pre-tokens are re-encoded each time, to bound the memory used by the table and cache.
_MAX_CACHED_LENGTH = 64


class TokenCounter:
    """Counts tokens to match the original tokenizer library, excluding BOS and EOS tokens."""

    def __init__(
        self,
        vocabulary: ByteVocabulary | SentencePieceVocabulary,
        frequent_words: pa.Array,
        cache_words: int = 400_000,
    ):
        self._vocabulary = vocabulary
        self._table = WordTable(frequent_words)
        encoded = vocabulary.encode(frequent_words.to_pylist())
        # The trailing 0 is a sentinel for lookup misses, which have index -1.
        self._lengths = np.array([*map(len, encoded), 0], np.uint8)
        self._cache, self._cache_words = {}, cache_words

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        path: str,
        table_words: int = 250_000,
        sample_bytes: int = 16 << 20,
    ) -> "TokenCounter":
        """Build a counter for the tokenizer file at ``path``, tuned to the ``text`` of ``docs``.

        The lookup table holds the ``table_words`` most frequent pre-tokens in a sample of about
        ``sample_bytes``, using at most 85 bytes each. Both parameters affect speed, never counts.
        """
        vocabulary = load_vocabulary(path)
        vocabulary_bc = share(vocabulary)

        def count_words(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches, "text"):
                counts = vocabulary_bc.value.split(batch["text"]).counts()
                is_cacheable = pc.less_equal(
                    pc.binary_length(counts["word"]), _MAX_CACHED_LENGTH
                )
                yield from counts.filter(is_cacheable).to_batches()

        texts = docs.select("text").filter(octet_length("text") <= sample_bytes)
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
        sample = texts.sample(min(1.0, sample_bytes / total_bytes), seed=0)
        counts = sample.select(utf8("text").alias("text")).mapInArrow(
            count_words, "word binary, n bigint"
        )
        ranked = merge_word_counts([counts.toArrow()]).sort_by([("n", "descending")])
        return cls(
            vocabulary, pa.array(ranked["word"][:table_words].to_pylist(), pa.binary())
        )

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in the full text, or 0 if it is null or empty.

        Strings that look like special tokens are treated as ordinary text.
        """
        counter_bc = share(self)
        return map_texts(lambda texts: counter_bc.value._count(texts), "bigint", text)

    def _count(self, texts: pa.Array) -> pa.Array:
        words = self._vocabulary.split(texts)
        indices = self._table.find(words.distinct)
        lengths = self._lengths[indices].astype(np.int64)
        lengths[indices < 0] = self._cached_lengths(words.distinct.filter(indices < 0))
        return pa.array(np.diff(sizes_to_offsets(lengths[words.codes])[words.offsets]))

    def _cached_lengths(self, table_misses: pa.Array) -> list[int]:
        words = table_misses.to_numpy(zero_copy_only=False)
        cache = self._cache
        if len(cache) > self._cache_words:
            cache.clear()
        cache_misses = [word for word in words if word not in cache]
        cache.update(zip(cache_misses, map(len, self._vocabulary.encode(cache_misses))))
        return [
            cache[word] if len(word) <= _MAX_CACHED_LENGTH else cache.pop(word)
            for word in words
        ]


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, using the tokenizer at ``path``.

    Rows with null or duplicate IDs are counted normally. Empty input gives empty output.
    """
    return docs.select(
        "doc_id",
        length(utf8("text")).cast("bigint").alias("n_bytes"),
        TokenCounter.fit(docs, path).count("text").alias("n_tokens"),
    )
