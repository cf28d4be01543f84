"""Byte-level BPE encoding and decoding. Merges run once per distinct word in the corpus.

Texts are exploded into pre-tokens ("words") with their positions. A global shuffle co-locates equal
words, each is encoded once, and the token ids are joined back and sorted by position. Word
frequencies are too skewed for a single join, so the ids of frequent words are broadcast and only
occurrences of rare words are shuffled.
"""

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    length,
    lit,
    log2,
    struct,
    xxhash64,
)

from basketmine.execution import written_table
from basketmine.llm.tasks import (
    Batches,
    extend_schema,
    sizes_to_offsets,
    slice_by_size,
    share,
    slice_text_batches,
    utf8,
)
from basketmine.llm.vocabularies import ByteVocabulary
from basketmine.llm.words import WordTable, merge_word_counts

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Rows with the same key are duplicates, even when doc ids are null or not unique.
_ROW_KEY = ["doc_id", "text_hash"]
# Approximate number of words or tokens, and of word counts, that a task processes at a time.
_WORKING_WORDS, _WORKING_COUNTS = 250_000, 800_000


def encode(docs: DataFrame, path: str, broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Encode each full ``text`` with the rank file at ``path``, returning ``doc_id`` and ``ids``.

    Token ids match tiktoken's without special tokens. Null or empty text produces no tokens. Rows
    with a null or duplicate id are encoded normally, and empty input produces empty output.
    ``broadcast_bytes`` caps the frequent-word table; it affects the plan but never the result.
    """
    vocabulary = share(ByteVocabulary(path))
    texts = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), utf8("text").alias("text")
    )
    frequent = _with_token_ids(
        _frequent_words(texts, vocabulary, broadcast_bytes), vocabulary
    ).toArrow()
    frequent = frequent.sort_by([("n", "descending")])
    word_table = share(WordTable(frequent["word"].combine_chunks().cast(pa.binary())))

    rare = (
        _rare_words(texts, vocabulary, word_table)
        .repartition("word")
        .sortWithinPartitions("word")
    )
    rare = _with_token_ids(rare, vocabulary).select(
        struct(_ROW_KEY).alias("row"), "position", "ids"
    )
    # A row's words are spread across all partitions, so map-side aggregation would not help.
    sorted_ids = expr("sort_array(collect_set(struct(position, ids))).ids AS rare_ids")
    rare_ids_by_row = rare.repartition("row").groupBy("row").agg(sorted_ids)

    word_indices = _encode_word_indices(texts, vocabulary, word_table)
    word_indices = word_indices.select(
        struct(_ROW_KEY).alias("row"), "n_words", "outline"
    )
    joined = word_indices.join(rare_ids_by_row.hint("merge"), "row", "left")
    indexed_docs = joined.select("row.doc_id", "n_words", "outline", "rare_ids")
    return _assemble_token_ids(
        indexed_docs, share(frequent["ids"].combine_chunks().cast(_TOKEN_IDS_TYPE))
    )


def _frequent_words(
    texts: DataFrame, vocabulary: Broadcast, max_bytes: int
) -> DataFrame:
    """Return ``word`` and count ``n`` for the top words that fit in ``max_bytes`` with their ids.

    Tasks drop words seen only once in a multi-megabyte chunk, so ``n`` is a lower bound.
    """

    def merge_and_prune(counts: list[pa.Table]) -> list[pa.RecordBatch]:
        return (
            merge_word_counts(counts).filter(pc.field("n") > 1).to_batches()
            if counts
            else []
        )

    def count_words(batches: Batches) -> Batches:
        pending = []
        for batch in slice_text_batches(batches, "text"):
            pending.append(vocabulary.value.split(batch["text"]).counts())
            if sum(map(len, pending)) > _WORKING_COUNTS:
                yield from merge_and_prune(pending)
                pending = []
        yield from merge_and_prune(pending)

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word binary, n bigint"
    )
    counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    counts = written_table(counts.withColumn("level", floor(8 * log2("n"))))
    # A word needs its bytes, at most one 4-byte id per byte, two offsets and four hash slots.
    sizes = counts.groupBy("level").agg(F.sum(5 * length("word") + 24))
    sizes = sorted(sizes.collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in sizes)
    levels = [
        level
        for (level, _), total in zip(sizes, cumulative_sizes)
        if total <= max_bytes
    ]
    return counts.filter(col("level").isin(levels)).drop("level")


def _rare_words(
    texts: DataFrame, vocabulary: Broadcast, word_table: Broadcast
) -> DataFrame:
    """Return a row with ``position`` and ``word`` for each word occurrence not in ``word_table``."""

    def explode_rare_words(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, "text"):
            words = vocabulary.value.split(batch["text"])
            indices = np.flatnonzero(
                (word_table.value.find(words.distinct) < 0)[words.codes]
            )
            rows = words.offsets.searchsorted(indices, "right") - 1
            rare = batch.select(_ROW_KEY).take(rows)
            rare = rare.append_column(
                "position", pa.array(indices - words.offsets[rows], pa.int32())
            )
            yield rare.append_column("word", words.distinct.take(words.codes[indices]))

    return texts.mapInArrow(
        explode_rare_words, extend_schema(texts, _ROW_KEY, "position int, word binary")
    )


def _with_token_ids(df: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Add token ``ids`` for each ``word``. Duplicates must be adjacent to be encoded only once."""

    def add_ids(batches: Batches) -> Batches:
        cache = {}
        for batch in batches:
            words = batch["word"].dictionary_encode()
            distinct = words.dictionary.to_numpy(zero_copy_only=False)
            uncached = [word for word in distinct if word not in cache]
            cache.update(zip(uncached, vocabulary.value.encode(uncached)))
            cache = {word: cache[word] for word in distinct}
            yield batch.append_column(
                "ids", pa.array(cache.values(), _TOKEN_IDS_TYPE).take(words.indices)
            )

    return df.mapInArrow(add_ids, extend_schema(df, df.columns, "ids array<int>"))


def _encode_word_indices(
    texts: DataFrame, vocabulary: Broadcast, word_table: Broadcast
) -> DataFrame:
    """Encode each text as 1-based indices into ``word_table``, with 0 for a rare word.

    The indices are split into byte planes and compressed, halving the shuffle size versus raw text.
    """

    def encode_partition(batches: Batches) -> Batches:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in slice_text_batches(batches, "text"):
            words = vocabulary.value.split(batch["text"])
            indices = (word_table.value.find(words.distinct) + 1).astype("<i4")[
                words.codes
            ]
            planes = indices.view(np.uint8).reshape(-1, 4).T
            compressed = [
                compress(planes[:, a:b].tobytes()) for a, b in pairwise(words.offsets)
            ]
            rows = batch.select(_ROW_KEY).append_column(
                "n_words", pa.array(np.diff(words.offsets))
            )
            yield rows.append_column("outline", pa.array(compressed, pa.binary()))

    return texts.mapInArrow(
        encode_partition,
        extend_schema(texts, _ROW_KEY, "n_words bigint, outline binary"),
    )


def _assemble_token_ids(indexed_docs: DataFrame, frequent_ids: Broadcast) -> DataFrame:
    """Expand word indices into token ids, filling rare-word placeholders from ``rare_ids``."""

    def assemble_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        planes = map(
            zstandard.ZstdDecompressor().decompress, batch["outline"].to_pylist()
        )
        packed = b"".join(
            np.frombuffer(p, np.uint8).reshape(4, -1).T.tobytes() for p in planes
        )
        indices = np.frombuffer(packed, "<i4") - 1
        rare_ids = batch["rare_ids"].flatten().cast(_TOKEN_IDS_TYPE)
        indices[indices < 0] = len(frequent_ids.value) + np.arange(len(rare_ids))
        ids_by_word = pa.concat_arrays([frequent_ids.value, rare_ids]).take(indices)
        offsets = ids_by_word.offsets.take(
            sizes_to_offsets(batch["n_words"].to_numpy())
        )
        ids = pa.ListArray.from_arrays(offsets, ids_by_word.values)
        return batch.select(["doc_id"]).append_column("ids", ids)

    def assemble_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_size(batch["n_words"].to_numpy(), _WORKING_WORDS):
                yield assemble_batch(batch[row_slice])

    return indexed_docs.mapInArrow(
        assemble_partition, extend_schema(indexed_docs, ["doc_id"], "ids array<int>")
    )


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Replace ``ids`` with their ``decoded`` bytes, using the rank file at ``path``.

    The token-to-bytes table is no larger than that file, so it is broadcast. Each task joins its
    exploded ids to the table and concatenates the bytes. Null or empty ``ids`` decode to empty
    bytes; an array containing a null or unknown id decodes to null. Other columns are preserved,
    but an existing ``decoded`` column is overwritten.
    """
    ranks = ByteVocabulary(path).ranks
    columns = {
        "id": pa.array(ranks.values(), pa.int32()),
        "bytes": pa.array(ranks, pa.binary()),
    }
    token_bytes = share(pa.record_batch(columns))

    def decode_ids(ids: pa.ListArray) -> pa.Array:
        table = token_bytes.value
        tokens = table["bytes"].take(pc.index_in(ids.flatten(), table["id"]))
        by_row = pa.ListArray.from_arrays(
            sizes_to_offsets(ids.value_lengths().to_numpy()), tokens
        )
        return pc.binary_join(by_row, b"")

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["ids"].value_lengths().to_numpy(), _WORKING_WORDS
            ):
                yield batch[row_slice].set_column(
                    1, "decoded", decode_ids(batch["ids"][row_slice])
                )

    row = struct("*").withField("ids", lit(0)).alias("row")
    df = encoded.select(row, coalesce("ids", array()).cast("array<int>").alias("ids"))
    decoded = df.mapInArrow(
        decode_partition, extend_schema(df, ["row"], "decoded binary")
    )
    output_row = col("row").withField("decoded", col("decoded")).dropFields("ids")
    return decoded.select(output_row.alias("row")).select("row.*")
