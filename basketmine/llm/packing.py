"""Build training batches using length buckets that minimise padding.

Every sequence is padded to the upper bound of its bucket, so a model sees only a few shapes. The
bounds are computed by dynamic programming over the histogram of all sequence lengths.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from basketmine.execution import create_literal_table, materialize
from basketmine.llm.tasks import sizes_to_offsets
from basketmine.operators.ordering import with_row_number


def optimal_bucket_bounds(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return ascending upper bounds for at most ``n_buckets`` buckets that minimise total padding.

    ``histogram`` maps each length to its sequence count. Ties are broken in favour of lower bounds.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = sizes_to_offsets([histogram[length] for length in lengths])
    # cost[end] is the minimum padded token count for the first ``end`` lengths and buckets so far.
    cost = cum_counts * np.append(0, lengths)
    backpointers = []
    for _ in range(min(n_buckets, len(lengths)) - 1):
        next_cost = np.zeros_like(cost)
        starts = np.zeros_like(cost)
        for end in range(1, len(cost)):
            candidate_costs = cost[:end] + lengths[end - 1] * (
                cum_counts[end] - cum_counts[:end]
            )
            starts[end] = candidate_costs.argmin()
            next_cost[end] = candidate_costs[starts[end]]
        cost = next_cost
        backpointers.append(starts)
    ends = [len(lengths)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end]


def pack_sequences(
    docs_df: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Split documents (``doc_id``, ``n_tokens``) into sequences and assign them to batches.

    Each document yields sequences of ``max_length`` tokens plus a remainder. Returns one row per
    sequence: ``doc_id``, ``token_start``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id``
    and ``slot``, with 0-based indices. A batch holds as many padded sequences from one bucket as
    fit in ``batch_tokens``; only a bucket's last batch may be partial. Sequences are assigned in
    hash order, which shuffles the corpus independently of its partitioning.

    A document with a null or non-positive count yields one row with 0 tokens and null assignment
    columns. Null and duplicate ids are packed like any other. Empty input gives an empty result.
    """
    if n_buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "packing needs a bucket, and a batch that holds the longest sequence"
        )
    counts_df = materialize(
        docs_df.selectExpr("doc_id", "greatest(bigint(n_tokens), 0L) AS total")
    )
    sequences_df = counts_df.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(total - 1, 0L), {max_length}L)) AS token_start",
    ).selectExpr(
        "doc_id", "token_start", f"least(total - token_start, {max_length}) AS n_tokens"
    )

    # Safe to collect and broadcast: the histogram and bucket table have at most max_length rows.
    non_empty_df = sequences_df.filter("n_tokens > 0")
    histogram = dict(non_empty_df.groupBy("n_tokens").count().collect())
    buckets_df = create_literal_table(
        docs_df.sparkSession,
        _bucket_rows(
            histogram, optimal_bucket_bounds(histogram, n_buckets), batch_tokens
        ),
        "n_tokens bigint, bucket int, padded_length int, capacity int, "
        "first_row bigint, first_batch bigint",
    )
    # Row numbering uses range partitioning, so a skewed bucket is spread across many tasks.
    sort_keys = [
        "bucket",
        xxhash64("doc_id", "token_start"),
        "doc_id",
        "token_start",
        "n_tokens",
    ]
    numbered_df = with_row_number(
        non_empty_df.join(broadcast(buckets_df), "n_tokens"), sort_keys, "row"
    )
    assigned_df = numbered_df.selectExpr(
        *sequences_df.columns,
        "bucket",
        "padded_length",
        "first_batch + (row - first_row) DIV capacity AS batch_id",
        "int((row - first_row) % capacity) AS slot",
    )
    return assigned_df.unionByName(
        sequences_df.filter("n_tokens = 0"), allowMissingColumns=True
    )


def _bucket_rows(
    histogram: Mapping[int, int], bounds: list[int], batch_tokens: int
) -> list[tuple]:
    """Map each length to its bucket's index, upper bound, batch size, first row and first batch."""
    rows, first_row, first_batch = [], 0, 0
    for bucket, (low, high) in enumerate(zip([0, *bounds], bounds)):
        lengths, capacity = [
            n for n in histogram if low < n <= high
        ], batch_tokens // high
        rows += [
            (length, bucket, high, capacity, first_row, first_batch)
            for length in lengths
        ]
        n_sequences = sum(histogram[length] for length in lengths)
        first_row += n_sequences
        first_batch += (n_sequences + capacity - 1) // capacity
    return rows
