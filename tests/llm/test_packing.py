"""Test length bucketing against brute-force search, and the resulting batch assignments."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketmine.execution import create_literal_table
from basketmine.llm.packing import optimal_bucket_bounds, pack_sequences
from tests.helpers import assert_rows
from tests.llm.corpus import hypothesis_settings, with_conflicting_columns


def make_token_counts_df(spark, rows):
    return with_conflicting_columns(
        create_literal_table(spark, rows, "doc_id bigint, n_tokens bigint")
    )


def total_padding(histogram, bounds) -> int:
    return sum(
        n * (min(b for b in bounds if b >= size) - size)
        for size, n in histogram.items()
    )


@hypothesis_settings
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=9),
    st.data(),
)
def test_bucket_bounds_minimize_padding(histogram, data):
    n_buckets = data.draw(st.integers(1, 10))
    candidates = combinations(histogram, min(n_buckets - 1, len(histogram)))
    min_padding = min(
        total_padding(histogram, [*inner, max(histogram)]) for inner in candidates
    )
    bounds = optimal_bucket_bounds(histogram, n_buckets)
    assert bounds == sorted(set(bounds)) and len(bounds) <= n_buckets
    assert total_padding(histogram, bounds) == min_padding


def test_pack_sequences_handles_edge_case_rows(spark):
    rows = [(1, 21), (2, 2), (2, 2), (None, 3), (4, 9), (5, 0), (6, None), (7, -1)]
    packed_df = pack_sequences(
        make_token_counts_df(spark, rows), max_length=10, n_buckets=2, batch_tokens=20
    )
    short_rows = [
        (1, 20, 1, 0, 3),
        (2, 0, 2, 0, 3),
        (2, 0, 2, 0, 3),
        (None, 0, 3, 0, 3),
    ]
    long_rows = [(1, 0, 10, 1, 10), (1, 10, 10, 1, 10), (4, 0, 9, 1, 10)]
    unassigned_rows = [(doc_id, 0, 0, None, None) for doc_id in (5, 6, 7)]
    assert_rows(
        packed_df.drop("batch_id", "slot"), short_rows + long_rows + unassigned_rows
    )
    expected_slots = [
        (0, 0, 0),
        (0, 0, 1),
        (0, 0, 2),
        (0, 0, 3),
        (1, 1, 0),
        (1, 1, 1),
        (1, 2, 0),
    ]
    assert_rows(packed_df.select("bucket", "batch_id", "slot").dropna(), expected_slots)


def test_batches_are_full_within_token_budget_and_independent_of_row_order(spark):
    rng = random.Random(0)
    rows = [
        (n, 77 if n % 3 == 0 else int(rng.lognormvariate(4, 1)) + 1)
        for n in range(3000)
    ]
    packed = pack_sequences(make_token_counts_df(spark, rows), 256, 6, 1024).collect()
    tokens_per_doc = Counter()
    batches = defaultdict(list)
    for row in packed:
        tokens_per_doc[row.doc_id] += row.n_tokens
        batches[row.batch_id].append(row)
    assert tokens_per_doc == dict(rows) and sorted(batches) == list(range(len(batches)))
    n_partial = 0
    for batch in batches.values():
        (length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert max(row.n_tokens for row in batch) <= length <= 1024 // len(batch)
        n_partial += len(batch) < 1024 // length
    assert n_partial <= 6
    assert_rows(
        pack_sequences(make_token_counts_df(spark, rows[::-1]), 256, 6, 1024),
        map(tuple, packed),
    )


def test_empty_input_returns_no_batches(spark):
    assert pack_sequences(make_token_counts_df(spark, [])).collect() == []


def test_rejects_batch_tokens_below_max_length(spark):
    with pytest.raises(ValueError, match="longest sequence"):
        pack_sequences(make_token_counts_df(spark, []), max_length=100, batch_tokens=99)
