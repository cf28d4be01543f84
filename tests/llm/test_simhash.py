"""Test SimHash fingerprints, BK-trees and connected components against brute-force references."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from basketmine.execution import create_literal_table
from basketmine.llm.bktree import BKTree
from basketmine.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tests.helpers import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    hypothesis_settings,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
FINGERPRINT_STRATEGY = st.integers(0, 255) | st.integers(2**64 - 256, 2**64 - 1)


def fingerprint(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    value = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    return value - (value >> 63 << 64)


def find_pairs_within_radius(values, radius):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_connected_components(values, edges) -> dict:
    """Map each value to the set of values in its connected component."""
    components = {value: frozenset([value]) for value in values}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return components


@hypothesis_settings
@given(
    st.lists(FINGERPRINT_STRATEGY, min_size=1, unique=True),
    st.lists(FINGERPRINT_STRATEGY),
    st.integers(0, 4),
)
def test_bktree_finds_all_values_within_radius(values, probes, radius):
    matches = BKTree.build(np.array(values, np.uint64)).search(
        np.array(probes, np.uint64), radius
    )
    expected = [(p, v) for p in probes for v in values if (p ^ v).bit_count() <= radius]
    assert sorted(zip(*(array.tolist() for array in matches))) == sorted(expected)


@pytest.mark.parametrize("radius", [2, 3])
def test_edges_connect_chains_and_dense_cluster_without_all_pairs(
    spark, any_plan, radius
):
    rng, values = random.Random(radius), set()
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            values.add(value - 2**63)
    values |= {*range(256), -(2**63)}
    fingerprints_df = create_literal_table(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = find_near_duplicate_edges(fingerprints_df, radius, tree_size=8).collect()
    pairs = find_pairs_within_radius(values, radius)
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, pairs)
    assert len(edges) < len(pairs) / 2


def make_near_duplicate_rows():
    long_text = prose(7, 3000)
    near_duplicates = [
        (100 + n, long_text.replace("an ", f"edit{n} ", n % 5)) for n in range(12)
    ]
    return [
        *make_edge_case_rows(),
        *near_duplicates,
        (-1, long_text.upper()),
        (None, long_text),
        (200, "two \t WORDS"),
    ]


def test_components_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in doc_fingerprints}
    components = reference_connected_components(
        values, find_pairs_within_radius(values, 2)
    )
    assert max(map(len, components.values())) > 2

    def min_doc_id(value):
        return min(
            (
                n
                for n, v in doc_fingerprints
                if v in components[value] and n is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, value, min_doc_id(value)) for doc_id, value in doc_fingerprints
    ]
    assert_rows(find_near_duplicates(make_documents_df(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_component(spark, any_plan):
    a, b, c, d = (prose(seed, 2000) for seed in range(4))
    expected = [(1, a), (2, b), (2, c), (None, d), (3, None)]
    duplicates = [
        (5, a + " more"),
        (None, a),
        (2, b),
        (2, b),
        (None, d),
        (4, ""),
        (6, " \n"),
    ]
    docs_df = make_documents_df(spark, duplicates + expected)
    assert_rows(
        drop_near_duplicates(docs_df),
        map(tuple, make_documents_df(spark, expected).collect()),
    )


def test_empty_input_returns_no_duplicates(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
