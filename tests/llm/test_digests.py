"""Test similarity digests against a sliding-window reference implementation and on edited texts."""

import math
from collections import Counter

import numpy as np
import pytest

from basketmine.execution import create_literal_table
from basketmine.llm import digests
from basketmine.llm.digests import Digester, likeness
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    prose,
    make_sliced_text_array,
)


def reference_entropy_scores(data: bytes) -> list[int]:
    histograms = (
        Counter(data[start : start + 32]).values() for start in range(len(data) - 31)
    )
    sums = (
        sum(round(n * math.log2(n) * 4096) for n in counts) for counts in histograms
    )
    return [1000 - total * 1000 // (32 * 5 * 4096) for total in sums]


def reference_digest(text: str, ranks) -> bytes:
    data = text.encode().ljust(32, b"\xff")
    window_ranks = [
        (ranks[score], pos) for pos, score in enumerate(reference_entropy_scores(data))
    ]
    votes = Counter(
        min(window_ranks[max(n, 0) : n + 32])[1] for n in range(-31, len(window_ranks))
    )
    features = dict.fromkeys(
        data[pos : pos + 32] for pos in sorted(votes) if votes[pos] >= 8
    )
    bloom_filters = np.zeros((math.ceil(len(features) / 160), 2048), bool)
    for i, feature in enumerate(features):
        feature_hash = np.zeros(1, np.uint64)
        for word in np.frombuffer(feature, "<u8"):
            feature_hash = digests._mix64(feature_hash ^ word)
        bloom_filters[
            i // 160, [int(feature_hash[0]) >> 11 * n & 2047 for n in range(5)]
        ] = True
    return np.packbits(bloom_filters).tobytes()


@pytest.fixture(scope="module")
def digester(spark):
    return Digester.fit(make_documents_df(spark, make_edge_case_rows()))


def compute_similarities(spark, digester, pairs) -> list:
    df = create_literal_table(spark, pairs, "a string, b string")
    rows = df.select(likeness(digester.digest("a"), digester.digest("b"))).collect()
    return [row[0] for row in rows]


def test_entropy_scores_are_ranked_by_corpus_frequency(spark):
    texts = [prose(seed, 300) for seed in range(9)]
    counts = Counter(
        score for text in texts for score in reference_entropy_scores(text.encode())
    )
    ranks = Digester.fit(make_documents_df(spark, enumerate(texts))).ranks
    assert sorted(counts, key=ranks.__getitem__) == sorted(
        counts, key=lambda s: (counts[s], -s)
    )


@pytest.mark.parametrize("stride", [50, 1 << 16])
def test_digests_match_reference_at_any_batch_offset(digester, monkeypatch, stride):
    monkeypatch.setattr(digests, "_STRIDE", stride)
    texts = [
        prose(1, 2500),
        *EDGE_CASE_TEXTS[1:],
        *(prose(n, n) for n in range(4, 30)),
        prose(1, 2500),
    ]
    expected = [reference_digest(text, digester.ranks) for text in texts]
    assert digester._digests(make_sliced_text_array(texts)).to_pylist() == expected
    assert len(expected[0]) > 256


def test_similarity_is_proportional_to_overlap_and_symmetric(spark, digester):
    text, other = prose(1, 4000), prose(2, 4000)
    offsets = [int(fraction * len(text)) for fraction in (0, 0.25, 0.5, 0.75, 1)]
    pairs = [(text, text[:offset] + other[offset:]) for offset in offsets]
    similarities = compute_similarities(spark, digester, pairs)
    assert similarities == pytest.approx([0, 0.25, 0.5, 0.75, 1], abs=0.1)
    assert similarities == compute_similarities(
        spark, digester, [pair[::-1] for pair in pairs]
    )


def test_similarity_is_robust_to_reordered_passages(spark, digester):
    first, second = prose(1, 300), prose(2, 300)
    assert (
        compute_similarities(spark, digester, [(first + second, second + first)])[0]
        > 0.85
    )


def test_similarity_handles_null_short_and_very_long_texts(spark, digester):
    long_text = prose(3, 450_000)
    pairs = [
        (None, ""),
        ("a", "a"),
        ("a", "b"),
        (None, long_text),
        (long_text, long_text + "!"),
    ]
    assert compute_similarities(spark, digester, pairs) == pytest.approx(
        [1, 1, 0, 0, 1], abs=0.001
    )
    null_digest_df = spark.sql("SELECT binary(NULL) AS digest")
    assert null_digest_df.select(likeness("digest", "digest")).first()[0] is None


def test_digester_fit_on_empty_corpus_produces_usable_digests(spark):
    digester = Digester.fit(make_documents_df(spark, []))
    assert (
        compute_similarities(spark, digester, [(prose(1, 99), prose(1, 120))])[0] > 0.7
    )
