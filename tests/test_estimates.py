"""Test approximate results and trained models against exact values and holdout baskets."""

import hashlib
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from basketmine import mine
from basketmine.execution import MAX_BROADCAST_BYTES, create_literal_table
from basketmine.learning.long_tail import long_tail_recommendations
from basketmine.learning.missing_item import MissingItemModel
from basketmine.learning.segments import segment_baskets
from basketmine.learning.vectors import train_item_embeddings
from basketmine.operators import shoppers
from basketmine.operators.affinity import find_similar_items
from basketmine.operators.cover import itemset_summary
from basketmine.operators.exploration import approx_itemsets
from basketmine.queries import itemsets, learning, pairs, sql
from basketmine.sources.warehouse import HOLDOUT_START
from tests import brute_force
from tests.comparison import run_sql
from tests.helpers import assert_rows, make_baskets_df


class ReferencePurchases:
    """Warehouse purchases loaded into plain Python for computing exact reference values."""

    def __init__(self, warehouse_dir):
        self.folder = warehouse_dir
        columns = (
            f"basket_id, shopper_id, items, bought_at < '{HOLDOUT_START}' AS is_earlier"
        )
        self.rows = run_sql(
            f"SELECT {columns} FROM {sql.PURCHASES}", warehouse_dir
        ).to_pylist()
        self.earlier = [row for row in self.rows if row["is_earlier"]]
        self.later = [row for row in self.rows if row["is_earlier"] is False]
        self.holders = defaultdict(set)
        for row_index, row in enumerate(self.rows):
            for item in row["items"]:
                self.holders[item].add(row_index)
        self.pairs = Counter(
            pair for row in self.rows for pair in combinations(row["items"], 2)
        )
        self.training_counts = Counter(
            item for row in self.earlier for item in row["items"]
        )
        ranking = sorted((-n, item) for item, n in self.training_counts.items())
        self.best_sellers = [item for _, item in ranking]

    def holding(self, itemset: str) -> set:
        return set.intersection(*(self.holders[int(item)] for item in itemset.split()))

    def similarity(self, a, b) -> float:
        return self.pairs[a, b] / (
            len(self.holders[a]) + len(self.holders[b]) - self.pairs[a, b]
        )

    def frequent_itemsets(self) -> list[str]:
        query = (
            f"SELECT {sql.space_separated('items')} FROM {sql.itemsets(sql.PURCHASES)}"
        )
        return run_sql(query, self.folder).column(0).to_pylist()


@pytest.fixture(scope="module")
def ordinary(data_root):
    return ReferencePurchases(f"{data_root}/sf0.01")


@pytest.fixture(scope="module", params=["ordinary", "odd"])
def shop(request, ordinary, odd_warehouse):
    return (
        ordinary if request.param == "ordinary" else ReferencePurchases(odd_warehouse)
    )


def test_approx_heavy_pairs_are_within_error_bounds(spark, shop):
    n_baskets = len(shop.rows)
    actual = {
        (a, b): freq
        for a, b, freq in pairs.approx_heavy_pairs(spark, shop.folder).collect()
    }
    assert actual.keys() >= {
        pair for pair, freq in shop.pairs.items() if freq >= 0.002 * n_baskets
    }
    for pair, freq in actual.items():
        assert (
            0.0015 * n_baskets <= shop.pairs[pair]
            and 0 <= shop.pairs[pair] - freq <= 0.0005 * n_baskets
        )


def test_approx_similar_items_match_exact_jaccard(spark, shop):
    eligible_pairs = (
        pair
        for pair in shop.pairs
        if all(len(shop.holders[item]) >= 5 for item in pair)
    )
    expected = [
        (*pair, jaccard)
        for pair in eligible_pairs
        if (jaccard := shop.similarity(*pair)) >= 0.3
    ]
    assert expected
    assert_rows(pairs.approx_similar_items(spark, shop.folder), expected)


def test_similarity_of_popular_items_uses_all_baskets(spark):
    baskets_df = make_baskets_df(spark, [[1, 2]] * 9000 + [[1]] * 7001 + [[2]] * 4000)
    assert_rows(find_similar_items(baskets_df, 0.3, 5), [(1, 2, 9000 / 20_001)])


def test_approx_supports_on_training_file_are_within_tolerance(spark, shop):
    query = f"SELECT {sql.space_separated('items')}, freq / n FROM {sql.itemsets(sql.TRAINING, 0.082)}"
    exact = dict(zip(*run_sql(query, shop.folder).to_pydict().values()))
    estimated = dict(itemsets.approx_itemsets(spark, shop.folder).collect())
    assert estimated.keys() >= {
        itemset for itemset, support in exact.items() if support >= 0.102
    }
    assert all(
        abs(support - exact[itemset]) <= 0.01 for itemset, support in estimated.items()
    )


def test_approx_supports_when_most_sampled_rows_are_filtered_out(spark):
    baskets = brute_force.random_baskets(9, 60_000)
    sample_sizes = []

    def keep_every_third_basket(sample_df):
        sample_sizes.append(sample_df.count())
        return sample_df.filter("basket_id % 3 = 0")

    baskets_df = make_baskets_df(spark, baskets)
    rows = approx_itemsets(
        baskets_df, 0.2, 0.05, to_baskets=keep_every_third_basket
    ).collect()
    exact = {
        items: n / 20_000
        for items, n in brute_force.count_subsets(baskets[::3]).items()
    }
    assert len(sample_sizes) == 2 and sample_sizes[1] < 15_000
    assert {tuple(row[0]) for row in rows} >= {
        items for items in exact if exact[items] >= 0.25
    }
    assert all(abs(support - exact[tuple(items)]) <= 0.05 for items, support in rows)


def test_reach_is_within_five_percent_or_two_shoppers(spark, shop):
    actual = {
        row[0]: row[1:]
        for row in itemsets.approx_itemset_reach(spark, shop.folder).collect()
    }
    assert actual.keys() == set(shop.frequent_itemsets())
    for itemset, (freq, estimate) in actual.items():
        shopper_ids = [
            shop.rows[row_index]["shopper_id"] for row_index in shop.holding(itemset)
        ]
        assert freq == len(shopper_ids)
        assert estimate == pytest.approx(
            len(set(shopper_ids) - {None}), rel=0.05, abs=2
        )


def test_reach_at_high_and_low_cardinality_with_limited_sketch_memory(
    spark, monkeypatch
):
    monkeypatch.setattr(shoppers, "_SKETCH_BYTES", 3 << 14)
    high_cardinality_df = spark.range(160_000).selectExpr(
        "id", "IF(id % 4 = 0, array(1, 2), array(1))"
    )
    low_cardinality_df = spark.range(40_000).selectExpr("id % 7", "array(3)")
    baskets_df = high_cardinality_df.union(low_cardinality_df).toDF(
        "shopper_id", "items"
    )
    reach_df = shoppers.itemset_reach(baskets_df, mine(baskets_df, 0.2))
    actual = {tuple(row["items"]): row.n_shoppers for row in reach_df.collect()}
    assert actual == pytest.approx(
        {(1,): 160_000, (2,): 40_000, (1, 2): 40_000, (3,): 7}, rel=0.03
    )


def test_bundle_cover_matches_greedy_reference(spark, shop):
    coverage = {
        bundle: shop.holding(bundle)
        for bundle in shop.frequent_itemsets()
        if bundle.count(" ") >= 2
    }
    covered, expected = set(), []
    for step in range(1, 13):
        best = min(
            coverage,
            key=lambda bundle: (
                -len(coverage[bundle] - covered),
                -bundle.count(" "),
                bundle,
            ),
        )
        if n_new := len(coverage[best] - covered):
            covered |= coverage[best]
            expected.append((step, best, n_new, len(covered)))
    assert_rows(learning.bundle_cover(spark, shop.folder), expected)


def test_itemset_summary_recovers_synthetic_patterns(spark):
    patterns = (
        [[1, 2, 3, 4]] * 30 + [[1, 2, 3, 4, 7, 8]] * 10 + [[7, 8]] * 35 + [[1, 2]] * 20
    )
    baskets_df = make_baskets_df(
        spark, [[*items, 100 + n] for n, items in enumerate(patterns)] + [[]]
    )
    summary_df = itemset_summary(baskets_df, mine(baskets_df, 0.05), n_itemsets=10)
    expected = [
        (1, [1, 2, 3, 4], 40, 40, 116, 116 / 385),
        (2, [7, 8], 45, 45, 43, 159 / 385),
        (3, [1, 2], 60, 20, 18, 177 / 385),
    ]
    assert_rows(summary_df, expected)


def test_segments_explain_at_least_half_of_variance(spark, shop):
    segment_by_basket = dict(learning.basket_segments(spark, shop.folder).collect())
    labels = np.array([segment_by_basket[row["basket_id"]] for row in shop.rows])
    min_count = math.ceil(0.092 * len(shop.rows))
    frequent_items = [
        item
        for item, row_indices in shop.holders.items()
        if len(row_indices) >= min_count
    ]
    vectors = np.array(
        [[item in row["items"] for item in frequent_items] for row in shop.rows], float
    )
    assert len(segment_by_basket) == len(shop.rows) and set(labels) <= set(range(8))
    assert len(np.unique(np.c_[vectors, labels], axis=0)) == len(
        np.unique(vectors, axis=0)
    )
    within_variance = sum(
        vectors[labels == k].var(axis=0).sum() * (labels == k).mean()
        for k in set(labels)
    )
    assert within_variance <= vectors.var(axis=0).sum() / 2


def test_segmentation_with_fewer_distinct_baskets_than_segments(spark):
    labels = dict(
        segment_baskets(make_baskets_df(spark, [[1], [1], [2], []]), 8, 0.1).collect()
    )
    assert labels[0] == labels[1] and len(set(labels.values())) == 3


def test_similar_items_have_similar_embeddings(spark, shop):
    rows = sorted(learning.item_vectors(spark, shop.folder).collect())
    counts = {
        item: len(row_indices)
        for item, row_indices in shop.holders.items()
        if len(row_indices) >= 20
    }
    assert {row.item: row.freq for row in rows} == counts
    embeddings = np.array([row.embedding for row in rows])
    assert embeddings.shape[1] == 32 and np.allclose((embeddings**2).sum(axis=1), 1)
    cosine_similarities = np.einsum("ik,jk->ij", embeddings, embeddings)[
        np.triu_indices(len(rows), 1)
    ]
    is_similar = np.array(
        [shop.similarity(a.item, b.item) >= 0.3 for a, b in combinations(rows, 2)]
    )
    assert (
        cosine_similarities[is_similar].mean() - cosine_similarities[~is_similar].mean()
        >= 0.5
    )


def test_missing_item_model_beats_popularity_baseline(spark, shop):
    actual = {
        row[0]: row[1:]
        for row in learning.missing_item_model(spark, shop.folder).collect()
    }
    holdout_rows = [row for row in shop.later if len(row["items"]) > 1]
    assert len(actual) == len(holdout_rows)
    hits, baseline_hits, predictions = 0, 0, {}
    for row in holdout_rows:
        item_by_hash = {
            hashlib.md5(f"{row['basket_id']}:{i}".encode()).digest(): i
            for i in row["items"]
        }
        masked_item, prediction = actual[row["basket_id"]]
        context_items = frozenset(row["items"]) - {masked_item}
        assert masked_item == item_by_hash[min(item_by_hash)]
        assert prediction in shop.training_counts and prediction not in context_items
        assert predictions.setdefault(context_items, prediction) == prediction
        hits += prediction == masked_item
        baseline_hits += masked_item == next(
            item for item in shop.best_sellers if item not in context_items
        )
    assert hits >= 1.5 * baseline_hits > 0


def test_missing_item_model_falls_back_when_basket_has_no_signal(spark):
    model = MissingItemModel.train(
        make_baskets_df(spark, [[1, 2, 4], [1, 2, 3], [1, 2, 4]])
    )
    predictions_df = model.predict(
        make_baskets_df(spark, [[1], [1, 2], [1, 2, 4], [1, 2, 3, 4]])
    )
    assert_rows(predictions_df.drop("items"), [(0, 2), (1, 4), (2, 3), (3, None)])


def test_missing_item_model_predicts_rare_items_and_sums_weights(spark, any_plan):
    rare_baskets = (
        [[900, 901]] * 4 + [[910, 912]] * 5 + [[910, 913]] * 4 + [[911, 913]] * 4
    )
    model = MissingItemModel.train(
        make_baskets_df(spark, [[n] for n in range(400)] * 10 + rare_baskets)
    )
    predictions_df = model.predict(
        make_baskets_df(spark, [[900], [910], [910, 911], [900, 901], [0, 999]])
    )
    assert_rows(predictions_df.drop("items"), enumerate([901, 912, 913, 0, 1]))


def test_embeddings_match_when_broadcast_is_disabled(spark, configure):
    def train_embeddings():
        baskets_df = make_baskets_df(
            spark, [[99, *b] for b in brute_force.random_baskets(3, 200)]
        )
        return np.array(
            [
                row.embedding
                for row in sorted(train_item_embeddings(baskets_df, 5, 4).collect())
            ]
        )

    broadcast_embeddings = train_embeddings()
    configure({MAX_BROADCAST_BYTES.key: -1})
    assert train_embeddings() == pytest.approx(broadcast_embeddings, abs=1e-3)


def test_long_tail_recommendations_beat_popularity_baseline(spark, ordinary):
    counts = ordinary.training_counts
    n_baskets = len(ordinary.earlier)
    rare_items = [
        item for item in ordinary.best_sellers if 2 <= counts[item] < n_baskets / 100
    ]
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommendations = defaultdict(list)
    for row in ordinary.earlier + ordinary.later:
        (train_items if row["is_earlier"] else holdout_items)[row["shopper_id"]].update(
            row["items"]
        )
    for row in sorted(learning.long_tail_recommender(spark, ordinary.folder).collect()):
        recommendations[row.shopper_id].append(row)
    assert recommendations.keys() == {
        shopper
        for shopper in train_items
        if train_items[shopper].intersection(rare_items)
    } - {None}
    hits = baseline_hits = 0
    for shopper, rows in recommendations.items():
        _, ranks, items, scores = zip(*rows)
        candidates = [item for item in rare_items if item not in train_items[shopper]]
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(items).intersection(candidates)) == 10
        hits += len(holdout_items[shopper].intersection(items))
        baseline_hits += len(holdout_items[shopper].intersection(candidates[:10]))
    assert hits >= 1.5 * baseline_hits >= 150


def test_long_tail_returns_fewer_than_n_only_when_candidates_run_out(spark):
    rows = [(1, [5, 6, 7]), (2, [5]), (None, [5, 6, 7, 8]), (3, [1]), *[(4, [])] * 10]
    baskets_df = create_literal_table(
        spark, rows, "shopper_id bigint, items array<int>"
    )
    recommendations_df = long_tail_recommendations(baskets_df, n=3, one_in=2)
    assert_rows(recommendations_df.drop("score"), [(2, 1, 6), (2, 2, 7)])
