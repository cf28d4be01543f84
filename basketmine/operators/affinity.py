"""Item affinity analysis: co-purchases, item groups, substitutes and similar items.

These operators expect one row per basket, with a ``basket_id``, integer items and no weight.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from basketmine.execution import Lookup, materialize
from basketmine.operators.components import connected_components
from basketmine.operators.counting import count_itemsets
from basketmine.operators.items import Census
from basketmine.operators.ordering import top_per_group
from basketmine.operators.pairs import pair_counts, with_item_counts


def bought_together(baskets: DataFrame, n: int, min_count: int) -> DataFrame:
    """Return each ``item``'s top ``n`` co-purchased items by ``place``, with confidence and lift."""
    stats = Census.of(baskets)
    pairs = pair_counts(baskets, min_count, stats, mirrored=True)
    top_pairs = top_per_group(pairs, "item_a", "freq DESC, item_b", n)
    return with_item_counts(top_pairs, stats.counts).selectExpr(
        "item_a AS item",
        "place",
        "item_b AS companion",
        "freq AS together",
        "freq / freq_a AS confidence",
        f"freq / freq_a * {stats.n_baskets} / freq_b AS lift",
    )


def find_item_groups(baskets: DataFrame, min_count: int, one_in: int) -> DataFrame:
    """Group related items, adding each group's smallest item (``group_item``) and ``group_size``.

    Two items share an edge if they co-occur in at least ``min_count`` baskets and in at least
    ``1 / one_in`` of each item's baskets. Groups are the connected components of this graph.
    """
    stats = Census.of(baskets)
    pairs = with_item_counts(pair_counts(baskets, min_count, stats), stats.counts)
    edges = pairs.filter(f"freq * {one_in} >= greatest(freq_a, freq_b)").select(
        "item_a", "item_b"
    )
    components = connected_components(edges).toDF("item", "group_item")
    group_sizes = components.groupBy("group_item").agg(expr("count(*) AS group_size"))
    return Lookup.of(group_sizes).join_to(components, ["group_item"])


def substitute_pairs(
    baskets: DataFrame, categories: DataFrame, min_expected: int
) -> DataFrame:
    """Find same-category pairs that co-occur at most half as often as expected by chance, or never.

    ``categories`` maps each ``item`` to a ``category_id``. The expected count must be at least
    ``min_expected``, so each item is joined only to the log2 frequency buckets that can meet that
    threshold rather than to its whole category. Count products are compared as exact decimals.
    """
    stats = Census.of(baskets)
    n = stats.n_baskets
    min_product = min_expected * stats.n_baskets
    items = materialize(
        stats.counts.join(categories.select("item", "category_id"), "item")
    )
    min_bucket = f"least(length(bin({min_product}BD DIV freq)), {n.bit_length()})"
    left = items.selectExpr(
        "category_id",
        "item AS item_a",
        "freq AS freq_a",
        f"explode(sequence({min_bucket}, {n.bit_length()})) AS band",
    )
    right = items.selectExpr(
        "category_id", "item AS item_b", "freq AS freq_b", "length(bin(freq)) AS band"
    )
    freq_product = "CAST(freq_a AS DECIMAL(19)) * CAST(freq_b AS DECIMAL(18))"
    join_condition = f"item_a < item_b AND {freq_product} >= {min_product}"
    candidates = Lookup.of(right).join_to(
        left, ["category_id", "band"], "inner", join_condition
    )
    counts = count_itemsets(
        baskets, candidates.selectExpr("*", "array(item_a, item_b) AS items")
    )
    expected_expr = f"double({freq_product}) / {n} AS expected"
    return counts.filter(f"freq * {2 * n}BD <= {freq_product}").selectExpr(
        "item_a", "item_b", "category_id", "freq AS together", expected_expr
    )


def find_similar_items(
    baskets: DataFrame, min_similarity: float, min_count: int
) -> DataFrame:
    """Find item pairs with an exact Jaccard ``similarity`` of at least ``min_similarity``, where
    each item appears in at least ``min_count`` baskets.

    All baskets are included. Item counts are joined in the same task that counts each pair, so
    pairs below the threshold are never shuffled or stored.
    """
    stats = Census.of(baskets)
    # A similarity of s requires an overlap of at least 2s / (1 + s) times the smaller item count.
    min_overlap = math.ceil(
        min_count * 2 * min_similarity / (1 + min_similarity) - 1e-9
    )
    pairs = pair_counts(baskets, max(min_overlap, 1), stats)
    return (
        with_item_counts(pairs, stats.frequent(0, min_count))
        .selectExpr("item_a", "item_b", "freq / (freq_a + freq_b - freq) AS similarity")
        .filter(col("similarity") >= min_similarity)
    )
