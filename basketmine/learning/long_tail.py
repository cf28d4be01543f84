"""Item-based collaborative filtering for long-tail items that appear in no frequent itemset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketmine.execution import Lookup, materialize
from basketmine.operators.items import Census, popular_candidates, rank_items
from basketmine.operators.ordering import top_per_group
from basketmine.operators.pairs import mirror_pairs, pair_counts
from basketmine.operators.shoppers import purchase_histories


def long_tail_recommendations(
    baskets: DataFrame,
    n: int,
    min_count: int = 2,
    one_in: int = 100,
    min_similarity: float = 0.15,
    min_common_buyers: int = 3,
    shrinkage: float = 5,
) -> DataFrame:
    """Recommend ``n`` unpurchased rare items, ranked by ``place``, to each buyer of a rare item.

    An item is rare if it is in at least ``min_count`` baskets but fewer than one in ``one_in``.
    The model is item-based (Deshpande and Karypis, 2004): each purchased item contributes its
    similarity to a candidate, which is the fraction of its buyers who also bought the candidate.
    ``shrinkage`` is added to the denominator to discount items with few buyers. Pairs below
    ``min_similarity`` or ``min_common_buyers`` are ignored. A small popularity term in ``score``
    backfills the list when there are too few similar items.
    """
    item_stats = Census.of(baskets)
    rare_items = item_stats.counts.filter(
        f"freq >= {min_count} AND freq * {one_in} < {item_stats.n_baskets}"
    )
    histories = purchase_histories(baskets, rare_items).selectExpr(
        "shopper_id AS basket_id", "items"
    )
    histories = materialize(histories)

    buyer_stats = Census.of(histories)
    similarity_sql = f"freq / (n_buyers + {shrinkage}) AS vote"
    neighbours = (
        mirror_pairs(pair_counts(histories, min_common_buyers, buyer_stats))
        .join(
            buyer_stats.counts.selectExpr("item AS item_a", "freq AS n_buyers"),
            "item_a",
        )
        .selectExpr("item_a AS owned", "item_b AS item", similarity_sql)
        .filter(f"vote >= {min_similarity}")
    )

    purchased_items = histories.selectExpr("basket_id", "explode(items) AS owned")
    candidates = (
        Lookup.of(neighbours)
        .join_to(purchased_items, ["owned"])
        .select("basket_id", "item", "vote")
    )
    fallback_candidates = popular_candidates(histories, rank_items(rare_items), n)
    # A null vote flags a purchased item; scanning a long history per candidate would be quadratic.
    scores = (
        candidates.union(
            fallback_candidates.selectExpr(
                "basket_id", "item", f"freq / {item_stats.n_baskets}"
            )
        )
        .union(purchased_items.selectExpr("*", "NULL"))
        .groupBy(expr("basket_id AS shopper_id"), "item")
        .agg(
            expr("round(sum(vote), 9) AS score"), expr("any(vote IS NULL) AS is_owned")
        )
        .filter("NOT is_owned")
    )
    recommendations = top_per_group(scores, "shopper_id", "score DESC, item", n)
    return recommendations.select("shopper_id", "place", "item", "score")
