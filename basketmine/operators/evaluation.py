"""Offline evaluation of rule sets before deployment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketmine.execution import materialize, get_shuffle_partitions, union_all
from basketmine.functions.thresholds import support_count
from basketmine.operators.baskets import prune_baskets
from basketmine.operators.counting import count_itemsets
from basketmine.operators.mining import mine
from basketmine.operators.recommend import recommend
from basketmine.operators.rules import all_rules, improving_rules


def recommendation_changes(
    baskets: DataFrame, old_rules: DataFrame, new_rules: DataFrame
) -> DataFrame:
    """Count baskets (``n_users``) per pair of recommended ``old_item`` and ``new_item``."""
    transitions = compare_offers(baskets, old_rules, new_rules).groupBy(
        "old_item", "new_item"
    )
    return transitions.agg(expr("count(*) AS n_users"))


def compare_offers(
    baskets: DataFrame, old_rules: DataFrame, new_rules: DataFrame
) -> DataFrame:
    """Return the ``old_item`` and ``new_item`` the two rule sets recommend per ``basket_id``."""
    # Carry a copy of the items through the first call so the baskets are read only once.
    old_recs = recommend(
        baskets.selectExpr("basket_id", "items", "items AS held"), old_rules
    )
    new_recs = recommend(
        old_recs.selectExpr("basket_id", "item AS old_item", "held AS items"), new_rules
    )
    return new_recs.selectExpr("basket_id", "old_item", "item AS new_item")


def sampling_differences(
    population: DataFrame,
    sample: DataFrame,
    user_baskets: DataFrame,
    min_support: float,
) -> tuple[DataFrame, DataFrame]:
    """Compare training on a sample (``sample_value``) and on all baskets (``whole_value``).

    The first DataFrame has the ``items`` that are frequent in only one dataset, with both counts.
    The second has the ``basket_id`` of each user whose recommendations differ, with both items.
    """
    sample_itemsets, full_itemsets = (
        mine(baskets, min_support).itemsets for baskets in (sample, population)
    )

    def count_unmatched(
        itemsets: DataFrame, other: DataFrame, baskets: DataFrame
    ) -> DataFrame:
        unmatched = itemsets.join(other, "items", "left_anti").withColumnRenamed(
            "freq", "known"
        )
        return count_itemsets(baskets, unmatched)

    false_positives = count_unmatched(
        sample_itemsets, full_itemsets, population
    ).select("items", "known", "freq")
    false_negatives = count_unmatched(full_itemsets, sample_itemsets, sample).select(
        "items", "freq", "known"
    )
    recs = compare_offers(
        user_baskets,
        *(improving_rules(all_rules(df)) for df in (sample_itemsets, full_itemsets)),
    )
    return (
        false_positives.union(false_negatives).toDF(
            "items", "sample_value", "whole_value"
        ),
        recs.filter("old_item != new_item").toDF(
            "basket_id", "sample_value", "whole_value"
        ),
    )


def holdout_hit_rate(
    train_baskets: DataFrame,
    test_baskets: DataFrame,
    supports: Sequence[float],
    confidences: Sequence[float],
    min_count: int = 1,
) -> DataFrame:
    """Hold out each item of each test basket and check whether the best rule recommends it.

    Returns one row per ``support`` and ``confidence`` with ``n_trials``, ``n_offers`` and
    ``n_hits``. The training baskets are mined once, at the lowest support. Test baskets with the
    same frequent items share their leave-one-out trials, and the best rule's confidence is enough
    to evaluate every confidence threshold.
    """
    model = mine(train_baskets, min(supports), min_count=min_count)
    rules = materialize(improving_rules(all_rules(model.itemsets)))
    pruned = prune_baskets(
        test_baskets.selectExpr("items", "size(items) AS n_items"), model.ranked
    )
    deduplicated = pruned.groupBy("items").agg(
        expr("count(*) AS n_baskets"),
        expr("sum(n_items - size(items)) AS n_infrequent"),
    )
    # Holding out an infrequent item never affects matching, so one null-item trial covers them all.
    trials = materialize(
        deduplicated.repartition(
            get_shuffle_partitions(test_baskets), "items", "n_baskets"
        )
        .selectExpr("*", "explode(concat(items, array(NULL))) AS hidden")
        .selectExpr(
            "monotonically_increasing_id() AS trial",
            "hidden",
            "IF(hidden IS NULL, n_infrequent, n_baskets) AS weight",
            "array_except(items, array(hidden)) AS items",
        )
    )

    def evaluate_support(support: float) -> DataFrame:
        threshold = support_count(model.census.n_baskets, support, min_count)
        recs = recommend(trials, rules.filter(f"freq >= {threshold}"), default=None)
        return _aggregate_trial_totals(recs, confidences).selectExpr(
            f"{support!r}D AS support", "*"
        )

    return union_all(map(evaluate_support, supports))


def _aggregate_trial_totals(recs: DataFrame, confidences: Sequence[float]) -> DataFrame:
    """Return one row of totals per confidence threshold, even if there are no trials."""

    def sum_where(condition: str) -> str:
        return f"coalesce(sum(weight) FILTER (WHERE {condition}), 0)"

    struct_exprs = []
    for min_confidence in confidences:
        is_recommended = f"item IS NOT NULL AND confidence >= {min_confidence!r}D"
        struct_exprs.append(
            f"""struct({min_confidence!r}D AS confidence, {sum_where("true")} AS n_trials,
                {sum_where(is_recommended)} AS n_offers,
                {sum_where(f"{is_recommended} AND item = hidden")} AS n_hits)"""
        )
    return recs.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
