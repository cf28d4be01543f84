"""Greedy selection of representative itemsets by marginal gain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, desc, expr, size

from basketmine.execution import create_literal_table, materialize
from basketmine.functions.sets import array_literal, join_with_spaces
from basketmine.operators.baskets import (
    compact_baskets,
    item_type,
    prune_baskets,
    to_weighted_baskets,
)
from basketmine.operators.counting import make_itemset_counter
from basketmine.operators.mining import Model


def bundle_cover(
    baskets: DataFrame, model: Model, n_bundles: int, min_size: int
) -> DataFrame:
    """Greedily select up to ``n_bundles`` itemsets from the model to maximize basket coverage.

    Each ``step`` selects the itemset found in the most uncovered baskets (``n_new``). Ties go to
    the longer itemset, then to the first in string order. ``n_covered`` is the running total.
    """
    uncovered = _distinct_baskets(baskets, model)
    count_fn = make_itemset_counter(model.itemsets.filter(f"size(items) >= {min_size}"))
    sort_cols = [desc("freq"), size("items").desc(), join_with_spaces("items")]
    selected, n_covered = [], 0
    for step in range(1, n_bundles + 1):
        best = count_fn(uncovered).filter("freq > 0").orderBy(*sort_cols).first()
        if best is None:
            break
        n_covered += best.freq
        selected.append((step, best["items"], best.freq, n_covered))
        missing_items = array_except(
            array_literal(best["items"], item_type(baskets)), "items"
        )
        uncovered = uncovered.filter(size(missing_items) > 0)
    schema = (
        f"step int, items array<{item_type(baskets)}>, n_new bigint, n_covered bigint"
    )
    return create_literal_table(baskets.sparkSession, selected, schema)


def itemset_summary(baskets: DataFrame, model: Model, n_itemsets: int) -> DataFrame:
    """Greedily select up to ``n_itemsets`` itemsets from the model that best compress the baskets.

    Encoding items as one itemset saves all but one occurrence, and defining the itemset costs its
    length once. This is a simplified form of the description length in Vreeken et al. (2011).
    Itemsets are applied in ``place`` order, each to the items not covered by earlier ones.
    ``n_used`` counts the baskets that use the itemset and ``n_saved`` the item occurrences saved.
    ``share_saved`` is the cumulative saving as a fraction of all item occurrences.
    """
    uncovered = _distinct_baskets(baskets, model)
    candidates = model.itemsets.filter("size(items) > 1").selectExpr(
        "items", "freq AS total"
    )
    count_fn = make_itemset_counter(candidates)
    selected = []
    n_saved = 0
    while len(selected) < n_itemsets:
        scored = count_fn(uncovered).selectExpr(
            "*", "freq * (size(items) - 1) - size(items) AS saving"
        )
        top_rows = (
            _select_disjoint_candidates(scored.filter("saving > 0"))
            .limit(n_itemsets - len(selected))
            .collect()
        )
        if not top_rows:
            break
        for row in top_rows:
            # Defer low-saving candidates: an itemset overlapping the best one may still save more.
            if 4 * row.saving >= top_rows[0].saving:
                n_saved += row.saving
                share_saved = n_saved / model.census.n_mentions
                selected.append(
                    (
                        len(selected) + 1,
                        row["items"],
                        row.total,
                        row.freq,
                        row.saving,
                        share_saved,
                    )
                )
                uncovered = _remove_itemset(uncovered, row["items"])
        uncovered = materialize(uncovered).filter("size(items) > 1")
    schema = (
        f"place int, items array<{item_type(baskets)}>, freq bigint, "
        "n_used bigint, n_saved bigint, share_saved double"
    )
    return create_literal_table(baskets.sparkSession, selected, schema)


def _distinct_baskets(baskets: DataFrame, model: Model) -> DataFrame:
    return materialize(
        compact_baskets(prune_baskets(to_weighted_baskets(baskets), model.ranked))
    )


def _select_disjoint_candidates(candidates: DataFrame) -> DataFrame:
    """Return the candidates that save more than every candidate they overlap, best first. They
    are disjoint, so they can all be applied without recounting."""
    return (
        candidates.selectExpr(
            "explode(items) AS item", "struct(saving, items, total, freq) AS set"
        )
        .groupBy("item")
        .agg(expr("max(set) AS set"))
        .groupBy("set")
        .count()
        .filter("count = size(set.items)")
        .orderBy(desc("set"))
        .select("set.*")
    )


def _remove_itemset(baskets: DataFrame, itemset: list) -> DataFrame:
    """Remove the items in ``itemset`` from baskets that contain all of them."""
    remaining_items = array_except("items", array_literal(itemset, item_type(baskets)))
    items_expr = f"IF(size(rest) + {len(itemset)} = size(items), rest, items) AS items"
    return baskets.withColumn("rest", remaining_items).selectExpr(items_expr, "weight")
