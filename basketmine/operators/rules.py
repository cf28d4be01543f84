"""Association rules with a single consequent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from basketmine.execution import Lookup, materialize
from basketmine.functions.sets import item_set
from basketmine.functions.thresholds import MIN_CONFIDENCE, validate_fraction

# NaN sorts above every number in Spark SQL, so the upper bound excludes it too.
IS_VALID_RULE = """coalesce(
    array_size(antecedent) > 0 AND forall(antecedent, item -> item IS NOT NULL)
    AND consequent IS NOT NULL AND confidence > 0 AND confidence <= 1, false)"""


def clean_rules(raw_rules: DataFrame) -> DataFrame:
    """Drop invalid rows from an external rule table and normalize antecedents to sets."""
    return raw_rules.filter(IS_VALID_RULE).withColumn(
        "antecedent", item_set("antecedent")
    )


def leave_one_out(itemsets: DataFrame) -> DataFrame:
    """Explode each itemset of two or more items into one row per item, with that item as the
    ``consequent`` and the remaining items as the ``antecedent``."""
    exploded = itemsets.filter("size(items) > 1").selectExpr(
        "*", "explode(items) AS consequent"
    )
    return exploded.selectExpr("*", "array_remove(items, consequent) AS antecedent")


def candidate_rules(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Generate all candidate rules. ``confidence`` is null if the antecedent has no count."""
    counts = itemsets.selectExpr(*by, "items AS antecedent", "freq AS antecedent_freq")
    return (
        leave_one_out(itemsets)
        .join(counts, [*by, "antecedent"], "left")
        .selectExpr(
            *by,
            "antecedent",
            "consequent",
            "freq",
            "freq / antecedent_freq AS confidence",
        )
    )


def all_rules(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every rule whose antecedent has a count, regardless of confidence, with the ``freq``
    of its itemset."""
    return candidate_rules(itemsets, by).filter("confidence IS NOT NULL")


def confident_rules(
    itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rules with a confidence of at least ``min_confidence``."""
    threshold = validate_fraction("min_confidence", min_confidence)
    return all_rules(itemsets, by).filter(col("confidence") >= threshold)


def interest_measures(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Return all rules with ``support``, ``lift`` and ``conviction`` (null if confidence is 1)."""
    item_support = itemsets.filter("size(items) = 1").selectExpr(
        "get(items, 0) AS consequent", f"freq / {n_baskets} AS share"
    )
    rules = Lookup.of(item_support).join_to(all_rules(itemsets), ["consequent"])
    return rules.selectExpr(
        "antecedent",
        "consequent",
        f"freq / {n_baskets} AS support",
        "confidence",
        "confidence / share AS lift",
        "try_divide(1 - share, 1 - confidence) AS conviction",
    )


def improving_rules(rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop rules with no higher confidence than a generalization with one fewer antecedent item.

    The more general rule matches every basket the longer one does, so recommendations are
    unchanged. This single join prunes most of the rules that :func:`nonredundant_rules` does.
    """
    subsets_expr = "transform(antecedent, item -> array_remove(antecedent, item))"
    return _filter_dominated_rules(rules, subsets_expr, rules, by)


def nonredundant_rules(rules: DataFrame) -> DataFrame:
    """Return the rules with higher confidence than all of their generalizations.

    Rules are first compared with their immediate generalizations. Only the remaining rules, few of
    which are long, are checked against every proper subset of their antecedent.
    """
    rules = materialize(rules)
    subsets_expr = """transform(
        sequence(0L, shiftleft(1L, size(antecedent)) - 2),
        mask -> filter(antecedent, (item, position) -> bit_get(mask, position) = 1))"""
    return _filter_dominated_rules(improving_rules(rules), subsets_expr, rules)


def _filter_dominated_rules(
    rules: DataFrame, subsets_expr: str, baseline: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the ``rules`` with higher confidence than every ``baseline`` rule that has the same
    consequent and an antecedent produced by ``subsets_expr``."""
    baseline = baseline.selectExpr(
        *by, "antecedent AS simpler", "consequent", "confidence AS rival"
    )
    return (
        rules.selectExpr("*", f"explode_outer({subsets_expr}) AS simpler")
        .join(baseline, [*by, "simpler", "consequent"], "left")
        .groupBy(*rules.columns)
        .agg(expr("max(rival) AS rival"))
        .filter("rival IS NULL OR confidence > rival")
        .drop("rival")
    )


def merge_rules(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``, returning one row per rule with its ``status``. Use
    the updated confidence if there is one, otherwise the highest existing confidence.
    """
    keys = ["antecedent", "consequent"]
    combined = existing.selectExpr(*keys, "confidence AS old").unionByName(
        updates.selectExpr(*keys, "confidence AS new"), allowMissingColumns=True
    )
    status = "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END"
    return (
        combined.groupBy(*keys)
        .agg(expr("max(old) AS old"), expr("max(new) AS new"))
        .selectExpr(*keys, "coalesce(new, old) AS confidence", f"{status} AS status")
    )
