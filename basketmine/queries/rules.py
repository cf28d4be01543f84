"""Association rules."""

from pyspark.sql import DataFrame, SparkSession

from basketmine.execution import materialize, new_scratch_dir
from basketmine.functions.sets import join_with_spaces
from basketmine.functions.thresholds import JOB_SUPPORT
from basketmine.operators import categories, rules
from basketmine.operators.itemsets import clean_itemsets
from basketmine.operators.mining import frequent_itemsets, mine
from basketmine.plans.rules import derive_validated_rules
from basketmine.queries import sql
from basketmine.sources.quarantine import Quarantine
from basketmine.sources.warehouse import (
    read_archived_models,
    read_products,
    read_purchases,
    read_table,
    read_weighted_purchases,
)


def _format_antecedent(rules_df: DataFrame) -> DataFrame:
    return rules_df.withColumn("antecedent", join_with_spaces("antecedent"))


_RULE_COLUMNS = f"{sql.space_separated('antecedent')} AS antecedent, consequent"


def all_rules(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Derive all rules for each archived model. Rules whose antecedent is missing from the model
    are quarantined, or fail the run if ``strict`` is set."""
    models = materialize(
        clean_itemsets(read_archived_models(spark, data_dir), by=["model_id"])
    )
    rules_df = derive_validated_rules(
        models, Quarantine(new_scratch_dir(spark), strict), by=["model_id"]
    )
    return _format_antecedent(rules_df.drop("freq"))


ALL_RULES_SQL = f"""
SELECT part AS model_id, {_RULE_COLUMNS}, confidence FROM {sql.rules(sql.ARCHIVED_ITEMSETS)}"""


def confident_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the weighted baskets for rules that meet the default confidence threshold."""
    itemsets = frequent_itemsets(read_weighted_purchases(spark, data_dir), JOB_SUPPORT)
    return _format_antecedent(rules.confident_rules(itemsets))


CONFIDENT_RULES_SQL = f"""
SELECT {_RULE_COLUMNS}, freq, confidence
FROM {sql.rules(sql.itemsets(sql.WEIGHTED_PURCHASES))} WHERE confidence >= 0.8"""


def rule_interest_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rules with lift and conviction, which separate affinity from item popularity."""
    model = mine(read_purchases(spark, data_dir), 0.02, min_count=5)
    return _format_antecedent(
        rules.interest_measures(model.itemsets, model.census.n_baskets)
    )


RULE_INTEREST_MEASURES_SQL = f"""
SELECT {_RULE_COLUMNS}, rule.freq / n AS support, confidence, confidence / (single.freq / n) AS lift,
    (1 - single.freq / n) / nullif(1 - confidence, 0) AS conviction
FROM {sql.rules(sql.itemsets(sql.PURCHASES, 0.02, 5))} rule
JOIN {sql.item_counts(sql.PURCHASES)} single ON item = consequent"""


def nonredundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules with higher confidence than all of their generalizations. These rules alone
    determine every recommendation."""
    rules_df = rules.all_rules(
        frequent_itemsets(read_purchases(spark, data_dir), JOB_SUPPORT)
    )
    return _format_antecedent(rules.nonredundant_rules(rules_df.drop("freq")))


NONREDUNDANT_RULES_SQL = f"""
WITH rule AS MATERIALIZED {sql.rules(sql.itemsets(sql.PURCHASES))}
SELECT {_RULE_COLUMNS}, confidence FROM rule WHERE NOT EXISTS (
    FROM rule simpler
    WHERE simpler.consequent = rule.consequent AND simpler.confidence >= rule.confidence
      AND len(simpler.antecedent) < len(rule.antecedent)
      AND list_has_all(rule.antecedent, simpler.antecedent))"""


def cross_level_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules between categories at any level, excluding those implied by the hierarchy."""
    hierarchy = read_table(spark, data_dir, "categories")
    purchases = read_purchases(spark, data_dir)
    products = read_products(spark, data_dir)
    return categories.cross_level_rules(purchases, products, hierarchy, JOB_SUPPORT)


CROSS_LEVEL_RULES_SQL = f"""
WITH RECURSIVE above(category_id, ancestor) AS (
    SELECT category_id, category_id
    FROM (SELECT category_id FROM products UNION SELECT category_id FROM categories)
    UNION
    SELECT above.category_id, parent_id
    FROM above JOIN categories ON categories.category_id = ancestor),
touched AS MATERIALIZED (
    SELECT list_distinct(list(ancestor)) AS items
    FROM (SELECT basket_id, unnest(list_append(items, NULL)) AS item_id FROM {sql.PURCHASES})
    LEFT JOIN products USING (item_id) LEFT JOIN above USING (category_id) GROUP BY basket_id)
SELECT item_a AS from_category, item_b AS to_category, pair.freq,
    pair.freq / single.freq AS confidence
FROM {sql.pairs("touched")} pair JOIN {sql.item_counts("touched")} single ON item = item_a
ANTI JOIN above up ON up.category_id = item_a AND up.ancestor = item_b
ANTI JOIN above down ON down.category_id = item_b AND down.ancestor = item_a
WHERE pair.freq >= ceil(0.092::DOUBLE * n)"""
