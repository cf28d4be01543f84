"""Rule-based recommendation queries and rule evaluation reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from basketmine.execution import materialize
from basketmine.functions.sets import join_with_spaces
from basketmine.functions.thresholds import JOB_SUPPORT, MIN_CONFIDENCE
from basketmine.operators import evaluation, shoppers
from basketmine.operators import recommend as recommender
from basketmine.operators.baskets import sample_baskets
from basketmine.operators.mining import frequent_itemsets, mine
from basketmine.operators.rules import all_rules, improving_rules
from basketmine.queries import sql
from basketmine.sources.warehouse import (
    read_products,
    read_numbered_baskets,
    read_purchases,
    read_table,
    read_active_rules,
    split_purchases,
    read_training_baskets,
    read_user_baskets,
)

_MATCHES = sql.matches(sql.USERS, sql.VALID_RULES)


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user line to every stored rule that applies to it."""
    users = read_user_baskets(spark, data_dir)
    rules = read_active_rules(spark, data_dir)
    matches = recommender.match_rules(users, rules)
    return matches.selectExpr(
        "basket_id AS line_id", "rule_id", "consequent", "confidence"
    )


MATCH_RULES_SQL = f"SELECT line_id, rule_id, consequent, confidence FROM {_MATCHES}"


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top item per user line from the stored rules, or 0 with confidence 0.0."""
    users = read_user_baskets(spark, data_dir)
    rules = read_active_rules(spark, data_dir)
    return recommender.recommend(users, rules).withColumnRenamed("basket_id", "line_id")


RECOMMEND_SQL = (
    f"SELECT * FROM {sql.recommendations(sql.USERS, 'line_id', sql.VALID_RULES)}"
)


def top_n_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five ranked recommendations per user line, each with its source rule."""
    users = read_user_baskets(spark, data_dir)
    rules = read_active_rules(spark, data_dir)
    recommendations = recommender.top_recommendations(users, rules, 5)
    return recommendations.selectExpr(
        "basket_id AS line_id", "place", "item", "confidence", "rule_id"
    )


TOP_N_RECOMMENDATIONS_SQL = f"""
SELECT line_id,
    row_number() OVER (PARTITION BY line_id ORDER BY confidence DESC, consequent)::INTEGER AS place,
    consequent AS item, confidence, rule_id
FROM (FROM {_MATCHES} QUALIFY 1 = row_number() OVER (
    PARTITION BY line_id, consequent ORDER BY confidence DESC, rule_id))
QUALIFY place <= 5"""


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each stored rule matches and ranks first, to identify unused rules."""
    return recommender.rule_usage(
        read_user_baskets(spark, data_dir), read_active_rules(spark, data_dir)
    )


RULE_USAGE_SQL = f"""
SELECT rule_id, count(place) AS n_applies, count(*) FILTER (place = 1) AS n_wins
FROM {sql.VALID_RULES} LEFT JOIN (
    SELECT rule_id, row_number() OVER (
        PARTITION BY line_id ORDER BY confidence DESC, consequent, rule_id) AS place
    FROM {_MATCHES}) USING (rule_id)
GROUP BY rule_id"""


def basket_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five items per user by iteratively adding the top recommendation to the basket."""
    users = read_user_baskets(spark, data_dir)
    rules = read_active_rules(spark, data_dir)
    added_items = recommender.complete_baskets(users, rules, steps=5)
    return added_items.toDF("line_id", "round_no", "item", "confidence")


BASKET_COMPLETION_SQL = f"""
WITH RECURSIVE rule AS MATERIALIZED {sql.VALID_RULES},
grown(line_id, round_no, items, item, item_confidence) AS (
    SELECT line_id, 0, items, NULL::INTEGER, NULL::DOUBLE FROM {sql.USERS}
    UNION ALL
    SELECT line_id, round_no + 1, list_append(items, consequent), consequent, confidence
    FROM (SELECT *, unnest(items) AS member FROM grown WHERE round_no < 5)
    JOIN rule ON member = antecedent[-1]
    WHERE list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY confidence DESC, consequent) = 1)
SELECT line_id, round_no, item, item_confidence AS confidence FROM grown WHERE round_no > 0"""


def rule_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items that each user's basket transitively implies under high-confidence rules."""
    confident_rules = read_active_rules(spark, data_dir).filter(
        col("confidence") >= MIN_CONFIDENCE
    )
    implied_items = recommender.rule_closure(
        read_user_baskets(spark, data_dir), confident_rules
    )
    return implied_items.toDF("line_id", "item", "round_no")


RULE_CLOSURE_SQL = f"""
WITH RECURSIVE rule AS MATERIALIZED (FROM {sql.VALID_RULES} WHERE confidence >= 0.8),
grown(line_id, round_no, items, added) AS (
    SELECT line_id, 0, items, []::INTEGER[] FROM {sql.USERS}
    UNION ALL
    SELECT line_id, round_no + 1, items || list(DISTINCT consequent), list(DISTINCT consequent)
    FROM (SELECT *, unnest(items) AS member FROM grown) JOIN rule ON member = antecedent[-1]
    WHERE list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
    GROUP BY line_id, round_no, items)
SELECT line_id, unnest(added) AS item, round_no FROM grown"""


def holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the leave-one-out hit rate on a time-based holdout, per support and confidence."""
    train, holdout = split_purchases(spark, data_dir)
    supports = [0.05, 0.092, 0.15]
    confidences = [0.0, MIN_CONFIDENCE]
    hit_rates = evaluation.holdout_hit_rate(
        train, holdout, supports, confidences, min_count=5
    )
    return hit_rates.selectExpr(
        "int(rint(1000 * support)) AS support_permille",
        "int(rint(100 * confidence)) AS confidence_percent",
        "* EXCEPT (support, confidence)",
    )


_TRAIN_PURCHASES = (
    f"(FROM {sql.PURCHASES} WHERE bought_at < TIMESTAMPTZ '2025-03-01 00:00:00+00')"
)
_HOLDOUT_PURCHASES = f"""(
    SELECT basket_id, items FROM {sql.PURCHASES}
    WHERE bought_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00')"""

HOLDOUT_HIT_RATE_SQL = f"""
WITH level AS MATERIALIZED (
    SELECT support_permille,
        greatest(5, ceil(support_permille / 1000 * (SELECT count(*) FROM {_TRAIN_PURCHASES}))) AS min_count
    FROM (SELECT unnest([50, 92, 150]) AS support_permille)),
offer AS MATERIALIZED (
    SELECT support_permille, consequent = hidden AS is_hit, max(confidence) AS confidence
    FROM (SELECT *, unnest(items) AS hidden
          FROM {sql.containment_join(_HOLDOUT_PURCHASES, sql.rules(sql.itemsets(_TRAIN_PURCHASES, 0.05, 5)))})
    JOIN level ON freq >= min_count
    WHERE NOT list_contains(antecedent, hidden)
      AND (consequent = hidden OR NOT list_contains(items, consequent))
    GROUP BY support_permille, basket_id, hidden, consequent
    QUALIFY 1 = row_number() OVER (
        PARTITION BY support_permille, basket_id, hidden ORDER BY max(confidence) DESC, consequent))
SELECT setting.support_permille, confidence_percent,
    (SELECT coalesce(sum(len(items)), 0)::BIGINT FROM {_HOLDOUT_PURCHASES}) AS n_trials,
    count(is_hit) AS n_offers, count(*) FILTER (is_hit) AS n_hits
FROM (SELECT support_permille, unnest([0, 80]) AS confidence_percent FROM level) setting
LEFT JOIN offer
  ON offer.support_permille = setting.support_permille AND confidence >= confidence_percent / 100
GROUP BY setting.support_permille, confidence_percent"""


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommendations from the stored rules and from rules mined on the training file."""
    itemsets = frequent_itemsets(
        materialize(read_training_baskets(spark, data_dir)), JOB_SUPPORT
    )
    new_rules = all_rules(itemsets)
    users = read_user_baskets(spark, data_dir).filter("items IS NOT NULL")
    return evaluation.recommendation_changes(
        users, read_active_rules(spark, data_dir), new_rules
    )


_VALID_USERS = f"(FROM {sql.USERS} WHERE items IS NOT NULL)"

RECOMMENDATION_CHANGES_SQL = f"""
SELECT old.item AS old_item, new.item AS new_item, count(*) AS n_users
FROM {sql.recommendations(_VALID_USERS, "line_id", sql.VALID_RULES)} old
JOIN {sql.recommendations(_VALID_USERS, "line_id", sql.rules(sql.itemsets(sql.TRAINING)))} new
USING (line_id) GROUP BY ALL"""


def campaign_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 non-buyers per promoted product, scored on their purchase history."""
    purchases = read_purchases(spark, data_dir)
    rules = read_active_rules(spark, data_dir)
    promoted_products = read_products(spark, data_dir).filter("promoted")
    audiences = shoppers.campaign_audiences(purchases, rules, promoted_products, 100)
    return audiences.select("item", "place", "shopper_id", "confidence")


_PURCHASE_HISTORIES = f"""(
    SELECT shopper_id, list_distinct(flatten(list(items))) AS items
    FROM {sql.PURCHASES} WHERE shopper_id IS NOT NULL GROUP BY shopper_id)"""

_PROMOTED_ITEM_RULES = f"""(
    FROM {sql.VALID_RULES} WHERE consequent IN (SELECT item_id FROM products WHERE promoted))"""

CAMPAIGN_AUDIENCES_SQL = f"""
SELECT consequent AS item,
    row_number() OVER (
        PARTITION BY consequent ORDER BY max(confidence) DESC, shopper_id)::INTEGER AS place,
    shopper_id, max(confidence) AS confidence
FROM {sql.matches(_PURCHASE_HISTORIES, _PROMOTED_ITEM_RULES)} GROUP BY consequent, shopper_id
QUALIFY place <= 100"""


def event_type_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an additional event type per user and day, treating event types as string items."""
    daily_baskets = materialize(
        read_table(spark, data_dir, "events")
        .filter("user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL")
        .groupBy("user_id", expr("date(ts) AS event_day"))
        .agg(expr("collect_set(event_type) AS items"))
    )
    rules = all_rules(frequent_itemsets(daily_baskets, JOB_SUPPORT))
    return recommender.recommend(daily_baskets, rules, default=None).withColumnRenamed(
        "item", "suggestion"
    )


_USER_DAYS = """(
    SELECT user_id, ts::DATE AS event_day, list(DISTINCT event_type) AS items FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL)"""

_ACTIVITY_RULES = sql.rules(sql.itemsets(_USER_DAYS))

EVENT_TYPE_RECOMMENDATIONS_SQL = f"""
SELECT user_id, event_day, item AS suggestion, confidence
FROM {sql.recommendations(_USER_DAYS, "user_id, event_day", _ACTIVITY_RULES, "NULL")}"""


def recommendations_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top item per basket from its store's rules, mining all stores in one run."""
    purchases = read_purchases(spark, data_dir)
    group_cols = ["store_id"]
    model = mine(
        purchases.filter("store_id IS NOT NULL"),
        JOB_SUPPORT,
        min_count=10,
        by=group_cols,
    )
    rules = recommender.RuleSet(
        improving_rules(all_rules(model.itemsets, group_cols), group_cols), group_cols
    )
    return recommender.recommend(
        purchases.select("basket_id", "store_id", "items"), rules
    )


_STORE_PURCHASES = f"(FROM {sql.PURCHASES} WHERE store_id IS NOT NULL)"

RECOMMENDATIONS_PER_STORE_SQL = f"""
SELECT basket_id, store_id, coalesce(consequent, 0) AS item, coalesce(confidence, 0) AS confidence
FROM {sql.PURCHASES} LEFT JOIN {sql.rules(sql.itemsets(_STORE_PURCHASES, 0.092, 10, "store_id"))}
    ON part = store_id AND list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY confidence DESC, consequent) = 1
"""


def sample_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itemsets and recommendations that differ between the 2% sample and full models."""
    all_baskets = materialize(
        read_numbered_baskets(spark, data_dir, "basket_lines").dropna()
    )
    users = read_numbered_baskets(spark, data_dir, "user_lines")
    sample = materialize(sample_baskets(all_baskets))
    itemset_diffs, recommendation_diffs = evaluation.sampling_differences(
        all_baskets, sample, users, JOB_SUPPORT
    )
    value_cols = ["sample_value", "whole_value"]
    itemset_diffs = itemset_diffs.select(
        lit("itemset"), join_with_spaces("items"), *value_cols
    )
    recommendation_diffs = recommendation_diffs.selectExpr(
        "'recommendation'", "string(basket_id)", *value_cols
    )
    return itemset_diffs.union(recommendation_diffs).toDF(
        "kind", "subject", *value_cols
    )


def _support_count_sql(source: str) -> str:
    return f"(SELECT count(*) FROM {source} WHERE list_has_all(items, members))"


SAMPLE_STABILITY_SQL = f"""
WITH sampled AS MATERIALIZED {sql.SAMPLED_TRAINING}, unsampled AS MATERIALIZED {sql.TRAINING},
users AS MATERIALIZED {sql.USERS},
of_sample AS MATERIALIZED {sql.itemsets("sampled")},
of_whole AS MATERIALIZED {sql.itemsets("unsampled")}
SELECT 'itemset' AS kind, {sql.space_separated("members")} AS subject,
    {_support_count_sql("sampled")} AS sample_value, {_support_count_sql("unsampled")} AS whole_value
FROM (SELECT items AS members FROM (FROM of_sample UNION ALL FROM of_whole)
      GROUP BY items HAVING count(*) = 1)
UNION ALL
SELECT 'recommendation', line_no::VARCHAR, a.item, b.item
FROM {sql.recommendations("users", "line_no", sql.rules("(FROM of_sample)"))} a
JOIN {sql.recommendations("users", "line_no", sql.rules("(FROM of_whole)"))} b USING (line_no)
WHERE a.item != b.item
"""
