"""Queries that run the table publishing and maintenance jobs on warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from basketmine.execution import new_scratch_dir, repartition_small_scan
from basketmine.functions.sets import join_with_spaces
from basketmine.operators.itemsets import compare_models
from basketmine.plans import baskets, models, rules
from basketmine.queries import sql
from basketmine.sources.warehouse import read_table

_MINED_RULES = (
    f"(FROM {sql.rules(sql.itemsets(sql.PURCHASES))} WHERE confidence >= 0.8)"
)


def confident_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the high-confidence rules mined from the baskets and return the output table."""
    output_dir = new_scratch_dir(spark)
    rules.confident_rules_job(read_table(spark, data_dir, "baskets"), output_dir)
    return spark.read.parquet(output_dir).withColumn(
        "antecedent", join_with_spaces("antecedent")
    )


CONFIDENT_RULES_JOB_SQL = f"""
SELECT {sql.space_separated("antecedent")} AS antecedent, consequent, freq, confidence FROM {_MINED_RULES}"""


def rule_table_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly mined high-confidence rules into the active rules and return the result."""
    table_path = new_scratch_dir(spark)
    stored_rules = read_table(spark, data_dir, "stored_rules")
    rules.rule_table_merge_job(
        read_table(spark, data_dir, "baskets"), stored_rules, table_path
    )
    return (
        rules.rule_table(spark, table_path)
        .read()
        .withColumn("antecedent", join_with_spaces("antecedent"))
    )


RULE_TABLE_MERGE_JOB_SQL = f"""
SELECT {sql.space_separated("antecedent")} AS antecedent, consequent,
    coalesce(fresh.confidence, stored.confidence) AS confidence,
    CASE WHEN fresh.confidence IS NULL THEN 'kept'
         WHEN stored.confidence IS NULL THEN 'inserted' ELSE 'updated' END AS status
FROM {_MINED_RULES} fresh FULL JOIN (
    SELECT antecedent, consequent, max(confidence) AS confidence
    FROM {sql.VALID_RULES} GROUP BY ALL
) stored USING (antecedent, consequent)"""


def basket_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket table after merging all updates, deletes and inserts into it."""
    table_path = new_scratch_dir(spark)
    changes = read_table(spark, data_dir, "basket_changes")
    baskets.basket_upsert_job(
        read_table(spark, data_dir, "baskets"), changes, table_path
    )
    return (
        baskets.BasketTable(spark, table_path)
        .read()
        .selectExpr("* EXCEPT (change_id)", "change_id")
    )


BASKET_UPSERT_JOB_SQL = f"SELECT * EXCLUDE (items) FROM {sql.CHANGED_BASKETS}"


def itemset_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored model's itemsets before and after applying the basket changes."""
    run_dir = new_scratch_dir(spark)
    basket_table = baskets.BasketTable(spark, f"{run_dir}/baskets")
    basket_table.create(read_table(spark, data_dir, "baskets"))
    models.itemset_refresh_job(spark, f"{run_dir}/baskets", f"{run_dir}/model")
    basket_table.merge(read_table(spark, data_dir, "basket_changes"))
    models.itemset_refresh_job(spark, f"{run_dir}/baskets", f"{run_dir}/model")
    model_table = models.ModelTable(spark, f"{run_dir}/model")
    return compare_models(model_table.read(0), model_table.read()).select(
        join_with_spaces("items").alias("itemset"), "freq_before", "freq_after"
    )


ITEMSET_REFRESH_JOB_SQL = f"""
SELECT {sql.space_separated("items")} AS itemset, earlier.freq AS freq_before, later.freq AS freq_after
FROM {sql.itemsets(sql.PURCHASES)} earlier
FULL JOIN {sql.itemsets(f"(FROM {sql.CHANGED_BASKETS} WHERE items IS NOT NULL)")} later
USING (items)"""


def rule_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each high-confidence rule, with nightly retraining on a
    trailing four-week window."""
    table_path = new_scratch_dir(spark)
    rules.rule_history_job(
        repartition_small_scan(read_table(spark, data_dir, "baskets"), "basket_id"),
        table_path,
    )
    return (
        rules.history_table(spark, table_path)
        .read()
        .withColumn("antecedent", join_with_spaces("antecedent"))
    )


_DATED_PURCHASES = f"""(
    SELECT {sql.utc_date("bought_at")} AS day, items FROM {sql.PURCHASES}
    WHERE bought_at IS NOT NULL)"""
_WINDOWS = f"""(
    SELECT run_day, items FROM (SELECT DISTINCT day AS run_day FROM {_DATED_PURCHASES})
    JOIN {_DATED_PURCHASES} ON day BETWEEN run_day - 27 AND run_day)"""

RULE_HISTORY_JOB_SQL = f"""
WITH calendar AS (
    SELECT day, row_number() OVER (ORDER BY day) AS run, lead(day) OVER (ORDER BY day) AS next_day
    FROM (SELECT DISTINCT day FROM {_DATED_PURCHASES})),
held AS (
    SELECT *, run - row_number() OVER (PARTITION BY antecedent, consequent ORDER BY run) AS stretch
    FROM {sql.rules(sql.itemsets(_WINDOWS, 0.092, 10, "run_day"))} JOIN calendar ON day = part
    WHERE confidence >= 0.8)
SELECT {sql.space_separated("held.antecedent")} AS antecedent, consequent, min(day) AS valid_from,
    last(next_day ORDER BY day) AS valid_to, first(confidence ORDER BY day) AS confidence
FROM held GROUP BY held.antecedent, consequent, stretch
"""


def offer_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest cart recommendations, reporting whether each item was later added and purchased."""
    output_dir = new_scratch_dir(spark)
    stored_rules = read_table(spark, data_dir, "stored_rules")
    rules.offer_replay_job(
        read_table(spark, data_dir, "cart_events"), stored_rules, output_dir
    )
    return spark.read.parquet(output_dir)


OFFER_REPLAY_JOB_SQL = f"""
WITH log AS MATERIALIZED (SELECT *, (event_at, event_id) AS moment FROM {sql.DATED_EVENTS}),
contents AS MATERIALIZED (
    SELECT event_id, list(item) AS items FROM (
        SELECT now.event_id, move.item FROM log now
        JOIN log move ON move.cart_id = now.cart_id AND move.moment <= now.moment
        WHERE move.kind IN ('add', 'remove') AND move.item IS NOT NULL
        GROUP BY ALL HAVING arg_max(move.kind, move.moment) = 'add')
    GROUP BY event_id),
offers AS (
    FROM {sql.matches("contents", sql.VALID_RULES)} QUALIFY row_number()
        OVER (PARTITION BY event_id ORDER BY confidence DESC, consequent, rule_id) = 1),
firsts AS (
    FROM offers JOIN log USING (event_id)
    QUALIFY row_number() OVER (PARTITION BY cart_id, consequent ORDER BY moment) = 1)
SELECT o.cart_id, consequent AS item, o.event_id, rule_id, confidence,
    count(*) FILTER (later.kind = 'add' AND later.item = consequent) > 0 AS was_added,
    count(*) FILTER (later.kind = 'checkout' AND consequent IN later.items) > 0 AS was_bought
FROM firsts o LEFT JOIN (FROM log LEFT JOIN contents USING (event_id)) later
    ON later.cart_id = o.cart_id AND later.moment > o.moment
GROUP BY ALL
"""
