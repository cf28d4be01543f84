"""Queries that backfill the streaming jobs from warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from basketmine.execution import new_scratch_dir
from basketmine.functions.sets import join_with_spaces
from basketmine.queries import sql
from basketmine.queries.recommendations import RECOMMEND_SQL
from basketmine.sources.replay import split_by_arrival
from basketmine.sources.text import write_lines
from basketmine.sources.warehouse import read_table
from basketmine.streaming.carts import (
    CartRecommendationStream,
    TrendingItemStream,
    SessionBasketStream,
)
from basketmine.streaming.job import StreamJob
from basketmine.streaming.lines import ItemsetStream, RecommendationStream
from basketmine.streaming.purchases import (
    DailyPairStream,
    ItemCountStream,
    RuleMonitorStream,
)

# SQL expression that defines the arrival order of each table's rows.
_ARRIVAL_ORDER_EXPRS = {
    "basket_lines": "line_id",
    "user_lines": "line_id",
    "baskets": "unix_micros(received_at)",
    "basket_changes": "change_id",
    "cart_events": "unix_micros(received_at)",
}


def _backfill(
    job_class: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    table: str,
    *job_args: DataFrame,
) -> DataFrame:
    """Replay a table through a new job in two batches. The job stops after each batch, so the
    second run resumes from the checkpoint, as a scheduled job would."""
    run_dir = new_scratch_dir(spark)
    job = job_class(spark, f"{run_dir}/arrivals", run_dir, *job_args)
    for batch in split_by_arrival(
        read_table(spark, data_dir, table), _ARRIVAL_ORDER_EXPRS[table]
    ):
        if job.source_format == "text":
            write_lines(batch, job.source, "append")
        else:
            batch.write.parquet(job.source, "append")
        job.catch_up()
    return job.result()


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend one item per incoming user line using the active rules."""
    rules = read_table(spark, data_dir, "stored_rules")
    return _backfill(RecommendationStream, spark, data_dir, "user_lines", rules)


STREAM_RECOMMENDATIONS_SQL = RECOMMEND_SQL


def stream_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact frequent itemsets of the training file, updated as each batch arrives."""
    model = _backfill(ItemsetStream, spark, data_dir, "basket_lines")
    return model.select(join_with_spaces("items").alias("itemset"), "freq")


STREAM_FREQUENT_ITEMSETS_SQL = f"""
SELECT {sql.space_separated("items")} AS itemset, freq FROM {sql.itemsets(sql.TRAINING)}"""


def stream_daily_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent item pairs per day, excluding baskets that arrived more than a day late."""
    return _backfill(DailyPairStream, spark, data_dir, "baskets")


STREAM_DAILY_PAIRS_SQL = f"""
WITH accepted AS MATERIALIZED (
    SELECT {sql.utc_date("bought_at")} AS sale_day, items FROM {sql.PURCHASES}
    WHERE epoch_us(received_at) - epoch_us(bought_at) <= 86400000000)
SELECT sale_day, item_a, item_b, freq, freq / n AS support
FROM {sql.pairs("accepted", "sale_day")}
JOIN (SELECT sale_day, count(*) AS n FROM accepted GROUP BY sale_day) ON sale_day = part
WHERE item_a < item_b AND freq >= greatest(3, ceil(0.092::DOUBLE * n))"""


def stream_rule_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly observed versus stored confidence for the active high-confidence rules."""
    rules = read_table(spark, data_dir, "stored_rules")
    return _backfill(RuleMonitorStream, spark, data_dir, "baskets", rules)


_DATED_PURCHASES = f"(FROM {sql.PURCHASES} WHERE bought_at IS NOT NULL)"

STREAM_RULE_MONITOR_SQL = f"""
SELECT rule_id, date_trunc('week', {sql.utc_date("bought_at")})::DATE AS week_start,
    count(*) AS n_antecedent, count(*) FILTER (list_contains(items, consequent)) AS n_both,
    n_both / n_antecedent AS observed, confidence
FROM {sql.containment_join(_DATED_PURCHASES, f"(FROM {sql.VALID_RULES} WHERE confidence >= 0.8)")}
GROUP BY rule_id, week_start, confidence"""


def stream_corrected_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts after applying the stream of basket corrections and voids."""
    baskets = read_table(spark, data_dir, "baskets")
    return _backfill(ItemCountStream, spark, data_dir, "basket_changes", baskets)


STREAM_CORRECTED_ITEM_COUNTS_SQL = f"""
SELECT item, freq, freq >= ceil(0.092::DOUBLE * n) AS is_frequent
FROM {sql.item_counts(f"(FROM {sql.CHANGED_BASKETS} WHERE items IS NOT NULL)")}"""


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 items by add-to-cart count in each seven-day sliding window."""
    return _backfill(TrendingItemStream, spark, data_dir, "cart_events")


STREAM_TRENDING_ITEMS_SQL = f"""
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, item)::INTEGER AS place,
    item, count(*) AS n_adds
FROM (SELECT item, {sql.utc_date("event_at")} - unnest(range(7))::INTEGER AS window_start
      FROM {sql.DATED_EVENTS} WHERE kind = 'add' AND item IS NOT NULL)
GROUP BY window_start, item QUALIFY place <= 20"""


def stream_cart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest recommendation for each online cart after processing all of its events."""
    rules = read_table(spark, data_dir, "stored_rules")
    return _backfill(CartRecommendationStream, spark, data_dir, "cart_events", rules)


STREAM_CART_RECOMMENDATIONS_SQL = f"""
WITH cart AS MATERIALIZED {sql.carts(sql.DATED_EVENTS)}
SELECT cart_id, len(items)::INTEGER AS n_items, item, confidence
FROM cart JOIN {sql.recommendations("cart", "cart_id", sql.VALID_RULES)} USING (cart_id)"""


def stream_session_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one basket per shopper session; a session ends after 30 minutes of inactivity."""
    sessions = _backfill(SessionBasketStream, spark, data_dir, "cart_events")
    return sessions.withColumn("basket", join_with_spaces("items")).drop("items")


STREAM_SESSION_BASKETS_SQL = f"""
WITH paused AS (
    SELECT *, epoch_us(event_at) - epoch_us(lag(event_at) OVER (
        PARTITION BY shopper_id ORDER BY event_at)) > 1800000000 AS opens
    FROM {sql.DATED_EVENTS} WHERE shopper_id IS NOT NULL)
SELECT shopper_id, min(event_at) AS started_at, max(event_at) AS ended_at, count(*) AS n_events,
    {sql.space_separated("list_sort(list_distinct(list(item) FILTER (kind = 'add')))")} AS basket
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY shopper_id ORDER BY event_at) AS visit
      FROM paused)
GROUP BY shopper_id, visit"""
