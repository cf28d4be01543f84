"""Queries for event sequences within carts and across shopper visits."""

from pyspark.sql import DataFrame, SparkSession

from basketmine.execution import new_scratch_dir
from basketmine.functions.sets import join_with_spaces
from basketmine.operators import sequences
from basketmine.plans import baskets
from basketmine.queries import sql
from basketmine.sources.warehouse import read_purchases, read_table


def cart_baskets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct checked-out baskets from cart events and write them as a training file."""
    events = read_table(spark, data_dir, "cart_events")
    carts = baskets.cart_baskets_job(events, new_scratch_dir(spark))
    return carts.select(
        "cart_id", "checked_out_at", join_with_spaces("items").alias("basket")
    )


CART_BASKETS_JOB_SQL = f"""
WITH checkout AS (
    SELECT cart_id, min(event_at) AS checked_out_at FROM {sql.DATED_EVENTS}
    WHERE kind = 'checkout' GROUP BY cart_id),
in_time AS (FROM {sql.DATED_EVENTS} JOIN checkout USING (cart_id) WHERE event_at <= checked_out_at)
SELECT cart_id, checked_out_at, {sql.space_separated("items")} AS basket
FROM checkout JOIN {sql.carts("in_time")} USING (cart_id)"""


def cart_add_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequential patterns from add-to-cart events."""
    add_events = read_table(spark, data_dir, "cart_events").filter(
        "kind = 'add' AND item IS NOT NULL AND event_at IS NOT NULL"
    )
    sequence_events = add_events.selectExpr(
        "cart_id AS sequence_id", "struct(event_at, event_id) AS position", "item"
    )
    patterns = sequences.sequential_patterns(
        sequence_events, min_support=0.02, min_count=5
    )
    return patterns.select(join_with_spaces("items").alias("pattern"), "freq")


CART_ADD_SEQUENCES_SQL = f"""
WITH RECURSIVE step AS MATERIALIZED (
    SELECT cart_id, item, row_number() OVER (ORDER BY event_at, event_id) AS place
    FROM {sql.DATED_EVENTS} WHERE kind = 'add' AND item IS NOT NULL),
threshold AS MATERIALIZED (
    SELECT greatest(5, ceil(0.02::DOUBLE * count(DISTINCT cart_id))) FROM step),
matched(items, cart_id, reached) AS (
    SELECT DISTINCT []::INTEGER[], cart_id, 0::BIGINT FROM step
    UNION ALL
    SELECT list_append(items, item), cart_id, min(place)
    FROM matched JOIN step USING (cart_id) WHERE place > reached GROUP BY items, item, cart_id
    QUALIFY count(*) OVER (PARTITION BY items, item) >= (FROM threshold))
SELECT {sql.space_separated("items")} AS pattern, count(*) AS freq
FROM matched WHERE len(items) > 0 GROUP BY items"""


def next_visit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules linking a purchased item to the items bought on the shopper's next visit."""
    return sequences.next_visit_rules(
        read_purchases(spark, data_dir), min_support=0.001, min_count=5
    )


NEXT_VISIT_RULES_SQL = f"""
WITH transition AS MATERIALIZED (
    SELECT items, lead(items) OVER (PARTITION BY shopper_id ORDER BY bought_at, basket_id) AS later
    FROM {sql.PURCHASES} WHERE shopper_id IS NOT NULL AND bought_at IS NOT NULL
    QUALIFY later IS NOT NULL),
pair AS (
    SELECT item, next_item, count(*) AS freq
    FROM (SELECT item, unnest(later) AS next_item
          FROM (SELECT unnest(items) AS item, later FROM transition))
    GROUP BY ALL)
SELECT item, next_item, pair.freq, pair.freq / single.freq AS confidence
FROM pair JOIN {sql.item_counts("transition")} single USING (item)
WHERE pair.freq >= greatest(5, ceil(0.001::DOUBLE * n))"""
