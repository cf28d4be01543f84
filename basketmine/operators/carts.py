"""Build baskets from raw cart events.

Events have an ``event_id`` (shared by duplicates), ``cart_id``, ``shopper_id``, ``kind``,
``item`` and ``event_at``. Events with a null ``event_at`` are always ignored.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from basketmine.execution import MAX_ROWS_PER_KEY, Lookup


def extract_item_changes(events: DataFrame) -> DataFrame:
    """Extract add/remove events as ``cart_id``, ``item`` and a ``move`` struct that sorts by time.

    Other timestamped events produce a row with a null item, which only records that the cart exists.
    """
    return events.filter("event_at IS NOT NULL").selectExpr(
        "cart_id",
        "IF(kind IN ('add', 'remove'), item, NULL) AS item",
        "struct(event_at, event_id, kind <=> 'add' AS is_add) AS move",
        "kind <=> 'checkout' AS is_checkout",
    )


def get_latest_item_changes(
    changes: DataFrame, by: Sequence[str] = ("cart_id",)
) -> DataFrame:
    """Return the latest change per cart and item, regardless of duplicates or arrival order.
    Partial aggregation reduces a hot cart to one row per item before the shuffle."""
    return changes.groupBy(*by, "item").agg(expr("max(move) AS move"))


def find_hot_carts(events: DataFrame) -> Lookup:
    """Find carts whose event count exceeds roughly half of ``MAX_ROWS_PER_KEY``.

    Uses a sample in which a cart at the threshold has about 50 events. This only affects the plan.
    """
    limit = MAX_ROWS_PER_KEY.of(events)
    fraction = min(1.0, 100 / limit)
    sample_counts = (
        events.select("cart_id").sample(fraction, seed=0).groupBy("cart_id").count()
    )
    return Lookup.of(
        sample_counts.filter(col("count") > fraction * limit / 2).select("cart_id")
    )


def checked_out_baskets(events: DataFrame) -> DataFrame:
    """Return each cart's ``items``, sorted ascending, as of its first checkout (``checked_out_at``).

    Events are shuffled once, by cart. To avoid skew, events of hot carts stay distributed: they are
    joined to their checkout time and reduced to one row per item before being grouped by cart.
    """
    checkout_expr = "min(IF(is_checkout, move.event_at, NULL))"

    def build_baskets(changes: DataFrame) -> DataFrame:
        group_keys = ["cart_id", "checked_out_at"]
        latest = get_latest_item_changes(
            changes.filter("move.event_at <= checked_out_at"), group_keys
        )
        items_expr = "sort_array(collect_list(IF(move.is_add, item, NULL))) AS items"
        return latest.groupBy(group_keys).agg(expr(items_expr))

    def build_with_window(changes: DataFrame) -> DataFrame:
        window_expr = f"{checkout_expr} OVER (PARTITION BY cart_id) AS checked_out_at"
        return build_baskets(changes.selectExpr("*", window_expr))

    events = events.filter("kind IN ('add', 'remove', 'checkout')")
    changes = extract_item_changes(events)
    hot_carts = find_hot_carts(events)
    if hot_carts.n_rows == 0:
        return build_with_window(changes)
    hot_changes = hot_carts.join_to(changes, ["cart_id"])
    checkouts = hot_changes.groupBy("cart_id").agg(
        expr(f"{checkout_expr} AS checked_out_at")
    )
    hot_baskets = build_baskets(Lookup.of(checkouts).join_to(hot_changes, ["cart_id"]))
    return build_with_window(
        hot_carts.join_to(changes, ["cart_id"], "left_anti")
    ).union(hot_baskets)


def aggregate_partial_sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate already deduplicated events per shopper and time bucket of length ``gap``.

    A bucket is too short to contain an inactivity gap, so it belongs to a single session. The number
    of partial sessions per shopper is bounded by the time range, regardless of event volume.
    """
    time_bucket = expr(
        f"floor(unix_seconds(event_at) / {gap.total_seconds()}D) AS slot"
    )
    return (
        events.filter("event_at IS NOT NULL AND shopper_id IS NOT NULL")
        .groupBy("shopper_id", time_bucket)
        .agg(
            expr("min(event_at) AS started_at"),
            expr("max(event_at) AS ended_at"),
            expr("count(*) AS n_events"),
            expr("collect_set(IF(kind = 'add', item, NULL)) AS items"),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each shopper's partial or previously merged sessions that are at most ``gap`` apart.

    Each session has ``started_at``, ``ended_at``, ``n_events`` and the added ``items``, ascending.
    """
    window = "PARTITION BY shopper_id ORDER BY started_at, ended_at"
    prev_end = f"max(ended_at) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_session = f"unix_micros(started_at) - unix_micros({prev_end}) > {gap // timedelta(microseconds=1)}"
    session_items = (
        sessions.selectExpr("*", f"{is_new_session} AS opens")
        .selectExpr("*", f"count_if(opens) OVER ({window}) AS visit")
        .selectExpr("*", "posexplode_outer(items) AS (position, item)")
    )
    return (
        session_items.groupBy("shopper_id", "visit")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(IF(position > 0, 0, n_events)) AS n_events"),
            expr("sort_array(collect_set(item)) AS items"),
        )
        .drop("visit")
    )
