"""Replay cart events against rules to find the offers they would have made, and their outcomes.

Events are range-partitioned and sorted, so a hot cart is spread across multiple tasks. Each task
receives the cart's state at the start of its range and encodes its events as one bitmap per item,
with one bit per event, so the cost does not depend on cart size. Each block of events is evaluated
only against the rules whose antecedent items all occur in that block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_micros

from basketmine.execution import Lookup, materialize, get_shuffle_partitions, union_all
from basketmine.functions.kernels import (
    RuleGroup,
    ItemsetMatcher,
    build_cart_bitmaps,
    first_rules,
    find_set_bits,
)
from basketmine.operators.carts import extract_item_changes, get_latest_item_changes
from basketmine.operators.ordering import ROW_BITS
from basketmine.operators.recommend import RuleSet


def replay_offers(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per ``cart_id`` and ``item`` offered by the top-ranked rule after any event.

    ``event_id``, ``rule_id`` and ``confidence`` come from the first such offer. ``was_added`` is
    true if a later event adds the item, and ``was_bought`` if a later checkout contains it. Rule
    sets over the broadcast limit are replayed in chunks, keeping the best offer for each event.
    """
    log = _with_initial_cart_state(extract_item_changes(events))
    rule_chunks = Lookup.of(rules).slices()
    is_contested = len(rule_chunks) > 1
    replayed = union_all(
        _replay(log, RuleSet(chunk), is_contested) for chunk in rule_chunks
    )
    if is_contested:
        window = "PARTITION BY event_id, role ORDER BY confidence DESC, item, rule_id"
        replayed = replayed.selectExpr("*", f"rank() OVER ({window}) AS place")
        replayed = replayed.filter("role != 'offer' OR place = 1")
    replayed = replayed.selectExpr("*", "struct(event_at, event_id) AS moment")
    outcomes = replayed.groupBy("cart_id", "item").agg(
        expr(
            "min(IF(role = 'offer', struct(moment, rule_id, confidence), NULL)) AS offer"
        ),
        expr("max(IF(role = 'add', moment, NULL)) AS added"),
        expr("max(IF(role = 'purchase', moment, NULL)) AS bought"),
    )
    return outcomes.filter("offer IS NOT NULL").selectExpr(
        "cart_id",
        "item",
        "offer.moment.event_id",
        "offer.rule_id",
        "offer.confidence",
        "coalesce(added > offer.moment, false) AS was_added",
        "coalesce(bought > offer.moment, false) AS was_bought",
    )


def _with_initial_cart_state(changes: DataFrame) -> DataFrame:
    """Sort item changes and add the cart's prior items (``opening``) to each task's first row."""
    sort_keys = ["cart_id", "move.event_at", "move.event_id"]
    partitions = get_shuffle_partitions(changes)
    sorted_df = changes.repartitionByRange(partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS row")
    )
    sorted_df = sorted_df.selectExpr("*", f"int(shiftright(row, {ROW_BITS})) AS task")
    first_rows_by_cart = sorted_df.filter(f"row % {1 << ROW_BITS} = 0").groupBy(
        "cart_id"
    )
    boundary_carts = Lookup.of(first_rows_by_cart.agg(expr("max(task) AS last_task")))
    prior_changes = boundary_carts.join_to(
        sorted_df.filter("item IS NOT NULL"), ["cart_id"], condition="task < last_task"
    )
    # Forward-fill each task's last change to an item, through the next task that changes that item.
    until_expr = "nvl(lead(task) OVER (PARTITION BY cart_id, item ORDER BY task), last_task) AS until"
    latest_changes = get_latest_item_changes(
        prior_changes, ["cart_id", "task", "last_task"]
    ).selectExpr("*", until_expr)
    later_tasks = expr("explode(sequence(task + 1, until)) AS task")
    cart_items = latest_changes.filter("move.is_add").select("item", later_tasks)
    cart_items = cart_items.groupBy(expr(f"shiftleft(bigint(task), {ROW_BITS}) AS row"))
    initial_states = Lookup.of(cart_items.agg(expr("collect_list(item) AS opening")))
    log = initial_states.join_to(sorted_df, ["row"], "left")
    if not initial_states.fits_broadcast:
        log = log.repartitionById(partitions, "task").sortWithinPartitions("row")
    # Use empty arrays: Spark's Arrow writer takes quadratic time on consecutive null arrays.
    initial_state_expr = "coalesce(opening, array()) AS opening"
    log = log.selectExpr("cart_id", "move.*", "item", "is_checkout", initial_state_expr)
    return log.withColumn("event_at", unix_micros("event_at"))


def _replay(log: DataFrame, rules: RuleSet, is_contested: bool) -> DataFrame:
    """Return the offers, adds and purchases that can affect an outcome, tagged by ``role``.

    Within a block of events, only a rule's first offer to each cart is emitted, unless
    ``is_contested`` indicates that rules in other chunks may outrank it. Adds and purchases are
    emitted for items offered to the same cart, and for the block's first cart, which may have
    received offers in an earlier block.
    """
    broadcast_rules = rules.best_first

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, consequents = RuleGroup(broadcast_rules.value).matching
        items = matcher.items
        current_cart_id = None
        cart_state = np.empty(0, int)

        def encode_items(values: pa.Array) -> np.ndarray:
            return pc.index_in(values, items).fill_null(-1).to_numpy()

        def build_records(
            role: str, event_idx: np.ndarray, codes: np.ndarray, rule_idx=None
        ) -> pa.Table:
            rule_info = broadcast_rules.value.select(["rule_id", "confidence"])
            rule_info = rule_info.take(
                pa.nulls(len(event_idx), pa.int64()) if rule_idx is None else rule_idx
            )
            event_info = events.select(["cart_id", "event_at", "event_id"]).take(
                event_idx
            )
            roles = pa.repeat(role, len(event_idx))
            return pa.table(
                [*event_info.columns, roles, items.take(codes), *rule_info.columns],
                column_names,
            )

        def build_outcome_records(
            role: str, event_idx: np.ndarray, codes: np.ndarray
        ) -> pa.Table:
            is_relevant = (cart_starts[event_idx] == 0) | np.isin(
                cart_starts[event_idx] * len(items) + codes, offer_keys
            )
            return build_records(role, event_idx[is_relevant], codes[is_relevant])

        consequent_codes = encode_items(consequents)
        unique_consequents = np.unique(consequent_codes)
        antecedents = broadcast_rules.value["antecedent"].combine_chunks()
        antecedents = pa.ListArray.from_arrays(
            antecedents.offsets, encode_items(antecedents.values)
        )
        for events in (
            batch[block] for batch in batches for block in matcher.blocks(len(batch))
        ):
            cart_ids, codes = events["cart_id"].to_numpy(), encode_items(events["item"])
            if cart_ids[0] != current_cart_id:
                cart_state = np.setdiff1d(
                    encode_items(events["opening"][:1].flatten()), [-1]
                )
            change_idx = np.flatnonzero(codes >= 0)
            is_add = np.asarray(events["is_add"])
            bitmaps = build_cart_bitmaps(
                cart_ids.searchsorted(cart_ids, "right"),
                np.append(np.zeros(len(cart_state), int), change_idx),
                np.append(cart_state, codes[change_idx]),
                np.append(np.ones(len(cart_state), bool), is_add[change_idx]),
                len(items),
            )
            # A rule can only match if all of its antecedent items occur in this block.
            is_present = bitmaps.any(axis=1)
            candidate_rules = np.flatnonzero(
                matcher.holders(is_present[:, None].astype(np.uint64))
            )
            block_matcher = ItemsetMatcher(antecedents.take(candidate_rules))
            rule_matches = (
                block_matcher.holders(bitmaps[block_matcher.items.to_numpy()])
                & ~bitmaps[consequent_codes[candidate_rules]]
            )
            best_idx, event_idx = find_set_bits(first_rules(rule_matches))
            rule_idx, cart_starts = candidate_rules[best_idx], cart_ids.searchsorted(
                cart_ids
            )
            if not is_contested:
                is_first = (
                    np.diff(rule_idx * len(events) + cart_starts[event_idx], prepend=-1)
                    != 0
                )
                rule_idx, event_idx = rule_idx[is_first], event_idx[is_first]
            offer_keys = (
                cart_starts[event_idx] * len(items) + consequent_codes[rule_idx]
            )
            add_idx = np.flatnonzero(is_add & np.isin(codes, unique_consequents))
            checkout_mask = np.pad(
                np.asarray(events["is_checkout"]), (0, 64 - len(events) % 64)
            )
            checkout_mask = np.packbits(checkout_mask, bitorder="little").view("<u8")
            present_consequents = unique_consequents[is_present[unique_consequents]]
            purchased_idx, checkout_idx = find_set_bits(
                bitmaps[present_consequents] & checkout_mask
            )
            is_last = (
                np.diff(
                    purchased_idx * len(events) + cart_starts[checkout_idx], append=-1
                )
                != 0
            )
            yield from build_records(
                "offer", event_idx, consequent_codes[rule_idx], rule_idx
            ).to_batches()
            yield from build_outcome_records(
                "add", add_idx, codes[add_idx]
            ).to_batches()
            yield from build_outcome_records(
                "purchase",
                checkout_idx[is_last],
                present_consequents[purchased_idx[is_last]],
            ).to_batches()
            word, bit = divmod(len(events) - 1, 64)
            current_cart_id = cart_ids[-1]
            cart_state = np.flatnonzero(bitmaps[:, word] >> bit & 1)

    schema = log.selectExpr(
        "cart_id",
        "event_at",
        "event_id",
        "'' AS role",
        "item",
        "0L AS rule_id",
        "0D AS confidence",
    ).schema
    column_names = schema.names
    return log.mapInArrow(replay_partition, schema.toNullable())
