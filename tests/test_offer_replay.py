"""Tests for offer replay outcomes and efficiency, using synthetic cart event logs."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from basketmine.execution import create_literal_table, materialize, union_all
from basketmine.functions.kernels import first_rules
from basketmine.operators import offer_replay
from tests.helpers import assert_rows

START = datetime(2025, 1, 1, tzinfo=UTC)


def run_replay(spark, events, rules):
    """Replay (event_id, cart_id, kind, item, offset_seconds) events, assigning rule IDs from 0."""
    event_rows = [
        (*fields, None if offset is None else START + timedelta(seconds=offset))
        for *fields, offset in events
    ]
    event_schema = (
        "event_id bigint, cart_id bigint, kind string, item int, event_at timestamp_ltz"
    )
    rule_schema = (
        "rule_id bigint, antecedent array<int>, consequent int, confidence double"
    )
    return offer_replay.replay_offers(
        create_literal_table(spark, event_rows, event_schema),
        create_literal_table(
            spark, [(n, *rule) for n, rule in enumerate(rules)], rule_schema
        ),
    )


def reference_replay(events, rules):
    """Return the outcomes of replaying deduplicated events in order, skipping null timestamps."""
    carts, outcomes = {}, {}
    valid_events = {event for event in events if event[-1] is not None}
    for event_id, cart_id, kind, item, _ in sorted(
        valid_events, key=lambda event: (event[-1], event[0])
    ):
        cart_items = carts.setdefault(cart_id, set())
        if kind == "add" and item is not None:
            cart_items.add(item)
            if (cart_id, item) in outcomes:
                outcomes[cart_id, item][-2] = True
        elif kind == "remove":
            cart_items.discard(item)
        elif kind == "checkout":
            for purchased_item in cart_items:
                if (cart_id, purchased_item) in outcomes:
                    outcomes[cart_id, purchased_item][-1] = True
        matching_rules = [
            (-confidence, consequent, rule_id)
            for rule_id, (antecedent, consequent, confidence) in enumerate(rules)
            if cart_items >= set(antecedent) and consequent not in cart_items
        ]
        if matching_rules:
            neg_confidence, offer, rule_id = min(matching_rules)
            outcomes.setdefault(
                (cart_id, offer), [event_id, rule_id, -neg_confidence, False, False]
            )
    return [(*key, *outcome) for key, outcome in outcomes.items()]


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_handles_edge_case_and_duplicate_events_across_batches(
    spark, configure, any_plan, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(8)
    choice, items = rng.choice, range(14)
    rules = [
        (
            sorted(rng.sample(items, choice([1, 2, 3]))),
            choice(items),
            choice([0.3, 0.5, 0.9]),
        )
        for _ in range(150)
    ]
    kinds = ["add"] * 5 + ["remove", "remove", "checkout", "view", None]
    events = [
        (
            n,
            choice([0, choice(range(40))]),
            choice(kinds),
            choice([*items, 99, None]),
            choice(range(50)),
        )
        for n in range(900)
    ]
    events += [*events[::5], (900, 3, "add", 1, None), (901, 77, "add", 1, None)]
    assert_rows(run_replay(spark, events, rules), reference_replay(events, rules))


def test_replay_emits_only_rows_that_affect_outcomes(spark, monkeypatch):
    output_dfs = []

    def spy_union_all(dfs):
        output_dfs.append(materialize(union_all(dfs)))
        return output_dfs[-1]

    monkeypatch.setattr(offer_replay, "union_all", spy_union_all)
    rules = [([0], 50, 0.9), *(([60], item, 0.5) for item in range(1, 10))]
    steps = [*(("add", item) for item in range(10)), ("checkout", None)]
    events = [
        (20 * c + n, c, *step, n) for c in range(200) for n, step in enumerate(steps)
    ]
    assert_rows(run_replay(spark, events, rules), reference_replay(events, rules))
    assert output_dfs[0].count() < 400


def test_null_arrays_are_not_passed_to_python_workers(spark, monkeypatch, any_plan):
    log_dfs = []
    original_replay = offer_replay._replay

    def spy_replay(log_df, *args):
        log_dfs.append(log_df)
        return original_replay(log_df, *args)

    monkeypatch.setattr(offer_replay, "_replay", spy_replay)
    events = [(n, n // 50, "add", n % 9, n) for n in range(100)]
    rules = [([0, 1], 8, 0.5)]
    assert_rows(run_replay(spark, events, rules), reference_replay(events, rules))
    assert log_dfs[0].filter("opening IS NULL").isEmpty()


def test_prunes_rules_with_absent_antecedent_items(spark, monkeypatch):
    def select_rules_with_limit(rule_matches):
        if len(rule_matches) > 2:
            raise MemoryError("too many rules are tried")
        return first_rules(rule_matches)

    monkeypatch.setattr(offer_replay, "first_rules", select_rules_with_limit)
    rules = [
        *(([0, absent], 1, 0.9) for absent in range(100, 400)),
        ([0], 2, 0.5),
        ([1], 3, 0.7),
    ]
    events = [(n, n // 4, "add", n % 4, n) for n in range(100)]
    events += [(n, n, "view", 100, n) for n in range(100, 200)]
    assert_rows(run_replay(spark, events, rules), reference_replay(events, rules))
