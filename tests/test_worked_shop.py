"""Test batch and streaming queries on a 40-basket shop dataset against hand-computed results.

On the first Monday of February the shop sells {1, 2} twelve times, {1} four times and {3} four times.
On the first Monday of March, four weeks later, it sells {1, 2} four times and {3} sixteen times.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest

from basketmine.queries import all_queries
from tests.odd_warehouse import write_warehouse

EARLY = datetime(2025, 2, 3, 9, tzinfo=UTC)
LATE = datetime(2025, 3, 3, 9, tzinfo=UTC)
FEB, MAR = EARLY.date(), LATE.date()
SALES = [(1, EARLY, [1, 2])] * 12 + [(2, EARLY, [1])] * 4 + [(3, EARLY, [3])] * 4
SALES += [(1, LATE, [2, 1])] * 4 + [(3, LATE, [3])] * 16


def timestamp_at_minute(minute: int) -> datetime:
    return EARLY + timedelta(minutes=minute)


EVENTS = [
    (4, "remove", 2, 40),
    (1, "add", 1, 0),
    *[(2, "add", 2, 1)] * 2,
    (3, "checkout", None, 2),
]
TABLES = {
    "baskets": [
        (basket_id, shopper_id, 1, ts, ts, items)
        for basket_id, (shopper_id, ts, items) in enumerate(SALES)
    ],
    "basket_changes": [
        (1, 0, LATE, True, None, None, None, None),
        (2, 1, LATE, False, 1, 1, EARLY, [3]),
        (3, 1, EARLY, False, 1, 1, EARLY, [9]),
        (4, 100, LATE, False, 1, 1, LATE, [4]),
    ],
    "cart_events": [
        (
            event_id,
            1,
            1,
            event_type,
            item,
            timestamp_at_minute(minute),
            timestamp_at_minute(-event_id),
        )
        for event_id, event_type, item, minute in EVENTS
    ],
    "products": [(1, 7, 100, False), (2, 8, 100, None), (3, 7, 100, True)],
    "stored_rules": [
        (1, [1], 2, 0.9),
        (2, [1], 3, 0.9),
        (3, [1], 2, 0.5),
        (4, [9], 1, 1.0),
        (5, [], 1, 1.0),
    ],
    "user_lines": [(0, "1"), (2, "1 2"), (6, "x"), (8, "1")],
    "basket_lines": [(0, "1 2"), (4, "x"), (6, "1")],
    "archived_itemsets": [
        (1, [1], 5),
        (1, [1], 6),
        (1, [2, 1], 7),
        (1, [], 3),
        (1, [2], 0),
    ],
}
EXPECTED = {
    "closed_and_maximal_itemsets": [
        ("1", 20, False),
        ("1 2", 16, True),
        ("3", 20, True),
    ],
    "model_archive_audit": [(1, 5, 2, 2, 1, 1, 1)],
    "support_sweep": [
        (support_permille, min_count, 4, 3, 2, 2, 2)
        for support_permille, min_count in [
            (20, 5),
            (50, 5),
            (92, 5),
            (150, 6),
            (300, 12),
        ]
    ],
    "monthly_itemset_drift": [
        ("1", FEB.replace(day=1), 16, 0.8, None),
        ("1", MAR.replace(day=1), 4, 0.2, 0.25),
        *[(itemset, FEB.replace(day=1), 12, 0.6, None) for itemset in ("2", "1 2")],
        *[(itemset, MAR.replace(day=1), 4, 0.2, 1 / 3) for itemset in ("2", "1 2")],
        ("3", FEB.replace(day=1), 4, 0.2, None),
        ("3", MAR.replace(day=1), 16, 0.8, 4.0),
    ],
    "rule_interest_measures": [
        ("1", 2, 0.4, 0.8, 2.0, 3.0),
        ("2", 1, 0.4, 1.0, 2.0, None),
    ],
    "substitute_pairs": [(1, 3, 7, 0, 10.0)],
    "holdout_hit_rate": [
        (support_permille, confidence_percent, 24, n_hits, n_hits)
        for support_permille in (50, 92, 150)
        for confidence_percent, n_hits in [(0, 8), (80, 4)]
    ],
    "rule_usage": [(1, 2, 2), (2, 3, 1), (3, 2, 0), (4, 0, 0)],
    "top_n_recommendations": [
        *[(line_offset, 1, 2, 0.9, 1) for line_offset in (0, 8)],
        *[(line_offset, 2, 3, 0.9, 2) for line_offset in (0, 8)],
        (2, 1, 3, 0.9, 2),
    ],
    "campaign_audiences": [(3, 1, 1, 0.9), (3, 2, 2, 0.9)],
    "basket_size_quantiles": [(1, 40, 2, 1, 2, 2)],
    "basket_outlier_scores": [
        (
            (basket_id, 2, 3, 52 / 72, 1.0)
            if len(items) == 2
            else (basket_id, 1, 1, 20 / 72, 1.0)
        )
        for basket_id, (*_, items) in enumerate(SALES)
    ],
    "recommendations_per_store": [
        (basket_id, 1, 2, 0.8) if items == [1] else (basket_id, 1, 0, 0.0)
        for basket_id, (*_, items) in enumerate(SALES)
    ],
    "rule_history_job": [("2", 1, FEB, MAR, 1.0)],
    "offer_replay_job": [
        (1, 2, 1, 1, 0.9, True, True),
        (1, 3, 2, 2, 0.9, False, False),
    ],
    "stream_recommendations": [(0, 2, 0.9), (2, 3, 0.9), (6, 0, 0.0), (8, 2, 0.9)],
    "stream_frequent_itemsets": [("1", 2), ("2", 1), ("1 2", 1)],
    "stream_daily_pairs": [(FEB, 1, 2, 12, 0.6), (MAR, 1, 2, 4, 0.2)],
    "stream_rule_monitor": [
        (1, FEB, 16, 12, 0.75, 0.9),
        (2, FEB, 16, 0, 0.0, 0.9),
        (1, MAR, 4, 4, 1.0, 0.9),
        (2, MAR, 4, 0, 0.0, 0.9),
    ],
    "stream_corrected_item_counts": [
        (1, 18, True),
        (2, 14, True),
        (3, 21, True),
        (4, 1, False),
    ],
    "stream_trending_items": [
        (FEB - timedelta(day_offset), item, item, 1)
        for day_offset in range(7)
        for item in (1, 2)
    ],
    "stream_cart_recommendations": [(1, 1, 2, 0.9)],
    "stream_session_baskets": [
        (1, EARLY, timestamp_at_minute(2), 3, "1 2"),
        (1, timestamp_at_minute(40), timestamp_at_minute(40), 1, ""),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries in a thread pool and yield their futures, keyed by query name."""
    warehouse_dir = write_warehouse(tmp_path_factory.mktemp("shop"), TABLES)

    def run_query(name):
        return all_queries()[name](spark, warehouse_dir).toArrow().to_pylist()

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {case["name"]: pool.submit(run_query, **case) for case in selected_cases}


def round_and_sort_rows(rows) -> list:
    return sorted(
        tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in rows
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert round_and_sort_rows(
        row.values() for row in results[name].result()
    ) == round_and_sort_rows(EXPECTED[name])
