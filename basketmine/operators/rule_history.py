"""Track rule validity intervals for a model retrained daily on a sliding window."""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    date_from_unix_date,
    expr,
    get,
    lit,
)

from basketmine.execution import Lookup, create_literal_table, materialize
from basketmine.functions.sets import array_literal
from basketmine.functions.thresholds import support_count
from basketmine.operators.counting import count_itemsets
from basketmine.operators.items import Census, rank_items
from basketmine.operators.mining import mine_anchors

# Windows are mined together only if their thresholds differ by less than this factor.
_THRESHOLD_RATIO = 1.5


def mine_window_itemsets(
    baskets: DataFrame,
    basket_counts: Mapping[int, int],
    run_days: list[int],
    window_days: int,
    min_support: float,
    min_count: int,
) -> DataFrame:
    """Mine the frequent itemsets of the window ending on each ``day`` in ``run_days``.

    ``basket_counts`` maps each ``day`` to its number of baskets. Windows that overlap by at least
    half are grouped into a *span*, which is mined once at their lowest threshold. The resulting
    candidates are counted per day and summed per window, so each basket is read for a few spans
    rather than for every window that contains it.
    """
    spark = baskets.sparkSession
    days = sorted(basket_counts)
    min_counts, spans = {}, defaultdict(dict)
    for day in run_days:
        window = days[
            bisect_left(days, day - window_days + 1) : bisect_left(days, day + 1)
        ]
        min_counts[day] = support_count(
            sum(map(basket_counts.get, window)), min_support, min_count
        )
        spans[2 * day // window_days, int(math.log(min_counts[day], _THRESHOLD_RATIO))][
            day
        ] = window
    rows = [
        (span_id, min(map(min_counts.get, windows)), day)
        for span_id, windows in enumerate(spans.values())
        for day in set().union(*windows.values())
    ]
    span_days = Lookup.of_constant(
        create_literal_table(spark, rows, "span int, min_count bigint, day int")
    )

    span_baskets = span_days.join_to(baskets.select("day", "items"), ["day"])
    frequent = Census.of(span_baskets, ["span", "min_count"]).counts.filter(
        "freq >= min_count"
    )
    ranked = rank_items(frequent, ["span"])
    candidates = span_days.join_to(
        mine_anchors(span_baskets, ranked, ranked, ["span"]), ["span"]
    )
    daily_counts = count_itemsets(
        baskets, candidates.select("day", "items").distinct(), ["day"]
    )

    # A rolling sum only misses days if the itemset is not a candidate, so it is infrequent anyway.
    window = f"PARTITION BY items ORDER BY day RANGE {window_days - 1} PRECEDING"
    totals = daily_counts.withColumn("freq", expr(f"sum(freq) OVER ({window})"))
    thresholds = create_literal_table(
        spark, list(min_counts.items()), "day int, floor bigint"
    )
    itemsets = Lookup.of_constant(thresholds).join_to(
        totals, ["day"], "left_semi", "freq >= floor"
    )
    return materialize(itemsets)


def extend_history(
    history: DataFrame, rules: DataFrame, run_days: list[int]
) -> DataFrame:
    """Extend an SCD Type 2 history with the ``rules`` valid on each ``day`` of later ``run_days``.

    Each history row covers consecutive run days on which a rule was valid. ``valid_from`` is the
    first such day and ``confidence`` is the value on that day. ``valid_to`` is the first run day
    without the rule, or null if the rule is still valid.
    """
    calendar = array_literal(run_days, "int")
    runs = rules.select(
        "antecedent",
        "consequent",
        date_from_unix_date("day").alias("valid_from"),
        "confidence",
        array_position(calendar, col("day")).alias("run"),
    )
    # Treat open intervals as run 0, the last run already recorded in the history.
    open_rows = (
        history.filter("valid_to IS NULL").drop("valid_to").withColumn("run", lit(0))
    )
    interval_id = (
        "run - row_number() OVER (PARTITION BY antecedent, consequent ORDER BY run)"
    )
    intervals = (
        runs.unionByName(open_rows)
        .selectExpr("*", f"{interval_id} AS stretch")
        .groupBy("antecedent", "consequent", "stretch")
        .agg(
            expr("min(valid_from) AS valid_from"),
            date_from_unix_date(get(calendar, expr("int(max(run))"))).alias("valid_to"),
            expr("min_by(confidence, run) AS confidence"),
        )
    )
    return history.filter("valid_to IS NOT NULL").unionByName(intervals.drop("stretch"))
