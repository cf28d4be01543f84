"""Apply association rules to baskets.

A rule matches a basket that contains its antecedent but not its consequent. The best rule is the
one with the highest confidence, with ties broken by the smallest consequent.

The general strategy is a containment join, which produces one row per match. That is wasteful when
only the top rules are needed: a basket can match thousands of rules in a mined model, and each
step of rule chaining would shuffle all baskets. In those cases, a rule table within the broadcast
limit is applied map-side to basket bitmaps, and only larger tables fall back to the join.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from itertools import count, islice, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from basketmine.execution import Lookup, materialize_with_metrics, union_all
from basketmine.functions.kernels import (
    count_rule_matches,
    fire_rules,
    top_rules,
    pair_batches_with_rules,
)
from basketmine.operators.containment import PatternIndex
from basketmine.operators.ordering import top_per_group

_NOT_IN_BASKET = "NOT array_contains(items, consequent)"
# Unmatched rows have null rule columns; the null check excludes them from the minimum.
_BEST_RULE = "min(IF(consequent IS NULL, NULL, struct(-confidence AS doubt, consequent))) AS best"


class RuleSet:
    """Rules prepared for matching. Pass it to this module's functions in place of a rules
    DataFrame to reuse the preparation across multiple basket tables.

    If ``by`` is given, a rule only matches baskets with the same values in those columns.
    """

    def __init__(self, rules: DataFrame, by: Sequence[str] = ()):
        self.table = Lookup.of(rules.dropna(subset=list(by)) if by else rules)
        self.by = by
        id_cols = ["rule_id"] if "rule_id" in rules.columns else []
        columns = [*by, "antecedent", "consequent", "confidence", *id_cols]
        self.essentials = self.table.rows.select(columns)

    @classmethod
    def of(cls, rules: "DataFrame | RuleSet") -> "RuleSet":
        return rules if isinstance(rules, RuleSet) else cls(rules)

    @cached_property
    def index(self) -> PatternIndex:
        """The rules indexed by antecedent for the containment join."""
        return PatternIndex.of(self.table.rows, "antecedent", self.by)

    @cached_property
    def best_first(self) -> Broadcast:
        """The rules as a broadcast Arrow table, best first. They must fit the broadcast limit."""
        rules = self.essentials.toArrow()
        tiebreakers = [
            name for name in ("consequent", "rule_id") if name in rules.column_names
        ]
        ordered = rules.sort_by(
            [("confidence", "descending"), *product(tiebreakers, ["ascending"])]
        )
        return self.essentials.sparkSession.sparkContext.broadcast(ordered)


def match_rules(baskets: DataFrame, rules: DataFrame | RuleSet) -> DataFrame:
    """Return one row per basket and matching rule, with the columns of both."""
    index = (
        rules.index
        if isinstance(rules, RuleSet)
        else PatternIndex.of(rules, "antecedent")
    )
    return index.join_to(baskets, condition=_NOT_IN_BASKET)


def recommend(
    baskets: DataFrame, rules: DataFrame | RuleSet, default: object = 0
) -> DataFrame:
    """Replace each basket's ``items`` with the ``item`` and ``confidence`` of its best rule.

    The other columns, such as ``basket_id``, must uniquely identify the basket. If no rule matches
    or ``items`` is null, the item is ``default`` with a confidence of 0.0, which no rule can have.
    """
    rules = RuleSet.of(rules)
    keys = baskets.drop("items").columns
    if rules.table.fits_broadcast:
        kernel = partial(fire_rules, best_steps=1)
        recs = _apply_rules_map_side(baskets, rules, kernel, keep_unanswered=True)
    else:
        matches = rules.index.join_to(baskets, "left", _NOT_IN_BASKET)
        best = matches.groupBy(*keys).agg(expr(_BEST_RULE))
        recs = best.selectExpr(
            "*", "best.consequent AS item", "-best.doubt AS confidence"
        )
    item = coalesce("item", lit(default)).alias("item")
    return recs.select(*keys, item, expr("coalesce(confidence, 0D) AS confidence"))


def top_recommendations(
    baskets: DataFrame, rules: DataFrame | RuleSet, n: int
) -> DataFrame:
    """Return up to ``n`` recommendations per basket, ranked by ``place``.

    Each has the ``rule_id`` of the best rule for its item. The columns other than ``items`` must
    uniquely identify the basket.
    """
    rules = RuleSet.of(rules)
    keys = baskets.drop("items").columns
    if rules.table.fits_broadcast:
        recs = _apply_rules_map_side(baskets, rules, partial(top_rules, n=n))
        recs = recs.withColumnRenamed("step", "place")
    else:
        # Repartition by basket so the aggregation and the ranking share one shuffle.
        matches = (
            match_rules(baskets, rules).repartition(*keys).groupBy(*keys, "consequent")
        )
        best = matches.agg(expr("min(struct(-confidence AS doubt, rule_id)) AS best"))
        best = best.selectExpr(
            "*", "consequent AS item", "-best.doubt AS confidence", "best.*"
        )
        recs = top_per_group(best, ", ".join(keys), "confidence DESC, item", n)
    return recs.select(*keys, "item", "confidence", "rule_id", "place")


def rule_usage(baskets: DataFrame, rules: DataFrame | RuleSet) -> DataFrame:
    """For each ``rule_id``, count the baskets it matches (``n_applies``) and those for which it is
    the best rule (``n_wins``). Remaining ties are broken by the smallest ID."""
    rules = RuleSet.of(rules)
    zero_counts = rules.table.rows.selectExpr(
        "rule_id", "0L AS n_applies", "0L AS n_wins"
    )
    if rules.table.fits_broadcast:
        rules_bc = rules.best_first
        by = rules.by
        columns = zero_counts.columns

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            for batch, group in pair_batches_with_rules(batches, rules_bc.value, by):
                totals[group] = totals.get(group, 0) + count_rule_matches(
                    batch["items"], *group.matching
                )
            for group, (n_applies, n_wins) in totals.items():
                counts = pa.table([group.rules["rule_id"], n_applies, n_wins], columns)
                yield from counts.filter(n_applies > 0).to_batches()

        usage = baskets.select(*by, "items").mapInArrow(
            count_partition, zero_counts.schema
        )
    else:
        order = "confidence DESC, consequent, rule_id"
        rank = f"row_number() OVER (PARTITION BY basket_id ORDER BY {order})"
        usage = match_rules(baskets, rules).selectExpr(
            "rule_id", "1L", f"bigint({rank} = 1)"
        )
    sums = [F.sum(name).alias(name) for name in ("n_applies", "n_wins")]
    return zero_counts.union(usage).groupBy("rule_id").agg(*sums)


def complete_baskets(
    baskets: DataFrame, rules: DataFrame | RuleSet, steps: int
) -> DataFrame:
    """Greedily add the top recommendation to each basket, up to ``steps`` times. Return one row
    per ``basket_id`` and added ``item``, with its 1-based ``step`` and its ``confidence``.
    """
    if steps < 1:
        raise ValueError(f"steps must be at least 1, not {steps}")
    return _apply_rules(baskets, RuleSet.of(rules), steps)


def rule_closure(baskets: DataFrame, rules: DataFrame | RuleSet) -> DataFrame:
    """Add the consequents of all matching rules until a fixed point is reached. Return one row per
    ``basket_id`` and added ``item``, with its 1-based ``step``."""
    return _apply_rules(baskets, RuleSet.of(rules), None).select(
        "basket_id", "item", "step"
    )


def _apply_rules(
    baskets: DataFrame, rules: RuleSet, best_steps: int | None
) -> DataFrame:
    """Apply each basket's best rule up to ``best_steps`` times or, if it is None, apply all rules
    until a fixed point is reached."""
    if rules.by:
        raise ValueError("chains of rules are only followed within one rule table")
    baskets = baskets.select("basket_id", "items")
    if rules.table.fits_broadcast:
        added = _apply_rules_map_side(
            baskets, rules, partial(fire_rules, best_steps=best_steps)
        )
        return added.select("basket_id", "step", "item", "confidence")
    return _apply_rules_with_joins(baskets, rules, best_steps)


def _apply_rules_with_joins(
    baskets: DataFrame, rules: RuleSet, best_steps: int | None
) -> DataFrame:
    step_results = []
    for step in islice(count(1), best_steps):
        group_cols = (
            ["basket_id", "items"]
            if best_steps
            else ["basket_id", "items", "consequent"]
        )
        best = match_rules(baskets, rules).groupBy(*group_cols).agg(expr(_BEST_RULE))
        additions = best.groupBy("basket_id", "items").agg(
            expr("collect_list(best) AS added")
        )
        additions, metrics = materialize_with_metrics(additions, n="count(*)")
        step_results.append(
            additions.selectExpr("basket_id", f"{step} AS step", "inline(added)")
        )
        if metrics["n"] == 0:
            break
        baskets = additions.selectExpr(
            "basket_id", "concat(items, added.consequent) AS items"
        )
    return union_all(step_results).selectExpr(
        "basket_id", "step", "consequent AS item", "-doubt AS confidence"
    )


def _apply_rules_map_side(
    baskets: DataFrame, rules: RuleSet, kernel: Callable, keep_unanswered: bool = False
) -> DataFrame:
    """Return one row per basket and rule selected map-side by ``kernel``, with its ``step``."""
    rules_bc = rules.best_first
    by = rules.by
    key_schema = baskets.drop("items").schema
    template = rules.essentials.drop(*by, "antecedent").withColumnRenamed(
        "consequent", "item"
    )
    schema = StructType(
        [*key_schema, *template.selectExpr("*", "0 AS step").schema.toNullable()]
    )

    def apply_to_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, group in pair_batches_with_rules(batches, rules_bc.value, by):
            matches = list(kernel(batch["items"], *group.matching))
            unmatched = np.full(len(batch), keep_unanswered)
            for _, row_idx, _ in matches:
                unmatched[row_idx] = False
            matches.append((0, np.flatnonzero(unmatched), -1))
            steps, row_idx, rule_idx = np.hstack(
                [np.broadcast_arrays(*match) for match in matches]
            )
            basket_keys = batch.select(key_schema.names).take(row_idx)
            recs = group.rules.drop_columns([*by, "antecedent"])
            recs = recs.take(pa.array(rule_idx, mask=rule_idx < 0))
            columns = [*basket_keys.columns, *recs.columns, pa.array(steps, pa.int32())]
            yield from pa.table(columns, schema.names).to_batches()

    input_df = baskets.sortWithinPartitions(*by) if by else baskets
    return input_df.mapInArrow(apply_to_partition, schema)
