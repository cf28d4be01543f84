"""Exact frequent-itemset mining, with support for weighted baskets and multiple groups.

Each itemset is assigned to its *anchor*, its least frequent item, and can be mined from that
anchor's conditional baskets alone: the more frequent items of each basket that contains the anchor
(Li et al., 2008).

* If every anchor's conditional baskets fit in one task, they are shuffled by anchor and mined.
* Otherwise, a sample that does fit is mined at a lower threshold. The resulting candidates are
  counted map-side against all baskets and extended until the result is complete (Toivonen, 1996).

As a result, no task holds more than ``spark.basketmine.taskItems`` items per anchor, shuffle size
stays bounded as the data grows, and all counts are exact. An anchor whose output exceeds that limit
is mined again across multiple tasks, each handling a subset of the possible second items.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sort_array

from basketmine.execution import (
    MAX_TASK_ITEMS,
    Lookup,
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)
from basketmine.functions.kernels import (
    RevenueConstraint,
    frequent_subsets,
    concat_itemset_chunks,
)
from basketmine.functions.thresholds import DEFAULT_SUPPORT, validate_fraction
from basketmine.operators.baskets import (
    as_baskets,
    compact_baskets,
    item_prefixes,
    prune_baskets,
    to_weighted_baskets,
)
from basketmine.operators.counting import (
    count_itemsets,
    count_to_completion,
    extensions,
    sibling_pairs,
)
from basketmine.operators.items import Census, rank_items
from basketmine.operators.labels import with_labels

# Target sample count for an itemset at the support threshold. The sample is mined a few standard
# deviations below that, with a floor so random co-occurrences do not inflate the candidate set.
_GUESS_COUNT = 1000
_GUESS_MARGIN = 4
_GUESS_MIN_COUNT = 8


@dataclass(frozen=True)
class Model:
    """Mining result: frequent ``itemsets``, ``ranked`` frequent items and the item ``census``."""

    itemsets: DataFrame
    ranked: DataFrame
    census: Census


def mine(
    baskets: DataFrame,
    min_support: float = DEFAULT_SUPPORT,
    num_partitions: int | None = None,
    *,
    min_count: int = 1,
    by: Sequence[str] = (),
    max_size: int | None = None,
) -> Model:
    """Find every itemset in at least ``max(min_count, ceil(min_support * N))`` baskets.

    N is the total weight of the baskets, including empty ones. The baskets are scanned at least
    twice, so materialize them first if they are expensive to compute or non-deterministic.
    """
    validate_fraction("min_support", min_support)
    for name, value in (("num_partitions", num_partitions), ("max_size", max_size)):
        if value is not None and value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
    baskets = as_baskets(baskets)
    census = Census.of(baskets, by)
    ranked = rank_items(census.frequent(min_support, max(min_count, 1)), by)
    itemsets = mine_anchors(baskets, ranked, ranked, by, max_size, num_partitions)
    return Model(itemsets.drop("anchor"), ranked, census)


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float = DEFAULT_SUPPORT,
    num_partitions: int | None = None,
    *,
    min_count: int = 1,
) -> DataFrame:
    """Return only the itemsets from :func:`mine`: ``items`` and their exact ``freq``."""
    return mine(baskets, min_support, num_partitions, min_count=min_count).itemsets


def mine_frequent_pairs(
    baskets: DataFrame, census: Census, min_support: float, min_count: int = 1
) -> DataFrame:
    """Return the frequent 2-itemsets for each group in the baskets' ``census``.

    No search is needed: candidates are generated from the frequent items and counted map-side.
    """
    singletons = census.frequent(min_support, min_count).selectExpr(
        "*", "array(item) AS items"
    )
    counts = count_itemsets(
        baskets, extensions(singletons, [*census.by, "min_count"]), census.by
    )
    return counts.filter("freq >= min_count").drop("min_count")


def mine_anchored_itemsets(
    baskets: DataFrame, anchors: DataFrame, min_support: float, min_count: int = 1
) -> DataFrame:
    """Return the frequent itemsets whose ``anchor`` (least frequent item) is an ``item`` in
    ``anchors``. Other itemsets are excluded from the search."""
    ranked = rank_items(Census.of(baskets).frequent(min_support, min_count))
    return mine_anchors(
        baskets, ranked, materialize(ranked.join(anchors, "item", "left_semi"))
    )


def mine_anchors(
    baskets: DataFrame,
    ranked: DataFrame,
    anchors: DataFrame,
    by: Sequence[str] = (),
    max_size: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the itemsets that meet their anchor's ``min_count``, with ``freq`` and ``anchor``.

    ``ranked`` contains census rows with a ``rank``; only those items are considered. ``anchors`` is
    any subset of its rows, each with its own ``min_count``. The result is materialized.

    If ``ranked`` has a ``price`` and ``anchors`` has a ``min_revenue``, the search prunes branches
    where no itemset's revenue (count times summed prices) can reach that threshold. The result may
    still include some itemsets below it.
    """
    make_lookup = Lookup.of_constant if anchors.isLocal() else Lookup.of
    baskets, limit = to_weighted_baskets(baskets, by), MAX_TASK_ITEMS.of(baskets)
    partitions = num_partitions or get_shuffle_partitions(baskets)

    def build_conditional_baskets(
        df: DataFrame, selected_anchors: DataFrame
    ) -> DataFrame:
        compacted = compact_baskets(prune_baskets(df, ranked, by), by)
        prefixes = make_lookup(selected_anchors).join_to(
            item_prefixes(compacted, by), [*by, "item"]
        )
        return (
            _with_prices(prefixes, ranked, by)
            if _has_revenue_threshold(selected_anchors)
            else prefixes
        )

    if anchors.filter(f"volume > {limit}").isEmpty():
        itemsets = _mine_conditional_baskets(
            build_conditional_baskets(baskets, anchors), by, max_size, partitions
        )
    else:
        fraction_expr = f"least({limit} / volume, {_GUESS_COUNT} / min_count) AS share"
        anchors = anchors.selectExpr("*", fraction_expr)
        sampled_anchors = anchors.filter("share < 1")
        unsampled_anchors = anchors.filter("share >= 1")
        # Downsample the baskets to the largest sampling fraction before processing them, then
        # downsample the conditional baskets to each anchor's own fraction.
        max_fraction = f"{sampled_anchors.selectExpr('max(share)').first()[0]!r}D"
        sample = build_conditional_baskets(
            _downsample_weights(baskets, max_fraction, seed=1),
            _scale_thresholds(sampled_anchors),
        )
        sample_itemsets = _mine_conditional_baskets(
            _downsample_weights(sample, f"share / {max_fraction}", seed=2),
            by,
            max_size,
            partitions,
        )
        itemsets = _verify_candidates(
            baskets, ranked, sampled_anchors, sample_itemsets, by, max_size
        )
        if not unsampled_anchors.isEmpty():
            remaining_itemsets = _mine_conditional_baskets(
                build_conditional_baskets(baskets, unsampled_anchors),
                by,
                max_size,
                partitions,
            )
            itemsets = itemsets.unionByName(remaining_itemsets)
    return itemsets.selectExpr(
        *by, "sort_array(array_append(items, item)) AS items", "freq", "item AS anchor"
    )


def _has_revenue_threshold(anchors: DataFrame) -> bool:
    return "min_revenue" in anchors.columns


def _with_prices(
    itemsets: DataFrame, ranked: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sort ``items`` in ascending order and add the corresponding ``prices``."""
    labels = ranked.selectExpr(
        "*", "array(struct(item, double(price) AS price)) AS labels"
    )
    priced = with_labels(itemsets, labels, by).withColumn(
        "labels", sort_array("labels")
    )
    array_columns = {"items": col("labels.item"), "prices": col("labels.price")}
    return priced.withColumns(array_columns).drop("labels")


def _downsample_weights(df: DataFrame, fraction_expr: str, seed: int) -> DataFrame:
    """Scale weights down by a SQL expression, using stochastic rounding to keep them unbiased.

    The sample is only used to generate candidates, so a retried task can safely sample differently.
    """
    weight = expr(
        f"IF({fraction_expr} < 1, floor(weight * {fraction_expr} + rand({seed})), weight)"
    )
    return df.withColumn("weight", weight).filter("weight > 0")


def _scale_thresholds(anchors: DataFrame) -> DataFrame:
    """Scale each anchor's thresholds to its sampling fraction (``share``), with a safety margin."""
    expected_count = "min_count * share"
    threshold = f"greatest(ceil({expected_count} - {_GUESS_MARGIN} * sqrt({expected_count})), {_GUESS_MIN_COUNT})"
    if _has_revenue_threshold(anchors):
        anchors = anchors.withColumn(
            "min_revenue", expr(f"min_revenue / min_count * {threshold}")
        )
    return anchors.withColumn("min_count", expr(threshold))


def _mine_conditional_baskets(
    prefixes: DataFrame, by: Sequence[str], max_size: int | None, partitions: int
) -> DataFrame:
    """For each anchor ``item``, return the itemsets that meet its ``min_count`` in its
    conditional baskets. The returned ``items`` exclude the anchor itself."""
    mine_parts = partial(
        _mine_partitions, by=by, max_size=max_size, partitions=partitions
    )
    unsplit = prefixes.selectExpr("*", "1 AS n_parts", "0 AS part")
    itemsets = mine_parts(unsplit, MAX_TASK_ITEMS.of(prefixes))
    itemsets, overflow_metrics = materialize_with_metrics(
        itemsets, n="count_if(freq IS NULL)"
    )
    if overflow_metrics["n"] == 0:
        return itemsets
    keys = [*by, "item"]
    retry_prefixes = Lookup.of(itemsets.filter("freq IS NULL").select(keys)).join_to(
        prefixes, keys
    )
    parts = retry_prefixes.selectExpr("*", f"least({partitions}, rank + 1) AS n_parts")
    parts = parts.selectExpr("*", "explode(sequence(0, n_parts - 1)) AS part")
    return itemsets.filter("freq IS NOT NULL").union(
        materialize(mine_parts(parts, math.inf))
    )


def _mine_partitions(
    parts: DataFrame,
    most_items: float,
    by: Sequence[str],
    max_size: int | None,
    partitions: int,
) -> DataFrame:
    """Mine each ``part`` of an anchor's ``n_parts`` in a single task. A part whose output exceeds
    ``most_items`` items in total is aborted and emits one marker row with a null ``freq``.
    """
    keys = [*by, "item"]
    max_subset_size = max_size - 1 if max_size else math.inf
    param_columns, data_columns = ["part", "n_parts", "min_count"], ["items", "weight"]
    if has_prices := _has_revenue_threshold(parts):
        param_columns, data_columns = [*param_columns, "price", "min_revenue"], [
            *data_columns,
            "prices",
        ]
    # Adjacent ranks have similar costs, so round-robin assignment balances the tasks.
    # A prime stride keeps the parts of one anchor apart from those of adjacent anchors.
    group_offset = f"pmod(hash({', '.join(by)}), {partitions})" if by else "0"
    task_expr = f"int(({group_offset} + rank + 7919L * part) % {partitions}) AS task"
    parts = parts.selectExpr(task_expr, *keys, *param_columns, *data_columns)

    def mine_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = pa.concat_batches(list(batches))
        params = batch[:1].select(param_columns).to_pylist()[0]
        constraint = None
        if has_prices:
            prices = batch["prices"].flatten().to_numpy()
            constraint = RevenueConstraint(
                prices, params["price"], params["min_revenue"]
            )
        item_slice = slice(params["part"], None, params["n_parts"])
        baskets = batch["items"], batch["weight"].to_numpy()
        chunks = frequent_subsets(
            *baskets, params["min_count"], max_subset_size, item_slice, constraint
        )
        for items, freq in (
            chunks
            if most_items == math.inf
            else [concat_itemset_chunks(chunks, most_items)]
        ):
            key_columns = {key: pa.repeat(batch[key][0], len(items)) for key in keys}
            yield pa.record_batch({**key_columns, "items": items, "freq": freq})

    schema = parts.selectExpr(*keys, "items", "weight AS freq").schema.toNullable()
    groups = parts.repartitionById(partitions, "task").groupBy("task", *keys, "part")
    return groups.applyInArrow(mine_part, schema)


def _verify_candidates(
    baskets: DataFrame,
    ranked: DataFrame,
    anchors: DataFrame,
    sample_itemsets: DataFrame,
    by: Sequence[str],
    max_size: int | None,
) -> DataFrame:
    """Count and extend ``sample_itemsets`` to get the exact result that
    :func:`_mine_conditional_baskets` would return on all conditional baskets."""
    keys = [*by, "item"]
    family, extend = [*keys, "min_count"], extensions
    if _has_revenue_threshold(anchors):
        family += ["price", "min_revenue"]
        extend = partial(_revenue_bounded_extensions, ranked, by)
    preceding_ranks_expr = "explode(sequence(0, rank - 1)) AS rank"
    preceding_ranks = anchors.filter("rank > 0").selectExpr(
        *family, preceding_ranks_expr
    )
    singletons = preceding_ranks.join(
        ranked.selectExpr(*by, "rank", "array(item) AS items"), [*by, "rank"]
    )
    # After a retry, an anchor's parts may have seen different samples and produced duplicates.
    sample_itemsets = sample_itemsets.withColumn(
        "items", sort_array("items")
    ).dropDuplicates([*keys, "items"])
    # Scale each sample count up by the same factor that its threshold was scaled down.
    sample_thresholds = _scale_thresholds(anchors).selectExpr(
        *keys, "min_count AS lowered"
    )
    sample_itemsets = sample_itemsets.join(
        anchors.select(*family).join(sample_thresholds, keys), keys
    )
    sample_itemsets = sample_itemsets.withColumn(
        "freq", expr("freq / lowered * min_count")
    )

    def count_candidates(candidates: DataFrame) -> DataFrame:
        with_anchor = candidates.selectExpr(
            "*", "array_prepend(items, item) AS members"
        )
        return count_itemsets(baskets, with_anchor, by, "members").drop("members")

    candidates = singletons.drop("rank").unionByName(
        extend(materialize(sample_itemsets), family)
    )
    max_subset_size = max_size - 1 if max_size else None
    itemsets = count_to_completion(
        candidates, count_candidates, family, max_subset_size, extend
    )
    anchor_only = anchors.filter("freq >= min_count").selectExpr(
        *keys, "array() AS items", "freq"
    )
    return itemsets.select(*keys, "items", "freq").unionByName(anchor_only)


def _revenue_bounded_extensions(
    ranked: DataFrame, by: Sequence[str], itemsets: DataFrame, family: Sequence[str]
) -> DataFrame:
    """Extend only the itemsets that could reach ``min_revenue`` with their later siblings' items.

    This is the upper bound used by the in-task search, so a representative sample needs no
    additional candidates.
    """
    priced = _with_prices(itemsets, ranked, by).selectExpr(
        "*",
        "freq * aggregate(prices, double(price), (total, one) -> total + one) AS earned",
        "try_element_at(prices, -1) AS last_price",
    )
    pairs = sibling_pairs(materialize(priced), family, ["freq", "earned", "last_price"])
    max_gain = "least(low.freq, high.freq) * high.last_price"
    upper_bound = f"low.earned + sum({max_gain}) OVER (PARTITION BY {', '.join(family)}, stem, low.last)"
    candidates = pairs.selectExpr("*", f"{upper_bound} AS bound").filter(
        "bound >= min_revenue"
    )
    return candidates.select(*family, "items")
