"""Streaming jobs for purchases and purchase corrections."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, expr, get, unix_micros, when

from basketmine.execution import Lookup, materialize, materialize_with_metrics
from basketmine.functions.dates import utc_day_sql, utc_week
from basketmine.functions.sets import array_literal
from basketmine.functions.thresholds import (
    JOB_SUPPORT,
    MIN_CONFIDENCE,
    validate_fraction,
    support_count,
    support_count_column,
)
from basketmine.operators.baskets import as_baskets
from basketmine.operators.containment import PatternIndex
from basketmine.operators.counting import count_itemsets, extensions
from basketmine.operators.incremental import update_item_counts
from basketmine.operators.rules import clean_rules
from basketmine.plans.baskets import (
    with_change_columns,
    to_basket_deltas,
    get_latest_changes,
)
from basketmine.sources.warehouse import SCHEMAS
from basketmine.streaming.job import StreamJob, id_range_partition_expr


class DailyPairStream(StreamJob):
    """Maintain the frequent item pairs for each UTC day, using purchase time as event time.

    Baskets with no timestamp, or received more than ``max_delay_hours`` after purchase, are
    quarantined. Lateness is computed per row rather than from a watermark, so results do not
    depend on batch boundaries.

    Each day stores counts for all items and for all pairs of *tracked* items: those that had
    reached half the support threshold when last selected. Batches update these counts
    incrementally. Tracked items are reselected, and the day's baskets rescanned, only when an
    untracked item becomes frequent.
    """

    source_schema = SCHEMAS["baskets"]

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        min_support: float = JOB_SUPPORT,
        min_count: int = 3,
        max_delay_hours: int = 24,
    ):
        super().__init__(spark, source, folder)
        self.min_support = validate_fraction("min_support", min_support)
        self.min_count = min_count
        self.max_delay = timedelta(hours=max_delay_hours)
        self.set_aside = self._table("set_aside", self.source_schema)
        self.baskets = self._partitioned(
            "baskets", "day int, items array<int>", part="day"
        )
        self.counts = self._partitioned(
            "counts",
            "day int, items array<int>, freq bigint, is_tracked boolean",
            part="day",
        )
        self.pairs = self._table(
            "pairs",
            "sale_day date, item_a int, item_b int, freq bigint, support double",
            keys=["sale_day"],
            partition_by=["sale_day"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        delay = unix_micros("received_at") - unix_micros("bought_at")
        is_on_time = delay <= self.max_delay // timedelta(microseconds=1)
        return stream_df.withColumn(
            "day", when(is_on_time, expr(utc_day_sql("bought_at")))
        )

    def write(self, batch_df: DataFrame, version: int) -> None:
        self.set_aside.update(batch_df.filter("day IS NULL"), version)
        new_baskets = as_baskets(batch_df.filter("day IS NOT NULL"), "item_ids").select(
            "day", "items"
        )
        prev_counts = self.counts.read(version - 1, self.baskets.parts_of(new_baskets))
        item_counts = materialize(_update_daily_item_counts(prev_counts, new_baskets))
        threshold = support_count_column(
            "freq", self.min_support, self.min_count
        ).alias("floor")
        days = item_counts.filter("size(items) = 0").select(
            "day", col("freq").alias("n_baskets"), threshold
        )
        days = Lookup.of(days)
        singletons = days.join_to(item_counts.filter("size(items) = 1"), ["day"])
        stale_days = self.baskets.parts_of(
            singletons.filter("freq >= floor AND NOT is_tracked")
        )
        is_stale = array_contains(array_literal(stale_days, "int"), col("day"))

        is_tracked = when(is_stale, expr("2 * freq >= floor")).otherwise(
            col("is_tracked")
        )
        singletons = singletons.withColumn("is_tracked", is_tracked).select(
            prev_counts.columns
        )
        new_pairs = extensions(singletons.filter(is_stale & col("is_tracked")), ["day"])
        existing_pairs = prev_counts.filter("size(items) = 2").filter(~is_stale)
        candidates = existing_pairs.selectExpr("day", "items", "freq AS known").union(
            new_pairs.selectExpr("*", "0L")
        )
        baskets_to_count = new_baskets.union(self.baskets.read(version - 1, stale_days))
        pairs = count_itemsets(baskets_to_count, candidates, ["day"])
        pairs = materialize(
            pairs.selectExpr("day", "items", "known + freq AS freq", "true")
        )

        self.baskets.update(new_baskets, version)
        self.counts.replace(
            item_counts.filter("size(items) = 0").union(singletons).union(pairs),
            version,
        )
        sale_day = "date_from_unix_date(day) AS sale_day"
        frequent_pairs = days.join_to(pairs, ["day"]).filter("freq >= floor")
        frequent_pairs = frequent_pairs.selectExpr(
            "*",
            sale_day,
            "items[0] AS item_a",
            "items[1] AS item_b",
            "freq / n_baskets AS support",
        )
        self.pairs.update(
            frequent_pairs, version, deleted=days.rows.selectExpr(sale_day)
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


def _update_daily_item_counts(
    prev_counts: DataFrame, new_baskets: DataFrame
) -> DataFrame:
    """Add new baskets to the daily counts of single items and the empty itemset (basket total)."""
    increments = new_baskets.selectExpr(
        "day", "explode(concat(items, array(NULL)))", "1L", "false"
    )
    existing = prev_counts.filter("size(items) < 2").withColumn(
        "items", get("items", 0)
    )
    totals = existing.union(increments).groupBy("day", "items")
    totals = totals.agg(
        expr("sum(freq) AS freq"), expr("any(is_tracked) AS is_tracked")
    )
    return totals.withColumn("items", expr("array_compact(array(items))"))


class RuleMonitorStream(StreamJob):
    """Track the observed confidence, per UTC week, of rules that meet ``min_confidence``."""

    source_schema = SCHEMAS["baskets"]

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        rules: DataFrame,
        min_confidence: float = MIN_CONFIDENCE,
    ):
        super().__init__(spark, source, folder)
        is_confident = col("confidence") >= validate_fraction(
            "min_confidence", min_confidence
        )
        self.rules = PatternIndex.of(
            clean_rules(rules).filter(is_confident), "antecedent"
        )
        self.figures = self._table(
            "figures",
            "rule_id bigint, week_start date, n_antecedent bigint, n_both bigint, "
            "observed double, confidence double",
            keys=["rule_id", "week_start"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        baskets = as_baskets(stream_df.filter("bought_at IS NOT NULL"), "item_ids")
        weekly_df = baskets.select(
            "basket_id", "items", utc_week("bought_at").alias("week_start")
        )
        return (
            self.rules.join_to(weekly_df)
            .groupBy("rule_id", "week_start")
            .agg(
                expr("count(*) AS n_antecedent"),
                expr("count_if(array_contains(items, consequent)) AS n_both"),
                expr("max(confidence) AS confidence"),
            )
            .selectExpr("*", "n_both / n_antecedent AS observed")
        )

    def write(self, batch_df: DataFrame, version: int) -> None:
        self.figures.update(batch_df, version)

    def result(self) -> DataFrame:
        return self.figures.read()


class ItemCountStream(StreamJob):
    """Maintain item counts as corrections and voids of ``baskets`` arrive, possibly out of order.

    Baskets are partitioned into ranges of ``ids_per_partition`` ids, and each batch reads only the
    affected partitions.
    """

    source_schema = SCHEMAS["basket_changes"]

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        baskets: DataFrame,
        min_support: float = JOB_SUPPORT,
        ids_per_partition: int = 2**22,
        num_partitions: int = 4096,
    ):
        super().__init__(spark, source, folder)
        self.min_support = validate_fraction("min_support", min_support)
        partition_expr = id_range_partition_expr(
            "basket_id", ids_per_partition, num_partitions
        )
        self.baskets = self._partitioned(
            "baskets", self.source_schema, partition_expr, keys=["basket_id"]
        )
        # The row with a null item holds the total basket count.
        self.counts = self._table(
            "counts", "item int, freq bigint, is_frequent boolean"
        )
        self._initial_baskets = baskets

    def prepare(self) -> None:
        if self.counts.latest_version() is None:
            self.baskets.replace(with_change_columns(self._initial_baskets), 0)
            self._count(as_baskets(self.baskets.read(0), "item_ids"), 0)

    def write(self, batch_df: DataFrame, version: int) -> None:
        existing = self.baskets.read(version - 1, self.baskets.parts_of(batch_df))
        existing = materialize(existing.join(batch_df, "basket_id", "left_semi"))
        latest_changes = materialize(get_latest_changes(batch_df, existing))
        self.baskets.update(latest_changes, version)
        replaced = existing.join(latest_changes, "basket_id", "left_semi")
        self._count(to_basket_deltas(replaced, latest_changes), version)

    def result(self) -> DataFrame:
        return self.counts.read().filter("item IS NOT NULL")

    def _count(self, deltas: DataFrame, version: int) -> None:
        counts = update_item_counts(self.counts.read(version - 1), deltas)
        counts, metrics = materialize_with_metrics(
            counts, n="sum(IF(item IS NULL, freq, 0))"
        )
        min_count = support_count(metrics["n"] or 0, self.min_support)
        self.counts.replace(
            counts.selectExpr("*", f"freq >= {min_count} AS is_frequent"), version
        )
