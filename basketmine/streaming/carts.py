"""Streaming jobs for cart events, which may be duplicated or arrive arbitrarily late."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, expr

from basketmine.execution import materialize
from basketmine.functions.dates import utc_day_sql
from basketmine.functions.sets import array_literal
from basketmine.operators.carts import (
    extract_item_changes,
    merge_sessions,
    get_latest_item_changes,
    aggregate_partial_sessions,
)
from basketmine.operators.ordering import top_per_group
from basketmine.operators.recommend import RuleSet, recommend
from basketmine.operators.rules import clean_rules
from basketmine.sources.warehouse import SCHEMAS
from basketmine.streaming.job import StreamJob, id_range_partition_expr

# Sentinel partition value for sessions that cross two or more midnights. Never a valid day number.
_MAX_SESSION_BUFFER_ROWS = 2**31 - 1


class DeduplicatedEventStream(StreamJob):
    """A stream that deduplicates events without keeping state on the executors.

    Duplicates share the same event time, so processed IDs are stored in a table partitioned by
    day, and each batch is checked only against the partitions for its own days.
    """

    source_schema = SCHEMAS["cart_events"]

    def __init__(self, spark: SparkSession, source: str, output_dir: str):
        super().__init__(spark, source, output_dir)
        self.seen = self._partitioned("seen", "event_id bigint, day int", part="day")

    def _new_events(
        self, batch: DataFrame, version: int
    ) -> tuple[DataFrame, list[int]]:
        """Record and return distinct unseen events with their ``day``, plus all the batch's days."""
        events = batch.withColumn("day", expr(utc_day_sql("event_at")))
        days = self.seen.parts_of(events)
        seen_ids = self.seen.read(version - 1, days).select("event_id")
        new_events = materialize(
            events.distinct().join(seen_ids, "event_id", "left_anti")
        )
        self.seen.update(new_events, version)
        return new_events, days


class TrendingItemStream(DeduplicatedEventStream):
    """Rank items by add-to-cart count over sliding windows that start at every UTC midnight.

    Counts are aggregated per day. Only windows that overlap a batch's days are re-ranked.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output_dir: str,
        days: int = 7,
        top_n: int = 20,
    ):
        super().__init__(spark, source, output_dir)
        self.days, self.places = days, top_n
        self.daily_adds = self._partitioned(
            "daily_adds", "day int, item int, n_adds bigint", "day"
        )
        self.rankings = self._table(
            "rankings",
            "window_start date, place int, item int, n_adds bigint",
            ["window_start"],
        )

    def transform(self, events: DataFrame) -> DataFrame:
        adds = events.filter(
            "kind = 'add' AND item IS NOT NULL AND event_at IS NOT NULL"
        )
        return adds.select("event_id", "item", "event_at")

    def write(self, batch: DataFrame, version: int) -> None:
        new_events, days = self._new_events(batch, version)
        sum_adds = expr("sum(n_adds) AS n_adds")
        adds = self.daily_adds.read(version - 1, days).union(
            new_events.selectExpr("day", "item", "1L")
        )
        self.daily_adds.replace(adds.groupBy("day", "item").agg(sum_adds), version)
        window_starts = {day - offset for day in days for offset in range(self.days)}
        window_days = {
            start + offset for start in window_starts for offset in range(self.days)
        }
        totals = (
            self.daily_adds.read(version, window_days)
            .selectExpr("*", f"explode(sequence(day - {self.days - 1}, day)) AS start")
            .filter(array_contains(array_literal(window_starts, "int"), col("start")))
            .groupBy(expr("date_from_unix_date(start) AS window_start"), "item")
            .agg(sum_adds)
        )
        ranked = top_per_group(totals, "window_start", "n_adds DESC, item", self.places)
        self.rankings.update(ranked, version)

    def result(self) -> DataFrame:
        return self.rankings.read()


class CartRecommendationStream(StreamJob):
    """Maintain the top recommendation for each cart as items are added and removed.

    A streaming aggregation tracks the latest change per cart and item, and emits the rows updated
    by each batch. These are applied to the stored cart contents, which are partitioned into ranges
    of ``ids_per_partition`` cart IDs, so a batch reads only the partitions containing its carts.
    """

    source_schema = SCHEMAS["cart_events"]

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output_dir: str,
        rules: DataFrame,
        ids_per_partition: int = 2**22,
        num_partitions: int = 4096,
    ):
        super().__init__(spark, source, output_dir)
        self.rules = RuleSet(clean_rules(rules))
        self.offers = self._partitioned(
            "offers",
            "cart_id bigint, held array<int>, item int, confidence double",
            part=id_range_partition_expr("cart_id", ids_per_partition, num_partitions),
            keys=["cart_id"],
        )

    def transform(self, events: DataFrame) -> DataFrame:
        return get_latest_item_changes(extract_item_changes(events))

    def write(self, batch: DataFrame, version: int) -> None:
        changes = batch.groupBy("cart_id").agg(
            expr("collect_list(item) AS moved"),
            expr("collect_list(IF(move.is_add, item, NULL)) AS added"),
        )
        stored = self.offers.read(version - 1, self.offers.parts_of(batch))
        items_expr = (
            "concat(array_except(coalesce(held, array()), moved), added) AS items"
        )
        carts = changes.join(stored, "cart_id", "left").selectExpr(
            "cart_id", items_expr
        )
        self.offers.update(
            recommend(carts.selectExpr("*", "items AS held"), self.rules), version
        )

    def result(self) -> DataFrame:
        recommendations = self.offers.read()
        return recommendations.selectExpr(
            "cart_id", "size(held) AS n_items", "item", "confidence"
        )


class SessionBasketStream(DeduplicatedEventStream):
    """Sessionize each shopper's events and maintain one basket per session.

    A late event may bridge two stored sessions, which the merged session then replaces. Spark's
    session windows would require a watermark and send all events of a shared account to one task.
    Sessions are partitioned by start day, so a batch reads only the partitions near its own days,
    plus a dedicated partition for the few long-running sessions.
    """

    def __init__(
        self, spark: SparkSession, source: str, output_dir: str, gap_minutes: int = 30
    ):
        super().__init__(spark, source, output_dir)
        self.gap = timedelta(minutes=gap_minutes)
        start_day = utc_day_sql("started_at")
        end_day = utc_day_sql("ended_at")
        self.visits = self._partitioned(
            "visits",
            "shopper_id bigint, started_at timestamp_ltz, ended_at timestamp_ltz, "
            "n_events bigint, items array<int>",
            part=f"IF({end_day} - {start_day} > 1, {_MAX_SESSION_BUFFER_ROWS}, {start_day})",
            keys=["shopper_id", "started_at", "ended_at"],
        )

    def transform(self, events: DataFrame) -> DataFrame:
        valid_events = events.filter("event_at IS NOT NULL AND shopper_id IS NOT NULL")
        return valid_events.drop("cart_id", "received_at")

    def write(self, batch: DataFrame, version: int) -> None:
        new_events, days = self._new_events(batch, version)
        partial_sessions = materialize(aggregate_partial_sessions(new_events, self.gap))
        gap_micros = self.gap // timedelta.resolution
        shopper_bounds = partial_sessions.groupBy(expr("shopper_id AS active")).agg(
            expr(f"unix_micros(min(started_at)) - {gap_micros} AS since"),
            expr(f"unix_micros(max(ended_at)) + {gap_micros} AS until"),
        )
        gap_days = math.ceil(self.gap / timedelta(days=1))
        days_to_read = {
            day + offset
            for day in days
            for offset in range(-gap_days - 1, gap_days + 1)
        }
        stored = self.visits.read(
            version - 1, {*days_to_read, _MAX_SESSION_BUFFER_ROWS}
        )
        overlaps = "unix_micros(ended_at) >= since AND unix_micros(started_at) <= until"
        affected_sessions = stored.join(
            shopper_bounds, expr(f"shopper_id = active AND {overlaps}"), "left_semi"
        )
        affected_sessions = materialize(affected_sessions)
        merged_sessions = merge_sessions(
            partial_sessions.unionByName(affected_sessions), self.gap
        )
        self.visits.update(merged_sessions, version, deleted=affected_sessions)

    def result(self) -> DataFrame:
        return self.visits.read()
