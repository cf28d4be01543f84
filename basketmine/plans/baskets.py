"""Jobs that build and maintain the basket datasets used for mining."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from basketmine.execution import materialize
from basketmine.functions.sets import join_with_spaces
from basketmine.operators.baskets import as_baskets, merge_baskets
from basketmine.operators.carts import checked_out_baskets
from basketmine.sources.folders import publishing
from basketmine.sources.quarantine import Quarantine
from basketmine.sources.text import SuspectLineCollector, parse_numbers, read_lines
from basketmine.sources.versioned import VersionedTable
from basketmine.sources.warehouse import SCHEMAS


def basket_ingest_job(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> None:
    """Load a basket file into a Parquet table of ``line_no`` and unnormalized ``item_ids``."""

    def parsed(lines: DataFrame, all_valid: bool = False) -> DataFrame:
        return parse_numbers(lines, all_valid=all_valid).withColumnRenamed(
            "numbers", "item_ids"
        )

    with publishing(spark, output) as staging_path:
        collector = SuspectLineCollector()
        observation = Observation()
        lines = read_lines(spark, source, collector)
        parsed_df = parsed(lines, all_valid=collector.lines is None)
        observed_df = parsed_df.observe(
            observation, expr("count_if(item_ids IS NULL) AS n_invalid")
        )
        observed_df.filter("item_ids IS NOT NULL").drop("line").write.parquet(
            staging_path
        )
        if observation.get["n_invalid"]:
            invalid_df = parsed(collector.lines or lines).filter("item_ids IS NULL")
            Quarantine.within(staging_path, strict).set_aside(invalid_df, "baskets")


def merge_baskets_job(
    baskets: DataFrame, tallies: DataFrame, output: str, strict: bool = False
) -> None:
    """Write the weighted union of ``baskets`` and pre-aggregated ``tallies`` as a Parquet table.

    In ``tallies``, a null ``weight`` defaults to 1 and a ``weight`` below 1 is invalid.
    """
    with publishing(baskets.sparkSession, output) as staging_path:
        Quarantine.within(staging_path, strict).set_aside(
            tallies.filter("weight < 1"), "tallies"
        )
        valid_df = tallies.filter("weight IS NULL OR weight >= 1")
        merged_df = merge_baskets(
            as_baskets(baskets, "item_ids"), as_baskets(valid_df, "item_ids")
        )
        merged_df.write.mode("append").parquet(staging_path)


def cart_baskets_job(events: DataFrame, output: str) -> DataFrame:
    """Write each cart's purchased items to a basket file, ordered by checkout time.

    Returns all checked-out carts, including empty ones, which the file format cannot represent.
    """
    with publishing(events.sparkSession, output) as staging_path:
        carts_df = materialize(checked_out_baskets(events))
        non_empty_df = carts_df.filter("size(items) > 0").orderBy(
            "checked_out_at", "cart_id"
        )
        non_empty_df.select(join_with_spaces("items")).write.text(staging_path)
    return carts_df


def with_change_columns(baskets: DataFrame) -> DataFrame:
    """Add the change-tracking columns to ``baskets``, with the defaults for unchanged rows."""
    return baskets.selectExpr(
        "*",
        "bigint(NULL) AS change_id",
        "CAST(NULL AS TIMESTAMP_LTZ) AS changed_at",
        "false AS voided",
    )


def get_latest_changes(changes: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each basket's latest change, by ``changed_at`` and then ``change_id``, unless the
    same or a newer change has already been applied to its row in ``target_df``."""
    latest_df = (
        changes.groupBy("basket_id")
        .agg(expr("max_by(struct(*), struct(changed_at, change_id)) AS winner"))
        .select("winner.*")
    )
    applied_df = target_df.filter("change_id IS NOT NULL").selectExpr(
        "basket_id AS applied_to", "struct(changed_at, change_id) AS applied"
    )
    is_stale = expr(
        "basket_id = applied_to AND struct(changed_at, change_id) <= applied"
    )
    return latest_df.join(applied_df, is_stale, "left_anti")


def to_basket_deltas(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``items`` of non-voided rows, with ``weight`` -1 if removed and 1 if added."""
    deltas_df = old_df.selectExpr("*", "-1L AS weight").unionByName(
        new_df.selectExpr("*", "1L AS weight")
    )
    return as_baskets(
        deltas_df.filter("NOT voided").select("item_ids", "weight"), "item_ids"
    )


class BasketTable:
    """A versioned basket table that supports corrections, voids and late-arriving baskets.

    Each row stores the timestamp and ID of its latest change, and voids are soft deletes, so merges
    are idempotent and independent of change order and batching. A merge writes only changed rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedTable(
            spark, path, SCHEMAS["basket_changes"], ["basket_id"]
        )

    def create(self, baskets: DataFrame) -> None:
        """Store ``baskets`` as version 0, unless the table exists."""
        if self.versions.latest_version() is None:
            self.versions.replace(with_change_columns(baskets), 0)

    def merge(self, changes: DataFrame) -> None:
        """Upsert each basket's latest change, by ``changed_at`` and then ``change_id``."""
        self.versions.update(get_latest_changes(changes, self.versions.read()))

    def read(self, version: int | None = None) -> DataFrame:
        """Return the non-voided baskets, each with its last applied ``change_id``, if any."""
        return (
            self.versions.read(version)
            .filter("NOT voided")
            .drop("voided", "changed_at")
        )

    def signed_changes(self, from_version: int, to_version: int) -> DataFrame:
        """Return the ``items`` of baskets added (``weight`` 1) or removed (-1) between versions."""
        return to_basket_deltas(*self.versions.difference(from_version, to_version))


def basket_upsert_job(baskets: DataFrame, changes: DataFrame, table: str) -> None:
    """Upsert corrections, voids and late-arriving baskets into a basket table.

    The first run creates the table from ``baskets``; later runs update the existing table.
    """
    basket_table = BasketTable(baskets.sparkSession, table)
    basket_table.create(baskets)
    basket_table.merge(changes)
