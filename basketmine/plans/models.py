"""Jobs that save, load and refresh itemset models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from basketmine.functions.thresholds import JOB_SUPPORT, validate_fraction
from basketmine.operators.baskets import as_baskets
from basketmine.operators.incremental import refresh_itemsets, track_itemsets
from basketmine.operators.mining import mine
from basketmine.plans.baskets import BasketTable
from basketmine.sources.folders import publishing
from basketmine.sources.model_files import (
    read_frequent_items,
    read_itemsets,
    write_itemsets_with_counts,
    write_frequent_items,
)
from basketmine.sources.quarantine import Quarantine
from basketmine.sources.versioned import ExpiredVersionError, VersionedTable

_log = logging.getLogger(__name__)


def model_export_job(
    baskets: DataFrame, output: str, min_support: float = JOB_SUPPORT
) -> None:
    """Mine a basket table and save the model as text files under ``itemsets`` and ``ranking``."""
    with publishing(baskets.sparkSession, output) as staging:
        model = mine(as_baskets(baskets, "item_ids"), min_support)
        write_itemsets_with_counts(model.itemsets, model.ranked, f"{staging}/itemsets")
        write_frequent_items(model.ranked, f"{staging}/ranking")


def model_import_job(
    spark: SparkSession,
    itemsets: str,
    ranking: str,
    output: str,
    strict: bool = False,
    wide_counts: bool = False,
) -> None:
    """Load a model's text files into the Parquet tables ``itemsets`` and ``ranking``."""
    with publishing(spark, output) as staging:
        quarantine = Quarantine.within(staging, strict)
        read_itemsets(spark, itemsets, quarantine, wide_counts).write.parquet(
            f"{staging}/itemsets"
        )
        read_frequent_items(spark, ranking, quarantine).write.parquet(
            f"{staging}/ranking"
        )


class ModelTable:
    """A versioned itemset model that tracks changes to a basket table.

    The ``is_frequent=true`` partition holds the model; the other holds the counts needed for
    incremental refresh. Each row records the ``min_support`` and ``basket_version`` it was
    computed for.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "items array<int>, freq bigint, min_support double, basket_version bigint, "
            "is_frequent boolean"
        )
        self.versions = VersionedTable(
            spark, path, schema, partition_by=["is_frequent"]
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the frequent itemsets as of ``version``, which defaults to the latest."""
        return self.versions.read(version).filter("is_frequent").select("items", "freq")

    def write(
        self,
        counts: DataFrame,
        min_support: float,
        basket_version: int,
        version: int | None = None,
    ) -> None:
        """Write the tracked counts as ``version``, which defaults to the next version."""
        metadata = [
            f"{min_support!r}D AS min_support",
            f"{basket_version}L AS basket_version",
        ]
        self.versions.replace(counts.selectExpr("*", *metadata), version)


def itemset_refresh_job(
    spark: SparkSession,
    basket_table: str,
    model_table: str,
    min_support: float = JOB_SUPPORT,
) -> None:
    """Refresh a stored model to the latest version of a stored basket table.

    Each run incrementally counts the changes since the previous run and is a no-op if there are
    none. It falls back to a full refresh if no model exists yet, if ``min_support`` differs from
    the model's, or if the basket versions needed to compute the changes have expired.
    """
    validate_fraction("min_support", min_support)
    baskets = BasketTable(spark, basket_table)
    model = ModelTable(spark, model_table)
    latest = baskets.versions.latest_version()
    tracked = model.versions.read()
    if latest is None:
        raise FileNotFoundError(f"{basket_table} is not a basket table")
    metadata = tracked.select("min_support", "basket_version").first()
    changes = None
    if metadata == (min_support, latest):
        return
    if (
        metadata
        and metadata.min_support == min_support
        and metadata.basket_version < latest
    ):
        try:
            changes = baskets.signed_changes(metadata.basket_version, latest)
        except ExpiredVersionError as exc:
            _log.warning("mining afresh: %s", exc)
    snapshot = as_baskets(baskets.read(latest), "item_ids")
    if changes is None:
        model.write(track_itemsets(snapshot, min_support), min_support, latest)
    else:
        model.write(
            refresh_itemsets(tracked, changes, snapshot, min_support),
            min_support,
            latest,
        )
