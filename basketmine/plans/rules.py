"""Jobs that derive, publish and maintain rule tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketmine.functions.dates import utc_day_sql, utc_midnight
from basketmine.functions.thresholds import (
    JOB_SUPPORT,
    MIN_CONFIDENCE,
    validate_fraction,
)
from basketmine.operators.baskets import as_baskets
from basketmine.operators.mining import frequent_itemsets
from basketmine.operators.offer_replay import replay_offers
from basketmine.operators.rule_history import extend_history, mine_window_itemsets
from basketmine.operators.rules import (
    IS_VALID_RULE,
    candidate_rules,
    confident_rules,
    merge_rules,
    clean_rules,
)
from basketmine.sources.folders import exists, publishing
from basketmine.sources.quarantine import Quarantine
from basketmine.sources.versioned import VersionedTable

# Offset added to the last run's day number so that history table versions are never negative.
_VERSION_OF_DAY_ZERO = 10**9


def derive_validated_rules(
    itemsets: DataFrame, quarantine: Quarantine, by: Sequence[str] = ()
) -> DataFrame:
    """Derive all association rules from saved itemsets. Rules whose antecedent is missing from
    the itemsets are dropped and reported in the ``lost_rules`` quarantine table."""
    rules = quarantine.screen(
        candidate_rules(itemsets, by), "confidence IS NULL", "lost_rules"
    )
    return rules.filter("confidence IS NOT NULL")


def confident_rules_job(
    baskets: DataFrame,
    output: str,
    min_support: float = JOB_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> None:
    """Mine a basket table and write the rules that meet ``min_confidence`` to Parquet."""
    with publishing(baskets.sparkSession, output) as staging_dir:
        _mine_confident_rules(baskets, min_support, min_confidence).write.parquet(
            staging_dir
        )


def _mine_confident_rules(
    baskets: DataFrame, min_support: float, min_confidence: float
) -> DataFrame:
    validate_fraction("min_confidence", min_confidence)
    itemsets = frequent_itemsets(as_baskets(baskets, "item_ids"), min_support)
    return confident_rules(itemsets, min_confidence)


def rule_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by :func:`rule_table_merge_job`. ``status`` records each rule's
    outcome in the latest merge: ``inserted``, ``updated`` or ``kept``."""
    schema = "antecedent array<int>, consequent int, confidence double, status string"
    return VersionedTable(spark, path, schema)


def rule_table_merge_job(
    baskets: DataFrame,
    stored_rules: DataFrame,
    table: str,
    min_support: float = JOB_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    strict: bool = False,
) -> None:
    """Upsert newly mined rules that meet ``min_confidence`` into a rule table.

    The first run seeds the table with the valid ``stored_rules``; later runs merge into the table.
    """
    spark = baskets.sparkSession
    new_rules = _mine_confident_rules(baskets, min_support, min_confidence)
    if exists(spark, table):
        target_table = rule_table(spark, table)
        target_table.replace(merge_rules(target_table.read(), new_rules))
    else:
        with publishing(spark, table) as staging_dir:
            quarantine = Quarantine.within(staging_dir, strict)
            seed_rules = quarantine.screen(
                stored_rules, f"NOT {IS_VALID_RULE}", "rules"
            )
            rule_table(spark, staging_dir).replace(
                merge_rules(clean_rules(seed_rules), new_rules)
            )


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by :func:`rule_history_job`."""
    schema = "antecedent array<int>, consequent int, valid_from date, valid_to date"
    return VersionedTable(spark, path, f"{schema}, confidence double")


def rule_history_job(
    baskets: DataFrame,
    table: str,
    window_days: int = 28,
    min_support: float = JOB_SUPPORT,
    min_count: int = 10,
    min_confidence: float = MIN_CONFIDENCE,
) -> None:
    """Maintain a table of validity intervals for confident rules under nightly retraining.

    Every UTC date with a basket is a run day, with a model mined from the trailing ``window_days``.
    Each run adds only the run days after the last stored one, so the input must contain complete
    days. The job is idempotent, and daily incremental runs produce the same rows as a full backfill.
    """
    validate_fraction("min_support", min_support)
    if window_days < 1:
        raise ValueError(f"window_days must be at least 1, not {window_days}")
    history = history_table(baskets.sparkSession, table)
    last_run_day, dated_baskets = -math.inf, baskets.filter("bought_at IS NOT NULL")
    if (version := history.latest_version()) is not None:
        last_run_day = version - _VERSION_OF_DAY_ZERO
        dated_baskets = dated_baskets.filter(
            col("bought_at") >= utc_midnight(last_run_day + 2 - window_days)
        )
    dated_baskets = as_baskets(dated_baskets, "item_ids").selectExpr(
        f"{utc_day_sql('bought_at')} AS day", "items"
    )
    daily_counts = dict(dated_baskets.groupBy("day").count().collect())
    if run_days := sorted(day for day in daily_counts if day > last_run_day):
        itemsets = mine_window_itemsets(
            dated_baskets, daily_counts, run_days, window_days, min_support, min_count
        )
        rules = confident_rules(itemsets, min_confidence, ["day"])
        updated_history = extend_history(history.read(), rules, run_days)
        history.replace(updated_history, _VERSION_OF_DAY_ZERO + run_days[-1])


def offer_replay_job(events: DataFrame, stored_rules: DataFrame, output: str) -> None:
    """Backtest the rules against cart events and write each cart's simulated offers and outcomes."""
    with publishing(events.sparkSession, output) as staging_dir:
        replay_offers(events, clean_rules(stored_rules)).write.parquet(staging_dir)
