"""End-to-end jobs that mine itemsets from basket text files and recommend one item per user."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketmine.execution import run_concurrently, materialize
from basketmine.functions.thresholds import (
    JOB_SUPPORT,
    SAMPLE_FRACTION,
    SAMPLE_SEED,
    validate_fraction,
)
from basketmine.operators.baskets import prune_baskets
from basketmine.operators.mining import mine
from basketmine.operators.recommend import RuleSet, recommend
from basketmine.operators.rules import all_rules, improving_rules
from basketmine.plans.rules import derive_validated_rules
from basketmine.sources.folders import (
    create_marker,
    exists,
    fingerprint,
    publishing,
    qualify_path,
)
from basketmine.sources.model_files import read_frequent_items, read_itemsets
from basketmine.sources.quarantine import Quarantine
from basketmine.sources.text import (
    LINE_SCHEMA,
    read_baskets,
    write_itemsets,
    write_recommendations,
)


def mine_job(
    spark: SparkSession,
    training: str,
    output: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
    min_support: float = JOB_SUPPORT,
    strict: bool = False,
) -> None:
    """Mine a sample of a basket file and write its frequent itemsets as sorted text."""
    validate_fraction("min_support", min_support)
    with publishing(spark, output) as staging_dir:
        quarantine = Quarantine.within(staging_dir, strict)
        baskets = read_baskets(spark, training, quarantine, "training", fraction, seed)
        model = mine(baskets, min_support)
        write_itemsets(model.itemsets, model.ranked, staging_dir, "append")


def recommend_job(
    spark: SparkSession,
    training: str,
    users: str,
    output: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
    min_support: float = JOB_SUPPORT,
    strict: bool = False,
) -> None:
    """Mine rules from a basket file sample and write one recommendation per user line (0 if none)."""
    validate_fraction("min_support", min_support)
    with publishing(spark, output) as staging_dir:
        quarantine = Quarantine.within(staging_dir, strict)

        def mine_rules() -> RuleSet:
            baskets = read_baskets(
                spark, training, quarantine, "training", fraction, seed
            )
            return _build_pruned_rules(mine(baskets, min_support).itemsets)

        read_users = partial(read_baskets, spark, users, quarantine, "users")
        recommendations = recommend(*run_concurrently(spark, read_users, mine_rules))
        write_recommendations(recommendations, staging_dir, "append")


def _build_pruned_rules(itemsets: DataFrame) -> RuleSet:
    """Build a much smaller rule set that yields the same recommendations as the full set."""
    return RuleSet(improving_rules(all_rules(itemsets)))


def saved_model_recommend_job(
    spark: SparkSession,
    itemsets: str,
    ranking: str,
    users: str,
    output: str,
    strict: bool = False,
    wide_counts: bool = False,
) -> None:
    """Write one recommendation per user line (0 if none) from saved itemset and ranking files."""
    with publishing(spark, output) as staging_dir:
        quarantine = Quarantine.within(staging_dir, strict)

        def load_rules() -> RuleSet:
            saved_itemsets = materialize(
                read_itemsets(spark, itemsets, quarantine, wide_counts)
            )
            return RuleSet(derive_validated_rules(saved_itemsets, quarantine))

        def load_pruned_baskets() -> DataFrame:
            ranked_items = materialize(read_frequent_items(spark, ranking, quarantine))
            return prune_baskets(
                read_baskets(spark, users, quarantine, "users"), ranked_items
            )

        rules, baskets = run_concurrently(spark, load_rules, load_pruned_baskets)
        write_recommendations(recommend(baskets, rules), staging_dir, "append")


def mine_and_recommend_job(
    spark: SparkSession,
    source: str,
    output: str,
    temporary: str,
    min_support: float = JOB_SUPPORT,
    training_name: str = "training",
    users_name: str = "users",
    strict: bool = False,
) -> None:
    """Mine the full training file once and write both itemsets and recommendations.

    Reads both input files from ``source`` and writes to ``<output>/itemsets`` and
    ``<output>/recommendations``. The model is checkpointed in the shared directory ``temporary``,
    keyed by the output path, minimum support and a fingerprint of all training files. A restarted
    run reuses it and writes only the missing outputs. Rerunning a completed job raises
    ``FileExistsError``.
    """
    validate_fraction("min_support", min_support)
    training_path = f"{source}/{training_name}"
    itemsets_dir = f"{output}/itemsets"
    model_key = f"{fingerprint(spark, training_path)} {min_support!r} {qualify_path(spark, output)}"
    model_name = f"model-{hashlib.sha256(model_key.encode()).hexdigest()[:16]}"
    model_dir = f"{temporary}/{model_name}"
    if exists(spark, f"{output}/recommendations"):
        raise FileExistsError(f"{output} holds a finished run")
    if exists(spark, itemsets_dir) and not exists(
        spark, f"{itemsets_dir}/_{model_name}"
    ):
        raise FileExistsError(
            f"{itemsets_dir} was not mined from this input at this support"
        )

    if not exists(spark, model_dir):
        with publishing(spark, model_dir) as staging_dir:
            baskets = read_baskets(
                spark, training_path, Quarantine.within(staging_dir, strict), "training"
            )
            model = mine(baskets, min_support)
            model.itemsets.write.parquet(f"{staging_dir}/itemsets")
            model.ranked.write.parquet(f"{staging_dir}/ranked")
    itemsets = spark.read.schema("items array<int>, freq bigint").parquet(
        f"{model_dir}/itemsets"
    )
    ranked_items = spark.read.schema("item int, rank int").parquet(
        f"{model_dir}/ranked"
    )

    if not exists(spark, itemsets_dir):
        with publishing(spark, itemsets_dir) as staging_dir:
            invalid_lines = Quarantine.within(model_dir).read(
                spark, "training", LINE_SCHEMA
            )
            Quarantine.within(staging_dir, strict).set_aside(invalid_lines, "training")
            write_itemsets(itemsets, ranked_items, staging_dir, "append")
            create_marker(spark, f"{staging_dir}/_{model_name}")

    with publishing(spark, f"{output}/recommendations") as staging_dir:
        quarantine = Quarantine.within(staging_dir, strict)
        read_users = partial(
            read_baskets, spark, f"{source}/{users_name}", quarantine, "users"
        )
        user_baskets, rules = run_concurrently(
            spark, read_users, partial(_build_pruned_rules, itemsets)
        )
        write_recommendations(recommend(user_baskets, rules), staging_dir, "append")
