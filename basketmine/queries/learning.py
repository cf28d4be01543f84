"""Queries that use machine learning models and greedy itemset selection."""

from pyspark.sql import DataFrame, SparkSession

from basketmine.functions.sets import join_with_spaces
from basketmine.functions.thresholds import JOB_SUPPORT
from basketmine.learning import segments, vectors
from basketmine.learning.long_tail import long_tail_recommendations
from basketmine.learning.missing_item import MissingItemModel, hold_out_one_item
from basketmine.operators import cover
from basketmine.operators.mining import mine
from basketmine.sources.warehouse import read_purchases, split_purchases


def bundle_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 12 bundles for basket coverage, avoiding redundant variants of a best seller."""
    purchases = read_purchases(spark, data_dir)
    bundles = cover.bundle_cover(
        purchases, mine(purchases, JOB_SUPPORT), n_bundles=12, min_size=3
    )
    formatted = bundles.withColumn("items", join_with_spaces("items"))
    return formatted.toDF("round_no", "itemset", "n_new", "n_covered")


def itemset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the baskets with 20 representative itemsets selected from a large model."""
    purchases = read_purchases(spark, data_dir)
    summary = cover.itemset_summary(
        purchases, mine(purchases, 0.02, min_count=5), n_itemsets=20
    )
    return summary.withColumn("items", join_with_spaces("items")).withColumnRenamed(
        "items", "itemset"
    )


def basket_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster baskets into eight shopping trip segments based on their frequent items."""
    return segments.segment_baskets(read_purchases(spark, data_dir), 8, JOB_SUPPORT)


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a unit-length embedding per item for similarity search and downstream features."""
    return vectors.train_item_embeddings(read_purchases(spark, data_dir), min_count=20)


def missing_item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier baskets and return the held-out item and prediction for each test basket."""
    train_df, test_df = split_purchases(spark, data_dir)
    masked_baskets = hold_out_one_item(test_df.select("basket_id", "items"))
    return MissingItemModel.train(train_df).predict(masked_baskets).drop("items")


def long_tail_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 long-tail items per shopper, training on baskets before the holdout period."""
    train_df, _ = split_purchases(spark, data_dir)
    return long_tail_recommendations(train_df, n=10)
