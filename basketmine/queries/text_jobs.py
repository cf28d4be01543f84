"""Queries that run the text file jobs, readers and writers on warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from basketmine.execution import new_scratch_dir
from basketmine.functions.sets import join_with_spaces
from basketmine.functions.thresholds import JOB_SUPPORT
from basketmine.operators.baskets import order_by_rank
from basketmine.operators.counting import count_itemsets
from basketmine.operators.items import item_counts
from basketmine.operators.mining import mine
from basketmine.operators.recommend import recommend
from basketmine.plans import baskets, models, recommender
from basketmine.queries import sql
from basketmine.sources import model_files, text
from basketmine.sources.quarantine import Quarantine
from basketmine.sources.replay import export_all_lines, export_lines
from basketmine.sources.warehouse import (
    read_table,
    read_active_rules,
    read_weighted_purchases,
    read_training_baskets,
    read_user_baskets,
)


def _read_output_items(spark: SparkSession, output_dir: str) -> DataFrame:
    return text.read_lines(spark, output_dir).selectExpr("line_no", "int(line) AS item")


def _itemset_lines_sql(source: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY line) - 1 AS line_no, line
FROM (SELECT {sql.space_separated("list_reverse(by_rank)")} AS line FROM {sql.itemsets(source)})"""


def _recommendations_sql(rules: str, users: str = sql.USERS) -> str:
    return f"SELECT line_no, item FROM {sql.recommendations(users, 'line_no', rules)}"


def mine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine a 2% sample of the training file and return the sorted itemset lines the job writes."""
    output_dir = new_scratch_dir(spark)
    recommender.mine_job(
        spark, export_lines(spark, data_dir, "basket_lines"), output_dir
    )
    return text.read_lines(spark, output_dir)


MINE_JOB_SQL = _itemset_lines_sql(sql.SAMPLED_TRAINING)


def recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the recommender on a 2% sample and return the item it writes for each user line."""
    input_dir = export_all_lines(
        spark, data_dir, training="basket_lines", users="user_lines"
    )
    output_dir = new_scratch_dir(spark)
    recommender.recommend_job(
        spark, f"{input_dir}/training", f"{input_dir}/users", output_dir
    )
    return _read_output_items(spark, output_dir)


RECOMMEND_JOB_SQL = _recommendations_sql(sql.rules(sql.itemsets(sql.SAMPLED_TRAINING)))


def mine_and_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable job on the full training file and return the lines of both outputs."""
    run_dir = new_scratch_dir(spark)
    input_dir = export_all_lines(
        spark, data_dir, training="basket_lines", users="user_lines"
    )
    recommender.mine_and_recommend_job(
        spark, input_dir, f"{run_dir}/output", f"{run_dir}/temporary"
    )
    itemsets, recommendations = (
        text.read_lines(spark, f"{run_dir}/output/{name}").selectExpr(
            f"'{name}' AS folder", "*"
        )
        for name in ("itemsets", "recommendations")
    )
    return itemsets.union(recommendations)


MINE_AND_RECOMMEND_JOB_SQL = f"""
SELECT 'itemsets' AS folder, * FROM ({_itemset_lines_sql(sql.TRAINING)})
UNION ALL
SELECT 'recommendations', line_no, item::VARCHAR
FROM ({_recommendations_sql(sql.rules(sql.itemsets(sql.TRAINING)))})"""


def saved_model_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item recommended for each user line by a previously saved model."""
    tables = {
        "itemsets": "itemset_lines",
        "ranking": "ranking_lines",
        "users": "user_lines",
    }
    input_dir = export_all_lines(spark, data_dir, **tables)
    output_dir = new_scratch_dir(spark)
    recommender.saved_model_recommend_job(
        spark, *(f"{input_dir}/{name}" for name in tables), output_dir
    )
    return _read_output_items(spark, output_dir)


SAVED_MODEL_RECOMMEND_JOB_SQL = _recommendations_sql(
    sql.rules(sql.SAVED_ITEMSETS),
    sql.pruned_baskets(sql.USERS, "line_no", sql.SAVED_RANKS),
)


def basket_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the training file and report whether each line was loaded or quarantined."""
    output_dir = new_scratch_dir(spark)
    baskets.basket_ingest_job(
        spark, export_lines(spark, data_dir, "basket_lines"), output_dir
    )
    schema = "line_no bigint, item_ids array<int>"
    valid_lines = spark.read.schema(schema).parquet(output_dir)
    all_lines = valid_lines.union(
        Quarantine.within(output_dir).read(spark, "baskets", schema)
    )
    return all_lines.selectExpr(
        "line_no", "item_ids IS NOT NULL AS is_valid", "item_ids"
    )


BASKET_INGEST_JOB_SQL = f"""
SELECT line_no, numbers IS NOT NULL AS is_valid, numbers AS item_ids
FROM {sql.lines("basket_lines")}"""


def model_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model export job and return the lines of its itemset and ranking files."""
    output_dir = new_scratch_dir(spark)
    models.model_export_job(read_table(spark, data_dir, "baskets"), output_dir)
    itemsets, ranking = (
        spark.read.text(f"{output_dir}/{name}").selectExpr(
            f"'{name}' AS folder", "value AS line"
        )
        for name in ("itemsets", "ranking")
    )
    return itemsets.union(ranking)


MODEL_EXPORT_JOB_SQL = f"""
SELECT 'itemsets' AS folder, {sql.space_separated("by_rank")} || ' ' || freq AS line
FROM {sql.itemsets(sql.PURCHASES)}
UNION ALL
SELECT 'ranking', string_agg(item, ' ' ORDER BY rank)
FROM {sql.frequent_items(sql.PURCHASES)} HAVING count(*) > 0"""


def model_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the saved model and return its itemsets; ``ranks`` is null if any item is unranked."""
    itemsets_path = export_lines(spark, data_dir, "itemset_lines")
    ranking_path = export_lines(spark, data_dir, "ranking_lines")
    output_dir = new_scratch_dir(spark)
    models.model_import_job(spark, itemsets_path, ranking_path, output_dir)
    saved_itemsets = spark.read.parquet(f"{output_dir}/itemsets").selectExpr(
        "*", "items AS members"
    )
    return order_by_rank(
        saved_itemsets, spark.read.parquet(f"{output_dir}/ranking")
    ).select(
        join_with_spaces("members").alias("itemset"),
        "freq",
        join_with_spaces("IF(size(ranks) = size(members), ranks, NULL)").alias("ranks"),
    )


MODEL_IMPORT_JOB_SQL = f"""
SELECT {sql.space_separated("items")} AS itemset, freq,
    CASE WHEN count(rank) = count(*) THEN string_agg(rank, ' ' ORDER BY rank) END AS ranks
FROM (SELECT *, unnest(items) AS item FROM {sql.SAVED_ITEMSETS})
LEFT JOIN {sql.SAVED_RANKS} USING (item) GROUP BY items, freq"""


def read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid baskets from the user file, keyed by line number."""
    path = export_lines(spark, data_dir, "user_lines")
    users = text.read_baskets(spark, path, Quarantine(new_scratch_dir(spark)))
    valid_baskets = users.filter("items IS NOT NULL")
    return valid_baskets.select(
        "basket_id", join_with_spaces("sort_array(items)").alias("basket")
    )


READ_BASKETS_SQL = f"""
SELECT line_no AS basket_id, {sql.space_separated("items")} AS basket
FROM {sql.USERS} WHERE items IS NOT NULL"""


def read_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved itemset file and count the user lines that contain each itemset."""
    path = export_lines(spark, data_dir, "itemset_lines")
    saved_itemsets = model_files.read_itemsets(
        spark, path, Quarantine(new_scratch_dir(spark))
    )
    users = read_user_baskets(spark, data_dir).filter("items IS NOT NULL")
    counts = count_itemsets(
        users, saved_itemsets.withColumnRenamed("freq", "saved_freq")
    )
    return counts.select(join_with_spaces("items"), "saved_freq", "freq").toDF(
        "itemset", "freq", "n_users"
    )


READ_ITEMSETS_SQL = f"""
SELECT {sql.space_separated("members")} AS itemset, saved_freq AS freq, freq AS n_users
FROM {sql.recounted_itemsets(sql.USERS)}"""


def read_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained ranking file and add item counts from the current training file."""
    path = export_lines(spark, data_dir, "ranking_lines")
    ranked_items = model_files.read_frequent_items(
        spark, path, Quarantine(new_scratch_dir(spark))
    )
    counts = item_counts(read_training_baskets(spark, data_dir))
    return ranked_items.join(counts, "item", "left").fillna(0, "freq")


READ_FREQUENT_ITEMS_SQL = f"""
SELECT item, saved.rank, coalesce(freq, 0) AS freq
FROM {sql.SAVED_RANKS} saved LEFT JOIN {sql.item_counts(sql.TRAINING)} USING (item)"""


def write_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the itemsets mined from the weighted baskets and return the sorted text lines."""
    model = mine(read_weighted_purchases(spark, data_dir), JOB_SUPPORT)
    path = new_scratch_dir(spark)
    text.write_itemsets(model.itemsets, model.ranked, path)
    return text.read_lines(spark, path)


WRITE_ITEMSETS_SQL = _itemset_lines_sql(sql.WEIGHTED_PURCHASES)


def write_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recommendations from the stored rules and read them back. Output line i contains the
    item for user line i."""
    path = new_scratch_dir(spark)
    recommendations = recommend(
        read_user_baskets(spark, data_dir), read_active_rules(spark, data_dir)
    )
    text.write_recommendations(recommendations, path)
    return _read_output_items(spark, path)


WRITE_RECOMMENDATIONS_SQL = _recommendations_sql(sql.VALID_RULES)
