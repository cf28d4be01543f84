"""Queries for mining, filtering, summarizing and comparing frequent itemsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from basketmine.execution import (
    Lookup,
    materialize,
    materialize_with_metrics,
    repartition_small_scan,
)
from basketmine.functions.dates import utc_month
from basketmine.functions.sets import join_with_spaces
from basketmine.functions.thresholds import JOB_SUPPORT, support_count
from basketmine.operators import (
    baskets,
    categories,
    exploration,
    itemsets,
    mining,
    top_itemsets,
)
from basketmine.operators.counting import count_itemsets
from basketmine.operators.mining import mine
from basketmine.operators.ordering import with_row_number
from basketmine.operators.shoppers import itemset_reach
from basketmine.queries import sql
from basketmine.sources.model_files import parse_itemset_lines
from basketmine.sources.text import parse_baskets
from basketmine.sources.warehouse import (
    read_archived_models,
    read_products,
    read_purchases,
    read_table,
    read_weighted_purchases,
    read_training_baskets,
)


def _select_formatted(itemsets_df: DataFrame, *exprs: str) -> DataFrame:
    """Format ``items`` as a space-separated ``itemset`` column, then select the SQL ``exprs``."""
    return itemsets_df.withColumn("itemset", join_with_spaces("items")).selectExpr(
        *exprs
    )


_ITEMSET_COLUMN = f"{sql.space_separated('items')} AS itemset"


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.005,
    num_partitions: int | None = None,
) -> DataFrame:
    """Mine all frequent itemsets. The low default support captures niche bundles and long patterns."""
    purchases = read_purchases(spark, data_dir)
    itemsets_df = mining.frequent_itemsets(
        purchases, min_support, num_partitions, min_count=5
    )
    return _select_formatted(itemsets_df, "itemset", "size(items) AS n_items", "freq")


FREQUENT_ITEMSETS_SQL = f"""
SELECT {_ITEMSET_COLUMN}, len(items)::INTEGER AS n_items, freq
FROM {sql.itemsets(sql.PURCHASES, 0.005, 5)}"""


def anchored_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the frequent itemsets whose anchor (least frequent item) is a promoted product."""
    promoted_products = read_products(spark, data_dir).filter("promoted")
    itemsets_df = mining.mine_anchored_itemsets(
        read_purchases(spark, data_dir), promoted_products, 0.005, min_count=5
    )
    return _select_formatted(itemsets_df, "itemset", "anchor", "freq")


ANCHORED_ITEMSETS_SQL = f"""
SELECT {_ITEMSET_COLUMN}, by_rank[-1] AS anchor, freq FROM {sql.itemsets(sql.PURCHASES, 0.005, 5)}
WHERE by_rank[-1] IN (SELECT item_id FROM products WHERE promoted)"""


def weighted_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets from weighted baskets without expanding them into individual rows."""
    itemsets_df = mining.frequent_itemsets(
        read_weighted_purchases(spark, data_dir), JOB_SUPPORT
    )
    return _select_formatted(itemsets_df, "itemset", "freq")


WEIGHTED_ITEMSETS_SQL = (
    f"SELECT {_ITEMSET_COLUMN}, freq FROM {sql.itemsets(sql.WEIGHTED_PURCHASES)}"
)


def order_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training file's frequent itemsets as IDs and ranks, most frequent item first."""
    model = mine(materialize(read_training_baskets(spark, data_dir)), JOB_SUPPORT)
    ordered = baskets.order_by_rank(model.itemsets, model.ranked)
    return _select_formatted(
        ordered.withColumn("ranks", join_with_spaces("ranks")),
        "itemset",
        "ranks",
        "freq",
    )


ORDER_BY_RANK_SQL = f"""
SELECT {sql.space_separated("by_rank")} AS itemset, {sql.space_separated("ranks")} AS ranks, freq
FROM {sql.itemsets(sql.TRAINING)}"""


def display_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets at the miner's default support and format them as ``3 2 1`` and ``{1,2,3}: 3``."""
    model = mine(read_purchases(spark, data_dir))
    lines = itemsets.format_itemsets(
        baskets.order_by_rank(model.itemsets, model.ranked), "line"
    )
    return itemsets.format_itemsets(lines, "display").select("line", "display")


_DISPLAY_COLUMN = "'{' || array_to_string(by_rank, ',') || '}: ' || freq AS display"

DISPLAY_ITEMSETS_SQL = f"""
SELECT {sql.space_separated("list_reverse(by_rank)")} AS line, {_DISPLAY_COLUMN}
FROM {sql.itemsets(sql.PURCHASES, 0.3)}"""


def format_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each store's frequent itemsets for display, ordering items by that store's ranking."""
    store_purchases = read_purchases(spark, data_dir).filter("store_id IS NOT NULL")
    model = mine(store_purchases, min_count=10, by=["store_id"])
    ordered = baskets.order_by_rank(model.itemsets, model.ranked, by=["store_id"])
    return itemsets.format_itemsets(ordered, "display").select("store_id", "display")


_STORE_PURCHASES = f"(FROM {sql.PURCHASES} WHERE store_id IS NOT NULL)"

FORMAT_ITEMSETS_SQL = f"""
SELECT part AS store_id, {_DISPLAY_COLUMN} FROM {sql.itemsets(_STORE_PURCHASES, 0.3, 10, "store_id")}"""


def sort_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct archived itemsets as text lines, numbered in lexicographic order."""
    distinct_itemsets = itemsets.clean_itemsets(read_archived_models(spark, data_dir))
    lines = itemsets.sort_itemsets(
        distinct_itemsets.withColumn("line", join_with_spaces("items"))
    )
    return with_row_number(lines, ["line"], "line_no").select("line_no", "line")


SORT_ITEMSETS_SQL = f"""
SELECT row_number() OVER (ORDER BY line) - 1 AS line_no, line
FROM (SELECT DISTINCT {sql.space_separated("items")} AS line FROM {sql.ARCHIVED_ITEMSETS})"""


def closed_and_maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce a large model to its closed itemsets and flag the maximal ones."""
    itemsets_df = mining.frequent_itemsets(
        read_purchases(spark, data_dir), 0.02, min_count=5
    )
    return _select_formatted(
        itemsets.closed_itemsets(itemsets_df), "itemset", "freq", "is_maximal"
    )


CLOSED_AND_MAXIMAL_ITEMSETS_SQL = f"""
WITH model AS MATERIALIZED {sql.itemsets(sql.PURCHASES, 0.02, 5)}
SELECT {_ITEMSET_COLUMN}, model.freq, count(superset.freq) = 0 AS is_maximal
FROM model LEFT JOIN {sql.rules("(FROM model)")} superset ON antecedent = items
GROUP BY items, model.freq HAVING model.freq > coalesce(max(superset.freq), 0)"""


def top_k_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most frequent itemsets of two or more items, without a support threshold."""
    top_k_df = top_itemsets.top_k_itemsets(read_purchases(spark, data_dir), 1000)
    return _select_formatted(top_k_df, "place", "itemset", "freq")


TOP_K_ITEMSETS_SQL = f"""
WITH RECURSIVE best_pair AS MATERIALIZED (
    SELECT [item_a, item_b] AS members, freq FROM {sql.pairs(sql.PURCHASES)} WHERE item_a < item_b
    ORDER BY freq DESC, {sql.space_separated("members")} LIMIT 1000),
single AS MATERIALIZED {sql.member_bitmaps(sql.PURCHASES, "best_pair")},
best_of_size(members, holders, freq) AS (
    SELECT members, a.holders & b.holders, freq
    FROM best_pair JOIN single a ON a.item = members[1] JOIN single b ON b.item = members[2]
    UNION ALL
    (SELECT list_append(members, item) AS longer, s.holders & best.holders AS common,
         bit_count(common) AS n
     FROM best_of_size best JOIN single s ON item > members[-1]
     WHERE n > 0 AND len(members) < 10 ORDER BY n DESC, {sql.space_separated("longer")} LIMIT 1000))
SELECT row_number() OVER (ORDER BY freq DESC, len(members), itemset)::INTEGER AS place,
    itemset, freq
FROM (SELECT *, {sql.space_separated("members")} AS itemset FROM best_of_size) QUALIFY place <= 1000"""


def high_revenue_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the itemsets that account for at least 1% of total revenue, including infrequent ones."""
    prices = read_products(spark, data_dir).selectExpr("item", "price_cents AS price")
    itemsets_df = top_itemsets.high_revenue_itemsets(
        read_purchases(spark, data_dir), prices, 100, min_count=5
    )
    return _select_formatted(itemsets_df, "itemset", "freq", "revenue AS revenue_cents")


HIGH_REVENUE_ITEMSETS_SQL = f"""
WITH RECURSIVE price AS (SELECT item_id AS item, price_cents FROM products WHERE price_cents > 0),
total AS MATERIALIZED (
    SELECT sum(freq * price_cents) AS cents
    FROM {sql.item_counts(sql.PURCHASES)} JOIN price USING (item)),
single AS MATERIALIZED (
    SELECT item, rank, holders, coalesce(price_cents, 0) AS cost,
        sum(cost) OVER (ORDER BY rank) - cost AS addable
    FROM {sql.item_bitmaps(sql.PURCHASES, 0, 5)} LEFT JOIN price USING (item)),
grown AS (
    SELECT [item] AS members, rank, holders, cost, addable FROM single
    UNION ALL
    SELECT list_append(members, item), s.rank, g.holders & s.holders, g.cost + s.cost, s.addable
    FROM grown g JOIN single s ON s.rank < g.rank
    WHERE 100 * bit_count(g.holders) * (g.cost + g.addable) >= (FROM total)
      AND bit_count(g.holders & s.holders) >= 5)
SELECT {sql.space_separated("list_sort(members)")} AS itemset, bit_count(holders)::BIGINT AS freq,
    freq * cost AS revenue_cents
FROM grown WHERE cost > 0 AND 100 * revenue_cents >= (FROM total)"""


def support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itemsets and rules at several support thresholds to help tune the minimum support."""
    thresholds = [0.02, 0.05, 0.092, 0.15, 0.3]
    sweep = exploration.support_sweep(
        read_purchases(spark, data_dir), thresholds, min_count=5
    )
    return sweep.selectExpr(
        "int(rint(1000 * support)) AS support_permille", "* EXCEPT (support)"
    )


SUPPORT_SWEEP_SQL = f"""
WITH model AS MATERIALIZED {sql.itemsets(sql.PURCHASES, 0.02, 5)},
confident AS MATERIALIZED (FROM {sql.rules("(FROM model)")} WHERE confidence >= 0.8),
level AS (
    SELECT support_permille, greatest(5, ceil(
        support_permille / 1000 * (SELECT count(*) FROM {sql.PURCHASES})))::BIGINT AS min_count
    FROM (SELECT unnest([20, 50, 92, 150, 300]) AS support_permille))
SELECT support_permille, min_count, count(items) AS n_itemsets,
    count(*) FILTER (len(items) = 1) AS n_items, coalesce(max(len(items)), 0)::INTEGER AS max_size,
    coalesce(sum(len(items)) FILTER (len(items) > 1), 0)::BIGINT AS n_rules,
    (SELECT count(*) FROM confident WHERE confident.freq >= min_count) AS n_confident
FROM level LEFT JOIN model ON freq >= min_count GROUP BY support_permille, min_count"""


def itemsets_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine a separate model for each store in a single run, regardless of data skew across stores."""
    store_purchases = read_purchases(spark, data_dir).filter("store_id IS NOT NULL")
    model = mine(store_purchases, JOB_SUPPORT, min_count=10, by=["store_id"])
    itemsets_df = model.itemsets.join(model.census.totals, "store_id")
    return _select_formatted(
        itemsets_df, "store_id", "itemset", "freq", "freq / n_baskets AS support"
    )


ITEMSETS_PER_STORE_SQL = f"""
SELECT part AS store_id, {_ITEMSET_COLUMN}, freq, freq / n AS support
FROM {sql.itemsets(_STORE_PURCHASES, 0.092, 10, "store_id")}"""


def monthly_itemset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly support and growth for every itemset that is frequent in at least one month."""
    dated_purchases = read_purchases(spark, data_dir).filter("bought_at IS NOT NULL")
    monthly_purchases = dated_purchases.withColumn(
        "month_start", utc_month("bought_at")
    )
    drift = exploration.itemset_drift(
        monthly_purchases, "month_start", JOB_SUPPORT, min_count=10
    )
    return _select_formatted(
        drift, "itemset", "month_start", "freq", "support", "growth"
    )


MONTHLY_ITEMSET_DRIFT_SQL = f"""
WITH dated AS MATERIALIZED (
    SELECT date_trunc('month', {sql.utc_date("bought_at")})::DATE AS month_start, items
    FROM {sql.PURCHASES} WHERE bought_at IS NOT NULL),
tracked AS (SELECT DISTINCT items AS members FROM {sql.itemsets("dated", 0.092, 10, "month_start")})
SELECT *,
    support / nullif(lag(support) OVER (PARTITION BY itemset ORDER BY month_start), 0) AS growth
FROM (SELECT {sql.space_separated("members")} AS itemset, month_start,
          count(*) FILTER (list_has_all(items, members)) AS freq, freq / count(*) AS support
      FROM tracked, dated GROUP BY members, month_start)"""


def recount_saved_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount previously saved itemsets against the current training file."""
    lines = read_table(spark, data_dir, "itemset_lines")
    saved_itemsets = itemsets.clean_itemsets(parse_itemset_lines(lines))
    training_baskets, metrics = materialize_with_metrics(
        read_training_baskets(spark, data_dir).select("items"), n="count(*)"
    )
    itemset_counts = count_itemsets(
        training_baskets, saved_itemsets.withColumnRenamed("freq", "saved_freq")
    )
    is_frequent_expr = (
        f"freq >= {support_count(metrics['n'], JOB_SUPPORT)} AS is_frequent"
    )
    return _select_formatted(
        itemset_counts, "itemset", "saved_freq", "freq", is_frequent_expr
    )


RECOUNT_SAVED_ITEMSETS_SQL = f"""
SELECT {sql.space_separated("members")} AS itemset, saved_freq, freq,
    freq > 0 AND freq >= (SELECT ceil(0.092::DOUBLE * count(*)) FROM {sql.TRAINING}) AS is_frequent
FROM {sql.recounted_itemsets(sql.TRAINING)}"""


def model_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in each archived model, for review before deriving rules."""
    return itemsets.audit_models(read_archived_models(spark, data_dir), "model_id")


MODEL_ARCHIVE_AUDIT_SQL = f"""
WITH stored AS (
    SELECT model_id, list_sort(list_distinct(item_ids)) AS items, freq,
        len(items) > 0 AND freq >= 1 AS usable
    FROM archived_itemsets),
per_set AS (
    SELECT model_id, items, count(*) AS n_rows, count(*) FILTER (NOT usable) AS n_unusable,
        count(DISTINCT freq) FILTER (usable) AS n_counts
    FROM stored GROUP BY ALL),
subsets AS (
    SELECT part AS model_id, list_sort(list_append(antecedent, consequent)) AS items,
        count(*) AS n_present, max(confidence) AS ratio
    FROM {sql.rules(sql.ARCHIVED_ITEMSETS)} GROUP BY ALL)
SELECT model_id, sum(n_rows)::BIGINT AS n_rows, sum(n_unusable)::BIGINT AS n_unusable,
    count(*) FILTER (n_counts > 0) AS n_itemsets, count(*) FILTER (n_counts > 1) AS n_conflicting,
    count(*) FILTER (n_counts > 0 AND len(items) > greatest(1, n_present)) AS n_missing_subset,
    count(*) FILTER (ratio > 1) AS n_above_subset
FROM per_set LEFT JOIN subsets USING (model_id, items) GROUP BY model_id"""


def category_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sets of product categories, rolling up items that are too rare individually."""
    purchases = read_purchases(spark, data_dir)
    products = read_products(spark, data_dir)
    itemsets_df = categories.category_itemsets(purchases, products, JOB_SUPPORT)
    return _select_formatted(itemsets_df, "itemset AS category_set", "freq")


_CATEGORY_BASKETS = f"""(
    SELECT list_distinct(list(category_id)) AS items
    FROM (SELECT basket_id, unnest(list_append(items, NULL)) AS item_id FROM {sql.PURCHASES})
    LEFT JOIN products USING (item_id) GROUP BY basket_id)"""

CATEGORY_ITEMSETS_SQL = f"""
SELECT {sql.space_separated("items")} AS category_set, freq FROM {sql.itemsets(_CATEGORY_BASKETS)}"""


def order_brand_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sets of brands that are frequently ordered together, directly from order line items."""
    brands = (
        read_table(spark, data_dir, "part")
        .filter(r"p_brand RLIKE r'\ABrand#[0-9]{1,9}\z'")
        .selectExpr("p_partkey AS item", "int(substr(p_brand, 7)) AS brand")
    )
    line_items = read_table(spark, data_dir, "lineitem").withColumnRenamed(
        "l_partkey", "item"
    )
    grouped_by_order = (
        Lookup.of(brands).join_to(line_items, ["item"]).groupBy("l_orderkey")
    )
    brand_baskets = materialize(
        grouped_by_order.agg(expr("collect_set(brand) AS items")).select("items")
    )
    return _select_formatted(
        mining.frequent_itemsets(brand_baskets, 0.004), "itemset", "freq"
    )


_BRAND_BASKETS = """(
    SELECT list(DISTINCT TRY_CAST(p_brand[7:] AS INTEGER)) AS items
    FROM lineitem JOIN part ON p_partkey = l_partkey
    WHERE regexp_full_match(p_brand, 'Brand#[0-9]{1,9}') GROUP BY l_orderkey)"""

ORDER_BRAND_ITEMSETS_SQL = (
    f"SELECT {_ITEMSET_COLUMN}, freq FROM {sql.itemsets(_BRAND_BASKETS, 0.004)}"
)


def approx_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets from a sample of the training file, estimating support to within 0.01."""
    lines = read_table(spark, data_dir, "basket_lines").withColumnRenamed(
        "line_id", "basket_id"
    )
    itemsets_df = exploration.approx_itemsets(
        lines,
        JOB_SUPPORT,
        0.01,
        to_baskets=lambda sample: parse_baskets(
            repartition_small_scan(sample, "basket_id")
        ),
    )
    return _select_formatted(itemsets_df, "itemset", "support")


def approx_itemset_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shoppers per itemset to distinguish broad appeal from a few heavy buyers."""
    purchases = read_purchases(spark, data_dir)
    reach = itemset_reach(purchases, mine(purchases, JOB_SUPPORT))
    return _select_formatted(reach, "itemset", "freq", "n_shoppers")
