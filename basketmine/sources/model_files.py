"""Readers and writers for the two text formats of a saved model.

* An itemset file has one line per itemset: its items, then its count.
* A ranking file lists the frequent items in rank order on its first line. Later lines are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from basketmine.functions.sets import join_with_spaces
from basketmine.operators.baskets import order_by_rank
from basketmine.operators.itemsets import clean_itemsets
from basketmine.sources.folders import create_marker, exists
from basketmine.sources.quarantine import Quarantine
from basketmine.sources.text import parse_numbers, read_first_line, read_lines

# Marker file indicating that the itemset counts in its directory may exceed 32 bits.
_WIDE_COUNTS = "_WIDE_COUNTS"


def write_itemsets_with_counts(
    itemsets: DataFrame, item_ranks: DataFrame, path: str
) -> None:
    """Write an itemset file, with the items of each line in rank order."""
    ordered = order_by_rank(itemsets, item_ranks)
    ordered.select(
        join_with_spaces("concat(CAST(items AS ARRAY<BIGINT>), array(freq))")
    ).write.text(path)
    create_marker(itemsets.sparkSession, f"{path}/{_WIDE_COUNTS}")


def write_frequent_items(item_ranks: DataFrame, path: str) -> None:
    """Write a ranking file. The format requires one line; minimum support bounds its length."""
    ranking = item_ranks.selectExpr(
        "sort_array(collect_list(struct(rank, item))).item AS items"
    )
    ranking.filter("size(items) > 0").select(join_with_spaces("items")).write.text(path)


def parse_itemset_lines(lines: DataFrame, wide_counts: bool = False) -> DataFrame:
    """Add ``freq`` and ``items``, which is null unless ``line`` has items and a positive count."""
    parsed = parse_numbers(lines, "bigint" if wide_counts else "int").selectExpr(
        *lines.columns,
        "try_cast(slice(numbers, 1, array_size(numbers) - 1) AS ARRAY<INT>) AS items",
        "bigint(element_at(numbers, -1)) AS freq",
    )
    is_valid = "array_size(items) > 0 AND freq >= 1 AND forall(items, item -> item IS NOT NULL)"
    return parsed.withColumn("items", expr(f"IF({is_valid}, items, NULL)"))


def read_itemsets(
    spark: SparkSession,
    path: str,
    quarantine: Quarantine | None = None,
    wide_counts: bool = False,
) -> DataFrame:
    """Read an itemset file as ``items`` and ``freq``, keeping the highest count for duplicates.

    Invalid lines, single-number lines and counts below 1 are quarantined, or raise an error if no
    quarantine is given. The same applies to counts exceeding 32 bits in external files, unless
    ``wide_counts`` is set. Output of :func:`write_itemsets_with_counts` always loads in full.
    """
    wide_counts = wide_counts or exists(spark, f"{path}/{_WIDE_COUNTS}")
    parsed = parse_itemset_lines(read_lines(spark, path), wide_counts)
    parsed = (quarantine or Quarantine.refusing()).screen(
        parsed, "items IS NULL", "itemsets"
    )
    return clean_itemsets(parsed)


def read_frequent_items(
    spark: SparkSession, path: str, quarantine: Quarantine | None = None
) -> DataFrame:
    """Read a ranking file as ``item`` and ``rank``, keeping the last position for duplicates.

    An invalid first line is quarantined and yields no rows, or raises if no quarantine is given.
    """
    first_line = parse_numbers(read_first_line(spark, path))
    first_line = (quarantine or Quarantine.refusing()).screen(
        first_line, "numbers IS NULL", "ranking"
    )
    positions = first_line.selectExpr("posexplode(numbers) AS (rank, item)")
    return positions.groupBy("item").max("rank").toDF("item", "rank")
