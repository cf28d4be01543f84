"""Read baskets and write itemsets and recommendations as headerless text files of integers.

A line is valid if, trimmed of characters up to U+0020, it is one or more 32-bit integers (optional
sign, ASCII digits) separated by single spaces. A path can be a file or a directory of files.
"""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from basketmine.execution import (
    create_literal_table,
    materialize,
    materialize_with_metrics,
)
from basketmine.functions.sets import distinct_items
from basketmine.functions.thresholds import SAMPLE_SEED, validate_fraction
from basketmine.operators.baskets import order_by_rank, sample_baskets
from basketmine.operators.itemsets import format_itemsets, sort_itemsets
from basketmine.operators.ordering import ROW_BITS
from basketmine.sources.folders import escape_glob
from basketmine.sources.quarantine import Quarantine

LINE_SCHEMA = "line_no bigint, line string"

# The quantifiers are possessive so that a line of any length needs no backtracking stack.
_VALID_LINE = r"\A[\x00-\x20]*+([+-]?[0-9]++(?: [+-]?[0-9]++)*+)[\x00-\x20]*+\z"
# Nine digits always fit in 32 bits, so a matching line is known to be valid without parsing.
_PLAIN_LINE = r"\A[\x00-\x20]*+[+-]?[0-9]{1,9}+(?: [+-]?[0-9]{1,9}+)*+[\x00-\x20]*+\z"
# Maximum suspect lines retained per task while counting, to bound memory use on corrupt files.
_KEPT_LINES = 50_000
_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


class SuspectLineCollector:
    """Collects a numbered superset of the invalid lines from :func:`read_lines`.

    ``lines`` holds the suspect lines retained by the counting pass, which avoids another scan to
    find them. It holds all lines if a task exceeded its limit, or ``None`` if none were suspect.
    """

    lines: DataFrame | None = None


def read_lines(
    spark: SparkSession, path: str, suspects: SuspectLineCollector | None = None
) -> DataFrame:
    """Read each ``line`` with a zero-based ``line_no``, independent of file and split boundaries.

    Files are ordered by natural sort of their names. The first pass counts the lines per split;
    the second uses the cumulative counts to assign line numbers without a shuffle.

    The read fails if the splits differ between passes. For small inputs, splits depend on the
    number of active cores, so sessions with a varying number of executors should set
    ``spark.sql.files.minPartitionNum``, as :func:`basketmine.build_session` does.
    """
    lines = spark.read.text(path).selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "monotonically_increasing_id() AS id",
    )
    lines = lines.selectExpr("*", "xxhash64(file, start) AS split")
    keys = ["file", "start", "split"]
    row_ids, suspect_lines = (
        _scan_split_bounds_and_suspects(lines, keys) if suspects else (lines, None)
    )
    splits = row_ids.groupBy(keys).agg(F.min("id"), F.max("id")).collect()
    offsets, line_count = [], 0
    for *_, split, first, last in sorted(
        splits, key=lambda row: (_natural_sort_key(row.file), row.start)
    ):
        offsets.append((split, first, last, line_count - first))
        line_count += last - first + 1
    # Four numbers per split, or 26 MB for 100 TB of text: smaller than Spark's own split metadata.
    schema = "counted bigint, first bigint, last bigint, shift bigint"
    offsets = broadcast(create_literal_table(spark, offsets, schema))
    if suspects:
        suspects.lines = (
            None if suspect_lines is None else _add_line_numbers(suspect_lines, offsets)
        )
    return _add_line_numbers(lines, offsets)


def _scan_split_bounds_and_suspects(
    lines: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return row IDs that include each split's bounds, and any suspect lines, in a single pass."""
    # The counter advances only when evaluated, so it indexes just the suspect lines.
    suspect_index = f"IF(line RLIKE r'{_PLAIN_LINE}', NULL, monotonically_increasing_id() % {1 << ROW_BITS})"
    retained_line = expr(f"IF(nth < {_KEPT_LINES}, struct(id, line), NULL) AS kept")
    groups = lines.withColumn("nth", expr(suspect_index)).groupBy(*keys, retained_line)
    groups = groups.agg(expr("array(min(id), max(id)) AS ids"), expr("max(nth) AS nth"))
    groups, metrics = materialize_with_metrics(groups, most="coalesce(max(nth) + 1, 0)")
    row_ids = groups.selectExpr(*keys, "explode(ids) AS id")
    if metrics["most"] == 0:
        return row_ids, None
    if metrics["most"] > _KEPT_LINES:
        return row_ids, lines
    return row_ids, groups.filter("kept IS NOT NULL").select("split", "kept.*")


def _add_line_numbers(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    joined = lines.join(
        offsets, expr("split = counted AND id BETWEEN first AND last"), "left"
    )
    line_no = "coalesce(id + shift, raise_error('the input changed while it was read')) AS line_no"
    return joined.selectExpr(line_no, "line")


def read_first_line(spark: SparkSession, path: str) -> DataFrame:
    """Return line 0 of :func:`read_lines`, if any, reading only the start of one file."""
    for file in sorted(spark.read.text(path).inputFiles(), key=_natural_sort_key):
        lines = spark.read.text(escape_glob(unquote(file)))
        if first_row := lines.filter("_metadata.file_block_start = 0").first():
            return create_literal_table(spark, [(0, first_row.value)], LINE_SCHEMA)
    return create_literal_table(spark, [], LINE_SCHEMA)


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write column ``line`` in its current order, so it round-trips through :func:`read_lines`."""
    # Readers strip a BOM at the start of a file, so prepend another if it is part of the data.
    numbered = lines.selectExpr(
        "line", f"monotonically_increasing_id() % {1 << ROW_BITS} AS row"
    )
    escaped_line = (
        f"IF(row = 0 AND startswith(line, '{_BOM}'), concat('{_BOM}', line), line)"
    )
    numbered.selectExpr(escaped_line).write.mode(mode).text(path)


def _natural_sort_key(name: str) -> tuple[list, str]:
    """Return a natural sort key, so that ``part-99999`` precedes ``part-100000``."""
    parts = re.split(r"([0-9]+)", name)
    return [int(part) if index % 2 else part for index, part in enumerate(parts)], name


def parse_numbers(
    lines: DataFrame, number_type: str = "int", all_valid: bool = False
) -> DataFrame:
    """Add ``numbers``: the integers in ``line`` in input order, or null if the line is invalid.

    Set ``all_valid`` to skip regex validation and only trim lines that are known to be valid.
    """
    matched = f"nullif(regexp_extract(line, r'{_VALID_LINE}'), '')"
    trimmed = f"btrim(line, string(X'{bytes(range(0x21)).hex()}'))"
    numbers = f"try_cast(split({trimmed if all_valid else matched}, ' ') AS ARRAY<{number_type}>)"
    # Use a generator to stop Catalyst from inlining the expression into every downstream filter.
    parsed = lines.selectExpr("*", f"explode(array({numbers})) AS numbers")
    validated_numbers = "IF(exists(numbers, number -> number IS NULL), NULL, numbers)"
    return parsed.withColumn("numbers", expr(validated_numbers))


def parse_baskets(lines: DataFrame) -> DataFrame:
    """Add ``items``: the distinct integers in ``line``, or null if the line is invalid."""
    return (
        parse_numbers(lines)
        .withColumn("items", distinct_items("numbers"))
        .drop("numbers")
    )


def read_baskets(
    spark: SparkSession,
    path: str,
    quarantine: Quarantine | None = None,
    name: str = "baskets",
    fraction: float = 1.0,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Read all lines, or a sample, as ``basket_id`` (the line number) and ``items``.

    Lines are sampled before parsing. Invalid lines are written to quarantine table ``name`` and
    remain in the result with null ``items``. If no quarantine is given, they raise an error.
    """
    validate_fraction("fraction", fraction)
    lines = sample_baskets(read_lines(spark, path), fraction, seed, key="line_no")
    parsed = parse_baskets(lines).withColumn(
        "line", expr("IF(items IS NULL, line, NULL)")
    )
    parsed = (quarantine or Quarantine.refusing()).screen(parsed, "items IS NULL", name)
    return parsed.selectExpr("line_no AS basket_id", "items")


def write_itemsets(
    itemsets: DataFrame, item_ranks: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Write one line per itemset, least frequent item first and without its count. Lines are
    sorted lexicographically within and across files."""
    sort_itemsets(format_itemsets(order_by_rank(itemsets, item_ranks))).write.mode(
        mode
    ).text(path)


def write_recommendations(
    recommendations: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Write one recommended ``item`` per line, ordered by ``basket_id``."""
    # Materialize because a global sort reads its input twice, first to sample range boundaries.
    ordered = materialize(recommendations.select("basket_id", "item")).orderBy(
        "basket_id"
    )
    ordered.selectExpr("string(item)").write.mode(mode).text(path)
