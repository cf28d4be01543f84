"""Reading and writing text files. The broken lines are made up for the tests."""

import gzip

import pytest
from pyspark.errors import PySparkException

from basketmine import read_baskets, write_recommendations
from basketmine.execution import create_literal_table
from basketmine.operators.baskets import sample_baskets
from basketmine.sources.model_files import read_frequent_items, read_itemsets
from basketmine.sources.quarantine import BadInputError, Quarantine
from basketmine.sources.text import parse_numbers, read_lines
from tests.helpers import (
    assert_rows,
    collect_itemset_counts,
    read_output_lines,
    write_lines,
)
from tests.odd_warehouse import INVALID_LINES


def test_parse_numbers_returns_null_only_for_invalid_lines(spark):
    valid_lines = {
        " 1 2 ": [1, 2],
        "\t+5 -3 007 5\x00": [5, -3, 7, 5],
        "-2147483648 0000000000002147483647": [-(2**31), 2**31 - 1],
        " ".join(map(str, range(100_000))): list(range(100_000)),
    }
    lines_df = create_literal_table(
        spark, [(line,) for line in [*valid_lines, *INVALID_LINES]], "line string"
    )
    assert dict(parse_numbers(lines_df).collect()) == valid_lines | dict.fromkeys(
        INVALID_LINES
    )


def test_line_numbers_are_independent_of_input_splits(
    spark, tmp_path, configure, any_plan
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 0}
    )
    lines = ["" if n % 17 == 0 else str(n) * (n % 4 + 1) for n in range(400)]
    for part, (start, end) in {
        9: (0, 3),
        10: (3, 3),
        99999: (3, 250),
        100000: (250, 390),
    }.items():
        write_lines(tmp_path / f"part-{part}", lines[start:end])
    (tmp_path / "rest.gz").write_bytes(gzip.compress("\r\n".join(lines[390:]).encode()))
    assert_rows(read_lines(spark, str(tmp_path)), enumerate(lines))


def test_read_lines_fails_if_input_splits_change_between_passes(
    spark, tmp_path, configure
):
    lines_df = read_lines(spark, write_lines(tmp_path / "lines", range(1000)))
    configure({"spark.sql.files.maxPartitionBytes": 300})
    with pytest.raises(PySparkException, match="changed while it was read"):
        lines_df.collect()


def test_invalid_line_raises_unless_quarantined(spark, tmp_path):
    path = write_lines(tmp_path / "baskets", ["1 2 1", "1.5", "3"])
    with pytest.raises(BadInputError, match="1.5"):
        read_baskets(spark, path)
    quarantine = Quarantine(f"{tmp_path}/quarantine")
    assert_rows(
        read_baskets(spark, path, quarantine), [(0, [1, 2]), (1, None), (2, [3])]
    )
    assert_rows(
        quarantine.read(spark, "baskets", "line_no bigint, line string"), [(1, "1.5")]
    )


def test_sample_is_independent_of_partitioning_and_grows_with_fraction(spark):
    def sample(fraction, num_partitions, seed=810):
        ids_df = spark.range(0, 15_000, numPartitions=num_partitions).toDF("basket_id")
        return set(sample_baskets(ids_df, fraction, seed).collect())

    assert len(sample(0.02, 1)) == 325
    assert sample(0.02, 1) == sample(0.02, 7) < sample(0.05, 3)
    assert sample(0.02, 1, seed=811) != sample(0.02, 1)


def test_recommendations_are_ordered_across_output_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    recommendations_df = spark.range(300).selectExpr(
        "299 - id AS basket_id", "int(id) AS item"
    )
    write_recommendations(recommendations_df, f"{tmp_path}/answers")
    assert len(list(tmp_path.glob("answers/part-*"))) > 1
    assert read_output_lines(tmp_path / "answers") == [
        str(item) for item in reversed(range(300))
    ]


def test_read_itemsets_deduplicates_and_quarantines_invalid_lines(spark, tmp_path):
    lines = ["2 1 7", "1 2 2 9", "5", "3 0", "x 4", "4 5000000000", "5000000000 4"]
    path = write_lines(tmp_path / "itemsets", lines)
    int_quarantine = Quarantine(f"{tmp_path}/narrow")
    bigint_quarantine = Quarantine(f"{tmp_path}/wide")
    assert collect_itemset_counts(read_itemsets(spark, path, int_quarantine)) == {
        (1, 2): 9
    }
    assert_rows(
        int_quarantine.read(spark, "itemsets", "line string"),
        [(line,) for line in lines[2:]],
    )
    assert collect_itemset_counts(
        read_itemsets(spark, path, bigint_quarantine, True)
    ) == {(1, 2): 9, (4,): 5 * 10**9}


def test_read_frequent_items_parses_ranking_file(spark, tmp_path):
    ranking_path = write_lines(tmp_path / "ranking", ["9 4 9 2", "1 2 3", "junk"])
    assert_rows(read_frequent_items(spark, ranking_path), [(4, 1), (9, 2), (2, 3)])
    malformed_path = write_lines(tmp_path / "broken", ["junk", "1 2"])
    assert read_frequent_items(
        spark, malformed_path, Quarantine(f"{tmp_path}/quarantine")
    ).isEmpty()


def test_ranking_is_read_from_first_line_of_first_non_empty_file(spark, tmp_path):
    for name, lines in [
        ("part 1", []),
        ("part 9 [a] %41", ["7 8", "1"]),
        ("part 10", ["2"]),
    ]:
        write_lines(tmp_path / "ranking" / name, lines)
    assert_rows(read_frequent_items(spark, f"{tmp_path}/ranking"), [(7, 0), (8, 1)])


def test_read_lines_does_not_modify_session_config(spark, tmp_path):
    new_session = spark.newSession()
    original_conf = new_session.conf.getAll
    assert read_lines(new_session, write_lines(tmp_path / "lines", ["1"])).count() == 1
    assert new_session.conf.getAll == original_conf
