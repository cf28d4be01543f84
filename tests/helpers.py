"""Helpers for creating small test inputs and checking Spark output."""

from pathlib import Path

from basketmine.execution import create_literal_table


def make_baskets_df(spark, baskets, item_type="int"):
    """Create a baskets DataFrame from item lists, with sequential ids starting at 0."""
    schema = f"basket_id bigint, items array<{item_type}>"
    return create_literal_table(spark, list(enumerate(baskets)), schema)


def make_rules_df(spark, rules, item_type="int"):
    schema = f"antecedent array<{item_type}>, consequent {item_type}, confidence double"
    return create_literal_table(spark, rules, schema)


def collect_itemset_counts(itemsets) -> dict:
    """Collect itemset counts into a dict, asserting that there are no duplicate itemsets."""
    rows = itemsets.select("items", "freq").collect()
    counts = {tuple(items): freq for items, freq in rows}
    assert len(counts) == len(rows)
    return counts


def assert_rows(df, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)


def write_lines(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir) -> list[str]:
    """Read all lines from a directory's part files, in filename order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def format_basket_lines(baskets) -> list[str]:
    return [" ".join(map(str, basket)) for basket in baskets]


def stop(*_args, **_kwargs):
    """Raise an error. Patch this over a function to simulate a job failure at that point."""
    raise RuntimeError("stopped")
