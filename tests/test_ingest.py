"""Loading a basket file into a table. The broken lines are made up for the tests."""

import pytest

from basketmine.plans.baskets import basket_ingest_job
from basketmine.sources import text
from tests.helpers import assert_rows, write_lines
from tests.odd_warehouse import INVALID_LINES

SHORT_VALID_CASES = {
    "1 2 1": [1, 2, 1],
    " 1 2 ": [1, 2],
    "7  ": [7],
    "\t \x1f +5 -3 007 \x00 ": [5, -3, 7],
}
VALID_CASES = SHORT_VALID_CASES | {
    "999999999 2147483647": [999_999_999, 2**31 - 1],
    "-2147483648 000000000001": [-(2**31), 1],
}
INVALID_CASES = [
    *(line for line in INVALID_LINES if line.isprintable()),
    "",
    "1\t2",
    "1 2147483648",
]


@pytest.mark.parametrize(
    "lines",
    [
        [*INVALID_CASES, *VALID_CASES] * 3 + [""] * 90,
        [*VALID_CASES] * 9,
        [*SHORT_VALID_CASES] * 9,
        INVALID_CASES * 3,
        [],
    ],
    ids=["mixed", "valid", "short_numbers", "invalid", "none"],
)
def test_every_line_is_ingested_or_quarantined(spark, tmp_path, configure, lines):
    configure(
        {"spark.sql.files.maxPartitionBytes": 40, "spark.sql.files.openCostInBytes": 0}
    )
    for part, part_lines in enumerate([lines[:1], [], lines[1:20], lines[20:]]):
        write_lines(tmp_path / f"input/part-{part}", part_lines)
    basket_ingest_job(spark, f"{tmp_path}/input", f"{tmp_path}/output")
    valid_df = spark.read.parquet(f"{tmp_path}/output")
    quarantine_dir = tmp_path / "output/_quarantine"
    assert valid_df.dtypes == [("line_no", "bigint"), ("item_ids", "array<int>")]
    assert_rows(
        valid_df,
        [(n, VALID_CASES[line]) for n, line in enumerate(lines) if line in VALID_CASES],
    )
    invalid_rows = [
        (n, line, None) for n, line in enumerate(lines) if line not in VALID_CASES
    ]
    assert quarantine_dir.exists() == bool(invalid_rows)
    if invalid_rows:
        assert_rows(spark.read.parquet(f"{quarantine_dir}/baskets"), invalid_rows)


@pytest.mark.parametrize(("kept_lines", "n_passes"), [(None, 2), (8, 2), (7, 3)])
def test_extra_scan_only_when_invalid_lines_exceed_task_buffer(
    spark, tmp_path, monkeypatch, kept_lines, n_passes
):
    def get_bytes_read():
        file_system = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
        statistics = file_system.getGlobalStorageStatistics().get("file")
        return statistics.getLong("bytesRead") if statistics else 0

    if kept_lines:
        monkeypatch.setattr(text, "_KEPT_LINES", kept_lines)
    lines = [
        "oops" if n % 5000 == 0 else f"{n} 1000 2000 3000 4000 5000"
        for n in range(40_000)
    ]
    input_path = write_lines(tmp_path / "baskets", lines)
    bytes_before = get_bytes_read()
    basket_ingest_job(spark, input_path, f"{tmp_path}/output")
    assert (
        round((get_bytes_read() - bytes_before) / (tmp_path / "baskets").stat().st_size)
        == n_passes
    )
    invalid_df = spark.read.parquet(f"{tmp_path}/output/_quarantine/baskets").drop(
        "item_ids"
    )
    assert_rows(invalid_df, [(n, "oops") for n in range(0, 40_000, 5000)])
    assert spark.read.parquet(f"{tmp_path}/output").count() == 40_000 - 8
