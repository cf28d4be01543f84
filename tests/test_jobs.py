"""Test batch jobs on invalid input, existing output and interruptions. Malformed lines are synthetic."""

from pathlib import Path

import pytest

from basketmine import mine
from basketmine.cli import build_parser, main
from basketmine.execution import create_literal_table
from basketmine.plans import baskets, models, recommender, rules
from basketmine.sources.quarantine import BadInputError, Quarantine
from basketmine.sources.warehouse import read_table
from tests.helpers import (
    assert_rows,
    make_baskets_df,
    collect_itemset_counts,
    read_output_lines,
    format_basket_lines,
    stop,
    write_lines,
)
from tests.test_worked_example import BASKETS, ITEMSET_LINES


@pytest.fixture
def source(tmp_path):
    write_lines(tmp_path / "input/training", ["oops", *format_basket_lines(BASKETS)])
    write_lines(tmp_path / "input/users", ["3", "", "1 2"])
    write_lines(tmp_path / "input/itemsets", ["3 4", "3 8 2", "1 2 3", "7"])
    write_lines(tmp_path / "input/ranking", ["1 2 3"])
    return f"{tmp_path}/input"


@pytest.fixture
def stored_baskets(spark):
    return make_baskets_df(spark, BASKETS).withColumnRenamed("items", "item_ids")


@pytest.fixture
def jobs(spark, source, stored_baskets, odd_warehouse):
    """Map each job that writes a directory to the arguments preceding its output path."""
    training_path = f"{source}/training"
    users_path = f"{source}/users"
    model_paths = (f"{source}/itemsets", f"{source}/ranking")
    weighted_df = stored_baskets.selectExpr("*", "basket_id AS weight")
    return {
        recommender.mine_job: (spark, training_path),
        recommender.recommend_job: (spark, training_path, users_path),
        recommender.saved_model_recommend_job: (spark, *model_paths, users_path),
        baskets.basket_ingest_job: (spark, training_path),
        baskets.merge_baskets_job: (stored_baskets, weighted_df),
        baskets.cart_baskets_job: (read_table(spark, odd_warehouse, "cart_events"),),
        models.model_export_job: (stored_baskets,),
        models.model_import_job: (spark, *model_paths),
        rules.confident_rules_job: (stored_baskets,),
    }


def set_aside(spark, output_dir, name, schema="line_no bigint, line string"):
    return Quarantine.within(str(output_dir)).read(spark, name, schema)


def test_jobs_do_not_overwrite_existing_output(jobs, tmp_path):
    write_lines(tmp_path / "output/part-0", ["precious"])
    for job, inputs in jobs.items():
        with pytest.raises(FileExistsError):
            job(*inputs, f"{tmp_path}/output")
    assert read_output_lines(tmp_path / "output") == ["precious"]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (recommender.mine_job, {"fraction": 1}),
        (recommender.recommend_job, {}),
        (recommender.saved_model_recommend_job, {}),
        (baskets.basket_ingest_job, {}),
        (baskets.merge_baskets_job, {}),
        (models.model_import_job, {}),
    ],
)
def test_strict_mode_fails_without_writing_output(jobs, tmp_path, job, options):
    with pytest.raises(BadInputError):
        job(*jobs[job], f"{tmp_path}/output", strict=True, **options)
    assert [path.name for path in tmp_path.iterdir()] == ["input"]


def test_invalid_user_line_preserves_output_alignment(spark, jobs, tmp_path):
    output_dir = f"{tmp_path}/output"
    recommender.recommend_job(
        *jobs[recommender.recommend_job], output_dir, fraction=1, min_support=0.3
    )
    assert read_output_lines(output_dir) == ["1", "0", "3"]
    assert_rows(set_aside(spark, output_dir, "training"), [(0, "oops")])
    assert_rows(set_aside(spark, output_dir, "users"), [(1, "")])


def test_underivable_rules_are_quarantined_or_raise(spark, jobs, tmp_path):
    output_dir = f"{tmp_path}/output"
    recommender.saved_model_recommend_job(
        *jobs[recommender.saved_model_recommend_job], output_dir
    )
    assert read_output_lines(output_dir) == ["8", "0", "0"]
    quarantined_df = set_aside(
        spark, output_dir, "lost_rules", "antecedent array<int>, consequent int"
    )
    assert_rows(quarantined_df, [([8], 3), ([1], 2), ([2], 1)])
    with pytest.raises(BadInputError, match="lost_rules"):
        pair_only_df = create_literal_table(
            spark, [([1, 2], 3)], "items array<int>, freq bigint"
        )
        rules.derive_validated_rules(pair_only_df, Quarantine.refusing())


def test_interrupted_run_resumes_without_mining_again(
    spark, source, tmp_path, monkeypatch
):
    output_dir = tmp_path / "output"
    temp_dir = f"{tmp_path}/temporary"

    def run_job(min_support=0.3):
        recommender.mine_and_recommend_job(
            spark, source, str(output_dir), temp_dir, min_support
        )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(recommender, "write_recommendations", stop)
        run_job()
    assert [path.name for path in output_dir.iterdir()] == ["itemsets"]
    with pytest.raises(FileExistsError, match="not mined from this input"):
        run_job(min_support=0.5)

    monkeypatch.setattr(recommender, "mine", stop)
    run_job()
    assert read_output_lines(output_dir / "itemsets") == ITEMSET_LINES
    assert read_output_lines(output_dir / "recommendations") == ["1", "0", "3"]
    assert_rows(set_aside(spark, output_dir / "itemsets", "training"), [(0, "oops")])
    with pytest.raises(FileExistsError, match="finished run"):
        run_job()


def test_model_export_import_round_trip(spark, stored_baskets, tmp_path):
    models.model_export_job(stored_baskets, f"{tmp_path}/text", min_support=0.3)
    model_paths = (f"{tmp_path}/text/itemsets", f"{tmp_path}/text/ranking")
    models.model_import_job(spark, *model_paths, f"{tmp_path}/tables", strict=True)
    model = mine(make_baskets_df(spark, BASKETS), 0.3)
    assert collect_itemset_counts(
        spark.read.parquet(f"{tmp_path}/tables/itemsets")
    ) == collect_itemset_counts(model.itemsets)
    ranking_df = spark.read.parquet(f"{tmp_path}/tables/ranking")
    assert_rows(ranking_df, map(tuple, model.ranked.select("item", "rank").collect()))


def test_non_empty_checked_out_carts_are_written_to_basket_file(jobs, tmp_path):
    (events_df,) = jobs[baskets.cart_baskets_job]
    carts = baskets.cart_baskets_job(events_df, f"{tmp_path}/output").collect()
    non_empty_baskets = [cart["items"] for cart in carts if cart["items"]]
    assert 0 < len(non_empty_baskets) < len(carts)
    assert sorted(read_output_lines(tmp_path / "output")) == sorted(
        format_basket_lines(non_empty_baskets)
    )


def test_cli_runs_file_job(spark, source, tmp_path, capsys):
    command = ["mine-and-recommend", source, f"{tmp_path}/output", f"{tmp_path}/tmp"]
    assert main([*command, "--min-support", "1.5"]) == 1
    assert "min_support must lie in [0, 1]" in capsys.readouterr().err
    assert main([*command, "--min-support", "0.3", "--strict"]) == 1
    assert not Path(f"{tmp_path}/output").exists()
    assert main([*command, "--min-support", "0.3"]) == 0
    assert read_output_lines(tmp_path / "output/itemsets") == ITEMSET_LINES


def test_cli_runs_table_job(spark, stored_baskets, tmp_path):
    stored_baskets.write.parquet(f"{tmp_path}/baskets")
    command = [
        "confident-rules",
        f"{tmp_path}/baskets",
        f"{tmp_path}/rules",
        "--min-support=0.5",
    ]
    assert main([*command, "--min-confidence", "-1"]) == 1
    assert main([*command, "--min-confidence", "0.6"]) == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rules"),
        [([1], 2, 5, 5 / 8), ([2], 1, 5, 5 / 6)],
    )


def test_cli_mine_command_defaults():
    args = build_parser().parse_args(["mine", "in", "out"])
    assert (args.fraction, args.seed, args.min_support) == (0.02, 810, 0.092)


def test_same_size_input_change_triggers_recomputation(spark, tmp_path, monkeypatch):
    def run_job(output_name):
        paths = (f"{tmp_path}/{name}" for name in ("input", output_name, "temporary"))
        recommender.mine_and_recommend_job(spark, *paths)
        return read_output_lines(tmp_path / output_name / "itemsets")

    write_lines(tmp_path / "input/training/part-0", ["1 2"])
    write_lines(tmp_path / "input/users", ["3"])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(recommender, "write_itemsets", stop)
        run_job("output")
    write_lines(tmp_path / "input/training/part-0", ["3 4"])
    assert run_job("output") == ["3", "4", "4 3"]


def test_model_round_trip_preserves_64_bit_counts(spark, tmp_path):
    weighted_df = create_literal_table(
        spark, [([1, 2], 5 * 10**9)], "item_ids array<int>, weight bigint"
    )
    models.model_export_job(weighted_df, f"{tmp_path}/text")
    model_paths = (f"{tmp_path}/text/itemsets", f"{tmp_path}/text/ranking")
    models.model_import_job(spark, *model_paths, f"{tmp_path}/tables")
    expected = dict.fromkeys([(1,), (2,), (1, 2)], 5 * 10**9)
    assert (
        collect_itemset_counts(spark.read.parquet(f"{tmp_path}/tables/itemsets"))
        == expected
    )
