"""Command-line interface with one subcommand per job, generated from the job's signature."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from basketmine.plans import baskets, models, recommender, rules
from basketmine.queries import all_queries
from basketmine.session import build_session
from basketmine.sources.folders import publishing
from basketmine.streaming import carts, lines, purchases
from basketmine.streaming.job import StreamJob


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a built-in query on a warehouse directory; show its first rows or write it as Parquet."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    if output is None:
        queries[name](spark, data_dir).show(truncate=False)
    else:
        with publishing(spark, output) as staging_dir:
            queries[name](spark, data_dir).write.parquet(staging_dir)


JOBS = {
    "mine": recommender.mine_job,
    "recommend": recommender.recommend_job,
    "mine-and-recommend": recommender.mine_and_recommend_job,
    "recommend-from-model": recommender.saved_model_recommend_job,
    "ingest-baskets": baskets.basket_ingest_job,
    "upsert-baskets": baskets.basket_upsert_job,
    "merge-baskets": baskets.merge_baskets_job,
    "cart-baskets": baskets.cart_baskets_job,
    "export-model": models.model_export_job,
    "import-model": models.model_import_job,
    "refresh-model": models.itemset_refresh_job,
    "confident-rules": rules.confident_rules_job,
    "merge-rules": rules.rule_table_merge_job,
    "rule-history": rules.rule_history_job,
    "replay-offers": rules.offer_replay_job,
    "query": run_query,
}

STREAMS = {
    "stream-recommendations": lines.RecommendationStream,
    "stream-itemsets": lines.ItemsetStream,
    "stream-daily-pairs": purchases.DailyPairStream,
    "stream-rule-monitor": purchases.RuleMonitorStream,
    "stream-item-counts": purchases.ItemCountStream,
    "stream-trending-items": carts.TrendingItemStream,
    "stream-cart-offers": carts.CartRecommendationStream,
    "stream-visits": carts.SessionBasketStream,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "basketmine", description="Market-basket analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in (JOBS | STREAMS).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_argument(command, parameter)
        if name in STREAMS:
            command.add_argument(
                "--interval", help="keep running, a batch every '1 minute', say"
            )
            command.add_argument("--files-per-batch", type=int)
            command.add_argument(
                "--compact", action="store_true", help="compact the tables first"
            )
    return parser


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    if annotation is SparkSession:
        return
    if parameter.default is inspect.Parameter.empty:
        command.add_argument(
            parameter.name, help="a Parquet table" if annotation is DataFrame else None
        )
    elif annotation is bool:
        command.add_argument(flag, action="store_true")
    else:
        value_type = next(iter(get_args(annotation)), annotation)
        default = parameter.default
        command.add_argument(
            flag, type=value_type, default=default, help=f"default: {default}"
        )


def _run_job(job: Callable, spark: SparkSession, args: argparse.Namespace) -> object:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        if parameter.annotation is SparkSession:
            return spark
        value = getattr(args, parameter.name)
        return spark.read.parquet(value) if parameter.annotation is DataFrame else value

    return job(*map(resolve_argument, inspect.signature(job).parameters.values()))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        job = _run_job(args.job, spark, args)
        if isinstance(job, StreamJob):
            if args.compact:
                job.compact()
            job.start(args.interval, args.files_per_batch).awaitTermination()
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        print(f"basketmine: {error}", file=sys.stderr)
        return 1
    return 0
