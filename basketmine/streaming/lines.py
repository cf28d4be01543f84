"""Streaming jobs that parse baskets from text lines."""

from pyspark.sql import DataFrame, SparkSession

from basketmine.functions.thresholds import JOB_SUPPORT, validate_fraction
from basketmine.operators.incremental import refresh_itemsets, track_itemsets
from basketmine.operators.recommend import RuleSet, recommend
from basketmine.operators.rules import clean_rules
from basketmine.plans.models import ModelTable
from basketmine.sources.text import parse_baskets
from basketmine.sources.warehouse import SCHEMAS
from basketmine.streaming.job import StreamJob


class RecommendationStream(StreamJob):
    """Generate a recommendation exactly once per incoming user line, from a static rule table."""

    source_schema = SCHEMAS["user_lines"]

    def __init__(self, spark: SparkSession, source: str, folder: str, rules: DataFrame):
        super().__init__(spark, source, folder)
        self.rules = RuleSet(clean_rules(rules))
        self.quarantine = self._table("quarantine", self.source_schema)
        self.answers = self._table(
            "answers", "line_id bigint, item int, confidence double"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_baskets(stream_df)

    def write(self, batch_df: DataFrame, version: int) -> None:
        self.quarantine.update(batch_df.filter("items IS NULL"), version)
        self.answers.update(recommend(batch_df.drop("line"), self.rules), version)

    def result(self) -> DataFrame:
        return self.answers.read()


class ItemsetStream(StreamJob):
    """Maintain an exact frequent itemset model over all ingested basket text files.

    Each batch updates the counts of the tracked itemsets. Historical baskets are retained, but
    rescanned only when the data has drifted enough that an untracked itemset may be frequent.
    """

    source_format = "text"
    source_schema = "line string"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        min_support: float = JOB_SUPPORT,
    ):
        super().__init__(spark, source, folder)
        self.min_support = validate_fraction("min_support", min_support)
        self.quarantine = self._table("quarantine", "file string, line string")
        self.baskets = self._table("baskets", "items array<int>")
        self.model = ModelTable(spark, f"{folder}/model")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_baskets(
            stream_df.selectExpr("_metadata.file_path AS file", "line")
        ).selectExpr("items", "IF(items IS NULL, struct(file, line), NULL) AS fault")

    def write(self, batch_df: DataFrame, version: int) -> None:
        self.quarantine.update(
            batch_df.filter("items IS NULL").select("fault.*"), version
        )
        new_baskets = batch_df.filter("items IS NOT NULL").selectExpr(
            "items", "1L AS weight"
        )
        self.baskets.update(new_baskets, version)
        if version == 1:
            counts = track_itemsets(new_baskets, self.min_support)
        else:
            tracked = self.model.versions.read(version - 1)
            history = self.baskets.read(version)
            counts = refresh_itemsets(tracked, new_baskets, history, self.min_support)
        self.model.write(
            counts, self.min_support, basket_version=version, version=version
        )

    def result(self) -> DataFrame:
        return self.model.read()
