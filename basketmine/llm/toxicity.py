"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds.

Scores depend only on the text. The language determines which threshold is applied.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, lit, struct

from basketmine.execution import Lookup, materialize
from basketmine.llm.convnet import ConvNet, hash_texts
from basketmine.llm.tasks import map_texts, share, utf8

# Labelled texts are split into this many folds; one is always held out for calibration.
_FOLDS = 10
# Thresholds lie on a grid of log-odds from -_GRID_END to _GRID_END with this many steps per unit.
_GRID_END, _GRID_STEPS = 8, 4
_HASH_BUCKETS = 1 << 40


@dataclass(frozen=True)
class ToxicityModel:
    """A 32 MiB broadcast network and the threshold table from :func:`calibrate_thresholds`."""

    network: Broadcast
    thresholds: Lookup

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_bytes: int = 32 << 20
    ) -> "ToxicityModel":
        """Train on the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        The network is trained on a sample of distinct texts, at most half of ``sample_bytes`` per
        label. All remaining labelled rows are used to calibrate the thresholds. Null IDs match no
        label, and duplicate IDs match all of their labels. If no rows are labelled, every text
        scores close to 0. Only sampled texts are shuffled, regardless of the number of labels.
        """
        labels = labels.selectExpr("doc_id", "try_cast(toxic AS int) AS toxic")
        labels = Lookup.of(labels.filter("toxic IN (0, 1)"))
        # Duplicate texts hash to the same bucket ("lot"), so they cannot leak across splits.
        bucketed = docs.selectExpr(
            "doc_id",
            "text",
            "lang",
            f"pmod(xxhash64(coalesce(text, '')), {_HASH_BUCKETS}) AS lot",
            "nvl(octet_length(text), 0) AS n_bytes",
        )
        labelled = materialize(
            labels.join_to(bucketed.drop("text", "lang"), ["doc_id"])
        )
        in_sample = _stratified_sample_filter(labelled, sample_bytes // 2)
        sample_keys = labelled.filter(in_sample).groupBy("toxic", "lot")
        sample_keys = sample_keys.agg(F.min("doc_id").alias("doc_id"))
        network_bc = share(
            _train(bucketed.join(broadcast(sample_keys), ["doc_id", "lot"]))
        )

        def score(df: DataFrame) -> DataFrame:
            return df.withColumn("logit", _predict_logit(network_bc)).drop("text")

        def get_holdout(df: DataFrame) -> DataFrame:
            return labels.join_to(df, ["doc_id"]).filter(~in_sample)

        # If the labels are too large to broadcast, score before joining to avoid shuffling text.
        holdout = (
            score(get_holdout(bucketed))
            if labels.fits_broadcast
            else get_holdout(score(bucketed))
        )
        return cls(network_bc, Lookup.of(calibrate_thresholds(holdout)))

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``threshold`` and ``rejected`` for every row.

        Texts are scored without truncation, and null texts are treated as empty. A null language
        is its own group. Languages without calibration rows default to a threshold of 0.5.
        """
        return self._judge(docs, "doc_id").select(
            "row.*", "score", "threshold", "rejected"
        )

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, preserving all columns and any duplicate rows."""
        # With a plain NOT, Spark would infer a null check and score every text a second time.
        return self._judge(docs, "*").filter("rejected IS NOT TRUE").select("row.*")

    def _judge(self, docs: DataFrame, passthrough_col: str) -> DataFrame:
        score = 1 / (1 + exp(-_predict_logit(self.network)))
        # Wrap the join key in a struct to make the join null-safe.
        scored = docs.select(
            struct(passthrough_col).alias("row"),
            struct("lang").alias("key"),
            score.alias("score"),
        )
        joined = self.thresholds.join_to(scored, ["key"], "left").fillna(
            {"threshold": 0.5}
        )
        return joined.selectExpr("*", "score >= threshold AS rejected")


def _stratified_sample_filter(df: DataFrame, max_bytes: int) -> Column:
    """Build a filter for the lowest hash buckets whose texts fit in ``max_bytes`` per label."""
    level = expr("floor(16 * log2(lot + 1))")
    eligible = expr(f"lot % {_FOLDS} > 0 AND n_bytes <= {max_bytes // 8}")
    # Add a fixed overhead per text so that the byte limit also bounds the row count.
    texts = df.filter(eligible).selectExpr("toxic", "lot", "n_bytes + 256 AS n")
    sizes = (
        texts.distinct()
        .groupBy("toxic", level.alias("level"))
        .agg(F.sum("n"))
        .collect()
    )
    total_bytes, max_levels = [0, 0], [-1, -1]
    for label, level_index, size in sorted(sizes):
        total_bytes[label] += size
        if total_bytes[label] <= max_bytes:
            max_levels[label] = level_index
    return eligible & (level <= lit(max_levels)[col("toxic")])


def _train(sample: DataFrame) -> ConvNet:
    examples = sample.select("toxic", "lot", utf8("text").alias("text"))
    examples = examples.dropDuplicates(["toxic", "lot"]).toArrow()
    network = ConvNet()
    if not len(examples):
        network.output[-1] = -_GRID_END
        return network
    examples = examples.sort_by([("lot", "ascending"), ("toxic", "ascending")])
    return network.fit(
        hash_texts(examples["text"].combine_chunks()), examples["toxic"].to_numpy()
    )


def _predict_logit(network_bc: Broadcast) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(network_bc.value.logits(hash_texts(texts)))

    return map_texts(predict_batch, "double", "text")


def calibrate_thresholds(scored: DataFrame, l1_penalty: float = 1.0) -> DataFrame:
    """Find the minimum-error ``threshold`` per language from ``lang``, ``toxic`` and ``logit``.

    A threshold moves away from 0.5 only if that avoids more than ``l1_penalty`` errors per unit of
    log-odds, so languages with few labels stay close to 0.5. ``key`` is a struct wrapping ``lang``.
    """
    max_bin = _GRID_END * _GRID_STEPS
    logit_bin = expr(
        f"least(greatest(floor(logit * {_GRID_STEPS}), {-max_bin - 1}), {max_bin}) AS cell"
    )
    # Raising the threshold past a bin removes a false positive for each of its clean rows and adds
    # a false negative for each toxic one.
    bins = scored.groupBy("lang", logit_bin).agg(expr("sum(2 * toxic - 1) AS change"))
    bin_edges = bins.selectExpr(
        "lang", "stack(3, cell + 1, change, cell, 0L, 0L, 0L) AS (edge, change)"
    )
    errors = F.sum("change").over(Window.partitionBy("lang").orderBy("edge"))
    costs = bin_edges.withColumn(
        "cost", errors + l1_penalty * F.abs("edge") / _GRID_STEPS
    )
    best_logit = (
        expr("min_by(edge, struct(cost, abs(edge) AS distance, edge))") / _GRID_STEPS
    )
    thresholds = costs.groupBy("lang").agg(
        (1 / (1 + exp(-best_logit))).alias("threshold")
    )
    return thresholds.select(struct("lang").alias("key"), "threshold")
