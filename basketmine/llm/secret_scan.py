"""Credential detection and redaction for text columns.

High-recall patterns extract candidates, and a random forest trained on labelled findings filters
out false positives such as checksums, identifiers, placeholders and source code. The forest is
trained with Spark ML and its nodes are broadcast, so scanning and redaction need no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, inline

from basketmine.execution import materialize_with_metrics, new_scratch_dir
from basketmine.llm.secret_candidates import (
    Candidate,
    iter_candidates,
    features,
    prefilter_texts,
)
from basketmine.llm.tasks import map_texts, share

MASK = "[SECRET]"

_CANDIDATE_TYPE = pa.struct(
    {"start": pa.int32(), **dict.fromkeys(Candidate._fields[1:], pa.string())}
)
_FINDING_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "length": pa.int32(),
        "kind": pa.string(),
        "probability": pa.float64(),
    }
)


class Forest(NamedTuple):
    """A random forest stored as flat node arrays. A leaf is its own left and right child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    probability: np.ndarray

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the mean leaf probability across all trees for each feature row."""
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        while (self.left[nodes] != nodes).any():
            values = np.take_along_axis(feature_matrix, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.probability[nodes].mean(axis=1)


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract candidates from ``text`` to label with ``is_secret`` for :meth:`SecretScanner.fit`.

    Returns ``doc_id``, ``path``, ``start``, ``kind``, ``value``, ``before`` and ``after``. Unlike
    scan results, the output contains secrets in plain text.
    """

    def extract_candidates(texts: pa.Array) -> pa.Array:
        candidates_by_row = {
            i: list(iter_candidates(text)) for i, text in prefilter_texts(texts)
        }
        return pa.array(
            map(candidates_by_row.get, range(len(texts))), pa.list_(_CANDIDATE_TYPE)
        )

    fields = "start int, kind string, value string, before string, after string"
    candidates = map_texts(extract_candidates, f"array<struct<{fields}>>", "text")
    return docs.select("doc_id", col(path_col).alias("path"), inline(candidates))


def feature_vectors() -> Column:
    """Build ``features`` from ``kind``, ``value``, ``before``, ``after`` and ``path`` columns."""

    def compute_features(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.cast(pa.string()).to_pylist() for column in columns))
        return pa.array(
            [np.array(features(*row), float) for row in rows], pa.list_(pa.float64())
        )

    input_cols = ["kind", "value", "before", "after", "path"]
    return array_to_vector(
        map_texts(compute_features, "array<double>", *input_cols)
    ).alias("features")


def export_forest(
    model: RandomForestClassificationModel, spark: SparkSession
) -> Forest:
    """Convert a fitted Spark ML forest to node arrays by saving it and reading its Parquet data."""
    model_dir = new_scratch_dir(spark)
    model.save(model_dir)
    nodes = spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*")
    nodes = nodes.selectExpr(
        "treeID",
        "id",
        "greatest(split.featureIndex, 0) AS feature",
        "nvl(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "IF(leftChild < 0, id, leftChild) AS left",
        "IF(rightChild < 0, id, rightChild) AS right",
        "nvl(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0.5) AS share",
    )
    table = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, ids, feature, threshold, left, right, probability = (
        c.to_numpy() for c in table.columns
    )
    root = np.arange(len(ids)) - ids
    return Forest(
        np.unique(root), feature, threshold, root + left, root + right, probability
    )


def _score_candidates(
    forest: Forest, texts: pa.Array, paths: pa.Array
) -> Iterator[tuple[int, str, list[tuple[Candidate, float]]]]:
    """Yield the index, text and (candidate, probability) pairs of each row with candidates."""
    for i, text in prefilter_texts(texts):
        if candidates := list(iter_candidates(text)):
            path = paths[i].as_py().decode()
            feature_matrix = np.array(
                [features(*c[1:], path) for c in candidates], float
            )
            yield i, text, list(zip(candidates, forest.predict(feature_matrix)))


class SecretScanner:
    """Scans full texts and flags candidates with a probability of at least ``threshold``.

    Null or empty texts have no candidates, and null paths are treated as empty. Rows with null or
    duplicate IDs are scanned normally.
    """

    def __init__(self, forest: Forest, threshold: float = 0.5):
        self.forest, self.threshold = forest, threshold

    @classmethod
    def fit(
        cls, findings: DataFrame, n_trees: int = 50, max_depth: int = 10
    ) -> "SecretScanner":
        """Train on rows with the :func:`find_candidates` schema and a non-null ``is_secret`` label.

        The forest has fewer than ``n_trees * 2 ** (max_depth + 1)`` nodes. If no rows are labelled,
        every candidate is classified as a secret.
        """
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        label = expr("double(boolean(is_secret))").alias(
            "label", metadata=label_metadata
        )
        examples = findings.filter("is_secret IS NOT NULL")
        examples, metrics = materialize_with_metrics(
            examples.select(label, feature_vectors()), n="count(*)"
        )
        if not metrics["n"]:
            return cls(Forest(*np.zeros((5, 1), int), probability=np.ones(1)))
        classifier = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=0,
        )
        return cls(export_forest(classifier.fit(examples), findings.sparkSession))

    def scan(self, docs: DataFrame, path_col: str = "source") -> DataFrame:
        """Return one row per candidate in ``text``, omitting its value: ``doc_id``, zero-based
        ``start`` and ``length`` in characters, ``kind``, ``probability`` and ``is_secret``.
        """
        forest_bc = share(self.forest)

        def scan_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
            findings_by_row = {
                i: [
                    (c.start, len(c.value), c.kind, probability)
                    for c, probability in scored
                ]
                for i, _, scored in _score_candidates(forest_bc.value, texts, paths)
            }
            return pa.array(
                map(findings_by_row.get, range(len(texts))), pa.list_(_FINDING_TYPE)
            )

        fields = "start int, length int, kind string, probability double"
        findings = map_texts(scan_batch, f"array<struct<{fields}>>", "text", path_col)
        findings_df = docs.select("doc_id", inline(findings))
        return findings_df.withColumn("is_secret", col("probability") >= self.threshold)

    def redact(self, text: Column | str, path: Column | str) -> Column:
        """Replace each secret with ``MASK``. Nulls and texts without secrets are unchanged."""
        forest_bc = share(self.forest)
        threshold = self.threshold

        def redact_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
            redacted = [None] * len(texts)
            for i, content, scored in _score_candidates(forest_bc.value, texts, paths):
                secrets = [c for c, probability in scored if probability >= threshold]
                starts = [0, *(secret.start + len(secret.value) for secret in secrets)]
                ends = [*(secret.start for secret in secrets), len(content)]
                if secrets:
                    redacted[i] = MASK.join(
                        content[start:end] for start, end in zip(starts, ends)
                    )
            return pa.array(redacted, pa.string())

        return coalesce(map_texts(redact_batch, "string", text, path), text)
