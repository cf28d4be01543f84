"""Build training batches from raw documents: filter toxicity, deduplicate, mask secrets and pack.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory described in
:mod:`basketmine.llm.queries`. Every stage except the last preserves its input columns, including
extra ones. Null text is treated as an empty string, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from basketmine.execution import (
    create_literal_table,
    repartition_small_scan,
    written_table,
)
from basketmine.llm import queries
from basketmine.llm.packing import pack_sequences
from basketmine.llm.secret_examples import generate_synthetic_findings
from basketmine.llm.secret_scan import SecretScanner
from basketmine.llm.simhash import drop_near_duplicates
from basketmine.llm.token_counts import count_tokens
from basketmine.llm.vocabularies import get_tokenizer_path
from basketmine.session import build_session
from basketmine.sources.folders import publishing


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows scoring below their language's toxicity threshold, using a model trained on the
    labelled documents in ``sf_dir``. If there are no labelled documents, keep all rows.
    """
    return queries.toxicity_model(spark, sf_dir).keep_clean(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` where the text changed. No rows are dropped."""
    masked = SecretScanner.fit(generate_synthetic_findings(spark)).redact(
        "text", "source"
    )
    n_chars = when(masked != col("text"), length(masked)).otherwise(col("n_chars"))
    return docs.withColumns({"text": masked, "n_chars": n_chars})


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token a position in a batch. A document with no tokens has one unassigned row."""
    return pack_sequences(
        count_tokens(docs, get_tokenizer_path(queries.PIECE_MODEL)),
        queries.CONTEXT_TOKENS,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", mask_secrets),
    ("packing", pack_batches),
]


def run_stages(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """The corpus's ``documents``, followed by what each stage made of them. Each result is written
    as Parquet under ``spark.checkpoint.dir`` and read again as the next stage's input.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    results = {"documents": docs}
    for name, stage in STAGES:
        docs = results[name] = written_table(
            stage(spark, repartition_small_scan(docs, "doc_id"), sf_dir)
        )
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packed batches."""
    return run_stages(spark, sf_dir)["packing"]


def publish(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Atomically write the training dataset to a new directory.

    The token positions in ``batches.parquet`` refer to the masked texts in ``documents.parquet``.
    ``stages.parquet`` holds the row counts of the input and of each stage's output.
    """
    with publishing(spark, output_dir) as staging_dir:
        results = run_stages(spark, sf_dir)
        results["secret_scans"].write.parquet(f"{staging_dir}/documents.parquet")
        results["packing"].write.parquet(f"{staging_dir}/batches.parquet")
        row_counts = [
            (step, name, df.count()) for step, (name, df) in enumerate(results.items())
        ]
        report_df = create_literal_table(
            spark, row_counts, "step int, stage string, n_rows bigint"
        )
        report_df.coalesce(1).write.parquet(f"{staging_dir}/stages.parquet")


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    publish(build_session(), *sys.argv[1:])
