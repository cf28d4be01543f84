"""Predefined jobs over a corpus directory, each taking ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
Tokenizer files are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from basketmine.execution import new_scratch_dir, repartition_small_scan
from basketmine.llm import bpe
from basketmine.llm.hash_forest import nearest_neighbours
from basketmine.llm.packing import pack_sequences
from basketmine.llm.secret_examples import generate_synthetic_findings
from basketmine.llm.secret_scan import SecretScanner
from basketmine.llm.simhash import find_near_duplicates
from basketmine.llm.token_counts import count_tokens
from basketmine.llm.toxicity import ToxicityModel
from basketmine.llm.vocabularies import get_tokenizer_path
from basketmine.llm.warc import build_page_index, read_records
from basketmine.llm.warc_writer import write_archives

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning small scans across the available cores."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``pages``, repartitioning small scans across the available cores."""
    return repartition_small_scan(read_table(spark, data_dir, "pages"), "page_id")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training."""
    return expr("crc32(binary(string(doc_id))) % 5 = 0")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout set."""
    labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return ToxicityModel.fit(documents(spark, data_dir), labels_df)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate cluster."""
    components_df = find_near_duplicates(
        documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components_df.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences and assign each a batch and slot."""
    counts_df = count_tokens(
        documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    )
    return pack_sequences(counts_df, CONTEXT_TOKENS)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each vector whose id is divisible by 100."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 100 = 0"), k=10)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded bytes."""
    ranks_path = get_tokenizer_path(BYTE_RANKS)
    encoded_df = bpe.encode(documents(spark, data_dir), ranks_path).selectExpr(
        "*",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
    )
    decoded_df = bpe.decode(encoded_df, ranks_path)
    return decoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts_df = count_tokens(
        documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents, predict labels at 0.5, and flag rejections using per-language thresholds."""
    predictions_df = toxicity_model(spark, data_dir).classify(
        documents(spark, data_dir)
    )
    return predictions_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        "threshold",
        "rejected",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages under ``spark.checkpoint.dir``, and list what reading them back finds."""
    archive_dir = new_scratch_dir(spark)
    write_archives(pages(spark, data_dir), archive_dir)
    return build_page_index(read_records(spark, archive_dir)).drop("url")


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
firsts AS (
    SELECT *, IF(strlen(payload) < 100, page_id, min(page_id) OVER (PARTITION BY payload)) AS first
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    IF(first = page_id, 'response', 'revisit') AS record_type, nullif(first, page_id) AS refers_to
FROM firsts
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate credentials in the documents and classify each with the forest model."""
    return SecretScanner.fit(generate_synthetic_findings(spark)).scan(
        documents(spark, data_dir)
    )
