"""The pipeline and the ready-made jobs. The insults and the credential are made up for the test."""

import os
import subprocess
import sys
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
import sentencepiece
from pyspark import cloudpickle

import corpus_pipeline
from basketmine.execution import create_literal_table, written_table
from basketmine.llm import queries
from basketmine.llm.digests import Digester
from basketmine.llm.vocabularies import get_tokenizer_path
from tests.comparison import assert_same_table
from tests.helpers import assert_rows
from tests.llm.corpus import make_documents_df, prose
from tests.llm.test_toxicity import example


def write_corpus(spark, corpus_dir, rows, labels) -> str:
    make_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = create_literal_table(spark, labels, "doc_id bigint, toxic int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_targeted_rows(spark, tmp_path):
    examples = [(n, *example(n)) for n in range(500) if len(example(n)[0]) > 100]
    toxic = [(n, text) for n, text, label in examples if label]
    long_text = prose(1, 450_000)
    secret_template = prose(2, 50) + " password={} end"
    clean = [(n, text) for n, text, label in examples if not label]
    clean += [(600, long_text), (601, None), (None, prose(600, 40))]
    duplicates = [(700, long_text + " more"), (701, ""), (702, clean[0][1]), clean[1]]
    unmasked = [(800, secret_template.format("c41f09be77d25a60e3"))]
    masked = [(800, secret_template.format("[SECRET]"))]
    labels = [(n, label) for n, _, label in examples if n < 400] + [
        (None, 1),
        (600, None),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, toxic + clean + duplicates + unmasked, labels
    )

    docs_df = queries.read_table(spark, corpus_dir, "documents")
    expected_by_stage = [
        clean + duplicates + unmasked,
        clean + unmasked,
        clean + masked,
    ]
    for (_, stage), rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = written_table(stage(spark, docs_df, corpus_dir))
        expected_df = make_documents_df(spark, rows)
        assert docs_df.dtypes == expected_df.dtypes
        assert_rows(docs_df, map(tuple, expected_df.collect()))

    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    token_totals_df = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    assert_rows(
        token_totals_df,
        [(n, len(tokenizer.encode(text or ""))) for n, text in clean + masked],
    )


def test_empty_corpus_returns_no_batches(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_publish_writes_batches_and_matching_masked_documents(spark, tmp_path):
    clean_text = prose(1, 50)
    secret_template = prose(2, 50) + " password={} end"
    rows = [
        (1, clean_text),
        (2, clean_text),
        (3, secret_template.format("c41f09be77d25a60e3")),
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows, [])
    output_dir = f"{tmp_path}/out"
    corpus_pipeline.publish(spark, corpus_dir, output_dir)

    docs_df, batches_df, stages_df = (
        queries.read_table(spark, output_dir, name)
        for name in ("documents", "batches", "stages")
    )
    expected = [(1, clean_text), (3, secret_template.format("[SECRET]"))]
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    assert_rows(docs_df.select("doc_id", "text"), expected)
    assert_rows(
        batches_df.select("doc_id", "n_tokens"),
        [(n, len(tokenizer.encode(t))) for n, t in expected],
    )
    assert [row.n_rows for row in stages_df.orderBy("step").collect()] == [
        3,
        3,
        2,
        2,
        2,
    ]
    with pytest.raises(FileExistsError):
        corpus_pipeline.publish(spark, corpus_dir, output_dir)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [n for n in range(300) if zlib.crc32(str(n).encode()) % 5 == 0]
    rows = [(n, example(n)[0]) for n in range(300)]
    corpus_dir = write_corpus(spark, tmp_path, rows, [(n, 1) for n in held_out_ids])
    scores_df = queries.toxicity_scores(spark, corpus_dir).select(
        "doc_id", "held_out", "predicted"
    )
    assert_rows(scores_df, [(n, n in held_out_ids, 0) for n in range(300)])


def test_toxicity_f1_score_on_held_out_documents(spark, data_root):
    corpus_dir = f"{data_root}/sf0.1"
    scores_df = queries.toxicity_scores(spark, corpus_dir).filter("held_out")
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    confusion = Counter(
        map(
            tuple,
            scores_df.join(labels_df, "doc_id").select("toxic", "predicted").collect(),
        )
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.9
    )


def test_archive_round_trip_matches_reference_sql(spark, data_root, tmp_path):
    pages_df = queries.read_table(spark, f"{data_root}/sf0.01", "pages")
    duplicates_df = pages_df.filter("page_id % 3 = 0").selectExpr(
        "100 - 1000 * page_id", "url", "html"
    )
    pages_df.union(duplicates_df.filter("page_id > 0")).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
        )
        expected = pa.table(connection.sql(queries.ARCHIVE_ROUND_TRIP_SQL))
    assert_same_table(
        queries.archive_round_trip(spark, str(tmp_path)).toArrow(), expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_components,
        queries.length_bucket_batches,
        queries.bpe_round_trip,
        queries.token_counts,
    ],
)
def test_query_output_covers_every_document(spark, data_root, query):
    corpus_dir = f"{data_root}/sf0.001"
    ids = queries.read_table(spark, corpus_dir, "documents").select("doc_id").collect()
    assert {row.doc_id for row in query(spark, corpus_dir).collect()} == {
        row.doc_id for row in ids
    }


def test_task_code_unpickles_without_package_installed(tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    pickled = cloudpickle.dumps(Digester(()))
    subprocess.run(command, input=pickled, cwd=tmp_path, env=environment, check=True)
