"""The toxicity classifier on held-out texts. The insults are made up for the test."""

import math
import random

import numpy as np
import pytest

from basketmine.execution import MAX_BROADCAST_BYTES, Lookup, create_literal_table
from basketmine.llm.convnet import ConvNet, hash_texts
from basketmine.llm.toxicity import ToxicityModel, calibrate_thresholds
from tests.helpers import assert_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    make_sliced_text_array,
    with_conflicting_columns,
)

INSULTS = ["snarfle", "blorg", "gröbnitz"]


def make_text_with_phrases(seed: int, *phrases: str) -> str:
    rng = random.Random(seed)
    words = prose(seed, rng.randint(0, 150)).split()
    for phrase in phrases:
        words.insert(rng.randint(0, len(words)), phrase)
    return " ".join(words)


def example(seed: int) -> tuple[str, int]:
    toxic = int(seed % 4 == 0)
    return (
        make_text_with_phrases(seed, *random.Random(seed).sample(INSULTS, 2 * toxic)),
        toxic,
    )


def make_labelled_dfs(spark, rows):
    """Build the documents and labels DataFrames from (text, label, language) rows."""
    schema = "doc_id bigint, text string, toxic int, lang string"
    df = create_literal_table(spark, [(n, *row) for n, row in enumerate(rows)], schema)
    return with_conflicting_columns(df.drop("toxic")), with_conflicting_columns(
        df.drop("text")
    )


def fit_model(spark) -> ToxicityModel:
    rows = [(*example(seed), ["en", "de", None][seed % 3]) for seed in range(600)]
    edge_cases = [
        (None, 0, "en"),
        ("", 0, None),
        ("blorg", None, "en"),
        ("an", 7, "en"),
        *rows[:5],
    ]
    return ToxicityModel.fit(
        *make_labelled_dfs(spark, rows + edge_cases), sample_bytes=300_000
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark)


def test_fit_without_broadcast_gives_same_model_and_does_not_shuffle_text(
    spark, model, configure, monkeypatch
):
    def spy_join_to(lookup, facts, *args):
        joined_columns.update(facts.columns)
        return original_join_to(lookup, facts, *args)

    joined_columns = set()
    original_join_to = Lookup.join_to
    monkeypatch.setattr(Lookup, "join_to", spy_join_to)
    configure({MAX_BROADCAST_BYTES.key: -1})
    refit_model = fit_model(spark)
    assert "logit" in joined_columns and "text" not in joined_columns
    assert np.array_equal(
        refit_model.network.value.embeddings, model.network.value.embeddings
    )
    assert (
        dict(refit_model.thresholds.rows.collect())
        == dict(model.thresholds.rows.collect())
        != {}
    )


def test_classifies_held_out_texts_accurately(spark, model):
    examples = {seed: example(seed) for seed in range(1000, 1400)}
    docs_df = make_documents_df(
        spark, [(seed, text) for seed, (text, _) in examples.items()]
    )
    rows = model.classify(docs_df).collect()
    assert sum(row.rejected == examples[row.doc_id][1] for row in rows) >= 396


def test_detects_mixed_case_insults_at_end_of_long_text(spark, model):
    long_text = prose(5, 450_000)
    docs_df = make_documents_df(
        spark, [(0, long_text), (1, long_text + " “SNARFLE”, Blorg!")]
    )
    assert_rows(
        model.classify(docs_df).select("doc_id", "rejected"), [(0, False), (1, True)]
    )


def test_score_depends_only_on_text(spark, model):
    rows = [
        (1, "an blorg", "en"),
        (2, "an blorg", "xx"),
        (3, None, None),
        (4, "", "de"),
    ]
    docs_df = create_literal_table(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    results = {row.doc_id: row for row in model.classify(docs_df).collect()}
    assert (
        0
        <= results[3].score
        == results[4].score
        < results[1].score
        == results[2].score
        <= 1
    )
    assert results[2].threshold == 0.5


def test_keep_clean_preserves_edge_case_rows_and_all_columns(spark, model):
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (None, example(0)[0]), (7, example(4)[0])]
    )
    assert_rows(
        model.keep_clean(docs_df),
        map(tuple, make_documents_df(spark, make_edge_case_rows()).collect()),
    )


def test_model_fit_without_labels_rejects_nothing(spark):
    model = ToxicityModel.fit(*make_labelled_dfs(spark, []))
    assert model.keep_clean(make_documents_df(spark, [(1, "blorg")])).count() == 1
    assert model.classify(make_documents_df(spark, [])).collect() == []


def test_wider_filters_learn_word_order():
    labels = np.arange(1200) % 2
    texts = [
        make_text_with_phrases(n, ["blorg you", "you blorg"][label])
        for n, label in enumerate(labels)
    ]
    hashed_texts = hash_texts(make_sliced_text_array(texts))
    network = ConvNet().fit(hashed_texts[:1000], labels[:1000])
    assert np.mean((network.logits(hashed_texts[1000:]) > 0) == labels[1000:]) >= 0.95


def test_generalizes_from_few_labels_to_unseen_forms_of_short_stem():
    def make_word_forms(seed: int) -> list[str]:
        rng = random.Random(seed)
        return ["zog" + "".join(rng.sample("aeioulmnrst", 4)) for _ in range(2)]

    labels = (np.arange(500) % 8 == 0).astype(int)
    texts = [
        make_text_with_phrases(n, *make_word_forms(n) * label)
        for n, label in enumerate(labels.tolist())
    ]
    hashed_texts = hash_texts(make_sliced_text_array(texts))
    network = ConvNet().fit(hashed_texts[:100], labels[:100])
    assert (network.logits(hashed_texts[100:]) > 0).tolist() == labels[100:].tolist()


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    rows = [("high", 0, 1.9), ("high", 1, 3.0), (None, 0, -4.0), (None, 1, -1.9)] * 10
    rows += [("fine", 0, -3.0), ("fine", 1, 30.0), ("few", 0, 2.0)]
    thresholds_df = calibrate_thresholds(
        create_literal_table(spark, rows, "lang string, toxic int, logit double")
    )
    logit_thresholds = {
        key.lang: math.log(p / (1 - p)) for key, p in thresholds_df.collect()
    }
    assert logit_thresholds == pytest.approx(
        {"high": 2.0, None: -2.0, "fine": 0.0, "few": 0.0}
    )
