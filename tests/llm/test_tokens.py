"""Test encoding, decoding and token counts against tiktoken and SentencePiece."""

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from basketmine.execution import create_literal_table
from basketmine.llm import bpe
from basketmine.llm.queries import BYTE_RANKS, PIECE_MODEL
from basketmine.llm.token_counts import TokenCounter, count_tokens
from basketmine.llm.vocabularies import (
    SPLIT_PATTERN,
    load_vocabulary,
    get_tokenizer_path,
)
from basketmine.llm.words import WordTable
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS_STRATEGY,
    make_documents_df,
    make_edge_case_rows,
    prose,
    make_sliced_text_array,
    hypothesis_settings,
    with_conflicting_columns,
)

RANKS = get_tokenizer_path(BYTE_RANKS)
PIECES = get_tokenizer_path(PIECE_MODEL)
VOCABULARIES = {path: load_vocabulary(path) for path in (RANKS, PIECES)}
REFERENCE_TOKENIZERS = {
    RANKS: tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=VOCABULARIES[RANKS].ranks,
        special_tokens={},
    ).encode_ordinary,
    PIECES: sentencepiece.SentencePieceProcessor(model_file=PIECES).encode,
}
parametrize_vocabularies = pytest.mark.parametrize(
    "path", [RANKS, PIECES], ids=["ranks", "pieces"]
)


@parametrize_vocabularies
@hypothesis_settings
@given(texts=EDGE_CASE_TEXTS_STRATEGY)
def test_pre_token_encoding_matches_full_text_encoding(path, texts):
    words = VOCABULARIES[path].split(make_sliced_text_array(texts))
    ids = VOCABULARIES[path].encode(words.distinct.to_pylist())
    for text, start, end in zip(texts, words.offsets, words.offsets[1:]):
        assert [
            n for code in words.codes[start:end] for n in ids[code]
        ] == REFERENCE_TOKENIZERS[path](text)


@hypothesis_settings
@given(
    st.lists(st.text("ab", max_size=7), unique=True),
    st.lists(st.text("abc", max_size=7)),
)
def test_word_table_finds_only_known_words(words, probes):
    indices = WordTable(make_sliced_text_array(words)).find(
        make_sliced_text_array(probes + words)
    )
    assert indices.tolist() == [
        words.index(w) if w in words else -1 for w in probes + words
    ]


def test_rejects_unknown_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        load_vocabulary("vocabulary.txt")


@pytest.mark.parametrize("broadcast_bytes", [0, 4000, 1 << 20])
def test_encoding_matches_reference_and_round_trips(spark, broadcast_bytes):
    rows = make_edge_case_rows()
    encoded_df = bpe.encode(make_documents_df(spark, rows), RANKS, broadcast_bytes)
    expected = [
        (n, REFERENCE_TOKENIZERS[RANKS](text or ""), (text or "").encode())
        for n, text in rows
    ]
    assert_rows(bpe.decode(encoded_df.selectExpr("*", "ids AS kept"), RANKS), expected)


def test_decode_handles_edge_case_token_ids(spark):
    partial_utf8_id = VOCABULARIES[RANKS].ranks[b"\xc3"]
    rows = [
        (0, None),
        (1, []),
        (2, [partial_utf8_id]),
        (3, [5, None]),
        (4, [5, -1]),
        (5, [60_000]),
    ]
    encoded_df = create_literal_table(spark, rows, "doc_id int, ids array<int>")
    expected = enumerate([b"", b"", b"\xc3", None, None, None])
    decoded_df = bpe.decode(with_conflicting_columns(encoded_df), RANKS)
    assert_rows(decoded_df.select("doc_id", "decoded"), expected)


@parametrize_vocabularies
def test_token_counts_match_reference(spark, path):
    rows = [(n, text or "") for n, text in make_edge_case_rows()]
    expected = [
        (n, len(text.encode()), len(REFERENCE_TOKENIZERS[path](text)))
        for n, text in rows
    ]
    assert_rows(
        count_tokens(make_documents_df(spark, make_edge_case_rows()), path), expected
    )


def test_counts_with_small_word_table_and_cache_are_exact_without_shuffle(
    spark, configure, capsys
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    texts = [prose(seed, 200) for seed in range(30)]
    counter = TokenCounter(
        VOCABULARIES[PIECES], pa.array([b" an", b" ber"]), cache_words=5
    )
    counts_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", counter.count("text")
    )
    assert_rows(
        counts_df, enumerate(len(REFERENCE_TOKENIZERS[PIECES](text)) for text in texts)
    )
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_empty_input_returns_no_tokens(spark):
    assert bpe.encode(make_documents_df(spark, []), RANKS).collect() == []
    assert count_tokens(make_documents_df(spark, []), PIECES).collect() == []
