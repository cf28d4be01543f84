"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from hypothesis import settings
from hypothesis import strategies as st

from basketmine.execution import create_literal_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key score threshold rejected fingerprint leader count stays n_tokens bucket ids word "
    "position digest payload first_id group dimensions members lot path start kind a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "Two words",
    "it's they'RE we'll 'd ''s  two  spaces \n\n end ",
    "<|endoftext|> <s> </s> <unk> ▁ a▁ b ▁▁c",
    "naïve ÉCOLE ß 漢字かな 🙂🙂    ٣٤ \x00\x1c\x85 � \U00011f04\U000323b0",
    "x" * 3000,
    "ab " * 2000,
]

hypothesis_settings = settings(max_examples=200, deadline=None, database=None)
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text("'stremlvd A1.▁ \n é٣", max_size=20) | st.text(), max_size=5
)


def prose(seed: int, n_words: int) -> str:
    """Generate text from words of one to three syllables, with skewed word frequencies."""
    rng = random.Random(seed)
    syllables = "an ber co du el fi gon ha is ju ka lö mé no".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice("       ,.\n").replace(",", ", ") for word in words
    )


def make_sliced_text_array(texts) -> pa.Array:
    """Encode texts as a binary Arrow array with a non-zero offset, to mimic a sliced batch."""
    return pa.array([b"skipped", *(text.encode() for text in texts)], pa.binary())[1:]


def with_conflicting_columns(df):
    names = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def make_documents_df(spark, rows):
    """Create a documents DataFrame from (id, text) pairs, with null sources, some null languages
    and extra columns that conflict with the operators' internal ones."""
    records = [
        (
            doc_id,
            text,
            ["en", None][len(text or "") % 2],
            None,
            text and len(text) or None,
        )
        for doc_id, text in rows
    ]
    return with_conflicting_columns(
        create_literal_table(spark, records, DOCUMENT_SCHEMA)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering typical and edge-case texts, a text longer than one batch slice,
    duplicate rows, duplicate ids and null ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 20 * seed) for seed in range(20)),
        prose(99, 450_000),
    ]
    duplicates = [(50, prose(50, 30))] * 3 + [(50, prose(51, 30))]
    return [
        *enumerate(texts),
        *duplicates,
        (None, prose(52, 30)),
        (None, prose(53, 30)),
    ]
