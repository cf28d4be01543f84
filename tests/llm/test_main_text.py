"""Test HTML parsing, message passing against brute force, and extraction from held-out pages."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketmine.execution import create_literal_table
from basketmine.llm import dom
from basketmine.llm.main_text import MainTextModel
from basketmine.llm.tree_model import TreeModel, Trees, group_nodes_by_depth
from tests.llm.corpus import prose, hypothesis_settings, with_conflicting_columns


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b>\n c<br>d</p>e", [("p", "ab c d"), ("body", "e")]),
        ("<P>&lt;p&gt; &#233;&eacute;&amp &am 1 < 2", [("p", "<p> éé& &am 1 < 2")]),
        ("<div><p><b>a<p>b</div>c", [("p", "a"), ("p", "b"), ("body", "c")]),
        ("<ul><li><p>a<li>b</ul></span></div>", [("p", "a"), ("li", "b")]),
        ('<script>"</p>"</SCRIPT><!-- <p>x --><p title="a>b">c<style>d', [("p", "c")]),
        (
            "<p>a<svg><text>x</text></svg>b<svg/>c<span hidden>x</span>d",
            [("p", "abcd")],
        ),
        (
            '<div style="display: none"><p>x</p></div><title>x</title>a<!-- x',
            [("body", "a")],
        ),
    ],
)
def test_parses_text_blocks_with_parent_tags(html, blocks):
    nodes = dom.parse(html)
    assert [
        (nodes[node.parent].tag, node.text) for node in nodes if node.text
    ] == blocks


def test_unclosed_link_ends_at_block_boundary():
    nodes = dom.parse('<li><a href="/">home</li><p>text <a href="/">more</a> text')
    assert [node.linked_chars for node in nodes if node.text] == [4, 4]


@hypothesis_settings
@given(
    st.lists(
        st.sampled_from("< > </ <!-- --> = \" ' a p li svg script &amp &#x".split())
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    nodes = dom.parse("".join(fragments))
    assert all(0 <= node.parent < i for i, node in enumerate(nodes) if i)


def test_marginals_and_gradients_match_brute_force():
    parents = np.array([-1, 0, 0, 2, 2, -1, 5])
    kinds = np.array([0, 1, 0, 1, 0, 0, 1])
    trees = Trees(
        parents, kinds, group_nodes_by_depth(parents), np.arange(7), np.arange(7)
    )
    model = TreeModel(7, 2, 3)
    rng = np.random.default_rng(0)
    model.node_weights += rng.normal(size=(7, 3))
    model.edge_weights += rng.normal(size=(2, 3, 3))

    def count_features(states):
        edges = np.zeros((2, 3, 3))
        has_parent = parents >= 0
        np.add.at(
            edges,
            (kinds[has_parent], states[parents[has_parent]], states[has_parent]),
            1,
        )
        return np.append(np.eye(3)[states], edges)

    features = np.array(
        [count_features(np.array(states)) for states in product(range(3), repeat=7)]
    )
    potentials = np.exp(
        (features * np.append(model.node_weights, model.edge_weights)).sum(axis=1)
    )
    expected = np.average(features, axis=0, weights=potentials)
    labels = np.arange(7) % 3
    assert np.append(*model.marginals(trees)) == pytest.approx(expected)
    assert np.append(*model.gradients(trees, labels)) == pytest.approx(
        expected - count_features(labels)
    )


def made_up_page(seed: int, n_paragraphs: int | None = None) -> tuple[str, str]:
    """Return (html, main text) for a synthetic page with similar article and comment paragraphs."""
    rng = random.Random(seed)

    def make_paragraphs(n):
        return [
            " ".join(prose(rng.random(), rng.randint(1, 40)).split()) for _ in range(n)
        ]

    article = make_paragraphs(n_paragraphs or rng.randint(1, 6))
    comments = make_paragraphs(rng.randint(1, 6))
    sections = [
        f'<div class="{css_class}"><div><p>{"<p>".join(texts)}</div></div>'
        for css_class, texts in [("story", article), ("talk", comments)]
    ]
    menu = f'<nav><a href="/">{article[0].split()[0]}x</a></nav>'
    return menu + "".join(rng.sample(sections, 2)), " ".join(article)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_literal_table(spark, rows, "html string, main_text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, "a"), ("<p>a", None), ("", ""), made_up_page(0)]
    return MainTextModel.fit(
        make_pages_df(spark, [*map(made_up_page, range(200)), *edge_cases])
    )


def collect_extraction_mismatches(spark, model, rows) -> list:
    pages = make_pages_df(spark, rows).withColumn("text", model.extract("html"))
    return pages.filter("NOT text <=> main_text").select("text", "main_text").collect()


def test_grandparent_css_class_identifies_main_text_on_held_out_pages(spark, model):
    assert (
        collect_extraction_mismatches(
            spark, model, [made_up_page(seed) for seed in range(500, 600)]
        )
        == []
    )


def test_handles_empty_very_long_and_deeply_nested_pages(spark, model):
    html, text = made_up_page(1)
    malformed = [
        html + suffix * 20_000 for suffix in ("<div>", "<a x='", "<!--", "</p>", "<b")
    ]
    rows = [
        (None, ""),
        ("", ""),
        ("<p>", ""),
        made_up_page(2, 20_000),
        (html, text),
        (html, text),
    ]
    assert (
        collect_extraction_mismatches(
            spark, model, rows + [(page, text) for page in malformed]
        )
        == []
    )
    assert collect_extraction_mismatches(spark, model, []) == []


def test_model_fit_on_empty_input_extracts_no_text(spark):
    untrained = MainTextModel.fit(make_pages_df(spark, []))
    assert (
        collect_extraction_mismatches(spark, untrained, [(made_up_page(0)[0], "")])
        == []
    )
