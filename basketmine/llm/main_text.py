"""Extract the main text of web pages using a graphical model over the DOM tree.

Each node has one of four states, and its features also influence its parent and children. As a
result, a one-word paragraph inside the article is kept, while a long one in the comments section is
dropped. A text block is kept if its marginal probability of being content is at least 0.5.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from basketmine.llm import dom
from basketmine.llm.sampling import bounded_sample
from basketmine.llm.tasks import map_texts, sizes_to_offsets, utf8
from basketmine.llm.tree_model import TreeModel, Trees, group_nodes_by_depth

# Node states: no content, only content, content mixed with boilerplate such as ads, or a wrapper
# around a child that contains all of the page's content.
_BOILERPLATE, _CONTENT, _INTERRUPTED, _FRAME = _STATES = range(4)
_N_FEATURES = 16_381
_BATCH_PAGES = 32
# Semantic elements that identify a page region.
_LANDMARK_TAGS = "article aside dialog footer form header main nav".split()
# Matches the words in a class or id, such as "mainNav", "ad-slot_2" or "FOOTER".
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _PageBatch:
    """The concatenated DOM nodes of a batch of pages, with their features."""

    def __init__(self, html_pages: Sequence[bytes]):
        parsed = [dom.parse(html.decode()) for html in html_pages]
        self.offsets = sizes_to_offsets([len(nodes) for nodes in parsed])
        parents, tags, names, self.texts, linked_chars = zip(
            *(n for nodes in parsed for n in nodes)
        )
        self._roots = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        self._parents = np.array(parents) + self._roots
        self._parents[self.offsets[:-1]] = -1
        self._levels = group_nodes_by_depth(self._parents)
        self._chars = np.array([len(text) for text in self.texts])
        self.is_text = self._chars > 0
        features = self._features(
            _hash_strings(tags), names, np.minimum(linked_chars, self._chars)
        )
        self.trees = Trees(
            self._parents, self.is_text.astype(int), self._levels, *features
        )

    def states(self, main_texts: Sequence[bytes]) -> np.ndarray:
        """Derive each node's ground-truth state from the main text of its page."""
        is_content = np.zeros(len(self.texts), bool)
        for (start, end), main_text in zip(pairwise(self.offsets), main_texts):
            is_content[start:end] = _align_blocks(
                self.texts[start:end], main_text.decode()
            )
        n_content = self._below(is_content)
        n_blocks = self._below(self.is_text)
        is_frame = np.zeros(len(n_content), bool)
        is_frame[
            self._parents[(n_content == n_content[self._roots]) & (self._parents >= 0)]
        ] = True
        conditions = [n_content == 0, n_content == n_blocks, is_frame]
        return np.select(conditions, [_BOILERPLATE, _CONTENT, _FRAME], _INTERRUPTED)

    def _below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        sums = values.astype(np.int64)
        for nodes in self._levels[:0:-1]:
            np.add.at(sums, self._parents[nodes], sums[nodes])
        return sums

    def _nearest(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each node's nearest marked ancestor (including itself), or its root if none."""
        ancestors = np.arange(len(is_marked))
        for nodes in self._levels[1:]:
            ancestors[nodes] = np.where(
                is_marked[nodes], nodes, ancestors[self._parents[nodes]]
            )
        return ancestors

    def _features(
        self, tags: np.ndarray, names: Sequence[str], linked_chars: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_chars = self._below(self._chars)
        n_unlinked = self._below(self._chars - linked_chars)
        n_blocks = self._below(self.is_text)
        link_density = np.digitize(
            1 - n_unlinked / np.maximum(n_chars, 1), [0.01, 0.3, 0.6, 0.9]
        )
        page_share = np.digitize(
            n_unlinked / np.maximum(n_unlinked[self._roots], 1), [0.1, 0.3, 0.6, 0.9]
        )
        block_length = np.digitize(n_chars / np.maximum(n_blocks, 1), [1, 25, 80, 200])
        is_headline = tags == zlib.crc32(b"h1")
        cumulative_h1 = is_headline.cumsum()
        subtree_h1 = self._below(is_headline)
        conditions = [
            subtree_h1 > 0,
            cumulative_h1 > cumulative_h1[self._roots],
            subtree_h1[self._roots] > 0,
        ]
        headline_position = np.select(conditions, [1, 2, 3])
        # Give text blocks features from their ancestors. Otherwise weak signals from thousands of
        # blocks would outweigh the single enclosing element that identifies them.
        landmark = self._nearest(np.isin(tags, _hash_strings(_LANDMARK_TAGS)))
        named_ancestor = self._nearest(
            np.array([bool(name) for name in names]) & ~self.is_text
        )
        feature_crosses = [
            (tags,),
            (self.is_text * tags[landmark],),
            (tags, np.where(self._parents >= 0, tags[self._parents], 0)),
            (tags, subtree_h1 > 0),
            (self.is_text, link_density),
            (self.is_text, block_length),
            (page_share, np.minimum(n_blocks, 3)),
            (self.is_text, headline_position),
        ]
        node_indices = [np.tile(np.arange(len(tags)), len(feature_crosses))]
        features = []
        for cross_id, values in enumerate(feature_crosses, start=1):
            hashes = np.full(len(tags), cross_id)
            for value in values:
                hashes = (hashes * 1_000_003 + value) % _N_FEATURES
            features.append(hashes)
        name_words = {name: _tokenize_names(name) for name in set(names)}
        words = [
            (node, word) for node, name in enumerate(names) for word in name_words[name]
        ]
        text_nodes = np.flatnonzero(self.is_text & (named_ancestor != self._roots))
        words += [
            (node, f"in {word}")
            for node in text_nodes
            for word in name_words[names[named_ancestor[node]]]
        ]
        node_indices.append(np.array([node for node, _ in words], np.int64))
        features.append(_hash_strings([word for _, word in words]) % _N_FEATURES)
        return np.concatenate(node_indices), np.concatenate(features)


def _hash_strings(strings: Sequence[str]) -> np.ndarray:
    return np.fromiter(
        map(zlib.crc32, map(str.encode, strings)), np.int64, len(strings)
    )


def _tokenize_names(names: str) -> list[str]:
    return sorted(
        {word.lower().removesuffix("s") for word in _NAME_WORD_RE.findall(names)}
    )


def _align_blocks(blocks: Sequence[str], main_text: str) -> list[bool]:
    """Flag the blocks that make up the main text. Longer blocks are aligned first, and shorter ones
    must fit the gaps in document order, so a menu item is not mistaken for a word in the text.
    """
    text = f" {' '.join(main_text.split())} "
    spans = {}
    for index in sorted(range(len(blocks)), key=lambda i: -len(blocks[i])):
        start = max((span[1] for i, span in spans.items() if i < index), default=0)
        end = min(
            (span[0] + 1 for i, span in spans.items() if i > index), default=len(text)
        )
        if (
            blocks[index]
            and (offset := text.find(f" {blocks[index]} ", start, end)) >= 0
        ):
            spans[index] = offset, offset + len(blocks[index]) + 1
    return [index in spans for index in range(len(blocks))]


@dataclass(frozen=True)
class MainTextModel:
    """Main text extractor. Its trained potentials take 0.5 MB regardless of the training data."""

    model: TreeModel

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sample_size: int = 2000,
        max_page_bytes: int = 1 << 17,
    ) -> "MainTextModel":
        """Train on pages with ``html`` and ground-truth ``main_text`` columns.

        Samples up to ``sample_size`` pages whose two columns total at most ``max_page_bytes``.
        Rows with a null in either column are ignored. A model trained on an empty dataset extracts
        no text.
        """
        eligible_df = labelled_df.filter(
            f"octet_length(html) + octet_length(main_text) <= {max_page_bytes}"
        )
        texts_df = eligible_df.select(
            *(utf8(name).alias(name) for name in ("html", "main_text"))
        )
        sample = bounded_sample(texts_df, "html", sample_size).toArrow().to_pylist()
        batches = []
        for rows in batched(sample, _BATCH_PAGES):
            pages = _PageBatch([row["html"] for row in rows])
            batches.append(
                (pages.trees, pages.states([row["main_text"] for row in rows]))
            )
        return cls(TreeModel(_N_FEATURES, 2, len(_STATES)).fit(batches))

    def extract(self, html: Column | str) -> Column:
        """Extract a full page's content blocks in document order, joined by single spaces.

        Returns an empty string if the page is null, empty or has no content.
        """
        return map_texts(self._extract, "string", html)

    def _extract(self, html_pages: pa.Array) -> pa.Array:
        pages = _PageBatch(html_pages.to_pylist())
        marginals, _ = self.model.marginals(pages.trees)
        content_nodes = np.flatnonzero(pages.is_text & (marginals[:, _CONTENT] >= 0.5))
        by_page = np.split(
            content_nodes, content_nodes.searchsorted(pages.offsets[1:-1])
        )
        return pa.array(
            [" ".join(pages.texts[n] for n in nodes) for nodes in by_page], pa.string()
        )
