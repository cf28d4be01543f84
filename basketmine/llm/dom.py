"""Lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

TEXT = "#text"

# HTML element categories: inline, void (no content), raw text (content is not markup), and hidden
# (content is not rendered as text).
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Matches a tag, comment or declaration. Avoids backtracking, so malformed pages take linear time.
_MARKUP_RE = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_ATTRIBUTES = ("class", "id", "role", "itemprop")


class Node(NamedTuple):
    """An element or text block, with its parent index and class, id, role and itemprop values."""

    parent: int
    tag: str
    names: str
    text: str = ""
    linked_chars: int = 0


def parse(html: str) -> list[Node]:
    """Parse a page into nodes in document order. Node 0 is the root and has parent -1.

    Decodes character references and collapses whitespace within each block. Drops scripts, styles,
    form controls, hidden elements, elements without text, and unmatched end tags.
    """
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_RE.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in ("", "html", "head", "body"):
            continue
        if is_end_tag:
            builder.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        else:
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self._nodes = [Node(-1, "body", "")]
        # The stack holds (tag, node index, is_visible) for each open element.
        self._stack = [("body", 0, True)]
        self._open_tags = Counter()
        self._pieces = []
        self._names = ""
        self._linked_chars = 0
        # Stack depth of the open link, or 0 if none. An unclosed link ends with its parent element.
        self._link_depth = 0

    def add_text(self, raw_text: str) -> None:
        if self._stack[-1][2] and (self._pieces or not raw_text.isspace()):
            self._pieces.append(unescape(raw_text))
            self._linked_chars += (
                len(self._pieces[-1].strip()) if self._link_depth else 0
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            self.add_text(" " if tag in ("br", "hr") else "")
            return
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        if tag in _HIDDEN_TAGS or is_hidden and tag in _INLINE_TAGS:
            if not attributes.endswith("/"):
                self._push(tag, self._stack[-1][1], False)
        elif tag in _INLINE_TAGS:
            if tag == "a" and "href" in attributes.lower():
                self._link_depth = len(self._stack)
            # The attributes of a leading inline element often describe the whole block.
            self._names = self._names if self._pieces else names or self._names
        else:
            self._open_block(tag, names, is_hidden)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self.add_text(" ")

    def finish(self) -> list[Node]:
        while len(self._stack) > 1:
            self._pop()
        self._end_block()
        return self._nodes

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            parent = self._stack[-1][1]
            self._nodes.append(
                Node(parent, TEXT, self._names, text, self._linked_chars)
            )
        self._pieces, self._names, self._linked_chars = [], "", 0

    def _open_block(self, tag: str, names: str, is_hidden: bool) -> None:
        while self._stack[-1][0] == "p" or self._stack[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        _, parent, is_visible = self._stack[-1]
        if is_visible := is_visible and not is_hidden:
            self._end_block()
            self._nodes.append(Node(parent, tag, names))
        self._push(tag, len(self._nodes) - 1, is_visible)

    def _push(self, tag: str, node_index: int, is_visible: bool) -> None:
        self._stack.append((tag, node_index, is_visible))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, node_index, is_visible = self._stack[-1]
        if is_visible:
            self._end_block()
            if node_index == len(self._nodes) - 1:
                self._nodes.pop()
        self._stack.pop()
        self._open_tags[tag] -= 1
        if len(self._stack) < self._link_depth:
            self._link_depth = 0
        return tag


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's joined class, id, role and itemprop values, and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE_RE.findall(attributes)}
    style = values.get("style", "").lower().replace(" ", "")
    names = " ".join(values[name] for name in _NAME_ATTRIBUTES if name in values)
    return names, "hidden" in values or "display:none" in style
