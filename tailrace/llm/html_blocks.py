"""Linear-time parser for the block elements and text of an HTML page.

Malformed markup never raises: unmatched end tags are ignored and missing ones are inferred.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import batched

TEXT, BOX, ARTICLE, MAIN, TITLE, PARAGRAPH, LIST, CELL, FURNITURE = KINDS = range(9)

# Block elements grouped by structural role. All other elements are inline.
_TAGS_BY_KIND = {
    BOX: "div section center details figure",
    ARTICLE: "article",
    MAIN: "main",
    TITLE: "h1",
    PARAGRAPH: "p h2 h3 h4 h5 h6 hgroup pre blockquote figcaption caption summary address",
    LIST: "ul ol dl li dt dd table thead tbody tfoot tr",
    CELL: "td th",
    FURNITURE: "nav menu header footer aside form fieldset dialog button select video audio",
}
_KIND_BY_TAG = {
    tag: kind for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}

# Inline elements that sites use to hide text or to wrap an ad between two blocks.
_WRAPPER_TAGS = ("span", "a", "ins", "small", "label")

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class names, ids and roles that commonly indicate boilerplate or main content.
_BOILERPLATE_PATTERN = re.compile(
    r"(?<![a-z])(?:ads?|nav|menu|side|foot|tags|share|reply|replies|login|search|modal|alert)"
    r"(?![a-z])|advert|adsby|sponsor|promo|banner|navbar|navigation|crumb|pagination|masthead"
    r"|top-?bar|header|footer|copyright|contentinfo|sidebar|widget|complementary|related|recommend"
    r"|cookie|consent|gdpr|notice|pop-?up|dialog|newsletter|subscri|sign-?up|social|comment(?!ary)"
    r"|discussion|disqus|responses"
)
_CONTENT_PATTERN = re.compile(
    r"article|content|entry|(?<![a-z])(?:main|post|story)(?![a-z])"
)

# Names such as "has-sidebar", "comments-open" or "tag-social" describe a state or a topic.
_QUALIFIER_PATTERN = re.compile(
    r"(?<![\w-])(?:(?:has|no|with|is|tag|category)-[\w-]+"
    r"|[\w-]+-(?:open|closed|enabled|disabled|allowed|free)(?![\w-]))"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|template|iframe|svg(?![^>]*+(?<=/)>))
            (?=[\s/>]).*?(?:</\1\s*+>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# An aria-label longer than two words is a title and does not indicate the element's role.
_NAMING_ATTR_PATTERN = re.compile(
    r"""\s(?:class|id|role|itemprop|aria-label(?==["']\w++ ?\w*+["']))"""
    r"""\s*+=\s*+("[^"]*+|'[^']*+|\S*+)"""
)
_HIDDEN_ATTR_PATTERN = re.compile(
    r"""(?:[^"']|"[^"]*+"|'[^']*+')*?\s(?:hidden(?![\w-])|style=["'][^"']*?display: *none)""",
    re.IGNORECASE,
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{99,};?")


@dataclass(slots=True)
class Node:
    """A block element, or a text run between block tags.

    Nodes are indexed in document order, and ``end`` is the exclusive end of the subtree. ``holder``
    is the nearest ancestor that is not a paragraph, heading or list. ``naming`` is 1 if the
    element's names (class, id, role, etc.) suggest main content and -1 if they suggest boilerplate.
    """

    parent: int
    holder: int
    depth: int
    kind: int
    end: int = 0
    naming: int = 0
    n_chars: int = 0
    n_link_chars: int = 0


class PageParser:
    """Parser that appends one page's nodes to ``nodes`` and its text blocks to ``texts``."""

    def __init__(self, nodes: list[Node], texts: list[str]) -> None:
        self._nodes, self._texts = nodes, texts
        self._open = [("", len(nodes))]
        self._n_open: Counter[str] = Counter()
        self._run: list[str] = []
        self._n_link_chars = self._link_depth = 0
        self._hiding: list[str] = []
        nodes.append(Node(parent=-1, holder=len(nodes), depth=0, kind=BOX))

    def read(self, page: str) -> None:
        """Parse a complete HTML page."""
        leading_text, *tokens = _MARKUP_PATTERN.split(page.removeprefix("\ufeff"))
        self._add_text(leading_text)
        for _, slash, tag, attributes, text in batched(tokens, 5):
            if tag:
                self._add_tag(tag.lower(), bool(slash), attributes)
            if text and not self._hiding:
                self._add_text(text)
        self._end_run()
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
        if self._run or text.strip():
            self._run.append(text)
            self._n_link_chars += len(text) if self._link_depth else 0

    def _add_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        is_custom = "-" in tag and "@" not in tag
        kind = _KIND_BY_TAG.get(tag, BOX if is_custom else None)
        if tag in _WRAPPER_TAGS:
            self._add_wrapper(tag, is_end, attributes)
        elif kind is not None:
            self._hiding.clear()

        if tag == "a":
            self._link_depth = 0 if is_end else len(self._open)
        elif tag in ("br", "hr"):
            self._end_run()
        elif kind is not None and is_end:
            self._end(tag)
        elif kind is not None:
            self._start(tag, kind, attributes)

    def _add_wrapper(self, tag: str, is_end: bool, attributes: str) -> None:
        """Skip hidden text and promote standalone inline boilerplate to a block container.

        Skipping stops at the next block tag at the latest.
        """
        if self._hiding:
            if tag == self._hiding[-1] and is_end:
                self._hiding.pop()
            elif tag == self._hiding[-1]:
                self._hiding.append(tag)
        elif self._n_open[tag] and is_end:
            self._end(tag)
        elif not is_end and _HIDDEN_ATTR_PATTERN.match(attributes):
            self._hiding.append(tag)
        elif not is_end and (
            self._n_open[tag] or self._is_loose_furniture(tag, attributes)
        ):
            self._start(tag, BOX, attributes)

    def _is_loose_furniture(self, tag: str, attributes: str) -> bool:
        between_blocks = self._nodes[self._open[-1][1]].kind in (BOX, ARTICLE, MAIN)
        return between_blocks and not self._run and _naming(tag, attributes, True) < 0

    def _end(self, tag: str) -> None:
        self._end_run()
        while self._n_open[tag] and self._close() != tag:
            pass

    def _start(self, tag: str, kind: int, attributes: str) -> None:
        self._end_run()
        while self._open[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._close()
        node = self._add_node(kind)
        in_landmark = self._n_open["article"] + self._n_open["main"] > 0
        in_article = in_landmark or self._nodes[node.parent].naming > 0
        if tag == "header" and in_article:
            node.kind = PARAGRAPH
        if attributes or "-" in tag:
            node.naming = _naming(tag, attributes, in_article)
        self._open.append((tag, len(self._nodes) - 1))
        self._n_open[tag] += 1

    def _close(self) -> str:
        tag, node_idx = self._open.pop()
        self._nodes[node_idx].end = len(self._nodes)
        self._n_open[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_run(self) -> None:
        if block := " ".join("".join(self._run).split()):
            node = self._add_node(TEXT)
            node.n_chars, node.n_link_chars = len(block), min(
                self._n_link_chars, len(block)
            )
            self._texts.append(block)
        self._run, self._n_link_chars = [], 0

    def _add_node(self, kind: int) -> Node:
        parent_idx = self._open[-1][1]
        parent = self._nodes[parent_idx]
        container_idx = (
            parent.holder if parent.kind in (TITLE, PARAGRAPH, LIST) else parent_idx
        )
        self._nodes.append(
            Node(
                parent_idx,
                container_idx,
                len(self._open),
                kind,
                end=len(self._nodes) + 1,
            )
        )
        return self._nodes[-1]


def _naming(tag: str, attributes: str, in_article: bool) -> int:
    """Classify an element by tag and attributes as content (1), boilerplate (-1) or neither (0)."""
    attributes = _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
    names = _QUALIFIER_PATTERN.sub(
        "", " ".join([*_NAMING_ATTR_PATTERN.findall(attributes), tag * ("-" in tag)])
    )
    suggests_content = _CONTENT_PATTERN.search(names) is not None
    if suggests_content or in_article:
        names = names.replace("header", "")
    if _BOILERPLATE_PATTERN.search(names) or _HIDDEN_ATTR_PATTERN.match(attributes):
        return -1
    return int(suggests_content)
