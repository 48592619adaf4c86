"""Flat array representation of HTML block structure, with a feature vector per node.

Nodes are block elements, with the text runs between their tags as leaves. They are indexed in
document order, so a subtree is a contiguous range and can be aggregated with prefix sums. Features
use only counts and markup, so they are language-independent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from operator import attrgetter

import numpy as np

from tailrace.llm.html_blocks import (
    ARTICLE,
    BOX,
    FURNITURE,
    KINDS,
    LIST,
    MAIN,
    TEXT,
    TITLE,
    Node,
    PageParser,
)

_BYLINE_CHARS = 40
_ENTRY_BLOCKS = 5


class Forest:
    """DOM trees for a batch of pages. Subtree ``i`` is ``[i, end[i])``; roots have parent -1."""

    def __init__(self, pages: Iterable[str]) -> None:
        nodes: list[Node] = []
        self.texts: list[str] = []
        for page in pages:
            PageParser(nodes, self.texts).read(page)

        def to_arrays(*names: str) -> list[np.ndarray]:
            return [
                np.fromiter(map(attrgetter(name), nodes), np.int64) for name in names
            ]

        self.parent, self.end, self.depth, self.kind = to_arrays(
            "parent", "end", "depth", "kind"
        )
        self._holder, self._naming = to_arrays("holder", "naming")
        self._chars, self._link_chars = to_arrays("n_chars", "n_link_chars")
        self.roots = np.flatnonzero(self.parent < 0)
        self.leaves = np.flatnonzero(self.kind == TEXT)
        self.page = np.cumsum(self.parent < 0) - 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes in ``mask`` and all their descendants."""
        end_counts = np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        return np.cumsum(mask - end_counts) > 0

    def on_page(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node's whole page."""
        return self.below(values)[self.roots][self.page]

    def furniture(self) -> np.ndarray:
        """Flag elements whose markup indicates boilerplate, unless they wrap the main content.

        An element wraps the main content if it contains a title or ``<main>`` and most of the
        non-link text, or if it is an article that contains every title on the page.
        """
        prose_chars = self._chars - self._link_chars
        is_landmark = np.isin(self.kind, (TITLE, MAIN))
        wraps_content = (self.below(is_landmark) > 0) & (
            2 * self.below(prose_chars) > self.on_page(prose_chars)
        )
        is_title = self.kind == TITLE
        wraps_content |= (self.kind == ARTICLE) & (
            self.below(is_title) == self.on_page(is_title).clip(1)
        )
        return ((self.kind == FURNITURE) | (self._naming < 0)) & ~wraps_content

    def features(self) -> np.ndarray:
        """Build the node feature matrix. Text nodes and elements each use half of the columns."""
        is_boilerplate = self.furniture()
        is_candidate = ~self.within(is_boilerplate)
        chars = self.below(self._chars)
        is_text = self.kind == TEXT
        prose_chars = (self._chars - self._link_chars) * is_candidate
        is_title = self._best_per_page(self.below(prose_chars) * (self.kind == TITLE))
        columns = [
            *(self.kind == kind for kind in KINDS),
            is_boilerplate,
            ~is_candidate,
            self._naming > 0,
            chars == 0,
            np.minimum(np.log1p(chars), 6) / 6,
            self.below(self._link_chars) / np.maximum(chars, 1),
            self.below(prose_chars) / np.maximum(self.on_page(prose_chars), 1),
            self.end <= self.on_page(is_title * np.arange(len(is_title))),
        ]
        for group in self._repeated_groups():
            columns += [group & is_candidate, self.within(group) & is_candidate]
        for region in self._likely_regions(prose_chars, is_title):
            inside = self.within(region)
            enclosing = self.below(region) > 0
            outside = (self.on_page(region) > 0) & ~inside & ~enclosing
            columns += [
                inside & is_candidate,
                region[self._holder] & is_candidate,
                enclosing,
                outside,
            ]
        matrix = np.array(columns, np.float32)
        return np.vstack([matrix * is_text, matrix * ~is_text]).T

    def _repeated_groups(self) -> Iterator[np.ndarray]:
        """Yield a mask of comment- or teaser-like entries, then a mask of their list containers.

        An entry starts with a byline: a short block in its own container, or a link.
        """
        n_nodes = len(self.kind)
        chars = self.below(self._chars)
        first_leaf = np.append(self.leaves, 0)[
            np.searchsorted(self.leaves, np.arange(n_nodes))
        ]
        is_short = self._chars[first_leaf] <= _BYLINE_CHARS
        in_container = self.kind[self.parent[first_leaf]] == BOX
        is_byline = is_short & in_container | (
            self._link_chars[first_leaf] == self._chars[first_leaf]
        )
        is_untitled = np.isin(self.kind, (BOX, LIST, ARTICLE)) & (
            self.below(self.kind == TITLE) == 0
        )
        n_blocks = self.below(self.kind == TEXT)
        has_parent = self.parent >= 0
        is_entry = (
            is_untitled
            & has_parent
            & is_byline
            & (n_blocks > 1)
            & (n_blocks <= _ENTRY_BLOCKS)
        )
        yield is_entry
        entry_chars = np.bincount(self.parent[is_entry], chars[is_entry], n_nodes)
        yield is_untitled & (entry_chars > 0) & (chars - entry_chars <= _BYLINE_CHARS)

    def _likely_regions(
        self, prose_chars: np.ndarray, is_title: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield masks of candidate content regions, based on markup, text length and the title."""
        subtree_chars = self.below(prose_chars)
        n_nodes = len(prose_chars)
        is_article = (self.kind == ARTICLE) & (subtree_chars > 0)
        has_title = self.below(is_title) > 0
        yield is_article
        yield self._best_per_page(
            is_article * (subtree_chars + has_title * self.on_page(prose_chars))
        )
        yield ((self.kind == MAIN) | (self._naming > 0)) & (subtree_chars > 0)

        direct_chars = np.bincount(self._holder, prose_chars, n_nodes)
        propagated_chars = direct_chars * (self.depth > 0)
        yield self._best_per_page(
            direct_chars + np.bincount(self._holder, propagated_chars, n_nodes) / 2
        )
        # Treat a group of text-only containers as paragraphs.
        is_line = (self.end == np.arange(n_nodes) + 2) & (propagated_chars > 0)
        n_lines = np.bincount(self._holder, is_line, n_nodes)
        line_chars = np.bincount(self._holder, propagated_chars * is_line, n_nodes)
        yield self._best_per_page(direct_chars + line_chars) & (
            line_chars > direct_chars
        ) & (n_lines > 1)

        non_title_chars = self.below(prose_chars * ~self.within(is_title))
        for threshold in (0, self.on_page(prose_chars) / 10):
            yield self._best_per_page(
                (has_title & (non_title_chars > threshold)) * (self.depth + 1)
            )

    def _best_per_page(self, scores: np.ndarray) -> np.ndarray:
        """Flag the first highest-scoring node of each page, if its score is positive."""
        is_best = np.zeros(len(scores), bool)
        is_best[np.lexsort((-scores, self.page))[self.roots]] = True
        return is_best & (scores > 0)
