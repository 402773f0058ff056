"""DOM node features: subtree densities, tag and attribute flags, depth, and sibling statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from dealsift.llm.arrays import lengths_to_bounds, hash_columns
from dealsift.llm.dom import ATTRIBUTE_CUES, NODE_FLAGS, Forest

# Flags that indicate site boilerplate. Headers are excluded because an article may have its own.
_BOILERPLATE_FLAGS = (
    "footer",
    "nav",
    "aside",
    "form",
    *sorted(ATTRIBUTE_CUES.keys() - {"content cue", "header cue"}),
)


class NodeStatistics:
    """Vectorised sums over the subtrees, ancestors and siblings of every node in a forest.

    `choices` holds the candidate nodes to classify: the roots, and nodes that contain some but not all of their
    parent's text. A node with all of its parent's text inherits the parent's label and contributes its flags to it.
    """

    def __init__(self, forest: Forest) -> None:
        self._forest = forest
        self._parent = forest["parent"]
        self._end = forest["end"]
        self._nodes = np.arange(len(self._parent))
        self._page = np.repeat(forest.roots, self._end[forest.roots] - forest.roots)
        self._is_root = self._nodes == self._parent
        self.chars = self.below(forest["chars"])
        self._is_choice = (self.chars > 0) & (
            self._is_root | (self.chars < self.chars[self._parent])
        )
        self.choices = np.flatnonzero(self._is_choice)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each node's subtree."""
        prefix_sums = lengths_to_bounds(values)
        return prefix_sums[self._end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self._end, values, len(values) + 1)[:-1])

    def features(self) -> np.ndarray:
        """Return a matrix with one row per feature and one column per candidate node."""
        groups = (self._densities(), self._marks(), self._placement(), self._siblings())
        return np.array(
            [feature[self.choices] for group in groups for feature in group], np.float32
        )

    def _marked(self, *flags: str) -> np.ndarray:
        return (
            self._forest["marks"] & sum(1 << NODE_FLAGS.index(flag) for flag in flags)
            != 0
        )

    def _holds_all(self, values: np.ndarray) -> np.ndarray:
        subtree_sums = self.below(values)
        return (subtree_sums > 0) & (subtree_sums == subtree_sums[self._page])

    def _of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._parent, values * ~self._is_root, len(values))

    def _densities(self) -> Iterator[np.ndarray]:
        forest = self._forest
        is_leaf = self._forest["chars"] > 0
        num_blocks = self.below(is_leaf)
        link_density = _ratio(self.below(forest["link_chars"]), self.chars)
        yield from (
            self.chars,
            num_blocks,
            link_density,
            link_density[self._parent],
            self.below(forest["controls"]),
        )
        yield _ratio(self.below(forest["words"]), num_blocks)
        yield _ratio(self.chars, self.below(forest["inline_tags"] + ~is_leaf))
        yield _ratio(self.below(2 * forest["link_chars"] > forest["chars"]), num_blocks)
        yield _ratio(self.below(is_leaf & (forest["words"] <= 4)), num_blocks)
        yield _ratio(self.below(self._is_choice & (num_blocks > 1)), num_blocks)

    def _marks(self) -> Iterator[np.ndarray]:
        """Yield the fraction of subtree text under each flag, and whether an ancestor has the flag."""
        flag_groups = (
            _BOILERPLATE_FLAGS,
            ("header", "header cue"),
            ("article", "main"),
        )
        for flags in (*((flag,) for flag in NODE_FLAGS), *flag_groups):
            yield np.minimum(
                _ratio(self.below(self._marked(*flags) * self.chars), self.chars), 1
            )
        for flags in (("article",), ("content cue",), ("list", "table"), *flag_groups):
            has_flag = self._marked(*flags)
            yield self.above(has_flag) > has_flag
        yield self.below(self._marked("article", "main"))[self._page] > 0

    def _placement(self) -> Iterator[np.ndarray]:
        """Yield features that locate a node relative to the non-boilerplate text, title and longest paragraph run."""
        forest = self._forest
        parent = self._parent
        page = self._page
        plain_chars = forest["chars"] - forest["link_chars"]
        is_title = self._marked("title") & (self.below(plain_chars) > 0)
        # A form or a misleadingly named element may wrap the whole page, and a header may belong to the article.
        wraps_page = (
            self._holds_all(is_title)
            | self._holds_all(self._marked("main"))
            | self._holds_all(plain_chars)
        )
        is_site_header = self._marked("header", "header cue") & (
            self.above(self._marked("article", "main", "content cue")) == 0
        )
        is_boilerplate = (
            self._marked(*_BOILERPLATE_FLAGS) & ~wraps_page
            | self._marked("nav", "aside", "footer")
            | is_site_header
        )
        yield self.below(is_title) > 0
        is_title &= self.above(is_boilerplate) == 0
        prose_chars = self.below(plain_chars * (self.above(is_boilerplate) == 0))
        yield from (
            _ratio(prose_chars, self.chars),
            _ratio(prose_chars, prose_chars[page]),
            _ratio(prose_chars, prose_chars[parent]),
        )
        yield from (
            _ratio(self.chars, self.chars[page]),
            _ratio(self.chars, self.chars[parent]),
        )
        yield _ratio(prose_chars, self.chars)[parent]
        yield from (self.above(self._is_choice), self.above(np.ones_like(parent)))
        run_chars = self._of_children(
            prose_chars * (self.below(forest["chars"] > 0) == 1)
        )
        max_run_chars = np.maximum.reduceat(run_chars, forest.roots)[
            np.searchsorted(forest.roots, page)
        ]
        has_max_run = (run_chars == max_run_chars) & (run_chars > 0)
        yield from (
            _ratio(run_chars, max_run_chars)[parent],
            self.above(has_max_run) > has_max_run,
        )
        for mask in (
            is_title,
            has_max_run,
            self._marked("article", "main"),
            self._marked("content cue"),
            is_boilerplate,
        ):
            prefix_sums = lengths_to_bounds(mask)
            yield prefix_sums[self._end] > prefix_sums[:-1]
            yield prefix_sums[:-1] > prefix_sums[parent + 1]
            yield prefix_sums[self._end[parent]] > prefix_sums[self._end]

    def _siblings(self) -> Iterator[np.ndarray]:
        parent, has_text = self._parent, self.chars > 0
        has_one_block = self.below(self._forest["chars"] > 0) == 1
        num_siblings = self._of_children(has_text)[parent]
        group_ids = np.unique(
            hash_columns([parent, self._forest["signature"]]), return_inverse=True
        )[1]
        num_similar = np.bincount(group_ids, has_text)[group_ids]
        yield from (
            num_siblings,
            num_similar,
            _ratio(num_similar, num_siblings),
            _ratio(self._of_children(has_one_block)[parent], num_siblings),
        )
        yield _ratio(np.bincount(group_ids, self.chars)[group_ids], self.chars[parent])
        yield _ratio(
            self._of_children(self._marked("paragraph") & has_text)[parent],
            num_siblings,
        )
        yield self._of_children(self._marked("title"))[parent]
        yield _ratio(
            self.below(((num_similar > 1) & ~has_one_block) * self.chars), self.chars
        )
        prefix_sums = lengths_to_bounds(self._forest["chars"] > 0)
        yield from (
            prefix_sums[:-1] - prefix_sums[parent],
            prefix_sums[self._end[parent]] - prefix_sums[self._end],
        )


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
