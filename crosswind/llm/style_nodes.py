"""Parse a page into site style tree nodes and select its content nodes by importance score."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import xxhash

from crosswind.llm.dom import Element, Page, Tag

# Node roles. The first four match their HTML tag names.
ARTICLE = "article"
SECTION = "section"
TABLE = "table"
TITLE = "h1"
CONTAINER = "container"
PROSE = "prose"
STYLED_PROSE = "styled prose"

# Same-style siblings with these tags are merged into one node. Other siblings are distinguished by position.
_PROSE_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_DIGITS = re.compile(r"[0-9]+")

_MIN_IMPORTANCE = 0.05
_TITLE_BONUS = 4
_SIMILAR_SIBLING_RATIO = 0.15


@dataclass
class PageNode:
    """A style tree node on a single page.

    ``parent`` and ``twin`` (the first sibling with an identical tag) are indices into the node list. ``furniture``
    flags boilerplate.
    """

    node: int
    parent: int
    twin: int
    role: str
    furniture: bool
    style: int = 0
    chars: int = 0
    link_chars: int = 0
    branch_chars: int = 0
    branch_blocks: int = 0


class ScoredNode(NamedTuple):
    """A page node with its site-wide presentation importance, content importance and mean sizes."""

    parent: int
    twin: int
    role: str
    furniture: bool
    presentation: float
    content: float
    chars: float
    link_chars: float
    branch_chars: float
    branch_blocks: float


def _hash_text(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed % (1 << 64)) >> 1


def _style_signature(tag: Tag) -> str:
    """Return the tag name and CSS classes. On containers, classes with digits are dropped as page-specific ids."""
    if not tag.classes:
        return tag.name
    stable_classes = (
        tag.classes
        if tag.name in _PROSE_TAGS
        else [name for name in tag.classes if not _DIGITS.search(name)]
    )
    return " ".join([tag.name, *stable_classes])


def _classify_tag(tag: Tag) -> str:
    if tag.name in (ARTICLE, SECTION, TABLE, TITLE):
        return tag.name
    if tag.name in _PROSE_TAGS:
        return STYLED_PROSE if tag.classes else PROSE
    return CONTAINER


def _flag_boilerplate(elements: list[Element]) -> list[bool]:
    """Flag elements marked up as boilerplate and their descendants, ignoring markup that wraps the main content."""
    chars = [element.chars for element in elements]
    has_title, has_main = (
        [element.tag.name == name for element in elements] for name in ("h1", "main")
    )
    for element in reversed(elements[1:]):
        chars[element.parent] += chars[element.place]
        has_title[element.parent] |= has_title[element.place]
        has_main[element.parent] |= has_main[element.place]
    is_boilerplate, in_article = [False], [False]
    for element in elements[1:]:
        tag, index = element.tag, element.place
        in_article.append(in_article[element.parent] or tag.name in ("article", "main"))
        has_boilerplate_markup = tag.furniture or (tag.header and not in_article[index])
        text_ratio = chars[index] / (chars[0] or 1)
        wraps_content = (
            has_main[index]
            or (has_title[index] and text_ratio > 0.5)
            or (tag.name == "form" and text_ratio > 0.9)
        )
        is_boilerplate.append(
            is_boilerplate[element.parent]
            or (has_boilerplate_markup and not wraps_content)
        )
    return is_boilerplate


def parse_page(
    source: str, site: int, trust_markup: bool
) -> tuple[list[PageNode], list[tuple[int, str]]]:
    """Return a page's nodes, parents first, and its text blocks as (node index, text) pairs."""
    page = Page(source)
    signatures = [_style_signature(element.tag) for element in page.elements]
    sibling_counts = Counter(
        zip((element.parent for element in page.elements), signatures)
    )
    is_boilerplate = (
        _flag_boilerplate(page.elements) if trust_markup else [False] * len(signatures)
    )

    nodes = [PageNode(site, -1, 0, CONTAINER, False)]
    element_to_node = [0]
    index_by_path = {}
    first_index_by_tag = {}
    seen_counts = Counter()
    for element in page.elements[1:]:
        parent = element_to_node[element.parent]
        step = signatures[element.place]
        if element.tag.name not in _PROSE_TAGS:
            seen_counts[element.parent, step] += 1
            step = f"{step}#{seen_counts[element.parent, step]}/{sibling_counts[element.parent, step]}"
        index = index_by_path.setdefault((parent, step), len(nodes))
        if index == len(nodes):
            first_match = first_index_by_tag.setdefault((parent, element.tag), index)
            node_id = _hash_text(step, nodes[parent].node)
            nodes.append(
                PageNode(
                    node_id,
                    parent,
                    first_match,
                    _classify_tag(element.tag),
                    is_boilerplate[element.place],
                )
            )
        element_to_node.append(index)

    for element, index in zip(page.elements, element_to_node):
        node = nodes[index]
        node.chars += element.chars
        node.link_chars += min(element.link_chars, element.chars)
        if element.children:
            node.style = _hash_text(
                "|".join(signatures[child] for child in element.children), node.style
            )
    for element, _ in page.blocks:
        nodes[element_to_node[element]].branch_blocks += 1
    for node in reversed(nodes[1:]):
        if not node.furniture:
            node.branch_chars += node.chars - node.link_chars
            nodes[node.parent].branch_chars += node.branch_chars
            nodes[node.parent].branch_blocks += node.branch_blocks
    return nodes, [(element_to_node[element], text) for element, text in page.blocks]


def distinct_blocks(
    nodes: list[PageNode], blocks: list[tuple[int, str]]
) -> list[tuple[int, int, int]]:
    """Return the node id, text hash and length of each distinct block on a page."""
    return [
        (nodes[index].node, _hash_text(text), len(text))
        for index, text in dict.fromkeys(blocks)
    ]


class PageTree:
    """The part of a site style tree used by one page layout, with importance aggregated bottom-up."""

    def __init__(self, nodes: list[ScoredNode], threshold: float) -> None:
        self._nodes = nodes
        self._children: list[list[int]] = [[] for _ in nodes]
        for index, node in enumerate(nodes[1:], 1):
            self._children[node.parent].append(index)

        own_scores = [self._own_importance(node) for node in nodes]
        composite = [0.0] * len(nodes)
        for index, node in reversed(list(enumerate(nodes))):
            parts = [
                (node.chars, own_scores[index]),
                *((nodes[c].branch_chars, composite[c]) for c in self._children[index]),
            ]
            weighted_mean = sum(size * importance for size, importance in parts) / (
                sum(size for size, _ in parts) or 1
            )
            composite[index] = weighted_mean + (1 - weighted_mean) * node.presentation
        self._weight = [
            node.branch_chars * max(score, _MIN_IMPORTANCE)
            for node, score in zip(nodes, composite)
        ]

        # Plain prose and titles inherit some of the parent's importance, so a recurring heading in an article is kept.
        parent_scores = [
            composite[node.parent] if node.role in (PROSE, TITLE) else 0.0
            for node in nodes
        ]
        self._important = [
            score > 0 and max(score, (score + parent_score) / 2) >= threshold
            for score, parent_score in zip(own_scores, parent_scores)
        ]
        self._titled = [
            node.role == TITLE and important
            for node, important in zip(nodes, self._important)
        ]
        for index in range(len(nodes) - 1, 0, -1):
            self._titled[nodes[index].parent] |= self._titled[index]

    @staticmethod
    def _own_importance(node: ScoredNode) -> float:
        if node.furniture or not node.chars:
            return 0.0
        return (
            node.content
            if node.role == TITLE
            else node.content * (1 - (node.link_chars / node.chars) ** 2)
        )

    def kept(self) -> list[bool]:
        """Return a mask of the nodes whose own text is important and that are not in a pruned side branch."""
        pruned, index = [False] * len(self._nodes), 0
        while (main := self._dominant_child(index)) is not None:
            for sibling in self._side_branches(index, main):
                pruned[sibling] = True
            index = main
        for index, node in enumerate(self._nodes[1:], 1):
            pruned[index] |= pruned[node.parent]
        return [
            important and not is_pruned
            for important, is_pruned in zip(self._important, pruned)
        ]

    def _is_story(self, index: int) -> bool:
        return self._titled[index] or self._nodes[index].role == ARTICLE

    def _dominant_child(self, index: int) -> int | None:
        """Return the child container with most of the node's important text, if any. Return None for an article."""
        weights = {
            c: self._weight[c] * (_TITLE_BONUS if self._is_story(c) else 1)
            for c in self._children[index]
        }
        if not weights or self._nodes[index].role == ARTICLE:
            return None
        main = max(weights, key=weights.get)
        node = self._nodes[main]
        is_container = node.role == ARTICLE or (
            node.role in (CONTAINER, SECTION, TABLE) and node.branch_blocks >= 2
        )
        return (
            main
            if is_container
            and 2 * weights[main] > self._nodes[index].chars + sum(weights.values())
            else None
        )

    def _side_branches(self, index: int, main: int) -> list[int]:
        """Return the siblings of the main branch that neither lie between the title and it nor continue its text."""
        siblings = [child for child in self._children[index] if child != main]
        title = next(
            (
                child
                for child in siblings
                if self._titled[child] and not self._titled[main]
            ),
            None,
        )

        def is_main_content(child: int) -> bool:
            node = self._nodes[child]
            follows_title = title is not None and child >= title
            has_same_tag = node.twin == self._nodes[main].twin
            if follows_title and (
                child < main or has_same_tag or node.role in (SECTION, TABLE)
            ):
                return True
            if not self._is_story(main) and (
                self._is_story(child) or node.role in (PROSE, STYLED_PROSE)
            ):
                return True
            return has_same_tag and self._continues(child, main)

        return [child for child in siblings if not is_main_content(child)]

    def _continues(self, sibling: int, main: int) -> bool:
        """Return whether a sibling with the same tag as the main branch is a continuation of its text."""
        if self._nodes[main].role in (CONTAINER, TABLE) and self._titled[main]:
            return False
        has_prose = [
            any(self._nodes[c].role == PROSE for c in self._children[index])
            for index in (sibling, main)
        ]
        return (
            has_prose[0] == has_prose[1]
            and self._weight[sibling] >= _SIMILAR_SIBLING_RATIO * self._weight[main]
        )
