"""Parse HTML, including malformed markup, into a tree of block elements and a list of text blocks in linear time."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
          | (script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
          | ( /?[a-z] (?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)* ) (?:>|\Z)
          | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_TAG_NAME = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Tags and class/id/role keywords that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright foot footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo recommended related replies reply share sidebar signup social sponsor sponsored
    subscribe toolbar topbar trending widget""".split()
)
# Keywords that distinguish an article header from a page header.
_ARTICLE_WORDS = frozenset("article content entry post section story".split())
_STATE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


class Tag(NamedTuple):
    name: str
    closes: bool = False
    classes: tuple[str, ...] = ()
    hidden: bool = False
    furniture: bool = False
    header: bool = False
    link: bool = False


@dataclass(slots=True)
class Element:
    """A block element. ``parent`` and ``children`` are indices into ``Page.elements``."""

    tag: Tag
    place: int
    parent: int
    hidden: bool = False
    children: list[int] = field(default_factory=list)
    unfinished: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0


@lru_cache(maxsize=4096)
def _parse_tag(source: str) -> Tag:
    name_match = _TAG_NAME.match(source)
    name = name_match[1].lower()
    attributes = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE.findall(source, name_match.end())
    }
    classes = tuple(
        " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    )
    labels = " ".join(
        label for label in classes if not label.startswith(_STATE_PREFIXES)
    )
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+", labels)}
    is_hidden = (
        name in _HIDDEN_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
    is_empty = name in _IGNORED_TAGS or (
        source.endswith("/") and name not in _BLOCK_TAGS
    )
    is_boilerplate = name in _BOILERPLATE_TAGS or not words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    is_page_header = (
        name == "header" or (name == "div" and "header" in words)
    ) and words.isdisjoint(_ARTICLE_WORDS)
    return Tag(
        name,
        source.startswith("/"),
        classes,
        is_hidden and not is_empty,
        is_boilerplate,
        is_page_header,
        "href" in attributes,
    )


class Page:
    """A parsed page: ``elements`` in document order, root first, and text ``blocks`` as (element index, text) pairs.

    Block tags and line breaks end a block. Character references are decoded, whitespace is collapsed, and text that a
    browser would not render is dropped.
    """

    def __init__(self, source: str) -> None:
        self.elements = [Element(Tag("body"), 0, -1)]
        self.blocks: list[tuple[int, str]] = []
        self._open = [self.elements[0]]
        self._open_names: Counter[str] = Counter()
        self._in_link = False

        parts = _MARKUP.split(source.removeprefix("\ufeff"))
        for text, markup in zip(parts[::3], [*parts[2::3], None]):
            if text:
                self._add_text(text)
            if markup:
                self._add_tag(_parse_tag(markup))
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.hidden:
            element.unfinished.append(
                html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            if self._in_link:
                element.link_chars += len(element.unfinished[-1].strip())

    def _add_tag(self, tag: Tag) -> None:
        if tag.name == "a":
            self._in_link = tag.link
        if tag.name in ("br", "hr"):
            self._end_block()
        elif not tag.closes:
            if tag.name in _BLOCK_TAGS or tag.hidden:
                self._start(tag)
        elif self._open_names[tag.name]:
            while self._close().tag.name != tag.name:
                pass
        elif tag.name == "p":
            self._end_block()

    def _start(self, tag: Tag) -> None:
        if tag.name in _BLOCK_TAGS:
            while self._open[-1].tag.name == "p" or self._open[
                -1
            ].tag.name in _IMPLIED_END_TAGS.get(tag.name, ()):
                self._close()
            self._end_block()
        parent = self._open[-1]
        element = Element(
            tag, len(self.elements), parent.place, parent.hidden or tag.hidden
        )
        if not element.hidden:
            parent.children.append(element.place)
            self.elements.append(element)
        self._open.append(element)
        self._open_names[tag.name] += 1

    def _close(self) -> Element:
        self._end_block()
        self._in_link = False
        self._open_names[self._open[-1].tag.name] -= 1
        return self._open.pop()

    def _end_block(self) -> None:
        element = self._open[-1]
        if element.unfinished:
            if text := " ".join("".join(element.unfinished).split()):
                self.blocks.append((element.place, text))
                element.chars += len(text)
            element.unfinished.clear()
