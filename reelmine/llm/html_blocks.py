"""Parse possibly malformed HTML into text blocks and their enclosing elements."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Block-level tags that structure text, such as headings, paragraphs, lists and tables.
TEXT_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure header hgroup li ol p pre"
    " summary table tbody td tfoot th thead tr ul".split()
)
# Block-level tags that divide a page into layout areas.
_LAYOUT_TAGS = frozenset(
    "article aside center dialog div fieldset footer form main menu nav search section".split()
)
# Tags that contain scripts, media or form controls rather than readable text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe label noembed noframes noscript object script select"
    " style svg template textarea title video".split()
)
# Void elements, and document-level tags that are implied even when omitted.
_IGNORED_TAGS = frozenset(
    "area base body col embed frame head html img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("p", *HEADINGS), HEADINGS),
}
# Attributes that describe an element's purpose.
_SEMANTIC_ATTRIBUTES = ("id", "class", "itemprop", "role")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False)
class Element:
    """An HTML element. ``names`` holds its lowercased id, class and itemprop values."""

    tag: str
    parent: Element | None = field(default=None, repr=False)
    names: tuple[str, ...] = ()
    role: str = ""
    #: The id attribute, which often describes a section's topic rather than its type.
    anchor: str = ""
    has_blocks: bool = False

    @property
    def is_inline(self) -> bool:
        """Whether the element is inline rather than block-level."""
        return self.parent is not None and not _is_block(self.tag)


class Block(NamedTuple):
    """The text between two block-level tags, with its count of link characters."""

    text: str
    element: Element
    link_chars: int
    #: All untrimmed text segments, each with its element. Empty unless inline elements own some.
    pieces: tuple[Block, ...] = ()

    @property
    def plain_chars(self) -> int:
        """The number of characters outside links."""
        return len(self.text) - self.link_chars


class Page(NamedTuple):
    """A parsed page: its title, elements (parents before children) and text blocks."""

    title: str
    elements: list[Element]
    blocks: list[Block]


class _OpenTag(NamedTuple):
    tag: str
    #: ``element`` is the innermost block-level element; ``owner`` is the innermost of any kind.
    element: Element
    owner: Element
    is_silent: bool
    is_link: bool


def parse_page(html: str, should_track_inline: Callable[[Element], bool]) -> Page:
    """Parse HTML, decoding character references, collapsing whitespace and dropping hidden text.

    A single ``<br>`` is whitespace, and two in a row end the block. Inline and custom elements are
    tracked only if ``should_track_inline`` accepts their names or role, and never inside code blocks.
    """
    parser = _PageParser(should_track_inline)
    # Truncate numeric references to avoid Python's int conversion limit; eight digits is already invalid.
    parser.feed(
        _OVERLONG_CHAR_REF_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", html
        )
    )
    return parser.finish()


def _is_block(tag: str) -> bool:
    return tag in TEXT_TAGS or tag in _LAYOUT_TAGS


class _PageParser(HTMLParser):
    def __init__(self, should_track_inline: Callable[[Element], bool]) -> None:
        super().__init__()
        body = Element("body")
        self._stands_out = should_track_inline
        self._elements, self._blocks = [body], []
        self._open = [_OpenTag("body", body, body, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._title: list[str] = []
        self._run: list[tuple[str, _OpenTag]] = []
        self._after_break = False

    def finish(self) -> Page:
        self.close()
        self._end_block()
        return Page(
            " ".join("".join(self._title).split()), self._elements, self._blocks
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            if tag == "hr" or self._after_break:
                self._end_block()
            self._run.append((" ", self._open[-1]))
            self._after_break = True
        elif tag not in _IGNORED_TAGS:
            self._open_tag(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._open[-1].is_silent:
            self._end_block()
        if self._depths[tag]:
            open_tag = self._open[self._depths[tag][-1]]
            can_close_blocks = _is_block(tag) or open_tag.is_silent or tag == "a"
            if can_close_blocks or open_tag.element is self._open[-1].element:
                self._close_tag(tag)

    def handle_data(self, data: str) -> None:
        top = self._open[-1]
        if not top.is_silent:
            self._run.append((data, top))
            self._after_break = self._after_break and data.isspace()
        elif top.tag == "title" and not self._depths["svg"]:
            self._title.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...`` as a comment, as browsers do. Some Python versions raise an error."""
        return self.parse_bogus_comment(i, report)

    def _open_tag(self, tag: str, attrs: dict[str, str]) -> None:
        if _is_block(tag) and not any(
            self._depths[name] for name in ("noscript", "template")
        ):
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                current_tag := self._open[-1].element.tag
            ) == "p" or current_tag in tags_to_close:
                self._close_tag(current_tag)
        parent = self._open[-1]
        element, owner = parent.element, parent.owner
        is_hidden = (
            "hidden" in attrs
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")) is not None
        )
        is_silent = parent.is_silent or is_hidden or tag in _NON_CONTENT_TAGS
        if _is_block(tag):
            if not is_silent:
                self._end_block()
            element.has_blocks = True
            element = owner = _build_element(tag, owner, attrs)
        elif not (
            attrs.keys().isdisjoint(_SEMANTIC_ATTRIBUTES)
            or self._depths["pre"]
            or self._depths["code"]
        ):
            if self._stands_out(inline := _build_element(tag, owner, attrs)):
                owner = inline
        if owner is not parent.owner:
            self._elements.append(owner)
        is_link = parent.is_link or (tag == "a" and "href" in attrs)
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenTag(tag, element, owner, is_silent, is_link))

    def _close_tag(self, tag: str) -> None:
        """Close the innermost open tag with this name, and any unclosed tags nested inside it."""
        depth = self._depths[tag][-1]
        exits_block = self._open[depth - 1].element is not self._open[-1].element
        if exits_block and not self._open[depth].is_silent:
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        chunks, self._run, element = self._run, [], self._open[-1].element
        if text := " ".join("".join([data for data, _ in chunks]).split()):
            pieces = [
                _build_block(list(group), owner)
                for owner, group in groupby(chunks, lambda c: c[1].owner)
            ]
            link_chars = min(sum(piece.link_chars for piece in pieces), len(text))
            is_unsplit = len(pieces) == 1 and pieces[0].element is element
            self._blocks.append(
                Block(text, element, link_chars, () if is_unsplit else tuple(pieces))
            )


def _build_element(tag: str, parent: Element, attrs: dict[str, str]) -> Element:
    if not attrs:
        return Element(tag, parent)
    *names, role = (
        _CAMEL_CASE_BOUNDARY.sub("-", attrs.get(attr, "")).lower()
        for attr in _SEMANTIC_ATTRIBUTES
    )
    return Element(
        tag, parent, tuple(" ".join(names).split()), role, anchor=names[0].strip()
    )


def _build_block(chunks: list[tuple[str, _OpenTag]], owner: Element) -> Block:
    text = "".join([data for data, _ in chunks])
    link_text = " ".join(
        " ".join([data for data, tag in chunks if tag.is_link]).split()
    )
    return Block(text, owner, min(len(link_text), len(text)))
