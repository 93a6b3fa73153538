"""Markup heuristics for finding the headline and estimating which elements are main content.

Nothing is filtered out here. Each element gets a weight of at most 1 based on its tag, role, names,
link density and position. The weight only scales the scores of the tag paths through that element.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

from reelmine.llm.html_blocks import HEADINGS, Block, Element, Page

#: Weights for explicitly marked, probable and possible boilerplate, respectively.
DECLARED, UNLIKELY, DOUBTFUL = 0.02, 0.05, 0.75

# Tags and ARIA roles that mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation"
    " search".split()
)
# Boilerplate keywords in class names and ids. The longer ones also match as prefixes.
_BOILERPLATE_WORD_PATTERN = re.compile(
    r"ads?|modal|pager|popup|promo"
    r"|(?:advert|breadcrumb|comment(?!ar)|cookie|footer|newsletter|pagination|sidebar|sponsor).*"
    r"|nav|navbar|navigation|signup|subscribe"
)
# Keywords that can indicate either boilerplate or the topic of an article section.
_AMBIGUOUS_WORDS = frozenset(
    "banner consent copyright discussion foot menu notice related replies reply share sharing side"
    " social thread".split()
)
_HEADER_WORDS = frozenset("header masthead topbar".split())
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Class names that describe a state or topic, such as "has-sidebar" or "tag-cookies".
_MODIFIER_NAME_PATTERN = re.compile(r"(?:category|has|is|no|tag|with|without)[-_]")
# Captions that introduce boilerplate sections.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(?:\d+ )?(?:(?:reader )?comments?|replies|responses|leave a (?:comment|reply)|kommentare"
    r"|commentaires|comentarios|related (?:articles|posts|stories)|advertisement|sponsored)[\W\d]*",
    re.IGNORECASE,
)
# An element needs more non-link characters than this to count as an article wrapper.
_MIN_WRAPPED_CHARS = 200
# Minimum paragraph length, and the number of blocks after a headline in which to expect one.
_PARAGRAPH_CHARS, _BLOCKS_TO_PARAGRAPH = 120, 3
# Link density thresholds: no penalty up to the first, maximum penalty from the second.
_FEW_LINKS, _ONLY_LINKS = 0.55, 0.9


def iter_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield the element and its ancestors, innermost first."""
    while element:
        yield element
        element = element.parent


def is_landmark(element: Element) -> bool:
    """Return whether the element's tag or role is ``article`` or ``main``."""
    return element.tag in ("article", "main") or element.role in ("article", "main")


def stands_out(element: Element) -> bool:
    """Return whether the element's role or names indicate boilerplate."""
    words = _words(element.names)
    return element.role in _BOILERPLATE_ROLES or any(
        map(_BOILERPLATE_WORD_PATTERN.fullmatch, words)
    )


@dataclass(slots=True)
class LinkStats:
    """Accumulator for the link density of a group of blocks, by character and by block."""

    n_chars: int = 0
    n_linked: int = 0
    n_blocks: int = 0
    shares: float = 0

    def add(
        self, n_chars: int, n_linked: int, n_blocks: int, density_sum: float
    ) -> None:
        self.n_chars += n_chars
        self.n_linked += n_linked
        self.n_blocks += n_blocks
        self.shares += density_sum

    def add_block(self, block: Block) -> None:
        self.add(
            len(block.text), block.link_chars, 1, block.link_chars / len(block.text)
        )

    def weight(self) -> float:
        """Return a weight that decreases with link density, to nearly 0 for a menu.

        One long link in a list, or many short links next to body text, have little effect.
        """
        if not self.n_linked:
            return 1.0
        density = min(self.n_linked / self.n_chars, self.shares / self.n_blocks)
        return min(
            max(
                round((_ONLY_LINKS - density) / (_ONLY_LINKS - _FEW_LINKS), 1), DECLARED
            ),
            1,
        )


def compute_element_weights(page: Page) -> tuple[dict[Element, float], Block | None]:
    """Return each element's weight, before applying its ancestors' weights, and the headline.

    Elements that wrap the main content get a weight of 1 regardless of their names, e.g. a
    page-wide form or a wrapper named after the sidebar it contains.
    """
    outline = _Outline(page)
    semantic_weights = _compute_semantic_weights(page)
    heuristic_weights = _compute_heuristic_weights(page, outline)
    candidate_blocks = _get_unweighted_blocks(page, semantic_weights)
    headline = _find_headline(page, candidate_blocks)
    wrappers = _find_content_wrappers(
        page, candidate_blocks, headline, heuristic_weights
    )
    # Headlines and bylines are often links, so exempt their containers from the link penalty.
    headline_ancestors = set(iter_ancestors(headline and headline.element))

    def compute_weight(element: Element) -> float:
        link_stats = outline.links[element]
        link_weight = (
            link_stats.weight()
            if link_stats.n_blocks > 1 and element not in headline_ancestors
            else 1.0
        )
        return (
            1.0
            if element in wrappers
            else min(semantic_weights[element], heuristic_weights[element], link_weight)
        )

    weights = {element: compute_weight(element) for element in page.elements}
    return weights, _find_headline(page, _get_unweighted_blocks(page, weights))


def _words(names: tuple[str, ...]) -> set[str]:
    if not names:
        return set()
    return set(
        re.findall(
            "[a-z]+", " ".join(n for n in names if not _MODIFIER_NAME_PATTERN.match(n))
        )
    )


def _with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    result = set(elements)
    for element in page.elements:
        if element.parent in result:
            result.add(element)
    return result


def _get_unweighted_blocks(page: Page, weights: dict[Element, float]) -> list[Block]:
    boilerplate = _with_descendants(
        page, {e for e, weight in weights.items() if weight < DOUBTFUL}
    )
    return [block for block in page.blocks if block.element not in boilerplate]


def _compute_semantic_weights(page: Page) -> dict[Element, float]:
    """Weight elements by tag and role. Blockquote and figure footers are citations, so are exempt."""
    weights = {}
    article_elements = _find_article_elements(page)
    for element in page.elements:
        is_citation = element.tag == "footer" and element.parent.tag in (
            "blockquote",
            "figure",
        )
        is_page_header = element.tag == "header" and element not in article_elements
        is_boilerplate = (
            element.tag in _BOILERPLATE_TAGS or element.role in _BOILERPLATE_ROLES
        )
        weights[element] = (
            DECLARED if is_page_header or (is_boilerplate and not is_citation) else 1.0
        )
    main = next((element for element in page.elements if element.tag == "main"), None)
    return weights | dict.fromkeys(iter_ancestors(main), 1.0)


def _find_article_elements(page: Page) -> set[Element]:
    article_roots = (
        e for e in page.elements if is_landmark(e) or _words(e.names) & _ARTICLE_WORDS
    )
    return _with_descendants(page, set(article_roots))


def _compute_heuristic_weights(page: Page, outline: _Outline) -> dict[Element, float]:
    """Weight elements by their names and position."""
    article_elements = _find_article_elements(page)
    captioned_sections = set(_find_captioned_sections(page))
    weights = {}
    for element in page.elements:
        words = (
            set()
            if element.tag in HEADINGS
            else _words(element.names) - outline.topic(element)
        )
        if (
            element.tag == "form"
            or element in captioned_sections
            or any(map(_BOILERPLATE_WORD_PATTERN.fullmatch, words))
            or (words & _HEADER_WORDS and element not in article_elements)
            or outline.is_attached(element)
        ):
            weights[element] = UNLIKELY
        elif words & _AMBIGUOUS_WORDS:
            weights[element] = outline.weight_as_chapter(element)
        else:
            weights[element] = 1.0
    return weights


def _get_container(block: Block) -> Element:
    """Return the parent element for a ``<p>`` block, or the block's own element otherwise."""
    return block.element.parent if block.element.tag == "p" else block.element


class _Outline:
    """A per-element index of link statistics, first blocks and direct child paragraphs."""

    def __init__(self, page: Page) -> None:
        self._blocks = page.blocks
        self.links = {element: LinkStats() for element in page.elements}
        self._first: dict[Element | None, int] = {None: 0}
        self._last_paragraph: dict[Element, int] = {}
        self._own_chars: Counter[Element] = Counter()
        for index, block in enumerate(page.blocks):
            self.links[block.element].add_block(block)
            for element in takewhile(
                lambda e: e not in self._first, iter_ancestors(block.element)
            ):
                self._first[element] = index
            if block.element.tag == "p":
                self._last_paragraph[block.element.parent] = index
                self._own_chars[block.element.parent] += block.plain_chars
        for element in reversed(page.elements[1:]):
            stats = self.links[element]
            self.links[element.parent].add(
                stats.n_chars, stats.n_linked, stats.n_blocks, stats.shares
            )
            if element.tag == "section":
                self._own_chars[element.parent] += self._own_chars[element]

        self._article_of: dict[Element | None, Element | None] = {None: None}
        self._with_prose = set()
        for element in page.elements:
            parent_article = self._article_of[element.parent]
            self._article_of[element] = (
                element if element.tag == "article" else parent_article
            )
            if element in self._last_paragraph:
                self._with_prose.add(self._article_of[element])
        self._with_prose.discard(None)

    def topic(self, element: Element) -> set[str]:
        """Return the words in the element's id if it is an anchor slug derived from its heading."""
        heading = element.anchor and self._heading(element)
        words = _words((element.anchor,)) if heading else set()
        may_be_slug = len(words) > 1 or element.tag == "section"
        return words if may_be_slug and words <= _words((heading.lower(),)) else set()

    def weight_as_chapter(self, element: Element) -> float:
        """Weight an element by its resemblance to an article section.

        An article section is a ``section`` or anchor target with a heading followed by body text.
        """
        if 4 * self._own_chars[element] <= self.links[element].n_chars:
            return UNLIKELY
        if element.tag == "section":
            return 1.0 if self._heading(element) else DOUBTFUL
        class_words = _words(
            tuple(name for name in element.names if name != element.anchor)
        )
        return (
            1.0
            if self._heading(element) and not class_words & _AMBIGUOUS_WORDS
            else UNLIKELY
        )

    def is_attached(self, element: Element) -> bool:
        """Return whether the element is supplementary content, such as reader comments.

        This matches an ``article`` nested in one that has its own body text. It also matches a ``div``
        with an id that follows its parent's last paragraph and starts with text rather than a heading.
        """
        if element.tag == "article":
            return self._article_of[element.parent] in self._with_prose
        if element.tag != "div" or not element.anchor or element not in self._first:
            return False
        first_index = self._first[element]
        parent = element.parent
        return (
            first_index > self._last_paragraph.get(parent, first_index)
            and self._blocks[first_index].element.tag in ("p", "div")
            and self._own_chars[element] < self._own_chars[parent]
            and not _words(element.names) & _ARTICLE_WORDS
        )

    def _heading(self, element: Element) -> str:
        first_block = (
            self._blocks[self._first[element]] if element in self._first else None
        )
        return (
            first_block.text
            if first_block and first_block.element.tag in HEADINGS
            else ""
        )


def _find_captioned_sections(page: Page) -> Iterator[Element]:
    """Yield the sections whose first block is a boilerplate caption such as "3 comments"."""
    visited = {None}
    for block in page.blocks:
        is_caption = _BOILERPLATE_CAPTION_PATTERN.fullmatch(block.text)
        element = block.element
        while element not in visited:
            if is_caption and element.tag in ("div", "section"):
                is_caption = False
                yield element
            visited.add(element)
            element = element.parent


def _count_unlinked_chars(page: Page, blocks: list[Block]) -> Counter[Element | None]:
    """Count the blocks' non-link characters in each element's subtree. ``None`` maps to the total."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element] += block.plain_chars
    for element in reversed(page.elements):
        char_counts[element.parent] += char_counts[element]
    return char_counts


def _find_content_wrappers(
    page: Page,
    blocks: list[Block],
    headline: Block | None,
    heuristic_weights: dict[Element, float],
) -> set[Element]:
    """Return the elements that wrap ``main`` and the headline, or the longest text if no headline."""
    if headline:
        content_element = headline.element
    else:
        boilerplate = _with_descendants(
            page, {e for e in page.elements if heuristic_weights[e] < DOUBTFUL}
        )
        container_chars = Counter()
        for block in blocks:
            container_chars[_get_container(block)] += block.plain_chars / (
                3 if block.element in boilerplate else 1
            )
        content_element = max(container_chars, key=container_chars.get, default=None)
    char_counts = _count_unlinked_chars(page, blocks)
    ancestors = list(iter_ancestors(content_element))
    main = next((element for element in page.elements if element.tag == "main"), None)
    return {
        *iter_ancestors(main),
        *iter_ancestors(next(filter(is_landmark, ancestors), None)),
        *(
            element
            for element in ancestors
            if char_counts[element] > _MIN_WRAPPED_CHARS
        ),
        page.elements[0],
    }


def _find_headline(page: Page, blocks: list[Block]) -> Block | None:
    """Return the block most likely to be the article's headline, or ``None``.

    Candidates are ``h1`` headings, headings that make up much of the page title, and ``h2`` headings
    over much of the page's text. Those followed by a paragraph are preferred, since a site name is
    usually followed by a menu.
    """
    landmark_elements = _with_descendants(page, set(filter(is_landmark, page.elements)))
    char_counts = _count_unlinked_chars(page, blocks)
    scores = {}
    headings = {block for block in blocks if block.element.tag in HEADINGS}
    for next_index, block in enumerate(page.blocks, 1):
        if block in headings:
            tag = block.element.tag
            next_blocks = page.blocks[next_index : next_index + _BLOCKS_TO_PARAGRAPH]
            non_link_blocks = takewhile(
                lambda other: other.plain_chars > other.link_chars, next_blocks
            )
            precedes_paragraph = any(
                other.plain_chars >= _PARAGRAPH_CHARS for other in non_link_blocks
            )
            title_ratio = (
                len(block.text) / len(page.title) if block.text in page.title else 0
            )
            has_large_section = (
                3 * char_counts[block.element.parent] > char_counts[None]
            )
            if (
                tag == "h1"
                or title_ratio > 0.25
                or (tag == "h2" and precedes_paragraph and has_large_section)
            ):
                landmark_score = (block.element in landmark_elements) * (
                    2 if tag == "h1" else 1
                )
                scores.setdefault(
                    block,
                    (landmark_score, precedes_paragraph, title_ratio, tag == "h1"),
                )
    return max(scores, key=scores.get, default=None)
