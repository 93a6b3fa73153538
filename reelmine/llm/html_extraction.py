"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a tag path from the root, and that path contains long, punctuated
text, whereas menus and notices contain little (Wu et al., "Web News Extraction via Path Ratios",
2013). For each page:

1. Aggregate text length and punctuation counts per path, in total and per block, and weight them by
   the path's proximity to the headline.
2. Smooth each feature over the path tree, so that headings and lists are boosted by neighbouring
   paragraphs.
3. Combine the features into one score, and keep the text of all paths that meet a threshold.

Tags, roles, names and links that indicate boilerplate down-weight a path's features and score.
They are not hard filters: a threshold of 0 returns all visible text on the page.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.columns import text_or_empty
from reelmine.llm.html_blocks import (
    HEADINGS,
    TEXT_TAGS,
    Block,
    Element,
    Page,
    parse_page,
)
from reelmine.llm.html_markup import (
    UNLIKELY,
    LinkStats,
    iter_ancestors,
    is_landmark,
    stands_out,
    compute_element_weights,
)

_PUNCTUATION = ".,;:!?…。，、；：！？،؟।"
# Exponents of length, punctuation, length per block and punctuation per block in the combined score.
_FEATURE_WEIGHTS = np.array([0.5, 0.25, 0.15, 0.1])
# Decay factors applied when a feature propagates between an area and its parent.
_DECAY = 0.6
_DECAY_AT_ROOT = 0.3
_DECAY_IN_ARTICLE = 0.85
# Weight multiplier applied for each level that a path lies outside the headline's area.
_OFF_HEADLINE_WEIGHT = 0.3
# Distance from the headline, in characters, at which a block's weight is halved.
_DECAY_HALF_LIFE_CHARS = 400
# Minimum weights for a path whose blocks share a parent, and for a scattered one such as comments.
_LEAST_WEIGHT_TOGETHER, _LEAST_WEIGHT = 0.25, 0.03
# Unpenalized paths score at least this much, so a lower best score means the page has no article.
_MIN_BEST_SCORE = 1.0


def extract_main_text(pages_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column computed by ``extract_article_text``.

    All rows and other columns are preserved. Null or empty pages, and pages without an article,
    yield an empty string. Each row is processed independently, with no shuffle.
    """
    if not 0 <= threshold <= 1:
        raise ValueError(f"threshold must be from 0 to 1, got {threshold}")

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html.as_py(), threshold) for html in html_batch],
            pa.string(),
        )

    return pages_df.withColumn(
        "text", extract(F.make_valid_utf8(text_or_empty("html")))
    ).drop("html")


def extract_article_text(html: str, threshold: float = 0.5) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    A path is kept if it scores at least ``threshold`` times the best score. The cutoff is halved
    for the headline.
    """
    page = parse_page(html, stands_out)
    if not page.blocks:
        return ""
    tree = PathTree(page)
    scores = tree.scores()
    min_score = threshold * max(*scores.values(), _MIN_BEST_SCORE)

    def filter_block_text(block: Block) -> str:
        cutoff = min_score / 2 if block is tree.headline else min_score
        pieces = block.pieces or (block,)
        kept_texts = [
            piece.text
            for piece in pieces
            if scores[tree.path_of[piece.element]] >= cutoff
        ]
        return (
            block.text
            if len(kept_texts) == len(pieces)
            else " ".join("".join(kept_texts).split())
        )

    return "\n\n".join(filter(None, map(filter_block_text, page.blocks)))


class TagPath(NamedTuple):
    """The text segments that share a tag path, and the weights used to score them."""

    pieces: list[Block]
    #: The id of the area containing the path's last element.
    area: int
    #: Multiplier based on markup and link density, applied to the features and again to the score.
    weight: float
    #: Multiplier based on distance from the headline, applied to the features.
    nearness: float


def _compute_path_features(pieces: list[Block]) -> tuple[float, ...]:
    """Return non-link text length and punctuation count, each plus 1, in total and per block."""
    length = 1 + sum(piece.plain_chars for piece in pieces)
    n_punctuation = 1 + sum(
        map("".join(piece.text for piece in pieces).count, _PUNCTUATION)
    )
    return length, n_punctuation, length / len(pieces), n_punctuation / len(pieces)


def _link_weight(pieces: list[Block]) -> float:
    """Return a path's link-density weight. Headings are exempt, as they often link to themselves."""
    link_stats = LinkStats()
    for piece in pieces if pieces[0].element.tag not in HEADINGS else ():
        link_stats.add_block(piece)
    return link_stats.weight()


def _find_layout_elements(page: Page) -> set[Element]:
    """Return the elements that start an area, including cells of tables that contain paragraphs."""
    block_counts = Counter(block.element for block in page.blocks)
    cells = [element for element in page.elements if element.tag == "td"]
    layout_tables = {
        cell.parent.parent
        for cell in cells
        if cell.has_blocks or block_counts[cell] > 1
    }
    return {
        *(element for element in page.elements if element.tag not in TEXT_TAGS),
        *(cell for cell in cells if cell.parent.parent in layout_tables),
    }


def _is_article_section(element: Element) -> bool:
    return element.tag == "article" or (
        element.tag == "section" and is_landmark(element.parent)
    )


def _compute_layout_signatures(
    page: Page, layout: set[Element], headline: Block | None
) -> dict[Element, object]:
    """Return the signature that distinguishes each layout element from siblings with the same tag.

    The default is the element's names with digits removed. Inside the headline's area, where article
    sections can have arbitrary names, it is only whether the element contains paragraphs. Other
    table cells, and unnamed divs that enclose the headline, get a unique signature.
    """
    ancestors = [
        element
        for element in iter_ancestors(headline and headline.element)
        if element in layout
    ]
    paragraph_parents = {
        element.parent for element in page.elements if element.tag == "p"
    }
    signatures = {}
    in_headline_area = set(ancestors[:1] if len(ancestors) > 1 else [])
    for element in page.elements:
        if element.parent in in_headline_area:
            in_headline_area.add(element)
            signatures[element] = element in paragraph_parents
        elif element.tag == "td":
            signatures[element] = element
        else:
            signatures[element] = re.sub(r"\d+", "", " ".join(element.names))
    signatures.update((e, e) for e in ancestors if e.tag == "div" and not e.names)
    return {element: signatures[element] for element in layout}


class PathTree:
    """A tree of a page's tag paths, divided into areas by its layout elements.

    Path ids are assigned parents first. An area has the id of the path at which it starts.
    """

    def __init__(self, page: Page) -> None:
        element_weights, self.headline = compute_element_weights(page)
        root = page.elements[0]
        layout = _find_layout_elements(page)
        signatures = _compute_layout_signatures(page, layout, self.headline)
        self._blocks = page.blocks
        self._weight_of = {root: 1.0}
        self.path_of, self.area_of = {root: 0}, {root: 0}
        #: Maps each area to its parent area and the decay factor between the two.
        self.outer: dict[int, tuple[int, float]] = {}
        self._landmark_of: dict[int, int | None] = {0: None}
        path_ids: dict[tuple, int] = {}
        decay_by_area = {0: _DECAY_AT_ROOT}
        for element in page.elements[1:]:
            weight = element_weights[element]
            self._weight_of[element] = self._weight_of[element.parent] * weight
            path_key = (
                self.path_of[element.parent],
                element.tag,
                signatures.get(element),
                weight,
            )
            path_id = self.path_of[element] = path_ids.setdefault(
                path_key, len(path_ids) + 1
            )
            parent_area = self.area_of[element.parent]
            self.area_of[element] = path_id if element in layout else parent_area
            if element in layout:
                decay = _DECAY_IN_ARTICLE if _is_article_section(element) else _DECAY
                decay_by_area[path_id] = max(decay, decay_by_area[parent_area])
                self.outer[path_id] = parent_area, decay_by_area[parent_area]
                self._landmark_of[path_id] = (
                    path_id if is_landmark(element) else self._landmark_of[parent_area]
                )
        self._n_paths = len(path_ids) + 1

    def paths(self) -> dict[int, TagPath]:
        """Return the paths that contain text, keyed by path id."""
        pieces_by_path: dict[int, list[Block]] = defaultdict(list)
        for block in self._blocks:
            for piece in block.pieces or (block,):
                pieces_by_path[self.path_of[piece.element]].append(piece)
        landmark_weights, headline_weights = self._standing()
        paths = {}
        for (path_id, pieces), proximity in zip(
            pieces_by_path.items(), self._nearness(pieces_by_path.values())
        ):
            area = self.area_of[pieces[0].element]
            weight = (
                self._weight_of[pieces[0].element]
                * landmark_weights[area]
                * _link_weight(pieces)
            )
            paths[path_id] = TagPath(
                pieces, area, weight, proximity * headline_weights[area]
            )
        return paths

    def scores(self) -> dict[int, float]:
        """Return each path's score, computed by smoothing and combining its features."""
        paths = self.paths()
        path_pieces, areas, weights, proximities = zip(*paths.values())
        features = (
            np.array([*map(_compute_path_features, path_pieces)])
            * np.multiply(weights, proximities)[:, None]
        )
        scores = (
            np.prod(self._smooth(list(areas), features) ** _FEATURE_WEIGHTS, axis=1)
            * weights
        )
        return dict(zip(paths, scores.tolist()))

    def _nearness(self, paths: Iterable[list[Block]]) -> list[float]:
        """Weight paths by proximity to the headline, so long comments don't outscore the article."""
        if not self.headline:
            return [1.0 for _ in paths]
        lengths = (
            block.plain_chars * self._weight_of[block.element] for block in self._blocks
        )
        offsets = list(accumulate(lengths, initial=0))
        headline_offset = offsets[self._blocks.index(self.headline)]
        piece_weights = {
            id(piece): 0.5 ** (abs(offset - headline_offset) / _DECAY_HALF_LIFE_CHARS)
            for block, offset in zip(self._blocks, offsets)
            for piece in block.pieces or (block,)
        }

        def compute_proximity(pieces: list[Block]) -> float:
            mean = sum(piece_weights[id(b)] * len(b.text) for b in pieces) / sum(
                len(b.text) for b in pieces
            )
            n_parents = len({block.element.parent for block in pieces})
            return max(mean, _LEAST_WEIGHT_TOGETHER / n_parents, _LEAST_WEIGHT)

        return list(map(compute_proximity, paths))

    def _standing(self) -> tuple[dict[int, float], dict[int, float]]:
        """Return each area's landmark weight and its fallback weight by distance from the headline.

        If an ``article`` or ``main`` element contains the headline and body text (or, without a
        headline, at least a quarter of all body text), areas outside it are weighted ``UNLIKELY``.
        Otherwise, weights decay with each level outside the headline's area.
        """
        chars_by_landmark = Counter()
        for block in self._blocks:
            if block.element.tag not in HEADINGS:
                n_chars = block.plain_chars * self._weight_of[block.element]
                chars_by_landmark[
                    self._landmark_of[self.area_of[block.element]]
                ] += n_chars
        if self.headline:
            area = self.area_of[self.headline.element]
            landmark = self._landmark_of[area]
        else:
            min_chars = chars_by_landmark.total() / 4
            candidates = (
                key
                for key, n_chars in chars_by_landmark.most_common()
                if key and n_chars >= min_chars
            )
            area, landmark = 0, next(candidates, None)
        if landmark and chars_by_landmark[landmark]:
            return self._inherited({0: UNLIKELY, landmark: 1.0}), self._inherited(
                {0: 1.0}
            )

        weights = {area: 1.0}
        while 0 not in weights:
            parent_area = self.outer[area][0]
            weights[parent_area], area = (
                max(weights[area] * _OFF_HEADLINE_WEIGHT, _LEAST_WEIGHT),
                parent_area,
            )
        return self._inherited({0: 1.0}), self._inherited(weights)

    def _inherited(self, values: dict[int, float]) -> dict[int, float]:
        for area, (parent_area, _) in self.outer.items():
            values.setdefault(area, values[parent_area])
        return values

    def _smooth(self, areas: list[int], features: np.ndarray) -> np.ndarray:
        """Propagate feature maxima up and down the tree, applying decay at each area boundary."""
        maxima = np.zeros((self._n_paths, features.shape[1]))
        np.maximum.at(maxima, areas, features)
        for area, (parent_area, decay) in reversed(self.outer.items()):
            maxima[parent_area] = np.maximum(maxima[parent_area], decay * maxima[area])
        for area, (parent_area, decay) in self.outer.items():
            maxima[area] = np.maximum(maxima[area], decay * maxima[parent_area])
        return maxima[areas]
