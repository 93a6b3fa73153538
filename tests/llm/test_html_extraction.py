"""Tests for main-text extraction from HTML. All pages are synthetic."""

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.llm.html_blocks import parse_page
from reelmine.llm.html_extraction import (
    PathTree,
    extract_main_text,
    extract_article_text,
)
from reelmine.llm.html_markup import stands_out
from tests.llm.corpus import get_physical_plan, generate_text, with_conflicting_columns


def words(seed, count):
    return " ".join(generate_text(seed, count).split())


TITLE = "A river changes course"
ARTICLE_BLOCKS = [
    TITLE,
    words(1, 60),
    "Why it moved",
    words(2, 45),
    "Silt",
    "Rain",
    words(3, 8),
    "Done.",
]
BODY_TEMPLATE = "<p>{1}<h2>{2}</h2><p>{3}</p><ul><li>{4}<li>{5}</ul><blockquote><p>{6}</blockquote><p>{7}"
PAGE_FRAGMENTS = {
    "h1": f"<h1>{TITLE}</h1>",
    "body": BODY_TEMPLATE.format(*ARTICLE_BLOCKS),
    "menu": "<ul>" + '<li><a href="/x">Section name</a></li>' * 9 + "</ul>",
    "links": " | ".join(['<a href="/y">Another page</a>'] * 5),
    "teaser": f"<h3>Also read</h3><p>{words(4, 50)}</p>",
    "comments": "".join(
        f"<div><b>Reader</b><p>{words(n, 55)}</p></div>" for n in range(5, 8)
    ),
    "notice": f"<p>{words(8, 30)}</p>",
    "form": "<form><p>Get our letter, weekly.</p><input name=a><button>Send</button></form>",
}
LAYOUTS = {
    "semantic tags": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>{h1}"
    "</header>{body}<footer>{notice}</footer></article><section>{comments}</section></main>"
    "<aside>{teaser}</aside>{form}<footer>{notice}</footer>",
    "named divs": '<div id="header"><h1>Site</h1>{menu}</div><div class="page has-sidebar">'
    '<div class="post">{h1}<div class="adSlot">{notice}</div><div class="text">{body}</div>'
    '<div id="comments">{comments}</div></div><div class="sidebar">{teaser}</div></div>',
    "meaningless names": '<div class="q">{menu}</div><div class="w"><div class="x">{h1}{body}</div>'
    '<div class="y">{teaser}</div><div class="z">{comments}</div></div>'
    '<div class="v">{notice}</div>',
    "no names": "<div>{links}</div><div>{h1}{body}{form}</div><div>{teaser}</div>"
    "<div>{notice}</div>",
    "layout table": "<table><tr><td>{links}<tr><td>{menu}{teaser}<td>{h1}{body}"
    "<tr><td>{notice}</table>",
    "page-wide form": '<form id="all"><div class="nav">{menu}</div><div>{h1}{body}</div></form>',
    "misleading wrapper": '<div class="content-sidebar-wrap"><div>{h1}{body}</div>{menu}</div>',
    "unnamed comments": '<div class="m">{h1}<div class="k">{body}</div><div>{comments}</div></div>',
    "captioned comments": "<article>{h1}{body}<div><h3>3 Comments</h3>{comments}</div></article>",
    "misleading name": '<div class="sidebar">{h1}{body}</div><div class="j">{comments}</div>',
    "wrapped headline": '<div class="p"><div class="t">{h1}</div><div class="b">{body}</div></div>'
    '<div class="s">{teaser}</div>',
    "linked headline": '<article><header><h1><a href="/p">A river changes course</a></h1><div>'
    '<a href="/a">Kim</a></div></header>{body}</article>',
    "bare body": "{menu}{h1}{body}<div>{notice}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = f"<html><head><title>{TITLE} - Site</title><style>p{{}}</style></head><body>"
    assert extract_article_text(
        head + LAYOUTS[layout].format(**PAGE_FRAGMENTS)
    ) == "\n\n".join(ARTICLE_BLOCKS)


def test_path_ratios_find_article_without_headline_or_class_hints():
    page = '<div class="a">{menu}</div><div class="b">{body}</div><div class="c">{notice}</div>'
    assert extract_article_text(page.format(**PAGE_FRAGMENTS)) == "\n\n".join(
        ARTICLE_BLOCKS[1:]
    )


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="u">{h1}<div class="v">{0}</div><div class="ad">Buy.</div><div class="w">{1}',
        '<div class="part">{h1}{0}</div><div class="x">{teaser}</div><div class="part">{1}</div>',
        "<article>{h1}<section>{0}</section><div><div><section>{1}</section></div></div></article>",
    ],
    ids=["two names", "one name", "sections"],
)
def test_extracts_article_split_across_containers(layout):
    page = layout.format(
        f"<p>{ARTICLE_BLOCKS[1]}", f"<p>{ARTICLE_BLOCKS[3]}", **PAGE_FRAGMENTS
    )
    assert extract_article_text(page) == "\n\n".join(
        [TITLE, ARTICLE_BLOCKS[1], ARTICLE_BLOCKS[3]]
    )


def test_keeps_long_nested_body_after_long_lead():
    lead = [words(1, 70), words(2, 70)]
    body = [words(n, 60) for n in range(3, 12)]
    parts = ("".join(f"<p>{block}</p>" for block in part) for part in (lead, body))
    page = "<div>{h1}<div>{0}</div><div><div>{1}</div></div></div>".format(
        *parts, **PAGE_FRAGMENTS
    )
    assert extract_article_text(page) == "\n\n".join([TITLE, *lead, *body])


def test_splits_plain_text_table_by_cell():
    page = (
        "<table><tr><td>{links}<td>{1}<br><br>{3}<td>{6}<tr><td>Made by hand.</table>"
    )
    assert (
        extract_article_text(page.format(*ARTICLE_BLOCKS, **PAGE_FRAGMENTS))
        == f"{ARTICLE_BLOCKS[1]}\n\n{ARTICLE_BLOCKS[3]}"
    )


def make_random_page(rng):
    """Return a random page with no meaningful class names, and its expected article blocks."""

    def random_text(min_words, max_words):
        return words(rng.random(), rng.randint(min_words, max_words))

    def wrap_div(content):
        class_attr = (
            f' class="{"".join(rng.choices("bcdfg", k=4))}"' if use_classes else ""
        )
        return f"<div{class_attr}>{content}</div>"

    def maybe_apply(transform, content):
        return transform(content) if rng.random() < 0.5 else content

    use_classes = rng.random() < 0.7
    title = random_text(4, 9)
    body = [("p", random_text(30, 90))]
    for tag in rng.choices(
        ["p", "p", "p", "h3", "blockquote", "pre"], k=rng.randint(2, 12)
    ):
        body.append((tag, random_text(2, 6) if tag == "h3" else random_text(5, 90)))
    heading_tag = rng.choice(["h1", "h1", "h2"])
    paragraphs = "".join(f"<{tag}>{block}</{tag}>" for tag, block in body)
    article = wrap_div(
        f"<{heading_tag}>{title}</{heading_tag}>" + maybe_apply(wrap_div, paragraphs)
    )
    comments = wrap_div(
        "".join(
            wrap_div(f"<b>Kim</b><p>{random_text(8, 60)}")
            for _ in range(rng.randint(0, 12))
        )
    )
    sidebar = wrap_div(f"<h3>More</h3><p>{random_text(20, 80)}{PAGE_FRAGMENTS['menu']}")
    columns = [maybe_apply(wrap_div, article + comments), sidebar]
    rng.shuffle(columns)
    parts = [
        wrap_div(
            rng.choice(["<h1>Site</h1>", "<a href=/>Site</a>"])
            + f"<p>{random_text(3, 8)}</p>"
        ),
        wrap_div(PAGE_FRAGMENTS["links"]) + wrap_div(f"<p>{random_text(15, 45)}</p>"),
        maybe_apply(wrap_div, "".join(columns)),
        wrap_div(random_text(10, 40)),
    ]
    head = f"<title>{rng.choice([title, f'Site: {title}', 'Untitled'])}</title>"
    return head + maybe_apply(wrap_div, "".join(parts)), [
        title,
        *(block for _, block in body),
    ]


def test_high_precision_and_recall_on_random_layouts_without_hints():
    rng, char_counts = random.Random(0), Counter()
    for _ in range(400):
        page, expected = make_random_page(rng)
        actual = extract_article_text(page).split("\n\n")
        for block in {*expected, *actual}:
            char_counts[block in expected, block in actual] += len(block)
    assert char_counts[True, False] < 0.01 * char_counts[True, True]
    assert char_counts[False, True] < 0.03 * char_counts[True, True]


def reference_scores(tree):
    """Score paths by smoothing features over all path pairs, with decay at each area boundary."""

    def enclosing_areas(area):
        return {area} | enclosing_areas(tree.outer[area][0]) if area else set()

    def compute_features(path):
        length = 1 + sum(len(piece.text) - piece.link_chars for piece in path.pieces)
        n_punctuation = 1 + sum(
            char in ".,;:!?" for piece in path.pieces for char in piece.text
        )
        unweighted = (
            length,
            n_punctuation,
            length / len(path.pieces),
            n_punctuation / len(path.pieces),
        )
        return [value * path.weight * path.nearness for value in unweighted]

    def propagate_features(source, target):
        decay = math.prod(
            tree.outer[a][1]
            for a in enclosing_areas(source.area) ^ enclosing_areas(target.area)
        )
        return [decay * value for value in compute_features(source)]

    paths, scores = tree.paths(), {}
    for path_id, path in paths.items():
        smoothed = map(
            max, zip(*(propagate_features(source, path) for source in paths.values()))
        )
        scores[path_id] = path.weight * math.prod(
            map(pow, smoothed, (0.5, 0.25, 0.15, 0.1))
        )
    return scores


def test_path_scores_and_selected_blocks_match_reference():
    rng = random.Random(1)
    pages = [make_random_page(rng)[0] for _ in range(60)] + [
        t.format(**PAGE_FRAGMENTS) for t in LAYOUTS.values()
    ]
    for html in pages:
        tree = PathTree(page := parse_page(html, stands_out))
        scores, threshold = reference_scores(tree), rng.choice([0.013, 0.17, 0.5, 0.93])
        assert tree.scores() == pytest.approx(scores)
        assert extract_article_text(html, threshold).split("\n\n") == [
            block.text
            for block in page.blocks
            if scores[tree.path_of[block.element]]
            * (2 if block is tree.headline else 1)
            >= threshold * max(scores.values())
        ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_zero_threshold_keeps_all_blocks(layout):
    html = LAYOUTS[layout].format(**PAGE_FRAGMENTS)
    all_blocks = [block.text for block in parse_page(html, lambda _: False).blocks]
    assert (
        extract_article_text(html, threshold=0).split("\n\n")
        == all_blocks
        != ARTICLE_BLOCKS
    )


SAMPLE_TEXT = words(9, 40)
CONTENT_CASES = {
    **{
        f"section {name}": (
            f'<section id="{name}"><h2>Part</h2><p>{SAMPLE_TEXT}</section>',
            ["Part", SAMPLE_TEXT],
        )
        for name in ("discussion", "related-work", "side-effects", "social-impact")
    },
    "untitled section": (
        f'<section class="discussion"><p>{SAMPLE_TEXT}</p></section>',
        [SAMPLE_TEXT],
    ),
    "id from heading": (
        f'<div id="cookie-jar"><h2>Cookie jar<p>{SAMPLE_TEXT}</div>',
        ["Cookie jar", SAMPLE_TEXT],
    ),
    "linked heading": (
        f'<h2><a href="#m">Methods</a></h2><p>{SAMPLE_TEXT}',
        ["Methods", SAMPLE_TEXT],
    ),
    "linked item": (
        '<ul><li>Silt<li><a href="/r">A long study</a></ul>',
        ["Silt", "A long study"],
    ),
    "quotation": (
        f"<blockquote><p>{SAMPLE_TEXT}<footer>A. Poet</footer></blockquote>",
        [SAMPLE_TEXT, "A. Poet"],
    ),
    "comment in code": (
        '<pre>x = 1 <span class="comment"># one</span></pre>',
        ["x = 1 # one"],
    ),
    "around an advert": (
        '<p>Before <span class="advert">Buy.</span> after.',
        ["Before after."],
    ),
}
BOILERPLATE_CASES = {
    "advert": f'<ins class="adsbygoogle ad">{SAMPLE_TEXT}</ins>',
    "inline advert": '<span class="advert">Buy two, pay three.</span>',
    "custom dialog": f'<cookie-banner role="dialog">{SAMPLE_TEXT}<p>{SAMPLE_TEXT}</p></cookie-banner>',
    "list of comments": f'<ol class="commentlist"><li><p>{SAMPLE_TEXT}<li><p>{SAMPLE_TEXT}</ol>',
    "embedded thread": f'<div id="disqus_thread"><p>{SAMPLE_TEXT}</p></div>',
    "appended widget": f'<div id="kx"><p>{SAMPLE_TEXT}</p></div>',
    "nested articles": f"<section><article><p>{SAMPLE_TEXT}</article><article><p>{SAMPLE_TEXT}</article></section>",
    "readers' discussion": '<section id="discussion">{comments}</section>'.format(
        **PAGE_FRAGMENTS
    ),
    "list of links": '<section id="related-work"><h2>More</h2>{menu}</section>'.format(
        **PAGE_FRAGMENTS
    ),
    "tags": PAGE_FRAGMENTS["menu"],
}


@pytest.mark.parametrize("name", [*CONTENT_CASES, *BOILERPLATE_CASES])
def test_keeps_article_content_and_removes_embedded_boilerplate(name):
    markup, blocks = CONTENT_CASES.get(name) or (BOILERPLATE_CASES[name], [])
    page = (
        "<nav>{menu}</nav><article>{h1}{body}</p>{0}</article><footer>{notice}</footer>"
    )
    assert (
        extract_article_text(page.format(markup, **PAGE_FRAGMENTS)).split("\n\n")
        == ARTICLE_BLOCKS + blocks
    )
    if name != "appended widget":
        short_page = f"<article><h1>{TITLE}</h1><p>It rained.</p>{markup}<p>{ARTICLE_BLOCKS[1]}</p></article>"
        assert extract_article_text(short_page).split("\n\n") == [
            TITLE,
            "It rained.",
            *blocks,
            ARTICLE_BLOCKS[1],
        ]


def test_keeps_sections_with_ambiguous_ids_without_article_element():
    template = '<div class="section" id="{0}"><h2>Part</h2><p>{1}</p></div>'
    sections = "".join(
        template.format(name, SAMPLE_TEXT) for name in ("results", "discussion", "end")
    )
    page = f"<div>{PAGE_FRAGMENTS['menu']}</div><div><h1>{TITLE}</h1>{sections}</div>"
    assert extract_article_text(page).split("\n\n") == [
        TITLE,
        *["Part", SAMPLE_TEXT] * 3,
    ]


@pytest.mark.parametrize(
    "layout",
    [
        '<article class="post comments-open">{body}</article><div id="comments">{comments}</div>',
        '<div class="content-sidebar-wrap"><article>{body}</article><aside>{teaser}</aside></div>',
        '<div class="content-sidebar-wrap"><div>{body}</div><div id="sidebar">{teaser}</div>',
    ],
    ids=["article", "wrapped article", "wrapped division"],
)
def test_ignores_misleading_class_names_without_headline(layout):
    assert extract_article_text(
        layout.format(**PAGE_FRAGMENTS).replace("h2>", "h4>")
    ) == "\n\n".join(ARTICLE_BLOCKS[1:])


def test_punctuation_breaks_tie_between_equal_length_paths():
    prose = words(1, 300)
    keywords = prose.replace(".", "x").replace(",", "x")
    assert (
        extract_article_text(
            f'<div class="a">{keywords}</div><div class="b">{prose}</div>'
        )
        == prose
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\tb &amp;amp; &lt;c&gt; &#233;&#x1F600; &zz; </p>",
            "a b &amp; <c> é😀 &zz;",
        ),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a>, on<br>and on</p>",
            "unbroken link, on and on",
        ),
        ("<div>one<br> <br>two<hr>three</div>", "one\n\ntwo\n\nthree"),
        ("<p><b>open<br><p>next</b> still<p>last", "open\n\nnext still\n\nlast"),
        (
            '<p>a<script>x="</p>"</script><!-- <p>no --><span hidden>no</span>b</p>',
            "ab",
        ),
        ("<p>a<svg><title>no</title></svg>b<noscript><p>no</noscript>c", "abc"),
        ('<p>a<p style="display: none">no<p>b', "a\n\nb"),
        ("<p>a<![if x]>b &#" + "9" * 5000 + ";</p>", "ab �"),
        ("just text", "just text"),
        ("<nav>Home</nav><footer>Imprint</footer>", ""),
        ("", ""),
    ],
    ids=range(11),
)
def test_converts_markup_to_plain_text_blocks(html, text):
    assert extract_article_text(html) == text


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_article_text("<div><i>" * 5000 + "Deep.") == "Deep."
    assert extract_article_text("<p><b>Word." * 20_000) == "\n\n".join(
        ["Word."] * 20_000
    )


_TAGS = (
    "p div li td tr h1 a b article main form script title noscript header br".split()
)
_TAG_SOUP_TOKENS = [f"<{prefix}{tag}>" for tag in _TAGS for prefix in ("", "/")]
_TAG_SOUP_TOKENS += ["Text. ", "<", "&", "<!", "<p hidden>"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(_TAG_SOUP_TOKENS), max_size=30))
def test_tag_soup_yields_whitespace_normalized_blocks(tokens):
    for block in extract_article_text("".join(tokens)).split("\n\n"):
        assert block == " ".join(block.split())


def test_preserves_all_rows_and_other_columns(spark):
    rows = [(1, "<p>Hello.</p>", "old")] * 2 + [(None, None, None), (2, "", "")]
    schema = "page_id long, html string, text string"
    pages = with_conflicting_columns(spark.createDataFrame(rows, schema))
    extracted = extract_main_text(pages)
    assert [(r.page_id, r.text, r.row) for r in extracted.collect()] == [
        (1, "Hello.", "row"),
        (1, "Hello.", "row"),
        (None, "", "row"),
        (2, "", "row"),
    ]
    assert "Exchange" not in get_physical_plan(extracted)
    assert extract_main_text(pages.limit(0)).collect() == []
