"""Tests for HTML main content extraction. All pages are synthetic."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_row_counts
from tests.llm.corpus import create_dataframe, with_conflicting_columns
from viewtide.llm.html_extraction import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from viewtide.llm.min_cut import find_min_cut_labels

PAGES_SCHEMA = "page_id long, html string"
MARKUP_FRAGMENTS = [
    *"<>/!-[]&#;?\"'= px",
    "<p>",
    "</p>",
    "<a href>",
    "<li>",
    "<script>",
    "<main>",
    "<br>",
    "<nav>",
    "<h1>",
]
LONG_SENTENCE = "The river rose through the night, and by morning the lower fields had become one wide and quiet lake."


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_finds_lowest_cost_labels(scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if label != (score > 0)
        )
        return unary_cost + sum(
            weight for src, dst, weight in edges if labels[src] != labels[dst]
        ), sum(labels)

    assert find_min_cut_labels(scores, edges) == list(
        min(product([False, True], repeat=7), key=compute_cost)
    )


def test_extracts_only_article_from_page_with_semantic_markup():
    html = f"""<!DOCTYPE html><html><head><title>{LONG_SENTENCE}</title><script>if (a<b) x = "</p>";</script></head>
        <body class="has-sidebar"><header><h1>Site</h1><nav><a href="/">Home</a></nav></header>
        <div id="cookieNotice">{LONG_SENTENCE}</div>
        <main><article><header><h1>Flood &amp; field</h1><span>by someone</span></header>
          <p>{LONG_SENTENCE}<p>Short.<div class="ad-slot">{LONG_SENTENCE}</div><ul><li>one<li>t<b>w</b>o</ul>
          <p hidden>{LONG_SENTENCE}</p><form><label>{LONG_SENTENCE}</label><button>Send</button></form>
          <p>  A <a href="/x">link</a>&#33;<br>Next&nbsp;line <!-- note --></p>
          <section class="comments"><article><p>{LONG_SENTENCE}</p></article></section></article></main>
        <aside><p>{LONG_SENTENCE}</p></aside><footer>&copy; {LONG_SENTENCE}</footer>"""
    assert extract_page_text(html).split("\n") == [
        "Flood & field",
        LONG_SENTENCE,
        "Short.",
        "one",
        "two",
        "A link! Next line",
    ]


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="content-sidebar-wrap"><article>{}</article>{}</div>',
        '<div id="page" class="menu-closed"><div class="sidebar-left"><div class="entry">{}</div>{}</div></div>',
        '<article class="post comments-open">{}{}</article>',
        '<nav><a href="/">A menu that is never closed</a><article>{}</article>{}',
    ],
)
def test_extracts_article_inside_boilerplate_like_wrapper(layout):
    article = "<h1>Flood</h1>" + f"<p>{LONG_SENTENCE}</p>" * 3
    boilerplate = f'<div class="comments"><article><p>Reply. {LONG_SENTENCE}</p></article></div><aside><p>Also. {LONG_SENTENCE}</p></aside>'
    html = f"<header><h1>Site</h1></header>{layout.format(article, boilerplate)}<footer>Legal. {LONG_SENTENCE}</footer>"
    assert extract_page_text(html).split("\n") == [
        "Flood",
        LONG_SENTENCE,
        LONG_SENTENCE,
        LONG_SENTENCE,
    ]


def test_boilerplate_only_page_yields_empty_text():
    header = f"<header><h1>Site</h1><p>{LONG_SENTENCE}</p></header>"
    comments = f'<div class="comments"><article><p>{LONG_SENTENCE} {LONG_SENTENCE}</p></article></div>'
    assert extract_page_text(header) == extract_page_text(header + comments) == ""


def test_syntax_highlighting_and_heading_anchors_are_not_boilerplate_hints():
    html = f"""<article><h2 id="related-work">Related work</h2><p>{LONG_SENTENCE}</p>
        <h2><span id="Social_life">Social life</span></h2><h3 class="share">Share this</h3>
        <pre><code>level = 3 <span class="token comment"># metres</span></code></pre></article>"""
    assert extract_page_text(html).split("\n") == [
        "Related work",
        LONG_SENTENCE,
        "Social life",
        "level = 3 # metres",
    ]


def test_adjacent_blocks_determine_label_without_markup_hints():
    links = "".join(f'<div><a href="/{i}">More stories</a></div>' for i in range(3))
    teaser = "A teaser among links that is about as long as a sentence."
    html = f"<div>{links}<div>{teaser}</div>{links}</div><div><p>{LONG_SENTENCE}</p><h2>The next morning</h2><p>{LONG_SENTENCE}</p></div>"
    assert (
        extract_page_text(html) == f"{LONG_SENTENCE}\nThe next morning\n{LONG_SENTENCE}"
    )
    assert (
        extract_page_text("<h2>The next morning</h2>"),
        extract_page_text(f"<div>{teaser}</div>"),
    ) == ("", teaser)


@pytest.mark.parametrize(
    "html, text",
    [
        ("<article><p><b>open<br><p>tags</article></div>", "open\ntags"),
        ('<article>cut off <a href="http://exa', "cut off"),
        ("<article>a<![odd]>b &am &amp", "ab &am &"),
        (
            "<form><article>wrapped<br> <br>twice</article></form><script>never closed",
            "wrapped\ntwice",
        ),
        ("<article><table><tr><td>a<td>b<tr><td>c</table>d", "a\nb\nc\nd"),
        (
            '<div class="post"><div class="post-header"><div><h1>Title</h1></div>today</div>body',
            "Title\nbody",
        ),
        pytest.param("<article>" + "<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param(
            f"<p>{LONG_SENTENCE}" * 20_000,
            "\n".join([LONG_SENTENCE] * 20_000),
            id="long",
        ),
    ],
)
def test_handles_malformed_and_large_pages(html, text):
    assert extract_page_text(html) == text


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_yields_normalized_text(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text("".join(fragments)).split("\n")
    )


def test_classifier_trained_on_semantic_markup_generalizes_to_plain_pages(spark):
    poem = "<p>short lines</p><p>make poems</p>"
    pages_df = create_dataframe(
        spark,
        enumerate([f"<article>{poem}</article><footer>{LONG_SENTENCE}</footer>"] * 300),
        PAGES_SCHEMA,
    )
    classifier = fit_block_classifier(pages_df, max_pages=200)
    assert (extract_page_text(poem), extract_page_text(poem, classifier)) == (
        "",
        "short lines\nmake poems",
    )


def test_handles_null_empty_and_duplicate_pages(spark):
    pages_df = with_conflicting_columns(
        create_dataframe(
            spark,
            [(None, None), (1, ""), (2, LONG_SENTENCE), (2, LONG_SENTENCE)],
            PAGES_SCHEMA,
        )
    )
    result_df = extract_main_text(
        pages_df.selectExpr("*", "1 AS text"), fit_block_classifier(pages_df)
    )
    assert collect_row_counts(result_df, "page_id", "text") == {
        (None, ""): 1,
        (1, ""): 1,
        (2, LONG_SENTENCE): 2,
    }


def test_empty_input_returns_default_classifier(spark):
    pages_df = create_dataframe(spark, [], PAGES_SCHEMA)
    assert (
        fit_block_classifier(pages_df) == BlockClassifier()
        and extract_main_text(pages_df).count() == 0
    )
