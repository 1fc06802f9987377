"""Tests for article extraction from HTML with and without semantic markup. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lodgewatch.llm.html_text import extract_article, main_text, find_dense_spans
from lodgewatch.llm.jobs import page_main_texts
from lodgewatch.sources.tables import read_table
from tests.llm.corpus import make_documents_df, generate_text

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
CHATTER = generate_text(3, 25)
BODY = f"<h1>The title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"The title {FIRST} Yes. {SECOND} End."
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/a'>About us</a></li></ul>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><aside>{CHATTER}</aside>",
    "named": f"<div id=cookieNotice>{CHATTER}</div><div class=text>{BODY}</div><div class=comments>{FIRST * 9}</div>",
    "unnamed": f"<div>{MENU}</div><div>Buy now</div><div>{BODY}</div><div>{CHATTER}</div>",
    "obscure names": f"<div class=x1><p>{CHATTER}</p></div><div class=x2>{BODY}</div><div class=x3><p>Bye</p></div>",
    "in a form": f"<form><div class='page has-sidebar'>{BODY}</div><form><label>Mail</label></form></form>",
    "misleading wrapper": f"<div class='content-sidebar-wrap'><div>{BODY}</div><div class=sidebar>Hi</div></div>",
    "comments as articles": f"<article>{BODY}</article><section id=comments><article>{CHATTER}</article></section>",
    "teaser as article": f"<div>{BODY}</div><article><h2>More</h2>{CHATTER}</article>",
    "advert inside": "<div>"
    + BODY.replace("<p>End.", f"<div class=ad><p>{CHATTER}</p></div><p>End.")
    + "</div>",
    "wrapped paragraphs": BODY.replace("<p>", "<div class=block><p>").replace(
        "</p>", "</p></div>"
    ),
    "own header": "<article><header>"
    + BODY.replace("</h1>", "</h1><p>By me</p></header>")
    + "</article>",
    "named header": "<div><div class=post-header>"
    + BODY.replace("</h1>", "</h1>Monday</div>")
    + "</div>",
    "misleading article": f"<article class=comments-open>{BODY}</article><div class=replies>{FIRST * 9}</div>",
    "indented": "<main>"
    + BODY.replace("><", ">\n\n\n\n\n    <")
    + "</main><footer>Bye</footer>",
    "unclosed": f"<nav><ul><li><a href=/>Home<li><a href=/a>About</nav><div>{BODY.replace('</p>', '')}",
    "layout table": f"<table><tr><td class=l><p>{CHATTER}</p></td><td>{BODY}</td></tr></table>",
    "links inside": f"<article>{BODY}<p><a href=/s>Tell a friend</a> | <a href=/p>Print this page</a></p></article>",
    "hidden": f"<div>{BODY}<p hidden>No</p><p style='display: none'>No</p></div>",
    "headed comments": f"<article>{BODY}<section><h2>Comments</h2><h3>Ann</h3><p>{CHATTER}</p></section></article>",
    "counted comments": f"<div class=x1>{BODY}</div><div class=x2><h3>12 Comments</h3><p>{FIRST * 9}</p></div>",
    "teasers inside": f"<article>{BODY.replace('<p>End.', '<div><h2>Related posts</h2>Other</div><p>End.')}</article>",
    "nested comments": f"<article>{BODY}<section><article>{CHATTER}</article></section></article>",
    "nested text": "<article>"
    + BODY.replace("</h1>", "</h1><article>")
    + "</article></article>",
    "comment as microdata": f"<article>{BODY}<div itemprop=comment>{CHATTER}</div></article>",
    "labelled advert": f"<article aria-label='A search for words'>{BODY}<p aria-label=Advertisement>Buy</p></article>",
    "embedded services": f"<article>{BODY}<ins class=adsbygoogle>Buy</ins><div id=disqus_thread>Hi</div></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    head = '<!DOCTYPE html><head><title>Tab</title><style>p{}</style><script>a="</p><p>x";</script></head><!-- <p>c -->'
    assert extract_article(f"{head}<body>{LAYOUTS[layout]}</body>") == ARTICLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;\n\t &lt;i&gt;</p>", "a &lt; b é <i>"),
        (
            "<p>un<b>bro</b>ken<br>line, <a href='x>y'>a link</a> in it</p>",
            "unbroken line, a link in it",
        ),
        (
            "<div class=ad>Buy more of this today</div><article><p>No.</p></article>",
            "No.",
        ),
        ("<div class=ad>Buy</div><article><h1></h1></article><footer>Bye</footer>", ""),
        ("1 < 2 and no markup", "1 < 2 and no markup"),
        ("<p>kept</p><script>never closed <p>x", "kept"),
    ],
)
def test_decodes_and_normalizes_text(page, text):
    assert extract_article(page) == text


@pytest.mark.parametrize(
    ("block", "text"),
    [
        ("<pre>x = 1 <span class=hljs-comment># one</span></pre>", "x = 1 # one"),
        ("<h2 id=related-work>Related work</h2>", "Related work"),
        ("<h2>Comments on the draft</h2>", "Comments on the draft"),
        ("<h2>Leave a reply</h2><p>Your name</p><h2>Part two</h2>", "Part two"),
        (
            "<p>See <a href=/r>the full report of the council</a>.</p>",
            "See the full report of the council.",
        ),
        (
            "<table><tr class=header><th>Year<th>Cost<tr><td>2020<td>5</table>",
            "Year Cost 2020 5",
        ),
    ],
)
def test_keeps_content_that_resembles_boilerplate(block, text):
    assert (
        extract_article(f"<article><p>{FIRST}</p>{block}<p>{SECOND}</p></article>")
        == f"{FIRST} {text} {SECOND}"
    )


def test_excludes_long_comment_thread_with_unclosed_tags():
    thread = "<div><p>Me too" * 20_000
    assert (
        extract_article(
            f"<article>{BODY}<section><h2>Comments</h2>{thread}</section></article>"
        )
        == ARTICLE
    )


def test_keeps_lead_paragraph():
    page = f"<div class=lead><p>{CHATTER}</p></div><div class=x1><div><p>{FIRST}</p></div></div>"
    assert extract_article(page) == f"{CHATTER} {FIRST}"


LONG_TEXT = generate_text(4, 180)
ARTICLE_INTRO = f"<div class=top><h1>The title</h1><p>{FIRST}</p></div>"
FIGURE = "<div class=photo><div class=caption>A view</div></div>"
SPLIT_ARTICLES = {
    "longer sibling": f"{ARTICLE_INTRO}<div class=text><p>{LONG_TEXT}</p></div>",
    "shorter siblings": f"{ARTICLE_INTRO}<div class=x1><p>{SECOND}</p></div><section><p>{CHATTER}</p></section>",
    "short opening": f"<div class=top><h1>The title</h1><p>{CHATTER}</p></div><div class=text><p>{LONG_TEXT}</p></div>",
    "bare siblings": f"{ARTICLE_INTRO}<div>{LONG_TEXT}</div><div class=more>{CHATTER}</div>",
    "heading apart": f"{ARTICLE_INTRO}<div class=x1><h2>Part two</h2></div><div class=x2><p>{SECOND}</p></div>",
    "byline only": f"<div class=top><h1>The title</h1><p>By me</p></div><div class=text><p>{LONG_TEXT}</p></div>",
    "short lines": f"{ARTICLE_INTRO}<div class=x1><ul>{'<li>Two eggs</li>' * 12}</ul></div>",
    "two titles": f"{ARTICLE_INTRO}<div class=text><h1>Part two</h1><p>{LONG_TEXT}</p></div>",
    "marked sibling": f"{ARTICLE_INTRO}<div itemprop=articleBody><p>{LONG_TEXT}</p></div>",
    "nested figure": f"<div><h1>The title</h1><p>{FIRST}</p>{FIGURE}<p>{SECOND}</p></div>",
    "figures at the end": f"<div><h1>The title</h1><p>{FIRST}</p>{FIGURE}<p>End.</p>{FIGURE}</div>",
    "no title": f"<div class=x1><p>{CHATTER}</p></div><div class=x2><p>{LONG_TEXT}</p></div><div><p>{SECOND}</p></div>",
    "no title and figures": f"<div><p>Look.</p>{FIGURE}<p>{LONG_TEXT}</p>{FIGURE}<p>{SECOND}</p></div>",
}


@pytest.mark.parametrize("layout", SPLIT_ARTICLES)
def test_extracts_all_parts_of_split_article(layout):
    page = f"<body><div>{MENU}</div>{SPLIT_ARTICLES[layout]}<div class=sidebar><p>{CHATTER}</p></div></body>"
    assert extract_article(page) == " ".join(
        re.sub("<[^>]*>", " ", SPLIT_ARTICLES[layout]).split()
    )


def test_excludes_link_lists_and_teasers_between_article_parts():
    links = (
        "<div class=x1><h2>Most read</h2><ul>"
        + "<li><a href=/o>Another story</a> on Monday" * 6
        + "</ul></div>"
    )
    page = f"{ARTICLE_INTRO}{links}<article><p>{CHATTER}</p></article><div class=text><p>{LONG_TEXT}</p></div>{links}"
    assert extract_article(page) == f"The title {FIRST} {LONG_TEXT}"


def test_dense_span_extends_from_start_of_density_rise_to_drop():
    lengths = [9, 0, 0, 0, 5, 0, 90, 0, 0, 4, 0, 0, 0, 30, 0, 0, 0, 50, 50]
    assert find_dense_spans(lengths, window_lines=3, surge_chars=80) == [
        slice(4, 10),
        slice(17, 19),
    ]


@given(
    st.lists(
        st.sampled_from(
            "<div> </div> <p> </p> <h1> <header> <article> </article> <a < > ' x <!--".split()
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert "  " not in extract_article(" ".join(fragments))


def test_main_text_handles_edge_case_rows(spark):
    long_page = "<div>" * 5000 + f"<p>{FIRST}</p>" * 8000
    rows = [
        (1, None),
        (2, ""),
        (3, BODY),
        (3, BODY),
        (None, "<p>x</p>"),
        (4, long_page),
    ]
    pages = make_documents_df(spark, rows, "page_id bigint, html string").withColumn(
        "text", main_text("html")
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, ARTICLE),
        (3, ARTICLE),
        (None, "x"),
        (4, " ".join([FIRST] * 8000)),
    ]
    assert sorted(
        map(tuple, pages.select("page_id", "text").collect()), key=str
    ) == sorted(expected, key=str)
    assert make_documents_df(spark, []).select(main_text("text")).collect() == []


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def get_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row.page_id: get_article_text(row.html)
        for row in read_table(spark, sample_dir, "pages").collect()
    }
    rows = page_main_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
