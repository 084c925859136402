"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from jobtide.llm import queries
from jobtide.llm.main_text import extract_main_text, parse_main_text
from tests.compare import assert_rows
from tests.llm.corpus import make_df, make_text, stored


def make_paragraph(seed: int, n_sentences: int = 4) -> str:
    return " ".join(
        f"{make_text(5, seed + n)}, {make_text(7, seed - n)}."
        for n in range(n_sentences)
    )


FIRST = make_paragraph(10)
SECOND = make_paragraph(20)
ARTICLE_HTML = f"<p>{FIRST}<h2>Short</h2><ul><li>one<li>two</ul><blockquote><p>Hm</blockquote><p>{SECOND}"
EXPECTED_LINES = ["Headline", FIRST, "Short", "one", "two", "Hm", SECOND]
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f"<li><a href=/{n}>{make_text(3, n)}</a>" for n in range(9))
    + "</ul>"
)
COMMENT_PARAGRAPHS = [f"<p>{make_paragraph(seed, 2)}</p>" for seed in range(30, 36)]
SHORT_PARAGRAPHS = [f"<p>{make_paragraph(seed, 1)}</p>" for seed in range(40, 44)]
FUZZ_FRAGMENTS = '< > </ <![ <!-- <? &# &#x div p td a nav x . = " / script'.split()

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><main><article><header>
        <h1>Headline</h1></header><div>{ARTICLE_HTML}</div><footer>Filed away.</footer></article>
        <section>{"".join(f"<article>{comment}</article>" for comment in COMMENT_PARAGRAPHS)}</section></main>
        <aside>{COMMENT_PARAGRAPHS[0]}</aside><footer>{COMMENT_PARAGRAPHS[1]}</footer>""",
    "telling class names": f"""<div class="page has-sidebar"><div id=cookieBar>{COMMENT_PARAGRAPHS[0]}</div>
        <div class=post><h1>Headline</h1><div class="ad-slot">Buy, now!</div>{ARTICLE_HTML}</div>
        <div class=comments>{"".join(COMMENT_PARAGRAPHS * 3)}</div></div>""",
    "meaningless class names": f"""<div class=x1>{LINK_LIST_HTML}</div><div class=x2><div class=x3>
        <h1>Headline</h1><div class=x4>{ARTICLE_HTML}</div><div class=x5>{LINK_LIST_HTML}</div></div>
        <div class=x6>{"".join(f"<div class=x7>{comment}</div>" for comment in COMMENT_PARAGRAPHS)}</div>
        <div class=x8><h3>About</h3>{COMMENT_PARAGRAPHS[0]}</div></div><div class=x9>Ours, all of it.</div>""",
    "no class names": f"""<div>{LINK_LIST_HTML}</div><div><div><h1>Headline</h1>{ARTICLE_HTML}</div>
        <div><h3>About</h3>{COMMENT_PARAGRAPHS[0]}</div></div><div><p>Ours, all of it.</p></div>""",
    "comments under the headline": f"""<div class=x1><h1>Headline</h1><div class=x2>{ARTICLE_HTML}</div>
        <div class=x3>{"".join(f"<div class=x4><h4>Me</h4>{comment}</div>" for comment in SHORT_PARAGRAPHS)}</div></div>
        <div class=x5>{COMMENT_PARAGRAPHS[0]}</div>""",
    "nothing around the text": f"<h1>Headline</h1>{ARTICLE_HTML}<div class=x1>{COMMENT_PARAGRAPHS[0]}</div>",
    "a table inside a form": f"""<form><table><tr><td class=a>{LINK_LIST_HTML}<td class=b><h1>Headline</h1>
        {ARTICLE_HTML}<tr><td class=c>Ours, all of it.</table><button>Send</button></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    page = f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert parse_main_text(page).split("\n") == EXPECTED_LINES


def test_keeps_wrapped_headline_and_headings_with_slug_ids():
    title = "A headline of some length"
    page = f"<div class=post><div class=post-header><h1>{title}</h1></div><div class=x>{ARTICLE_HTML}"
    assert parse_main_text(f"<div class=y>{COMMENT_PARAGRAPHS[0]}</div>{page}").split(
        "\n"
    ) == [title, *EXPECTED_LINES[1:]]
    page = "<article><h2 id=related-work>Related work</h2><section id=comments>First!</section>"
    assert parse_main_text(page) == "Related work"


def test_uses_page_title_to_identify_headline():
    page = f"""<title>Big news | Site</title><div class=a><h1>Site</h1>{COMMENT_PARAGRAPHS[0]}</div>
        <div class=b><h2>Big news</h2><p>It happened, at last.</div>"""
    assert parse_main_text(page) == "Big news\nIt happened, at last."


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = """<article><P>a<b>b</b> &amp;lt; &#x1F600;\n\t c&nbsp;d<!-- <p>no</p> --><br>e
        <script>var end = "</p>";</script><span hidden>no <span>no</span> no</span>f<p> <p>g &am"""
    assert parse_main_text(page) == "ab &lt; 😀 c d\ne f\ng &am"


def test_prefers_short_article_over_longer_boilerplate():
    page = f"<div class=x>{COMMENT_PARAGRAPHS[0]}</div><article><h1>Hi</h1><p>Brief.</article>"
    assert parse_main_text(page) == "Hi\nBrief."


@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS)))
def test_malformed_html_produces_normalized_lines(fragments):
    text = parse_main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_extraction_handles_edge_cases(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<p>a, b." * 20_000
    pages = [
        None,
        "",
        f"<nav>{LINK_LIST_HTML}</nav>",
        nested_html,
        long_html,
        "<div id=a>x</div><div id=b>y</div>",
    ]
    texts = ["", "", "", "deep", "\n".join(["a, b."] * 20_000), "x\ny"]
    rows = [(n, "u", page) for n, page in enumerate(pages)] + [(None, None, "bare")] * 2
    pages_df = make_df(spark, rows, "page_id long, url string, html string").withColumn(
        "text", lit(1)
    )
    expected = [(n, "u", text, len(text)) for n, text in enumerate(texts)]
    assert_rows(extract_main_text(pages_df), expected + [(None, None, "bare", 4)] * 2)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_main_text_from_sample_pages(spark, sample_data):
    expected = []
    for page in stored(sample_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_texts(spark, sample_data), expected)
