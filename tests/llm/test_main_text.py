"""Tests that main text extraction returns the full article without boilerplate across layouts."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skiprank.llm import queries
from skiprank.llm.main_text import extract_main_text, with_main_text
from tests.support import make_df, collect_sorted_tuples

# All pages are synthetic.
FIRST_PARAGRAPH = "The river rose overnight, flooding cellars, fields and the old mill, before it fell again."
SECOND_PARAGRAPH = "Engineers, who had warned of it for years, now want a higher dam, and they want it soon."
NOISE = (
    "Unrelated words, with commas, commas and more commas, that run on, and on, and on. "
    * 3
)
LINKS = "".join(f'<li><a href="/{n}">Another story, number {n}</a>' for n in range(9))
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</p>"
COMMENT_HTML = f'<div><b>guest</b> wrote:<p>{NOISE}</p><a href="#r">Reply</a></div>'
TAGS = "p li td tr div a article main h1 nav script svg br hr form pre ul table title b".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
HTML_FRAGMENTS += [
    "<p hidden>",
    "<div class>",
    "<![x",
    "<!--",
    "<?",
    "<",
    "&#xD800;",
    "\0",
    " text, here ",
]

LAYOUTS = {
    "semantic": f"""<head><title>x</title><script>var a = "<p>{NOISE}</p>";</script><body>
        <header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE_HTML}</article>
        <aside><p>{NOISE}</p></aside></main><footer>{NOISE}</footer>""",
    "named": f"""<div class="page has-sidebar"><div id="cookieNotice">{NOISE}</div>
        <div class="post tag-ads">{ARTICLE_HTML}</div><div class="right_sidebar"><p>{NOISE}</div>
        <section id="comments"><article><p>{NOISE}<p>{NOISE}</article></section></div>""",
    "nameless": f"<div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "interrupted": f"""<article><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</p><div class="ad">{NOISE}</div></div>
        <form><p>{NOISE}</p><button>Send</button></form><p hidden>{NOISE}<p>{SECOND_PARAGRAPH}</p>
        <span class="share">Share</span><!-- <p>{NOISE} --><ul>{LINKS}</ul></article>""",
    "siblings": f"""<div><h1>Flood</h1><div><div><p>{FIRST_PARAGRAPH}</p></div></div><div><ul>{LINKS}</ul></div>
        <div><p>{SECOND_PARAGRAPH}</p></div></div>""",
    "wrapped": f'<form><div class="sidebar-layout"><div>{ARTICLE_HTML}</div><ul>{LINKS}</ul></div></form>',
    "unclosed": f"</b></div><![oops]><article><h1>Flood</h1><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}",
    "bare": f"Flood<br>{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}",
    "deep": "<div>" * 5000 + ARTICLE_HTML,
    "own header": f"<article><header><h1>Flood</h1><p>Monday</header><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>",
    "named header": f"""<div><div class="entry-header"><h1>Flood</h1></div>
        <div class="entry-content"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></div>""",
    "compound names": f"""<div>{ARTICLE_HTML}</div><ol class="commentlist"><li><p>{NOISE}</ol>
        <div id="leftsidebar"><p>{NOISE}</div><div class="cookiebar">{NOISE}</div>""",
    "nameless comments": f"<div>{ARTICLE_HTML}</div><div><h3>3 Comments</h3>{COMMENT_HTML * 3}</div>",
    "inner comments": f"<article>{ARTICLE_HTML}<section><h2>Comments</h2>{COMMENT_HTML * 2}</section></article>",
    "state in a class": f"""<article class="comments-open"><h2>Flood</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>
        <div id="comments">{COMMENT_HTML * 2}</div>""",
    "outweighed wrapper": f"""<div class="content-sidebar-wrap"><article>{ARTICLE_HTML}</article>
        <div class="sidebar">{NOISE}</div></div><div id="comments">{COMMENT_HTML * 3}</div>""",
    "page in a form": f"""<form><div class="menu"><ul>{LINKS}</ul></div>
        <div class="content"><h2>Flood</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></form>""",
    "teaser": f"""<main><article>{ARTICLE_HTML}</article>
        <article><h2><a href="/x">Other story</a></h2><p>{NOISE[:80]}</article></main>""",
    "open anchor": f'<div><a name="top">{ARTICLE_HTML}</div><div>Imprint</div>',
    "open links": f'<a href="/">Home<a href="/news">News<article>{ARTICLE_HTML}</article>',
    "labelled": f"""<div>{ARTICLE_HTML}</div><div aria-label="Advertisement"><p>{NOISE}</div>
        <div role="alertdialog">{NOISE}</div>""",
    "heading with a slug": f'<article><h1 id="flood-alert">Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>',
    "blog widget": f"""<div class="widget Blog"><h3>Flood</h3><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>
        <div class="sidebar"><div class="widget Text">{NOISE}</div></div><div>Imprint</div>""",
    "page builder": f"""<article><h1>Flood</h1>
        <div class="elementor-widget-container"><p>{FIRST_PARAGRAPH}</div>
        <div class="share-this">Tell your friends about it.</div>
        <div class="elementor-widget-container"><p>{SECOND_PARAGRAPH}</div></article>""",
    "free of adverts": f"""<article><h1>Flood</h1>
        <div class="article-body ad-free"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></article>""",
    "topics as ids": f"""<div><h1>Flood</h1><section id="social-impact"><p>{FIRST_PARAGRAPH}</section>
        <section id="related-work"><p>{SECOND_PARAGRAPH}</section></div>""",
    "hinted box": f'<div>{ARTICLE_HTML}</div><div class="related-things"><p>{NOISE}<p>{NOISE}</div>',
    "misnamed wrapper": f'<div class="sidebar-right"><h2>Flood</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>Imprint',
    "lead in the header": f"""<article><header><h2>Flood</h2><p>By A. Writer<p>{FIRST_PARAGRAPH}
        <div class="share"><p>{NOISE}</div></header><p>{SECOND_PARAGRAPH}</article>""",
    "discussion": f"<div>{ARTICLE_HTML}</div><div><h3>Discussion</h3>{COMMENT_HTML * 3}</div>",
    "inner discussion": f"<article>{ARTICLE_HTML}<h2>Your views</h2>{COMMENT_HTML * 2}</article>",
    "signed remarks": f"""<div>{ARTICLE_HTML}</div><div><h3>Discussion</h3>
        <ul><li><b>ann</b> {NOISE}<li><p>bob, 3 May<p>{NOISE}</ul></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert (
        extract_main_text(LAYOUTS[layout])
        == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_keeps_article_section_titled_comments():
    html = f"<article><h1>Syntax</h1><p>{FIRST_PARAGRAPH}<h2>Comments</h2><p>{SECOND_PARAGRAPH}</article>"
    assert (
        extract_main_text(html)
        == f"Syntax {FIRST_PARAGRAPH} Comments {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            '<p>See <a class="related-link" href="/r">the report</a> too.',
            "See the report too.",
        ),
        ('<p>It fell. <span class="ad">Buy boats</span> It rose.', "It fell. It rose."),
        ('<table><tr class="header"><th>Year<tr><td>1990</table>', "Year 1990"),
        (
            f'<div id="cookie-dough"><h2>Cookie dough</h2><p>{FIRST_PARAGRAPH}</div>',
            f"Cookie dough {FIRST_PARAGRAPH}",
        ),
        (
            f"<div><p>Step 1<p>{FIRST_PARAGRAPH}</div><div><p>Step 2<p>{SECOND_PARAGRAPH}</div>",
            f"Step 1 {FIRST_PARAGRAPH} Step 2 {SECOND_PARAGRAPH}",
        ),
        (
            f"<h2>Why</h2><ul><li><b>Rain</b> {FIRST_PARAGRAPH}<li><b>Dam</b> {SECOND_PARAGRAPH}",
            f"Why Rain {FIRST_PARAGRAPH} Dam {SECOND_PARAGRAPH}",
        ),
    ],
    ids=["link", "advert", "table", "slug", "steps", "list"],
)
def test_element_content_overrides_name_and_structure_heuristics(html, text):
    assert (
        extract_main_text(f"<article>{ARTICLE_HTML}{html}</article>")
        == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {text}"
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_main_text(
            f'<div id="cookie-notice"><h2>Cookie notice</h2><p>{NOISE}</div>'
        )
        == ""
    )
    assert (
        extract_main_text(
            f'<article></article><div class="sidebar"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>'
        )
        == ""
    )


def test_query_returns_article_text_for_each_sample_page(spark, tables):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.S)[1]
        spaced_html = re.sub("</?(?:h1|p|br)>", " ", inner_html)
        return " ".join(unescape(re.sub("<[^>]*>", "", spaced_html)).split())

    pages = collect_sorted_tuples(
        queries.load(spark, tables, "pages"), "page_id", "html"
    )
    actual = collect_sorted_tuples(
        queries.page_articles(spark, tables), "page_id", "text"
    )
    assert actual == [(page_id, extract_article_text(page)) for page_id, page in pages]


def test_handles_entities_whitespace_inline_tags_and_short_blocks():
    html = """<article><p> a&amp;b\t&lt;p&gt;&nbsp;&#233;&#x1F600; un<i>bro</i>ken <a>link</a></p>
        <ul><li>1<li>2</ul><table><tr><td>3<td>4</table><pre>x
        <span class="comment">y</span></pre><p>3</p></article>"""
    assert extract_main_text(html) == "a&b <p> é😀 unbroken link 1 2 3 4 x y 3"


def test_handles_very_long_character_references():
    assert extract_main_text(f"<p>&#{'0' * 5000}65; &#{'9' * 5000};") == "A \ufffd"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30))
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    boilerplate = f"<header><h1>Site</h1><p>Motto</p></header><nav>{LINKS}</nav>"
    pages = [
        (1, None),
        (1, None),
        (2, ""),
        (None, boilerplate),
        (3, f"<p>{FIRST_PARAGRAPH}" * 20_000),
    ]
    pages_df = make_df(
        spark, [(*page, 0) for page in pages], "page_id long, html string, text int"
    )
    expected = [
        (None, ""),
        (1, ""),
        (1, ""),
        (2, ""),
        (3, " ".join([FIRST_PARAGRAPH] * 20_000)),
    ]
    assert (
        collect_sorted_tuples(with_main_text(pages_df), "page_id", "text") == expected
    )
    assert collect_sorted_tuples(with_main_text(pages_df.limit(0))) == []
