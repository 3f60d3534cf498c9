"""Tests for HTML main text extraction. All pages defined here, including ads and reader comments, are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tastegrid.llm import queries
from tastegrid.llm.html_text import extract_main_text, parse_main_text
from tests.llm.support import given, generate_text, add_conflicting_columns
from tests.support import assert_same_rows, create_df, get_test_data_dir

A, B, C, NOISE = (
    ", ".join(generate_text(10 * seed + part, 12) for part in range(5)) + "."
    for seed in range(4)
)
LINKS_HTML = (
    "<ul>"
    + '<li><a href="/x">Another story that is worth reading, they say</a>' * 8
    + "</ul>"
)
BOILERPLATE_HTML = f"""
    <header><h1>Site</h1><p>{NOISE}</p></header><nav>{LINKS_HTML}</nav><aside><p>{NOISE}</p></aside>
    <div class="cookie-notice"><p>{NOISE}</p></div><div id="topAd">{NOISE}</div><div role="dialog">{NOISE}</div>
    <form><p>{NOISE}</p><input><button>Send</button></form><footer><p>{NOISE}</p></footer>
    <script>write("<p>{NOISE}</p>")</script><style>p {{}}</style><!-- <p>{NOISE}</p> -->
    <section id="comments">{f'<article><p>{NOISE}</p><p>{NOISE}</p></article>' * 9}</section>
"""
COMMENTS_HTML = (
    f"<div class='c'>{f'<div class=r><b>reader</b><p>{NOISE}</p></div>' * 4}</div>"
)

LAYOUTS = {
    "semantic": f"{BOILERPLATE_HTML}<main><article><h1>T</h1><p>{A}</p><p>{B}</p><p>{C}</p></article></main>{BOILERPLATE_HTML}",
    "furniture inside": f"<div><h1>T</h1><p>{A}</p>{BOILERPLATE_HTML}<p>{B}</p><div>{LINKS_HTML}</div><p>{C}</p></div>",
    "no names": f"<div>{LINKS_HTML}</div><div><div><h1>T</h1><p>{A}<p>{B}<p>{C}</div>{COMMENTS_HTML}</div><div>© Site</div>",
    "siblings": f"<div><h1>T</h1><div class=x><p>{A}<p>{B}</div><div>{LINKS_HTML}</div><div class=x><p>{C}</div></div>",
    "sections": f"<article><header><h1>T</h1></header><section><p>{A}<p>{B}</section><ul><li>{C}</ul></article>",
    "byline": f"<article><header><h1>T</h1><p>By someone, today</p></header><div><p>{A}<p>{B}<p>{C}</div></article>",
    "named wrapper": f"<div id=content><div><h2>T</h2><p>{A}<p>{B}<p>{C}</div>{COMMENTS_HTML}</div>",
    "title apart": f"<div><h1>T</h1><div class=by>Someone</div><div class=text><p>{A}<p>{B}<p>{C}</div></div>",
    "wrapped title": f"<div class=entry-header><h1>T</h1>Someone</div><div class=entry-body><p>{A}<p>{B}<p>{C}</div>",
    "list between": f"<h1>T</h1><div class=text><p>{A}</div><ul><li>{B}</ul>{LINKS_HTML}<div class=text><p>{C}</div>",
    "all in a form": f"<form><div class=sidebar-left>{LINKS_HTML}<div><h2>T</h2><p>{A}<p>{B}<p>{C}</div></div></form>",
    "site title": f"<div><h1>Site</h1></div><div><h1>T</h1><p>{A}<p>{B}<p>{C}</div>",
    "listed remarks": f"<div><h1>T</h1><p>{A}<p>{B}<p>{C}</div><div class=y><ol>{f'<li><p>{NOISE}' * 9}</ol></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td><h1>T</h1>{A}<br><br>{B}<br>{C}<tr><td>Legal</table>",
    "divs as paragraphs": f"<div>{LINKS_HTML}</div><div><h1>T</h1><div>{A}</div><div>{B}</div><div>{C}</div></div>",
    "wrapped in a form": f"<form><div class='has-sidebar'><h1>T</h1><p>{A}<p>{B}<p>{C}</div></form>",
    "bare": f"<title>Site</title>T {A}\n{B}\t{C}",
    "broken": f"<nav><a href=x>Home</nav></span><article><h1>T</h1><p><b>{A}<p>{B}</b></div><![if x]><p>{C}",
    "deep": "<div>" * 5000 + f"<h1>T</h1><p>{A}<p>{B}<p>{C}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert parse_main_text(LAYOUTS[layout]) == f"T {A} {B} {C}"


def test_handles_entities_whitespace_and_inline_markup():
    page = """<p title="a>b"> Caf&eacute;\n &amp;lt; t<i>e</i>a&#x21;<br>x <span class=ad><span>no</span>no</span>y
        <span hidden>no</span><a href=z>link</a> 1 < 2</p><p>Ok"""
    assert parse_main_text(page) == "Café &lt; tea! x y link 1 < 2 Ok"


def test_penalizes_link_density_and_breaks_ties_by_document_order():
    assert parse_main_text(f"<div><p><a href=x>{B}{C}</a></div><div><p>{A}</div>") == A
    assert (
        parse_main_text("<article><p>One</article><article><p>Two</article>") == "One"
    )


def test_prefers_short_article_element_over_generic_div():
    assert (
        parse_main_text(f"<div>{NOISE}</div><article><h1>T</h1><p>Yes.</article>")
        == "T Yes."
    )


@pytest.mark.parametrize(
    "opening", ["<a ", "<!-- <p>", "<script> ", "<![", "<p title='' "]
)
def test_unterminated_markup_truncates_page_in_linear_time(opening):
    assert parse_main_text("<p>Before." + opening * 200_000) == "Before."


def test_boilerplate_only_page_returns_empty_text():
    assert parse_main_text(BOILERPLATE_HTML) == ""


TAGS = [
    "p",
    "div",
    "li",
    "td",
    "h1",
    "nav",
    "header",
    "article",
    "form",
    "a href",
    "b hidden",
    "b",
]


@settings(max_examples=400, deadline=None, database=None)
@for_all(
    st.lists(
        st.sampled_from(
            [
                *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
                *'<>&" xyz',
                "<!",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    text = parse_main_text("".join(parts))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "u", "<p>😀é"),
        (1, "u", "<p>😀é"),
        (None, None, None),
        (2, "v", ""),
        (3, "w", f"<p>{A}" * 3000),
    ]
    expected_texts = ["😀é", "😀é", "", "", " ".join([A] * 3000)]
    pages = add_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    ).withColumn("text", lit(1))
    assert_same_rows(
        extract_main_text(pages),
        [(*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)],
    )
    assert not extract_main_text(pages.limit(0)).collect()


def test_query_extracts_article_from_each_sample_page(spark):
    def extract_article(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    rows = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in given("pages", "sf0.1").to_pylist()
    ]
    assert_same_rows(
        queries.extract_pages(spark, get_test_data_dir("sf0.1")),
        [(*row, len(row[2])) for row in rows],
    )
