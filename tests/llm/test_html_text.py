"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhall.llm import queries
from tallyhall.llm.html_text import extract_main_text, with_main_text
from tests.llm.corpus import sort_rows, generate_text, table

PAGE_SCHEMA = "page_id long, html string"
BODY = [generate_text(seed, 60) for seed in range(4)]
PARAGRAPHS_HTML = "".join(f"<p>{text}</p>" for text in BODY)
LINKS_HTML = "<ul>" + '<li><a href="/x">Another story worth reading</a>' * 30 + "</ul>"
ARTICLE_TEXT = "\n\n".join(["Title", *BODY])


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=a>{LINKS_HTML}</div><div class=b><h1>Title</h1>{PARAGRAPHS_HTML}</div><div class=c><p>Rights kept.</div>",
        f"<div><h1>Title</h1><div class=x>{PARAGRAPHS_HTML}</div><div class=y>Buy now, pay later!</div></div><p>Imprint.",
        f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header>{PARAGRAPHS_HTML}{LINKS_HTML}</article>",
        f"<main><h1>Title</h1>{PARAGRAPHS_HTML}<div id=commentList>{PARAGRAPHS_HTML * 5}</div><form><p>Sign up.</form></main>",
        f"<form><div class='page sidebar-left'><h1>Title</h1>{PARAGRAPHS_HTML}<aside>{BODY[0]}</aside></div></form>",
        f"<head><title>T</title><body><h1>Title</h2><script>'<p>'</script><p hidden>No.</p>{PARAGRAPHS_HTML}<!-- <p>x -->",
        f"<table><tr><td class=l>{LINKS_HTML}<td class=m><h1>Title</h1>{PARAGRAPHS_HTML}</table>",
        f"<main><article><h1>Title</h1>{PARAGRAPHS_HTML}</article><div class=z><article>{PARAGRAPHS_HTML}</article></div></main>",
        f"<table><tr><td>Welcome, reader!<tr><td><h1>Title</h1>{PARAGRAPHS_HTML}<td>Sale.<tr><td><p>Rights kept.</table>",
        f"<table><tr><td><h1>Title</h1><tr><td>{PARAGRAPHS_HTML}</table>",
        f"<nav>{LINKS_HTML}<article><h1>Title</h1>{PARAGRAPHS_HTML}</article>",
        f"<div class='post comments-open'><h2>Title</h2>{PARAGRAPHS_HTML}</div><div class=sidebar><p>More, later.</div>",
        f"<form><div class=menu>{LINKS_HTML}</div><div class=c><h2>Title</h2>{PARAGRAPHS_HTML}</div></form>",
        f"<div class=post><header><h1>Title</h1></header>{PARAGRAPHS_HTML}</div>",
        f"<div class=header>Site</div><div><div class=entry-header><h1>Title</h1></div>{PARAGRAPHS_HTML}</div>",
        f"<div class=post><div class=entry-header><h1>Title</h1></div><div class=entry-content>{PARAGRAPHS_HTML}</div>",
        f"<article><h1>Title</h1><section>{PARAGRAPHS_HTML}</section><section><h2>3 Comments</h2>{PARAGRAPHS_HTML}</article>",
        f"<div><h1>Title</h1>{PARAGRAPHS_HTML}</div><div><h3>Kommentare (12)</h3>{PARAGRAPHS_HTML * 3}</div>",
        f"<article><h2><a href=#top>Title</a></h2>{PARAGRAPHS_HTML}<h3><a href=/next>Next story</a></h3></article>",
        f"<div><p><a href=/>Home</a> | <a href=/news>News</a><h1>Title</h1>{PARAGRAPHS_HTML}</div>",
    ],
)
def test_extracts_article_with_or_without_semantic_markup(page):
    assert extract_main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=ad><h2>Sale</h2>{PARAGRAPHS_HTML}</div><article></article>",
        f"<div class=comments>{PARAGRAPHS_HTML}</div>",
        f"<div><h2>Comments</h2>{PARAGRAPHS_HTML}</div>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert extract_main_text(page) == ""


def test_preserves_short_blocks_and_inline_text_in_article():
    inner_html = "<p>Yes<h2>Part&nbsp;2</h2><ul><li>a &amp; b<li>c</ul><p>un<b>bro</b>ken<br>\n <a href=x>link</a> &#233;"
    expected = "\n\n".join([*BODY, "Yes", "Part 2", "a & b", "c", "unbroken link é"])
    assert (
        extract_main_text(f"<div class=x>{PARAGRAPHS_HTML}{inner_html}</div>")
        == expected
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <a> </div> <div <![x <!-- &#x110000; <svg/> text . > <td>".split()
        )
    )
)
def test_malformed_html_returns_trimmed_blocks(parts):
    text = extract_main_text("".join(parts))
    assert (
        all(block and block == " ".join(block.split()) for block in text.split("\n\n"))
        or text == ""
    )


def test_handles_edge_case_pages_and_overwrites_existing_text_column(spark):
    pages = [
        (1, None, ""),
        (2, "", ""),
        (None, "Bare text", "Bare text"),
        (3, "<nav>Home</nav><footer>Legal.</footer>", ""),
        *[(4, "<div class=a>Tie.</div><div class=b>Tie.</div>", "Tie.\n\nTie.")] * 2,
        (5, "<div>" * 20_000 + "Deep." + "</span>" * 20_000, "Deep."),
        (6, PARAGRAPHS_HTML * 2000, "\n\n".join(BODY * 2000)),
    ]
    result_df = with_main_text(
        table(spark, [page[:2] for page in pages], PAGE_SCHEMA).withColumn(
            "text", F.lit(0)
        )
    )
    assert sort_rows(result_df.collect()) == sort_rows(pages)
    assert with_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []


def test_extracts_exact_article_text_from_corpus_pages(spark, medium_dataset):
    expected = []
    for page in queries.read_table(spark, medium_dataset, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        block_words = (
            html.unescape(re.sub("<br?>", " ", block)).split() for block in blocks
        )
        text = "\n\n".join(" ".join(words) for words in block_words if words)
        expected.append((page.page_id, page.url, text, len(text)))
    assert sort_rows(queries.page_texts(spark, medium_dataset).collect()) == sort_rows(
        expected
    )
