"""The pages here are made up for the tests."""

import re
import time
from html import unescape

import pytest

from cardlake.llm.main_text import main_text, main_text_report, main_texts

LONG = "This is a long sentence of the article that goes on for a while, as sentences do."


@pytest.mark.parametrize("html,text", [
    ("", ""),
    ("plain text  only", "plain text only"),
    (f"<p>{LONG}</p><p>Short.</p>", f"{LONG} Short."),
    (f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{LONG}<p>Wo<b>rd</b> &amp; &eacute;&#33;<br>end"
     "</article><footer>&copy; x</footer>", f"Title {LONG} Word & é! end"),
    (f"<body><div class='side-bar menu'><a>One</a></div><main><div>{LONG}</div><div id=comments><article><p>{LONG}"
     f"</p></article></div></main><aside>{LONG}</aside></body>", LONG),
    (f"<script>var a='<p>x</p>';</script><style>p{{}}</style><p>{LONG}</p><!-- <p>no</p> -->"
     f"<form><p>{LONG}</p><button>Send</button></form><div class='cookie-notice'>{LONG}</div>", LONG),
    (f"<ul><li><a href=1>One</a><li><a href=2>Two</a><li><a href=3>Three</a><li><a href=4>Four</a>"
     f"<li><a href=5>Five</a><li><a href=6>Six</a></ul><p>{LONG}</p><p>{LONG}</p>", f"{LONG} {LONG}"),
    (f"<article><p>{LONG}</p><p>cut &am", f"{LONG} cut &am"),
    (f"<article><p>{LONG}</p><p>cut<a hre", f"{LONG} cut"),
    ("<nav><a>Home</a></nav><footer>x</footer>", ""),
    (f"<html><head><meta charset=utf-8><title>Site</title><body><p>{LONG}</p></body></html>", LONG),
    (f"<head><title>Site</title><article><p>{LONG}</p></article>", LONG),
    (f"<head><title>Site</title>{LONG}", LONG),
    (f"<p>Site</p><article class='post category-social'><h1>Title</h1><p>{LONG}</p></article>", f"Title {LONG}"),
    (f"<div class='content no-sidebar'><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><div class=share>Share</div></div>"
     f"<div class=sidebar><p>{LONG}</p></div>", f"Title {LONG} {LONG}"),
    (f"<div class='page no-sidebar'><article><p>{LONG}</p><div id=comments><p>{LONG}</p><p>{LONG}</p></div></article>"
     f"<div class=related><p>{LONG}</p></div></div>", LONG),
    (f"<nav><ul><li><a>Home</a></ul><article><h1>Title</h1><p>{LONG}</p></article>", f"Title {LONG}"),
    (f"<article><p>{LONG}</p><aside><a>More</a><p>{LONG}</p><p>{LONG}</p></article><footer>x</footer>", f"{LONG} {LONG} {LONG}"),
    (f"<nav><a>Home</a><a>News</a></nav><div><p>{LONG}</p></div><div class=sidebar><p>{LONG * 3}</p></div>", LONG),
    (f"<div class=widget><p>{LONG}</p></div>", LONG),
])
def test_pages(html, text):
    assert main_text(html) == text


def test_clusters_bound_pages_without_an_article(monkeypatch):
    """Short lines far from the content go, also without telling markup."""
    page = "<p>Ok</p>" * 6 + f"<h1>Title</h1><p>{LONG}</p><p>Yes.</p><p>{LONG}</p>" + "<p>Ok</p>" * 6
    found = main_text(page)
    assert f"Title {LONG} Yes. {LONG}" in found and found.count("Ok") <= 4
    monkeypatch.setattr("cardlake.llm.main_text._clusters", lambda lengths, linked, tags, kept: kept)
    assert main_text(page).count("Ok") == 12


def test_stray_end_tags_take_linear_time():
    started = time.process_time()
    assert main_text("<div>" * 2000 + "</span>" * 100_000 + LONG) == LONG
    assert time.process_time() - started < 10


def test_all_pages_are_kept(spark, sf0001, odd_dir):
    pages = spark.createDataFrame([(1, None, None), (1, "u", f"<p>{LONG * 2000}</p>"), (None, "u", "")],
                                  "page_id long, url string, html string")
    assert sorted(len(r.text) for r in main_texts(pages).collect()) == [0, 0, len(LONG) * 2000]
    for folder in (sf0001, odd_dir):
        rows = main_text_report(spark, folder).collect()
        assert len(rows) == spark.read.parquet(f"{folder}/pages.parquet").count()
        assert all(r.n_chars == len(r.text) for r in rows)


def test_generated_pages_give_their_article(spark, sf001):
    """In the sample pages the article element holds exactly the main text."""
    html = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for r in main_text_report(spark, sf001).collect():
        article = html[r.page_id].split("<article>")[1].split("</article>")[0]
        # Only paragraphs, headings, line breaks and bold text occur there.
        blocks = re.split(r"<(?!/?b>)[^>]*>", article)
        plain = [" ".join(unescape(re.sub("</?b>", "", block)).split()) for block in blocks]
        assert r.text == " ".join(filter(None, plain)) and r.text
