"""Main text of pages made up for the tests, broken ones included."""

import time

import pytest

from tapewatch.llm import html

STORY = "The harbour was quiet in the morning and the boats lay still under a grey sky."
MORE = "It took the crew of the ferry an hour to clear the ice from the deck and the rails."
ARTICLE = f"<h1>Harbour news</h1><p>{STORY}</p><p>{MORE}</p>"
TEXT = f"Harbour news\n{STORY}\n{MORE}"


@pytest.mark.parametrize("page", [
    f"<body class='has-sidebar'><div>{ARTICLE}</div></body>",
    f"<body class='single comments-open'>{ARTICLE}</body>",
    f"<div class='content with-sidebar'>{ARTICLE}</div>",
    f"<form action='/'><nav><a href=a>Home</a></nav>{ARTICLE}</form>",
    f"<div class='widget'><main>{ARTICLE}</main></div>",
    f"{ARTICLE}<div class='site-footer'>{STORY}</div><section id='comment-list'><p>{STORY}</p></section>",
    f"{ARTICLE}<form><p>By signing up to the letter you agree to the terms of the site.</p><label>Name</label></form>",
    f"<article class='post ad-free'>{ARTICLE}</article><article class='comment'><p>{STORY}</p></article>",
    f"<div title='next > last' data-x=\"<b>\">{ARTICLE}</div>",
    f"<a href=\"/x>Home</a>{ARTICLE}".replace("Home", ""),
])
def test_article_is_kept_and_the_rest_is_not(page):
    assert html.main_text(page) == TEXT


def test_open_quotes_take_linear_time():
    page = ARTICLE + "<p class=\"open>" + "<p title='a>b c</p>" * 50_000
    start = time.perf_counter()
    assert html.main_text(page).startswith(TEXT)
    assert html.main_text("a <b " * 200_000).startswith("a")
    assert time.perf_counter() - start < 5


def test_repeated_rows_stay_and_an_empty_table_gives_no_rows(spark):
    pages = spark.createDataFrame([(1, "u", ARTICLE), (1, "u", ARTICLE), (None, None, None)], "page_id int, url string, html string")
    rows = html.extract_text(pages).collect()
    assert sorted((r["page_id"] or 0, r["text"], r["n_chars"]) for r in rows) == [(0, "", 0)] + [(1, TEXT, len(TEXT))] * 2
    assert html.extract_text(pages.limit(0)).count() == 0
