"""Test main text extraction. The pages and their user comments are synthetic."""

import random
import time

import pytest

from leaksieve.llm.html_text import (
    FAR,
    FLAT,
    INSIDE,
    NEAR,
    OUTSIDE,
    MainTextExtractor,
    find_max_subarray,
)
from tests.llm.made_up import generate_prose

RNG = random.Random(4)
FIRST, SECOND, OTHER = (generate_prose(RNG, 40) for _ in range(3))
MENU_HTML = "<ul>" + '<li><a href="/x">Some page</a>' * 6 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}<p>End.</p>"
ARTICLE_TEXT = f"Title {FIRST} {SECOND} End."


@pytest.mark.parametrize(
    "page",
    [
        f"<title>{OTHER}</title><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{OTHER}",
        f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>{MENU_HTML}<div>All rights reserved</div></div>",
        f"<p>{OTHER}</p><main><p>{OTHER}</p><article>{ARTICLE_HTML}</article><div>{OTHER}</div></main>",
        f'<body class="sidebar"><div class="post has-comments">{ARTICLE_HTML}</div><div id="commentList"><p>{OTHER * 9}',
        f"<article>{ARTICLE_HTML}<section class='comments'><article><p>{OTHER}</p></article></section></article>",
        f"<div><p>{OTHER}</p></div><div>{ARTICLE_HTML}</div><div>"
        + f"<div><b>Kim</b><p>{OTHER}</p></div>" * 9,
        f"<div>{ARTICLE_HTML}</div><div><article><h3>Next</h3><p>A teaser of few words</p></article></div>",
        f"<article>{ARTICLE_HTML}</article><article><p>{OTHER}</p></article>",
        f"<div><h1>Title</h1><div>{FIRST}</div><div>{SECOND}<br>End.</div></div><div>{OTHER}</div>",
        f"<form><header>{OTHER}</header><main>{ARTICLE_HTML}</main></form>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><aside>{OTHER}</aside></table>",
        ARTICLE_HTML.replace(
            "</p><p>", f'</p><div class="ad-slot"><div>Buy</div> {OTHER}</div><p>'
        ),
        ARTICLE_HTML.replace(
            "</p><p>",
            f"<script>a = '</p>{OTHER}'</script><!-- <p>{OTHER} --><p hidden>x<p title='>'>",
        ),
    ],
)
def test_extracts_article_across_layouts(page):
    assert MainTextExtractor().main_text(page) == ARTICLE_TEXT


def test_decodes_html_entities_and_normalizes_whitespace():
    page = "<article><p>un<b>bro</b>ken &amp;lt; caf&eacute;&#33;\n\t 1 < 2<br>next&nbsp; <a href=x>link</a></p>"
    assert MainTextExtractor().main_text(page) == "unbroken &lt; café! 1 < 2 next link"
    assert MainTextExtractor().main_text(f"<nav>{OTHER}</nav><script>{OTHER}") == ""


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", '<a b="', "<!--", "<div>", "</i>", "<script", "&#", "9", "<p hidden "],
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    assert (
        MainTextExtractor()
        .main_text(f"<p>{FIRST} &#" + piece * 50_000)
        .startswith(FIRST)
    )
    assert time.process_time() - start_time < 5


def test_max_subarray_matches_brute_force():
    for _ in range(300):
        scores = [RNG.randint(-5, 4) for _ in range(RNG.randint(0, 12))]
        max_sum = max(sum(scores[a:b]) for a in range(13) for b in range(13))
        assert sum(scores[slice(*find_max_subarray(scores))]) == max_sum
    assert find_max_subarray([2, -3, 2]) == (0, 1)


@pytest.mark.parametrize("labelled_by", ["column", "markup"])
def test_fit_learns_boilerplate_from_labelled_pages(spark, labelled_by):
    notice = "<pre>Print</pre>"
    example = (
        (notice + ARTICLE_HTML, ARTICLE_TEXT)
        if labelled_by == "column"
        else (f"{notice}<article>{ARTICLE_HTML}</article>", None)
    )
    pages_df = spark.createDataFrame(
        [example] * 200 + [(ARTICLE_HTML, "not on the page")],
        "html string, main string",
    )
    fitted_extractor = MainTextExtractor.fit(pages_df, "main")
    assert (
        MainTextExtractor().main_text(notice + ARTICLE_HTML) == f"Print {ARTICLE_TEXT}"
    )
    assert fitted_extractor.main_text(notice + ARTICLE_HTML) == ARTICLE_TEXT
    for context in (INSIDE, OUTSIDE, NEAR, FAR, FLAT):
        assert (
            fitted_extractor.weight(context, "<p>")
            < 0
            < fitted_extractor.weight(context, "pre")
        )
