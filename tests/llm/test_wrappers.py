"""Page texts: no text lost, furniture left out, wrappers that decide, and time in step with length.  All pages are made up."""

from __future__ import annotations

import re
import time

import pytest

from ridelake.llm import wrappers


def texts(sources):
    wrapper = wrappers.infer_wrapper(sources)
    return [wrappers.main_text(s, wrapper, re.compile(wrapper.pattern)) for s in sources]


def plain(source):
    return wrappers.main_text(source, None, None)


@pytest.mark.parametrize("pages", range(1, 9))
def test_recurring_headings_stay_however_many_pages_there_are(pages):
    page = "<body><h2>Summary</h2><p>own {0} text</p><div>Method</div><p>more {0}</p></body>"
    assert texts([page.format(n) for n in range(pages)]) == [f"Summary\n\nown {n} text\n\nMethod\n\nmore {n}" for n in range(pages)]


@pytest.mark.parametrize("pages", range(2, 7))
def test_the_wrapper_leaves_out_what_no_name_marks(pages):
    page = "<body><div>Home of maps</div><div><p>{}</p></div><div>All rights reserved</div></body>"
    own = [f"a text of page {n} that is longer than all around it" for n in range(pages)]
    assert texts([page.format(t) for t in own]) == own
    assert plain(page.format(own[0])) == f"Home of maps\n\n{own[0]}\n\nAll rights reserved"


@pytest.mark.parametrize("source, text", [
    ("<p title=it's>Hello</p><p>it's fine</p>", "Hello\n\nit's fine"),
    ("<p title = \"a > b\">One</p><p data-x='>'>Two</p><p x=\"open>Three</p>", "One\n\nTwo\n\nThree"),
    ("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold</p>", "Let x=2 hold"),
    ("<p>One</p>two < three", "One\n\ntwo < three"),
    ("<head><meta charset=utf-8>No tag follows", "No tag follows"),
    ("", ""), (None, ""), ("<", "<"), ("<!-- open", ""),
])
def test_odd_markup_loses_no_text(source, text):
    assert plain(source) == text


@pytest.mark.parametrize("name", ["comments-section", "comment-thread", "cookie-banner", "nav-menu", "left-sidebar", "related-posts", "ad-container"])
def test_furniture_named_in_part_goes_even_inside_an_article(name):
    page = f"<article><p>own {{0}}</p><div class='{name}'>Nice {{0}}</div></article>"
    assert texts([page.format(n) for n in range(8)]) == [f"own {n}" for n in range(8)]


@pytest.mark.parametrize("name", ["content no-sidebar", "comments-open", "with-menu", "entry-content", "broad"])
def test_layout_names_keep_the_text(name):
    assert plain(f"<div class='{name}'>Text</div>") == "Text"


@pytest.mark.parametrize("piece", ["<p ", "<div>", "<div></section>", "<b>", "<span class=ad>", "<a x='", "<![CDATA[", "<!--", "</p>", "<script>"])
def test_half_a_megabyte_of_faulty_markup_is_read_in_time(piece):
    start = time.process_time()
    wrappers.read_page(piece * (500_000 // len(piece)))
    # About a second on an idle machine; time that grows with the square of the length takes minutes.
    assert time.process_time() - start < 10


def test_no_pages(spark):
    assert wrappers.extract_text(spark.createDataFrame([], "page_id long, url string, html string, text string")).count() == 0
