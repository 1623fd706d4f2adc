"""Main text of invented pages in common layouts, whole and broken."""

import time

import pytest

from tillguard.llm.main_text import extract_main_text, main_text

STORY = [
    "The river rose in the night and by the morning it had come up to the second step of the old house by the mill.",
    "Nobody in the village could say when it had last been so high, but they all had a story of a year when it was.",
    "In the end it was the baker who went down to look, and he came back with wet boots and a fish that was not his."]
BODY = "".join(f"<p>{p}</p>" for p in STORY)
ASIDE = "The shop is open on all days of the week and you can write to us if there is anything that you want to know."
MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>About us</a></li></ul>"
WHOLE = " ".join(STORY)

LAYOUTS = {
    "wrapper named after its sidebar": f"<div class='content-sidebar-wrap'><main>{BODY}</main><aside>{ASIDE}</aside></div>",
    "class that says comments are open": f"<article><div class='entry comments-open'>{BODY}</div></article>",
    "teaser articles beside the text": f"<div id=text>{BODY}</div><article><p>{ASIDE}</p></article>",
    "no article at all": f"<div class=nav>{MENU}</div><div>{BODY}</div><div class='site-footer'><p>{ASIDE}</p></div>",
    "main inside a named wrapper": f"<div class='page-banner widget'><main>{BODY}</main></div>",
    "comments as articles": f"<main>{BODY}<section id='comments'><article><p>{ASIDE}</p></article></section></main>",
    "body with a sidebar class": f"<body><div class='has-sidebar'>{BODY}</div><div class='sidebar'><p>{ASIDE}</p></div></body>",
    "hidden notice": f"<article>{BODY}<div style='display:none'><p>{ASIDE}</p></div></article>",
    "tags without an end": f"<article><p>{STORY[0]}<p>{STORY[1]}<div<p>{STORY[2]}<a href='x'",
    "attributes with signs": f"<article data-x=\"a > b\" title='<p>'>{BODY}</article><script>var p = '<p>{ASIDE}</p>'</script>",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_articles_of_common_layouts(name):
    assert main_text(LAYOUTS[name]) == WHOLE


def test_a_title_in_the_header_of_an_article_stays():
    page = f"<header><p>{ASIDE}</p></header><article><header class='entry-header'><h1>High water</h1></header>{BODY}</article>"
    assert main_text(page) == "High water " + WHOLE


@pytest.mark.parametrize("piece", ["<a ", "<a", "<!", "<div>", "</div>", "<a \"", "<a '<b\" ", "<script", "<!--", "<p a=\"<p\" ", "&#", "<"])
def test_broken_markup_takes_time_in_line_with_its_length(piece):
    start = time.process_time()
    main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 5


def test_pages_as_a_job(spark):
    rows = [(1, "u", f"<main>{BODY}</main>", 7), (2, None, None, 7), (2, None, "", 7), (None, "u", "<p>", 7)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted(map(tuple, extract_main_text(pages).collect()), key=repr)
    assert got == sorted([(1, "u", WHOLE), (2, None, ""), (2, None, ""), (None, "u", "")], key=repr)
    assert extract_main_text(pages.limit(0)).count() == 0
