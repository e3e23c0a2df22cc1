"""Main texts of pages made up for the tests."""

import time

import pytest

from pumpjack.llm import html_text

LONG = "It was the best part of the long walk, and we stayed on the hill until it was dark."
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/a'>All about the things that we do for you and the town</a></li></ul>"


def page(body):
    return f"<!DOCTYPE html><html><head><title>Not this</title><style>p{{}}</style></head><body>{body}</body></html>"


@pytest.mark.parametrize("body, want", [
    # Menus, notices, adverts, forms, scripts and comments go; short blocks of the article stay.
    (f"<nav>{MENU}</nav><header><p>{LONG}</p></header><div class='cookie-notice'>{LONG}</div><article><header><h1>Title</h1>"
     f"</header><p>Short.</p><p>{LONG}</p><div class=ad>{LONG}</div><script>'<p>{LONG}</p>'</script><p>End.</p>"
     f"<section id='comments'><article><p>{LONG}</p></article></section></article><aside>{LONG}</aside><footer>{LONG}</footer>",
     ["Title", "Short.", LONG, "End."]),
    # Without any marked part, words and links decide.
    (f"<div>{MENU}</div><div><div><h2>Title</h2><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div></div><div>{MENU}</div><div>Imprint</div>",
     ["Title", LONG, "Short.", LONG]),
    # A heading goes with what follows it.
    (f"<p>{LONG}</p><h3>More</h3>{MENU}", [LONG]),
    (f"{MENU}<h3>More</h3><p>{LONG}</p>", ["More", LONG]),
    # Lines without stop words in an article, and a page of short blocks only.
    (f"<nav>{MENU}</nav><article><h1>Parts</h1><p>{'pump | rod | '*20}</p></article>", ["Parts", ("pump | rod | " * 20).strip()]),
    ("<nav><a href='/'>Home</a></nav><h1>Title</h1><p>One line.</p><footer>Imprint</footer>", ["Title", "One line."]),
    # Inline marks don't part words; breaks do.  References are decoded once.
    ("<p>a<b>b</b>c<br>d\n\t e&nbsp;f &amp;amp; &lt;p&gt; &eacute;</p>", ["abc d e f &amp; <p> é"]),
    # Broken markup: unclosed and stray tags, comments, quoted brackets, a page that ends in a tag.
    (f"<article><p title='a > b' class=it's>{LONG}<!-- <p>no</p> --><p><i>Next</p></i></div><p>Last <", [LONG, "Next", "Last <"]),
    (f"<form><main><p>{LONG}</p></main></form>", [LONG]),
    (f"<div class='layout has-sidebar'><p>{LONG}</p></div><div class='sidebar'><p>{LONG}!</p></div>", [LONG]),
    (f"<div hidden><p>{LONG}!</p></div><div style='display: none'>{LONG}!</div><p>{LONG}</p>", [LONG]),
])
def test_main_text(body, want):
    text = page(body) if not body.endswith("<") else page(body)[:-len("</body></html>")]
    assert html_text.main_text(text) == "\n\n".join(want)


@pytest.mark.parametrize("unit", ["<", "<a ", "<!--", "<div>", "</div>", "<script>", "&", '<p a="', "<p class=ad>x", "a", "a b "])
def test_time_grows_with_length_only(unit):
    begin = time.perf_counter()
    html_text.main_text(unit * (1_000_000 // len(unit)))
    assert time.perf_counter() - begin < 20


def test_extract_keeps_every_row(spark):
    rows = [(1, "u", page(f"<p>{LONG}</p>")), (1, "u", page(f"<p>{LONG}</p>")), (2, None, None), (None, "v", ""), (3, "w", "plain")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "5 AS text", "6 AS ids")
    found = html_text.extract(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "u", LONG), (1, "u", LONG), (2, None, ""), (None, "v", ""), (3, "w", "plain")], key=str)
    assert html_text.extract(pages.where("false")).count() == 0
