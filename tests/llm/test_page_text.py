from __future__ import annotations

import pytest

from vitrine.llm.page_text import LABELLED_BLOCKS, decide, grow_tree, main_text, page_texts, with_main_text

TREE = grow_tree(LABELLED_BLOCKS)
PROSE = "The river rose again last night, and the lower meadows were under water by the time the first people came down to look at it."

#: Pages made up for the test, with their main text.
PAGES = [
    (None, ""), ("", ""), ("   ", ""), ("<html><body></body></html>", ""),
    (f"<title>Menu</title><script>var a='<p>no</p>';</script><nav><a href=/>Home</a> Sections</nav>"
     f"<article><h1>High  water</h1><p>{PROSE}<p>Caf&eacute;&nbsp;closed.<!-- <p>x --><br>A &lt; B<p>So.</article>"
     f"<div class='comments'><p>{PROSE} I saw it too.</p></div><footer>&copy; 2020 {PROSE}</footer>",
     f"High water {PROSE} Café closed. A < B So."),
    (f"<div class=\"cookie-notice\">{PROSE}</div><header><p>{PROSE}</p></header><main><p>{PROSE}</p>"
     f"<aside>{PROSE}</aside><form><p>{PROSE}</p><input value='a > b'></form><div id=ad-7>{PROSE}</div><p title='a>b'>One.</p></main>",
     f"{PROSE} One."),
    (f"<ul><li><a href=1>News</a><li><a href=2>Sport</a></ul><div><p>{PROSE}</p><p>{PROSE}</p></div><p><a href=3>More</a></p>",
     f"{PROSE} {PROSE}"),
    (f"<body class='page has-sidebar'><div class=\"content no-ads\"><p>{PROSE}</p></div><div class='ads no-print'><p>{PROSE}</p></div></body>", PROSE),
    (f"<html class=modal><body class='sidebar left'><main id=search><article class='promo with-comments'><p>{PROSE}</p></article></main></body>", PROSE),
]

PAGES += [
    (f"<article><{tag}><p>{PROSE}</p></{tag.split()[0]}></article>", PROSE)
    for tag in ("section id='market-share'", "section id=\"notice-periods\"", "div class='post search-engine-history'", "li class=with-ads")
] + [
    (f"<article><p>{PROSE}</p>{aside}<p>Last words.</p></article>", f"{PROSE} Last words.") for aside in (
        f"<ol><li class='comment'><p>{PROSE}</p><li class=comment><p>{PROSE}</ol>", f"<div class='commentlist'><p>{PROSE}</p></div>",
        f"<table><tr><td class='sidebar'><p>{PROSE}</p></td></tr></table>", "<p><span class='ad'>Buy <span>this</span> now</span></p>",
        f"<span class='ad'><div>{PROSE}</div></span>")
] + [
    (f"<article><ul><li class=promo>Buy<li>First point<li>Second <ul><li>and more</ul></ul><p>{PROSE} <i class=ad>Buy</i>So.</article>",
     f"First point Second and more {PROSE} So."),
    (f"<div><p>{PROSE}</p><p>That is all we know today.</p></div>", f"{PROSE} That is all we know today."),
    (f"<article><p>{PROSE}</p><p><a href=1>The full report</a></p><p>{PROSE}</p></article>", f"{PROSE} The full report {PROSE}"),
    (f"<article><p><b class=ad>Unclosed</p><p>{PROSE}</p></article>", PROSE),
]


@pytest.mark.parametrize("page,text", PAGES)
def test_main_text_of_pages(page, text):
    assert main_text(page, TREE) == text


def test_tree_agrees_with_its_labels():
    assert all(decide(TREE, row[:-1]) == bool(row[-1]) for row in LABELLED_BLOCKS)


def test_broken_markup_takes_linear_time():
    assert main_text("<p>" + "<a 'x" * 3000 + "word " * 50_000, TREE)


def test_extra_columns_stay(spark):
    pages = spark.createDataFrame([(1, p, 5) for p, _ in PAGES], "page_id long, html string, text int")
    rows = with_main_text(pages).collect()
    assert [r.text for r in rows] == [t for _, t in PAGES]


def test_pages_lose_menus_and_footers(spark, sf0001):
    rows = page_texts(spark, sf0001).join(spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "html"), "page_id").collect()
    for r in rows:
        assert r.text and r.n_chars == len(r.text)
        assert "©" not in r.text and len(r.text) > 0.5 * len(r.html.split("<article>")[1].split("</article>")[0])
