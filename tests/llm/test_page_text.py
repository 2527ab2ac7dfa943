"""The main text of pages made up for the tests."""

from __future__ import annotations

import html

import pytest
from pyspark.sql import functions as F

from buzzwatch.llm.page_text import main_text, page_text

TEXT = "A paragraph of the article that is long enough to count as one."


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("  \n ", ""),
    ("only text &amp; no tag", "only text & no tag"),
    ("<nav><a href='/'>Home</a></nav><script>var t = '</p>';</script>", ""),
    (f"<article><h1>Title</h1><p>{TEXT}<p>No.</article><footer>&copy; us</footer>", f"Title\n{TEXT}\nNo."),
    ("<article><p>a\n\t b&nbsp; c <b>d</b>e<br>f</p></article>", "a b c de f"),
    ("<article>a &lt;b&gt; &#x41; &unknown; 1 < 2</article>", "a <b> A &unknown; 1 < 2"),
    # Parts that are no main text, by element, role and class name.
    (f"<div class='ad'>{TEXT * 9}</div><article><p>Short.</p></article>", "Short."),
    (f"<main><header><h1>Title</h1></header><p>{TEXT}</p><form>Name <input></form><footer>x</footer>"
     f"<section id='comments'><article class='comment'>{TEXT * 3}</article></section></main>", f"Title\n{TEXT}"),
    (f"<div role='navigation'>Menu</div><div class='no-sidebar'><p>{TEXT}</p></div><div class='cookie-notice'>We</div>", TEXT),
    # Without a telling element, the region with nearly all of the content counts.
    (f"<body><div><ul><li><a>One</a><li><a>Two</a></ul></div><div><h2>Title</h2><p>{TEXT * 3}</p><ul><li>Point</li></ul></div>"
     f"<div>Imprint</div></body>", f"Title\n{TEXT * 3}\nPoint"),
    # Unclosed and unfinished markup.
    (f"<article><p><b>{TEXT}<br><p>Next.", f"{TEXT}\nNext."),
    ("<p>before<!-- never closed <p>after", "before"), ("<p>before<script>never closed", "before"),
    ("<p>a<![if IE]>b<![endif]>", "ab"), ("<p>a &#55296; b", "a � b"),
])
def test_pages(page, text):
    assert main_text(page) == text


def test_every_block_of_an_article_stays(spark):
    blocks = [f"{'word ' * (i * 37 % 90)}& <{i}>" for i in range(3000)]
    body = "".join(f"<p>{html.escape(block)}</p>" for block in blocks)
    page = f"<html><head><title>T</title></head><body><nav><a>x</a></nav><article>{body}</article><aside>{TEXT}</aside></body>"
    pages = spark.createDataFrame([(1, page), (1, page), (2, None)], "page_id long, html string")
    found = pages.select("page_id", page_text(F.col("html")).alias("text")).collect()
    assert sorted(tuple(row) for row in found) == [(1, "\n".join(blocks)), (1, "\n".join(blocks)), (2, "")]


def test_no_pages(spark):
    assert spark.createDataFrame([], "html string").select(page_text(F.col("html"))).collect() == []
