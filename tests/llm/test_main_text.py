"""Main-text extraction: pages built around a known article give back exactly that article."""

from __future__ import annotations

import html
import random

from signalframe.llm.main_text import extract_main_text, page_text

# Made-up pages; {} takes the article's markup.
PAGES = [
    "<html><body><nav><a href=1>One</a><a href=2>Two</a></nav><article>{}</article><footer>Foot, note.</footer></body></html>",
    """<body class="has-sidebar"><header><h2>Site name</h2></header><div class="content-sidebar-wrap"><div id="sidebar">
       <p>About this site, its makers, its readers, and everything else that fills a side column.</p></div>
       <div class="post">{}</div></div><div class="cookie-notice"><p>We use cookies, as all do.</p></div></body>""",
    """<body><main><section>{}</section></main><section id="comments"><article class="comment"><p>Great, really great,
       I liked it, so much, and I read it twice, and then once more, and told everybody about it.</p></article></section>""",
    """<body><form action=search><input name=q><button>Go</button></form><table><tr><td><ul><li><a>x</a><li><a>y</a>
       <li><a>z</a></ul><td>{}</table><div class=ad>Buy this, and that.</div>""",
]


def _article(rng: random.Random) -> tuple[str, str]:
    """Markup of an article of at least one full paragraph, and its text."""
    blocks = []
    for _ in range(rng.randint(1, 6)):
        words = [rng.choice(["sea", "R&D", "a<b", "été", "wind,", "light.", "x"]) for _ in range(rng.randint(40, 90))]
        blocks.append(" ".join(words))
    marked = [f"<p>{html.escape(b).replace(' x ', ' <b>x</b> ')}" + rng.choice(["</p>", "", "\n</p>\n"]) for b in blocks]
    return "".join(marked), " ".join(blocks)


def test_the_article_comes_back_whole():
    rng = random.Random(5)
    for page in PAGES:
        for _ in range(20):
            markup, text = _article(rng)
            assert page_text(page.replace("{}", markup)) == text


def test_headline_and_short_articles_are_kept():
    page = "<body><nav><a>Menu</a></nav><div class='ad'>An advert longer than the text.</div><article><h1>Hi</h1><p>Yes.</article>"
    assert page_text(page) == "Hi Yes."


def test_scripts_comments_and_link_lists_are_left_out():
    page = """<article><script>var a = "</p>";</script><style>p{}</style><!-- <p>no</p> --><p>One&nbsp;two <i>th</i>ree<br>four</p>
              <div><a href=1>More</a> <a href=2>and</a> <a href=3>more</a></div></article>"""
    assert page_text(page) == "One two three four"


def test_broken_and_very_long_markup():
    assert page_text("a < b") == "a < b"
    assert page_text("<p>kept<!-- never closed <p>gone") == "kept"
    assert page_text("kept<!-- never closed") == "kept"
    assert page_text("<article>kept<script>never closed") == "kept"
    assert page_text("<div>" * 50_000 + "deep" + "</div>" * 50_000) == "deep"
    assert page_text("</p>" * 50_000 + "text") == "text"
    assert len(page_text("<a '" * 200_000)) == 800_000
    long = "<p>" + "word, " * 500_000
    assert len(page_text(f"<article>{long}</article>")) == 6 * 500_000 - 1


def test_every_row_comes_back(spark):
    rows = [(1, "u", "<p>one</p>", 5), (1, "u", "<p>one</p>", 5), (2, None, None, 5), (None, "v", "", None), (3, "w", "<nav>menu</nav>", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text long")
    got = sorted(map(tuple, extract_main_text(pages).collect()), key=str)
    assert got == sorted([(1, "u", "one", 3), (1, "u", "one", 3), (2, None, "", 0), (None, "v", "", 0), (3, "w", "", 0)], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
