"""Main text of made-up pages whose layouts say little by their tags."""

import random

from firmscope.llm.page_text import extract_main_text

MENU = '<div class="top-bar nav"><a href="/">Home</a></div><div class="line">The daily line</div>'


def texts(spark, pages):
    rows = [(i, "http://a.example/%d" % i, html) for i, html in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in found.orderBy("page_id").collect()]


def story(rng):
    return [" ".join(rng.choices(["rain", "sun", "wind", "hail", "fog"], k=rng.randint(5, 30))) + f" {rng.random()}" for _ in range(3)]


def test_comments_that_are_articles_go_and_the_post_stays(spark):
    rng = random.Random(51)
    posts = [story(rng) for _ in range(12)]
    pages = [f'{MENU}<div class="post"><h1>{a}</h1><p>{b}</p><p>{c}</p></div><div id="talk">' + "".join(f"<article><p>I agree {rng.random()}</p></article>" for _ in range(2 + i % 3)) + "</div>" for i, (a, b, c) in enumerate(posts)]
    assert texts(spark, pages) == [" ".join(p) for p in posts]


def test_each_layout_of_a_host_has_its_own_slot(spark):
    rng = random.Random(52)
    posts = [story(rng) for _ in range(20)]
    layouts = ['<div class="story"><h2>{}</h2><p>{}</p><p>{}</p></div>', '<table class="old"><tr><td class="copy">{}<br>{}<hr>{}</td></tr></table>']
    pages = [f"<body>{MENU}{layouts[i % 5 > 2].format(*p)}<div class='imprint'>All rights reserved</div></body>" for i, p in enumerate(posts)]
    assert texts(spark, pages) == [" ".join(p) for p in posts]


def test_labels_inside_the_article_are_read_by_their_meaning(spark):
    page = ('<article><h1>Towns</h1><div class="social-history"><p>They met at the well.</p></div><div class="social-links">Post it</div>'
            '<div class="reader-comments">First!</div><p>The end &amp; more.</p></article>')
    assert texts(spark, [page, page, None, ""]) == ["Towns They met at the well. The end & more."] * 2 + ["", ""]
