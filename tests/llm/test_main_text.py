"""Main text of pages; every page here is made up for the test."""

import itertools
import random
import re
from html import unescape

import pytest

from wattlens.llm.main_text import content_side, extract_main_text, main_text, page_main_text

FIRST = "The first tram of the morning leaves the depot at five, long before the bakers open their doors."
SECOND = "By noon the square is full of people who wait, read the paper and argue about the weather."
QUOTE = "“We like it here,” says the driver & laughs."

MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul>'
COMMENTS = ("<p>I took this tram every day for twenty years and it was never once on time, believe me.</p>"
            "<p>Great read, thank you so much for writing this down for all of us who have moved away.</p>")
COOKIES = "We use cookies to make this site work and to learn how it is used, see our policy for the details of all this."

PAGES = {
    "semantic": f"""<!doctype html><html><head><title>Tram</title><style>p {{ color: red }}</style></head><body class="has-sidebar">
        <header><h1>City Herald</h1><nav>{MENU}</nav></header>
        <main><article class="post category-social tag-ads"><header><h1>The  early
        tram</h1></header><p>{FIRST}</p><div class="ad-slot ad">Buy new shoes today, the best shoes in the whole city for a very small price indeed.</div>
        <p>{SECOND}</p><p>“We like it here,” says the driver &amp; laughs.</p><footer>Posted in trams</footer></article>
        <section id="comments"><article class="comment">{COMMENTS}</article></section></main>
        <aside>{SECOND}</aside><footer>&copy; City Herald</footer><script>if (a < b) document.write("<p>{FIRST}</p>")</script></body></html>""",
    "divs": f"""<div id="header"><a href="/">City Herald</a></div><div class="navMenu">{MENU}</div>
        <div class="cookie-notice">{COOKIES}</div>
        <div class="wrap no-sidebar"><h1>The early tram</h1><p>{FIRST}<p>{SECOND}<p>“We like it here,” says the driver &amp; laughs.</div>
        <div class=comments>{COMMENTS}</div><form action="/mail"><p>Leave your address and we will send you the news of the city every single morning.</p>
        <input name=a><button>Send</button></form><div id="footer">Imprint</div>""",
    "form around the page": f"""<body><form id="aspnetForm"><div class="menu">{MENU}</div><main><h1>The early tram</h1><p>{FIRST}</p><p>{SECOND}</p>
        <blockquote>“We like it here,” says the driver &#38; laughs.</blockquote></main></form>""",
    "no names at all": f"""<table><tr><td>{MENU}<td><h1>The early tram</h1>{FIRST}<br><br>{SECOND}<p>“We like it here,” says the driver &amp; laughs.</p></table>""",
}


@pytest.mark.parametrize("name", PAGES)
def test_article_is_kept_and_the_rest_dropped(name):
    assert main_text(PAGES[name]) == f"The early tram {FIRST} {SECOND} {QUOTE}"


def test_white_space_markup_and_references():
    assert main_text("<article><p>a<b>b</b>  c&nbsp;\n d<br>e &lt;i&gt; &amp;amp;</p><td>f</td><!-- g --><p>x < y</article>") == "ab c d e <i> &amp; f x < y"
    assert main_text("<article><p title='a > b' class=\"x\">t</p><script>'</p>'</script><p>u<script>never closed") == "t u"
    assert [main_text(h) for h in (None, "", "   ", "<nav>a</nav>", "<", "<a", "<!--", "<!-->")] == ["", "", "", "", "<", "", "", ""]


def test_labelling_costs_least():
    rng = random.Random(8)
    for _ in range(400):
        n = rng.randint(1, 8)
        scores = [rng.randint(-6, 6) for _ in range(n)]
        ties = [(i, j, rng.randint(0, 5)) for i, j in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(content):
            return (sum(max(s, 0) if not c else max(-s, 0) for s, c in zip(scores, content))
                    + sum(w for i, j, w in ties if content[i] != content[j]))

        least = min(map(cost, itertools.product((True, False), repeat=n)))
        widest = max((c for c in itertools.product((True, False), repeat=n) if cost(c) == least), key=sum)
        assert content_side(scores, ties) == list(widest)


def test_long_and_deep_pages():
    words = "one two three four five six seven eight nine ten eleven twelve thirteen"
    page = f"<article>{'<p>' + words + '</p>'} {'<p>x</p>' * 30_000}</article>" + "<div>" * 3000 + "<nav>n</nav>" * 3000
    assert main_text(page) == words + " x" * 30_000


def test_unusual_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (None, "<p>a b", "x"), (2, "<p>c", "x"), (2, "<p>c", "x")], "page_id long, html string, _html string")
    found = extract_main_text(pages, ["page_id"]).collect()
    assert sorted((r.page_id or 0, r.text) for r in found) == [(0, "a b"), (1, ""), (2, "c"), (2, "c")]
    assert extract_main_text(pages.limit(0), ["page_id"]).count() == 0


def test_registered_job_returns_the_articles(spark, sf_dir):
    found = {r.page_id: r for r in page_main_text(spark, sf_dir).collect()}
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").collect()
    assert len(found) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        words = unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", article))).split()
        assert (found[page.page_id].text, found[page.page_id].n_chars) == (" ".join(words), len(" ".join(words)))
