"""Address rules and main text of pages."""

from __future__ import annotations

import re
import time

from chainlog.llm.page_text import blocks, extract_text, hash_subtrees, main_part, outline, parse_page
from chainlog.llm.url_filter import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("x.org", "/a", "block"), ("y.org", "", "block")]

URLS = [
    None, "", "no scheme/en/", "http://", "http://a.net", "http://a.net/", "http://NET/x?y#z", "https://B.Example.NET/en/1", "http://example.net/en",
    "http://badexample.com/de/1", "http://w.example.com/de/1?u=http://a.net/", "http://example.com/DE/1", "ftp://q.org/fr/", "http://q.org/fr?x/",
    "http://x.org/abc/d", "http://z.x.org/b", "http://y.org", "http://y.org#a", "http://a.net\n/x", "http://a..net//", "x://y://z.net/",
]


def judged(url):
    """The rule that decides and its verdict, by trying every rule."""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1], m[2]) if m else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_address_rules(spark):
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(URLS * 2)], "page_id bigint, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = judge_urls(pages, rules)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert {r["page_id"]: tuple(r)[2:] for r in got.collect()} == {k: judged(u) for k, u in enumerate(URLS * 2)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


# Made-up page: every part but the article's own text is furniture.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>no</p> --><div class="cookie-notice">Cookies</div>
<article><h1>Head &amp; line</h1><p>First <b>bold</b>
 text&nbsp;&#233;<br>next<p>Second <a href='x>y'>link</a>s<form>Mail <input></form><div class="ad">Buy</div><ul><li>one<li>two</ul></article>
<section id="comments"><p>Nice</p></section><aside>More</aside><footer>&copy;</footer></body></html>"""


def text_of(html):
    return "\n".join(blocks(outline(main_part(parse_page(html)))))


def test_main_text():
    assert text_of(PAGE) == "Head & line\nFirst bold text é\nnext\nSecond links\none\ntwo"
    assert text_of("plain  text\n here") == "plain text here"
    assert text_of("<p>a<p>b</div></p><p>1 < 2 &lt;i&gt;") == "a\nb\n1 < 2 <i>"
    assert text_of("<div>" * 5000 + "deep") == "deep"
    assert text_of("<article>cut <b>off") == "cut off"


def test_names_that_only_contain_furniture_words_stay():
    assert text_of('<body><div class="no-sidebar"><p>Text</p></div></body>') == "Text"
    assert text_of('<article><h2 id="social-history">A</h2><h2 id="menu">B</h2><section id="related-work"><p>C</p></section></article>') == "A\nB\nC"
    assert text_of('<p title="The hidden gems">A</p><p data-x=" class=menu ">B</p><p hidden>C</p><p class="x site-footer">D</p>') == "A\nB"


def test_what_wraps_the_article_stays():
    article = "<article><p>The text of the page</p></article>"
    assert text_of(f'<form action="/"><nav>Home</nav>{article}</form>') == "The text of the page"
    assert text_of('<form id="page"><header>Site</header><div><p>Text</p></div></form>') == "Text"
    assert text_of(f'<div class="widget"><p>More</p>{article}</div><p>Foot</p>') == "The text of the page"
    assert text_of(f"<p>A longer text that is visible without it</p><aside>{article}</aside>") == "A longer text that is visible without it"


def test_repeats_on_a_small_share_of_a_large_host(spark):
    """A notice on some pages goes, however many others the host has; a short phrase may recur by chance."""
    notice = "<div>Our shop is closed this week</div>"
    rows = [(k, f"http://a.org/{k}", f"<article><p>Text {k}</p>{notice if k < 12 else ''}<div>Yes</div></article>" if k < 24 else f"<p>Text {k}</p>") for k in range(200)]
    got = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == {k: f"Text {k}" + "\nYes" * (k < 24) for k in range(200)}


def test_site_templates(spark):
    """A box that a host repeats goes; an article's repeated sentence and repeated articles stay."""
    page = lambda k, box: f"<body><div>{box}</div><div><p>Own text of {k}</p><section>{box} again</section></div></body>"
    rows = [(k, f"http://a.org/{k}", page(k, "Join us today")) for k in range(30)]
    rows += [(k, f"http://b.org/{k}", page(k, f"Box {k}")) for k in range(30, 60)]
    rows += [(k, f"http://c.org/{k}", f"<body><article><p>Common sentence.</p><p>{k}</p></article></body>") for k in range(60, 90)]
    rows += [(k, f"http://d.org/{k}", "<body><div>All the same</div></body>") for k in range(90, 120)]
    rows += [(120, None, None), (121, "http://a.org/", ""), (121, "http://a.org/", "")]
    got = extract_text(spark.createDataFrame([(*r, "clash") for r in rows], "page_id bigint, url string, html string, page string"))
    assert got.columns == ["page_id", "url", "text", "page"]
    texts = {r["page_id"]: r["text"] for r in got.collect()}
    assert got.count() == len(rows)
    for k in range(30):
        assert texts[k] == f"Own text of {k}"
        assert texts[30 + k] == f"Box {30 + k}\nOwn text of {30 + k}\nBox {30 + k} again"
        assert texts[60 + k] == f"Common sentence.\n{60 + k}"
        assert texts[90 + k] == "All the same"
    assert texts[120] == texts[121] == ""


def test_equal_subtrees_have_equal_digests():
    a, b = (parse_page(f"<div><section> {x} </section></div>") for x in ("one  two", "one two"))
    assert hash_subtrees(a) == hash_subtrees(b)


def test_broken_pages_take_a_time_that_grows_with_their_length():
    """Megabytes of tags without an end, deep nesting and unclosed quotes; each would take hours if looked at again and again."""
    n = 200_000
    start = time.process_time()
    assert text_of("<a " * n) == " ".join(["<a"] * n)
    assert text_of("<div>" * n + "deep") == "deep"
    assert text_of("<b><p>" * n + "deep") == "deep"
    assert text_of("<aside><article>x " * (n // 4)).startswith("x")
    assert text_of("<form><i>" * n + "<h1>Head</h1>") == "Head"
    assert text_of("<script>" * n) == ""
    assert text_of("text" + "</p>" * n + "<a title=\"" * n).startswith("text")
    assert text_of("<p>one</b>" * n).startswith("one\none")
    assert time.process_time() - start < 60


def test_comments_and_adverts_inside_an_article_go():
    inside = '<div class="user-comments"><p>Nice</p></div><div class="inline-promo">Buy</div><div class="feature-story"><p>More text</p></div>'
    assert text_of(f"<article><p>Text</p>{inside}</article>") == "Text\nMore text"


def test_repeated_parts_go_by_counting_alone(spark):
    """A made-up site whose names say nothing: what its pages repeat goes, and with the counting off it stays."""
    menu = '<div class="a1"><div>Home</div><div>Shop of many things</div><div>About our company</div></div>'
    box = '<div class="b2"><span>Leave a reply here</span> <span>Send it</span></div>'
    advert = '<div class="c3">Buy two and get one free</div>'
    page = lambda k: f'<body>{menu}<div class="d4"><div>Story number {k}</div>{advert if k % 2 else ""}<div>It was {k * k} times told</div></div>{box}</body>'
    table = spark.createDataFrame([(k, f"http://a.org/{k}", page(k)) for k in range(40)], "page_id bigint, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_text(table).collect()} == {k: f"Story number {k}\nIt was {k * k} times told" for k in range(40)}
    uncounted = extract_text(table, least_pages=1000).collect()
    assert all("About our company" in r["text"] and "Leave a reply" in r["text"] for r in uncounted)
