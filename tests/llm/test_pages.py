"""Page texts, url rules and nearest vectors on small rows made up here."""

import math
import random
import re

import pytest

from dugout.llm import html, topk, urls
from dugout.session import run_dir

LONG = "The story of the river and of the people who live by it is as old as the hills that it runs through, and it is told here in full. "

RUSSIAN = "Река течёт через долину, и люди, которые живут на её берегах, помнят каждое наводнение последних ста лет. " * 2 + "Всё."
CHINESE = "这条河流穿过山谷，住在两岸的人们记得过去一百年里的每一次洪水，也记得每一座桥是谁修建的，以及它们后来怎样被水冲走。村里的老人常常在晚上讲起这些故事。"


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain words", ""),
    (f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>Short.<p>{LONG}<br>Tom &amp; J&eacute;r\n ome</article><footer>&copy; x</footer>",
     f"Title Short. {LONG}Tom & Jér ome"),
    ("<article><p>Only <b>one</b> line<script>var t='</p>';</script></p></article>", "Only one line"),
    (f"<main><p>{LONG}</p><aside>More</aside><div class='user-comments'><p>{LONG}</p></div><form>Name</form></main>", LONG.strip()),
    (f"<div id=menu><a>One</a> <a>Two</a></div><div><p>{LONG * 2}</p><p>Brief.</p><p>{LONG * 2}</p></div><div class=cookie-notice>OK?</div>",
     f"{LONG * 2}Brief. {LONG}{LONG}".strip()),
    *((f"<article class='{name}'><p>{LONG}</p></article>", LONG.strip()) for name in (
        "content has-sidebar", "no-sidebar", "post social-policy", "main-content with-comments")),
    (f"<article><p>{LONG}</p><article class=comment>Nice!</article><div class='share-buttons top-2'>Share</div></article>", LONG.strip()),
    (f"<nav>Меню</nav><div><p>{RUSSIAN}</p></div><footer>Конец</footer>", RUSSIAN),
    (f"<ul><li><a>首页</a></ul><div>{CHINESE}</div>", CHINESE),
    (f"<article><p>{LONG}</p><p><a>Source one</a> <a>Source two</a> <a>Source three</a></p></article>", f"{LONG}Source one Source two Source three"),
    ("<![if !IE]><article>a<![endif]> < b</article", "a < b"),
])
def test_main_text(page, text):
    assert html.main_text(page) == text


def test_made_up_pages_give_back_their_articles():
    """Pages put together from blocks whose kind is known."""
    draw = random.Random(3)
    for _ in range(200):
        article = [f"<{tag}>{text}</{tag}>" for tag, text in (
            (draw.choice(["p", "h2", "li", "blockquote"]), draw.choice([LONG, "Brief.", RUSSIAN, "A <b>bold</b> word", "<a>A source</a>"]))
            for _ in range(draw.randrange(1, 9)))]
        around = ["<nav><a>Home</a></nav>", f"<div class=sidebar><p>{LONG}</p></div>", "<footer>Contact</footer>", "<script>x='<p>'</script>",
                  f"<div id=comments><p>{LONG}</p></div>", f"<p class=cookie-notice>{LONG}</p>", "<p>Loose words</p>"]
        draw.shuffle(around)
        cut = draw.randrange(len(around))
        page = f"<html><body>{''.join(around[:cut])}<article>{''.join(article)}</article>{''.join(around[cut:])}</body></html>"
        assert html.main_text(page) == " ".join(re.sub("<[^>]*>", "", block).strip() for block in article)


def test_empty_table_and_very_long_page(spark):
    schema = "page_id bigint, url string, html string"
    assert html.extract_pages(spark.createDataFrame([], schema)).count() == 0
    long = spark.createDataFrame([(1, "u", f"<article>{'<p>' + LONG + '</p>'}</article>" * 20_000)], schema)
    assert html.extract_pages(long).first().n_chars == len(LONG) * 20_000 - 1


def test_pages_keep_every_row(spark):
    rows = [(1, "u", "<article>é𝄞</article>", 0), (1, None, None, 0), (None, "v", "", 0)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, n_chars int")
    assert sorted((r.page_id or 0, r.url or "", r.text, r.n_chars) for r in html.extract_pages(pages).collect()) == [
        (0, "v", "", 0), (1, "", "", 0), (1, "u", "é𝄞", 2)]


URLS = {
    None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "x://": ("", "", None, "allow"),
    "http://A.Example.NET/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://example.net?x=/en/": ("example.net", "", None, "allow"),
    "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
    "http://m.example.com/de/5#a": ("m.example.com", "/de/5", "example.com/de/", "block"),
    "http://x.org/fr/free-bets": ("x.org", "/fr/free-bets", "org/fr/", "allow"),
    "http://free-bets.org/en": ("free-bets.org", "/en", None, "block"),
    "http://free-betsy.org/en": ("free-betsy.org", "/en", None, "allow"),
}


def test_url_verdicts(spark):
    rows = [(k % 9, u, "x") for k, u in enumerate(URLS)] * 2
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, rule string"), urls.default_rules(spark),
                            run_dir(spark, "test"))
    found = sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in found.collect())
    assert found == sorted((i, h, p, r or "", v) for i, u, _ in rows for h, p, r, v in [URLS[u]])


def test_nearest_equal_plain_products(spark, monkeypatch):
    """Many ties, several shards and tiles, vectors that are no use, and two lengths."""
    rnd = random.Random(5)
    rows = [(k, [rnd.choice([-0.5, 0.25, 0.3, 1.0]) for _ in range(3 if k % 7 else 2)]) for k in range(300)]
    rows += [(300, None), (350, [1.0, None, 1.0]), (400, [math.nan, 1.0, 1.0]), (450, [math.inf, 0.0, 0.0]), (None, [1.0, 1.0, 1.0])]
    monkeypatch.setattr(topk, "SHARD", 40)
    monkeypatch.setattr(topk, "TILE", 3)
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    vectors = vectors.where(topk.usable("embedding")).select("vec_id", topk.scaled("embedding").alias("vector"))
    found = topk.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5).collect()
    whole = {i: [math.floor(256 * x) if x != 0.3 else 76 for x in v] for i, v in rows[:300]}
    expected = []
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, found)) == expected


def test_few_and_large_vectors(spark):
    schema = "vec_id bigint, vector array<double>"
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0])], schema)
    assert [tuple(r) for r in topk.top_k(few, few, 5).orderBy("query_id").collect()] == [(0, 1, 1, 2), (1, 1, 0, 2)]
    assert topk.top_k(few.limit(0), few.limit(0), 5).count() == 0
    for size, product in ((3e8, 9 * 10 ** 16 + 3 * 10 ** 8), (1e10, 2 ** 63 - 1), (-1e300, 2 ** 63 - 1)):
        large = spark.createDataFrame([(0, [size]), (1, [size + 1])], schema)
        assert [tuple(r) for r in topk.top_k(large.where("vec_id = 0"), large, 5).collect()] == [(0, 1, 1, product)]


def test_queries_that_share_an_id_have_lists_of_their_own(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [3.0, 1.0]), (2, [1.0, 4.0]), (2, [1.0, 4.0])],
                                    "vec_id bigint, vector array<double>")
    found = sorted(map(tuple, topk.top_k(vectors.where("vec_id = 0"), vectors, 2).collect()))
    assert found == [(0, 1, 1, 3), (0, 1, 2, 4), (0, 2, 2, 1), (0, 2, 2, 4)]
