"""Web addresses, page texts and vector search on small made-up rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from hydrotrust.llm import main_text, top_products, url_filter

PAGE = (
    "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=x>Menu</a><li><a href=y>More</a></ul></nav>"
    "<div class='ad'>Buy this now.</div><article><h1>Title {0}</h1><p>A first   paragraph &amp; more words in it, {0}.<p>The second one is here, too."
    "</article><footer>&copy; someone</footer>"
)


def test_rules_and_trees_judge_addresses(spark):
    urls = [None, "", "no scheme", "HTTP://Www.A.org/x?y#z", "http://a.org/bad/1", "http://notorg/x", "http://b.net/q?a=1&b=2"]
    urls += [f"http://h{i}.org/{'bad' if i % 2 else 'good'}/{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, label int")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, {"org/": "allow", "org/bad/": "block"}).collect()}
    assert len(rows) == len(urls)
    assert (rows[3].host, rows[3].path, rows[3].rule, rows[3].verdict) == ("www.a.org", "/x", "org/", "allow")
    assert (rows[4].rule, rows[4].verdict) == ("org/bad/", "block")
    assert rows[5].rule is None and rows[0].host == rows[2].path == ""
    assert {r.verdict for r in rows.values()} == {"allow", "block"}
    assert {r.verdict for r in url_filter.judge_urls(pages, {}).collect()} == {"allow"}


def test_main_text_of_known_and_new_layouts(spark):
    other = PAGE.replace("<article>", "<div class='post-content'>").replace("</article>", "</div><div id=comments><p>I like this very much, thank you.</div>")
    pages = [None, "", "<p>", other.format(99), *(PAGE.format(i) for i in range(30))]
    frame = spark.createDataFrame([(i, "u", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    model = main_text.fit_main_text(frame)
    rows = {r.page_id: r.text for r in main_text.extract_main_text(frame, model).collect()}
    for i, n in [(3, 99), *((i + 4, i) for i in range(30))]:
        assert rows[i] == f"Title {n}\nA first paragraph & more words in it, {n}.\nThe second one is here, too."
    assert rows[0] == rows[1] == rows[2] == ""


def test_a_head_ends_without_its_end_tag():
    head = "<html><head><meta charset=utf-8><title>T</title><noscript><img src=x>N</noscript><style>p {}</style>\n"
    for start in ("<body>", "</head><body>", "", "<div>", "<a href=x>"):
        assert [b.text for b in main_text.read_blocks(f"{head}{start}First.<p>Second.")] == ["First.", "Second."]


def test_top_products_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BLOCK", 60)
    rng = random.Random(7)
    vectors = [[rng.gauss(0, rng.choice([0.1, 1])) for _ in range(6)] for _ in range(200)]
    vectors += [vectors[0]] * 30 + [None, [], [1.0, None], [math.nan] * 6, [math.inf] * 6]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    rows = top_products.top_products(frame, F.col("vec_id") % 10 == 0, 10).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in enumerate(vectors[:230])}
    wanted = []
    for q in range(0, 230, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        wanted += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)]
    assert sorted(map(tuple, rows)) == wanted
