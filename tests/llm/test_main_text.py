"""Main-text extraction on small pages made up here."""

import numpy as np

from homestead.llm import main_text

SCHEMA = "page_id long, url string, html string, row int, text string"


def _texts(spark, pages):
    made = spark.createDataFrame([(i, url, page, 0, "x") for i, (url, page) in enumerate(pages)], SCHEMA)
    rows = main_text.extract_main_text(made).collect()
    assert len(rows) == len(pages) and all(r.n_chars == len(r.text) and r.url == pages[r.page_id][0] for r in rows)
    return {r.page_id: r.text for r in rows}


def test_marked_articles(spark):
    marked = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var x="</p><article>";</script></head>
      <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href=x>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
      <article class="post comments-open"><header><h1>A &amp; B</h1></header><p><b>First<br>line&nbsp;&lt;b&gt;</b> goes <i>o</i>n<!-- not > this -->
      <p>Second<div class="ad">Buy <p>now</div><ul><li>one<li>two</ul><form>Mail: <input></form>
      <table><tr><td>1<td>2</tr></table><section id="comments"><article class=comment>Nice!</article></section><article>Me too</article></article>
      <aside>More</aside><footer>&copy; all</footer></body>"""
    pages = [("http://a.org/1", marked), ("http://a.org/2", None), (None, ""), (None, "no tags &amp; all"), ("x", "<article>cut <p>sho"),
             ("http://b.org", "<main><p>Path</p><article>Text</article></main>"), ("http://b.org", "<div>" * 50_000 + "deep"), ("y", "<p>a</p>" * 100_000)]
    got = _texts(spark, pages)
    assert got[0] == "A & B\nFirst line <b> goes on\nSecond\none\ntwo\n1 2"
    assert [got[i] for i in (1, 2, 3, 4, 5, 6)] == ["", "", "no tags & all", "cut\nsho", "Text", "deep"] and got[7] == "\n".join("a" * 100_000)
    assert _texts(spark, []) == {}


def test_pages_of_one_site_are_compared(spark):
    page = lambda *own: "<div>Example Daily</div><div>Sign in</div>" + "".join(f"<p>{x}</p>" for x in own) + "<div>All rights reserved</div>"
    urls = [f"http://{'WWW.a.org' if i % 2 else 'www.a.org'}/{'news' if i < 30 else 'sport'}/{i:02}" for i in range(60)]
    got = _texts(spark, [(u, page(f"Story {i}", "Sign up" if i == 5 else f"More {i}")) for i, u in enumerate(urls)] + [
        ("http://b.org/1", page("Alone")), ("http://c.org/1", page("Copy")), ("http://c.org/1", page("Copy")), ("http://c.org/2", page("Other")),
    ])
    assert [got[i] for i in range(60)] == [f"Story {i}\n{'Sign up' if i == 5 else f'More {i}'}" for i in range(60)]
    assert got[60] == "Example Daily\nSign in\nAlone\nAll rights reserved" and [got[i] for i in (61, 62, 63)] == ["Copy", "Copy", "Other"]


def test_marked_articles_are_compared(spark):
    page = lambda *own: "<article><h2>Read next</h2><p>Our guide</p></article><article>" + "".join(f"<p>{x}</p>" for x in own) + "</article>"
    got = _texts(spark, [(f"http://a.org/{i}", page(f"Story {i}", "To be continued")) for i in range(4)])
    assert got == {i: f"Story {i}\nTo be continued" for i in range(4)}


def test_shared_lines_are_longest():
    rng = np.random.default_rng(1)
    for _ in range(300):
        a, b = (rng.integers(0, 5, rng.integers(0, 12)).tolist() for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        shared = sorted(main_text.shared_lines(a, b))
        rest = iter(b)
        assert len(shared) == best[-1, -1] and all(a[k] in rest for k in shared)
