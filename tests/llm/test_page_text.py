import random

from roomledger.llm.page_text import PageLines, extract_text, in_common


def longest(a, b):
    rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            rows[i + 1][j + 1] = rows[i][j] + 1 if x == y else max(rows[i][j + 1], rows[i + 1][j])
    return rows[-1][-1]


def test_common_subsequence_is_longest():
    rng = random.Random(5)
    for _ in range(400):
        a, b = ([rng.choice("abcdefg"[: rng.randrange(1, 8)]) for _ in range(rng.randrange(30))] for _ in range(2))
        found = [a[i] for i in sorted(in_common(a, b))]
        rest = iter(b)
        assert all(x in rest for x in found) and len(found) == longest(a, b)


# The pages below are made up for these tests.
MENU = "<nav><ul><li><a href='/a'>Home</a></li><li>News</li></ul></nav>"


def text_of(spark, *pages):
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string")
    return {r.page_id: r.text for r in extract_text(frame).collect()}


def test_template_lines_go_without_any_markup(spark):
    page = lambda i, body: (i, f"https://one.example/news/{i}.html?x={i}", f"<div>Our shop</div><div>Call us &amp; win</div>{body}<div>All rights reserved</div>")
    pages = [page(i, f"<p>Story {i} tells\n\tthat <b>n</b>{i}.</p><p>The end of {i}</p>") for i in range(40)]
    pages += [page(i, "<p>Twice</p>") for i in (50, 50, 51)] + [(60, "http://two.example/", "<div>Alone</div>")]
    got = text_of(spark, *pages)
    assert [got[i] for i in range(40)] == [f"Story {i} tells that n{i}. The end of {i}" for i in range(40)]
    assert got[50] == got[51] == "Twice" and got[60] == "Alone"


def test_articles_keep_what_other_pages_have_too(spark):
    body = "<header>Site</header><div class='top ad'>Buy</div><article><h1>Title</h1><p>Same <i>quo</i>te<br>here<div class='share'>Send</div><p>Own {}</article><footer>&copy;</footer>"
    got = text_of(spark, *((i, f"//h.example/{i}", MENU + body.format(i)) for i in range(3)))
    assert got == {i: f"Title Same quote here Own {i}" for i in range(3)}


def test_pages_with_an_article_are_compared_too(spark):
    body = "<main><h1>Our news</h1><h2>Head {0}</h2><article><p>Same</p><p>Own {0}</p></article><p>Read on</p></main><p>Menu {0}</p>"
    got = text_of(spark, *((i, f"//h.example/{i}", body.format(i)) for i in range(3)), (9, "//alone.example/", body.format(9)))
    assert got == {i: f"Head {i} Same Own {i}" for i in range(3)} | {9: "Same Own 9"}


def test_parts_that_are_not_the_article():
    html = (
        "<html><head><title>T</title><style>p{}</style></head><body class='has-sidebar'><script>var t='</p>';</script><div id='cookie-notice'>We use <div>cookies</div></div><!-- x -->"
        "<main><article class='post comments-open'><header><h1>Head</h1></header><p>A&nbsp;b &lt;c&gt; &#233;&hellip;<form>Mail <input> me</form><aside>See also</aside><p>Last"
        "<section id='comments'><article class='comment'>First!</article></section></article></main><div class='sidebar'>Links</div>"
    )
    lines = PageLines(html).lines
    assert " ".join(t for t, kind in lines if kind == 0) == "Head A b <c> é… Last"
    assert "T" not in [t for t, _ in lines]


def test_broken_and_empty_pages(spark):
    got = text_of(
        spark,
        (1, None, None), (2, "no url", ""), (3, "http://a.example/x", "<div class=ad>Never closed<article>Text &amp"), (4, None, "plain < text"),
        (5, "http://a.example/y", "<article>" + "<p>word</p>" * 30000), (6, "http://a.example/z", "<p>word</p>" * 30000 + "<p>more</p>"), (None, "http://b.example", "<nav>menu"),
    )
    assert got == {1: "", 2: "", 3: "Text &", 4: "plain < text", 5: " ".join(["word"] * 30000), 6: "more", None: ""}
    assert text_of(spark, *[(1, "u", "x")][:0]) == {}
