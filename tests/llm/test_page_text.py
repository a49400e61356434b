"""Main texts of invented pages."""

import random
import time

import pytest

from stationkit.llm import page_text
from stationkit.llm.page_text import PageReader

CASES = {
    "<p>One  two\n three<br>four</p><p>Five": "One two three four\n\nFive",
    "<nav>Menu</nav><article><h1>T &amp; &eacute;&#33;</h1><p><b>Bold<br><p>Next &am</article><footer>F</footer>after": "T & é!\n\nBold\n\nNext &am",
    "<body><header>Site</header><main><header><h1>Title</h1></header><p>Text</p><section class='user-comments'><p>Nice!</p></section></main>": "Title\n\nText",
    "<div class='Ad'>Buy</div><div id=sidebar>Links</div><div role=banner>Top</div><div class='shadow'>Kept</div>": "Kept",
    "<script>var t='</p><p>no';</script><style>p{}</style><form>Name<input></form><!-- <p>no</p> --><p>yes": "yes",
    "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>": "a\n\nb\n\nc\n\nd\n\ne",
    "plain text": "plain text",
    "<article><p>a</b></div></p>b</article>": "a\n\nb",
    "<article class='post category-social'><p>Text</p></article>": "Text",
    "<div class='layout with-sidebar'><article><p>Text</p><div class='share-buttons'>Share</div></article></div>": "Text",
    "<main><p>Intro</p><div class=widget><article class=social><h1>Title</h1><p>Text</p></article></div></main>": "Intro\n\nTitle\n\nText",
    "<article><p>A long text</p></article><div id=comments><article class=comment>Nice!</article></div>": "A long text",
    "<head><title>T</title><body><article><p>Text</p></article>": "Text",
    "<html><head><meta charset=utf-8><title>T</title><style>p{}</style><div><p>Text</p></div>": "Text",
    "<form action=x><input><label>Find</label><select><option>a</select><article><p>Text</p></article><p>More</form>": "Text",
    "<body><form><div><p>A page within a form</p><p>and all its text</p><button>Go</button></div></form>": "A page within a form\n\nand all its text",
    "<article><p>A text of some length</p><form>Your mail <input></form></article>": "A text of some length",
    "<div class=header>H</div><div class=site-header>S</div><p>Text</p><div class=reader-comments>C</div><div class='footer-widgets x'>F</div>": "Text",
    "<article><div class=header><h1>Title</h1></div><p>Text</p></article>": "Title\n\nText",
    "": "",
    "<<p>a < b && c": "<\n\na < b && c",
}


@pytest.mark.parametrize("html", CASES)
def test_blocks(html):
    assert PageReader().read(html).text() == CASES[html]


def test_deeply_nested_markup_needs_no_recursion():
    assert PageReader().read("<div>" * 50_000 + "text").text() == "text"


@pytest.mark.parametrize("open_tag,end_tag", [("<font>", "</i>"), ("<i>", "<h1>"), ("<i><main>", "</i>")])
def test_stray_tags_take_linear_time(open_tag, end_tag):
    start = time.monotonic()
    PageReader().read("<p>" + open_tag * 50_000 + end_tag * 50_000 + "text")
    assert time.monotonic() - start < 20


def random_page(rng, shared):
    """An invented page as nested (tag, children) with some subtrees that other pages have too."""
    def node(depth):
        if rng.random() < 0.35:
            return rng.choice(shared)
        if depth > 2 or rng.random() < 0.4:
            return ("p", ["".join(rng.choices("abc", k=rng.choice([1, 2, 9])))])
        return ("div", [node(depth + 1) for _ in range(rng.randint(1, 3))])

    return ("body", [node(0) for _ in range(rng.randint(1, 4))])


def markup(node):
    return node if isinstance(node, str) else f"<{node[0]}>{''.join(map(markup, node[1]))}</{node[0]}>"


def subtrees(node):
    return set() if isinstance(node, str) else {markup(node)}.union(*map(subtrees, node[1]))


def texts(node, drop):
    if isinstance(node, str):
        return [node]
    return [] if markup(node) in drop else [t for child in node[1] for t in texts(child, drop)]


def test_template_removal_matches_trees_compared_one_by_one(spark):
    rng = random.Random(6)
    shared = [("div", [("p", ["x"]), ("div", [("p", [w])])]) for w in "uvw"] + [("p", ["terms"])]
    pages = [(i, f"h{rng.choice([1, 1, 1, 2])}", random_page(rng, shared)) for i in range(60)]
    seen = {}
    for _, host, page in pages:
        for tree in subtrees(page):
            seen.setdefault((host, tree), set()).add(markup(page))
    drop = {h: {t for (host, t), on in seen.items() if host == h and len(on) >= 5} for h in ("h1", "h2")}
    want = {i: "\n\n".join(texts(page, drop[host])) for i, host, page in pages}
    rows = [(i, f"http://{host}/{i}", markup(page)) for i, host, page in pages]
    out = page_text.main_texts(spark, spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert {r.page_id: r.text for r in out.collect()} == want
    assert any(drop.values())


def test_templates_of_a_site_go_and_articles_stay(spark):
    page = "<body><div><p>Welcome to our site</p></div><div><h2>Story {0}</h2><p>Words of story {0}</p></div><p>All rights kept</p></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)]
    rows += [(20 + i, f"http://b.example/{i}", page.format(i)) for i in range(2)]
    rows += [(30 + i, "http://c.example/", page.format("same")) for i in range(9)]
    rows += [(40 + i, "http://d.example/", f"<article><p>Repeated</p><p>Own {i}</p></article>") for i in range(9)]
    rows += [(50, None, None), (51, "http://a.example/x", ""), (None, "nowhere", "<p>text</p>"), (1, "http://a.example/1", page.format(1))]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, host string")
    out = page_text.main_texts(spark, pages)
    assert out.columns == ["page_id", "url", "text", "n_chars"] and out.count() == len(rows)
    got = {r.page_id: r.text for r in out.collect()}
    assert all(r.n_chars == len(r.text) for r in out.collect())
    whole = "Welcome to our site\n\nStory {0}\n\nWords of story {0}\n\nAll rights kept"
    assert all(got[i] == f"Story {i}\n\nWords of story {i}" for i in range(8))
    assert all(got[20 + i] == whole.format(i) for i in range(2))
    assert all(got[30 + i] == whole.format("same") for i in range(9))
    assert all(got[40 + i] == f"Repeated\n\nOwn {i}" for i in range(9))
    assert got[50] == got[51] == "" and got[None] == "text"
    assert page_text.main_texts(spark, pages.limit(0)).count() == 0


def test_templates_go_from_main_elements_and_from_large_sites(spark):
    page = "<main><div><p>Read our terms</p></div><p>Own {0}</p><div><article><p>Repeated</p></article></div></main>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)]
    rows += [(100 + i, f"http://b.example/{i}", f"<div>Part of it</div><p>Own {i}</p>" if i < 60 else f"<p>Own {i}</p>") for i in range(300)]
    out = page_text.main_texts(spark, spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    got = {r.page_id: r.text for r in out.collect()}
    assert got == {i: f"Own {i}\n\nRepeated" for i in range(8)} | {100 + i: f"Own {i}" for i in range(300)}
