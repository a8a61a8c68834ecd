"""Main text of made-up web pages."""

import pytest

from bolla.llm.main_text import extract_main_text, main_text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("just text &amp; more", "just text & more"),
        ("<article><h1>T</h1><p>a<b>b</b>\n c<br>d<p>e</article>", "T ab c d e"),
        ("<nav>menu</nav><main><p>x</p><aside>y</aside><form>z</form></main><footer>f", "x"),
        ("<header>site</header><article><header><h1>T</h1></header>x</article>", "T x"),
        ("<article>x<div class='reader comments'><p>no</p></div><div class=\"cookie-notice\">no</div>y</article>", "x y"),
        ("<article>x<script>var t = '</p>';</script><style>p{}</style>y<!-- <p>no</p> --></article>", "xy"),
        ("<article><p title='a > b'>1 &lt; 2 &am; &copy</p><ul><li>one<li>two</ul></article", "1 < 2 &am; © one two"),
        ("<article><p>cut off <b>he", "cut off he"),
        ("<body><div>x</div><table><tr><td>1<td>2</table></body>", "x 1 2"),
        ("<script>never closed", ""),
        # Names that merely contain a listed word delete nothing, and neither does a name on what holds the whole page.
        ("<div class='page no-sidebar'><article>all of it</article></div>", "all of it"),
        ("<article class='post comments-open'>all of it</article>", "all of it"),
        ("<article>a<section class='related-work'><p>b</p></section><p>so <math><mi>x</mi><mo>=</mo><mi>y</mi></math></p></article>", "a b so x=y"),
        ("<body><form id='page'><div class='nav'>Home</div><p>a long text in a form</p></form></body>", "a long text in a form"),
        ("<div class='modal'><nav>menu</nav><article>opened in a box</article></div>", "opened in a box"),
        ("<div class='comments'><p>much longer than the article</p></div><article>short</article>", "short"),
    ],
)
def test_pages(page, text):
    assert main_text(page) == text


def pages_of(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, host string")


def test_site_templates_go_and_copies_stay(spark):
    def page(i, body):
        return (i, f"https://User@Site.example:80/{i}", f"<div><p>Welcome</p></div><div class=c{i}>{body}</div><div>All rights</div>")

    rows = [page(i, f"<p>article {i}</p>") for i in range(12)] + [page(i, "<p>the same article</p>") for i in range(20, 50)]
    rows += [(99, "https://other.example/", "<div>All rights</div>"), (100, None, None), (100, None, None)]
    got = [(r["page_id"], r["text"], r["n_chars"]) for r in extract_main_text(pages_of(spark, rows)).collect()]
    expected = [(i, f"article {i}", len(f"article {i}")) for i in range(12)] + [(i, "the same article", 16) for i in range(20, 50)]
    assert sorted(got) == sorted([*expected, (99, "All rights", 10), (100, "", 0), (100, "", 0)])


def test_shared_prose_of_articles_stays(spark):
    rows = [(i, "http://a.example/", f"<nav>m</nav><article><p>quoted by all</p><p>own {i}</p></article>") for i in range(15)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages_of(spark, rows)).collect()}
    assert got == {i: f"quoted by all own {i}" for i in range(15)}


def test_empty_table(spark):
    assert extract_main_text(pages_of(spark, [])).collect() == []
