"""Main text of invented web pages."""

from __future__ import annotations

import pytest

from sparkrecon.llm.extraction import main_text, match, outline, with_main_text


@pytest.mark.parametrize(
    "html,text",
    [
        ("<nav>menu</nav><article><h1>Title</h1><p><b>One<br>two &amp; <p>three<div class='comments'>me too</div></article><footer>end</footer>",
         "Title\n\nOne two &\n\nthree"),
        ("<body class='no-sidebar'><div class='with-sidebar'><p>kept</p></div><div class='left-sidebar'>gone</div>", "kept"),
        ("<body class='page has-sidebar'><main class='with-sidebar sidebar'><p>kept</p></main>", "kept"),
        ("<article><header><h1>Headline</h1></header><p class='share-price'>5</p><div class='related-work'>earlier</div></article>",
         "Headline\n\n5\n\nearlier"),
        ("<form id='page'><article>whole page in a form</article><input></form><form>search</form>", "whole page in a form"),
        ("<article>a<div class='share-buttons'>b</div><div class='related posts'>c</div><aside>d</aside>e</article>", "a\n\ne"),
        ("<script>var a = '</p>';</script><p>a  b\n c</p>&lt;d&gt;", "a b c\n\n<d>"),
        (None, ""),
        ("", ""),
        ("<div>" * 30_000 + "deep<nav>menu</nav>" + "</div>" * 30_000, "deep"),
    ],
)
def test_roles(html, text):
    assert main_text(html) == text


def page(i: int, layout: str = "a") -> str:
    """A page whose template has no telling names: only what repeats gives it away."""
    if layout == "b":
        return f"<table><tr><td>Old site</td></tr></table><dl><dd>entry {i}</dd></dl>"
    extra = f"<section>more {i}</section>" if i % 2 else ""
    return (
        f"<div><span>My</span> site</div><div class='x1'><a>Home</a><p>About us</p></div>{extra}"
        f"<div class='x2'><p>text {i}</p><p>About us</p><h2>part</h2><p>end {i}</p></div><div class='x3'>All rights reserved</div>"
    )


def test_what_repeats_is_the_template(spark):
    rows = [(i, f"http://one.example/{i}", page(i)) for i in range(40)]
    rows += [(100 + i, f"http://one.example/old/{i}", page(i, "b")) for i in range(12)]
    rows += [(200, "http://two.example/", page(1)), (201, None, page(2)), (202, "http://one.example/x", None)]
    # Copies of one page are no evidence, and a marked article keeps what few pages share.
    rows += [(300 + i, "http://copies.example/same", "<p>same text</p>") for i in range(20)]
    rows += [(400 + i, f"http://news.example/{i}", f"<article><p>quoted</p><p>{i}</p></article>") for i in range(5)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7)
    found = {r["row"]["page_id"]: r["text"] for r in with_main_text(table).collect()}
    assert len(found) == len(rows)
    for i in range(40):
        # The words 'About us' and 'part' of the last box are on every page at this place.
        assert found[i] == "\n\n".join([f"more {i}"] * (i % 2) + [f"text {i}", f"end {i}"])
    assert all(found[100 + i] == f"entry {i}" for i in range(12))
    assert found[200].startswith("My site") and found[201].endswith("reserved") and found[202] == ""
    assert {found[300 + i] for i in range(20)} == {"same text"}
    assert all(found[400 + i] == f"quoted\n\n{i}" for i in range(5))


def test_matching_keeps_order():
    a, b = outline("<ul>1</ul><ol>2</ol><dl>3</dl><h1>4</h1>"), outline("<dl>3</dl><ul>1</ul><h1>4</h1><ol>2</ol>")
    size, equal = match(a, b)
    # The root, and the longest run of places in the same order: ul and ol or h1.
    assert size == 4 and len(equal) == 2


def test_no_pages(spark):
    assert with_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
