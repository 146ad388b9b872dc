"""Main text of made-up pages of several layouts."""

from __future__ import annotations

import json
import random
from functools import reduce

import pytest

from lectern.llm import page_wrappers
from lectern.llm.page_wrappers import expression, merge, packed, read_page

PAGES = "page_id long, url string, html string, host string, wrapper string"


def blocks(pick: random.Random) -> list[str]:
    return [" ".join(f"word{pick.randrange(900)}" for _ in range(pick.randint(3, 30))) for _ in range(pick.randint(1, 9))]


def semantic(n: int, text: list[str]) -> str:
    advert = '<div class="promo-box">Buy now</div>' if n % 3 else ""
    return (f"<!DOCTYPE html><html><head><title>{text[0]}</title><script>if (a < b) '</p>'</script></head>"
            f"<body class='has-sidebar'><header><h1>Our site</h1></header><nav><a href='/{n}'>Menu {n}</a></nav>"
            f"<article id='post-{n}'><h1>{text[0]}</h1>" + advert.join(f"<p>{t}" for t in text[1:]) +
            f"<form><label>Mail</label><input></form><section class='comments'><p>Reader {n} says no</section></article>"
            f"<aside>Also read {n}</aside><footer>&copy; {n}</footer>")


def plain(n: int, text: list[str]) -> str:
    """Tables without names; the menu has a varying number of links."""
    menu = "".join(f"<li><a href='{i}'>Part {i} of {n}</a></li>" for i in range(n % 7 + 1))
    return (f"<table><tr><td><ul>{menu}</ul><td>" + "<br>".join(["", *(f"<P>{t}</P>" for t in text)]) +
            "<td>Opening hours are nine to five on all days but Sunday</table><div>All rights reserved</div>")


def cards(n: int, text: list[str]) -> str:
    return "<div class='top'>Welcome back</div><div class='body x1'>" + \
        "<div class='sep'><a>More</a></div>".join(f"<div class='card'><span>{t}</span></div>" for t in text) + "</div>"


@pytest.fixture(scope="module")
def pages(spark):
    pick, rows, want = random.Random(1), [], {}
    for n in range(240):
        host, layout = [("a.example.com", semantic), ("b.example.com", plain), ("c.example.com", cards)][min(n % 5, 2)]
        text = blocks(pick)
        want[n] = "\n".join(text)
        rows.append((n, f"https://user@{host.upper()}:80/{n}?u=http://x", layout(n, text), "x", None))
    rows += [(900, "http://a.example.com/", None, "x", "x"), (901, None, "", "x", "x"), (902, "no address", "Just text &lt;b&gt; &eacute;&nbsp;&#x1F389;", "x", "x"),
             rows[0], (None, "http://one.example.com", "<p>One <i>on</i>ly\n page<p>5 < 6 & 7 <!-- not <p>this</p>", "x", "x"),
             (903, "http://deep.example.com", "<div>" * 5000 + "deep" + "</div>" * 10 + "<p>" + "long " * 50000, "x", "x")]
    want |= {900: "", 901: "", 902: "Just text <b> é 🎉", None: "One only page\n5 < 6 & 7", 903: "deep\n" + " ".join(["long"] * 50000)}
    return spark.createDataFrame(rows, PAGES).repartition(5).cache(), want


def test_main_text(pages, monkeypatch):
    monkeypatch.setattr(page_wrappers, "HELD_HOSTS", 2)
    frame, want = pages
    wrappers = page_wrappers.infer_wrappers(frame).cache()
    found = page_wrappers.extract_text(frame, wrappers).collect()
    assert len(found) == frame.count()
    assert {r["page_id"]: r["text"] for r in found} == want


def test_a_page_without_the_usual_article(spark):
    texts = [blocks(random.Random(n)) for n in range(6)]
    rows = [(n, "http://h.example.com", semantic(n, text)) for n, text in enumerate(texts)]
    rows.append((9, "http://h.example.com", "<nav>Menu</nav><div><p>A plain notice of some length</div><footer>End</footer>"))
    frame = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_wrappers.extract_text(frame, page_wrappers.infer_wrappers(frame)).collect()}
    assert found == {n: "\n".join(text) for n, text in enumerate(texts)} | {9: "A plain notice of some length"}


def wrapper_of(*pages: str) -> str:
    return expression(json.dumps(packed(reduce(merge, [read_page(p)[0] for p in pages]))))


def test_mismatches_become_optional_or_repeated():
    part, line = "<section>a</section>", "<div>b</div>"
    assert wrapper_of(part + line, part + line) == "body(section(#) div(#))"
    assert wrapper_of(part + line, line) == "body(section(#)? div(#))"
    assert wrapper_of(part, part * 3, part * 2) == "body(section(#)+)"
    assert wrapper_of(part + line, (part + line) * 3) == "body((section(#)? div(#)?)+)"
    assert wrapper_of("one<br>two", "three") == "body(#)"


def test_empty_table(spark, pages):
    none = pages[0].limit(0)
    assert page_wrappers.extract_text(none, page_wrappers.infer_wrappers(none)).count() == 0
