"""Page, archive and vector jobs on small made-up tables."""

import base64
import hashlib
import time

import numpy as np
import pytest

from regdesk.llm import embeddings, pages, warc
from regdesk.llm.components import components

PAGE = """<html><head><title>t</title><style>p {{}}</style></head><body><nav><ul><li><a>{0} menu</a></li></ul></nav>
<div class="ad">Buy {0}</div><div id="main-{0}"><h1>Title {0}</h1><p>Fish &amp;  chips<br>no {0}<p>Last <b>bold</b> word
</div><div class="comments"><p>first!</p></div><footer>&copy; {0}</footer></body></html>"""


def test_main_text(spark):
    rows = [(i, f"http://h{i % 2}.example.com/{i}", PAGE.format(i)) for i in range(8)]
    rows += [(8, None, None), (9, "http://h0.example.com/x", ""), (10, "odd", "plain <b>text")]
    got = {r.page_id: (r.text, r.n_chars) for r in pages.main_text_report(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(8):
        text = f"Title {i}\nFish & chips no {i}\nLast bold word"
        assert got[i] == (text, len(text))
    assert got[8] == got[9] == ("", 0)
    assert got[10] == ("plain text", 10)


def test_title_and_lead_beside_the_body(spark):
    page = "<body><article><h1>Title {0}</h1><p>Lead {0}</p><div class='body'><p>" + "Long text {0}. " * 40 + "</p></div></article>"
    rows = [(i, f"http://h.example.com/{i}", page.format(i)) for i in range(6)]
    for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        assert r.text.split("\n")[:2] == [f"Title {r.page_id}", f"Lead {r.page_id}"] and r.text.count("Long text") == 40


def test_shared_notice_goes_and_marked_article_stays(spark):
    page = """<body><nav>Home</nav><div class="elementor-widget"><article><header><h1>Title {0}</h1></header><p>Text {0} of
    this page</p><div class="info">We move house in May.</div><p>End {0}</p></article></div><div class="ad">Buy</div></body>"""
    rows = [(i, f"http://h.example.com/{i}", page.format(i)) for i in range(40)]
    # Copies of one page do not make its text a template.
    rows += [(i, f"http://copies.example.com/{i}", page.format(7)) for i in range(40, 80)]
    got = {r.page_id: r.text for r in pages.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(40):
        assert got[i] == f"Title {i}\nText {i} of this page\nEnd {i}"
        assert got[i + 40] == "Title 7\nText 7 of this page\nWe move house in May.\nEnd 7"


def test_asides_within_lines_and_unclosed_tags():
    page = """<body class="no-sidebar"><div class="post with-comments"><p>See <a class="link" href="/x">this
    page</a> now<button>Share</button>, <span class="ad"><span>buy</span> it</span>please.<p class="notice">Old<p>Next
    <b class="promo">sale<p>Last</p><a class="ad" href="/y"><div>Deal</div>today</a>end</div><ul><li>one<li>two</ul>"""
    assert [text for _, aside, text in pages.blocks(page) if text and not aside] == [
        "See this page now, please.", "Next", "Last", "end", "one", "two"]


def texts_of(spark, *layouts):
    """Main texts by (layout, page) of pages made up from each layout, which has a host of its own."""
    rows = [(100 * i + k, f"http://h{i}.example.com/{k}", page.format(k)) for i, (page, n) in enumerate(layouts) for k in range(n)]
    return {divmod(r.page_id, 100): r.text for r in pages.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_doubtful_classes_and_unclosed_markup(spark):
    text = "<p>Text {0} of this page, and some more of it</p>"
    got = texts_of(
        spark,
        ("<div class='site-header'>My site</div><div class='entry-header'><h1>Title {0}</h1></div><div class='entry'>" + text + "</div>", 20),
        (text + "<p class='share-price'>Now at {0} crowns</p><div class='share-buttons'>Tell {0}</div>", 20),
        ("<table><tr><td class='menu'><a href='/'>Home {0}</a><td>" + text + "</table>", 20),
        (text + "<p>See <a title=\"x>page {0}</a> now</p>", 20))
    for k in range(20):
        line = f"Text {k} of this page, and some more of it"
        assert [got[i, k] for i in range(4)] == [f"Title {k}\n{line}", f"{line}\nNow at {k} crowns", line, f"{line}\nSee page {k} now"]


def test_small_hosts_and_optional_parts(spark):
    words = ["amber", "birch", "cedar", "delta", "ember", "fjord"]
    own = "".join(f"<p>{w} {{0}} stands alone</p>" for w in words)
    notice = "<div class='info'>We move house in May.</div>"
    got = texts_of(spark, (f"<h1>Title</h1>{notice}{own}", 2), ("<h1>Title</h1><div class='lead'>Lead</div><p>" + "same " * 50 + "</p><p>{0}</p>", 2))
    assert [got[0, k].count("We move") for k in (0, 1)] == [0, 0] and got[0, 1].startswith("Title\namber 1")
    assert got[1, 1].startswith("Title\nLead\nsame")  # versions of one article keep what they share

    rows = [(k, "http://h.example.com/", own.format(k) + (notice if k % 3 == 0 else "") + ("<p>A common line.</p>" if k % 2 else ""))
            for k in range(90)]
    for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        assert "We move" not in r.text and ("A common line." in r.text) == (r.page_id % 2 == 1)


def test_templates_joined_by_shares(spark, monkeypatch):
    layout = "<div class='info'>We move house in May.</div><p>{0} stands alone on its page</p>", 20
    small = texts_of(spark, layout)
    monkeypatch.setattr(pages, "BROADCAST_BYTES", -1)
    assert texts_of(spark, layout) == small == {(0, k): f"{k} stands alone on its page" for k in range(20)}


def test_deep_pages_take_time_in_proportion():
    begin = time.process_time()
    assert [text for *_, text in pages.blocks("<div><p>" * 40_000 + "deep" + "</i></section>" * 40_000)] == ["deep"]
    assert time.process_time() - begin < 10


def test_archives_round_trip(spark):
    html = ["<p>a", "<p>é\r\n\r\nWARC/1.1\r\n", "<p>a", None, "", "x" * 3_000_000]
    table = spark.createDataFrame([(i, f"http://h/{i}" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    first = {}
    got = {r.page_id: r for r in warc.archive_report(table).collect()}
    for i, h in enumerate(html):
        body = (h or "").encode()
        source = first.setdefault(body, i)
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert tuple(got[i])[1:5] == (len(body), digest, "response" if source == i else "revisit", None if source == i else source)


def test_archives_of_repeated_and_no_pages(spark):
    schema = "page_id long, url string, html string"
    twice = spark.createDataFrame([(1, "u", "same"), (1, "u", "same"), (2, "u", "same"), (None, "u", "other")], schema)
    got = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in warc.archive_report(twice).collect())
    assert got == [(0, "response", None), (1, "response", None), (1, "revisit", 1), (2, "revisit", 1)]
    assert warc.archive_report(twice.limit(0)).count() == 0


def test_archive_filters_and_payloads(spark, scratch):
    table = spark.createDataFrame([(1, "http://a", bytearray(b"one")), (2, "http://b", bytearray(b"one"))],
                                  "page_id long, url string, payload binary")
    assert warc.write_archives(table, scratch) == 2
    warc.register(spark)
    read = spark.read.format("warc").load(scratch)
    assert [(bytes(r.payload), r.target_uri) for r in read.where("record_type = 'response'").collect()] == [(b"one", "http://a")]
    assert read.where("target_uri = 'http://b'").first().refers_to == "<urn:page:1>"


def test_near_vectors(spark):
    chance = np.random.default_rng(2)
    base = chance.normal(size=(40, 64))
    close = np.concatenate([base] + [base[:10] + chance.normal(size=(10, 64)) * s for s in (0.05, 0.1, 0.2, 0.3)] + [base[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(close.astype(np.float32).astype(float))]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 64), (1003, [float("nan")] * 64), (1004, [None] * 64), (1005, [1.0, 2.0])]
    got = {r.vec_id: r for r in embeddings.near_vector_report(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert [got[i].n_links for i, _ in rows] == (linked.sum(axis=1) - 1).tolist()
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i, _ in odd)


@pytest.mark.parametrize("length", [64, 768])
def test_cells_part_unrelated_vectors_and_join_close_ones(length):
    chance = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one, other = unit(chance.normal(size=(2, 1000, length)).reshape(-1, length)).reshape(2, 1000, length)
    other = unit(other - (other * one).sum(axis=1, keepdims=True) * one)
    close = 0.951 * one + np.sqrt(1 - 0.951 ** 2) * other
    found, unrelated = np.zeros(1000, bool), 0
    for table in range(embeddings.TABLES):
        a, b = embeddings.cells(one, table), embeddings.cells(close, table)
        found |= (a[:, :1] == b).any(axis=1) | (b[:, :1] == a).any(axis=1)
        unrelated += (a[:, :1, None] == a.T[None]).sum() - 1000
    assert found.mean() >= 0.99
    assert unrelated / (1000 * 999 / 2) < 0.0002


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 130)}
