"""Web archives and article text over small pages made up for these tests."""

from __future__ import annotations

import hashlib

from profitloom.llm import article_text, warc

PAGES = "page_id long, url string, html string, size int"


def test_archives_round_trip(spark):
    long = "<p>é" + "x" * 1200
    rows = [(1, "http://a/1", long, 0), (2, None, long, 0), (3, "http://a/3", "short", 0), (4, "u", "short", 0),
            (5, "http://a/\r\nX: 1", None, 0), (6, "", "", 0), (7, "v", long, 0), (7, "v", long, 0), (None, "n", "z", 0)]
    index = warc.write_archives(spark.createDataFrame(rows, PAGES), frame_bytes=2000)
    got = warc.read_archives(spark, index).collect()
    assert len(got) == len(rows)
    by_id = {r["page_id"]: r for r in got}
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        r = by_id[page_id]
        assert r["payload_bytes"] == len(payload) and r["payload_digest"] == hashlib.sha1(payload).hexdigest()
        revisit = page_id in (1, 2)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 7) if revisit else ("response", None))
        assert revisit or bytes(r["payload"]) == payload
    place = index.where("page_id = 3").first()
    one = warc.read_record(place["archive"], place["frame_start"], place["offset"], place["length"])
    assert one.endswith(b"\r\n\r\nshort\r\n\r\n") and b"<urn:page:3>" in one


def test_empty_table_gives_no_records(spark):
    index = warc.write_archives(spark.createDataFrame([], PAGES))
    assert warc.read_archives(spark, index).count() == 0


def test_article_without_furniture():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
    <nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-banner">We use cookies on this site</div>
    <main><article><h1>A long enough heading</h1><p>First &amp; <b>bold</b>
    words&nbsp;here, and then some more of them.<br><p>Second paragraph, also with a good number of words.
    <script>var a = "</p>";</script></article></main>
    <section id="comments"><p>A reader's comment that is rather long, longer than the article's paragraphs are.</p></section>
    <aside>Read also</aside><footer>&copy; us</footer></body></html>"""
    assert article_text.main_text(page) == (
        "A long enough heading\n\nFirst & bold words here, and then some more of them.\n\n"
        "Second paragraph, also with a good number of words.")


def test_short_parts_of_an_article_stay():
    long = ["long text " * 25] * 10
    body = "".join(f"<p>{x}</p>" for x in long)
    links = "<ul>" + "<li><a href=/>Elsewhere</a></li>" * 9 + "</ul>"
    title = "A headline of about sixty characters, as they often are here"
    for outer, beside in (("main", ""), ("main", links), ("div", ""), ("div", links)):
        page = f"<body>{beside}<{outer}><h1>{title}</h1><div>{body}</div></{outer}>{beside}</body>"
        assert article_text.main_text(page).split("\n\n") == [title, *(x.strip() for x in long)]
    short = "Short text. " * 10
    page = f"<body>{links}<article><section>{body}</section><section><h2>Two</h2><p>{short}</p><p>{short}</p></section>" \
           f"<section>{body}</section></article></body>"
    assert article_text.main_text(page).split("\n\n") == [
        *(x.strip() for x in long), "Two", short.strip(), short.strip(), *(x.strip() for x in long)]


def test_unclosed_furniture_ends_like_other_elements():
    for page in (
        "<p class=notice>We use cookies<p>First paragraph</p><p>Second</p>",
        "<div><p class=notice>We use cookies</div><p>First paragraph</p><p>Second</p>",
        "<ul><li class=ad>Buy<li>First paragraph</ul><p>Second",
        "<table><tr><td class=ad>Buy<td>First paragraph</table><p>Second",
        "<table><thead class=ad><tr><td>Buy<tbody><tr><td>First paragraph</table><p>Second",
        "<dl><dt class=ad>Buy<dd>First paragraph</dl><p>Second",
        "<nav><a href=/>Home</a><body><p>First paragraph<p>Second",
        "<div class=ad>Buy <b>now</b></b></span> or never</div><p>First paragraph<p>Second",
        "<ul><li>First paragraph<nav><ul><li>Home<li>Up</ul></nav></ul><p>Second",
    ):
        assert article_text.main_text(f"<article>{page}</article>") == "First paragraph\n\nSecond", page
    assert article_text.main_text("<head><meta charset=utf-8><title>T</title><p>First paragraph<p>Second") == (
        "First paragraph\n\nSecond")


def test_wrappers_named_like_furniture_stay():
    text = "<h1>Headline</h1><p>" + "First text. " * 20 + "</p><p>" + "More text. " * 20 + "</p>"
    want = ["Headline", ("First text. " * 20).strip(), ("More text. " * 20).strip()]
    comments = "<div id=comments><article class=comment-body><p>" + "A reader's words. " * 60 + "</p></article></div>"
    side = "<div class=right-sidebar><p>Short words beside it</p></div><div class=ad>Buy</div>"
    widgets = "".join(f'<div class="elementor-widget elementor-widget-{x}' for x in (
        'heading"><h1>Headline</h1></div>', f'text-editor"><p>{want[1]}</p></div>', f'text-editor"><p>{want[2]}</p></div>'))
    for page in (
        f"<div class=content-with-sidebar>{text}{side}</div>",
        f"<div class=layout-sidebar-right><article>{text}</article>{side}{comments}</div>",
        f"<body class=search-results-page><div class=search-results-page>{text}</div>{side}<p>(c) us</p>",
        f"<div class=page>{widgets}{side}</div>",
        f"<article>{text}</article>{comments}",
        f"<article>{text}</article><div class=related-posts>{'Text beside the article. ' * 40}</div>",
        f"<main>{widgets}</main>{side}",
        f"<div>{text}</div>{comments}",
    ):
        assert article_text.main_text(page).split("\n\n")[:3] == want, page
        assert not any(x in article_text.main_text(page) for x in ("reader", "beside", "Buy")), page
    assert article_text.main_text("<div class=cookie-banner>We use cookies</div><div class=ad>Buy</div>") == ""


def test_odd_pages(spark):
    rows = [(1, "u", None, 0), (2, None, "", 0), (3, "u", "<div" * 50, 0), (4, "u", "<b>" * 5000 + "deep", 0), (4, "u", "plain", 0)]
    got = article_text.extract_articles(spark.createDataFrame(rows, PAGES)).collect()
    assert len(got) == 5 and all(r["n_chars"] == len(r["text"]) for r in got)
    assert sorted(r["text"] for r in got if r["page_id"] != 3) == ["", "", "deep", "plain"]
