"""Main text of pages, and archives written and read back. All pages are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib

import pytest

from starcast.llm import page_text, web_archive

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head>
<body class="page-3"><header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div><div class="ad">Buy now</div>
{main}<div id="comments"><p>First!</p></div><aside>More</aside><form><p>Sign up</p></form>
<footer>&copy; Site</footer></body></html>"""


def page(main: str) -> str:
    return PAGE.format(main=main)


def texts(spark, pages):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return {r["page_id"]: r["text"] for r in page_text.extract(rows).collect()}


def test_blocks_of_the_article_only(spark):
    article = ("<article><h1>A &amp; B</h1><p><b>One\n  two<br><p>Thr&eacute;e <i>four</i>five</p>"
               "<ul><li>six<li>seven</ul><div class='share'>Tweet</div></article>")
    assert texts(spark, [("http://a.example/1", page(article))])[0] == "A & B\n\nOne two\n\nThrée fourfive\n\nsix\n\nseven"


def test_hosts_agree_on_a_container(spark):
    long = "<div class='story s{0}'><p>" + "Words of the story go on. " * 20 + "</p></div><div class='teaser'><p>{1}</p></div>"
    pages = [("http://h.example/" + str(i), page(long.format(i, "Short."))) for i in range(5)]
    # On this page the other block is longer, but the host's pages agree where the story is.
    pages.append(("http://H.example/x", page("<div class='story s9'><p>Tiny.</p></div><div class='teaser'><p>"
                                              + "Elsewhere. " * 50 + "</p></div>")))
    got = texts(spark, pages)
    assert got[5] == "Tiny."
    assert got[0] == " ".join(["Words of the story go on."] * 20)


STORY = "Words of the story go on. " * 20


@pytest.mark.parametrize("start, end", [
    ("<div class='content has-sidebar'>", "</div>"), ("<div id='search-results-page'>", "</div>"), ("<form id='aspnetForm'>", "</form>"),
    ("<form><div class='with-comments'><main>", "</main></div></form>"),
    ("<div class='sidebar'><article><h1>Story</h1>", "</article></div>")])
def test_wrappers_of_the_article_are_no_noise(start, end):
    html = page(f"{start}<p>{STORY}</p><div class='sidebar'>Elsewhere</div>{end}")
    assert page_text.text_within(html, page_text.best_path(html)).removeprefix("Story\n\n") == STORY.strip()


@pytest.mark.parametrize("main, want", [
    ("<div class='post'><h1>Title</h1><div class='body'><p>{0}</p></div></div>", ["Title", STORY]),
    ("<div class='post'><div class='top'><h1>Title</h1></div><div class='body'><h2>Part</h2><p>{0}</p></div></div>", ["Title", "Part", STORY]),
    ("<h1>Title</h1><div class='body'><p>{0}</p></div>", ["Title", STORY]),
    ("<div class='post'><p>Lead.</p><ul><li>{0}</ul></div>", ["Lead.", STORY]),
    ("<div class='post'><p>Lead.</p><table><tr><td>{0}</table><p>End.</p></div>", ["Lead.", STORY, "End."]),
    ("<div class='post'><p>Lead.</p><blockquote><p>{0}</p></blockquote></div>", ["Lead.", STORY]),
    ("<div class='post'><p>Lead.</p><div><div class='body'><p>{0}</p></div></div></div>", ["Lead.", STORY])])
def test_articles_keep_their_headline_and_lead(spark, main, want):
    story = "<div class='teaser'><p>Elsewhere.</p></div>" if "post" in main else ""
    pages = [(f"http://a.example/{i}", page(main.format(STORY) + story)) for i in range(2)]
    assert texts(spark, pages)[1] == "\n\n".join(t.strip() for t in want)


def test_long_comments_and_notices_stay_out():
    html = page(f"<div class='story'><p>{STORY}</p></div><div class='comments-area'><article class='comment'>{'I agree. ' * 500}</article></div>")
    assert page_text.text_within(html, page_text.best_path(html)) == STORY.strip()
    assert page_text.text_within("<div class='cookie-notice'><p>We use cookies</p></div>", None) == ""


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    pages = [(None, None), ("x", ""), (None, "just text"), ("http://a.example", "<p>unclosed <b>tag"), ("http://b.example", deep),
             ("http://c.example", "<script>only()"), ("http://c.example", "</p></div> 1 < 2 &unknown; <"), (None, None)]
    got = texts(spark, pages)
    assert [got[i] for i in range(8)] == ["", "", "just text", "unclosed tag", "deep", "", "1 < 2 &unknown; <", ""]
    empty = spark.createDataFrame([], "page_id long, url string, html string, text string")
    assert page_text.extract(empty).columns == ["page_id", "url", "html", "text"]
    assert page_text.extract(empty).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    pages = {1: "same", 2: "same", 9: "same", 3: "é" * 100_000, 4: None, 5: "", 6: "a\r\n\r\nb", 7: "WARC/1.1\r\n\r\n"}
    rows = spark.createDataFrame([(i, f"http://a.example/{i}\n", h) for i, h in pages.items()],
                                 "page_id long, url string, html string").repartition(3)
    files = web_archive.write_archives(rows, str(tmp_path / "w"), archive_bytes=200)
    assert sum(r["records"] for r in files.collect()) == len(pages)
    got = {r["page_id"]: r for r in web_archive.read_archives(files).collect()}
    assert got.keys() == pages.keys()
    for i, html in pages.items():
        raw = (html or "").encode()
        r = got[i]
        newest = max(k for k, h in pages.items() if (h or "") == (html or ""))
        assert (r["payload_bytes"], r["payload_digest"]) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if newest == i else ("revisit", newest))
        assert r["payload"] is None if newest != i else bytes(r["payload"]) == raw
    none = web_archive.write_archives(rows.limit(0), str(tmp_path / "none"))
    assert web_archive.read_archives(none).count() == 0


def test_damaged_archives_are_errors():
    record = web_archive._record(1, "u", b"hello world", None, "2026-01-01T00:00:00Z")
    assert len(list(web_archive.read_records(io.BytesIO(record * 3)))) == 3
    with pytest.raises(ValueError, match="ends inside"):
        list(web_archive.read_records(io.BytesIO(record[:-12])))
    changed = zlib.compress(zlib.decompress(record, 31).replace(b"hello", b"jello"), wbits=31)
    with pytest.raises(ValueError, match="digest"):
        list(web_archive.read_records(io.BytesIO(changed)))
