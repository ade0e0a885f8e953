"""Page operators on small pages made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import pytest
import zstandard

from engagekit.llm import html, urls, warc
from engagekit.llm.rawfiles import read_files
from engagekit.session import scratch_path


def shown(page: str) -> str:
    return html.visible_text(page.encode())[0]


def test_layout():
    assert shown("<title>no</title><h1>A&amp;B</h1><p>one<br>two<p>three <b>bold</b><script>x='<p>'</script>") == (
        "A&B\n\none\ntwo\n\nthree bold")
    assert shown("<ul><li>a<li>b<ol><li>c</ol></ul><div hidden>no</div><p style='display: none'>no</p>end") == (
        "- a\n- b\n  1. c\n\nend")
    assert shown("<table><tr><th>Name<th>Age<tr><td>Bo<td>7</table>") == "Name  Age\nBo    7"
    assert shown("<pre>a\n  b</pre>") == "a\n  b"
    assert shown("") == "" == html.visible_text(None)[0]
    assert shown("<div>" * 20_000 + "deep") == "deep"


def test_text_that_stays_visible():
    assert shown('<p class="nav hidden lg:flex">a</p><p title="the hidden valley">b</p><p data-hidden=1>c</p>') == "a\n\nb\n\nc"
    assert shown("<p hidden>a</p><p HIDDEN=''>b</p><p id=x style='color:red; display: none'>c</p>d") == "d"
    assert shown("<head><title>T</title><p>Text") == "Text" == shown("<html><head><meta charset=utf-8>\nText")
    assert shown("<table>one <tr>two<td>a</td><td>b</td></tr><p>three</p></table>").split() == ["one", "two", "three", "a", "b"]
    assert shown("<table><td>a</table>") == "a"


def test_visible_inside_invisible():
    assert shown("<div style='visibility:hidden'>a<p style='visibility: visible'>b</p>c</div>d") == "b\n\nd"
    assert shown("<div style='display:none'>a<p style='visibility: visible'>b</p></div>d") == "d"


def test_fields_lists_and_nested_tables():
    assert shown("Note<textarea>a &lt; b</textarea>, <select><option>red<option>blue</select>") == "Note a < b , red blue"
    assert shown("<ol start=3><li>c<li>d</ol>") == "3. c\n4. d"
    assert shown("<table><tr><td>x<td><table><tr><td>a<td>b<tr><td>cc<td>d</table></table>") == "x  a   b\n   cc  d"
    for tags in ("<ul><li>", "<table><tr><td>"):
        assert shown(tags * 3000 + "deep").split()[-1] == "deep"


def test_table_of_pages(spark):
    rows = [(1, "<p>a", "x"), (1, "<p>a", "x"), (2, None, None), (3, "", "y"), (None, "<p>b", "z")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = html.page_text(pages.drop("text")).collect()
    assert sorted((r.page_id or 0, r.text) for r in found) == [(0, "b"), (1, "a"), (1, "a"), (2, ""), (3, "")]
    assert html.page_text(pages).columns == ["page_id", "text"] and html.page_text(pages.limit(0)).count() == 0


def test_rules_and_reputation(spark):
    pages = spark.createDataFrame(
        [(1, "https://Sub.Bad.org/a?q"), (2, "http://good.org"), (3, "http://x.net/es/1"), (4, None), (5, "no address"),
         (6, "https://unknown.bad.org/b"), (6, "https://unknown.bad.org/b")], "page_id long, url string")
    outcomes = spark.createDataFrame([("http://sub.bad.org/1", True)] * 60 + [("http://good.org/1", False)] * 60
                                     + [(None, True)], "url string, bad boolean")
    rows = {r.page_id: r for r in urls.judge(pages, outcomes, [("allow", "net/"), ("block", "net/es/")]).collect()}
    assert {i: r.verdict for i, r in rows.items()} == {1: "block", 2: "allow", 3: "block", 4: "allow", 5: "allow", 6: "block"}
    assert (rows[1].host, rows[1].path, rows[3].rule, rows[4].host, rows[5].path) == ("sub.bad.org", "/a", "net/es/", "", "")
    assert urls.judge(pages, outcomes.limit(0), []).count() == 7


def test_hosts_without_outcomes(spark):
    outcomes = spark.createDataFrame(
        [("http://a.bad.org/1", True)] * 60 + [("http://10.0.3.4/1", True)] * 60
        + [(f"http://{host}/1", False) for host in ("good.org", "fine.org", "b.net", "20.0.0.1") for _ in range(60)],
        "url string, bad boolean")
    hosts = ("new.bad.org:8080", "new.good.org", "other.org", "new.net", "new.info", "99.1.3.4")
    pages = spark.createDataFrame([(f"http://{host}/",) for host in hosts], "url string")
    rows = {r.host: r for r in urls.judge(pages, outcomes, []).collect()}
    assert [host for host in hosts if rows[host].verdict == "block"] == ["new.bad.org:8080"]
    assert rows["new.info"].rate == 120 / 360 and rows["new.net"].rate < rows["other.org"].rate


def test_archives(spark):
    pages = {1: "<p>same</p>", 2: "<p>same</p>", 3: None, 4: "", 5: "é\r\n\r\nWARC/1.1" * 3000}
    rows = [(i, "http://a.org/\n x" if i > 1 else None, text) for i, text in pages.items()]
    path = scratch_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.record: r for r in warc.read_archives(spark, path).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}
    for i, row in found.items():
        payload = (pages[i] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), digest)
        assert row.payload == (None if row.refers_to else payload.decode())


def test_archives_of_bounded_size(spark):
    rows = spark.range(300).selectExpr("id AS page_id", "concat('http://a.org/', id) AS url",
                                       "concat('<p>', sha2(string(id % 250), 512)) AS html").coalesce(1)
    path = scratch_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows.collect(), rows.schema), path, file_bytes=2000)
    sizes = [len(r.content) for r in read_files(spark, path).collect()]
    assert len(sizes) > 10
    found = {r.record: (r.payload, r.refers_to) for r in warc.read_archives(spark, path).collect()}
    assert found == {r.page_id: (None, r.page_id + 250) if r.page_id < 50 else (r.html, None) for r in rows.collect()}
    warc.write_archives(rows.limit(0), empty := scratch_path(spark, "archives"))
    assert warc.read_archives(spark, empty).count() == 0


def test_records_of_other_crawlers():
    """Records made up for the test, as other writers lay them out."""
    def made(kind: str, block: bytes, more: str = "", media: str = "application/http; msgtype=response") -> bytes:
        head = (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:12-34>\r\n{more}"
                f"Content-Type: {media}\r\nContent-Length: {len(block)}\r\n\r\n")
        return head.encode() + block + b"\r\n\r\n"

    assert warc.parse(made("warcinfo", b"software: x\r\n", media="application/warc-fields")) is None
    assert warc.parse(made("request", b"GET / HTTP/1.1\r\n\r\n")) is None
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n4\r\nWiki\r\n6;x=1\r\npedia \r\n0\r\n\r\n"
    assert warc.parse(made("response", chunked))[2::4] == (10, "Wikipedia ")
    frame = zstandard.ZstdCompressor(write_content_size=False).compressobj()
    content = frame.compress(made("response", chunked)) + frame.flush()
    assert [warc.parse(r)[0] for r in warc.records(memoryview(content))] == [None]


def test_damaged_record_is_refused():
    good = warc.record(1, "http://a.org", b"text", None, "2024-01-01T00:00:00Z")
    assert warc.parse(good)[0] == 1
    with pytest.raises(ValueError):
        warc.parse(good.replace(b"text", b"next"))


def test_cut_off_pages_take_no_time():
    """A page that ends inside a tag, with many quotes and with many opened tags before it."""
    import time

    start = time.process_time()
    for tail in ("<a title=\"" + "x' \" " * 200_000, "<a \"" * 200_000, "<!--" + "<a " * 200_000):
        assert html.visible_text(f"<p>Seen</p>{tail}".encode()) == ("Seen",)
    assert time.process_time() - start < 3
    assert html.visible_text(b"<p>One<!-- no --!> two</p>") == ("One two",)
