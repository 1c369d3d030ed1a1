"""Web archive files with the forms that crawlers write (all pages made up for the tests)."""

import gzip

from callboard.sources.web_archive import import_archives, page_of


def record(kind, name, block, extra=""):
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Target-URI: https://a.example/é\r\n"
    return f"{head}WARC-Date: 2026-01-05T10:00:00.000007Z\r\n{extra}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def response(body, *fields, status=200):
    return "\r\n".join([f"HTTP/1.1 {status} Any", *fields, "", ""]).encode() + body


def test_bodies_as_sent():
    text = "Zoë\r\n\r\nWARC/1.0\n"
    body = text.encode()
    assert page_of(response(body)) == page_of(response(gzip.compress(body), "Content-Encoding: gzip")) == (200, text)
    chunks = b"4;x=1\r\n" + body[:4] + b"\r\n" + f"{len(body) - 4:x}".encode() + b"\r\n" + body[4:] + b"\r\n0\r\n\r\n"
    sent = "Transfer-Encoding: chunked"
    assert page_of(response(chunks, sent)) == page_of(response(body, sent)) == (200, text)
    assert page_of(response("é".encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1", status=404)) == (404, "é")
    assert page_of(response(b"x", "Content-Type: text/html; charset=none-such")) == (200, "x")
    assert page_of(response(b"\x1f\x8b damaged")) == (200, "\x1f\ufffd damaged")
    assert page_of(response(b"")) == (200, "") and page_of(b"no response") is None


def test_revisits_wait_for_their_record(spark, tmp_path):
    one, two, table = tmp_path / "one", tmp_path / "two", str(tmp_path / "pages")
    one.mkdir(), two.mkdir()
    revisits = [record("revisit", f"capture:{n}", response(b"", status=203), "WARC-Refers-To: <urn:capture:1>\r\n") for n in (2, 3)]
    # Each record is packed on its own, as crawlers do it.
    (one / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, [record("warcinfo", "uuid:0", b"software: x\r\n"), revisits[0]])))
    assert import_archives(spark, str(one), table).count() == 0
    pages = [record("response", "capture:1", response(b"<p>Page</p>")), record("response", "uuid:7f-12", response(b"")), revisits[1]]
    (two / "b.warc").write_bytes(b"".join(pages))
    assert import_archives(spark, str(two), table).count() == 3
    found = import_archives(spark, str(one), table).collect()
    assert len(found) == import_archives(spark, str(two), table).count() == 4
    assert {r.page_id: (r.html, r.status) for r in found if r.page_id in (1, 2, 3)} == {1: ("<p>Page</p>", 200), 2: ("<p>Page</p>", 203), 3: ("<p>Page</p>", 203)}
    assert [r.html for r in found if r.page_id not in (1, 2, 3)] == [""]
    assert {r.url for r in found} == {"https://a.example/é"} and {r.fetched_at.microsecond for r in found} == {7}
