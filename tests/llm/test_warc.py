"""WARC derivatives: links to the source, digests and an exact round trip through files."""

from __future__ import annotations

import gzip
import json
import zlib

import pyarrow as pa
import pytest

from strata.llm import warc

PAGE = ('<html><head><title>A &amp; B</title><script>var x = "<p>";</script></head><body><p>One  <b>two</b></p>'
        '<a href="/x">link</a><a href="/x">again</a><!-- no --></body></html>')


def response(name: str, page: bytes, charset: str = "utf-8") -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset={charset}\r\nX-Own: 1\r\n\r\n".encode()
    return warc.build_record({"WARC-Type": "response", "WARC-Record-ID": f"<{name}>", "WARC-Target-URI": "http://a.example/é",
                              "WARC-Date": "2024-01-01T00:00:00Z"}, http + page)


def test_records_refer_to_their_response(spark):
    rows = [(1, 7, response("a", PAGE.encode())), (2, 7, response("b", "<p>é".encode("latin-1"), "latin-1")), (3, 7, None),
            (4, 7, b""), (5, 7, b"WARC/1.0\r\nWARC-Type: request\r\n\r\nGET"), (6, 7, response("c", b"", "nonsense")),
            (1, 7, response("a", PAGE.encode()))]
    found = warc.derivatives(spark.createDataFrame(rows, "page long, date long, record binary")).collect()
    by = {(r["page"], r["warc_type"]): r for r in found}
    assert len(found) == 8 and {page for page, _ in by} == {1, 2, 6}
    text, about = by[1, "conversion"], by[1, "metadata"]
    headers, block = warc.split_record(text["record"])
    assert block.decode() == "A & B\nOne two\nlinkagain"
    assert headers["WARC-Refers-To"] == text["refers_to"] == about["refers_to"] == "<a>"
    assert headers["WARC-Block-Digest"] == text["block_digest"] == warc.digest(block)
    facts = json.loads(warc.split_record(about["record"])[1])
    assert facts["Title"] == "A & B" and facts["Links"] == ["/x"] and facts["HTTP-Header"]["X-Own"] == "1"
    assert facts["Payload-Digest"] == text["source_digest"] == warc.digest(PAGE.encode())
    assert warc.split_record(by[2, "conversion"]["record"])[1].decode() == "é"


def test_written_records_read_back(spark, tmp_folder):
    rows = [(i, response(str(i), b"<p>text " * i)) for i in range(30)]
    made = warc.derivatives(spark.createDataFrame(rows, "page long, record binary").repartition(3))
    listing = warc.write_warc(made, tmp_folder)
    back = sorted(bytes(r["record"]) for r in warc.read_warc(spark, tmp_folder, listing).collect())
    assert back == sorted(bytes(r["record"]) for r in made.collect())
    assert warc.write_warc(made.limit(0), tmp_folder + "/none").count() == 0


def test_bare_angle_brackets_are_text():
    page = "<p>a < b</p><p>next paragraph</p><p>more <b>x</b> <3</p><?php no ?><!doctype html>"
    assert warc.page_text(page) == "a < b\nnext paragraph\nmore x <3"


def chunks(body: bytes) -> bytes:
    return b"".join(b"%x;n=1\r\n%s\r\n" % (len(body[i:i + 7]), body[i:i + 7]) for i in range(0, len(body), 7)) + b"0\r\n\r\n"


def brotli(body: bytes) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "brotli") as out:
        out.write(body)
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize("coding, coded", [
    ("gzip", gzip.compress), ("deflate", zlib.compress), ("deflate", lambda b: zlib.compress(b, wbits=-15)), ("br", brotli),
    ("gzip", lambda b: gzip.compress(b[:9]) + gzip.compress(b[9:])), ("gzip", bytes), ("identity", bytes)])
@pytest.mark.parametrize("sent", [chunks, bytes])
def test_bodies_are_decoded_as_sent(coding, coded, sent):
    page = "<p>één pagina</p><p>more</p>".encode("latin-1")
    http = f"HTTP/1.1 200 OK\r\ncontent-type: text/html; charset=latin-1\r\ncontent-encoding: {coding}\r\nTRANSFER-ENCODING: chunked\r\n\r\n"
    record = warc.build_record({"warc-type": "response", "warc-record-id": "<a>"}, http.encode() + sent(coded(page)))
    about, text = warc.derived_records(record)
    assert warc.split_record(text["record"])[1].decode() == "één pagina\nmore"
    assert text["refers_to"] == "<a>" and about["source_digest"] == warc.digest(coded(page))


def test_repeated_fields_are_all_kept():
    http = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nX-Own: 1\r\nset-cookie: b=2\r\nSet-Cookie: c=3\r\n\r\n<p>text"
    head = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Concurrent-To: <b>\r\nWARC-Concurrent-To: <c>\r\n\r\n"
    facts = json.loads(warc.split_record(warc.derived_records(head + http)[0]["record"])[1])
    assert facts["HTTP-Header"] == {"Set-Cookie": ["a=1", "b=2", "c=3"], "X-Own": "1"}
    assert facts["WARC-Header"]["WARC-Concurrent-To"] == ["<b>", "<c>"]


def test_broken_markup_of_a_very_long_page():
    for part in ("<a ", "<!-- ", "<script>", "<title>", "<title ", "<p"):
        page = "<p>seen</p>" + part * 300_000
        assert warc.page_text(page).startswith("seen") and warc.title_of(page) is None and warc.links_in(page) == []
        assert warc.links_in(page + ">") == []
    assert warc.page_text("one<!-- never closed <p>two") == "one"
    assert warc.title_of("<title>a &amp; b</title>") == "a & b"
    assert warc.links_in("<a class=x href='u'>v</a><img src=w><a href=u>") == ["u", "w"]
