"""Derived web-archive records: content, links to their source, round trip."""

import glob
import gzip
import time
import zlib

import pytest

from quarry.llm.web_archive import derive, derived_records, digest, outlinks, visible_text, write_records

PAGE = """<!DOCTYPE html><html><head><title>A &amp; B</title><style>p{x:1}</style></head><body><!-- no --><script>var t="</p>";</script>
<h1>Häd</h1><p>one <b>t</b>wo &lt;3<br>three<p><a class=x href="/a?b=1&amp;c">link</a> <a href=plain>x</a></body></html>"""


def response(body, **headers):
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=iso-8859-1\r\nServer: made-up\r\n\r\n"
    return {"WARC-Type": "response", **{k.replace("_", "-"): v for k, v in headers.items()}}, head.encode() + body.encode("latin-1")


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        (*response(PAGE, WARC_Record_ID="<urn:uuid:1>", WARC_Target_URI="http://a.example/", WARC_Date="2026-01-02T03:04:05Z", WARC_Payload_Digest="sha1:GIVEN"), 1),
        (*response("", WARC_Record_ID="<urn:uuid:2>"), 2),
        ({"WARC-Type": "request"}, b"GET / HTTP/1.1", 3),
        ({"WARC-Type": "response"}, None, 4),
        (None, b"x", 5),
    ]
    df = spark.createDataFrame(rows, "headers map<string,string>, block binary, type int")
    return derived_records(df)


def test_records_link_to_their_source_and_hold_its_text(records):
    rows = {(r.refers_to, r.type): r for r in records.collect()}
    assert set(rows) == {(s, t) for s in ("<urn:uuid:1>", "<urn:uuid:2>", None) for t in ("metadata", "conversion")}
    text, facts = rows["<urn:uuid:1>", "conversion"], rows["<urn:uuid:1>", "metadata"]
    assert text.block == "Häd\none two <3\nthree\nlink x"
    assert text.target_uri == "http://a.example/" and text.headers["WARC-Date"] == "2026-01-02T03:04:05Z"
    assert "title: A & B\r\n" in facts.block and "http-server: made-up\r\n" in facts.block
    assert "outlink: /a?b=1&c\r\noutlink: plain\r\n" in facts.block
    for r in rows.values():
        data = r.block.encode()
        assert r.headers["WARC-Block-Digest"] == digest(data) and r.headers["Content-Length"] == str(len(data))
    assert text.headers["WARC-Source-Payload-Digest"] == "sha1:GIVEN"
    assert rows["<urn:uuid:2>", "conversion"].headers["WARC-Source-Payload-Digest"] == digest(b"")
    assert len({r.record_id for r in rows.values()}) == 6


def test_written_files_are_read_back_record_by_record(records, tmp_path):
    write_records(records, f"{tmp_path}/out")
    found = {}
    for name in glob.glob(f"{tmp_path}/out/*.gz"):
        data = gzip.open(name).read()
        while data:
            head, data = data.split(b"\r\n\r\n", 1)
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            found[fields["WARC-Record-ID"]] = data[:size].decode()
            assert version == "WARC/1.1" and data[size : size + 4] == b"\r\n\r\n"
            data = data[size + 4 :]
    assert found == {r.record_id: r.block for r in records.collect()}


def test_a_head_without_end_tag_hides_no_text():
    head = "<html><head><meta charset=utf-8><title>T</title><style>p{}</style>"
    for body in ("<body><p>shown</p>", "<p>shown", "shown", "</head><body>shown</body>"):
        assert visible_text(head + body) == "shown"


def test_broken_pages_take_linear_time(records):
    assert visible_text("<!-- " * 200_000) == ""
    assert visible_text("<a " * 200_000) == ""
    assert visible_text("a < b <3 <script>never closed") == "a < b <3"
    assert derived_records(records.sparkSession.createDataFrame([], "headers map<string,string>, block binary")).collect() == []


def derived(body, *fields):
    """The blocks of the records derived from one made-up response."""
    head = "\r\n".join(["HTTP/1.1 200 OK", *fields, "", ""])
    return {dict(r["headers"])["WARC-Type"]: r["block"] for r in derive({}, head.encode() + body)}


def test_odd_character_sets_end_no_job():
    for name in ("undefined", "idna", "hex", "no-such-set", "\"utf-8\"", "punycode", "utf-16"):
        assert "conversion" in derived("<p>ü".encode(), f"Content-Type: text/html; charset={name}")
    assert derived(b"<p>\xfc", "Content-Type: text/html; charset=undefined")["conversion"] == "\ufffd"


def test_tags_with_longer_names_hide_nothing():
    assert visible_text("<title-card>a</title-card><style-guide>b</style-guide><br-x>c") == "abc"
    assert visible_text("<title>gone</title ><p/>kept<STYLE\n>gone</style>") == "kept"


def test_packed_and_chunked_bodies_are_read():
    page = b"<p>hello " * 300
    text = visible_text(page.decode())
    chunked = b"".join(b"%x;note=1\r\n%s\r\n" % (len(c), c) for c in (page[:1000], page[1000:])) + b"0\r\n\r\n"
    bare = zlib.compressobj(wbits=-15)
    assert derived(chunked, "Transfer-Encoding: chunked")["conversion"] == text
    assert derived(gzip.compress(page), "Content-Encoding: gzip")["conversion"] == text
    assert derived(zlib.compress(page), "Content-Encoding: deflate")["conversion"] == text
    assert derived(bare.compress(page) + bare.flush(), "Content-Encoding: deflate")["conversion"] == text
    assert derived(page, "Content-Encoding: gzip", "Transfer-Encoding: chunked")["conversion"] == text
    assert derived(gzip.compress(page)[:-9], "Content-Encoding: gzip")["conversion"][:5] == "hello"


def test_only_texts_are_converted_and_all_header_fields_kept():
    image = derived(b"\x89PNG <title>no</title>", "Content-Type: image/png", "Set-Cookie: a=1", "Set-Cookie: b=2")
    assert set(image) == {"metadata"} and "title" not in image["metadata"]
    assert "http-set-cookie: a=1\r\nhttp-set-cookie: b=2\r\n" in image["metadata"]
    for kind in ("application/xhtml+xml", "application/ld+json", "TEXT/plain", ""):
        assert "conversion" in derived(b"x", f"Content-Type: {kind}")


def test_links_and_titles_of_broken_pages_take_linear_time():
    assert outlinks("<a data-href=no HREF = 'a b'><a\nhref=c>x</a><a href=\"d>e\"><a name=f>href=g") == ["a b", "c", "d>e"]
    began = time.process_time()
    for piece in ("<a ", "<title ", "<a href", "<a href=", "<title>", "</title ", '<a href="', "<a href='\" "):
        derived((piece * 50_000).encode())
    assert time.process_time() - began < 20
