"""Derived WARC records: links, digests, encodings, and files that parse."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import re

from starsift.llm import warc_derivatives as warc


def response(number, block, **headers):
    named = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:uuid:{number}>", "WARC-Target-URI": "http://x.example/",
             "WARC-Date": "2024-01-02T03:04:05Z"} | {k.replace("_", "-"): v for k, v in headers.items()}
    return named, block


HTML = "<html><body><p>Grüße &amp; more<p>two</body></html>".encode()
PLAIN = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: 1\r\nX-A: 2\r\n\r\n" + HTML


def rows():
    packed = gzip.compress(HTML)
    chunked = b"%x\r\n%s\r\n%x;x=y\r\n%s\r\n0\r\n\r\n" % (9, packed[:9], len(packed) - 9, packed[9:])
    coded = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n" + chunked
    latin = "HTTP/1.1 200 OK\r\nContent-Type: text/plain; charset=latin-1\r\n\r\nGrüße".encode("latin-1")
    digest = "sha1:" + base64.b32encode(hashlib.sha1(HTML).digest()).decode()
    return [response(1, PLAIN, WARC_Payload_Digest=digest), response(2, coded), response(3, latin),
            response(4, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"), response(5, None),
            response(6, PLAIN, WARC_Type="request"), response(7, PLAIN, WARC_Payload_Digest="sha1:AAAA"),
            response(8, coded[:-30]), (None, PLAIN), response(1, PLAIN, WARC_Payload_Digest=digest)]


def test_records(spark):
    made = warc.derive_records(spark.createDataFrame(rows(), "headers map<string,string>, block binary")).collect()
    text = {r.refers_to[10:-1]: r.block for r in made if r.warc_type == "conversion"}
    about = {r.refers_to[10:-1]: r for r in made if r.warc_type == "metadata"}
    assert set(about) == {"1", "2", "3", "4", "5", "7", "8"} and set(text) == {"1", "2", "3", "7", "8"}
    assert text["1"] == text["2"] == "Grüße & more\ntwo" and text["3"] == "Grüße"
    assert "http-header-X-A: 1\r\nhttp-header-X-A: 2" in about["1"].block
    assert "payload-matches-digest: yes" in about["1"].block and "payload-matches-digest: no" in about["7"].block
    (conversion,) = {r.record_id for r in made if r.warc_type == "conversion" and r.refers_to == "<urn:uuid:1>"}
    assert f"conversion: {conversion}" in about["1"].block
    assert len(made) == 14


def test_files_hold_whole_records(spark, tmp_path):
    made = warc.derive_records(spark.createDataFrame(rows(), "headers map<string,string>, block binary"))
    warc.write_records(made, str(tmp_path / "out"))
    found = 0
    for name in glob.glob(str(tmp_path / "out" / "part-*")):
        data, at = open(name, "rb").read(), 0
        while at < len(data):
            head = data[at:data.index(b"\r\n\r\n", at)].decode()
            assert head.startswith("WARC/1.1\r\n")
            start = at + len(head.encode()) + 4
            block = data[start:start + int(re.search(r"Content-Length: (\d+)", head)[1])]
            digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
            assert f"WARC-Block-Digest: sha1:{digest}" in head
            at = start + len(block) + 4
            assert data[at - 4:at] == b"\r\n\r\n"
            found += 1
    assert found == made.count()


def test_empty_table(spark):
    assert warc.derive_records(spark.createDataFrame([], "headers map<string,string>, block binary")).count() == 0


def test_gzip_payload_of_several_members():
    packed = gzip.compress(b"one ") + gzip.compress(b"two ") + gzip.compress(b"three")
    headers = {"content-type": "text/plain", "content-encoding": "gzip"}
    assert warc.payload_text(headers, packed) == "one two three"
    assert warc.payload_text(headers, packed + b"\0\0") == "one two three"


def test_payload_in_an_unknown_encoding_has_no_text():
    block = b"HTTP/1.1 200 OK\r\nContent-Encoding: br\r\n\r\n\x1b\x03\x00\xf8"
    (about,) = warc.derive(*response(9, block, WARC_IP_Address="192.0.2.1", WARC_Concurrent_To="<urn:uuid:8>"))
    assert about["warc_type"] == "metadata" and "http-header-Content-Encoding: br" in about["block"]
    assert "source-ip-address: 192.0.2.1" in about["block"] and "source-concurrent-to: <urn:uuid:8>" in about["block"]
