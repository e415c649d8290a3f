"""Archives of other writers, with damage made up for the test."""

import base64
import gzip
import hashlib
import random

import pytest

from ledgerline.llm import warc

BODY = b"<p>page\r\n\r\ntext</p>"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
SHA1 = b"sha1:" + base64.b32encode(hashlib.sha1(BODY).digest())


def record(kind: bytes, block: bytes, *lines: bytes) -> bytes:
    head = [b"WARC/1.0", b"WARC-Type: " + kind, b"WARC-Record-ID: <urn:page:7>", *lines]
    return b"\r\n".join([*head, b"Content-Length: %d" % len(block), b"", block, b"", b""])


@pytest.mark.parametrize("digest", [None, SHA1, b"sha256:" + hashlib.sha256(BODY).hexdigest().encode(), b"blake9:abc"])
def test_responses_with_any_digest_are_read(digest):
    lines = [b"Content-Type: application/http; msgtype=response"]
    lines += [b"WARC-Payload-Digest: " + digest] if digest else []
    [(_, _, found)] = warc.salvage(record(b"response", HTTP + BODY, *lines))
    assert found["payload"] == BODY and found["payload_bytes"] == len(BODY)


def test_a_wrong_digest_is_a_gap():
    data = record(b"response", HTTP + BODY.upper(), b"WARC-Payload-Digest: " + SHA1)
    assert list(warc.salvage(data)) == [(0, len(data), None)]


def test_a_chunked_body_may_be_digested_whole():
    chunked = b"%x\r\n%s\r\n0\r\n\r\n" % (len(BODY), BODY)
    http = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    [(_, _, found)] = warc.salvage(record(b"response", http + chunked, b"WARC-Payload-Digest: " + SHA1))
    assert found["payload"] == chunked


@pytest.mark.parametrize("kind", [b"resource", b"conversion", b"metadata"])
def test_other_types_give_their_whole_block(kind):
    [(_, _, found)] = warc.salvage(record(kind, BODY, b"Content-Type: text/html", b"WARC-Payload-Digest: " + SHA1))
    assert found["payload"] == BODY


def test_one_damaged_byte_loses_one_written_record(spark, tmp_path):
    r = random.Random(2)
    pages = [(i, f"u{i}", "é" + "".join(r.choices("abcdefgh ", k=3000))) for i in range(5)]
    folder = tmp_path / "w"
    warc.write_archives(spark, spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(folder))
    [file] = folder.glob("part-*.gz")
    data = bytearray(file.read_bytes())
    assert gzip.decompress(data).count(b"WARC/1.1") == 5
    data[len(data) // 2] ^= 255
    (tmp_path / "damaged.gz").write_bytes(data)
    found = warc.read_archives(spark, str(tmp_path / "damaged.gz")).where("status = 'record'").collect()
    assert len(found) == 4 and all(bytes(x["payload"]).decode() == pages[x["page_id"]][2] for x in found)


def test_records_before_the_damage_in_a_member_are_kept():
    first = record(b"resource", BODY)
    noise = random.Random(3).randbytes(20000)
    data = bytearray(gzip.compress(first + record(b"resource", noise)))
    data[-5000:-4000] = b"?" * 1000
    data[-6] ^= 255
    text = next(warc.inflate(bytes(data)))[2]
    assert next(warc.salvage(text))[2]["payload"] == BODY
