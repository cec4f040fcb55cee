import gzip
import hashlib

import pytest

from abundance.llm.web_archives import convert_and_read, read_arc, read_archives, read_warc

ONE = "URL IP-address Archive-date Content-type Archive-length"
TWO = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def arc(version, captures):
    """An ARC file with captures (url, HTTP header or None, payload), made up for the test."""
    fields, middle = (ONE, "text/html") if version == 1 else (TWO, "text/html 200 - - 0 a.arc")
    body = f"{version} 0 Test\n{fields}\n".encode()
    out = f"filedesc://a.arc 0.0.0.0 20200101000000 {middle} {len(body)}\n".encode() + body + b"\n"
    for url, number, payload in captures:
        block = payload
        if number is not None:
            block = f"HTTP/1.1 200 OK\r\nX-Number: {number}\r\n\r\n".encode() + payload
        out += f"{url} 192.0.2.1 20200102030405 {middle} {len(block)}\n".encode() + block + b"\n"
    return gzip.compress(out)


LONG = b"\r\n\r\nWARC/1.1\r\n\r\n" * 20 + bytes(range(256))
FIRST = arc(1, [("http://a/1", 7, LONG), ("http://a/2", 3, b"short"), ("dns:a", None, b"192.0.2.1"), ("http://a/3", 9, b"")])
SECOND = arc(2, [("http://b/1", 5, LONG), ("http://b/2", 4, b"short"), ("http://b/3", 6, LONG)])


def test_records_after_conversion(spark, tmp_path):
    archives = spark.createDataFrame([("x/1.arc.gz", FIRST), ("x/2.arc.gz", SECOND), ("x/3.arc.gz", arc(1, []))],
                                     "path string, content binary")
    rows = convert_and_read(archives, str(tmp_path / "warc"), "X-Number").collect()
    got = {r["number"]: (r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in rows}
    digest = hashlib.sha256(LONG).hexdigest()
    assert len(rows) == 7
    assert got[5] == ("response", None, len(LONG), digest)
    assert got[6] == ("revisit", 5, len(LONG), digest) == got[7]
    assert got[3][:3] == got[4][:3] == ("response", None, 5)
    assert got[9][:3] == ("response", None, 0)
    assert got[None][:3] == ("resource", None, 9)
    assert {r["date"] for r in rows} == {"2020-01-02T03:04:05Z"}
    files = [r["content"] for r in read_archives(spark, str(tmp_path / "warc")).collect()]
    records = [c for f in files for c in read_warc(bytes(f))]
    ids = {c.fields["warc-record-id"] for c in records}
    assert len(ids) == 7 and all(c.fields["warc-refers-to"] in ids for c in records if "warc-refers-to" in c.fields)


def test_broken_archives_fail():
    with pytest.raises(ValueError, match="ends within a record"):
        list(read_arc(gzip.compress(gzip.decompress(FIRST)[:-9])))
