"""ARC conversion: made-up archives of both versions, broken lines included, there and back."""

import gzip
import hashlib

from civicgrid.llm.warc import convert_arc, parse_arc, parse_warc, read_warc
from civicgrid.session import work_dir

HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"


def arc(version, records):
    names = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    about = f"{version} 0 made up\n{names[version]}\n".encode()
    out = b"filedesc://x.arc 0.0.0.0 20000101000000 text/plain %d\n%s\n" % (len(about), about)
    for url, date, mime, block in records:
        more = "" if version == 1 else " 200 - - 0 x.arc"
        out += f"{url} 10.0.0.1 {date} {mime}{more} {len(block)}\n".encode() + block + b"\n"
    return out


def test_records_of_both_versions():
    records = [("http://a/", "19990102030405", "text/html", HEAD + b"one\n\ntwo"), ("dns:a b", "199901020304", "text/dns", b"a 1 2 3 4"), ("http://e/", "19990102030405", "text/html", b"")]
    for version in (1, 2):
        for content in (arc(version, records), gzip.compress(arc(version, records))):
            got = list(parse_arc(content))
            assert [r["uri"] for r in got] == [r[0] for r in records]
            assert [r["payload"] for r in got] == [b"one\n\ntwo", b"a 1 2 3 4", b""]
            assert [r["is_http"] for r in got] == [True, False, False]
            assert got[1]["date"] == "1999-01-02T03:04:00Z" and got[0]["ip"] == "10.0.0.1"


def test_no_bytes_are_lost_to_broken_lines():
    content = arc(1, [("http://a/", "19990102030405", "text/html", HEAD + b"one")]) + b"stray line\nmore\n" + arc(1, [("http://b/", "19990102030405", "text/html", b"two")])[:-2]
    got = list(parse_arc(content))
    assert [r["payload"] for r in got] == [b"one", b"stray line\nmore\n", b"tw"]
    assert [r["truncated"] for r in got] == [False, True, True]
    assert list(parse_arc(b"")) == []


def test_there_and_back(spark):
    folder = work_dir(spark, "warc-test")
    same, odd = b"s" * 2000, bytes(range(256)) * 8
    pages = [same, odd, same, b"short", b"short", same, b"", odd]
    files = [arc(v, [(f"http://p/{i}", f"200001010000{i:02}", "text/html", HEAD + p) for i, p in enumerate(pages) if i % 2 == v - 1]) for v in (1, 2)]
    lines = spark.createDataFrame([(bytearray(f[:-1]),) for f in files], "value binary").repartition(2).selectExpr("cast(value as string)")
    lines.write.text(f"{folder}/arc")
    convert_arc(spark, f"{folder}/arc", f"{folder}/warc")
    got = {r.uri: r for r in read_warc(spark, f"{folder}/warc").collect()}
    assert len(got) == len(pages)
    for i, page in enumerate(pages):
        row = got[f"http://p/{i}"]
        last = max(j for j, p in enumerate(pages) if p == page) if len(page) >= 1000 else i
        assert row.payload_sha1 == hashlib.sha1(page).hexdigest()
        assert row.http_head == HEAD.decode()
        if last == i:
            assert row.type == "response" and bytes(row.payload) == page and row.refers_to is None
        else:
            assert row.type == "revisit" and row.payload is None and row.refers_to == got[f"http://p/{last}"].record_id
    for file in spark.read.format("binaryFile").load(f"{folder}/warc").collect():
        text = gzip.decompress(file.content)
        assert text.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") and text.endswith(b"\r\n\r\n")
        assert all(r["record_id"].startswith("<urn:uuid:") for r in parse_warc(file.content))
