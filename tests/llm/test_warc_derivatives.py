import gzip
import json

from termwise.llm.warc_derivatives import derivatives, digest, warc_record


def test_records_keep_headers_digests_and_references(spark):
    page = "<html><head><title>Caf&eacute;</title></head><body><p>Où?</p><a href='/x?a=1&amp;b=2'>more</a></body></html>"
    body, latin = gzip.compress(page.encode(), mtime=0), page.encode("latin-1")
    http = lambda headers, data: b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n\r\n" + data
    rows = [("<urn:a>", "http://a/", "2020-01-01T00:00:00Z", http(b"Content-Encoding: gzip\r\nSet-Cookie: a\r\nSet-Cookie: b", body), 0),
            ("<urn:b>", "http://b/", None, http(b"Content-Type: text/html; charset=latin-1", latin), 0), ("<urn:c>", None, None, b"no headers", 0),
            (None, None, None, None, 0), ("<urn:d>", "http://d/", None, http(b"Content-Encoding: gzip\r\nContent-Type: x; charset=none-such", b"plain"), 0)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, record_date string, block binary, payload_digest int")
    found = derivatives(responses).withColumn("record", warc_record()).collect()
    assert len(found) == 10 == len({r.record_id for r in found})
    got = {(r.refers_to, r.record_type): r for r in found}
    texts = {k[0]: bytes(r.block).decode() for k, r in got.items() if k[1] == "conversion"}
    assert texts == {"<urn:a>": "Café\nOù?\nmore", "<urn:b>": "Café\nOù?\nmore", "<urn:c>": "no headers", None: "", "<urn:d>": "plain"}
    first = got["<urn:a>", "metadata"]
    assert first.payload_digest == digest(body) and first.source_headers == {"content-encoding": "gzip", "set-cookie": "a, b"}
    assert json.loads(bytes(first.block))["links"] == [{"tag": "a", "url": "/x?a=1&b=2"}]
    for r in found:
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert rest == bytes(r.block) + b"\r\n\r\n" and int(fields["Content-Length"]) == len(r.block)
        assert fields.get("WARC-Refers-To") == r.refers_to and fields["WARC-Block-Digest"] == digest(bytes(r.block))
    assert derivatives(responses.limit(0)).count() == 0
