import gzip
import hashlib
import io
from base64 import b32encode

import pytest

from quakeline.llm import warc


def made_up_pages():
    """Pages made up for the test; some payloads look like record boundaries."""
    trap = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\n"
    texts = ["<p>é</p>", None, "", trap, "\n", "a\n\n", "\r\n\r\n", "long " * 50_000, *["same"] * 40, trap]
    return [(3 * i + 1, None if i % 7 == 1 else f"http://h/{i}\n b", t) for i, t in enumerate(texts)]


def test_archives_round_trip(spark, tmp_path):
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, f"file://{tmp_path}/one", "page_id", "url", "html", records=7)
    index = warc.normalise_archives(spark, f"file://{tmp_path}/one", f"{tmp_path}/own")
    found = {r.record_id: r for r in warc.read_records(index).collect()}
    assert len(found) == len(rows) == index.count()
    first = {}
    for i, _, text in rows:
        data = (text or "").encode()
        first.setdefault(data, i)
        r = found[f"<urn:page:{i}>"]
        assert (r.payload_bytes, r.payload_digest) == (len(data), b32encode(hashlib.sha1(data).digest()).decode())
        if first[data] == i:
            assert (r.record_type, r.refers_to, bytes(r.body)) == ("response", None, data)
        else:
            assert (r.record_type, r.refers_to, r.body) == ("revisit", f"<urn:page:{first[data]}>", None)

    # each member inflates alone, and all of them together make the archive
    entry = index.collect()[0]
    with open(entry.archive.removeprefix("file://"), "rb") as file:
        whole = file.read()
    member = gzip.GzipFile(fileobj=io.BytesIO(whole[entry.offset : entry.offset + entry.length])).read()
    assert member.startswith(b"WARC/1.1\r\n")
    assert member in gzip.decompress(whole)


def test_small_payloads_null_ids_and_no_pages(spark, tmp_path):
    schema = "page_id long, url string, html string, digest int, first string"
    pages = spark.createDataFrame([(1, "u", "ab", 0, ""), (2, "u", "ab", 0, ""), (None, "u", "ab", 0, ""), (5, "u", "abc", 0, ""), (4, "u", "abc", 0, "")], schema)
    for name, rows in (("some", pages), ("none", pages.limit(0))):
        warc.write_archives(rows, f"{tmp_path}/{name}", "page_id", "url", "html", smallest=3)
        records = warc.read_records(warc.normalise_archives(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}-own")).collect()
        types = {r.record_id: r.record_type for r in records}
        assert types == ({"<urn:page:1>": "response", "<urn:page:2>": "response", "<urn:page:none>": "response", "<urn:page:5>": "revisit", "<urn:page:4>": "response"} if name == "some" else {})


def test_records_come_from_any_pieces_of_the_stream():
    record = b"WARC/1.1\r\nContent-Length: 5\r\n\r\na\r\n\r\n"
    data = (record + b"\r\n\r\n") * 3
    for size in (1, 3, 1000):
        pieces = [data[i : i + size] for i in range(0, len(data), size)]
        assert [r for _, r in warc.split_records(pieces)] == [record] * 3
    with pytest.raises(ValueError, match="ends within"):
        list(warc.split_records([data[:30]]))
