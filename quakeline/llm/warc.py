"""Web archives (WARC 1.1): write pages, give every record its own gzip member, read by offset.

Pages are first written as archives that are one gzip stream each, as many tools produce
them. Such a file can only be read from its start. The normaliser inflates each stream once,
writes every record as a gzip member of its own, and puts an index of offsets beside the
archive, so that any record can be fetched alone and one archive can be read by many tasks.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
from base64 import b32encode
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeline.llm.scratch import settle
from quakeline.session import new_run_dir
from quakeline.sources.tables import read_table

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BREAK = "\r\n"
HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
INDEX = "archive string, offset long, length long, record_id string, record_type string"


def sha1_base32(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a text in UTF-8, five hex digits at a time."""
    digits = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), HEX32, BASE32)


def write_archives(pages: DataFrame, path: str, id_col: str, url_col: str, payload_col: str, smallest: int = 0, records: int = 20_000) -> None:
    """Write one record per page to gzip-compressed WARC files in the folder ``path``.

    Among pages with equal payloads of at least ``smallest`` bytes, the one with the
    smallest id is written as a response, with its payload. The others are written as
    revisits that refer to it and hold its HTTP headers only. Smaller payloads, and pages
    with a null id, are always responses. Pages that repeat both the smallest id and the
    payload are responses too. A null payload is empty; white space in a URL is
    percent-encoded, and a null URL is taken from the id. Other columns are not read.

    Spark writes the files, so ``path`` may be in any store that Spark knows. A file holds
    at most ``records`` records.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", sha1_base32(F.col("payload")))
    first = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    rows = rows.join(first, "digest", "left")
    revisit = F.coalesce((F.col("id") > F.col("first")) & (F.octet_length("payload") >= smallest), F.lit(False))
    url = F.coalesce(F.col("url"), F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("none"))))
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))

    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), F.octet_length("payload").cast("string"), F.lit(BREAK * 2)
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    headers = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("id"),
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(revisit, REVISIT),
        "WARC-Refers-To": F.when(revisit, _record_id("first")),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)) for name, value in headers.items()]
    record = F.concat(F.lit(f"WARC/1.1{BREAK}"), *(F.coalesce(line, F.lit("")) for line in lines), F.lit(BREAK), block)
    writer = rows.select(record.alias("record")).write.option("compression", "gzip").option("lineSep", BREAK * 2)
    writer.option("maxRecordsPerFile", records).text(path)


def _record_id(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")), F.lit(">"))


def split_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and bytes of each record in a stream that arrives in pieces.

    Only the declared lengths say where a record ends, so payloads may contain anything.
    Memory holds one record at a time. A stream that ends within a record is an error.
    """
    parts, held, source = [], 0, iter(chunks)

    def have(n: int) -> bool:
        nonlocal held
        while held < n and (more := next(source, None)) is not None:
            parts.append(more)
            held += len(more)
        return held >= n

    def buffer() -> bytes:
        parts[:] = [b"".join(parts)]
        return parts[0]

    while True:
        while have(1) and buffer()[:1] in b"\r\n":
            held -= 1
            parts[:] = [parts[0][1:]]
        if not held:
            return
        while (end := buffer().find(b"\r\n\r\n")) < 0:
            if not have(held + 1):
                raise ValueError("the archive ends within the headers of a record")
        headers = parse_headers(buffer()[:end])
        size = end + 4 + int(headers["content-length"])
        if not have(size):
            raise ValueError("the archive ends within a record")
        data = buffer()
        yield headers, data[:size]
        parts[:] = [data[size:]]
        held -= size


def parse_headers(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; the first line is the version."""
    lines = head.decode("utf-8", "replace").split(BREAK)[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _store(uri: str) -> tuple[pa.fs.FileSystem, str]:
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1) if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def _uri(path: str) -> str:
    """Spark names local files ``file:/x``; others read ``file:///x``."""
    return "file:///" + path[5:].lstrip("/") if path.startswith("file:") else path


def normalise_archives(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Rewrite gzip-compressed archives so that each record is a gzip member of its own.

    Reads every ``*.gz`` file in the folder ``path``. For each it writes an archive of the
    same name in the folder ``target``, and beside it ``<name>.idx`` with a JSON line per
    record. Returns that index: the archive, and offset, length, id and type of a record.

    Spark inflates a file as one stream, in one task, which holds one record at a time. A
    task that runs again writes the same files: they appear under their names when complete.
    ``target`` must be in a store that pyarrow opens from every node, such as a shared folder.
    """
    source = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.gz").text(path)
    pieces = source.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"))
    target = _uri(target)
    store, folder = _store(target)
    store.create_dir(folder)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, lines in _files(batches):
            yield from _write_members(f"{target}/{name}", lines)

    index = pieces.mapInArrow(rewrite, INDEX)
    return settle(index, "archive_index")


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Each file of a partition with its bytes, joined from lines; a partition holds files in order."""
    from itertools import groupby

    rows = ((file.as_py(), line.as_py()) for batch in batches for file, line in zip(*batch.columns, strict=True))
    for file, lines in groupby(rows, lambda row: row[0]):
        yield file.rsplit("/", 1)[-1], (line + b"\n" for _, line in lines)


def _write_members(uri: str, chunks: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
    from uuid import uuid4

    store, path = _store(uri)
    part, at, entries = f"{path}.{uuid4().hex}.part", 0, []
    with store.open_output_stream(part) as out:
        for headers, record in split_records(chunks):
            member = gzip.compress(record + b"\r\n\r\n", 6, mtime=0)
            out.write(member)
            entries.append({"archive": uri, "offset": at, "length": len(member), "record_id": headers.get("warc-record-id"), "record_type": headers.get("warc-type")})
            at += len(member)
    with store.open_output_stream(f"{part}.idx") as out:
        out.write("".join(json.dumps(entry) + "\n" for entry in entries).encode())
    store.move(part, path)
    store.move(f"{part}.idx", f"{path}.idx")
    yield pa.RecordBatch.from_pylist(entries, pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string())]))


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records that ``index`` lists, each by its offset and length.

    Returns the record's id, type, URL, ``refers_to``, HTTP body (null for a revisit), and
    size and digest of its payload. Those are computed from the body; for a revisit, which
    has none, they come from its headers. A body that does not match its digest is an error.
    """
    schema = "record_id string, record_type string, url string, refers_to string, body binary, payload_bytes long, payload_digest string"

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, entries in batch.groupby("archive", sort=False):
                store, path = _store(archive)
                with store.open_input_file(path) as file:
                    for at in range(0, len(entries), 500):
                        some = entries[at : at + 500]
                        yield pd.DataFrame([_parse(file.read_at(n, o)) for o, n in zip(some["offset"], some["length"], strict=True)])

    return index.select("archive", "offset", "length").mapInPandas(fetch, schema)


def _parse(member: bytes) -> dict:
    headers, record = next(split_records(iter([gzip.GzipFile(fileobj=io.BytesIO(member)).read()])))
    http, _, body = record[record.index(b"\r\n\r\n") + 4 :].partition(b"\r\n\r\n")
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    size = int(parse_headers(http)["content-length"])
    revisit = headers["warc-type"] == "revisit"
    if not revisit and (digest != b32encode(hashlib.sha1(body).digest()).decode() or size != len(body)):
        raise ValueError(f"the payload of {headers['warc-record-id']} does not match its headers")
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "url": headers["warc-target-uri"],
        "refers_to": headers.get("warc-refers-to"),
        "body": None if revisit else body,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all ``pages``, normalise the archives, and read every record back."""
    folder = new_run_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), f"{folder}/streams", "page_id", "url", "html")
    records = read_records(normalise_archives(spark, f"{folder}/streams", f"{folder}/members"))
    number = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
