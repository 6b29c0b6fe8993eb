"""WARC archives in which a payload is stored once and repeats are revisit records.

Records are planned from headers alone: digest, length and page id are shuffled by digest, which finds the page that keeps
the payload. The plan then meets the payloads again and every task writes an archive of its own: gzip members, one for
each record, with fresh headers. Archives count once the table of files names them.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.files import create, open_file
from millrace.llm.words import slices
from millrace.session import scratch_path, ship_package, stored, table

#: Smaller payloads are stored each time: a revisit record would take as much room.
LEAST_REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def planned(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``pages(page_id, url, html)`` with ``digest`` and, for revisits, ``refers_to`` and ``refers_to_url``.

    Of equal payloads the page with the smallest id keeps it. Rows that repeat this id keep theirs too. If all ids of a
    payload are null, all rows keep it.
    """
    body = F.coalesce("html", F.lit(""))
    headers = pages.select("page_id", "url", F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("size"))
    first = (headers.where(f"size >= {least_bytes} AND page_id IS NOT NULL").groupBy("digest")
             .agg(F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    rows = pages.select("page_id", "url", "html", F.sha2(body, 256).alias("digest")).join(first, "digest", "left")
    again = ~F.col("page_id").eqNullSafe(F.col("first.page_id")) & F.col("first").isNotNull()
    return rows.select("page_id", "url", "html", "digest", F.when(again, F.col("first.page_id")).alias("refers_to"),
                       F.when(again, F.col("first.url")).alias("refers_to_url"))


def record_id(page_id: object) -> str:
    """The record id of a page's response, the same wherever it is computed."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'page:{page_id}')}>"


def one_line(value: str | None) -> str:
    """A header value: line breaks would end the header."""
    return " ".join((value or "").splitlines())


def record(page_id: object, url: str | None, html: str | None, digest: str, refers_to: object,
           refers_to_url: str | None, now: str) -> bytes:
    """One WARC record; a revisit has the HTTP header alone."""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {now}",
             f"WARC-Record-ID: {record_id(page_id if refers_to is None else f'{page_id} again')}",
             f"WARC-Target-URI: {one_line(url)}", f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http; msgtype=response"]
    if page_id is not None:
        lines.append(f"X-Page-ID: {page_id}")
    body = HTTP_HEAD
    if refers_to is None:
        body += (html or "").encode()
    else:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}",
                  f"WARC-Refers-To-Target-URI: {one_line(refers_to_url)}", f"X-Refers-To-Page-ID: {refers_to}"]
    lines += [f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(lines).encode() + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a record under ``folder``; returns the stored table of files, ``(file, n_records)``.

    A null ``html`` is an empty payload, a null ``url`` an empty target.
    """
    ship_package(pages.sparkSession)
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out, n = None, None, 0
        for batch in slices(batches, "html"):
            if out is None:
                uri, out = create(folder, ".warc.gz")
            for row in batch.to_pylist():
                member = zlib.compressobj(4, zlib.DEFLATED, 31)
                out.write(member.compress(record(**row, now=now)) + member.flush())
                n += 1
        if out is not None:
            out.close()
            yield pa.record_batch({"file": [uri], "n_records": [n]})

    return stored(planned(pages).mapInArrow(task, "file string, n_records long"), "archives")


def members(uri: str) -> Iterator[bytes]:
    """The unpacked gzip members of an archive, one after the other."""
    with open_file(uri) as file:
        rest, unpack, parts = b"", zlib.decompressobj(31), []
        while data := rest or file.read(1 << 20):
            parts.append(unpack.decompress(data))
            rest = unpack.unused_data
            if unpack.eof:
                yield b"".join(parts)
                unpack, parts = zlib.decompressobj(31), []


def parsed(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers of a record and its payload, without the HTTP header."""
    head, _, body = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = body[:int(headers["Content-Length"])]
    return headers, body.partition(b"\r\n\r\n")[2]


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record in the files; responses with their measured digest and, if asked, payload.

    Revisits have neither: :func:`resolved` takes both from the response they refer to.
    """
    ship_package(files.sparkSession)
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
              + ", payload binary" * payloads)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (x for batch in batches for x in batch["file"].to_pylist()):
            rows, size = [], 0
            for headers, body in map(parsed, members(uri)):
                own = headers["WARC-Type"] == "response"
                rows.append((
                    number(headers.get("X-Page-ID")), headers["WARC-Target-URI"], headers["WARC-Type"],
                    number(headers.get("X-Refers-To-Page-ID")), len(body) if own else None,
                    hashlib.sha256(body).hexdigest() if own else None, *[body if own else None] * payloads))
                size += len(body) * payloads
                if len(rows) == 10_000 or size > 8 << 20:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [pa.field(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(", "))]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=pa.schema(fields))

    return files.select("file").repartition(files.count() or 1, "file").mapInArrow(task, schema)


def number(value: str | None) -> int | None:
    return None if value is None else int(value)


def resolved(records: DataFrame) -> DataFrame:
    """Revisit records joined to the responses they refer to, so that every record has its payload's columns again."""
    taken = [c for c in records.columns if c.startswith("payload")]
    revisits = records.where("record_type = 'revisit'").drop(*taken)
    wanted = revisits.select(F.col("refers_to").alias("page_id")).distinct()
    originals = (records.where("record_type = 'response'").join(wanted, "page_id", "left_semi")
                 .select(F.col("page_id").alias("refers_to"), *taken).dropDuplicates(["refers_to"]))
    return records.where("record_type = 'response'").unionByName(revisits.join(originals, "refers_to", "left"))


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, then read the archives back and describe every record with its payload's size and digest."""
    files = write_archives(table(spark, base, "pages"), scratch_path(spark, "warc"))
    found = resolved(stored(read_archives(files, payloads=False), "records"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
