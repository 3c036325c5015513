"""Writing web pages as WARC archives and reading archives back record by record.

An archive holds one gzip member per record.  A page whose payload was already
stored is written as a revisit record, which names the first record instead of
repeating the payload.  The reader goes through an archive once, inflating as it
reads; it takes each record's length from its header and checks its digest, so its
memory is bounded by one record.

Archives are written next to each other in one folder that all executors share; a
table of the archives that were completed decides which ones are read, so a task
that is repeated after a loss leaves no record twice.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.runtime import checkpoint_dir, materialize
from relform.sources.tables import read_table

_CHUNK = 1 << 20
_URI = "urn:page:"


class WarcError(ValueError):
    """An archive that breaks the record framing or a digest."""


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which holds HTTP headers only."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    head = _headers("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>",
        "WARC-Page-ID": page_id,
        "WARC-Target-URI": url,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "WARC-Refers-To": None if refers_to is None else f"<{_URI}{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(head + block + b"\r\n\r\n") + squeeze.flush()


def _split_headers(data: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = data.decode().split("\r\n")
    return first, {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an archive, in order.

    Raises ``WarcError`` if a member is cut short, a length or a block digest does not
    match, or something else than one record stands in a member.
    """
    waiting = b""
    while waiting := waiting or archive.read(_CHUNK):
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not waiting and not (waiting := archive.read(_CHUNK)):
                raise WarcError("the last member is cut short")
            try:
                parts.append(inflate.decompress(waiting))
            except zlib.error as error:
                raise WarcError(str(error)) from error
            waiting = inflate.unused_data
        member = b"".join(parts)
        head, _, rest = member.partition(b"\r\n\r\n")
        version, headers = _split_headers(head)
        length = headers.get("content-length", "")
        if not version.startswith("WARC/") or not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
            raise WarcError("a member does not hold one record of the stated length")
        block = rest[:-4]
        if headers.get("warc-block-digest") != f"sha1:{payload_digest(block)}":
            raise WarcError(f"the block of {headers.get('warc-record-id')} does not match its digest")
        yield headers, block


def write_archives(pages: DataFrame, folder: str, most_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives of about ``most_bytes`` and return (archive, n_records).

    Of pages with equal payloads the one with the smallest page_id is stored in full
    and the others revisit it.  ``folder`` is a location all executors can write to,
    as a path or a URI.  NULL html is an empty payload.  Pages without page_id count
    as larger than all others; where no equal page has one, each is stored in full,
    and so are rows that repeat the smallest page_id.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    known = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                         payload.alias("payload"), F.sha1(payload).alias("digest"))
    first = known.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    planned = known.join(first.select("digest", "first"), "digest", "left").select(
        "page_id", "url", "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        out, name, size, records = None, "", 0, 0
        for batch in batches:
            for page_id, url, payload, refers_to in batch.itertuples(index=False):
                if out is None:
                    name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                member = write_record(None if pd.isna(page_id) else int(page_id), url, payload,
                                      payload_digest(payload), None if pd.isna(refers_to) else int(refers_to))
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= most_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [name], "n_records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [name], "n_records": [records]})

    return materialize(planned.mapInPandas(write, "archive string, n_records bigint"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the named archives, each archive read by one task from start to end.

    Columns: page_id, url, record_type, payload_digest, refers_to, payload_bytes (of
    the full payload, also for revisits) and payload (NULL for revisits).
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["archive"]:
                with system.open_input_stream(f"{base}/{name}", compression=None) as archive:
                    rows, held = [], 0
                    for headers, block in read_records(archive):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        revisit = headers["warc-type"] == "revisit"
                        digest = headers["warc-payload-digest"].removeprefix("sha1:")
                        if not revisit and payload_digest(payload) != digest:
                            raise WarcError(f"the payload of {headers['warc-record-id']} does not match its digest")
                        rows.append((
                            headers.get("warc-page-id"), headers.get("warc-target-uri"), headers["warc-type"], digest,
                            headers["warc-refers-to"].strip("<>").removeprefix(_URI) if revisit else None,
                            int(_split_headers(http)[1]["content-length"]), None if revisit else payload))
                        held += len(block)
                        if held > 8 * _CHUNK:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=columns)

    columns = ["page", "url", "record_type", "payload_digest", "refers", "payload_bytes", "payload"]
    records = archives.repartition("archive").mapInPandas(
        read, "page string, url string, record_type string, payload_digest string, refers string, "
              "payload_bytes bigint, payload binary")
    return records.select(
        F.col("page").cast("bigint").alias("page_id"), "url", "record_type", "payload_digest",
        F.col("refers").cast("bigint").alias("refers_to"), "payload_bytes", "payload")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives in the shared checkpoint folder, read them back and list the records."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    written = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(written, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
