"""Web archives: write pages as WARC records with an index, and read selected records back.

Each writing task makes one archive file at a time, every record a gzip member of
its own, and reports offset, length, URL and digest of each record. Those
reports are the index. Reading sorts the wanted index rows by file and offset and
fetches neighbouring records together.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.llm.shared import new_folder, stored
from celltally.sources import storage

#: A file is closed once it has this many bytes.
FILE_BYTES = 256 << 20
#: Records this near to each other are fetched in one read, up to READ_BYTES.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20

_RECORD_SPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
_INDEX = (
    "key string, file string, offset bigint, length bigint, record_type string, url string, "
    "payload_digest string, refers_to string"
)
_READ = "key string, url string, record_type string, payload_digest string, payload_bytes bigint, payload binary, refers_to string"


def mark_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: among equal payloads of at least
    ``least_bytes`` bytes, the smallest key for all others, null for that page itself.

    Payloads are compared by length and SHA-256. Only keys and digests are
    grouped and joined, after a first count in each task; a payload that a third
    of all pages share costs one small row for each of them.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    digests = pages.select(F.col(key).alias("_key"), F.sha2(body, 256).alias("_digest"), F.octet_length(body).alias("_size"))
    digests = digests.where(F.col("_size") >= least_bytes)
    shared = digests.groupBy("_digest", "_size").agg(F.min("_key").alias("refers_to"), F.count("*").alias("n"))
    revisits = digests.join(shared.where("n > 1"), ["_digest", "_size"]).where("_key > refers_to").select("_key", "refers_to")
    return pages.drop("refers_to").join(revisits, F.col(key) == F.col("_key"), "left").drop("_key")


def _record(row: dict) -> tuple[bytes, str, str]:
    """(WARC record, record type, payload digest)"""
    body = row["payload"] or b""
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    kind = "response" if row["refers_to"] is None else "revisit"
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(_RECORD_SPACE, row['key'])}>",
        f"WARC-Date: {row['date']}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {len(body)}",
    ]
    if row["url"]:
        head.append(f"WARC-Target-URI: {' '.join(row['url'].split())}")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if kind == "revisit":
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:uuid:{uuid.uuid5(_RECORD_SPACE, row['refers_to'])}>")
        body = b""
    block = http + body
    head.append("Content-Type: application/http; msgtype=response")
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", kind, digest


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per page into new .warc.gz files in ``folder`` and return
    their stored index: key, file, offset, length, record_type, url,
    payload_digest (bare base32 SHA-1) and refers_to.

    Pages with a ``refers_to`` (see ``mark_revisits``) become revisit records
    without payload. A null payload is empty; a null URL is left out. Texts are
    written in UTF-8. A task that is lost and run again writes files with new names;
    the index lists those of the finished run only. All tasks must reach ``folder``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, at = "", None, 0
        for batch in batches:
            index = []
            for i in range(batch.num_rows):  # one record in memory at a time
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names} | {"date": date}
                if out is None:
                    path, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    out = storage.open_output(path)
                record, kind, digest = _record(row)
                packed = gzip.compress(record, 3, mtime=0)
                out.write(packed)
                index.append((row["key"], path, at, len(packed), kind, row["url"], digest, row["refers_to"]))
                at += len(packed)
                if at >= FILE_BYTES:
                    out.close()
                    out = None
            if index:
                yield _batch(index, _INDEX)
        if out is not None:
            out.close()

    refers = F.col("refers_to").cast("string") if "refers_to" in pages.columns else F.lit(None).cast("string")
    rows = pages.select(
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), F.col(url).alias("url"),
        F.col(payload).cast("binary").alias("payload"), refers.alias("refers_to"),
    )
    return stored(rows.mapInArrow(write, _INDEX), "warc-index")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[t]) for c, (_, t) in zip(zip(*rows), fields)], names=[n for n, _ in fields]
    )


def _parse(packed: bytes) -> tuple[dict[str, str], bytes]:
    """(headers, payload) of one record."""
    record = gzip.decompress(packed)
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"no WARC record: {version[:40]!r}")
    headers = dict(line.split(": ", 1) for line in lines)
    block = rest[: int(headers["Content-Length"])]
    return headers, block.partition(b"\r\n\r\n")[2]


def read_records(selected: DataFrame) -> DataFrame:
    """The records of ``selected`` index rows: key, url, record_type, payload_digest,
    payload_bytes (of the full payload, for revisits too), payload and refers_to.

    Each file's rows meet in one task, sorted by offset. Records less than 64 KB
    apart are fetched in one read, and nothing else of a file is read. A payload that
    does not match its digest stops the job.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, source = None, None
        for batch in batches:
            rows = batch.to_pylist()
            start = 0
            while start < len(rows):
                first, stop = rows[start], start + 1
                end = first["offset"] + first["length"]
                while (
                    stop < len(rows) and rows[stop]["file"] == first["file"]
                    and rows[stop]["offset"] - end <= GAP_BYTES
                    and rows[stop]["offset"] + rows[stop]["length"] - first["offset"] <= READ_BYTES
                ):
                    end = max(end, rows[stop]["offset"] + rows[stop]["length"])
                    stop += 1
                if first["file"] != path:
                    if source is not None:
                        source.close()
                    path, source = first["file"], storage.open_input(first["file"])
                source.seek(first["offset"])
                data = io.BytesIO(source.read(end - first["offset"])).getbuffer()
                found = []
                for row in rows[start:stop]:
                    a = row["offset"] - first["offset"]
                    headers, payload = _parse(bytes(data[a : a + row["length"]]))
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    kind = headers["WARC-Type"]
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged record at {row['offset']} in {path}")
                    found.append(
                        (row["key"], headers.get("WARC-Target-URI"), kind, digest, int(headers["X-Payload-Length"]),
                         payload if kind == "response" else None, row["refers_to"])
                    )
                yield _batch(found, _READ)
                start = stop
        if source is not None:
            source.close()

    wanted = selected.select("key", "file", "offset", "length", "refers_to")
    # The index rows are small, but what they stand for is not: a number of tasks must be given.
    files = max(1, wanted.select("file").distinct().count())
    return wanted.repartition(files, "file").sortWithinPartitions("file", "offset").mapInArrow(fetch, _READ)


def archive_and_read(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Archive all ``pages`` in the session's shared folder, equal payloads once, and read every record back."""
    folder = new_folder(pages.sparkSession, "archives")
    return read_records(write_archives(mark_revisits(pages, key, payload), folder, key, url, payload))
