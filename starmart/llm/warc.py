"""WARC archives of web pages: write them, give every record its own gzip member, read by offset."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import storage

ID = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset long, length long, record_id string"


def with_originals(pages: DataFrame, work_dir: str, min_bytes: int = 0) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) with ``sha1`` and ``original``.

    Of pages with equal payloads of ``min_bytes`` or more, the largest page_id is the original of the
    others; ``original`` is null for it and for single pages. Only digests are shuffled to find groups;
    the groups are written under ``work_dir``, so that their measured size decides how they are joined.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1("html"))
    groups = rows.where(F.octet_length("html") >= min_bytes).groupBy(F.col("sha1").alias("_sha1"), F.octet_length("html").alias("_bytes"))
    groups.agg(F.count(F.lit(1)).alias("_n"), F.max("page_id").alias("_last")).where("_n > 1").drop("_n").write.parquet(f"{work_dir}/originals")
    shared = pages.sparkSession.read.parquet(f"{work_dir}/originals")
    same = (F.col("sha1") == F.col("_sha1")) & (F.octet_length("html") == F.col("_bytes"))
    other = F.when(F.col("page_id").eqNullSafe(F.col("_last")), None).otherwise(F.col("_last"))
    return rows.join(shared, same, "left").select("page_id", "url", "html", "sha1", other.alias("original"))


def record_bytes(page_id, url, html: str, sha1: str, original) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, with the payload's length, and leaves out the payload."""
    payload = html.encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if original is None else b"")
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{ID}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{ID}{original}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_monolithic(rows: DataFrame, folder: str, max_bytes: int = 256 << 20) -> DataFrame:
    """Write archives that are one gzip stream each; return their paths.

    Every task writes its own files under new names, so a repeated task leaves at most unused files. A
    file is closed once it holds ``max_bytes`` of records. Nothing happens before the result is written.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, out, raw, size = [], None, None, 0
        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ("page_id", "url", "html", "sha1", "original")]):
                if out is None:
                    paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                    raw, size = storage.create(paths[-1]), 0
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=3, mtime=0)
                record = record_bytes(*row)
                out.write(record)
                size += len(record)
                if size >= max_bytes:
                    out.close()
                    raw.close()
                    out = None
        if out is not None:
            out.close()
            raw.close()
        yield pa.RecordBatch.from_pydict({"archive": pa.array(paths, pa.string())})

    return rows.mapInArrow(write, "archive string")


def records(stream) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Headers, block and full bytes of each record in an uncompressed stream."""
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        lines, head = [line], {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            head[name.strip()] = value.strip()
            lines.append(line)
        block = stream.read(int(head["Content-Length"]))
        if len(block) < int(head["Content-Length"]):
            raise ValueError(f"record {head.get('WARC-Record-ID')} is cut off")
        yield head, block, b"".join([*lines, b"\r\n", block, b"\r\n\r\n"])


def split_members(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (column ``archive``) so that each record is a gzip member of its own.

    A stream without member borders can only be read from its start, so each archive is inflated once,
    by one task, with one record in memory at a time. Beside every new archive stands its offset index
    as JSON lines (``.index``); the same rows are returned: archive, offset, length, record_id.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("archive").to_pylist():
                target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                rows, offset = [], 0
                with storage.open_stream(source) as raw, gzip.GzipFile(fileobj=raw) as stream, storage.create(target) as out:
                    for head, _, whole in records(stream):
                        member = gzip.compress(whole, compresslevel=6, mtime=0)
                        out.write(member)
                        rows.append({"archive": target, "offset": offset, "length": len(member), "record_id": head["WARC-Record-ID"].strip("<>")})
                        offset += len(member)
                with storage.create(target + ".index") as out:
                    out.write("".join(json.dumps(r) + "\n" for r in rows).encode())
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    return archives.repartition(max(1, archives.sparkSession.sparkContext.defaultParallelism)).mapInArrow(rewrite, INDEX)


def read_records(index: DataFrame) -> DataFrame:
    """Read each indexed record from its own bytes: page_id, url, payload_bytes, payload_digest,
    record_type, refers_to and payload (null for a revisit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*[batch.column(c).to_pylist() for c in ("archive", "offset", "length")]):
                if archive != name:
                    name, file = archive, storage.open_random(archive)
                file.seek(offset)
                ((head, block, _),) = records(io.BytesIO(gzip.decompress(file.read(length))))
                http, _, payload = block.partition(b"\r\n\r\n")
                fields = dict(line.split(b": ", 1) for line in http.split(b"\r\n")[1:])
                revisit = head["WARC-Type"] == "revisit"
                number = lambda key: int(v) if (v := head.get(key, "").strip("<>").removeprefix(ID)) else None
                digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"payload of {head['WARC-Record-ID']} does not match its digest")
                rows.append(
                    {
                        "page_id": number("WARC-Record-ID"),
                        "url": head["WARC-Target-URI"],
                        "payload_bytes": int(fields[b"Content-Length"]),
                        "payload_digest": digest,
                        "record_type": head["WARC-Type"],
                        "refers_to": number("WARC-Refers-To"),
                        "payload": None if revisit else payload.decode(),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)

    kinds = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"
    return index.mapInArrow(read, kinds)


_RECORD = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    + [("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())]
)


def archive_pages(pages: DataFrame, work_dir: str, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives under ``work_dir`` and return the offset index of their records.

    One record per row: a null html is an empty payload, a null or odd url is written escaped, repeated
    rows give records each, and an empty table gives an empty index.
    """
    spark = pages.sparkSession
    write_monolithic(with_originals(pages, work_dir, min_bytes), f"{work_dir}/streams").write.parquet(f"{work_dir}/stream_list")
    index = split_members(spark.read.parquet(f"{work_dir}/stream_list"), f"{work_dir}/archives")
    index.write.parquet(f"{work_dir}/index")
    return spark.read.parquet(f"{work_dir}/index")
