"""Convert legacy ARC archives to WARC, with one copy of each payload.

An ARC file starts with a version block that names the fields of the header lines after it:
five in version 1, ten in version 2. Each record is its header line and as many bytes as the
line's last field declares. The converter adds what WARC needs: record identifiers,
ISO timestamps, record types and payload digests. Of equal payloads, one record is the
response; the others become revisits that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.llm.shared_files import full_uri, storage
from emberlake.operators.sizing import bounded_broadcast
from emberlake.sources.staging import stage

FIELDS = {"1": 5, "2": 10}
_SPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
_RECORD = "path string, position long, url string, ip string, stamp string, http binary, payload binary"


def arc_records(content: bytes) -> Iterator[tuple[int, str, str, str, bytes]]:
    """Position, URL, address, timestamp and body of the records of one ARC file.

    Raises ValueError for an unknown version, a header line with other fields than the
    version has, or a record shorter than declared.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, 0
    while at < len(content):
        if content[at : at + 1] == b"\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").split(" ")
        size = int(line[-1]) if line[-1].isdigit() else -1
        body = content[end + 1 : end + 1 + size]
        if end < 0 or size < 0 or len(body) != size:
            raise ValueError(f"ARC record at {at} doesn't have its declared length")
        if line[0].startswith("filedesc://"):
            version = body.split(b" ", 1)[0].decode("ascii", "replace")
            if version not in FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields = FIELDS[version]
        elif len(line) != fields:
            raise ValueError(f"ARC header line at {at} has {len(line)} fields, not {fields}")
        else:
            yield at, line[0], line[1], line[2], body
        at = end + 1 + size


def _record_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            rows = []
            for at, url, ip, stamp, body in arc_records(content.as_py() or b""):
                http, cut, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
                rows.append((path, at, url, ip, stamp, http + cut, payload))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["path", "position", "url", "ip", "stamp", "http", "payload"])


def read_arc(files: DataFrame) -> DataFrame:
    """Records of ARC files given as (path, content), the columns of Spark's binaryFile source."""
    return files.select("path", "content").mapInArrow(_record_rows, _RECORD)


def _record_id(digest: str, key: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(_SPACE, f'{digest}:{key}')}>"


def _warc(row: dict) -> bytes:
    stamp = row["stamp"].ljust(14, "0")
    revisit = row["first_key"] is not None and row["first_key"] != row["key"]
    block = row["http"] if revisit else row["http"] + row["payload"]
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(row["digest"], row["key"]),
        "WARC-Target-URI": row["url"],
        "WARC-Date": f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z",
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "X-Source-Key": str(row["key"]),
        "X-Payload-Length": str(len(row["payload"])),
    }
    if revisit:
        head["WARC-Refers-To"] = _record_id(row["digest"], row["first_key"])
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def convert_arc(files: DataFrame, folder: str, key: Column, least: int = 100) -> DataFrame:
    """Write the records of ARC files as gzipped WARC under ``folder``; returns the files written.

    ``key`` is a distinct whole number for each record, from the columns of ``read_arc``. Of
    records with equal payloads of at least ``least`` bytes, the one with the smallest key is
    the response. Every record is compressed by itself, as readers of archives expect.
    A null or empty file has no records; without records, nothing is written.
    """
    folder = full_uri(files.sparkSession, folder)
    records = read_arc(files).withColumn("key", key.cast("long")).withColumn("digest", F.sha2("payload", 256))
    known = stage(records.where(F.length("payload") >= least).select("digest", "key"), "payload-digests")
    copies = stage(known.groupBy("digest").agg(F.min("key").alias("first_key"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    rows = records.join(bounded_broadcast(copies), "digest", "left").select("key", "first_key", "digest", "url", "ip", "stamp", "http", "payload")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, count, name = None, 0, f"{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for k in range(batch.num_rows):
                if out is None:
                    store, root = storage(folder)
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(gzip.compress(_warc(batch.slice(k, 1).to_pylist()[0]), 1, mtime=0))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

    return stage(rows.mapInArrow(write, "file string, records long"), "warc-files")


def warc_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an open, gzipped WARC file."""
    lines = io.BufferedReader(gzip.GzipFile(fileobj=source))
    while start := lines.readline():
        if not start.strip():
            continue
        head = {}
        while (line := lines.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name] = value.strip()
        yield head, lines.read(int(head["Content-Length"]))


def read_warc(written: DataFrame, folder: str) -> DataFrame:
    """Records of WARC files that ``convert_arc`` wrote, one row each.

    For responses, length and digest are taken from the payload and must agree with the header.
    """
    folder = full_uri(written.sparkSession, folder)
    fields = "key long, record_id string, record_type string, refers_to_id string, url string, date string, payload_bytes long, payload_digest string"

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        for name in (x for b in batches for x in b["file"].to_pylist()):
            rows = []
            with store.open_input_file(f"{root}/{name}") as source:
                for head, block in warc_records(source):
                    size, digest = int(head["X-Payload-Length"]), head["WARC-Payload-Digest"].removeprefix("sha256:")
                    if head["WARC-Type"] == "response":
                        payload = block[len(block) - size :] if size else b""
                        if hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"payload of {head['WARC-Record-ID']} differs from its digest")
                    rows.append((int(head["X-Source-Key"]), head["WARC-Record-ID"], head["WARC-Type"], head.get("WARC-Refers-To"), head["WARC-Target-URI"], head["WARC-Date"], size, digest))
            kinds = [pa.int64(), *[pa.string()] * 5, pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], [x.split()[0] for x in fields.split(", ")])

    return written.select("file").repartition(max(1, written.count())).mapInArrow(read, fields)
