"""Token ids of documents in seekable zstandard files.

A file holds one independent frame per document, in ascending document id. Each frame
carries its own content checksum. Two skippable frames follow, so that any zstandard
reader can also stream the whole file: the document ids, then the seek table in the
published seekable format (sizes and a checksum for each frame, and a fixed footer). A
reader fetches the end of the file and decompresses only the documents it wants.

Tasks write files under new names and report them; only the reports of tasks that
succeeded are kept, so a lost executor leaves at worst a file that nothing lists.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.llm.shared_files import full_uri, storage
from emberlake.llm.word_ids import WordTokenizer, library_words
from emberlake.sources.staging import stage

_SKIPPABLE, _SEEK, _FOOTER = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_LISTED = "file string, first_doc long, last_doc long, n_docs long, n_tokens long"


def _check(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to one open binary file and ends it with its tables."""

    def __init__(self, out, level: int = 1):
        self._out = out
        self._compress = zstandard.ZstdCompressor(level=level, write_checksum=True, write_content_size=True).compress
        self._ids: list[int] = []
        self._entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        frame = self._compress(ids)
        self._out.write(frame)
        self._ids.append(doc_id)
        self._entries.append((len(frame), len(ids), _check(ids)))

    def finish(self) -> None:
        ids = np.array(self._ids, "<i8").tobytes()
        table = np.array(self._entries, _ENTRY).tobytes() + struct.pack("<IBI", len(self._entries), 0x80, _FOOTER)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(ids)) + ids)
        self._out.write(struct.pack("<II", _SEEK, len(table)) + table)


class FrameReader:
    """Reads documents of one seekable file; only the frames asked for are decompressed."""

    def __init__(self, source):
        self._source = source
        size = source.size()
        source.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != _FOOTER:
            raise ValueError("not a seekable token file")
        tables = 8 + 8 * count + 8 + _ENTRY.itemsize * count + 9
        source.seek(size - tables)
        data = source.read(tables)
        self.doc_ids = np.frombuffer(data, "<i8", count, 8)
        self._entries = np.frombuffer(data, _ENTRY, count, 16 + 8 * count)
        self._at = np.concatenate([[0], np.cumsum(self._entries["packed"], dtype=np.int64)])
        self.tokens_before = np.concatenate([[0], np.cumsum(self._entries["size"] // 4, dtype=np.int64)])
        self._decompress = zstandard.ZstdDecompressor().decompress

    def read(self, k: int) -> bytes:
        """Ids of the k-th document, checked against the seek table."""
        if self._source.tell() != self._at[k]:
            self._source.seek(int(self._at[k]))
        ids = self._decompress(self._source.read(int(self._entries["packed"][k])))
        if _check(ids) != self._entries["checksum"][k]:
            raise ValueError(f"checksum of document {self.doc_ids[k]} differs")
        return ids


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int, text: str = "text") -> DataFrame:
    """Encode ``text`` of every row and write the ids, in ascending ``doc_id``, under ``folder``.

    ``definition`` is the JSON of a word-level BPE tokenizer, run by the ``tokenizers``
    library without special tokens; ``end_id`` closes each document. A null text counts
    as empty. Rows that repeat a doc_id are written one after another. Returns one row per
    file, with ``tokens_before``: the ids in all files before it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    folder = full_uri(docs.sparkSession, folder)
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage(folder)
        out = writer = None
        name = f"{uuid.uuid4().hex}.ids.zst"
        first = last = count = tokens = 0
        for batch in batches:
            if out is None and batch.num_rows:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(f"{root}/{name}", compression=None)
                writer = FrameWriter(out)
                encode = WordTokenizer(shared.value, library_words(shared.value)).encode
                first = batch[0][0].as_py()
            for doc_id, body in zip(batch[0], batch[1], strict=True):
                last = doc_id.as_py()
                ids = encode(body.as_py() or "") + end
                writer.add(last, ids)
                count += 1
                tokens += len(ids) // 4
        if out is not None:
            writer.finish()
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "first_doc": [first], "last_doc": [last], "n_docs": [count], "n_tokens": [tokens]})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = stage(ordered.mapInArrow(write, _LISTED), "token-files")
    before = Window.orderBy("first_doc", "last_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("tokens_before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(listed: DataFrame, folder: str, low: int | None = None, high: int | None = None) -> DataFrame:
    """Documents of the listed files: doc_id, ``start`` (ids of all documents before it), ``ids``.

    ``low`` and ``high`` bound the document ids (inclusive); other files are not opened, and
    other documents not decompressed.
    """
    if low is not None:
        listed = listed.where(F.col("last_doc") >= low)
    if high is not None:
        listed = listed.where(F.col("first_doc") <= high)
    folder = full_uri(listed.sparkSession, folder)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with files.open_input_file(f"{root}/{row['file']}") as source:
                reader = FrameReader(source)
                part: tuple[list, list, list] = ([], [], [])
                size = 0
                for k, doc_id in enumerate(reader.doc_ids.tolist()):
                    if (low is not None and doc_id < low) or (high is not None and doc_id > high):
                        continue
                    ids = reader.read(k)
                    for column, value in zip(part, (doc_id, row["tokens_before"] + int(reader.tokens_before[k]), ids), strict=True):
                        column.append(value)
                    size += len(ids)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(part[0], pa.int64()), pa.array(part[1], pa.int64()), pa.array(part[2], pa.binary())], ["doc_id", "start", "ids"])
                        part, size = ([], [], []), 0
                if part[0]:
                    yield pa.RecordBatch.from_arrays([pa.array(part[0], pa.int64()), pa.array(part[1], pa.int64()), pa.array(part[2], pa.binary())], ["doc_id", "start", "ids"])

    n = max(1, listed.count())
    return listed.select("file", "tokens_before").repartition(n).mapInArrow(read, "doc_id long, start long, ids binary")
