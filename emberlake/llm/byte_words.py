"""Byte-level BPE ids of whole texts, with each distinct word of the corpus encoded once.

Texts are split into words, which are exploded with their places, a block of texts at a
time: a word that a block repeats leaves it once, and the texts of the block keep only the
places of their words in its list. Words of all blocks
are dealt by hash, so that equal ones meet and are encoded once. Their ids go back to the
blocks, where every text is put together again by place. A frequent word is thus sent once
for each block and not each time it is written. The places of a text are sent once and wait
where its block is put together.

Decoding joins ids with the table of the tokens' bytes.
"""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The published split pattern of the vocabulary: contractions, letters, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text in a block, unless one text alone is longer.
BLOCK = 1 << 24
#: Shares of all words for each shuffle partition; a share is encoded in one place.
SHARES = 4
#: Shares at most. Every block sends a row for each share, so their number must not grow with the blocks.
MOST_SHARES = 512
#: Words of a share that are remembered; those after them start anew.
MEMORY = 1_000_000
#: Characters split at once.
_SLICE = 1 << 20
#: Between two words whatever stands around them.
_BETWEEN = regex.compile(r"(?<=\S) (?=\S)")


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a token in base64 and its id on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def _members(kind: str, every: str) -> frozenset[str]:
    """The characters of ``every`` that the encoder's own pattern engine counts to a class."""
    probe = tiktoken.Encoding("probe", pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    return frozenset(bytes(probe.encode_ordinary(every)).decode())


def _ranges(members: frozenset[str]) -> str:
    """A set of characters as ranges for a pattern."""
    codes = np.array(sorted(map(ord, members)))
    breaks = np.flatnonzero(np.diff(codes) > 1)
    pairs = zip(codes[np.append(0, breaks + 1)], codes[np.append(breaks, len(codes) - 1)], strict=True)
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in pairs)


def split_patterns() -> tuple[str, str, str]:
    """SPLIT for ``regex``, the characters that it classes unlike ``tiktoken``, and SPLIT for texts with those.

    The two libraries know different versions of Unicode.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    exact, unlike = SPLIT, frozenset()
    for kind in (r"\p{L}", r"\p{N}"):
        theirs = _members(kind, every)
        unlike |= theirs.symmetric_difference(regex.findall(kind, every))
        inner = _ranges(theirs)
        exact = exact.replace(f" ?{kind}+", f" ?[{inner}]+").replace(kind, inner)
    return SPLIT, f"[{_ranges(unlike)}]" if unlike else r"(?!)", exact


def word_splitter(patterns: tuple[str, str, str]) -> Callable[[str], Iterator[list[str]]]:
    """A function that yields the words of a text in order, in lists of bounded size.

    ``patterns`` are those of ``split_patterns``. Only a run without any single space between
    other characters is split in one piece, however long it is.
    """
    common, unlike, exact = (regex.compile(p) for p in patterns)

    def split(text: str) -> Iterator[list[str]]:
        words = common.findall if text.isascii() or not unlike.search(text) else exact.findall
        at = 0
        while len(text) - at > _SLICE and (cut := _BETWEEN.search(text, at + _SLICE)):
            yield words(text[at : cut.start()])
            at = cut.start()
        yield words(text[at:] if at else text)

    return split


def _pack(*columns: np.ndarray) -> bytes:
    """Compressed columns of unsigned 32-bit integers; bytes of equal weight lie together."""
    parts = [np.array([len(columns), *map(len, columns)], "<u4").tobytes()]
    parts += [np.ascontiguousarray(c.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes() for c in columns]
    return zstandard.compress(b"".join(parts), 3)


def _unpack(data: bytes) -> list[np.ndarray]:
    data = np.frombuffer(zstandard.decompress(data), np.uint8)
    n = int(data[:4].view("<u4")[0])
    at, columns = 4 * (n + 1), []
    for size in data[4:at].view("<u4").tolist():
        columns.append(np.ascontiguousarray(data[at : at + 4 * size].reshape(4, -1).T).view("<u4").ravel())
        at += 4 * size
    return columns


def _block_rows(batches: Iterable[pa.RecordBatch], patterns: tuple[str, str, str], chars: int, dealt: int) -> Iterator[pa.RecordBatch]:
    """Rows of two kinds: texts with the places of their words in their block's list, and a share of that list.

    ``meets`` says which rows come together: those of a block's texts, or those of a share from all blocks.
    """
    from pyspark import TaskContext

    split = word_splitter(patterns)
    block = TaskContext.get().partitionId() << 32
    places: defaultdict[str, int] = defaultdict(count().__next__)
    size = waiting = 0
    ids: list[int | None] = []
    found: list[np.ndarray] = []

    def texts() -> pa.RecordBatch:
        data = _pack(np.array([len(f) for f in found]), np.concatenate(found))
        return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([block]), pa.nulls(1, pa.int32()), pa.array([ids], pa.list_(pa.int64())), pa.array([data]), pa.nulls(1, pa.binary())], names)

    def words() -> Iterator[pa.RecordBatch]:
        every = list(places)
        shares = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) % dealt for w in every), np.int64, len(every))
        order = np.argsort(shares, kind="stable")
        ends = np.cumsum(np.bincount(shares, minlength=dealt))
        rows = []
        for share, (low, high) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)):
            if low < high:
                own = order[low:high]
                part = [every[k] for k in own.tolist()]
                rows.append((share, _pack(np.diff(own, prepend=0), np.array(list(map(len, part)))), zstandard.compress("".join(part).encode("utf-8", "replace"))))
        if rows:
            share, data, spelled = zip(*rows, strict=True)
            n = len(rows)
            yield pa.RecordBatch.from_arrays([pa.array([-1 - k for k in share], pa.int64()), pa.array([block] * n), pa.array(share, pa.int32()), pa.nulls(n, pa.list_(pa.int64())), pa.array(data), pa.array(spelled)], names)

    names = ["meets", "block", "share", "doc_ids", "data", "words"]
    for batch in batches:
        for doc_id, text in zip(*batch.columns, strict=True):
            text = text.as_py() or ""
            if ids and (waiting > _SLICE or size + len(text) > chars):
                yield texts()
                waiting, ids, found = 0, [], []
            if size and size + len(text) > chars:
                yield from words()
                places = defaultdict(count().__next__)
                block, size = block + 1, 0
            ids.append(doc_id.as_py())
            found.append(np.concatenate([np.fromiter(map(places.__getitem__, part), np.uint32, len(part)) for part in split(text)]))
            waiting, size = waiting + len(text), size + len(text)
    if ids:
        yield texts()
        yield from words()


def _encoded(batches: Iterable[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Ids in place of words, whose shares come in order; rows of texts are left out."""
    encode = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    known: dict[str, list[int]] = {}
    now = None
    for batch in batches:
        batch = batch.filter(batch["share"].is_valid())
        data = []
        for share, packed, words in zip(*(batch[c].to_pylist() for c in ("share", "data", "words")), strict=True):
            if share != now or len(known) > MEMORY:
                known, now = {}, share
            steps, sizes = _unpack(packed)
            ends = np.cumsum(sizes).tolist()
            text = zstandard.decompress(words).decode()
            found = []
            for low, high in zip([0, *ends[:-1]], ends, strict=True):
                word = text[low:high]
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = encode(word)
                found.append(ids)
            data.append(_pack(steps, np.array(list(map(len, found))), np.fromiter(chain.from_iterable(found), np.uint32)))
        yield pa.RecordBatch.from_arrays([batch["block"], pa.array(data, pa.binary())], ["block", "data"])


def _slices(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Binary values laid end to end and cut anew: part k joins values[bounds[k]:bounds[k + 1]]."""
    ends = np.frombuffer(values.buffers()[1], np.int32)[values.offset :] if len(values) else np.zeros(1, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ends[bounds].astype(np.int32)), values.buffers()[2] if len(values) else pa.py_buffer(b"")])


def _bounds(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit numbers of all rows in one line, and where each row's begin and end."""
    rows = rows.to_pylist()
    return np.frombuffer(b"".join(rows), "<u4"), np.cumsum([0, *(len(r) // 4 for r in rows)])


def _put_together(texts: pa.Table, coded: pa.Table) -> pa.Table:
    """The ids of all texts of a block, word by word."""
    texts = texts.filter(texts["doc_ids"].is_valid())
    of_words = [_unpack(d) for d in coded["data"].to_pylist()]
    places, sizes, ids = (np.concatenate(c) for c in zip(*((np.cumsum(steps), *rest) for steps, *rest in of_words), strict=True)) if of_words else [np.zeros(0, np.uint32)] * 3
    at = np.zeros(len(places) + 1, np.int32)
    np.cumsum(4 * sizes, out=at[1:])
    words = pa.Array.from_buffers(pa.binary(), len(places), [None, pa.py_buffer(at), pa.py_buffer(ids.tobytes())]).take(pa.array(np.argsort(places)))
    out = []
    for data in texts["data"].to_pylist():
        sizes, places = _unpack(data)
        out.append(_slices(words.take(pa.array(places)), np.cumsum([0, *sizes.tolist()])))
    pa.default_memory_pool().release_unused()
    return pa.table({"doc_id": texts["doc_ids"].combine_chunks().flatten(), "ids": pa.chunked_array(out, pa.binary())})


def byte_level_ids(docs: DataFrame, ranks: dict[bytes, int], block_chars: int = BLOCK) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every row of ``docs`` (doc_id, text).

    Ids are those that the ``tiktoken`` library gives without special tokens. A null text
    counts as empty and has no ids. Rows that repeat a doc_id, or have none, stay as they are; other
    columns are left out. An empty table gives an empty result.
    """
    patterns = split_patterns()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dealt = min(MOST_SHARES, SHARES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.mapInArrow(lambda batches: _block_rows(batches, patterns, block_chars, dealt), "meets long, block long, share int, doc_ids array<long>, data binary, words binary")
    # Both sides below read this one shuffle: texts stay where it puts them, only the ids of words move on.
    met = rows.repartition("meets")
    coded = met.sortWithinPartitions("share").mapInArrow(lambda batches: _encoded(batches, shared.value), "block long, data binary")
    return met.groupBy("meets").cogroup(coded.groupBy("block")).applyInArrow(_put_together, "doc_id long, ids binary")


def with_spelled_ids(coded: DataFrame, **tables: dict[int, bytes]) -> DataFrame:
    """Join the ids of each row of ``coded`` with tables of bytes by id.

    Every table, such as the bytes of each token, adds a binary column of its name: the bytes
    of the row's ids in order. It replaces a column of that name. Null ids give null; an id that a table lacks is an error.
    """
    shared = coded.sparkSession.sparkContext.broadcast({name: [table.get(k) for k in range(max(table) + 1)] for name, table in tables.items()})
    made: dict[str, pa.Array] = {}

    def spell(ids: pa.Array) -> pa.Array:
        if not made:
            made.update({name: pa.array(table, pa.binary()) for name, table in shared.value.items()})
        parts = []
        for low in range(0, max(1, len(ids)), 500):
            part = ids.slice(low, 500)
            numbers, bounds = _bounds(part.fill_null(b""))
            columns = [table.take(pa.array(numbers)) for table in made.values()]
            if any(c.null_count for c in columns):
                raise ValueError("an id is not in the table")
            parts.append(pa.StructArray.from_arrays([_slices(c, bounds) for c in columns], list(made), mask=part.is_null()))
        found = pa.concat_arrays(parts)
        pa.default_memory_pool().release_unused()
        return found

    fields = ", ".join(f"`{name}`: binary" for name in tables)
    spelled = coded.withColumn("spelled_", F.arrow_udf(spell, f"struct<{fields}>")("ids"))
    return spelled.select(*[coded[c] for c in coded.columns if c not in tables], *(F.col(f"spelled_.`{name}`").alias(name) for name in tables))
