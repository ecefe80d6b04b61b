"""Word hashes of many texts at once, on the bytes of an Arrow string column.

Words are maximal runs of bytes other than space and \\t to \\r, with A-Z in lower case. A
word's hash is a polynomial over random byte values modulo 2**64, read off prefix sums, so
whole batches are hashed without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5
#: Texts are taken in slices of about this many bytes, to bound memory.
_SLICE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, start: int) -> np.ndarray:
    """n odd pseudo-random 64-bit multipliers."""
    return mix(np.arange(start, start + n, dtype=np.uint64) * _BASE) | np.uint64(1)


_BYTE = seeds(256, 1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_PLACE = seeds(SHINGLE, 1000)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, _SLICE + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of texts laid end to end in ``data`` (uint8), text i at bounds[i]:bounds[i + 1].

    Returns the words' hashes, their first bytes and ends in ``data``, and the texts' bounds
    among the words.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(bounds), np.int64)
    inside = ~_BLANK[data]
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:n]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | cut[1:n]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, starts, ends, np.searchsorted(starts, bounds)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of an Arrow string column: the first row, the bytes, and the rows' bounds in them.

    A null text counts as empty; a text longer than a slice makes one of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + _SLICE, "right")) - 1)
        yield row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its 5-word shingles.

    A text with fewer words is one shingle; one without words has none.
    """
    for _, data, bounds in text_slices(texts):
        words, _, _, at = word_hashes(data, bounds)
        runs = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
        for k in range(SHINGLE):
            runs += words[k : k + len(runs)] * _PLACE[k]
        runs = mix(runs)
        for low, high in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if high - low >= SHINGLE:
                yield np.unique(runs[low : high - SHINGLE + 1])
            elif high > low:
                few = words[low:high] * _PLACE[: high - low]
                yield mix(few.sum(keepdims=True, dtype=np.uint64) + np.uint64(high - low))
            else:
                yield runs[:0]
