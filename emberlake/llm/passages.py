"""Passages that documents share, found by chaining common word sequences.

Seeds are sequences of SEED words, chosen as the smallest hash of any WINDOW in a row, so
that equal passages give equal seeds. Every seed is matched with the earliest document that
holds it, which is one match for each place and not one for each pair. Where many texts of a
slice hold a seed, they are matched with the first of them, and only that one goes on.

Two seeds half a passage apart are matched as one too: the earliest document with both is
found even if others before it hold either half. The matches of two documents are chained in
order with costs for gaps. The words around each chain, even of a
single seed, are aligned one by one, so that passages with changed words are found whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.shingles import mix, seeds, text_slices, word_hashes
from emberlake.llm.sorted_runs import runs
from emberlake.operators.sizing import bounded_broadcast
from emberlake.sources.staging import stage

#: Short and dense, so that some seed is left whole where every fifth word is changed.
SEED, WINDOW = 5, 4
#: Window of the seeds that are paired.
_WIDE = 8
#: Words that a passage may differ in at one stretch.
GAP = 40
#: Places of a seed in a slice of the texts from which it counts as common there.
COMMON = 16
#: Chains of a document whose words are looked up together.
_PACK = 256
_GAP_COST = 0.05
#: Words aligned at once.
_TILE = 512
_PLACE = seeds(SEED, 9000)
_NONE = np.iinfo(np.uint64).max
_WORD = regex.compile(r"[^\x20\x09-\x0D]+")


def _sliding(x: np.ndarray, reduce, ahead: bool, window: int) -> np.ndarray:
    """Minimum or maximum of ``window`` values from each place on, or up to it."""
    step = 1
    while step < window:
        part = x.copy()
        if ahead:
            part[:-step] = reduce(x[:-step], x[step:])
        else:
            part[step:] = reduce(x[step:], x[:-step])
        x, step = part, 2 * step
    return x


def find_seeds(texts: pa.Array, min_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the texts: first row, and row, word position and hash of every seed."""
    for row, data, bounds in text_slices(texts):
        words, _, _, at = word_hashes(data, bounds)
        n = len(words) - SEED + 1
        if n < 1:
            continue
        hashes = np.zeros(n, np.uint64)
        for k in range(SEED):
            hashes += words[k : k + n] * _PLACE[k]
        hashes = mix(hashes)
        text = np.searchsorted(at, np.arange(n), "right") - 1
        inside = np.flatnonzero(np.arange(n) + SEED <= at[text + 1])
        # Texts are set apart by a window of blanks, so that no seed depends on its neighbours.
        spread = np.full(n + _WIDE * len(at), _NONE)
        place = inside + _WIDE * text[inside]
        spread[place] = hashes[inside]
        chosen, wide = (inside[_sliding(_sliding(spread, np.minimum, True, w), np.maximum, False, w)[place] == hashes[inside]] for w in (WINDOW, _WIDE))
        second = np.searchsorted(wide, wide + min_words // 2)
        first, second = wide[second < len(wide)], wide[second[second < len(wide)]]
        near = (text[first] == text[second]) & (second - first + SEED <= min_words)
        pairs = mix(hashes[first[near]] * _PLACE[0] + hashes[second[near]])
        inside, hashes = np.append(chosen, first[near]), np.append(hashes[chosen], pairs)
        text = text[inside]
        # In a loop, the n-th time that a text repeats a seed, it is another seed: loops match in
        # step. Copies that start min_words or more after the last one are none, and a long loop
        # counts anew every min_words, so that all of it matches a shorter one.
        order = np.lexsort((inside, hashes, text))
        place, every = inside[order], np.arange(len(order))
        again = (text[order][1:] == text[order][:-1]) & (hashes[order][1:] == hashes[order][:-1]) & (np.diff(place) < min_words)
        if again.any():
            again = np.append(False, again)
            turn = (place - place[np.maximum.accumulate(np.where(again, 0, every))]) // min_words
            again[1:] &= turn[1:] == turn[:-1]
            times = every - np.maximum.accumulate(np.where(again, 0, every))
            hashes[order] = np.where(times > 0, mix(hashes[order] + times.astype(np.uint64)), hashes[order])
        yield row, text, inside - at[text], hashes.view(np.int64)


def _seed_rows(batches: Iterable[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Seeds with their places, and matches of those that are common in a slice of the texts.

    A common seed is matched with its first document right here, so that only this one's rows
    go on to meet the seed's other holders.
    """
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for row, text, place, hashes in find_seeds(batch["text"], min_words):
            docs = ids[row + text]
            order = np.lexsort((place, docs, hashes))
            docs, place, hashes = docs[order], place[order].astype(np.int32), hashes[order]
            first = _run_starts(hashes)
            other, other_place = docs[first], place[first]
            matched = (np.bincount(first, minlength=len(first))[first] >= COMMON) & (other != docs)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(docs), pa.array(place), pa.array(other, mask=~matched), pa.array(other_place, mask=~matched)], ["seed", "doc_id", "place", "other_id", "other_place"])


def _run_starts(keys: np.ndarray) -> np.ndarray:
    """For each of the sorted keys, where the first one equal to it stands."""
    starts = np.arange(len(keys))
    starts[1:][keys[1:] == keys[:-1]] = 0
    return np.maximum.accumulate(starts)


def _match_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match seeds, which come in order of seed, document and place, with their first documents."""
    names = ["doc_id", "other_id", "place", "other_place"]
    last = None
    for batch in batches:
        done = batch.filter(batch["other_id"].is_valid())
        if done.num_rows:
            yield done.select(names)
        rows = batch.filter(batch["other_id"].is_null())
        if not rows.num_rows:
            continue
        seed, doc, place = (rows[c].to_numpy() for c in ("seed", "doc_id", "place"))
        first = _run_starts(seed)
        other, other_place = doc[first], place[first]
        if last and last[0] == seed[0]:
            other[first == 0], other_place[first == 0] = last[1:]
        last = int(seed[-1]), int(other[-1]), int(other_place[-1])
        found = np.flatnonzero(other != doc)
        if len(found):
            yield pa.RecordBatch.from_arrays([pa.array(c[found]) for c in (doc, other, place, other_place)], names)


def chains(x: list[int], y: list[int]) -> list[tuple[int, int, int, int]]:
    """Collinear chains of seed matches: first and last place in either document.

    ``x`` must ascend. A chain gains SEED for each match and pays for the words it skips in
    both documents. A Fenwick tree over ``y`` holds the best chain ending at or before each
    place, so n matches take n log n steps.
    """
    ranks = {v: k + 1 for k, v in enumerate(sorted(set(y)))}
    size = len(ranks)
    tree: list[tuple[float, int]] = [(-1.0, -1)] * (size + 1)
    score, before = [0.0] * len(x), [-1] * len(x)
    done = 0
    for i in range(len(x)):
        while x[done] < x[i]:  # a place in x takes part once in a chain
            offset = score[done] + _GAP_COST * (x[done] + y[done])
            k = ranks[y[done]]
            while k <= size:
                if tree[k][0] < offset:
                    tree[k] = (offset, done)
                k += k & -k
            done += 1
        best, k = (-1.0, -1), ranks[y[i]] - 1
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - _GAP_COST * (x[i] + y[i])
        score[i] = SEED + max(0.0, gain)
        if gain > 0:
            before[i] = best[1]
    used, found = [False] * len(x), []
    for i in sorted(range(len(x)), key=lambda k: -score[k]):
        end = i
        while not used[i]:
            used[i] = True
            j = before[i]
            if j < 0 or used[j] or x[i] - x[j] > SEED + GAP or y[i] - y[j] > SEED + GAP:
                found.append((x[i], x[end], y[i], y[end]))
                if j < 0 or used[j]:
                    break
                end = j
            i = j
    return found


def _chain_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "other_id", "first", "last", "other_first", "other_last"]
    rows: list[tuple] = []
    for (doc_id, other_id), places in runs(batches, 2):
        x, y = zip(*sorted(set(zip(*places, strict=True))), strict=True)
        rows += [(doc_id, other_id, *c) for c in chains(x, y)]
        if len(rows) > 20_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)


def _cut_rows(batches: Iterable[pa.RecordBatch], around: int) -> Iterator[pa.RecordBatch]:
    """Word hashes of each chain of a text, with ``around`` words more on either side."""
    rows: list[tuple] = []
    size = 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], ["chain", "doc_id", "begin", "words"])

    for batch in batches:
        for k in range(batch.num_rows):
            text = pa.array([batch["text"][k].as_py()], pa.string())
            words = np.concatenate([word_hashes(data, bounds)[0] for _, data, bounds in text_slices(text)]).astype(np.uint32)
            for end in batch["ends"][k].as_py():
                begin = max(0, end["first"] - around)
                cut = words[begin : end["last"] + SEED + around].tobytes()
                rows.append((end["chain"], batch["doc_id"][k].as_py(), begin, cut))
                size += len(cut)
                if size > 8_000_000:
                    yield packed()
                    rows, size = [], 0
    if rows:
        yield packed()


def _common(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of a longest common subsequence, from the last to the first.

    Row i has a bit for each place in b, 0 where a[: i + 1] has one more word in common with
    b up to there than before it; whole rows are computed as one number.
    """
    places: dict[int, int] = {}
    for j, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << j
    row = every = (1 << len(b)) - 1
    rows = []
    for word in a:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & every
        rows.append(row)
    found, i, j = [], len(a) - 1, len(b) - 1
    while i >= 0 and j >= 0:
        if a[i] == b[j]:
            found.append((i, j))
            i, j = i - 1, j - 1
        elif rows[i] >> j & 1:
            j -= 1
        else:
            i -= 1
    return found


def align(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal words of two sequences, in order in both.

    Stretches that agree are stepped over, and the rest is aligned by longest common
    subsequence, in tiles of which the first half counts.
    """
    i = j = 0
    x, y = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while i < len(a) and j < len(b):
        n = min(len(a) - i, len(b) - j, _TILE)
        differ = np.flatnonzero(a[i : i + n] != b[j : j + n])
        run = int(differ[0]) if len(differ) else n
        if run:
            x.append(np.arange(i, i + run))
            y.append(np.arange(j, j + run))
            i, j = i + run, j + run
            continue
        found = _common(a[i : i + _TILE].tolist(), b[j : j + _TILE].tolist())[::-1]
        last = i + _TILE >= len(a) and j + _TILE >= len(b)
        if not last:
            found = [(k, m) for k, m in found if max(k, m) < _TILE // 2]
        if found:
            k, m = np.array(found).T
            x.append(i + k)
            y.append(j + m)
        if last:
            break
        i, j = (int(x[-1][-1]) + 1, int(y[-1][-1]) + 1) if found else (i + _TILE // 2, j + _TILE // 2)
    return np.concatenate(x), np.concatenate(y)


def find_passages(a: np.ndarray, b: np.ndarray, min_words: int, min_equal_pct: int) -> Iterator[tuple[int, int, int, int]]:
    """Passages that two word sequences share: start in a, words, start in b, equal words.

    An equal word gains 1 and a differing one costs 1, so a passage ends where more words
    differ than the rest of it has equal ones. If too few words of it are equal, differing
    ones cost twice as much, which takes it apart at its widest differing stretches.
    """
    least = -(-min_words * min_equal_pct // 100)
    # Most chains are of common phrases: too few words in common, in whatever order.
    if sum(map(set(b.tolist()).__contains__, a.tolist())) < least:
        return
    x, y = align(a, b)
    if len(x) < least:
        return
    skipped = np.append(0, np.maximum(np.diff(x), np.diff(y)) - 1)
    sums = np.cumsum(skipped)
    cuts = [0, *np.flatnonzero(skipped > GAP).tolist(), len(x)]
    waiting = [(low, high, 1) for low, high in zip(cuts[:-1], cuts[1:], strict=True)]
    while waiting:
        low, high, cost = waiting.pop()
        if high - low < least:
            continue
        total = np.arange(high - low) - cost * (sums[low:high] - sums[low])
        last = int((total - np.minimum.accumulate(total)).argmax())
        first = low + int(total[: last + 1].argmin())
        last += low
        if x[last] - x[first] + 1 < min_words:
            # Changed words near its ends may have cost it words that count.
            starts = np.arange(low, first + 1)
            ends = np.maximum(last, np.searchsorted(x[:high], x[starts] + min_words - 1))
            starts, ends = starts[ends < high], ends[ends < high]
            spare = (100 - min_equal_pct) * (ends + 1 - starts) - min_equal_pct * (sums[ends] - sums[starts])
            if len(spare) and spare.max() >= 0:
                first, last = int(starts[spare.argmax()]), int(ends[spare.argmax()])
        waiting += [(low, first, cost), (last + 1, high, cost)]
        i, j, stop_i, stop_j, equal = int(x[first]), int(y[first]), int(x[last]) + 1, int(y[last]) + 1, last + 1 - first
        # A word at an end may have been aligned with another one like it.
        while i and j and a[i - 1] == b[j - 1]:
            i, j, equal = i - 1, j - 1, equal + 1
        while stop_i < len(a) and stop_j < len(b) and a[stop_i] == b[stop_j]:
            stop_i, stop_j, equal = stop_i + 1, stop_j + 1, equal + 1
        if 100 * equal < min_equal_pct * (stop_i - i):
            waiting.append((first, last + 1, 2 * cost))
        elif stop_i - i >= min_words:
            yield i, stop_i - i, j, equal


def shared_passages(docs: DataFrame, min_words: int = 50, min_equal_pct: int = 80) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that an earlier document holds too.

    One row each: ``doc_id``, ``start`` and ``n_words`` (words from 0), the earlier document
    ``other_id`` and ``other_start``, and ``n_equal`` words. A passage has at least
    ``min_words`` words, of which ``min_equal_pct`` percent agree in order. The smallest
    doc_id keeps its copy: it has no row for it. Null, empty and short texts have no
    passages, and repeats inside one document are none. Parts of one passage may be found in
    different earlier documents, and then overlap.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    seeds_ = docs.mapInArrow(lambda batches: _seed_rows(batches, min_words), "seed long, doc_id long, place int, other_id long, other_place int")
    # Equal seeds meet. What is matched already only passes by.
    met = seeds_.repartition(F.xxhash64("seed", F.when(F.col("other_id").isNotNull(), F.col("doc_id")))).sortWithinPartitions("seed", "doc_id", "place")
    matches = met.mapInArrow(_match_rows, "doc_id long, other_id long, place int, other_place int")
    matches = matches.repartition("doc_id", "other_id").sortWithinPartitions("doc_id", "other_id", "place", "other_place")
    fields = "doc_id long, other_id long, first long, last long, other_first long, other_last long"
    chained = stage(matches.mapInArrow(_chain_rows, fields).withColumn("chain", F.monotonically_increasing_id()), "chains")

    # The words around both sides of each chain. A text is read once for up to about _PACK of its chains.
    ends = chained.select("doc_id", "chain", "first", "last").union(chained.select("other_id", "chain", "other_first", "other_last"))
    ends = ends.select("doc_id", F.struct("chain", "first", "last").alias("end"))
    packs = ends.groupBy("doc_id").agg(F.ceil(F.count("*") / _PACK).alias("packs")).where("packs > 1")
    dealt = ends.join(bounded_broadcast(stage(packs, "passage-packs")), "doc_id", "left").withColumn("pack", F.pmod(F.col("end.chain"), F.coalesce("packs", F.lit(1))))
    wanted = dealt.groupBy("doc_id", "pack").agg(F.collect_list("end").alias("ends"))
    # From a single seed, a passage may reach this far to either side.
    around = min_words + 2 * SEED
    words = docs.join(wanted, "doc_id").select("doc_id", "ends", "text").mapInArrow(lambda batches: _cut_rows(batches, around), "chain long, doc_id long, begin long, words binary")

    def passage_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["doc_id", "start", "n_words", "other_id", "other_start", "n_equal"])

        for _, (ids, begins, cuts) in runs(batches, 1):
            (other_id, doc_id), (q, p), (v, u) = ids, begins, cuts
            rows += [(doc_id, p + i, n, other_id, q + j, equal) for i, n, j, equal in find_passages(np.frombuffer(u, np.uint32), np.frombuffer(v, np.uint32), min_words, min_equal_pct)]
            if len(rows) > 10_000:
                yield packed()
                rows = []
        if rows:
            yield packed()

    sides = words.repartition("chain").sortWithinPartitions("chain", "doc_id")
    return sides.mapInArrow(passage_rows, "doc_id long, start long, n_words long, other_id long, other_start long, n_equal long").distinct()


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given stretches (first word, number of words), white space before them included."""
    drop = np.zeros(0, bool)
    for start, n in spans:
        if start + n > len(drop):
            drop = np.append(drop, np.zeros(start + n - len(drop), bool))
        drop[start : start + n] = True
    out, at = [], 0
    for k, word in enumerate(_WORD.finditer(text)):
        if k >= len(drop):
            break
        if not drop[k]:
            out.append(text[at : word.end()])
        at = word.end()
    return "".join(out) + text[at:]


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages cut out of ``text``; documents with nothing left go.

    Documents without a passage stay as they are. ``n_chars``, where there is one, follows.
    """
    spans = stage(passages.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set(F.struct("start", "n_words")).alias("spans")), "passage-spans")

    def cut(texts: pa.Array, of: pa.Array) -> pa.Array:
        return pa.array([cut_words(t, [tuple(s.values()) for s in x]) if x else t for t, x in zip(texts.to_pylist(), of.to_pylist(), strict=True)], pa.string())

    joined = docs.join(bounded_broadcast(spans), docs["doc_id"] == spans["of_doc"], "left")
    # Not to be repeated in the filter below: each use of the function has a Python process of its own.
    text = F.arrow_udf(cut, "string").asNondeterministic()(docs["text"], spans["spans"])
    left = joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns], spans["spans"].isNotNull().alias("was_cut_"))
    left = left.where(~F.col("was_cut_") | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("was_cut_"), F.length("text")).otherwise(F.col("n_chars")))
    return left.drop("was_cut_")
