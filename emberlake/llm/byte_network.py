"""A small convolutional network over bytes that scores the quality of whole texts.

A text is read in overlapping chunks. Learned filters slide over the bytes of each chunk and
keep their strongest answer in it; the largest and the mean answer of all chunks are combined
into one probability. Each byte comes with a flag that tells whether the last bytes have
just been there a short while ago, which lets short filters see repetition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.shingles import text_slices
from emberlake.sources.staging import stage

FILTERS, WIDTH, STRIDE = 16, 6, 2
#: Places in a chunk; each chunk overlaps half of the next.
CHUNK = 256
_LAGS, _SAME = range(2, 25), 6
#: Half chunks that are scored at once, and the bytes before a place that its flag depends on.
_PIECE, _BEFORE = 4096, _LAGS[-1] + _SAME - 1


def symbols(data: np.ndarray) -> np.ndarray:
    """Bytes as 0 to 255, or 256 more where the last _SAME bytes repeat after a short lag.

    At least one filter's width is returned; a shorter text ends with zeros.
    """
    out = np.zeros(max(len(data), WIDTH), np.int16)
    out[: len(data)] = data
    if len(data) > _SAME:
        last = np.zeros(len(data) - _SAME + 1, np.uint64)
        for k in range(_SAME):
            last |= data[k : k + len(last)].astype(np.uint64) << np.uint64(8 * k)
        seen = np.zeros(len(last), bool)
        for lag in _LAGS:
            if lag < len(last):
                seen[lag:] |= last[lag:] == last[:-lag]
        out[_SAME - 1 : len(data)] += 256 * seen.astype(np.int16)
    return out


@dataclass(frozen=True)
class ByteNetwork:
    """``filters``: weight by place in the filter, symbol and filter; ``bias`` per filter;
    ``out``: weights of the largest and the mean answers, then the constant."""

    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray

    def heard(self, coded: np.ndarray) -> np.ndarray:
        """Answer of each filter at every place, in half chunks; the last one is filled up."""
        n = (len(coded) - WIDTH) // STRIDE + 1
        half = CHUNK // 2
        out = np.full((-(-n // half) * half, FILTERS), -np.inf, np.float32)
        out[:n] = self.bias
        for k in range(WIDTH):
            out[:n] += self.filters[k].take(coded[k : k + STRIDE * (n - 1) + 1 : STRIDE], 0)
        return out.reshape(-1, half, FILTERS)

    def features(self, halves: np.ndarray) -> np.ndarray:
        """Largest and mean of the chunks' strongest answers, from those of half chunks."""
        chunks = np.maximum(np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves, 0)
        return np.concatenate([chunks.max(0), chunks.mean(0), [1.0]])

    def score(self, data: np.ndarray) -> float:
        """Probability of label 1 for the bytes of one whole text, read piece by piece."""
        step = _PIECE * STRIDE * (CHUNK // 2)
        halves = []
        for at in range(0, max(1, len(data) - WIDTH + 1), step):
            before = min(at, _BEFORE)
            coded = symbols(data[at - before : at + step + WIDTH - STRIDE])[before:]
            halves.append(self.heard(coded).max(1))
        return _probability(self.features(np.concatenate(halves)) @ self.out)


def _probability(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def train(texts: list[bytes], labels: list[int], epochs: int = 12, rate: float = 0.02, seed: int = 0) -> ByteNetwork:
    """Fit the network by Adam on the logistic loss, one text at a time in groups of 16.

    Both labels weigh the same in total. Without any text, every score is one half.
    """
    random = np.random.default_rng(seed)
    weights = [random.normal(0, 0.1, (WIDTH, 512, FILTERS)), np.zeros(FILTERS), np.append(random.normal(0, 0.1, 2 * FILTERS), 0.0)]
    if not texts:
        return ByteNetwork(weights[0], weights[1], np.zeros(2 * FILTERS + 1))
    data = [symbols(np.frombuffer(t, np.uint8)) for t in texts]
    y = np.array(labels, float)
    share = np.where(y > 0, len(y) / max(1.0, 2 * y.sum()), len(y) / max(1.0, 2 * (1 - y).sum()))
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    own = np.arange(FILTERS)
    for _ in range(epochs):
        for group in np.array_split(random.permutation(len(data)), max(1, len(data) // 16)):
            net = ByteNetwork(weights[0].astype(np.float32), weights[1].astype(np.float32), weights[2])
            grads = [np.zeros_like(w) for w in weights]
            for i in group:
                heard = net.heard(data[i])
                halves = heard.max(1)
                features = net.features(halves)
                error = share[i] * (_probability(features @ weights[2]) - y[i])
                grads[2] += error * features
                # Only the strongest place of a chunk learns from it.
                chunks = max(1, len(halves) - 1)
                part = np.arange(chunks)[:, None] + (halves[1:] > halves[:-1] if len(halves) > 1 else 0)
                strongest = halves[part, own]
                back = np.tile(error * weights[2][FILTERS:-1] / chunks, (chunks, 1))
                back[strongest.argmax(0), own] += error * weights[2][:FILTERS]
                back *= strongest > 0
                grads[1] += back.sum(0)
                places = STRIDE * (part * (CHUNK // 2) + heard.argmax(1)[part, own])
                for k in range(WIDTH):
                    np.add.at(grads[0][k], (data[i][places + k], np.broadcast_to(own, places.shape)), back)
            step += 1
            for w, g, m, v in zip(weights, grads, first, second, strict=True):
                g /= len(group)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return ByteNetwork(weights[0].astype(np.float32), weights[1].astype(np.float32), weights[2])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 2000, most_bytes: int = 100_000_000) -> ByteNetwork:
    """Train on texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1.

    At most ``rows`` labels, half of each kind, are chosen by the hash of their doc_id, and
    only their whole texts are fetched. Each kind stops at ``rows // 2`` texts, even if
    doc_ids repeat, and before it exceeds half of ``most_bytes``. Chosen labels whose text is
    null are left out.
    """
    usable = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = [row for label in (0, 1) for row in usable.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2).collect()]
    wanted = F.broadcast(docs.sparkSession.createDataFrame(chosen, usable.schema))
    found = stage(docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(wanted, "doc_id"), "labelled-texts")
    taken: tuple[list, list] = ([], [])
    size = [0, 0]
    for row in found.toLocalIterator():
        text, label = row["text"].encode("utf-8", "replace"), row["quality"]
        if len(taken[label]) < rows // 2 and (not taken[label] or size[label] + len(text) <= most_bytes // 2):
            size[label] += len(text)
            taken[label].append((row["doc_id"], text))
    # The order of the files must not matter.
    bad, good = ([text for _, text in sorted(part)] for part in taken)
    return train(bad + good, [0] * len(bad) + [1] * len(good))


def with_quality(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of good quality, of each whole text; null counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        scores: list[float] = []
        for _, data, bounds in text_slices(texts):
            scores += [network.score(data[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        return pa.array(scores, pa.float64())

    return docs.withColumn("score", F.arrow_udf(run, "double")(F.col(text)))
