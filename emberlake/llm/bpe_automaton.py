"""BPE encoding and decoding by a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that merging in rank order would make.
It starts with one state that every symbol leads back to. Merge (u, v) -> w then adds a
gadget: after u comes a copy of the state that u led to, without the arc v, and wherever u
could be read, w now can be too, leading to where v led. So each token leads to one state,
and that state's arcs are the tokens that may follow.

States are kept as a tree of copies. Numbering the states that remain in tree order makes
"this copy and its later copies" a range of bits, so removing an arc clears one bit range
in the arc's column. Many tokens end with equal columns, which are stored once.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

END = "</w>"
#: Added to the last character of a word, which makes it another symbol than inside a word.
_LAST = 0x400


def _symbols(token: str) -> str:
    """A token with its end mark folded into its last character."""
    if token.endswith(END) and len(token) > len(END):
        return token[: -len(END) - 1] + chr(ord(token[-len(END) - 1]) + _LAST)
    return token


def _clear(row: np.ndarray, low: int, high: int) -> None:
    """Set the bits low..high-1 of a packed row to 0 (bit b is bit b % 8 of byte b // 8)."""
    a, b = low >> 3, high >> 3
    if a == b:
        row[a] &= 0xFF ^ (((1 << (high - low)) - 1) << (low & 7))
        return
    row[a] &= (1 << (low & 7)) - 1
    row[a + 1 : b] = 0
    if high & 7:
        row[b] &= 0xFF ^ ((1 << (high & 7)) - 1)


@dataclass(frozen=True)
class Automaton:
    """``ids``: token by its symbols; ``state``: the state each token leads to; ``arcs``:
    for each token, a bit for every state that it may follow; ``labels``: what decoding emits;
    ``reach``: length of the longest token by its first two symbols."""

    ids: dict[str, int]
    state: list[int]
    arcs: list[bytes]
    labels: dict[int, str]
    start: int
    reach: dict[str, int]

    def encode(self, word: str) -> list[int]:
        """Tokens of one pre-split word in byte symbols.

        Follows the longest matching arc and steps back from dead ends. A prefix has one
        accepted reading only, so a position left once is never tried again.
        """
        if not word:
            return []
        word = word[:-1] + chr(ord(word[-1]) + _LAST)
        ids, state, arcs, reach, n = self.ids, self.state, self.arcs, self.reach, len(word)
        path: list[int] = []
        ends = [0]
        dead = bytearray(n + 1)
        at, now, end = 0, self.start, min(n, reach.get(word[:2], 1))
        while True:
            byte, bit = now >> 3, now & 7
            while end > at:
                token = ids.get(word[at:end])
                if token is not None and not dead[end] and arcs[token][byte] >> bit & 1:
                    break
                end -= 1
            if end > at:
                path.append(token)
                if end == n:
                    return path
                ends.append(end)
                at, now, end = end, state[token], min(n, end + reach.get(word[end : end + 2], 1))
            else:
                if not path:
                    raise ValueError(f"the vocabulary lacks a symbol of {word!r}")
                dead[at] = 1
                end = at - 1
                path.pop()
                ends.pop()
                at = ends[-1]
                now = state[path[-1]] if path else self.start

    def word_bytes(self, word: str) -> bytes:
        """``encode`` as little-endian unsigned 32-bit integers."""
        return b"".join([t.to_bytes(4, "little") for t in self.encode(word)])

    def decode(self, ids: bytes) -> str:
        """The arc labels of the ids, joined by one space, as a tokenizer without a decoder does."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def compile_merges(definition: str) -> Automaton:
    """Build the automaton from a BPE tokenizer definition (JSON) with word ends."""
    spec = json.loads(definition)
    model = spec["model"]
    vocab: dict[str, int] = model["vocab"]
    if model.get("end_of_word_suffix") != END or model.get("continuing_subword_prefix"):
        raise ValueError("the tokenizer must mark word ends, and only those")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    rules = [(vocab[u], vocab[v], vocab[u + v]) for u, v in merges]
    made = [w for _, _, w in rules]
    if len(set(made)) != len(made):
        raise ValueError("two merges make the same token")

    size = max(vocab.values()) + 1
    leads = [0] * size
    parent = [0]
    copies = []
    for u, v, w in rules:
        leads[w] = leads[v]
        parent.append(leads[u])
        copies.append(len(parent) - 1)
        leads[u] = copies[-1]

    children: list[list[int]] = [[] for _ in parent]
    for s in range(1, len(parent)):
        children[parent[s]].append(s)
    live = set(leads) | {0}
    first, last = [0] * len(parent), [0] * len(parent)
    count, stack = 0, [(0, False)]
    while stack:
        s, done = stack.pop()
        if done:
            last[s] = count
            continue
        first[s] = count
        count += s in live
        stack.append((s, True))
        stack.extend((c, False) for c in children[s])

    columns = np.zeros((size, (count + 8) // 8), np.uint8)
    columns[sorted(set(vocab.values()) - set(made))] = 0xFF
    for (u, v, w), copy in zip(rules, copies, strict=True):
        low, high = first[copy], last[copy]
        follows = columns[v, low >> 3] >> (low & 7) & 1
        _clear(columns[v], low, high)
        if follows:
            columns[w] = columns[u]

    shared: dict[bytes, bytes] = {}
    arcs = [shared.setdefault(c, c) for c in map(bytes, columns)]
    ids = {_symbols(t): i for t, i in vocab.items()}
    labels = {i: t for t, i in vocab.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    reach: dict[str, int] = {}
    for t in ids:
        reach[t[:2]] = max(len(t), reach.get(t[:2], 1))
    return Automaton(ids, [first[s] for s in leads], arcs, labels, first[0], reach)
