"""Token ids of whole texts, looked up word by word.

A BPE tokenizer with word ends never merges across white space, so the ids of a text
are the ids of its white-space separated chunks in order. Natural text repeats its
chunks, so each task encodes a chunk once and joins remembered ids. Chunks beyond Latin
are normalized and split by the ``tokenizers`` library itself, since other libraries know
other versions of Unicode.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from functools import cached_property

import regex
from tokenizers import Tokenizer

#: The characters that the normalizer of the tokenizer treats as white space. str.split()
#: also splits at the four separators \x1c to \x1f, which the tokenizer encodes.
_CONTROLS = regex.compile(r"[\x1c-\x1f]")
_SPACE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")

#: Up to this character, all are in their normal form and of the same class in every version of Unicode.
_LATIN = "\u024f"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordTokenizer:
    """Splits texts as the tokenizer definition says and joins the ids of their words.

    ``encode_word`` gets one pre-split word, spelled in byte symbols without its end mark,
    and returns its ids as little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str, encode_word: Callable[[str], bytes], memory: int = 400_000):
        spec = json.loads(definition)
        steps = spec["normalizer"]["normalizers"]
        splits = spec["pre_tokenizer"]["pretokenizers"]
        if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
            raise ValueError("the tokenizer must normalize by NFC and lower case and split by one pattern into byte-level words")
        self._words = regex.compile(splits[0]["pattern"]["Regex"]).findall
        self._definition = definition
        special = {t["content"]: t["id"].to_bytes(4, "little") for t in spec["added_tokens"]}
        self._special = special
        self._cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split if special else lambda s: [s]
        self._bytes = byte_symbols()
        self._encode_word = encode_word
        self._known: dict[str, bytes] = {}
        self._memory = memory

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _chunk(self, chunk: str) -> bytes:
        if "<" in chunk and (parts := self._cut(chunk))[1:]:
            return b"".join([self._special.get(p) or self._chunk(p) for p in parts if p])
        if max(chunk) > _LATIN:
            words = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(chunk))
            return b"".join([self._encode_word(w) for w, _ in words])
        words = self._words(chunk.lower())
        if not (chunk.isascii() and chunk.isprintable()):
            words = ["".join([self._bytes[b] for b in w.encode()]) for w in words]
        return b"".join(map(self._encode_word, words))

    def encode(self, text: str) -> bytes:
        """Ids of one whole text as little-endian unsigned 32-bit integers."""
        chunks = text.split() if not _CONTROLS.search(text) else [c for c in _SPACE.split(text) if c]
        known = self._known
        try:
            return b"".join(map(known.__getitem__, chunks))
        except KeyError:
            pass
        if len(known) > self._memory:
            known.clear()
        out = []
        for chunk in chunks:
            ids = known.get(chunk)
            if ids is None:
                ids = self._chunk(chunk)
                if len(chunk) <= 64:
                    known[chunk] = ids
            out.append(ids)
        return b"".join(out)

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text; a missing text counts as an empty one."""
        return [self.encode(t) if t else b"" for t in texts]


def library_words(definition: str) -> Callable[[str], bytes]:
    """A word encoder that asks the BPE model of the ``tokenizers`` library."""
    tokenize = Tokenizer.from_str(definition).model.tokenize

    def encode(word: str) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in tokenize(word)])

    return encode
