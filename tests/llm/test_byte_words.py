"""Byte-level ids against the library that defines them; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
import regex
import tiktoken

from emberlake.llm import byte_words, queries
from emberlake.llm.byte_words import byte_level_ids, split_patterns, with_spelled_ids, word_splitter


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return queries.byte_ranks()


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding("whole", pat_str=byte_words.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_decoded_bytes_equal_the_library(spark, ranks, library):
    pick = random.Random(4)
    mixed = lambda n: "".join(pick.choice(["we'll", " it's", "  ", " ", "\n\n", "9", "Ab", "é", "文", "́", "\x1c", "!?", "🙂", "\U000323b0"]) for _ in range(n))
    texts = [None, "", " ", "  x", "same words " * 50, "same words " * 50, "a" * 5000, "<|endoftext|>", *[mixed(k) for k in range(60)], mixed(40_000)]
    rows = [(k if k != 3 else None, t, 1) for k, t in enumerate(texts)] + [(5, "again", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)
    coded = with_spelled_ids(byte_level_ids(docs, ranks).withColumn("decoded", byte_words.F.lit(0)), decoded={k: token for token, k in ranks.items()})
    found = sorted(((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["decoded"])) for r in coded.collect()), key=str)
    assert found == sorted(((k, library.encode_ordinary(t or ""), (t or "").encode()) for k, t, _ in rows), key=str)
    assert byte_level_ids(docs.limit(0), ranks).count() == 0


def test_blocks_and_slices_of_any_size_give_the_same_ids(spark, ranks, library, monkeypatch):
    texts = [f"{'word ' * k}end{k}" for k in range(40)]
    monkeypatch.setattr(byte_words, "_SLICE", 7)
    split = word_splitter(split_patterns())
    assert all([w for part in split(t) for w in part] == regex.findall(byte_words.SPLIT, t) for t in ("one two  three", "it's   here\n now"))
    found = byte_level_ids(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), ranks, block_chars=50).collect()
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in found} == {k: library.encode_ordinary(t) for k, t in enumerate(texts)}


def test_places_of_words_are_sent_once(spark, ranks, library):
    texts = [f"made up text {k} of a few words" for k in range(200)]
    coded = byte_level_ids(spark.createDataFrame(enumerate(texts), "doc_id long, text string").coalesce(1), ranks)
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in coded.collect()} == {k: library.encode_ordinary(t) for k, t in enumerate(texts)}
    ran = coded._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in ran and ran.count("MapInArrow") == 2, "both sides must read one shuffle of the texts"


def test_every_character_is_split_as_the_library_does(ranks, library):
    text = "".join(f"a{chr(c)} 1{chr(c)}" for c in range(0x33000) if not 0xD800 <= c < 0xE000)
    words = [w for part in word_splitter(split_patterns())(text) for w in part]
    one = tiktoken.Encoding("word", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
    assert "".join(words) == text
    assert [i for w in words for i in one.encode_ordinary(w)] == library.encode_ordinary(text)


def test_round_trip_of_a_table(spark, tmp_path, library):
    import hashlib

    rows = [(1, "Two words", "en", "s", 9), (2, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = library.encode_ordinary("Two words")
    found = {tuple(r) for r in queries.byte_level_round_trip(spark, str(tmp_path)).collect()}
    assert found == {(1, len(ids), sha(" ".join(map(str, ids))), sha("Two words")), (2, 0, sha(""), sha(""))}
