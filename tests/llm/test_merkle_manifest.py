"""Manifests and proofs against a plain construction of the same trees."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from emberlake.llm import queries
from emberlake.llm.merkle_manifest import build_manifest, fold, proof_digest, prove, row_digest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(digests: list[str]) -> list[list[str]]:
    out = [digests]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][k : k + 8]) for k in range(0, len(out[-1]), 8)])
    return out


def siblings(tree: list[list[str]], k: int) -> list[tuple[str, str]]:
    out = []
    for level in tree[:-1]:
        low = k // 8 * 8
        out.append(("".join(level[low:k]), "".join(level[k + 1 : low + 8])))
        k //= 8
    return out


def expected(rows: list[tuple]) -> tuple[str, dict]:
    """The root, and leaf to proofs, of rows (group, order, leaf)."""
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([leaf for g, _, leaf in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])) if g == group]) for group in groups]
    top = levels([tree[-1][0] for tree in trees])
    proofs: dict = {}
    for n, tree in enumerate(trees):
        for k, leaf in enumerate(tree[0]):
            proofs.setdefault(leaf, []).append(siblings(tree, k) + siblings(top, n))
    return top[-1][0], proofs


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Groups of 1, 9, 70 and 600 rows, null ids among them, and 40 equal rows."""
    sizes = {None: 1, "a": 9, "é": 70, "z": 600}
    return [(g, None if k % 50 == 7 else k, sha(str(g), str(k))) for g, n in sizes.items() for k in range(n)] + [("a", 3, sha("twin"))] * 40


def test_proofs_equal_a_plain_construction(spark, rows):
    manifest = build_manifest(spark.createDataFrame(rows, "lang string, n long, digest string").withColumn("rank", F.lit("clash")), "lang", "n")
    root, proofs = expected(rows)
    assert manifest.root == root
    found: dict = {}
    for r in prove(manifest).withColumn("folded", fold("digest")).withColumn("other", fold(F.sha2("digest", 256))).collect():
        assert r["folded"] == root != r["other"]
        found.setdefault(r["digest"], []).append([(x["left"], x["right"]) for x in r["proof"]])
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in proofs.items()}
    some = prove(manifest, manifest.leaves.where("lang = 'z' AND n IN (0, 599) OR lang IS NULL")).collect()
    assert len(some) == 3 and all([(x["left"], x["right"]) for x in r["proof"]] in proofs[r["digest"]] for r in some)


def test_one_row_and_no_rows(spark):
    one = build_manifest(spark.createDataFrame([("a", 1, sha("x"))], "lang string, n long, digest string"), "lang", "n")
    assert one.root == sha("x") and [tuple(r) for r in prove(one).select("proof", proof_digest()).collect()] == [([], sha())]
    none = build_manifest(one.leaves.limit(0), "lang", "n")
    assert none.root is None and prove(none).count() == 0


def test_rows_are_digested_by_length_and_value(spark):
    row = spark.createDataFrame([(7, "é", None)], "a long, b string, c string").select(row_digest("a", "b", "c"))
    assert row.first()[0] == sha("1:72:é-")


def test_documents_changed_after_the_manifest_are_found(spark, tmp_path):
    docs = [(k, f"Text {k}" if k % 5 else None, ["en", None][k % 2], "s", k) for k in range(30)] + [(99, "lower", "de", None, 5)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_proofs(spark, str(tmp_path)).collect()
    changed = {k for k, text, *_ in docs if zlib.crc32(str(k).encode()) % 3 == 0 and text and text != text.lower()}
    assert changed and {r["doc_id"] for r in found if not r["verified"]} == changed and len(found) == len(docs)
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found)
