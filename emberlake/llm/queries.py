"""Each operator applied to the tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.adaptive_quality import judge_quality
from emberlake.llm.bpe_text import with_token_ids
from emberlake.llm.byte_network import fit_quality, with_quality
from emberlake.llm.byte_words import byte_level_ids, read_ranks, with_spelled_ids
from emberlake.llm.jaccard_join import near_duplicates
from emberlake.llm.merkle_manifest import build_manifest, fold, proof_digest, prove, row_digest
from emberlake.llm.mixing import mix_sources
from emberlake.llm.page_text import extract_text
from emberlake.llm.passages import shared_passages
from emberlake.llm.token_files import read_token_files, write_token_files
from emberlake.llm.vector_search import top_products
from emberlake.session import fresh_folder

#: Closes each document in token files.
END_OF_DOCUMENT = 1
#: Target weights by level of the source tree; what is not named weighs 1.
MIXTURE = {"lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_tokenizer(folder: str | None = None) -> str:
    """Definition of the word-level BPE tokenizer in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def byte_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Tokens of the byte-level BPE vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return read_ranks(f.read())


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to seekable files and read the files back."""
    out = fresh_folder(spark, "tokens")
    listed = write_token_files(_table(spark, folder, "documents"), out, word_tokenizer(), END_OF_DOCUMENT)
    return read_token_files(listed, out).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the BPE automaton, decode them, and digest both."""
    coded = with_token_ids(_table(spark, folder, "documents").select("doc_id", "text"), word_tokenizer(), decode=True)
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def byte_level_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the byte-level vocabulary, decode them, and digest both."""
    ranks = byte_ranks()
    coded = byte_level_ids(_table(spark, folder, "documents"), ranks)
    spelled = with_spelled_ids(coded, decoded={k: token for token, k in ranks.items()}, decimal={k: b"%d " % k for k in ranks.values()})
    decimal = F.rtrim(F.col("decimal").cast("string"))
    return spelled.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2(decimal, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def adaptive_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents and judge them by the limits of their language and source."""
    return judge_quality(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose 5-word shingles are at least 80 percent alike."""
    return near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """List the passages of 50 words or more that documents share with earlier ones."""
    return shared_passages(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to the target weights, reading small sources up to four times.

    The table names no domains, so its sources are dealt into four by hash.
    """
    docs = _table(spark, folder, "documents").withColumn("domain", F.concat(F.lit("domain"), F.pmod(F.crc32("source"), F.lit(4))))
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    mixed = mix_sources(docs, ("domain", "lang", "source"), words, MIXTURE)
    return mixed.select("doc_id", "domain", "lang", "source", "n_tokens", "epoch")


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, in 1/256."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    table = _table(spark, folder, "embeddings").where(F.forall("embedding", sound))
    vectors = table.select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("long")).alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove all documents against one manifest, and check that it finds out which were changed.

    A third of the documents, by the checksum of their ids, come back in lower case.
    """
    docs = _table(spark, folder, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    fields = ("doc_id", "source", "lang", "n_chars")
    manifest = build_manifest(docs.select("doc_id", "lang", row_digest(*fields, "text").alias("leaf"), row_digest(*fields, changed).alias("now")), "lang", "doc_id", "leaf")
    proven = prove(manifest).join(manifest.trees.select("tree", F.col("digest").alias("subroot")), "tree")
    proven = proven.select("doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"), proof_digest().alias("proof_sha256"), fold("now").alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    found = extract_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def byte_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a byte network trained on three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    network = fit_quality(docs, labels)
    scored = with_quality(docs, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
