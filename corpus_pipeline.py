"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the one before it kept and returns what it keeps, with
the same columns; the last returns token ids. ``run`` writes every stage as Parquet under the
session's checkpoint folder and reads it again, so that a lost executor costs no more than
its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.adaptive_quality import judge_quality
from emberlake.llm.bpe_text import with_token_ids
from emberlake.llm.jaccard_join import near_duplicates
from emberlake.llm.mixing import mix_sources
from emberlake.llm.passages import shared_passages, without_passages
from emberlake.llm.queries import MIXTURE, word_tokenizer
from emberlake.operators.sizing import bounded_broadcast
from emberlake.sources.staging import stage

#: Share of the tokens that the mixture takes; what is left over comes from sources above their weight.
MIXTURE_SHARE = 0.9


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose doc_id is in ``dropped``."""
    return docs.join(bounded_broadcast(stage(dropped.select("doc_id"), "dropped-documents")), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules of their language and source accept."""
    return _without(docs, judge_quality(docs).where(~F.col("kept")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("component_id != doc_id"))


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that an earlier document holds too."""
    return without_passages(docs, shared_passages(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mixture of languages and sources as near to the target weights as one reading of each document allows."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return mix_sources(docs, ("lang", "source"), words, MIXTURE, total=MIXTURE_SHARE, max_epochs=1).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    return with_token_ids(docs, word_tokenizer()).select("doc_id", "lang", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("shared passages", cut_shared_passages),
    ("source mixture", mix_to_weights),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
