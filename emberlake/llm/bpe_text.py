"""Encode and decode text columns with the BPE automaton."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.bpe_automaton import compile_merges
from emberlake.llm.word_ids import WordTokenizer


def with_token_ids(docs: DataFrame, definition: str, text: str = "text", decode: bool = False) -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit integers) of each whole text.

    ``definition`` is the JSON of a BPE tokenizer with word ends. It is compiled once, on the
    driver, into tables whose size depends on the vocabulary alone, and these go to the tasks.
    A null text counts as empty. With ``decode``, a column ``decoded`` spells the ids again.
    Existing columns of these names are replaced; row count and other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, compile_merges(definition)))
    made: list[WordTokenizer] = []

    def run(texts: pa.Array) -> pa.Array:
        spec, automaton = shared.value
        if not made:
            made.append(WordTokenizer(spec, automaton.word_bytes))
        ids = made[0].encode_all(texts.to_pylist())
        columns = [pa.array(ids, pa.binary())]
        if decode:
            columns.append(pa.array(map(automaton.decode, ids), pa.string()))
        return pa.StructArray.from_arrays(columns, ["ids", "decoded"][: len(columns)])

    kind = "struct<ids: binary, decoded: string>" if decode else "struct<ids: binary>"
    out = docs.withColumn("ids", F.arrow_udf(run, kind)(F.col(text)))
    if decode:
        out = out.withColumn("decoded", F.col("ids.decoded"))
    return out.withColumn("ids", F.col("ids.ids"))
