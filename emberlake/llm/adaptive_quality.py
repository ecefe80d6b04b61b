"""Quality rules whose limits follow the data of each language and source.

Each text is measured once with SQL functions. Mergeable quantile sketches of the measures
are built per language and source, merged per language and overall, and turned into
limits; a document is rejected when a measure lies beyond the limit of its group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.sources.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5


@dataclass(frozen=True)
class Limit:
    """Rejects values above median + ``spreads`` * (median - lower quartile) + ``slack``.

    The spread is taken below the median, where outliers above it cannot widen it.
    """

    measure: str
    spreads: float
    slack: float


#: Symbols a word, share of upper-case letters, characters a word.
LIMITS = (Limit("symbol_rate", 6, 0.1), Limit("upper_share", 6, 0.1), Limit("word_length", 8, 3))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where a lambda refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside any window of WINDOW words that the text holds twice or more."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, j: F.least(F.lit(WINDOW), F.get(places, j + 1) - p))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def repeated(ordered: Column) -> Column:
        same = lambda e, j: F.coalesce(F.get(ordered, j).getField("h") == e.getField("h"), F.lit(False))
        return F.filter(ordered, lambda e, j: same(e, j - 1) | same(e, j + 1))

    def count(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = F.array_sort(F.transform(_let(ordered, repeated), lambda e: e.getField("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(places, covered))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(windows(words), count))


def measure_text(text: Column) -> Column:
    """Counts of one text as a struct of longs; a null text has none of anything."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda x: x.rlike(WORD))
    blank = F.length(F.regexp_replace(whole, WORD, ""))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(whole) - blank).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        )

    return _let(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), counts)


def judge_quality(docs: DataFrame, limits: tuple[Limit, ...] = LIMITS, least: int = 100, min_words: int = 10, max_repeat_pct: int = 20) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text, lang, source).

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_pct`` percent
    of them in repeated windows. ``kept``: not so, and within every limit of the row's
    language and source. Groups with fewer than ``least`` usable rows take the limits of
    their language, and languages as small take those of all rows; a null language or
    source is a group like any other. Limits are learned from rows that pass the base
    rules. An empty table gives an empty result.
    """
    measured = docs.select("doc_id", "lang", "source", measure_text(F.col("text")).alias("m")).select("doc_id", "lang", "source", "m.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    words = F.when(F.col("n_words") > 0, F.col("n_words"))
    chars = F.when(F.col("word_chars") > 0, F.col("word_chars"))
    rates = {"symbol_rate": F.col("n_symbols") / words, "upper_share": F.col("n_upper") / chars, "word_length": F.col("word_chars") / words}
    counted = stage(measured.withColumns({"base_failed": failed} | rates), "text-measures")

    names = [x.measure for x in limits]
    sketches = counted.where(~F.col("base_failed")).groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in names])
    sketches = stage(sketches, "text-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in names]]
    quantile = F.kll_sketch_get_quantile_double

    def limits_of(groups: DataFrame, label: str) -> DataFrame:
        """One column per measure with its limit, and the rows it rests on."""
        def value(x: Limit) -> Column:
            middle = quantile(x.measure, F.lit(0.5))
            return (middle + x.spreads * (middle - quantile(x.measure, F.lit(0.25))) + x.slack).alias(f"{label}_{x.measure}")

        return groups.select(*[c for c in ("lang", "source") if c in groups.columns], F.col("n").alias(f"{label}_n"), *[value(x) for x in limits])

    own = limits_of(sketches, "own")
    language = limits_of(sketches.groupBy("lang").agg(*merged), "language").withColumnRenamed("lang", "of_lang")
    overall = limits_of(sketches.groupBy(F.lit(1).alias("one")).agg(*merged), "overall").withColumn("one", F.lit(1))
    chosen = own.withColumn("one", F.lit(1)).join(language, F.col("lang").eqNullSafe(F.col("of_lang"))).join(overall, "one")
    most = [F.when(F.col("own_n") >= least, F.col(f"own_{m}")).when(F.col("language_n") >= least, F.col(f"language_{m}")).otherwise(F.col(f"overall_{m}")).alias(f"most_{m}") for m in names]
    chosen = chosen.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *most)

    within = F.lit(True)
    for m in names:
        within &= F.coalesce(F.col(m) <= F.col(f"most_{m}"), F.lit(True))
    judged = counted.join(chosen, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & within).alias("kept"))
