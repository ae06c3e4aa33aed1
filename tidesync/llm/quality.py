"""Quality rules whose cutoffs follow the data.

Every document gets a few rates: symbols, repetition, repeated lines, capital
letters, word length. For each language and source a mergeable quantile sketch
of every rate shows what is usual there, and the cutoff is set a number of
spreads beyond its upper decile. On top, a document may have the few symbols,
repeats or capitals that occur by chance, which weigh more in a short text.

The cutoff of a source is blended with that of its language, and this with the
corpus's, by weights that rise smoothly with the number of documents. The
cutoffs are joined back to the documents to filter them.

Everything runs as Spark expressions. The sketches combine before the shuffle,
so a hot source costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidesync.llm.expressions import BLANK, let, words_of
from tidesync.llm.storage import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Documents with which a group's own cutoff counts half, and the one of its language or of the corpus the other half.
HALF_GROUP = 200
SPREADS = 3.0
#: Rates that have an upper cutoff, and what may come on top by chance: so many, out of what the document has.
RATES = {"symbol_rate": (5, "n_words"), "repeat_rate": (12, "n_words"), "dup_line_rate": (1, "n_lines"), "capital_rate": (10, "word_chars"), "word_length": (25, "n_words")}


def _repeat_words(words: Column) -> Column:
    """Words that lie in a run of three words which occurs twice or more in the text.

    Each run becomes one number: its hash, with the lowest bits replaced by
    its position. Sorted, equal runs stand next to each other.
    """

    def covered(w: Column) -> Column:
        n = F.size(w)
        slots = F.pow(F.lit(2.0), F.ceil(F.log2(n + 1))).cast("long")
        runs = F.transform(F.sequence(F.lit(0), n - 3), lambda i: let(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), lambda h: h - F.pmod(h, slots) + i))
        run = lambda x: x - F.pmod(x, slots)
        twice = let(F.sort_array(runs), lambda s: F.filter(s, lambda x, k: (run(x) == run(F.get(s, k - 1))) | (run(x) == run(F.get(s, k + 1)))))
        places = F.transform(twice, lambda x: let(F.pmod(x, slots), lambda i: F.array(i, i + 1, i + 2)))
        return F.when(n >= 3, F.size(F.array_distinct(F.flatten(places)))).otherwise(0)

    return let(words, covered)


def _rate(part: str, whole: str) -> Column:
    return F.coalesce(F.col(part) / F.when(F.col(whole) > 0, F.col(whole)), F.lit(0.0))


def text_measures(documents: DataFrame) -> DataFrame:
    """Counts and rates per document; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{BLANK}]"))
    base = documents.select(
        "doc_id",
        "lang",
        "source",
        let(words_of(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"), _repeat_words(w).cast("long").alias("repeats"))).alias("w"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("l"),
    )
    counts = base.select(
        "doc_id",
        "lang",
        "source",
        F.col("w.n").alias("n_words"),
        F.col("w.chars").alias("word_chars"),
        "n_symbols",
        F.col("l.dup").alias("n_dup_lines"),
        F.col("w.repeats").alias("n_repeat_words"),
        "n_capitals",
        F.col("l.n").alias("n_lines"),
    )
    return counts.select(
        "*",
        _rate("n_symbols", "n_words").alias("symbol_rate"),
        _rate("n_repeat_words", "n_words").alias("repeat_rate"),
        _rate("n_dup_lines", "n_lines").alias("dup_line_rate"),
        _rate("n_capitals", "word_chars").alias("capital_rate"),
        _rate("word_chars", "n_words").alias("word_length"),
    )


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _cutoffs(sketches: DataFrame) -> list[Column]:
    """Upper decile plus a number of spreads; the spread is the way from the median to the upper decile."""
    found = []
    for rate in RATES:
        at = lambda q, s=rate: F.kll_sketch_get_quantile_double(sketches[s], F.lit(q))
        found.append((at(0.9) + SPREADS * (at(0.9) - at(0.5))).alias(f"most_{rate}"))
    return found


def adaptive_cutoffs(measures: DataFrame) -> DataFrame:
    """The cutoffs of every language and source with documents that pass the base rule."""
    merged = [F.kll_merge_agg_double(r).alias(r) for r in RATES]
    fine = stored(
        measures.where(~_base_failed()).groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATES]),
        "quality-sketches",
    )
    by_lang = fine.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    overall = fine.groupBy(F.lit(1).alias("all")).agg(F.sum("n").alias("n"), *merged)
    names = [f"most_{r}" for r in RATES]
    pick = lambda level: F.struct(*names).alias(level)
    own = fine.select("lang", "source", "n", *_cutoffs(fine)).select("lang", "source", "n", pick("own"))
    lang = by_lang.select(F.col("lang").alias("of_lang"), F.col("n").alias("lang_n"), *_cutoffs(by_lang)).select("of_lang", "lang_n", pick("of_its_lang"))
    every = overall.select(F.lit(1).alias("all"), *_cutoffs(overall)).select("all", pick("of_all"))
    rows = own.join(lang, own["lang"].eqNullSafe(lang["of_lang"])).withColumn("all", F.lit(1)).join(every, "all")

    def blend(n: str, own: Column, wider: Column) -> Column:
        weight = F.col(n) / (F.col(n) + HALF_GROUP)
        return weight * own + (1 - weight) * wider

    return rows.select("lang", "source", *[blend("n", F.col("own")[m], blend("lang_n", F.col("of_its_lang")[m], F.col("of_all")[m])).alias(m) for m in names])


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the base rule. Null languages
    and sources form groups of their own. Repeated rows are judged alike, and
    columns other than doc_id, text, lang and source are ignored. No documents
    give no rows.
    """
    measures = stored(text_measures(documents), "quality-measures")
    cutoffs = adaptive_cutoffs(measures).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    rows = measures.join(cutoffs, measures["lang"].eqNullSafe(cutoffs["of_lang"]) & measures["source"].eqNullSafe(cutoffs["of_source"]), "left")
    base_failed = _base_failed()
    chance = lambda n, whole: F.coalesce(n / F.when(F.col(whole) > 0, F.col(whole)), F.lit(0.0))
    usual = reduce(Column.__and__, [F.col(r) <= F.col(f"most_{r}") + chance(F.lit(n), whole) for r, (n, whole) in RATES.items()])
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.coalesce(usual, F.lit(True))).alias("kept"),
        *[F.col(r) for r in RATES],
    )
