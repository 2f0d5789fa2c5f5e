"""Quality rules for documents, and verdicts on whole hosts whose documents mostly fail them.

Only DataFrame functions are used. ``_let`` binds a value inside one expression, so that Spark computes
the words of a text once and not for every place that mentions them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .reputation import posterior, prior_strength
from .store import stored

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """Runs of characters that are not ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a window of three words found at least twice in ``words``.

    Each window becomes one number: its hash, with the low bits replaced by its position. After sorting,
    equal windows are neighbours.
    """
    def count(w: Column) -> Column:
        last = F.size(w) - 3
        span = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(w))))
        return _let(span, lambda s: _let(F.sort_array(F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(-s).bitwiseOR(i.cast("long")))),
            lambda keys: covered(keys, s)))

    def covered(keys: Column, s: Column) -> Column:
        alike = lambda k, other: F.coalesce(k.bitwiseXOR(other).between(F.lit(0), s - 1), F.lit(False))
        again = F.filter(keys, lambda k, j: alike(k, F.get(keys, j - 1)) | alike(k, F.get(keys, j + 1)))
        places = F.sort_array(F.transform(again, lambda k: k.bitwiseAND(s - 1)))
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, j: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, j + 1) - at, F.lit(3).cast("long")))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    return _let(words, lambda w: F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(count(w)))


def document_figures(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` and the figures that the rules judge, for every document."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, _SPACE, "")) > 0)
    figures = _let(words_of(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_window_words(w).alias("n_repeat_words")))
    return docs.select(
        "doc_id", "source", figures.alias("f"), F.length(F.translate(text, _SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda own: (F.size(own) - F.size(F.array_distinct(own))).cast("long")).alias("n_dup_lines"),
    ).select("doc_id", "source", "f.n_words", "word_chars", "n_symbols", "n_dup_lines", "f.n_repeat_words")


def judge_documents(docs: DataFrame, least_words: int = 50, limit: float = 0.5, times: float = 3.0, bound: float = 2.0) -> DataFrame:
    """Figures of every document with ``base_failed``, ``rules_failed``, ``host_failed`` and ``kept``.

    ``base_failed``: it has fewer than ``least_words`` words, or over half of them lie in repeated windows.
    ``rules_failed``: that, or over a tenth of its characters are symbols, or over a third of its words' worth of
    lines repeat. Each such document also counts against its host. A host loses all its documents when its shrunk
    failure rate surely is above ``limit``, or above ``times`` the usual rate if that is less. Documents without
    a source share one host; repeated rows are judged alike.
    """
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    junk = (10 * F.col("n_symbols") > F.col("word_chars")) | (3 * F.col("n_dup_lines") > F.col("n_words"))
    figures = stored(document_figures(docs).withColumns({"base_failed": base, "rules_failed": base | junk, "host": F.coalesce("source", F.lit(""))})
                     .drop("source"))
    hosts = stored(figures.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rules_failed").cast("long")).alias("failed")))
    mean = float(hosts.agg(F.sum("failed") / F.sum("n")).first()[0] or 0)
    rate, deviation = posterior(F.col("failed"), F.col("n"), F.lit(mean), prior_strength(hosts))
    verdicts = hosts.select("host", (rate - bound * deviation > min(limit, times * mean)).alias("host_failed"))
    return (figures.join(verdicts, "host").withColumn("kept", ~F.col("rules_failed") & ~F.col("host_failed"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "rules_failed", "host_failed"))
