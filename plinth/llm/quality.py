"""Line-first quality rules: clean each document line by line, then judge what is left.

Every line is tested for odd punctuation, navigation, shouting and boilerplate.
Lines that fail are removed; a document that loses too much of its text is
rejected, and so is one that fails the plain rules on length and repetition.
Everything runs as array expressions within one row: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# A document is rejected when failed lines hold more than this share of its words.
MAX_LOST_PERCENT = 40
# A line is boilerplate if phrases of site chrome are at least this share of it.
MIN_BOILERPLATE_PERCENT = 10

# Phrases of site chrome, as they stand in lower-case text.
BOILERPLATE = [
    "accept all cookies", "all rights reserved", "click here to", "cookie policy", "enable javascript",
    "forgot your password", "lorem ipsum", "privacy policy", "share on facebook", "sign up for our newsletter",
    "skip to content", "subscribe to our", "terms of service", "terms of use", "we use cookies",
    "alle rechte vorbehalten", "todos los derechos reservados", "tous droits réservés",
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once per row."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words inside any run of ``window`` words that occurs twice or more.

    ``words`` is read once per run, so it should be a column or a bound value.
    """
    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, k: F.coalesce(F.least(F.get(at, k + 1) - x, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def places(rows: Column) -> Column:
        return F.sort_array(F.transform(
            F.filter(rows, lambda x, i: F.coalesce(x["h"] == F.get(rows, i + 1)["h"], F.lit(False))
                     | F.coalesce((i > 0) & (x["h"] == F.get(rows, i - 1)["h"]), F.lit(False))),
            lambda x: x["i"]))

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            _let(_let(ranked, places), covered))

    def runs(hashed: Column) -> Column:
        return F.transform(F.slice(hashed, 1, F.size(hashed) - (window - 1)),
                           lambda x, i: F.xxhash64(x, *(F.get(hashed, i + k) for k in range(1, window))))

    return F.when(F.size(words) <= window, F.lit(0).cast("long")).otherwise(
        _let(_let(F.transform(words, lambda x: F.xxhash64(x)), runs), count))


def bad_line(line: Column) -> Column:
    """Whether one line fails the rules on punctuation, navigation, shouting or boilerplate."""
    length = F.length(line)
    marks = F.length(F.regexp_replace(line, r"[^#*$%&|<>~^=_\\{}!]+", ""))
    crumbs = line.rlike("(?:\\x20[|»›>•·]\\x20.*){2}")
    # The first test ends at the first small letter, so that prose costs nothing.
    shouted = (~line.rlike("^[^a-z]*[a-z]")) & (length >= 20) & (F.upper(line) == line) & (F.lower(line) != line)
    chrome = "|".join(BOILERPLATE)
    rest = F.length(F.regexp_replace(F.lower(line), chrome, ""))
    phrases = F.lower(line).rlike(chrome) & ((length - rest) * 100 >= length * MIN_BOILERPLATE_PERCENT)
    return shouted | (marks * 20 > length) | crumbs | phrases


def quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a ``quality`` struct of counts and verdicts for every row.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    lost_words (words of failed lines), base_failed and kept.  Null and empty
    texts have no words, so they fail the length rule.  Repeated rows are judged
    alike; an existing column named ``quality`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    by_line = _let(lines, lambda x: F.struct(
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.size(_words(F.array_join(F.filter(x, bad_line), "\n"))).cast("long").alias("lost_words")))
    by_word = _let(_words(whole), lambda x: F.struct(
        F.size(x).cast("long").alias("n_words"), repeated_words(x).alias("n_repeat_words")))

    def judge(x: Column) -> Column:
        n, lost = x["words"]["n_words"], x["lines"]["lost_words"]
        repeated = x["words"]["n_repeat_words"]
        failed = (n < MIN_WORDS) | (repeated * 100 > n * MAX_REPEATED_PERCENT)
        return F.struct(
            n.alias("n_words"),
            (F.length(whole) - F.length(F.regexp_replace(whole, r"[^\x20\x09-\x0D]+", ""))).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            x["lines"]["n_dup_lines"].alias("n_dup_lines"), repeated.alias("n_repeat_words"), lost.alias("lost_words"),
            failed.alias("base_failed"), (~failed & (lost * 100 <= n * MAX_LOST_PERCENT)).alias("kept"))

    return docs.withColumn("quality", _let(F.struct(by_word.alias("words"), by_line.alias("lines")), judge))


def clean_text(text: Column) -> Column:
    """The lines of ``text`` that pass the line rules."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda x: ~bad_line(x)), "\n")


def drop_low_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, without the lines that failed.

    Other columns stay as they are.
    """
    judged = quality(docs.select(F.struct("*").alias("_row"), F.col(text).alias("text"))).filter("quality.kept")
    cleaned = F.when(F.col("quality.lost_words") > 0, clean_text(F.col("text"))).otherwise(F.col("text"))
    return judged.select(*(cleaned.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdicts of the documents table."""
    judged = quality(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words")))
