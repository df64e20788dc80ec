"""License scans: find whole license texts and notices by a canonical digest.

Case, punctuation, copyright lines and equivalent spellings are normalised away.
What is left of a document, of each of its paragraphs and of each of its lines is
hashed and joined with the digests of known licenses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.license_texts import LICENSES
from plinth.sources.tables import read_table

# (pattern, replacement): spellings that mean the same, in lower-case text.
SPELLINGS = [
    (r"\blicenc", "licens"),
    (r"\b(?:sub)?licenseable\b", "licensable"),
    (r"\bv(?:ersion)?[. ]*(?=\d)", "version "),
    (r"\bversion (\d+)\.0\b", "version $1"),
    (r"\bwhilst\b", "while"),
    (r"\bnon[- ]?infringement\b", "noninfringement"),
    (r"\bhttps?://", ""),
    (r"\bgnu gpl\b", "gnu general public license"),
]


# Lines that say who holds the copyright since when.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n]*(?:copyright\b|\(c\)|©)[^\n]*\d{4}[^\n]*$"
# Where one of these is missing, there is nothing to normalise.
VARIANT = "|".join([r"copyright|\(c\)|©", *(pattern for pattern, _ in SPELLINGS)])


def _respelled(lower: Column) -> Column:
    """The lines of a lower-case text without copyright lines and variant spellings."""
    plain = F.regexp_replace(lower, COPYRIGHT_LINE, "-")
    for pattern, new in SPELLINGS:
        plain = F.regexp_replace(plain, pattern, new)
    return plain


def _words(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def canonical(text: Column) -> Column:
    """The words of a text without case, punctuation, copyright lines and variant spellings."""
    return _words(_respelled(F.lower(text)))


def license_digests(spark: SparkSession, licenses: Sequence[tuple[str, str]] = LICENSES) -> DataFrame:
    """Canonical digests of (name, text) pairs: digest, license and size, the canonical length."""
    given = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in licenses))
    return (spark.range(1).select(F.inline(given))
            .select(canonical(F.col("text")).alias("words"), "license")
            .select(F.sha2("words", 256).alias("digest"), "license", F.length("words").alias("size")).distinct())


def scan_licenses(docs: DataFrame, known: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, licenses found in it, and whole_text.

    ``licenses`` lists the names of known texts that equal the document, one of its
    paragraphs or one of its lines, sorted; ``whole_text`` names the one that equals
    all of it.  Null, empty and other texts have an empty list and null.  Repeated
    rows are judged alike.
    """
    rows = docs.select(F.col(ident).alias("id"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    # Only parts as long as a known text can equal one.
    sizes = [x["size"] for x in known.select("size").distinct().collect()]
    blocks = F.filter(F.split("plain", r"\n[ \t\r]*\n"), lambda x: x.contains("\n"))  # the others are lines
    parts = F.concat(F.array(F.struct(F.trim(F.regexp_replace("lines", r" ?\n[ \n]*", " ")).alias("words"), F.lit(True).alias("whole"))),
                     F.transform(F.concat(F.transform(blocks, lambda x: _words(x)), F.transform(F.split("lines", "\n"), lambda x: F.trim(x))),
                                 lambda x: F.struct(x.alias("words"), F.lit(False).alias("whole"))))
    found = (rows.select("id", "key", F.lower("text").alias("lower"))
             .select("id", "key", F.when(F.col("lower").rlike(VARIANT), _respelled(F.col("lower"))).otherwise(F.col("lower")).alias("plain"))
             .select("id", "key", "plain", F.regexp_replace("plain", r"[^\p{L}\p{N}\n]+", " ").alias("lines"))
             .select("id", "key", F.explode(F.filter(parts, lambda x: F.length(x["words"]).isin(sizes))).alias("part"))
             .select("id", "key", "part.*")
             .select("id", "key", "whole", F.sha2("words", 256).alias("digest"))
             .join(known.select("digest", "license"), "digest")
             .groupBy("id", "key").agg(F.sort_array(F.collect_set("license")).alias("licenses"),
                                       F.min(F.when(F.col("whole"), F.col("license"))).alias("whole_text"))
             .withColumnsRenamed({"id": "_id", "key": "_key"}))
    return (rows.select("id", "key").join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left")
            .select(F.col("id").alias(ident), F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"), "whole_text"))


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Known licenses in the documents table."""
    return scan_licenses(read_table(spark, root, "documents"), license_digests(spark))
