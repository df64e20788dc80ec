"""URL filters: many pattern rules, of which each URL meets only a few.

Every rule is filed under one word that all URLs it fits must hold: the one that
is rarest among the URLs at hand.  The words of a URL fetch its candidate rules by
a join, and only those run their regular expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.sources.tables import read_table

# (host and path, verdict): fits the host, its subdomains and all paths below.
ADDRESS_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
# (pattern over host and path, a word that every match holds, verdict), for URLs without an address rule.
PATTERN_RULES = [
    (r"^[^/]*\badult\b", "adult", "block"),
    (r"^[^/]*\bads\b", "ads", "block"),
    (r"^[^/]*\bbet\b", "bet", "block"),
    (r"^[^/]*\bbets\b", "bets", "block"),
    (r"^[^/]*\bcasino\b", "casino", "block"),
    (r"^[^/]*\bpills\b", "pills", "block"),
    (r"^[^/]*\bporn\b", "porn", "block"),
    (r"^[^/]*\bspam\b", "spam", "block"),
]
DEFAULT_VERDICT = "allow"

_NO_WORD = r"[^A-Za-z0-9]+"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case (A-Z only)."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _words(text: Column) -> Column:
    return F.array_distinct(F.split(text, _NO_WORD))


def rule_table(spark: SparkSession, addresses: Sequence[tuple[str, str]] = ADDRESS_RULES,
               patterns: Sequence[tuple[str, str, str]] = PATTERN_RULES) -> DataFrame:
    """Rules as a table: rule, pattern, words, verdict and layer (address rules: 1, patterns: 0).

    ``words`` are whole words that a fitting URL must hold.  The last word of an
    address may go on in the URL, so it counts only if a mark follows it.
    """
    one = spark.range(1)
    quoted = F.regexp_replace("rule", r"([^A-Za-z0-9])", r"\\$1")
    given = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in addresses))
    tables = []
    if addresses:
        tables.append(one.select(F.inline(given)).select(
            "rule", F.concat(F.lit(r"^(?:[^/]*\.)?"), quoted).alias("pattern"),
            F.array_remove(_words(F.regexp_replace("rule", r"[A-Za-z0-9]+$", "")), "").alias("words"), "verdict", F.lit(1).alias("layer")))
    if patterns:
        given = F.array(*(F.struct(*(F.lit(x).alias(c) for c, x in zip(("pattern", "word", "verdict"), row, strict=True))) for row in patterns))
        tables.append(one.select(F.inline(given)).select(
            F.col("pattern").alias("rule"), "pattern", F.array("word").alias("words"), "verdict", F.lit(0).alias("layer")))
    if not tables:
        return one.selectExpr("'' rule", "'' pattern", "array('') words", "'' verdict", "0 layer").filter("false")
    return tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1])


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """One row per distinct non-null URL that a rule fits: url, rule, verdict and layer.

    The highest layer wins, then the longest rule.  ``rules`` is a table like that
    of ``rule_table`` and may be of any size.  A rule without words is tried on
    every URL.
    """
    addresses = (urls.select(F.col(url).alias("url")).filter("url IS NOT NULL").distinct()
                 .withColumn("address", F.concat(url_host(F.col("url")), url_path(F.col("url")))))
    # Each URL also has the empty word, under which rules without words are filed.
    spoken = addresses.select("url", "address", F.explode(F.array_union(_words(F.col("address")), F.array(F.lit("")))).alias("word"))
    filed = rules.select("*", F.explode_outer("words").alias("word"))
    common = (spoken.join(filed.filter("word IS NOT NULL").select("word").distinct(), "word", "left_semi")
              .groupBy("word").agg(F.count("*").alias("n")))
    indexed = (filed.join(common, "word", "left")
               .groupBy("rule", "pattern", "verdict", "layer")
               .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("word", F.lit("")).alias("word")))["word"].alias("word")))
    return (spoken.join(indexed, "word").filter(F.expr("address RLIKE pattern"))
            .groupBy("url").agg(F.max(F.struct("layer", F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
            .select("url", "best.rule", "best.verdict", "best.layer"))


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` with a ``url_filter`` struct: host, path, rule, verdict and layer.

    A URL without a fitting rule gets the ``default`` verdict and a null rule and
    layer; so do null URLs and those without ://, whose host and path are empty.
    Repeated URLs are judged once.  An existing column ``url_filter`` is replaced.
    """
    judged = judge_urls(pages, rules, url).select(F.col("url").alias("_url"), F.struct("rule", "verdict", "layer").alias("_judged"))
    kept = [pages[c] for c in pages.columns if c != "url_filter"]
    return (pages.join(judged, pages[url] == judged["_url"], "left")
            .select(*kept, F.struct(
                url_host(pages[url]).alias("host"), url_path(pages[url]).alias("path"), F.col("_judged.rule").alias("rule"),
                F.coalesce("_judged.verdict", F.lit(default)).alias("verdict"), F.col("_judged.layer").alias("layer")).alias("url_filter")))


def url_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts of the standard rules on the url of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages, rule_table(spark)).select(
        "page_id", "url_filter.host", "url_filter.path",
        F.when(F.col("url_filter.layer") == 1, F.col("url_filter.rule")).alias("rule"), "url_filter.verdict",
        F.when(F.col("url_filter.layer") == 0, F.col("url_filter.rule")).alias("pattern"))
