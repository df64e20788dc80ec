"""Letter statistics: anagram classes and lookups, spellable words, and
optimal prefix-code sizes of a text corpus.

Anagram work keys every word by its signature (lower-cased code points,
sorted), so lookups are equi-joins.  Containment ("which words can be spelled
from a phrase's letters") is exact without pairing every phrase with every
word: work happens per distinct letter multiset, each word joins only the
phrases holding its two rarest letters and at least as many letters, and the
letter counts of those candidates are then compared in full.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, functions as F

from plinth.functions.text import char_counts, code_points, letter_signature, lower_code_points
from plinth.sources.tables import read_table


# ---- anagrams -------------------------------------------------------------------

def vocabulary(words: DataFrame, word: str = "word") -> DataFrame:
    """Distinct words (exact comparison)."""
    return words.select(F.col(word).alias("word")).distinct()


def letter_signatures(words: DataFrame) -> DataFrame:
    return vocabulary(words).select(
        "word", letter_signature(F.col("word")).alias("signature"),
        F.length("word").cast("int").alias("length"))


def anagram_classes(words: DataFrame) -> DataFrame:
    """One row per signature with its distinct words, ascending, and their number."""
    sig = letter_signatures(words)
    return (sig.groupBy("signature").agg(F.array_sort(F.collect_list("word")).alias("words"))
            .select("signature", "words", F.size("words").cast("long").alias("n")))


anagram_index = anagram_classes


def text_pieces(texts: DataFrame, text: str = "text") -> DataFrame:
    """Distinct non-empty pieces of texts split on single spaces."""
    return (texts.select(F.explode(F.split(F.col(text), " ")).alias("probe"))
            .where(F.col("probe") != "").distinct())


def anagram_lookup(probes: DataFrame, words: DataFrame, probe: str = "probe") -> DataFrame:
    """Every (probe, vocabulary word) pair with equal signatures."""
    p = probes.select(F.col(probe).alias("probe")).distinct().withColumn(
        "signature", letter_signature(F.col("probe")))
    v = letter_signatures(words).select("word", "signature")
    return p.join(v, on="signature", how="inner").select("probe", "word")


def spellable_words(phrases: DataFrame, words: DataFrame, phrase: str = "phrase") -> DataFrame:
    """(phrase, word) pairs where each character of the word occurs in the
    phrase at least as often (phrase white space removed, both lower-cased).

    Work happens per distinct letter multiset (anagrams share the answer),
    and candidate generation is exact: a word can only fit a phrase that
    holds all of its distinct characters, in particular its two rarest ones
    (rarity measured over the phrases), and that has at least as many
    letters.  Phrases emit one row per pair of their distinct characters,
    words join on their rarest pair with the length check in the join, and
    the surviving candidates are checked count by count.

    There are only as many pairs as the alphabet allows, so phrases are also dealt
    into groups, more of them where shuffles have more partitions, and every group
    meets all words: a common pair then takes several tasks.
    """
    groups = max(1, int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8)
    ph = (phrases.select(F.col(phrase).alias("phrase")).distinct()
          .withColumn("_pc", F.filter(lower_code_points(F.col("phrase")),
                                      lambda c: ~c.rlike(r"^\s$")))
          .withColumn("_psig", F.array_join(F.array_sort("_pc"), "")))
    wd = (vocabulary(words).where(F.trim(F.col("word")) != "")
          .withColumn("_wc", lower_code_points(F.col("word")))
          .withColumn("_wsig", F.array_join(F.array_sort("_wc"), "")))
    pm = (ph.groupBy("_psig").agg(F.first("_pc").alias("_pc"))
          .select("_psig", char_counts(F.col("_pc")).alias("_pcount"),
                  F.array_sort(F.array_distinct("_pc")).alias("_pset"),
                  F.size("_pc").alias("_plen")))
    wm = (wd.groupBy("_wsig").agg(F.first("_wc").alias("_wc"))
          .select("_wsig", char_counts(F.col("_wc")).alias("_wcount"),
                  F.array_distinct("_wc").alias("_wset"), F.size("_wc").alias("_wlen")))
    # Rarity of each character: how many phrase multisets hold it (bounded by the alphabet).
    freq = (pm.select(F.explode("_pset").alias("c")).groupBy("c")
            .agg(F.count(F.lit(1)).alias("_df")))
    # A word's key: its two rarest characters.  A character no phrase holds
    # counts as rarest, so such a word keys on it and meets no phrase.
    rarity = F.struct(F.coalesce(F.col("_df"), F.lit(-1)).alias("df"), F.col("c").alias("c"))
    keys = (wm.select("_wsig", "_wlen", F.explode("_wset").alias("c")).join(freq, on="c", how="left")
            .groupBy("_wsig", "_wlen")
            .agg(F.slice(F.array_sort(F.collect_list(rarity)), 1, 2).alias("_r"))
            .select("_wsig", "_wlen", F.array_sort(F.transform("_r", lambda r: r["c"])).alias("_key")))
    word_keys = keys.select("_wsig", "_wlen", F.col("_key")[0].alias("k1"),
                            F.coalesce(F.get(F.col("_key"), 1), F.lit("")).alias("k2"))
    # Phrases: every character (k2 = "") and every ordered pair of distinct characters.
    p_single = pm.select("_psig", "_plen", F.explode("_pset").alias("k1"), F.lit("").alias("k2"))
    p_pairs = (pm.select("_psig", "_plen", F.posexplode("_pset").alias("i", "k1"), "_pset")
               .select("_psig", "_plen", "k1",
                       F.explode(F.slice("_pset", F.col("i") + 2, F.size("_pset"))).alias("k2")))
    pk = p_single.unionByName(p_pairs).withColumn("part", F.pmod(F.xxhash64("_psig"), F.lit(groups))).alias("pk")
    wk = word_keys.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>"))).alias("wk")
    cands = pk.join(wk, (F.col("pk.k1") == F.col("wk.k1")) & (F.col("pk.k2") == F.col("wk.k2")) & (F.col("pk.part") == F.col("wk.part"))
                    & (F.col("wk._wlen") <= F.col("pk._plen")), "inner").select("_psig", "_wsig")
    fits = (cands.join(pm.select("_psig", "_pcount"), "_psig")
            .join(wm.select("_wsig", "_wcount"), "_wsig")
            .where(F.forall(F.map_entries("_wcount"),
                            lambda e: F.coalesce(F.col("_pcount")[e["key"]], F.lit(0)) >= e["value"]))
            .select("_psig", "_wsig"))
    return (fits.join(ph.select("_psig", "phrase"), "_psig")
            .join(wd.select("_wsig", "word"), "_wsig").select("phrase", "word"))


# ---- prefix codes -----------------------------------------------------------------

def symbol_counts(texts: DataFrame, by: Sequence[str] = (), text: str = "text") -> DataFrame:
    """Occurrences of every code point (case-sensitive), per ``by`` group."""
    return (texts.select(*by, F.explode(code_points(F.col(text))).alias("symbol"))
            .groupBy(*by, "symbol").agg(F.count(F.lit(1)).alias("n")))


def symbol_frequencies(texts: DataFrame, text: str = "text") -> DataFrame:
    """Corpus-wide symbol counts, ascending by count then code point."""
    return symbol_counts(texts, text=text).orderBy("n", "symbol")


def code_lengths(counts: Iterable[tuple[str, int]]) -> dict[str, int]:
    """Leaf depths of the optimal prefix code built by repeated merging.

    Leaves start ordered by (count, code point); the two first trees merge
    and the new tree goes just before the first remaining tree of equal or
    greater weight.  A lone symbol gets length 0.
    """
    leaves = sorted(counts, key=lambda sc: (sc[1], sc[0]))
    if not leaves:
        return {}
    depth = {s: 0 for s, _ in leaves}
    weights = [n for _, n in leaves]
    members = [[s] for s, _ in leaves]
    while len(weights) > 1:
        w = weights[0] + weights[1]
        merged = members[0] + members[1]
        for s in merged:
            depth[s] += 1
        del weights[:2], members[:2]
        at = bisect.bisect_left(weights, w)
        weights.insert(at, w)
        members.insert(at, merged)
    return depth


def symbol_code_lengths(texts: DataFrame, text: str = "text") -> DataFrame:
    """``symbol, n, n_bits`` for the corpus alphabet.

    Counting is a distributed aggregate; only the alphabet's counts (one row
    per distinct code point) reach the driver to build the code.
    """
    counts = symbol_counts(texts, text=text)
    rows = [(r["symbol"], r["n"]) for r in counts.collect()]
    lengths = code_lengths(rows)
    spark = texts.sparkSession
    return spark.createDataFrame([(s, int(n), int(lengths[s])) for s, n in rows],
                                 "symbol string, n long, n_bits int")


def corpus_coded_size(texts: DataFrame, by: str = "feed", text: str = "text") -> DataFrame:
    """Characters and coded bits per group under one code fitted to the corpus."""
    per_group = symbol_counts(texts, by=[by], text=text)
    totals = per_group.groupBy("symbol").agg(F.sum("n").alias("n"))
    rows = [(r["symbol"], r["n"]) for r in totals.collect()]
    lengths = code_lengths(rows)
    spark = texts.sparkSession
    table = spark.createDataFrame([(s, int(b)) for s, b in lengths.items()], "symbol string, n_bits int")
    return (per_group.join(table, "symbol")
            .groupBy(by).agg(F.sum("n").cast("long").alias("chars"),
                             F.sum(F.col("n") * F.col("n_bits")).cast("long").alias("bits")))


def coded_size_under(fitted: DataFrame, texts: DataFrame, by: str = "feed", text: str = "text") -> DataFrame:
    """Characters and coded bits of new texts per group, under the code fitted to ``fitted``.

    ``unknown`` counts the characters that the code lacks; they add no bits.
    """
    code = F.broadcast(symbol_code_lengths(fitted, text).select("symbol", "n_bits"))
    return (symbol_counts(texts, by=[by], text=text).join(code, "symbol", "left")
            .groupBy(by).agg(F.sum("n").alias("chars"),
                             F.sum(F.when(F.col("n_bits").isNull(), F.col("n")).otherwise(0)).alias("unknown"),
                             F.sum(F.col("n") * F.coalesce("n_bits", F.lit(0))).alias("bits")))


# ---- jobs ----------------------------------------------------------------------

def letter_signatures_job(spark, root):
    """Every distinct vocabulary word with its sorted-letter signature and length."""
    return letter_signatures(read_table(spark, root, "vocab"))


def anagram_classes_job(spark, root):
    """The vocabulary grouped into anagram classes."""
    return anagram_classes(read_table(spark, root, "vocab"))


def anagram_lookup_job(spark, root):
    """For every word used in posts, the vocabulary words with the same letters."""
    return anagram_lookup(text_pieces(read_table(spark, root, "posts")), read_table(spark, root, "vocab"))


def spellable_words_job(spark, root):
    """For each staff name, the vocabulary words its letters can spell."""
    return spellable_words(read_table(spark, root, "staff").select(F.col("name").alias("phrase")),
                           read_table(spark, root, "vocab"))


def symbol_frequencies_job(spark, root):
    """Every character of the post corpus with its count, rarest first."""
    return symbol_frequencies(read_table(spark, root, "posts"))


def symbol_code_lengths_job(spark, root):
    """Optimal prefix-code length of every character of the post corpus."""
    return symbol_code_lengths(read_table(spark, root, "posts"))


def corpus_coded_size_job(spark, root):
    """Characters and coded bits per feed under the corpus-wide code."""
    return corpus_coded_size(read_table(spark, root, "posts"))


def later_feeds_coded_size_job(spark, root):
    """What the code fitted to the earlier posts makes of newly delivered feeds."""
    return coded_size_under(read_table(spark, root, "posts"), read_table(spark, root, "posts_later"))


# ---- expected-result SQL (DuckDB dialect, over the raw tables as views) ------------------

_SIGNATURES = """
words AS (SELECT DISTINCT word FROM vocab),
sigs AS (
  SELECT word, array_to_string(list_sort(string_split(lower(word), '')), '') AS signature,
         CAST(length(word) AS INTEGER) AS length
  FROM words
)"""

LETTER_SIGNATURES_SQL = "WITH" + _SIGNATURES + "\nSELECT word, signature, length FROM sigs\n"

ANAGRAM_CLASSES_SQL = "WITH" + _SIGNATURES + """
SELECT signature, list_sort(list(word)) AS words, CAST(count(*) AS BIGINT) AS n
FROM sigs GROUP BY signature
"""

ANAGRAM_LOOKUP_SQL = "WITH" + _SIGNATURES + """,
probes AS (
  SELECT DISTINCT probe FROM (SELECT unnest(string_split(text, ' ')) AS probe FROM posts)
  WHERE probe <> ''
)
SELECT p.probe, s.word FROM probes p
JOIN sigs s ON s.signature = array_to_string(list_sort(string_split(lower(p.probe), '')), '')
"""

SYMBOL_FREQUENCIES_SQL = """
SELECT symbol, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(string_split(text, '')) AS symbol FROM posts WHERE text <> '')
GROUP BY symbol ORDER BY n, symbol
"""

SPELLABLE_WORDS_SQL = r"""
WITH phrases AS (
  SELECT DISTINCT name AS phrase FROM staff
), pchars AS (
  SELECT phrase, c, count(*) AS n FROM (
    SELECT phrase, unnest(string_split(lower(phrase), '')) AS c FROM phrases)
  WHERE NOT regexp_matches(c, '^\s$') GROUP BY ALL
), words AS (
  SELECT DISTINCT word FROM vocab WHERE trim(word) <> ''
), wchars AS (
  SELECT word, c, count(*) AS n FROM (
    SELECT word, unnest(string_split(lower(word), '')) AS c FROM words) GROUP BY ALL
), wsize AS (
  SELECT word, count(*) AS k FROM wchars GROUP BY word
)
SELECT p.phrase, w.word
FROM wchars w JOIN pchars p ON p.c = w.c AND p.n >= w.n
GROUP BY p.phrase, w.word
HAVING count(*) = (SELECT k FROM wsize s WHERE s.word = w.word)
"""

# The merge procedure as a recursive query: the state is the list of trees
# in weight order plus each symbol's depth so far.
_CODE_CTES = """
RECURSIVE counts AS (
  SELECT symbol, count(*) AS n
  FROM (SELECT unnest(string_split(text, '')) AS symbol FROM posts WHERE text <> '')
  GROUP BY symbol
), start AS (
  SELECT list(struct_pack(w := n, syms := [symbol]) ORDER BY n, symbol) AS trees,
         list(struct_pack(s := symbol, d := 0)) AS depths
  FROM counts
), merging(trees, depths) AS (
  SELECT trees, depths FROM start
  UNION ALL
  SELECT list_concat(list_filter(rest, lambda t: t.w < nw),
                     [struct_pack(w := nw, syms := ns)],
                     list_filter(rest, lambda t: t.w >= nw)),
         list_transform(depths, lambda x: struct_pack(
             s := x.s, d := x.d + CASE WHEN list_contains(ns, x.s) THEN 1 ELSE 0 END))
  FROM (SELECT trees[3:] AS rest, trees[1].w + trees[2].w AS nw,
               list_concat(trees[1].syms, trees[2].syms) AS ns, depths
        FROM merging WHERE len(trees) > 1)
), lengths AS (
  SELECT x.s AS symbol, x.d AS n_bits
  FROM (SELECT unnest(depths) AS x FROM merging WHERE len(trees) = 1)
)"""

SYMBOL_CODE_LENGTHS_SQL = "WITH" + _CODE_CTES + """
SELECT c.symbol, CAST(c.n AS BIGINT) AS n, CAST(l.n_bits AS INTEGER) AS n_bits
FROM counts c JOIN lengths l USING (symbol)
"""

CORPUS_CODED_SIZE_SQL = "WITH" + _CODE_CTES + """
SELECT feed, CAST(count(*) AS BIGINT) AS chars, CAST(sum(l.n_bits) AS BIGINT) AS bits
FROM (SELECT feed, unnest(string_split(text, '')) AS symbol FROM posts WHERE text <> '') p
JOIN lengths l USING (symbol)
GROUP BY feed
"""

LATER_FEEDS_CODED_SIZE_SQL = "WITH" + _CODE_CTES + """
SELECT feed, count(*) AS chars, count(*) FILTER (l.symbol IS NULL) AS unknown,
       CAST(coalesce(sum(l.n_bits), 0) AS BIGINT) AS bits
FROM (SELECT feed, unnest(string_split(text, '')) AS symbol FROM posts_later WHERE text <> '') p
LEFT JOIN lengths l USING (symbol)
GROUP BY feed
"""
