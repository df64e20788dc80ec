"""Term mentions in an article dump: counts, inverted index and rankings.

A document mentions a term when one of its pieces, split on single spaces,
equals the term exactly.  Every ranking comes from one pass over the
articles: each article contributes each listed term at most once (the
intersection of its pieces with the term list), then a map-side combined
count per term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from plinth.functions.text import space_tokens
from plinth.operators.ranking import rank_small
from plinth.plans.clustering import LANGUAGES
from plinth.sources.tables import read_table
from plinth.sources.text import parse_pages


# Document ids per block of the blocked index.
BLOCK_IDS = 1 << 16


def terms_frame(spark: SparkSession, terms: Sequence[str]) -> DataFrame:
    """The term list with its list position (the tie order of ``rank_terms``)."""
    return spark.createDataFrame([(t, i) for i, t in enumerate(terms)], "term string, list_pos int")


def term_mentions(docs: DataFrame, terms: Sequence[str], doc_id: str = "line_no",
                  text: str = "text") -> DataFrame:
    """One row per (document, distinct listed term it mentions)."""
    listed = F.array(*[F.lit(t) for t in terms])
    return docs.select(doc_id, F.explode(F.array_intersect(space_tokens(F.col(text)), listed))
                       .alias("term"))


def term_doc_count(docs: DataFrame, term: str, text: str = "text") -> DataFrame:
    """Number of documents mentioning one term (a one-row table)."""
    return docs.agg(F.count_if(F.array_contains(space_tokens(F.col(text)), term))
                    .cast("long").alias("doc_count"))


def mention_counts(docs: DataFrame, terms: Sequence[str], doc_id: str = "line_no") -> DataFrame:
    return term_mentions(docs, terms, doc_id).groupBy("term").agg(F.count(F.lit(1)).alias("doc_count"))


def rank_terms(docs: DataFrame, terms: Sequence[str], doc_id: str = "line_no") -> DataFrame:
    """All listed terms by document count, descending, zero counts included;
    equal counts keep list order."""
    spark = docs.sparkSession
    counts = mention_counts(docs, terms, doc_id)
    listed = terms_frame(spark, terms)
    full = listed.join(counts, on="term", how="left").select(
        "term", "list_pos", F.coalesce(F.col("doc_count"), F.lit(0)).cast("long").alias("doc_count"))
    ranked = rank_small(full, [F.desc("doc_count"), F.asc("list_pos")])
    return ranked.select(F.col("term").alias("language"), "doc_count",
                         F.col("rank").cast("int").alias("rank"))


def rank_mentioned_terms(docs: DataFrame, terms: Sequence[str], doc_id: str = "line_no") -> DataFrame:
    """Mentioned terms only, by count descending, ties by term."""
    counts = mention_counts(docs, terms, doc_id)
    ranked = rank_small(counts, [F.desc("doc_count"), F.asc("term")])
    return ranked.select(F.col("term").alias("language"), F.col("doc_count").cast("long"),
                         F.col("rank").cast("int").alias("rank"))


def inverted_index(docs: DataFrame, terms: Sequence[str], doc_id: str = "line_no") -> DataFrame:
    """Term -> ascending ids of the documents mentioning it, each once.
    Only ids are collected, never text."""
    return (term_mentions(docs, terms, doc_id).groupBy("term")
            .agg(F.array_sort(F.collect_set(doc_id)).alias("ids")))


def index_blocks(docs: DataFrame, terms: Sequence[str], doc_id: str = "line_no") -> DataFrame:
    """The inverted index in blocks of document ids, so that no row holds all
    documents of a common term."""
    block = F.floor(F.col(doc_id) / BLOCK_IDS).alias("block")
    return (term_mentions(docs, terms, doc_id).groupBy("term", block)
            .agg(F.collect_set(doc_id).alias("ids")))


def rank_from_index(index: DataFrame, ids: str = "line_nos", term: str = "language") -> DataFrame:
    """Ranking from an existing index, whole or in blocks, without rescanning the documents."""
    counts = (index.groupBy(F.col(term).alias("term"))
              .agg(F.sum(F.size(ids)).cast("long").alias("doc_count")))
    ranked = rank_small(counts, [F.desc("doc_count"), F.asc("term")])
    return ranked.select(F.col("term").alias("language"), "doc_count",
                         F.col("rank").cast("int").alias("rank"))


def tagged_question_counts(postings: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Distinct questions whose tag equals each term exactly."""
    return (postings.where((F.col("posting_type") == 1) & F.col("tags").isin(list(terms)))
            .groupBy(F.col("tags").alias("term"))
            .agg(F.count_distinct("id").alias("question_count")))


def language_popularity(docs: DataFrame, postings: DataFrame,
                        terms: Sequence[str] = LANGUAGES) -> DataFrame:
    """Article mentions beside tagged question counts for every term."""
    spark = docs.sparkSession
    listed = terms_frame(spark, terms)
    return (listed.join(mention_counts(docs, terms), "term", "left")
            .join(tagged_question_counts(postings, terms), "term", "left")
            .select(F.col("term").alias("language"),
                    F.coalesce("doc_count", F.lit(0)).cast("long").alias("doc_count"),
                    F.coalesce("question_count", F.lit(0)).cast("long").alias("question_count")))


# ---- jobs ----------------------------------------------------------------------

def article_keywords(docs: DataFrame, k: int = 10, doc_id: str = "line_no", text: str = "text") -> DataFrame:
    """The ``k`` most distinctive words of each document, weighed against all documents.

    A word's score is its count in the document times ln(documents / documents with the
    word), rounded to 6 decimals.  Words are counted within their row, so a long document moves
    as one row per distinct word; words found everywhere are spread by document.
    """
    words = docs.select(doc_id, "title", F.explode(F.filter(space_tokens(F.col(text)), lambda w: w != "")).alias("word"))
    counts = words.groupBy(doc_id, "title", "word").agg(F.count("*").alias("n"))
    spread = counts.groupBy("word").agg(F.count("*").alias("found_in"))
    score = F.round(F.col("n") * F.log(F.lit(float(docs.count())) / F.col("found_in")), 6)
    place = F.row_number().over(Window.partitionBy(doc_id).orderBy(F.desc("score"), "word"))
    return (counts.join(spread, "word").withColumn("score", score).withColumn("rank", place)
            .where(F.col("rank") <= k).select(doc_id, "title", "rank", "word", "score"))


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return parse_pages(read_table(spark, root, "wiki_dump"))


def parse_wiki_dump_job(spark, root):
    """Page lines of the article dump split into title and text."""
    return _pages(spark, root).select("line_no", "title", "text")


def rank_languages_job(spark, root):
    """All 15 languages ranked by article mentions, zeros kept."""
    return rank_terms(_pages(spark, root), LANGUAGES)


def rank_mentioned_languages_job(spark, root):
    """Mentioned languages ranked by article mentions."""
    return rank_mentioned_terms(_pages(spark, root), LANGUAGES)


def language_index_job(spark, root):
    """Inverted index from language to the article line numbers mentioning it."""
    return (inverted_index(_pages(spark, root), LANGUAGES)
            .select(F.col("term").alias("language"), F.col("ids").alias("line_nos")))


def rank_from_index_job(spark, root):
    """Languages ranked by the size of their index entries."""
    return rank_from_index(index_blocks(_pages(spark, root), LANGUAGES), "ids", "term")


def term_doc_count_job(spark, root):
    """Number of articles that mention Java."""
    return term_doc_count(_pages(spark, root), "Java").select(F.lit("Java").alias("term"), "doc_count")


def language_popularity_job(spark, root):
    """Article mentions beside tagged question counts per language."""
    return language_popularity(_pages(spark, root), read_table(spark, root, "postings"))


def article_keywords_job(spark, root):
    """The ten most distinctive words of every article."""
    return article_keywords(_pages(spark, root))


# ---- expected-result SQL (DuckDB dialect, over the raw tables as views) ------------------

_PAGES_CTE = """
pages AS (
  SELECT line_no,
         substring(line, 14, instr(line, '</title><text>') - 14) AS title,
         substring(line, instr(line, '</title><text>') + 14,
                   length(line) - 14 - (instr(line, '</title><text>') + 14) + 1) AS text
  FROM wiki_dump
  WHERE starts_with(line, '<page><title>') AND ends_with(line, '</text></page>')
    AND contains(line, '</title><text>')
)"""

_TERMS = """
terms(language, list_pos) AS (VALUES ('JavaScript', 0), ('Java', 1), ('PHP', 2), ('Python', 3),
  ('C#', 4), ('C++', 5), ('Ruby', 6), ('CSS', 7), ('Objective-C', 8), ('Perl', 9),
  ('Scala', 10), ('Haskell', 11), ('MATLAB', 12), ('Clojure', 13), ('Groovy', 14))"""

_MENTIONS = """
mentions AS (
  SELECT line_no, unnest(list_distinct(list_intersect(string_split(text, ' '),
           ['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS', 'Objective-C', 'Perl',
            'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy']))) AS language
  FROM pages
),
counts AS (SELECT language, count(*) AS doc_count FROM mentions GROUP BY language)"""

PARSE_WIKI_DUMP_SQL = "WITH" + _PAGES_CTE + "\nSELECT line_no, title, text FROM pages\n"

TERM_DOC_COUNT_SQL = "WITH" + _PAGES_CTE + """
SELECT 'Java' AS term, count(*) FILTER (WHERE list_contains(string_split(text, ' '), 'Java')) AS doc_count
FROM pages
"""

RANK_LANGUAGES_SQL = "WITH" + _PAGES_CTE + "," + _TERMS + "," + _MENTIONS + """
SELECT t.language, CAST(coalesce(c.doc_count, 0) AS BIGINT) AS doc_count,
       CAST(row_number() OVER (ORDER BY coalesce(c.doc_count, 0) DESC, t.list_pos) AS INTEGER) AS rank
FROM terms t LEFT JOIN counts c USING (language)
"""

RANK_MENTIONED_LANGUAGES_SQL = "WITH" + _PAGES_CTE + "," + _TERMS + "," + _MENTIONS + """
SELECT language, CAST(doc_count AS BIGINT) AS doc_count,
       CAST(row_number() OVER (ORDER BY doc_count DESC, language) AS INTEGER) AS rank
FROM counts
"""

LANGUAGE_INDEX_SQL = "WITH" + _PAGES_CTE + "," + _TERMS + "," + _MENTIONS + """
SELECT language, list_sort(list(DISTINCT line_no)) AS line_nos FROM mentions GROUP BY language
"""

RANK_FROM_INDEX_SQL = RANK_MENTIONED_LANGUAGES_SQL

LANGUAGE_POPULARITY_SQL = "WITH" + _PAGES_CTE + "," + _TERMS + "," + _MENTIONS + """,
questions AS (
  SELECT tags AS language, count(DISTINCT id) AS question_count
  FROM postings WHERE posting_type = 1 GROUP BY tags
)
SELECT t.language, CAST(coalesce(c.doc_count, 0) AS BIGINT) AS doc_count,
       CAST(coalesce(q.question_count, 0) AS BIGINT) AS question_count
FROM terms t LEFT JOIN counts c USING (language) LEFT JOIN questions q USING (language)
"""

ARTICLE_KEYWORDS_SQL = "WITH" + _PAGES_CTE + """,
words AS (
  SELECT line_no, title, unnest(string_split(text, ' ')) AS word FROM pages
), counts AS (
  SELECT line_no, title, word, count(*) AS n FROM words WHERE word <> '' GROUP BY ALL
), scores AS (
  SELECT line_no, title, word, round(n * ln((SELECT count(*) FROM pages)::DOUBLE / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
)
SELECT line_no, title, CAST(row_number() OVER (PARTITION BY line_no ORDER BY score DESC, word) AS INTEGER) AS rank, word, score
FROM scores QUALIFY rank <= 10
"""
