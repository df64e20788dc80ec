"""Term mentions, inverted index and rankings."""

import os

import pytest
from pyspark.sql import functions as F

from plinth.plans.terms import (inverted_index, rank_from_index, rank_mentioned_terms, rank_terms,
                                term_doc_count)
from plinth.sources.text import non_pages, parse_pages, read_tagged_pages

# Made-up articles.
ARTICLES = [
    ("1", "Groovy is pretty interesting, and so is Erlang"),
    ("2", "Scala and Java run on the JVM"),
    ("3", "Scala is not purely functional"),
    ("4", "The cool kids like Haskell more than Java"),
    ("5", "Java is for enterprise developers"),
]
TERMS = ["Scala", "Java", "Groovy", "Haskell", "Erlang"]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(int(t), t, x) for t, x in ARTICLES], "line_no long, title string, text string")


def test_rank_terms_java_first(docs):
    ranked = [(r["language"], r["doc_count"], r["rank"]) for r in rank_terms(docs, TERMS).orderBy("rank").collect()]
    assert ranked[0] == ("Java", 3, 1)
    assert ranked[1] == ("Scala", 2, 2)
    assert {r[0]: r[1] for r in ranked[2:]} == {"Groovy": 1, "Haskell": 1, "Erlang": 1}
    assert [r[0] for r in ranked[2:]] == ["Groovy", "Haskell", "Erlang"]  # list order on ties


def test_zero_counts_kept_only_by_rank_terms(docs):
    all_terms = TERMS + ["Clojure"]
    full = {r["language"]: r["doc_count"] for r in rank_terms(docs, all_terms).collect()}
    mentioned = {r["language"]: r["doc_count"] for r in rank_mentioned_terms(docs, all_terms).collect()}
    assert full["Clojure"] == 0 and "Clojure" not in mentioned
    assert {k: v for k, v in full.items() if v} == mentioned


def test_index_and_rank_from_index(docs):
    small = docs.where(F.col("line_no") <= 3)
    idx = inverted_index(small, ["Scala", "Java"]).withColumnRenamed("term", "language") \
        .withColumnRenamed("ids", "line_nos")
    assert idx.count() == 2
    from_index = [tuple(r) for r in rank_from_index(idx).orderBy("rank").collect()]
    direct = [tuple(r) for r in rank_mentioned_terms(small, ["Scala", "Java"]).orderBy("rank").collect()]
    assert from_index == direct and from_index[0][0] == "Scala"


def test_tokens_are_exact(spark):
    d = spark.createDataFrame([(1, "Java, java Javas JavaScript"), (2, "Java")], "line_no long, text string")
    assert term_doc_count(d, "Java").first()["doc_count"] == 1


def test_page_lines(spark, tmp_dir):
    lines = ["<page><title>T1</title><text>a b</text></page>",
             "<page><title>T2</title><text></text></page>",
             "<page><title>cut</title><text>abc",
             "no tags at all", "",
             "<page><title>T3</title><text>x</title><text>y</text></page>"]
    df = spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no long, line string")
    pages = [tuple(r) for r in parse_pages(df).orderBy("line_no").collect()]
    assert pages == [(1, "T1", "a b"), (2, "T2", ""), (6, "T3", "x</title><text>y")]
    assert non_pages(df).count() == 3
    path = os.path.join(tmp_dir, "dump.txt")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    assert sorted(r["title"] for r in read_tagged_pages(spark, path).collect()) == ["T1", "T2", "T3"]


def test_popularity_and_blocked_index_worked_by_hand(spark):
    from plinth.plans.terms import index_blocks, language_popularity, rank_from_index, term_doc_count
    docs = spark.createDataFrame([(1, "Java and Java"), (70000, "Java, Scala"), (70001, "java Java Scala")], "line_no long, text string")
    posts = spark.createDataFrame([(1, 7, "Java"), (1, 7, "Java"), (1, 8, "java"), (2, 9, "Scala")], "posting_type int, id long, tags string")
    got = {r[0]: (r[1], r[2]) for r in language_popularity(docs, posts, ["Java", "Scala", "PHP"]).collect()}
    assert got == {"Java": (2, 1), "Scala": (2, 0), "PHP": (0, 0)}
    ranked = rank_from_index(index_blocks(docs, ["Java", "Scala", "PHP"]), "ids", "term")
    assert sorted(tuple(r) for r in ranked.collect()) == [("Java", 2, 1), ("Scala", 2, 2)]
    assert term_doc_count(docs, "Java").collect()[0][0] == 2
