"""How questions fare per language: answered, accepted, and accepted as the best.

Answers are reduced to one row per question before they meet it, so a question
with very many answers is added up map-side and no answers are paired.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from plinth.plans.clustering import LANGUAGES
from plinth.sources.tables import read_table


def answer_outcomes(postings: DataFrame, langs: Sequence[str] = LANGUAGES) -> DataFrame:
    """Per language: questions, answered, accepted and best_accepted.

    A question is accepted if one of its own answers is its accepted answer, and
    best accepted if no other answer to it scores higher.  Only questions tagged
    with exactly one of ``langs`` count; repeated rows count once.
    """
    asked = (postings.where((F.col("posting_type") == 1) & F.col("tags").isin(*langs))
             .select(F.col("id").alias("question_id"), F.col("tags").alias("language"), "accepted_answer")
             .dropDuplicates(["question_id"]))
    answers = (postings.where((F.col("posting_type") == 2) & F.col("parent_id").isNotNull())
               .select(F.col("parent_id").alias("question_id"), F.col("id").alias("answer_id"), "score"))
    best = answers.groupBy("question_id").agg(F.max("score").alias("best_score"))
    # Every question names at most one answer, so this join adds no rows.
    accepted = (asked.where(F.col("accepted_answer").isNotNull())
                .select("question_id", F.col("accepted_answer").alias("answer_id"))
                .join(answers, ["question_id", "answer_id"]).groupBy("question_id")
                .agg(F.max("score").alias("accepted_score")))
    return (asked.join(best, "question_id", "left").join(accepted, "question_id", "left")
            .groupBy("language").agg(
                F.count("*").alias("questions"),
                F.count("best_score").alias("answered"),
                F.count("accepted_score").alias("accepted"),
                F.count_if(F.col("accepted_score") >= F.col("best_score")).alias("best_accepted")))


def answer_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """Per language, questions answered, accepted, and accepted with the best score."""
    return answer_outcomes(read_table(spark, root, "postings"))


# ---- expected-result SQL (DuckDB dialect, over the raw tables as views) ------------------

ANSWER_OUTCOMES_SQL = """
WITH posts AS (SELECT DISTINCT * FROM postings),
answers AS (SELECT * FROM posts WHERE posting_type = 2),
judged AS (
  SELECT q.tags AS language,
         EXISTS (FROM answers a WHERE a.parent_id = q.id) AS answered,
         EXISTS (FROM answers a WHERE a.parent_id = q.id AND a.id = q.accepted_answer) AS accepted,
         (SELECT max(score) FROM answers a WHERE a.parent_id = q.id)
           = (SELECT max(score) FROM answers a WHERE a.parent_id = q.id AND a.id = q.accepted_answer) AS best
  FROM posts q
  WHERE posting_type = 1 AND tags IN ('JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS',
    'Objective-C', 'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy')
)
SELECT language, count(*) AS questions, count(*) FILTER (answered) AS answered,
       count(*) FILTER (accepted) AS accepted, count(*) FILTER (accepted AND best) AS best_accepted
FROM judged GROUP BY language
"""
