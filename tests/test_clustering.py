"""Q&A joins, points, sampling and k-means."""

import os
import random

import pytest
from pyspark.sql import functions as F

from plinth.operators.relational import group_median
from plinth.operators.sampling import sample_per_group, sample_uniform
from plinth.plans.clustering import (assign_clusters, best_answer_score, kmeans,
                                     points_from_postings, question_answers, unanswered_questions,
                                     update_centres)
from plinth.sources.csv import read_postings_csv

# Made-up postings in the headerless export shape.
POSTINGS_CSV = """1,1,,,5,Java
2,2,,1,3,
2,3,,1,8,
1,4,,,0,PHP
2,5,,4,-2,
1,6,,,9,Scala
2,7,,99,4,
2,7,,99,4,
"""


@pytest.fixture
def postings(spark, tmp_dir):
    path = os.path.join(tmp_dir, "postings.csv")
    with open(path, "w") as f:
        f.write(POSTINGS_CSV)
    return read_postings_csv(spark, path)


def test_empty_fields_are_null(postings):
    row = postings.where(F.col("id") == 1).first()
    assert row["accepted_answer"] is None and row["parent_id"] is None and row["tags"] == "Java"
    assert postings.where(F.col("id") == 2).first()["tags"] is None


def test_points(postings):
    pts = sorted((r["question_id"], r["x"], r["y"]) for r in points_from_postings(postings).collect())
    assert pts == [(1, 50000, 8), (4, 100000, 0)]
    best = {r["question_id"]: r["best_score"] for r in best_answer_score(postings).collect()}
    assert best == {1: 8, 4: 0}
    qa = {r["question_id"]: list(r["answer_ids"]) for r in question_answers(postings).collect()}
    assert qa == {1: [2, 3], 4: [5]}
    assert sorted(r[0] for r in unanswered_questions(postings).collect()) == [6]


def test_median_truncates(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 9)], "k string, v int")
    assert {r["k"]: r["median"] for r in group_median(df, "k", "v").collect()} == {"a": 1, "b": 2}


def test_step_with_tie_empty_cluster_and_truncation(spark):
    pts = spark.createDataFrame([(1, 0, 1), (2, 0, 2), (3, 0, 10)], "question_id long, x int, y int")
    assert update_centres(pts, [(0, 0), (0, 0), (0, 9)]) == [(0, 1), (0, 0), (0, 10)]
    clusters = {r["question_id"]: r["cluster"] for r in assign_clusters(pts, [(0, 0), (0, 0), (0, 9)]).collect()}
    assert clusters == {1: 0, 2: 0, 3: 2}


def _python_kmeans(points, centres, eta, max_iter):
    def tdiv(a, b):
        q = abs(a) // abs(b)
        return q if (a >= 0) == (b >= 0) else -q
    cur = list(centres)
    for _ in range(max_iter):
        sums = {}
        for x, y in points:
            best = min(range(len(cur)), key=lambda i: ((x - cur[i][0]) ** 2 + (y - cur[i][1]) ** 2, i))
            s = sums.setdefault(best, [0, 0, 0])
            s[0] += x
            s[1] += y
            s[2] += 1
        new = [(tdiv(sums[i][0], sums[i][2]), tdiv(sums[i][1], sums[i][2])) if i in sums else c
               for i, c in enumerate(cur)]
        moved = sum((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 for a, b in zip(cur, new))
        cur = new
        if moved < eta:
            break
    return cur


def test_kmeans_matches_python_model(spark):
    rnd = random.Random(7)
    pts = [(rnd.randrange(0, 5) * 50000, int(rnd.paretovariate(1.2))) for _ in range(400)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "question_id long, x int, y int")
    seeds = [pts[i] for i in rnd.sample(range(len(pts)), 9)]
    assert kmeans(df, seeds, 20.0, 40) == _python_kmeans(pts, seeds, 20.0, 40)
    assert kmeans(df, seeds, 20.0, 1) == _python_kmeans(pts, seeds, 20.0, 1)


def test_report_sizes_sum_to_points(spark, sf_small):
    from plinth.sources.tables import read_table
    from plinth.plans.clustering import run_clustering
    postings = read_table(spark, sf_small, "postings")
    report = run_clustering(spark, postings, max_iter=5)
    n = points_from_postings(postings).count()
    rows = report.collect()
    assert sum(r["size"] for r in rows) == n
    assert [r["median_score"] for r in rows] == sorted(r["median_score"] for r in rows)


def test_sampling_exact_and_reproducible(spark):
    df = spark.createDataFrame([(i, (i % 4) * 10, i) for i in range(200)] + [(1000, 99, 0)],
                               "question_id long, x int, y int")
    per = sample_per_group(df, "x", 3, seed=42, id_col="question_id")
    counts = {r["x"]: r["count"] for r in per.groupBy("x").count().collect()}
    assert counts == {0: 3, 10: 3, 20: 3, 30: 3, 99: 1}
    again = sample_per_group(df.repartition(5), "x", 3, seed=42, id_col="question_id")
    assert sorted(per.collect()) == sorted(again.collect())
    uni = sample_uniform(df, 45, seed=42, id_col="question_id")
    assert uni.count() == 45 and uni.select("question_id").distinct().count() == 45
    assert sample_uniform(df.limit(10), 45, id_col="question_id").count() == 10


def test_duplicate_seeds_stay_separate(spark):
    pts = spark.createDataFrame([(1, 0, 1), (2, 0, 3), (3, 50000, 5)], "question_id long, x int, y int")
    centres = kmeans(pts, [(0, 2), (0, 2), (50000, 5)], eta=0.5, max_iter=5)
    assert centres == [(0, 2), (0, 2), (50000, 5)]
    assigned = {r["question_id"]: r["cluster"] for r in assign_clusters(pts, centres).collect()}
    assert assigned == {1: 0, 2: 0, 3: 2}


def _python_points(root):
    """Points computed with pandas, independently of the Spark code."""
    import pandas as pd
    p = pd.read_parquet(os.path.join(root, "postings.parquet")).drop_duplicates()
    langs = ["JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS", "Objective-C",
             "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy"]
    q = p[p.posting_type == 1][["id", "tags"]].drop_duplicates()
    a = p[(p.posting_type == 2) & p.parent_id.notna()]
    best = a.groupby("parent_id").score.max().clip(lower=0)
    q = q[q.id.isin(best.index) & q.tags.isin(langs)]
    return {int(i): (langs.index(t) * 50000, int(best[i])) for i, t in zip(q.id, q.tags)}


def test_kmeans_centres_job_matches_python(spark, sf_mid):
    from plinth.plans.clustering import fixed_centres, kmeans_centres_job
    pts = _python_points(sf_mid)
    got = [(r["x"], r["y"]) for r in kmeans_centres_job(spark, sf_mid).orderBy("cluster").collect()]
    assert got == _python_kmeans(list(pts.values()), fixed_centres(), 20.0, 120)


def test_cluster_report_matches_python(spark, sf_mid):
    import statistics
    from plinth.plans.clustering import qa_cluster_report_job
    rows = qa_cluster_report_job(spark, sf_mid).collect()
    centres = {r["cluster"]: (r["centre_x"], r["centre_y"]) for r in rows}
    pts = list(_python_points(sf_mid).values())
    members = {}
    for x, y in pts:
        c = min(centres, key=lambda i: ((x - centres[i][0]) ** 2 + (y - centres[i][1]) ** 2, i))
        members.setdefault(c, []).append((x, y))
    langs = ["JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS", "Objective-C",
             "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy"]
    for r in rows:
        m = members[r["cluster"]]
        counts = {}
        for x, _ in m:
            counts[x] = counts.get(x, 0) + 1
        top = min(counts, key=lambda x: (-counts[x], x))
        assert r["size"] == len(m)
        assert r["language"] == langs[top // 50000]
        assert abs(r["percent"] - 100.0 * counts[top] / len(m)) < 1e-9
        assert r["median_score"] == int(statistics.median(y for _, y in m))
    assert sum(r["size"] for r in rows) == len(pts)
