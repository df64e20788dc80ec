"""K-means clustering of answered questions by (language, best answer score).

Points: each answered question becomes ``x = language index * spread`` and
``y = best answer score`` (floored at 0).  Iteration runs over the distinct
``(x, y)`` points with their multiplicity, which is exact (assignment depends
only on the coordinates) and bounded by the distinct coordinates rather than
the number of questions.  That compact table is checkpointed and cached
once.  Centres are few (k = 45 by default): each step assigns points with
one unrolled nearest-centre expression over the current centres (passed as
SQL text in one call) and reduces them to k weighted sums and counts with a
map-side combined aggregate; only those k rows reach the driver, and the
plan never grows with the iteration count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from plinth.operators.relational import group_median, set_image
from plinth.operators.sampling import sample_per_group, sample_uniform
from plinth.sources.tables import read_table

# The clustered languages, in index order (index * spread is a point's x).
LANGUAGES = ["JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
             "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy"]
LANG_SPREAD = 50000
KMEANS_KERNELS = 45
KMEANS_ETA = 20.0
KMEANS_MAX_ITERATIONS = 120


# ---- postings -> points -------------------------------------------------------

def questions(postings: DataFrame) -> DataFrame:
    return (postings.where(F.col("posting_type") == 1)
            .select(F.col("id").alias("question_id"), "tags").distinct())


def answers(postings: DataFrame) -> DataFrame:
    return (postings.where((F.col("posting_type") == 2) & F.col("parent_id").isNotNull())
            .select(F.col("id").alias("answer_id"), F.col("parent_id").alias("question_id"),
                    "score").distinct())


def question_answers(postings: DataFrame) -> DataFrame:
    """Each answered question with its answer ids (each once, ascending).

    Answers are grouped per parent first (ids only), then joined to the
    questions one row per key on each side, so no question's answers are
    paired row by row in the join.  Orphan answers and unanswered questions
    drop out.
    """
    grouped = answers(postings).groupBy("question_id").agg(
        F.array_sort(F.collect_set("answer_id")).alias("answer_ids"))
    return (questions(postings).join(grouped, on="question_id", how="inner")
            .select("question_id", "tags", "answer_ids",
                    F.size("answer_ids").cast("long").alias("answer_count")))


def best_answer_score(postings: DataFrame) -> DataFrame:
    """Highest answer score per answered question, never below 0.  Answers are
    reduced to one row per parent before the join."""
    best = answers(postings).groupBy("question_id").agg(F.max("score").alias("_max"))
    return (questions(postings).join(best, on="question_id", how="inner")
            .select("question_id", "tags",
                    F.greatest(F.col("_max"), F.lit(0)).cast("int").alias("best_score")))


def language_index(tags: Column, langs: Sequence[str] = LANGUAGES) -> Column:
    """Zero-based position of an exactly equal language, or null."""
    pos = F.array_position(F.array(*[F.lit(l) for l in langs]), tags)
    return F.when(pos > 0, (pos - 1).cast("int"))


def score_vectors(scored: DataFrame, langs: Sequence[str] = LANGUAGES,
                  spread: int = LANG_SPREAD) -> DataFrame:
    """``question_id, x, y``: language index * spread and best score; questions
    whose tag is not exactly a known language drop out."""
    idx = language_index(F.col("tags"), langs)
    return (scored.where(idx.isNotNull())
            .select("question_id", (idx * F.lit(spread)).cast("int").alias("x"),
                    F.col("best_score").cast("int").alias("y")))


def points_from_postings(postings: DataFrame, langs: Sequence[str] = LANGUAGES,
                         spread: int = LANG_SPREAD) -> DataFrame:
    return score_vectors(best_answer_score(postings), langs, spread)


# ---- seeding ------------------------------------------------------------------

def sample_seeds(points: DataFrame, k: int = KMEANS_KERNELS, langs: Sequence[str] = LANGUAGES,
                 spread: int = LANG_SPREAD, seed: int = 42) -> DataFrame:
    """Seeds: ``k / languages`` points per language when languages are spread
    apart (``spread >= 500``), otherwise ``k`` points drawn uniformly."""
    if spread >= 500:
        per_lang = max(k // len(langs), 1)
        return sample_per_group(points, "x", per_lang, seed, id_col="question_id")
    return sample_uniform(points, k, seed, id_col="question_id")


def fixed_centres(k: int = KMEANS_KERNELS, langs: int = len(LANGUAGES),
                  spread: int = LANG_SPREAD, levels: Sequence[int] = (0, 10, 100)) -> list[tuple[int, int]]:
    """Deterministic starting grid: ``len(levels)`` score levels per language."""
    per = len(levels)
    return [((c // per) * spread, levels[c % per]) for c in range(k)]


# ---- k-means ------------------------------------------------------------------

def nearest_centre(centres: Sequence[tuple[int, int]], x: str = "x", y: str = "y") -> Column:
    """Index of the centre with the least squared distance, ties to the lowest
    index.  Distances are computed in double (exact for coordinates below
    2**26) and compared as (distance, index) structs.  The expression is
    passed as one SQL string, so building it costs one call however many
    centres there are."""
    terms = []
    for i, (cx, cy) in enumerate(centres):
        dx, dy = f"(CAST({x} AS DOUBLE) - {float(cx)!r}D)", f"(CAST({y} AS DOUBLE) - {float(cy)!r}D)"
        terms.append(f"named_struct('d', {dx} * {dx} + {dy} * {dy}, 'i', {i})")
    best = terms[0] if len(terms) == 1 else f"least({', '.join(terms)})"
    return F.expr(f"CAST(({best}).i AS INT)")


def assign_clusters(points: DataFrame, centres: Sequence[tuple[int, int]]) -> DataFrame:
    return points.withColumn("cluster", nearest_centre(centres))


def compact_points(points: DataFrame) -> DataFrame:
    """Distinct ``(x, y)`` with their multiplicity ``w``.  Assignment depends
    only on the coordinates, so k-means over this table (with weights) is
    exact, and the table is bounded by the distinct coordinates rather than
    the number of questions."""
    return points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))


def _weight(points: DataFrame) -> Column:
    return F.col("w") if "w" in points.columns else F.lit(1).cast("long")


def _cluster_sums(points: DataFrame, centres: Sequence[tuple[int, int]]) -> dict[int, tuple[int, int, int]]:
    w = _weight(points)
    rows = (assign_clusters(points, centres).groupBy("cluster")
            .agg(F.sum(F.col("x").cast("long") * w).alias("sx"),
                 F.sum(F.col("y").cast("long") * w).alias("sy"),
                 F.sum(w).alias("n"))
            .collect())
    return {r["cluster"]: (r["sx"], r["sy"], r["n"]) for r in rows}


def _trunc_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b >= 0) else -q


def update_centres(points: DataFrame, centres: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """One step: each centre moves to the truncated integer mean of its
    points; a centre without points stays.  ``points`` may carry a weight
    column ``w`` (see ``compact_points``)."""
    sums = _cluster_sums(points, centres)
    out = []
    for i, c in enumerate(centres):
        if i in sums:
            sx, sy, n = sums[i]
            out.append((_trunc_div(sx, n), _trunc_div(sy, n)))
        else:
            out.append(tuple(c))
    return out


def movement(old: Sequence[tuple[int, int]], new: Sequence[tuple[int, int]]) -> float:
    return float(sum((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 for a, b in zip(old, new)))


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage into the shared checkpoint folder and keep a cached
    copy; a lost executor re-reads its share from the checkpoint."""
    from plinth.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)


def kmeans(points: DataFrame, centres: Sequence[tuple[int, int]], eta: float = KMEANS_ETA,
           max_iter: int = KMEANS_MAX_ITERATIONS, compact: bool = True) -> list[tuple[int, int]]:
    """Repeat steps until the total squared movement is below ``eta`` or
    ``max_iter`` steps ran.  Duplicate centres stay separate clusters (the
    lower index takes their points).  Each step is one small aggregate job
    over the cached compact points; only k rows return to the driver."""
    table = materialize(compact_points(points)) if compact else points
    try:
        current = [tuple(c) for c in centres]
        for _ in range(max_iter):
            new = update_centres(table, current)
            moved = movement(current, new)
            current = new
            if moved < eta:
                break
        return current
    finally:
        if compact:
            table.unpersist()


def centres_frame(spark: SparkSession, centres: Sequence[tuple[int, int]]) -> DataFrame:
    return spark.createDataFrame([(i, int(x), int(y)) for i, (x, y) in enumerate(centres)],
                                 "cluster int, x long, y long")


def _language_name(langs: Sequence[str], spread: int) -> Column:
    return F.element_at(F.array(*[F.lit(l) for l in langs]),
                        (F.col("x") / F.lit(spread)).cast("int") + 1)


def cluster_report(points: DataFrame, centres: Sequence[tuple[int, int]],
                   langs: Sequence[str] = LANGUAGES, spread: int = LANG_SPREAD) -> DataFrame:
    """Per non-empty cluster: centre, dominant language (ties to the earlier
    language), its percentage, size and median score, ascending by median.

    Works on plain or compact (weighted) points: language counts add the
    weights, and the median is an exact weighted ``percentile``.
    """
    w = _weight(points)
    assigned = assign_clusters(points, centres).select("cluster", "x", "y", w.alias("w"))
    per_lang = assigned.groupBy("cluster", "x").agg(F.sum("w").alias("_n"))
    best = F.min_by(F.struct(F.col("x").alias("x"), F.col("_n").alias("n")),
                    F.struct((-F.col("_n")).alias("neg_n"), F.col("x").alias("tie")))
    dom = (per_lang.groupBy("cluster").agg(best.alias("_b"), F.sum("_n").alias("size"))
           .select("cluster", F.col("_b.x").alias("x"),
                   (F.lit(100.0) * F.col("_b.n") / F.col("size")).alias("percent"), "size"))
    med = assigned.groupBy("cluster").agg(
        F.expr("CAST(percentile(y, 0.5, w) AS BIGINT)").alias("median_score"))
    cdf = (centres_frame(points.sparkSession, centres)
           .withColumnRenamed("x", "centre_x").withColumnRenamed("y", "centre_y"))
    return (dom.join(med, "cluster").join(F.broadcast(cdf), "cluster")
            .select("cluster", "centre_x", "centre_y", _language_name(langs, spread).alias("language"),
                    "percent", "size", "median_score")
            .orderBy("median_score", "cluster"))


def median_score_by_language(points: DataFrame, langs: Sequence[str] = LANGUAGES,
                             spread: int = LANG_SPREAD) -> DataFrame:
    med = group_median(points, "x", "y", name="median_score")
    return med.select(_language_name(langs, spread).alias("language"), F.col("n").alias("questions"),
                      "median_score")


def unanswered_questions(postings: DataFrame) -> DataFrame:
    """Distinct question ids that no answer names as its parent."""
    q = postings.where(F.col("posting_type") == 1).select(F.col("id").alias("question_id"))
    a = postings.where(F.col("posting_type") == 2).select(F.col("parent_id").alias("question_id"))
    return q.subtract(a)


# ---- jobs ----------------------------------------------------------------------

def _postings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "postings")


def question_answers_job(spark, root):
    """Each answered question with the sorted ids of its answers."""
    return question_answers(_postings(spark, root))


def best_answer_score_job(spark, root):
    """Highest answer score per answered question, floored at zero."""
    return best_answer_score(_postings(spark, root))


def score_vectors_job(spark, root):
    """Clustering points: language index times the spread, and best score."""
    return points_from_postings(_postings(spark, root))


def sample_per_language_job(spark, root):
    """Seeded draw of three points per language (the clustering seeds)."""
    points = points_from_postings(_postings(spark, root))
    return sample_per_group(points, "x", KMEANS_KERNELS // len(LANGUAGES), 42, id_col="question_id")


def sample_uniform_job(spark, root):
    """Seeded draw of 45 points from all points."""
    return sample_uniform(points_from_postings(_postings(spark, root)), KMEANS_KERNELS, 42,
                          id_col="question_id")


def assign_clusters_job(spark, root):
    """Nearest of the 45 grid centres for every point."""
    points = points_from_postings(_postings(spark, root))
    return assign_clusters(points, fixed_centres()).select("question_id", "cluster")


def kmeans_step_job(spark, root):
    """One k-means update of the 45 grid centres."""
    points = points_from_postings(_postings(spark, root))
    return centres_frame(spark, update_centres(points, fixed_centres()))


def kmeans_centres_job(spark, root):
    """K-means from the grid centres until they stop moving (at most 120 steps)."""
    return centres_frame(spark, kmeans(points_from_postings(_postings(spark, root)), fixed_centres()))


def run_clustering(spark: SparkSession, postings: DataFrame, seed: int = 42,
                   k: int = KMEANS_KERNELS, eta: float = KMEANS_ETA,
                   max_iter: int = KMEANS_MAX_ITERATIONS) -> DataFrame:
    """The whole job: points, per-language seeds, iteration, report.

    The points are materialized once; seeds are drawn from them and the
    iteration and report run on their compact (weighted) form.  The report
    (at most k rows) is checkpointed so every cache can be released before
    returning.
    """
    points = materialize(points_from_postings(postings))
    try:
        seeds = [(r["x"], r["y"]) for r in
                 sample_seeds(points, k, seed=seed).orderBy("x", "question_id").collect()]
        compact = materialize(compact_points(points))
    finally:
        points.unpersist()
    try:
        centres = kmeans(compact, seeds, eta, max_iter, compact=False)
        return cluster_report(compact, centres).checkpoint(eager=True)
    finally:
        compact.unpersist()


def qa_cluster_report_job(spark, root):
    """The whole clustering job: seeds per language, iteration and per-cluster report."""
    return run_clustering(spark, _postings(spark, root))


def median_best_score_by_language_job(spark, root):
    """Per language, answered questions and their median best score."""
    return median_score_by_language(points_from_postings(_postings(spark, root)))


def squared_scores_job(spark, root):
    """The squares of the distinct question scores."""
    score = F.col("score").cast("long")
    return set_image(_postings(spark, root), score * score, where=F.col("posting_type") == 1)


def unanswered_questions_job(spark, root):
    """Question ids that no answer names as its parent."""
    return unanswered_questions(_postings(spark, root))


# ---- expected-result SQL (DuckDB dialect, over the raw tables as views) ------------------

_LANG_VALUES = """
langs(tags, lang_idx) AS (VALUES ('JavaScript', 0), ('Java', 1), ('PHP', 2), ('Python', 3),
  ('C#', 4), ('C++', 5), ('Ruby', 6), ('CSS', 7), ('Objective-C', 8), ('Perl', 9),
  ('Scala', 10), ('Haskell', 11), ('MATLAB', 12), ('Clojure', 13), ('Groovy', 14))"""

_QA_CTES = """
q AS (SELECT DISTINCT id AS question_id, tags FROM postings WHERE posting_type = 1),
a AS (SELECT DISTINCT id AS answer_id, parent_id AS question_id, score
      FROM postings WHERE posting_type = 2 AND parent_id IS NOT NULL),
best AS (
  SELECT q.question_id, q.tags, CAST(greatest(max(a.score), 0) AS INTEGER) AS best_score
  FROM q JOIN a USING (question_id) GROUP BY q.question_id, q.tags
),""" + _LANG_VALUES + """,
points AS (
  SELECT question_id, CAST(lang_idx * 50000 AS INTEGER) AS x, best_score AS y
  FROM best JOIN langs USING (tags)
)"""

_FIXED_CENTRES = """
centres AS (
  SELECT CAST(c AS INTEGER) AS cluster, (c // 3) * 50000 AS cx,
         CASE c % 3 WHEN 0 THEN 0 WHEN 1 THEN 10 ELSE 100 END AS cy
  FROM range(45) t(c)
),
grid AS (SELECT list(struct_pack(cx := cx, cy := cy) ORDER BY cluster) AS cs FROM centres),
assigned AS (
  SELECT question_id, x, y,
         CAST(list_sort(list_transform(list_zip((SELECT cs FROM grid), range(45)),
           lambda c: struct_pack(d := (CAST(x AS DOUBLE) - c[1].cx) ** 2 + (CAST(y AS DOUBLE) - c[1].cy) ** 2,
                                 k := c[2])))[1].k AS INTEGER) AS cluster
  FROM points
)"""

QUESTION_ANSWERS_SQL = "WITH" + _QA_CTES + """
SELECT q.question_id, q.tags, list_sort(list(DISTINCT a.answer_id)) AS answer_ids,
       CAST(count(DISTINCT a.answer_id) AS BIGINT) AS answer_count
FROM q JOIN a USING (question_id) GROUP BY q.question_id, q.tags
"""

BEST_ANSWER_SCORE_SQL = "WITH" + _QA_CTES + "\nSELECT question_id, tags, best_score FROM best\n"

SCORE_VECTORS_SQL = "WITH" + _QA_CTES + "\nSELECT question_id, x, y FROM points\n"

ASSIGN_CLUSTERS_SQL = "WITH" + _QA_CTES + "," + _FIXED_CENTRES + """
SELECT question_id, cluster FROM assigned
"""

KMEANS_STEP_SQL = "WITH" + _QA_CTES + "," + _FIXED_CENTRES + """,
moved AS (
  SELECT cluster, CAST(trunc(sum(x) / count(*)) AS BIGINT) AS x,
         CAST(trunc(sum(y) / count(*)) AS BIGINT) AS y
  FROM assigned GROUP BY cluster
)
SELECT c.cluster, coalesce(m.x, c.cx) AS x, coalesce(m.y, c.cy) AS y
FROM centres c LEFT JOIN moved m USING (cluster)
"""

MEDIAN_BEST_SCORE_BY_LANGUAGE_SQL = "WITH" + _QA_CTES + """
SELECT l.tags AS language, CAST(count(*) AS BIGINT) AS questions,
       CAST(trunc(quantile_cont(p.y, 0.5)) AS BIGINT) AS median_score
FROM points p JOIN langs l ON p.x = l.lang_idx * 50000
GROUP BY l.tags
"""

SQUARED_SCORES_SQL = """
SELECT DISTINCT CAST(score AS BIGINT) * score AS value FROM postings WHERE posting_type = 1
"""

UNANSWERED_QUESTIONS_SQL = """
SELECT DISTINCT id AS question_id FROM postings WHERE posting_type = 1
EXCEPT
SELECT parent_id FROM postings WHERE posting_type = 2
"""

_FIXED_START = """
  SELECT 0, list(struct_pack(x := CAST((c // 3) * 50000 AS BIGINT),
                             y := CAST(CASE c % 3 WHEN 0 THEN 0 WHEN 1 THEN 10 ELSE 100 END AS BIGINT))
                 ORDER BY c), CAST(NULL AS DOUBLE)
  FROM range(45) t(c)"""


def _kmeans_iteration_sql(start: str) -> str:
    """CTEs ``weighted`` and ``iter``: the iteration as a recursive query over
    the weighted distinct points; each step recomputes every centre from the
    previous ones until the movement drops below 20 or 120 steps ran."""
    return """,
weighted AS (SELECT x, y, count(*) AS w FROM points GROUP BY x, y),
iter(step, centres, moved) AS (""" + start + """
  UNION ALL
  SELECT step + 1, new_centres,
         list_sum(list_transform(list_zip(centres, new_centres),
             lambda p: CAST((p[1].x - p[2].x) AS DOUBLE) ** 2 + CAST((p[1].y - p[2].y) AS DOUBLE) ** 2))
  FROM (
    SELECT i.step, i.centres,
      (SELECT list(CASE WHEN s.n IS NULL THEN i.centres[k]
                        ELSE struct_pack(x := CAST(trunc(s.sx / s.n) AS BIGINT),
                                         y := CAST(trunc(s.sy / s.n) AS BIGINT)) END
                   ORDER BY k)
       FROM range(1, len(i.centres) + 1) r(k)
       LEFT JOIN (
         SELECT cl, sum(x * w) AS sx, sum(y * w) AS sy, sum(w) AS n FROM (
           SELECT x, y, w,
             list_sort(list_transform(list_zip(i.centres, range(1, len(i.centres) + 1)),
               lambda p: struct_pack(d := CAST(x - p[1].x AS DOUBLE) ** 2 + CAST(y - p[1].y AS DOUBLE) ** 2,
                                     k := p[2])))[1].k AS cl
           FROM weighted) GROUP BY cl) s ON s.cl = r.k) AS new_centres
    FROM iter i
    WHERE i.step < 120 AND (i.moved IS NULL OR i.moved >= 20.0)
  )
),
final AS (SELECT centres FROM iter ORDER BY step DESC LIMIT 1)"""


KMEANS_CENTRES_SQL = "WITH RECURSIVE" + _QA_CTES + _kmeans_iteration_sql(_FIXED_START) + """
SELECT CAST(k - 1 AS INTEGER) AS cluster, c.x, c.y
FROM (SELECT unnest((SELECT centres FROM final)) AS c, generate_subscripts((SELECT centres FROM final), 1) AS k)
"""

_DRAW_KEY = "md5(concat_ws(':', '42', CAST(question_id AS VARCHAR)))"

SAMPLE_PER_LANGUAGE_SQL = "WITH" + _QA_CTES + f"""
SELECT question_id, x, y FROM points
QUALIFY row_number() OVER (PARTITION BY x ORDER BY {_DRAW_KEY}, question_id) <= 3
"""

SAMPLE_UNIFORM_SQL = "WITH" + _QA_CTES + f"""
SELECT question_id, x, y FROM points ORDER BY {_DRAW_KEY}, question_id LIMIT 45
"""

_SEEDED_START = f"""
  SELECT 0, list(struct_pack(x := CAST(x AS BIGINT), y := CAST(y AS BIGINT)) ORDER BY x, question_id),
         CAST(NULL AS DOUBLE)
  FROM (SELECT question_id, x, y FROM points
        QUALIFY row_number() OVER (PARTITION BY x ORDER BY {_DRAW_KEY}, question_id) <= 3)"""

QA_CLUSTER_REPORT_SQL = "WITH RECURSIVE" + _QA_CTES + _kmeans_iteration_sql(_SEEDED_START) + """,
assigned AS (
  SELECT p.x, p.y,
         list_sort(list_transform(list_zip((SELECT centres FROM final), range(1, (SELECT len(centres) FROM final) + 1)),
           lambda c: struct_pack(d := CAST(p.x - c[1].x AS DOUBLE) ** 2 + CAST(p.y - c[1].y AS DOUBLE) ** 2,
                                 k := c[2])))[1].k AS k
  FROM points p
),
per_lang AS (SELECT k, x, count(*) AS n FROM assigned GROUP BY k, x),
dom AS (SELECT k, arg_min(x, (-n, x)) AS lx, max(n) AS ln, sum(n) AS size FROM per_lang GROUP BY k),
med AS (SELECT k, CAST(trunc(quantile_cont(y, 0.5)) AS BIGINT) AS median_score FROM assigned GROUP BY k)
SELECT CAST(d.k - 1 AS INTEGER) AS cluster, (SELECT centres FROM final)[d.k].x AS centre_x,
       (SELECT centres FROM final)[d.k].y AS centre_y,
       l.tags AS language, 100.0 * d.ln / d.size AS percent, CAST(d.size AS BIGINT) AS size,
       m.median_score
FROM dom d JOIN med m USING (k) JOIN langs l ON l.lang_idx * 50000 = d.lx
ORDER BY m.median_score, cluster
"""
