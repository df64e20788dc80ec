"""Time-use survey: demographic labels and hours per activity class.

Activity columns are classed by substring of their name (first class wins);
each class's minutes are added per row as a balanced tree of additions (so a
survey with hundreds of columns does not build a deep expression) and turned
into hours.  All grouping afterwards is ordinary aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from plinth.operators.relational import mean_by_key
from plinth.sources.tables import read_table

# Activity classes and the column-name fragments that select them, in
# priority order: a column joins the first class with a matching fragment.
ACTIVITY_CLASSES = [
    ("primaryNeeds", ["t01", "t03", "t11", "t1801", "t1803"]),
    ("work", ["t05", "t1805"]),
    ("other", ["t02", "t04", "t06", "t07", "t08", "t09", "t10", "t12", "t13", "t14",
               "t15", "t16", "t18"]),
]
GROUP_KEYS = ["working", "sex", "age"]
MEASURES = ["primaryNeeds", "work", "other"]


def classify_columns(columns: Sequence[str]) -> dict[str, list[str]]:
    """Class name -> the columns it sums, by substring match, first class wins."""
    out: dict[str, list[str]] = {name: [] for name, _ in ACTIVITY_CLASSES}
    for col in columns:
        for name, fragments in ACTIVITY_CLASSES:
            if any(f in col for f in fragments):
                out[name].append(col)
                break
    return out


def balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum of columns as a balanced addition tree; 0 for no columns."""
    if not terms:
        return F.lit(0.0)
    items = list(terms)
    while len(items) > 1:
        items = [items[i] + items[i + 1] if i + 1 < len(items) else items[i]
                 for i in range(0, len(items), 2)]
    return items[0]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _balanced_sql_sum(terms: Sequence[str]) -> str:
    """SQL text of a balanced addition tree; ``0D`` for no terms."""
    if not terms:
        return "0D"
    items = list(terms)
    while len(items) > 1:
        items = [f"({items[i]} + {items[i + 1]})" if i + 1 < len(items) else items[i]
                 for i in range(0, len(items), 2)]
    return items[0]


def typed_survey(df: DataFrame) -> DataFrame:
    """First column as string, every other column as double (by position)."""
    first, rest = df.columns[0], df.columns[1:]
    return df.selectExpr(f"CAST({_quoted(first)} AS STRING) AS {_quoted(first)}",
                         *[f"CAST({_quoted(c)} AS DOUBLE) AS {_quoted(c)}" for c in rest])


def _group_totals_sql(classes: dict[str, list[str]], divisor: float) -> dict[str, str]:
    return {name: f"({_balanced_sql_sum([f'coalesce(CAST({_quoted(c)} AS DOUBLE), 0D)' for c in cols])})"
                  f" / {float(divisor)!r}D"
            for name, cols in classes.items()}


def column_group_totals(df: DataFrame, classes=None, divisor: float = 60.0) -> dict[str, Column]:
    """Per-row total of each column class divided by ``divisor`` (minutes to
    hours), null cells counting 0 and an empty class giving 0.  Returns one
    Column per class name."""
    groups = classify_columns(df.columns) if classes is None else classes
    return {name: F.expr(sql) for name, sql in _group_totals_sql(groups, divisor).items()}


# Demographic labels by position-typed survey fields.
_LABELS_SQL = {
    "working": "CASE WHEN CAST(telfs AS DOUBLE) >= 1 AND CAST(telfs AS DOUBLE) < 3 "
               "THEN 'working' ELSE 'not working' END",
    "sex": "CASE WHEN CAST(tesex AS DOUBLE) = 1 THEN 'male' ELSE 'female' END",
    "age": "CASE WHEN CAST(teage AS DOUBLE) >= 15 AND CAST(teage AS DOUBLE) <= 22 THEN 'young' "
           "WHEN CAST(teage AS DOUBLE) >= 23 AND CAST(teage AS DOUBLE) <= 55 THEN 'active' "
           "ELSE 'elder' END",
}


def label_demographics() -> dict[str, Column]:
    return {k: F.expr(v) for k, v in _LABELS_SQL.items()}


def time_use_summary(survey: DataFrame) -> DataFrame:
    """One row per respondent with ``telfs <= 4``: labels and hours per class
    (null minutes count 0; cells are typed as doubles by position).

    The projection is handed over as SQL text in one call, so a survey with
    hundreds of columns costs one plan-building step, not hundreds.
    """
    hours = _group_totals_sql(classify_columns(survey.columns[1:]), 60.0)
    return (survey.where("CAST(telfs AS DOUBLE) <= 4")
            .selectExpr(*[f"{_LABELS_SQL[k]} AS {k}" for k in GROUP_KEYS],
                        *[f"{hours[m]} AS {m}" for m in MEASURES]))


def time_use_grouped(summary: DataFrame) -> DataFrame:
    """Unrounded means of the three measures per (working, sex, age), sorted."""
    return (summary.groupBy(*GROUP_KEYS).agg(*[F.avg(m).alias(m) for m in MEASURES])
            .orderBy(*GROUP_KEYS))


GROUPED_SQL_TEMPLATE = """
SELECT working, sex, age,
       round(avg(primaryNeeds), 1) AS primaryNeeds,
       round(avg(work), 1) AS work,
       round(avg(other), 1) AS other
FROM {view}
GROUP BY working, sex, age
ORDER BY working, sex, age
"""


def time_use_grouped_sql(summary: DataFrame, view: str = "time_use_summary") -> DataFrame:
    """The grouped means as SQL over a named view, rounded to one decimal."""
    summary.createOrReplaceTempView(view)
    return summary.sparkSession.sql(GROUPED_SQL_TEMPLATE.format(view=view))


def time_use_rounded(summary: DataFrame) -> DataFrame:
    """The grouped means rounded to whole hours (half away from zero)."""
    return (summary.groupBy(*GROUP_KEYS).agg(*[F.round(F.avg(m), 0).alias(m) for m in MEASURES])
            .orderBy(*GROUP_KEYS))


def mean_primary_needs_by_age(summary: DataFrame) -> DataFrame:
    return mean_by_key(summary, "age", "primaryNeeds")


def survey_column_classes(survey: DataFrame) -> DataFrame:
    """The class of every survey column that belongs to one.  Built from the
    table's header, so it grows with columns, not rows."""
    classes = classify_columns(survey.columns)
    rows = [(c, name) for name, cols in classes.items() for c in cols]
    return survey.sparkSession.createDataFrame(rows, "column string, class string")


def activity_participation(df: DataFrame) -> DataFrame:
    """Population estimates per main activity and sex, from respondents weighted by ``tufnwgtp``.

    ``doers`` spend any time on the activity; ``percent`` is their weighted share.
    ``mean_hours`` is over everyone, ``doer_hours`` over doers.  All activities are
    added up in one pass: a respondent becomes one small row per main activity.
    """
    mains: dict[str, list[str]] = {}
    for name in df.columns:
        if re.fullmatch("t[0-9]{6}", name):
            mains.setdefault(name[:3], []).append(f"greatest(coalesce({_quoted(name)}, 0D), 0D)")
    minutes = F.array(*[F.struct(F.lit(main).alias("activity"), F.expr(_balanced_sql_sum(cells)).alias("minutes"))
                        for main, cells in sorted(mains.items())])
    people = df.dropDuplicates(["tucaseid"]).where("tufnwgtp > 0").select(
        label_demographics()["sex"].alias("sex"), F.col("tufnwgtp").alias("weight"), F.inline(minutes))
    does = F.col("minutes") > 0
    hours, weight = F.sum(F.col("weight") * F.col("minutes") / 60), F.sum("weight")
    doing = F.sum(F.when(does, F.col("weight")))
    return people.groupBy("activity", "sex").agg(
        F.count_if(does).alias("doers"), (100 * F.coalesce(doing, F.lit(0.0)) / weight).alias("percent"),
        (hours / weight).alias("mean_hours"), (hours / doing).alias("doer_hours"))


# ---- jobs ----------------------------------------------------------------------

def _summary(spark: SparkSession, root: str) -> DataFrame:
    return time_use_summary(read_table(spark, root, "survey"))


def time_use_summary_job(spark, root):
    """Each respondent reduced to labels and hours of needs, work and other."""
    return _summary(spark, root)


def time_use_grouped_job(spark, root):
    """Unrounded mean hours per labour status, sex and age group."""
    return time_use_grouped(_summary(spark, root))


def time_use_grouped_sql_job(spark, root):
    """The grouped means through SQL over a view, to one decimal."""
    return time_use_grouped_sql(_summary(spark, root))


def time_use_rounded_job(spark, root):
    """The grouped means rounded to whole hours."""
    return time_use_rounded(_summary(spark, root))


def mean_primary_needs_by_age_job(spark, root):
    """Mean hours of primary needs per age group."""
    return mean_primary_needs_by_age(_summary(spark, root))


def scaled_time_use_grouped_job(spark: SparkSession, root: str, copies: int = 11,
                                dst: str | None = None) -> DataFrame:
    """Grouped means over the survey enlarged to ``copies`` times its rows
    (written as CSV, then read back through the header-typed reader): the
    input the survey timings use.  Means equal those of the original."""
    from plinth.session import scratch_path
    from plinth.sources.csv import read_survey_csv, write_scaled_copy
    out = dst or scratch_path(spark, "survey-scaled")
    write_scaled_copy(read_table(spark, root, "survey"), out, copies)
    return time_use_grouped(time_use_summary(read_survey_csv(spark, out)))


def survey_column_classes_job(spark, root):
    """Which survey columns feed each activity class."""
    return survey_column_classes(read_table(spark, root, "survey"))


def activity_participation_job(spark, root):
    """Share of people doing each main activity on a day, and the hours it takes."""
    return activity_participation(read_table(spark, root, "survey"))


# ---- expected-result SQL (DuckDB dialect, over the raw survey table) ---------------------

_PRIMARY = "t01|t03|t11|t1801|t1803"
_WORK = "t05|t1805"
_OTHER = "t02|t04|t06|t07|t08|t09|t10|t12|t13|t14|t15|t16|t18"


def _class_hours(pattern: str, exclude: str | None) -> str:
    cond = f"regexp_matches(c, '{pattern}')" + (f" AND NOT regexp_matches(c, '{exclude}')" if exclude else "")
    return (f"coalesce(list_sum(list_transform(list_value(*COLUMNS(lambda c: {cond})), "
            f"lambda v: coalesce(v, 0))), 0) / 60.0")


TIME_USE_SUMMARY_SQL = f"""
SELECT CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
       CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
       CASE WHEN teage >= 15 AND teage <= 22 THEN 'young'
            WHEN teage >= 23 AND teage <= 55 THEN 'active' ELSE 'elder' END AS age,
       {_class_hours(_PRIMARY, None)} AS primaryNeeds,
       {_class_hours(_WORK, _PRIMARY)} AS work,
       {_class_hours(_OTHER, _PRIMARY + '|' + _WORK)} AS other
FROM survey WHERE telfs <= 4
"""

_GROUPED = """
SELECT working, sex, age, {agg}(primaryNeeds){tail} AS primaryNeeds, {agg}(work){tail} AS work,
       {agg}(other){tail} AS other
FROM (""" + TIME_USE_SUMMARY_SQL + """) s
GROUP BY working, sex, age ORDER BY working, sex, age
"""

TIME_USE_GROUPED_SQL = _GROUPED.format(agg="avg", tail="")
TIME_USE_GROUPED_ROUNDED_1_SQL = _GROUPED.format(agg="round(avg", tail=", 1)")
TIME_USE_ROUNDED_SQL = _GROUPED.format(agg="round(avg", tail=", 0)")

MEAN_PRIMARY_NEEDS_BY_AGE_SQL = """
SELECT age, avg(primaryNeeds) AS primaryNeeds FROM (""" + TIME_USE_SUMMARY_SQL + """) s GROUP BY age
"""

SURVEY_COLUMN_CLASSES_SQL = f"""
SELECT column_name AS "column",
       CASE WHEN regexp_matches(column_name, '{_PRIMARY}') THEN 'primaryNeeds'
            WHEN regexp_matches(column_name, '{_WORK}') THEN 'work'
            ELSE 'other' END AS class
FROM (DESCRIBE survey)
WHERE regexp_matches(column_name, '{_PRIMARY}|{_WORK}|{_OTHER}')
"""

ACTIVITY_PARTICIPATION_SQL = """
WITH people AS (
  SELECT DISTINCT ON (tucaseid) * FROM survey
), cells AS (
  UNPIVOT people ON COLUMNS('^t[0-9]{6}$') INTO NAME code VALUE minutes
), sums AS (
  SELECT tucaseid, left(code, 3) AS activity, sum(greatest(minutes, 0)) AS minutes FROM cells GROUP BY ALL
), respondents AS (
  SELECT tucaseid, tufnwgtp AS weight, CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex FROM people WHERE tufnwgtp > 0
), activities AS (
  SELECT DISTINCT left(column_name, 3) AS activity FROM (DESCRIBE survey) WHERE regexp_matches(column_name, '^t[0-9]{6}$')
), days AS (
  SELECT a.activity, r.sex, r.weight, coalesce(s.minutes, 0) AS minutes
  FROM respondents r CROSS JOIN activities a LEFT JOIN sums s ON s.tucaseid = r.tucaseid AND s.activity = a.activity
)
SELECT activity, sex, count(*) FILTER (minutes > 0) AS doers,
       100 * coalesce(sum(weight) FILTER (minutes > 0), 0) / sum(weight) AS percent,
       sum(weight * minutes / 60) / sum(weight) AS mean_hours,
       sum(weight * minutes / 60) / sum(weight) FILTER (minutes > 0) AS doer_hours
FROM days GROUP BY ALL
"""
