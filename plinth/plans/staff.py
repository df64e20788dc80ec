"""Roster tables: relational demos over the staff list and its change rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plinth.operators.relational import (
    cogroup_values, group_quantifiers, group_values, match_and_append, mean_by_key,
    present_keys, rounded_means, set_difference, set_intersect, set_union, union_all)
from plinth.sources.tables import read_table

STAFF_COLUMNS = ["id", "name", "age", "team", "seniority"]
PLAUSIBLE_AGES = (16, 100)
SENIOR_AGE = 65


def _staff(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staff").select(*STAFF_COLUMNS)


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staff_changes").select(*STAFF_COLUMNS)


def team_age_quantifiers(staff: DataFrame) -> DataFrame:
    """Per team: all known ages plausible, and any known age over 65."""
    age = F.col("age")
    lo, hi = PLAUSIBLE_AGES
    return group_quantifiers(staff, "team", (age >= lo) & (age <= hi), age > SENIOR_AGE,
                             all_name="all_plausible", any_name="any_over_65")


def match_and_append_job(spark, root):
    """Roster rows confirmed by a change row, followed by all change rows."""
    return match_and_append(_staff(spark, root), _changes(spark, root), ["id", "name"])


def union_all_staff_job(spark, root):
    """Roster and change rows together, repeats kept."""
    return union_all(_staff(spark, root), _changes(spark, root))


def mean_age_by_team_job(spark, root):
    """Unrounded mean age per team."""
    return mean_by_key(_staff(spark, root), "team", "age", name="mean_age").select(
        "team", F.col("mean_age").cast("double"))


def rounded_mean_age_job(spark, root):
    """Mean age per team and seniority, rounded and sorted."""
    return rounded_means(_staff(spark, root).withColumnRenamed("age", "mean_age"),
                         ["team", "seniority"], ["mean_age"]).select(
        "team", "seniority", F.col("mean_age").cast("double"))


def cogroup_names_job(spark, root):
    """For every id, the roster names and the change names."""
    return cogroup_values(_staff(spark, root), _changes(spark, root), "id", "name", "name",
                          left_name="staff_names", right_name="change_names")


def names_by_team_job(spark, root):
    """All roster names per team, sorted."""
    return group_values(_staff(spark, root), "team", "name", name="names")


def staff_id_union_job(spark, root):
    """Ids on the roster or in the changes."""
    return set_union(_staff(spark, root).select("id"), _changes(spark, root).select("id"))


def staff_id_intersect_job(spark, root):
    """Ids both on the roster and in the changes."""
    return set_intersect(_staff(spark, root).select("id"), _changes(spark, root).select("id"))


def staff_id_difference_job(spark, root):
    """Roster ids no change row mentions."""
    return set_difference(_staff(spark, root).select("id"), _changes(spark, root).select("id"))


def known_change_ids_job(spark, root):
    """Change rows about people already on the roster."""
    return present_keys(_changes(spark, root), _staff(spark, root).select("id"), "id")


def team_age_quantifiers_job(spark, root):
    """Per team, whether all ages are plausible and whether anyone is over 65."""
    return team_age_quantifiers(_staff(spark, root))


# ---- expected-result SQL (DuckDB dialect, over the raw tables as views) ------------------

MATCH_AND_APPEND_SQL = """
SELECT s.id, s.name, s.age, s.team, s.seniority
FROM staff s JOIN staff_changes c ON s.id = c.id AND s.name = c.name
UNION ALL
SELECT id, name, age, team, seniority FROM staff_changes
"""

UNION_ALL_STAFF_SQL = """
SELECT id, name, age, team, seniority FROM staff
UNION ALL
SELECT id, name, age, team, seniority FROM staff_changes
"""

MEAN_AGE_BY_TEAM_SQL = "SELECT team, avg(age) AS mean_age FROM staff GROUP BY team"

ROUNDED_MEAN_AGE_SQL = """
SELECT team, seniority, round(avg(age), 0) AS mean_age FROM staff
GROUP BY team, seniority ORDER BY team NULLS FIRST, seniority NULLS FIRST
"""

COGROUP_NAMES_SQL = """
WITH ids AS (SELECT id FROM staff UNION SELECT id FROM staff_changes)
SELECT i.id,
  coalesce((SELECT list_sort(list(name)) FROM staff s WHERE s.id = i.id), []) AS staff_names,
  coalesce((SELECT list_sort(list(name)) FROM staff_changes c WHERE c.id = i.id), []) AS change_names
FROM ids i
"""

NAMES_BY_TEAM_SQL = "SELECT team, list_sort(list(name)) AS names FROM staff GROUP BY team"

STAFF_ID_UNION_SQL = "SELECT id FROM staff UNION SELECT id FROM staff_changes"

STAFF_ID_INTERSECT_SQL = "SELECT id FROM staff INTERSECT SELECT id FROM staff_changes"

STAFF_ID_DIFFERENCE_SQL = "SELECT id FROM staff EXCEPT SELECT id FROM staff_changes"

KNOWN_CHANGE_IDS_SQL = """
SELECT id, name, age, team, seniority FROM staff_changes c
WHERE EXISTS (SELECT 1 FROM staff s WHERE s.id = c.id)
"""

TEAM_AGE_QUANTIFIERS_SQL = """
SELECT team,
       coalesce(bool_and(age BETWEEN 16 AND 100), true) AS all_plausible,
       coalesce(bool_or(age > 65), false) AS any_over_65
FROM staff GROUP BY team
"""
