"""Hourly count exports rolled into reporting days.

``shifted_day_totals`` is the calendar form: a line at or after the start hour
belongs to the next day.  ``marker_day_totals`` follows file order: a running
count of marker-hour lines numbers the days, computed blockwise so a long
series never sorts in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plinth.functions.text import strip_space
from plinth.operators.sequences import running_count
from plinth.sources.csv import write_csv_report
from plinth.sources.tables import read_table

DAY_START_HOUR = 22
FIRST_MARKER_DAY = 21


def line_date(day: str = "day") -> F.Column:
    """The date of a line: quotes and white space removed, then yyyy-MM-dd;
    null (rather than a failed job) when the text is not such a date."""
    cleaned = F.regexp_replace(strip_space(F.col(day)), r'["\s]', "")
    return F.try_to_date(cleaned, "yyyy-MM-dd")


def shifted_day_totals(lines: DataFrame, start_hour: int = DAY_START_HOUR) -> DataFrame:
    """Totals per (series, reporting day); hours from ``start_hour`` on roll
    into the next calendar day.  Null counts add nothing; lines whose date
    cannot be read belong to no day."""
    day = F.when(F.col("hour") >= start_hour, F.date_add(line_date(), 1)).otherwise(line_date())
    return (lines.select("series", day.alias("day"), "count").where(F.col("day").isNotNull())
            .groupBy("series", "day")
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("count")))


def marker_day_totals(lines: DataFrame, marker: int = DAY_START_HOUR,
                      first_day: int = FIRST_MARKER_DAY, order: str = "line_no") -> DataFrame:
    """Per series in ``order``: the day number starts at ``first_day`` and
    increases at every line whose hour is ``marker``, before it is counted."""
    numbered = running_count(lines, "series", order, F.col("hour") == marker, name="_markers")
    return (numbered.select("series", (F.lit(first_day) + F.col("_markers")).cast("int").alias("day"),
                            "count")
            .groupBy("series", "day")
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("count")))


def write_day_reports(totals: DataFrame, path: str) -> None:
    """One ``day,count`` CSV report per series (``series=<name>/`` folders),
    sorted by day."""
    write_csv_report(totals.select("series", "day", "count"), path, ["day"], partition_by=["series"])


# ---- jobs ----------------------------------------------------------------------

def shifted_day_totals_job(spark, root):
    """Hourly counts per series rolled into days that start at 22:00."""
    return shifted_day_totals(read_table(spark, root, "hourly_counts"))


def marker_day_totals_job(spark, root):
    """Hourly counts per series rolled into days advanced by each 22:00 line."""
    return marker_day_totals(read_table(spark, root, "hourly_counts"))


# ---- expected-result SQL (DuckDB dialect, over the raw hourly table) ---------------------

SHIFTED_DAY_TOTALS_SQL = r"""
SELECT series,
       CAST(try_strptime(regexp_replace(day, '["\s]', '', 'g'), '%Y-%m-%d') AS DATE)
         + CASE WHEN hour >= 22 THEN 1 ELSE 0 END AS day,
       CAST(coalesce(sum(count), 0) AS BIGINT) AS count
FROM hourly_counts
WHERE try_strptime(regexp_replace(day, '["\s]', '', 'g'), '%Y-%m-%d') IS NOT NULL
GROUP BY ALL
"""

MARKER_DAY_TOTALS_SQL = """
SELECT series, CAST(21 + markers AS INTEGER) AS day, CAST(coalesce(sum(count), 0) AS BIGINT) AS count
FROM (
  SELECT series, count,
         sum(CASE WHEN hour = 22 THEN 1 ELSE 0 END)
           OVER (PARTITION BY series ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS markers
  FROM hourly_counts
) GROUP BY ALL
"""
