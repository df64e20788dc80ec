"""Hourly counts as complete series: missing hours estimated, unusual ones marked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from plinth.plans.daily import line_date
from plinth.sources.tables import read_table

DAYS_BEFORE = 7
DEVIATIONS = 3


def hourly_series(lines: DataFrame) -> DataFrame:
    """``series, hour, count`` for every hour from the first to the last of each series.

    Of several lines for an hour the largest count is taken; hours without one are null.
    """
    hour = F.timestamp_seconds(F.unix_date(line_date()) * 86400 + F.col("hour") * 3600)
    known = lines.select("series", hour.alias("hour"), "count").where("hour IS NOT NULL").groupBy("series", "hour").agg(F.max("count").alias("count"))
    span = known.groupBy("series").agg(F.explode(F.sequence(F.min("hour"), F.max("hour"), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return span.join(known, ["series", "hour"], "left")


def traffic_outliers(series: DataFrame, days: int = DAYS_BEFORE, deviations: int = DEVIATIONS) -> DataFrame:
    """Add to each hour what the same hour of the ``days`` before leads to expect.

    ``value`` is the count, or the expected one where it is missing.  An ``outlier`` lies
    more than so many sample standard deviations from the mean; this is compared in whole
    numbers, so rounding can't tip the scale.  It takes two known counts to tell.
    """
    day = F.floor(F.unix_seconds("hour") / 86400)
    before = (Window.partitionBy("series", F.pmod(F.unix_seconds("hour"), F.lit(86400))).orderBy(day)
              .rangeBetween(-days, -1))
    count = F.col("count").cast("decimal(19,0)")
    known = series.withColumns({
        "expected": F.avg("count").over(before), "n": F.count("count").over(before),
        "total": F.sum(count).over(before).cast("decimal(22,0)"),
        "squares": F.sum((count * count).cast("decimal(37,0)")).over(before)})
    # count - mean and variance, multiplied by n and n * (n - 1)
    away = F.col("n") * count - F.col("total")
    spread = F.col("n") * F.col("squares") - F.col("total") * F.col("total")
    unusual = (F.col("n") > 1) & ((F.col("n") - 1) * away * away > deviations * deviations * F.col("n") * spread)
    return known.select("series", "hour", "count", "expected", F.coalesce(F.col("count").cast("double"), "expected").alias("value"),
                        F.coalesce(unusual, F.lit(False)).alias("outlier"))


def traffic_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    """Every hour of every count series with its expected count and whether it stands out."""
    return traffic_outliers(hourly_series(read_table(spark, root, "hourly_counts")))


# ---- expected-result SQL (DuckDB dialect, over the raw tables as views) ------------------

TRAFFIC_OUTLIERS_SQL = r"""
WITH known AS (
  SELECT series, CAST(regexp_replace(day, '[\s"]', '', 'g') AS DATE) + to_hours(hour) AS hour, max("count") AS "count"
  FROM hourly_counts GROUP BY ALL
), hours AS (
  SELECT series, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM known GROUP BY series
), weeks AS (
  SELECT h.series, h.hour, k."count", avg(b."count") AS expected, count(b."count") AS n,
         sum(b."count"::HUGEINT) AS s, sum(b."count"::HUGEINT * b."count") AS q
  FROM hours h LEFT JOIN known k ON k.series = h.series AND k.hour = h.hour
  LEFT JOIN known b ON b.series = h.series AND b.hour < h.hour AND b.hour >= h.hour - INTERVAL 7 DAY
    AND date_part('hour', b.hour) = date_part('hour', h.hour)
  GROUP BY ALL
)
SELECT series, hour, "count", expected, coalesce("count", expected) AS value,
       coalesce(n > 1 AND (n - 1) * (n * "count" - s) * (n * "count" - s) > 9 * n * (n * q - s * s), false) AS outlier
FROM weeks
"""
