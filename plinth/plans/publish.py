"""The event log as a table to rely on: each event once, in its true hour, the rest set aside.

An event's true hour is that of its first receipt, whatever hour its lines were filed
under.  Lines that lack a required field are kept whole, with a list of what they lack.
Both tables lie in year/month/day/hour folders.  A rerun replaces the folders it writes,
so it doubles nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plinth.functions.timeparts import YEAR_FIRST, hour_partition_columns
from plinth.operators.cleaning import REQUIRED_EVENT_FIELDS, clean_events
from plinth.plans.usage import EVENTS_SQL, distinct_events
from plinth.schemas import AD_EVENT_TABLE_SCHEMA
from plinth.session import scratch_path
from plinth.sources.adlogs import read_event_table


def lacking() -> F.Column:
    """Names of the required fields that a line lacks."""
    names = F.array(*[F.when(F.col(name).isNull(), F.lit(name)) for name in REQUIRED_EVENT_FIELDS])
    return F.array_compact(names)


def write_hours(rows: DataFrame, hour: F.Column, path: str) -> None:
    """Write rows to the folders of their hour, replacing those folders.

    Rows of an hour are brought together first, large hours in several parts, for few files.
    """
    (rows.withColumns(hour_partition_columns(hour)).hint("rebalance", *YEAR_FIRST).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*YEAR_FIRST).parquet(path))


def read_hours(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The ``columns`` (as DDL, may be empty) and the hour of every row."""
    folders = ", ".join(f"{part} string" for part in YEAR_FIRST)
    rows = spark.read.schema(f"{columns}, {folders}").parquet(path)
    return rows.withColumn("hour", F.to_timestamp(F.concat(*YEAR_FIRST), "yyyyMMddHH"))


def publish_event_hours(raw: DataFrame, published: str, quarantine: str) -> DataFrame:
    """Write both tables, check that they account for the whole log, and return the counts per hour.

    ``lines`` and ``quarantined`` count log lines by the hour they were filed under,
    ``published`` events by their true hour.  Raises if an event or a line is missing or doubled.
    """
    spark = raw.sparkSession
    write_hours(clean_events(raw), F.timestamp_millis("st"), published)
    judged = raw.withColumn("lacking", lacking())
    write_hours(judged.where(F.size("lacking") > 0), F.col("log_hour"), quarantine)

    filed = judged.groupBy(F.date_trunc("hour", "log_hour").alias("hour")).agg(
        F.count("*").alias("lines"), F.count_if(F.size("lacking") > 0).alias("incomplete"))
    events = distinct_events(raw).groupBy(F.timestamp_seconds(F.col("st") - F.pmod("st", F.lit(3600))).alias("hour")).agg(
        F.count("*").alias("events"))
    stored = [read_hours(spark, path, column).groupBy("hour").agg(F.count("*").alias(name)) for path, column, name in (
        (quarantine, "lacking array<string>", "quarantined"), (published, "st long", "published"))]
    counts = filed
    for table in (events, *stored):
        counts = counts.join(table, "hour", "full")
    counts = counts.na.fill(0).checkpoint()
    wrong = counts.where("incomplete != quarantined OR events != published").orderBy("hour").first()
    if wrong:
        raise RuntimeError(f"the published hours don't account for the log: {wrong}")
    return counts.select("hour", "lines", "quarantined", "published")


def publish_event_hours_job(spark: SparkSession, root: str, dst: str | None = None) -> DataFrame:
    """Publish the whole event log by true hour, with a reconciliation per hour."""
    out = dst or scratch_path(spark, "event_hours")
    return publish_event_hours(read_event_table(spark, root, columns=AD_EVENT_TABLE_SCHEMA.names), f"{out}/events", f"{out}/quarantine")


# ---- expected-result SQL (DuckDB dialect, over the raw tables as views) ------------------

PUBLISH_EVENT_HOURS_SQL = "WITH" + EVENTS_SQL + """,
parts AS (
  SELECT timezone('UTC', date_trunc('hour', log_hour)) AS hour, 1 AS lines,
         (crystal_id IS NULL OR device_id IS NULL OR st IS NULL OR time IS NULL OR type IS NULL)::INT AS quarantined, 0 AS published
  FROM ad_events
  UNION ALL
  SELECT date_trunc('hour', make_timestamp(st * 1000000)), 0, 0, 1 FROM events
)
SELECT hour, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(quarantined) AS BIGINT) AS quarantined,
       CAST(sum(published) AS BIGINT) AS published
FROM parts GROUP BY hour
"""
