"""What the ad reports leave out of the raw event log, per app.

A report counts only complete events, each once, with readable payloads.  These
counts say how many log lines fall to each of those rules, so that a drop in an
app's requests can be told from a fault in its logging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plinth.functions.geo import UNKNOWN_GEO
from plinth.functions.requests import parse_requests
from plinth.operators.cleaning import REQUIRED_EVENT_FIELDS
from plinth.sources.adlogs import read_event_table


def app_log_quality(raw: DataFrame) -> DataFrame:
    """Per ``crystal_id``: lines, incomplete, redelivered, late and bad_requests.

    ``redelivered`` are complete lines beyond the first of their event, ``late``
    complete lines filed in an hour after they were received, ``bad_requests``
    complete ad requests without a usable payload.  Lines without an app form a
    row of their own.  Lines are first added up per event, which cuts copies
    before the shuffle and splits a busy app over many tasks.
    """
    complete = F.lit(True)
    for name in REQUIRED_EVENT_FIELDS:
        complete = complete & F.col(name).isNotNull()
    unreadable = (F.col("type") == "ad_request") & parse_requests(F.col("props")["requests"]).isNull()
    lines = raw.select(
        "crystal_id", complete.alias("complete"),
        # Incomplete lines are no events; they need no identity.
        *[F.when(complete, c).alias(n) for n, c in {
            "device_id": F.col("device_id"), "time": F.col("time"), "type": F.col("type"),
            "geo_id": F.coalesce("geo_id", F.lit(UNKNOWN_GEO).cast("long"))}.items()],
        (complete & (F.unix_seconds("log_hour") > F.col("st"))).alias("late"),
        (complete & unreadable).alias("bad"))
    events = lines.groupBy("crystal_id", "complete", "device_id", "time", "type", "geo_id").agg(
        F.count("*").alias("lines"), F.count_if("late").alias("late"), F.count_if("bad").alias("bad"))
    return events.groupBy("crystal_id").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(F.col("complete"), 0).otherwise(F.col("lines"))).alias("incomplete"),
        F.sum(F.when(F.col("complete"), F.col("lines") - 1).otherwise(0)).alias("redelivered"),
        F.sum("late").alias("late"),
        F.sum("bad").alias("bad_requests"))


def app_log_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Per app, log lines that are incomplete, re-delivered, late or unreadable."""
    return app_log_quality(read_event_table(spark, root))


# ---- expected-result SQL (DuckDB dialect, over the raw tables as views) ------------------

APP_LOG_QUALITY_SQL = """
WITH lines AS (
  SELECT crystal_id, device_id, time, type, coalesce(geo_id, -321) AS geo,
         crystal_id IS NOT NULL AND device_id IS NOT NULL AND st IS NOT NULL
           AND time IS NOT NULL AND type IS NOT NULL AS complete,
         epoch(log_hour) > st AS late, try_cast(props['requests'] AS JSON) AS r
  FROM ad_events
), judged AS (
  SELECT *, type = 'ad_request' AND NOT coalesce(
    json_type(r) = 'OBJECT' AND list_bool_and(list_transform(
      map_values(CAST(CASE WHEN json_type(r) = 'OBJECT' THEN r END AS MAP(VARCHAR, JSON))),
      lambda v: coalesce(json_type(v) = 'OBJECT', false))) IS NOT false, false) AS bad
  FROM lines
)
SELECT crystal_id, count(*) AS lines, count(*) FILTER (NOT complete) AS incomplete,
       count(*) FILTER (complete) - count(DISTINCT (device_id, time, type, geo)) FILTER (complete) AS redelivered,
       count(*) FILTER (complete AND late) AS late, count(*) FILTER (complete AND bad) AS bad_requests
FROM judged GROUP BY crystal_id
"""
