"""How devices use the apps: visits, return rates, reach and audience tags.

All jobs count events, not log lines: complete lines equal in app, device, time, type
and place are one event, received when its first copy was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from plinth.functions.geo import UNKNOWN_GEO
from plinth.operators.cleaning import EVENT_IDENTITY, drop_incomplete
from plinth.session import scratch_path
from plinth.sources.adlogs import read_event_table

PAUSE_MS = 30 * 60 * 1000
# 2^14 registers: a standard error of 0.8 percent, and small counts are nearly exact.
SKETCH_BITS = 14


def distinct_events(raw: DataFrame, *more: Column) -> DataFrame:
    """One row per event: its identity, the lowest ``st`` and the aggregates in ``more``."""
    return (drop_incomplete(raw).withColumn("geo_id", F.coalesce("geo_id", F.lit(UNKNOWN_GEO).cast("long")))
            .groupBy(*EVENT_IDENTITY).agg(F.min("st").alias("st"), *more))


def received_day(st: str = "st") -> Column:
    """UTC date of epoch seconds; null if there is none."""
    return F.date_from_unix_date(F.floor(F.col(st) / 86400).try_cast("int"))


def device_sessions(events: DataFrame, pause: int = PAUSE_MS) -> DataFrame:
    """Visits of each device across all apps; a pause longer than ``pause`` milliseconds ends one.

    Events within one stretch of that length can't lie further apart, so they are
    added up first.  What is left to put in order is a few rows an hour for any device.
    """
    stretch = F.col("time") - F.pmod(F.col("time"), F.lit(pause))
    parts = events.groupBy("device_id", stretch.alias("stretch")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("events"),
        F.collect_set("crystal_id").alias("apps"), F.count_if(F.col("type") == "ad_request").alias("ad_requests"))
    in_order = Window.partitionBy("device_id").orderBy("stretch")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > pause, F.lit(True))
    return (parts.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_order))
            .groupBy("device_id", "visit").agg(
                F.timestamp_millis(F.min("first")).alias("started"), F.timestamp_millis(F.max("last")).alias("ended"),
                F.sum("events").alias("events"),
                F.size(F.array_distinct(F.flatten(F.collect_set("apps")))).cast("long").alias("apps"),
                F.sum("ad_requests").alias("ad_requests"))
            .drop("visit"))


def device_retention(events: DataFrame) -> DataFrame:
    """Per app and day of first use: devices seen again after so many days, and their share in percent."""
    days = events.select("crystal_id", "device_id", received_day().alias("day")).distinct()
    joined = F.min("day").over(Window.partitionBy("crystal_id", "device_id"))
    counts = (days.withColumn("first_day", joined)
              .groupBy("crystal_id", "first_day", F.date_diff("day", "first_day").alias("days_after"))
              .agg(F.count("*").alias("devices")))
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("devices"))).over(Window.partitionBy("crystal_id", "first_day"))
    return counts.withColumn("percent", F.col("devices") * 100.0 / cohort)


def hourly_reach(events: DataFrame) -> DataFrame:
    """One summary of the devices seen per app and hour of receipt; summaries can be merged over any span."""
    return events.groupBy("crystal_id", F.timestamp_seconds(F.col("st") - F.pmod("st", F.lit(3600))).alias("hour")).agg(
        F.hll_sketch_agg("device_id", SKETCH_BITS).alias("devices"))


def reach_between(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct devices per app from ``start`` up to but without ``end`` (timestamps, whole hours)."""
    within = (F.col("hour") >= F.lit(start).cast("timestamp")) & (F.col("hour") < F.lit(end).cast("timestamp"))
    return summaries.where(within).groupBy("crystal_id").agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices"))


def app_reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Distinct devices per app and day, and over that day and those before it (``days`` in all)."""
    daily = summaries.groupBy("crystal_id", F.to_date("hour").alias("day")).agg(F.hll_union_agg("devices").alias("sketch"))
    spans = daily.select("crystal_id", "sketch", F.posexplode(F.sequence("day", F.date_add("day", days - 1))).alias("age", "day"))
    own = F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch")))
    return (spans.groupBy("crystal_id", "day")
            .agg(own.alias("devices"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(f"devices_{days}d"))
            .where("devices IS NOT NULL"))


def top_audience_tags(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags found on most events of each app; an event has the tags of all its copies."""
    tags = F.filter(F.transform(F.split("audience_tags", ","), lambda tag: F.trim(tag)), lambda tag: tag != "")
    events = distinct_events(raw.withColumn("tags", tags), F.array_distinct(F.flatten(F.collect_set("tags"))).alias("tags"))
    counts = events.select("crystal_id", F.explode("tags").alias("tag")).groupBy("crystal_id", "tag").agg(F.count("*").alias("events"))
    place = F.row_number().over(Window.partitionBy("crystal_id").orderBy(F.desc("events"), "tag"))
    return counts.withColumn("rank", place).where(F.col("rank") <= k).select("crystal_id", "rank", "tag", "events")


# ---- jobs over a folder of tables ------------------------------------------

def device_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Visits per device with their length, events, apps and ad requests."""
    return device_sessions(distinct_events(read_event_table(spark, root)))


def device_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Devices that come back to an app, by day of first use and days since."""
    return device_retention(distinct_events(read_event_table(spark, root)))


def app_reach_job(spark: SparkSession, root: str, dst: str | None = None) -> DataFrame:
    """Store the hourly summaries of the log, then report daily and weekly devices from them alone."""
    out = dst or scratch_path(spark, "hourly_reach")
    hourly_reach(distinct_events(read_event_table(spark, root))).write.mode("errorifexists").parquet(out)
    return app_reach(spark.read.parquet(out))


def top_audience_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent audience tags of each app."""
    columns = ["crystal_id", "device_id", "time", "type", "geo_id", "st", "audience_tags"]
    return top_audience_tags(read_event_table(spark, root, columns=columns))


# ---- expected-result SQL (DuckDB dialect, over the raw tables as views) ------------------

EVENTS_SQL = """
events AS (
  SELECT crystal_id, device_id, time, type, coalesce(geo_id, -321) AS geo, min(st) AS st
  FROM ad_events
  WHERE crystal_id IS NOT NULL AND device_id IS NOT NULL AND st IS NOT NULL
    AND time IS NOT NULL AND type IS NOT NULL
  GROUP BY ALL
)"""

DEVICE_SESSIONS_SQL = "WITH" + EVENTS_SQL + """,
marked AS (
  SELECT *, coalesce(time - lag(time) OVER w > 1800000, true) AS begins
  FROM events WINDOW w AS (PARTITION BY device_id ORDER BY time)
), numbered AS (
  SELECT *, sum(begins::int) OVER (PARTITION BY device_id ORDER BY time) AS visit FROM marked
)
SELECT device_id, make_timestamp(min(time) * 1000) AS started, make_timestamp(max(time) * 1000) AS ended,
       count(*) AS events, count(DISTINCT crystal_id) AS apps, count(*) FILTER (type = 'ad_request') AS ad_requests
FROM numbered GROUP BY device_id, visit
"""

_EVENT_DAYS = EVENTS_SQL + """,
days AS (
  SELECT DISTINCT crystal_id, device_id, CAST(make_timestamp(st * 1000000) AS DATE) AS day FROM events
)"""

DEVICE_RETENTION_SQL = "WITH" + _EVENT_DAYS + """,
joined AS (
  SELECT *, min(day) OVER (PARTITION BY crystal_id, device_id) AS first_day FROM days
), counts AS (
  SELECT crystal_id, first_day, CAST(day - first_day AS INTEGER) AS days_after, count(*) AS devices FROM joined GROUP BY ALL
)
SELECT c.*, 100.0 * c.devices / s.devices AS percent
FROM counts c JOIN counts s ON s.crystal_id = c.crystal_id AND s.first_day = c.first_day AND s.days_after = 0
"""

# The exact numbers that the summaries estimate.
EXACT_REACH_SQL = "WITH" + _EVENT_DAYS + """
SELECT d.crystal_id, d.day, count(DISTINCT w.device_id) FILTER (w.day = d.day) AS devices,
       count(DISTINCT w.device_id) AS devices_7d
FROM (SELECT DISTINCT crystal_id, day FROM days) d
JOIN days w ON w.crystal_id = d.crystal_id AND w.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL
"""

TOP_AUDIENCE_TAGS_SQL = """
WITH tags AS (
  SELECT DISTINCT crystal_id, device_id, time, type, coalesce(geo_id, -321) AS geo,
         trim(unnest(string_split(audience_tags, ','))) AS tag
  FROM ad_events
  WHERE crystal_id IS NOT NULL AND device_id IS NOT NULL AND st IS NOT NULL
    AND time IS NOT NULL AND type IS NOT NULL
), counts AS (
  SELECT crystal_id, tag, count(*) AS events FROM tags WHERE tag <> '' GROUP BY ALL
)
SELECT crystal_id, CAST(row_number() OVER (PARTITION BY crystal_id ORDER BY events DESC, tag) AS INTEGER) AS rank, tag, events
FROM counts QUALIFY rank <= 10
"""
