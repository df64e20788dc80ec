"""From ad requests to impressions to clicks, per app and country with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plinth.functions.geo import country_geo_id
from plinth.operators.asof import latest_before
from plinth.operators.cleaning import events_of_type
from plinth.plans.usage import EVENTS_SQL, distinct_events
from plinth.sources.adlogs import read_event_table

DAY_MS = 24 * 60 * 60 * 1000
PLACE = ["crystal_id", "device_id", "time", "geo_id"]


def with_followers(events: DataFrame, followers: DataFrame, **flags: F.Column) -> DataFrame:
    """``events`` with each flag true if it holds for any of their followers.

    A follower belongs to the latest event of its app and device in the day before it.
    """
    found = (latest_before(followers, events, PLACE[:2], DAY_MS, ties=["geo_id"]).where("match IS NOT NULL")
             .select("crystal_id", "device_id", "match.time", "match.geo_id", *[c.alias(n) for n, c in flags.items()]))
    return (events.select(*PLACE, *[F.lit(False).alias(n) for n in flags]).unionByName(found)
            .groupBy(*PLACE).agg(*[F.max(n).alias(n) for n in flags]))


def ad_funnel(events: DataFrame) -> DataFrame:
    """Requests, those ``shown`` (with an impression) and those ``clicked``, over distinct events.

    Null ``country_geo_id`` stands for all countries and null ``crystal_id`` for all apps.
    """
    requests, impressions, clicks = (
        events_of_type(events, kind).select(*PLACE) for kind in ("ad_request", "ad_impression", "ad_click"))
    seen = with_followers(impressions, clicks, clicked=F.lit(True))
    asked = with_followers(requests, seen, shown=F.lit(True), clicked=F.col("clicked"))
    counts = asked.groupBy("crystal_id", country_geo_id("geo_id").alias("country_geo_id")).agg(
        F.count("*").alias("requests"), F.count_if("shown").alias("shown"), F.count_if("clicked").alias("clicked"))
    return counts.cube("crystal_id", "country_geo_id").agg(*[F.sum(c).alias(c) for c in ("requests", "shown", "clicked")])


def ad_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    """Ad requests, impressions and clicks per app and country, with subtotals."""
    return ad_funnel(distinct_events(read_event_table(spark, root)))


# ---- expected-result SQL (DuckDB dialect, over the raw tables as views) ------------------

AD_FUNNEL_SQL = "WITH" + EVENTS_SQL + """,
followed AS (
  SELECT a.crystal_id, a.device_id, a.time, a.geo, a.type, b.time AS before_time, b.geo AS before_geo
  FROM events a JOIN events b ON a.crystal_id = b.crystal_id AND a.device_id = b.device_id
    AND b.time BETWEEN a.time - 86400000 AND a.time
    AND (a.type, b.type) IN (('ad_impression', 'ad_request'), ('ad_click', 'ad_impression'))
  QUALIFY row_number() OVER (PARTITION BY a.crystal_id, a.device_id, a.time, a.geo, a.type
                             ORDER BY b.time DESC, b.geo DESC) = 1
), seen AS (
  SELECT i.crystal_id, i.device_id, i.before_time, i.before_geo, max(c.time IS NOT NULL) AS clicked
  FROM followed i LEFT JOIN followed c ON c.type = 'ad_click' AND c.crystal_id = i.crystal_id
    AND c.device_id = i.device_id AND c.before_time = i.time AND c.before_geo = i.geo
  WHERE i.type = 'ad_impression' GROUP BY ALL
)
SELECT r.crystal_id, geo - geo % 1000000 AS country_geo_id, count(*) AS requests,
       count(s.before_time) AS shown, count(*) FILTER (s.clicked) AS clicked
FROM (SELECT * FROM events WHERE type = 'ad_request') r
LEFT JOIN seen s ON s.crystal_id = r.crystal_id AND s.device_id = r.device_id AND s.before_time = r.time AND s.before_geo = r.geo
GROUP BY CUBE (r.crystal_id, geo - geo % 1000000)
HAVING count(*) > 0
"""
