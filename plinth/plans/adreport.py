"""Ad request reporting over the raw SDK event log.

Pipeline: completeness filter -> normalization -> removal of re-delivered
copies (earliest ``st`` per event identity) -> ``ad_request`` events ->
placements decoded from ``props['requests']`` -> request counts per app,
country and placement.

Scale notes: the type filter runs before the deduplication window because
``type`` is part of the event identity, so only request events are shuffled,
and of their properties only the request payload rides along; the window
keeps one row per identity with a partial group limit before the shuffle, so
many copies of one event are cut down per map task; the JSON payload is
parsed once, after deduplication; the report aggregate combines map-side, so
the app holding a tenth of all rows does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from plinth.functions.geo import country_geo_id
from plinth.functions.requests import parse_requests, placement_request_count
from plinth.operators.cleaning import EVENT_IDENTITY, clean_events, events_of_type, tie_values
from plinth.operators.relational import dominant_value, merge_counts
from plinth.session import scratch_path
from plinth.sources.adlogs import read_event_table

REPORT_KEYS = ["crystal_id", "country_geo_id", "placement"]
REPORT_MEASURES = ["request_count", "result_count"]


def with_country_geo(events: DataFrame) -> DataFrame:
    """Add ``country_geo_id`` derived from the city ``geo_id``."""
    return events.withColumn("country_geo_id", country_geo_id("geo_id"))


def request_payload(events: DataFrame) -> F.Column:
    """The request payload: a ``requests`` column if present, else ``props['requests']``."""
    return F.col("requests") if "requests" in events.columns else F.col("props")["requests"]


def explode_requests(events: DataFrame, count_numeric: bool = False,
                     keep: Sequence[str] = ("crystal_id", "country_geo_id")) -> DataFrame:
    """One row per placement of each event's request payload with its
    request count; unusable payloads give no rows."""
    parsed = events.select(*keep, F.explode(parse_requests(request_payload(events)))
                           .alias("placement", "slots"))
    return parsed.select(*keep, "placement",
                         placement_request_count(F.col("slots"), count_numeric).alias("request_count"))


def ad_request_report(clean: DataFrame, count_numeric: bool = False,
                      by: Sequence[str] = ()) -> DataFrame:
    """Requests per ``by..., crystal_id, country_geo_id, placement`` over
    cleaned events.  ``result_count`` is always 0 (results are not decoded)."""
    keys = list(by) + REPORT_KEYS
    requests = (events_of_type(clean, "ad_request")
                .transform(with_country_geo)
                .transform(lambda df: explode_requests(df, count_numeric, keep=list(by) + REPORT_KEYS[:2])))
    return requests.groupBy(*keys).agg(
        F.sum("request_count").alias("request_count"),
        F.lit(0).cast("long").alias("result_count"))


def merge_reports(*reports: DataFrame) -> DataFrame:
    """Add partial reports key by key; merging a report with itself doubles it."""
    return merge_counts(reports, REPORT_KEYS, REPORT_MEASURES)


def request_report_from_raw(raw: DataFrame, count_numeric: bool = False,
                            per_hour: bool = False) -> DataFrame:
    """Clean, then report.  Request events are selected before cleaning, which
    keeps the result (``type`` is part of the event identity) and shrinks the
    shuffle; ``per_hour`` cleans and reports each ``log_hour`` on its own.
    Only the request payload travels through the deduplication shuffle, with the
    values that decide between tied copies, not the whole property map; so the
    copies kept are those of ``clean_events`` over the full events."""
    within = ["log_hour"] if per_hour else []
    requests = events_of_type(raw, "ad_request")
    own = [*EVENT_IDENTITY, "st", "log_hour"]
    values = tie_values(requests, exclude=own)
    ties = [f"_tie{i}" for i in range(len(values))]
    narrow = requests.select(*own, F.col("props")["requests"].alias("requests"),
                             *[v.alias(t) for v, t in zip(values, ties, strict=True)])
    clean = clean_events(narrow, within=within, ties=[F.col(t) for t in ties])
    return ad_request_report(clean, count_numeric, by=within)


def ad_result_report(raw: DataFrame) -> DataFrame:
    """Ad requests beside the results delivered for them, per app, country and placement.

    Both payloads are decoded by the same rules, and whole-number slots count as
    that many.  An unusable one adds nothing, while the other still counts.  Of
    copies that tie in time, the one with the first payload texts is kept, so only
    these two texts travel through the deduplication shuffle.
    """
    props = F.col("props")
    narrow = events_of_type(raw, "ad_request").select(
        *EVENT_IDENTITY, "st", "log_hour", props["requests"].alias("requests"), props["results"].alias("results"))
    clean = clean_events(narrow, ties=[F.col("requests"), F.col("results")]).transform(with_country_geo)
    payloads = clean.select("crystal_id", "country_geo_id",
                            F.posexplode(F.array("requests", "results")).alias("side", "requests"))
    counts = explode_requests(payloads, count_numeric=True, keep=("crystal_id", "country_geo_id", "side"))
    return counts.groupBy(*REPORT_KEYS).agg(*[
        F.sum(F.when(F.col("side") == side, F.col("request_count")).otherwise(0)).alias(measure)
        for side, measure in enumerate(REPORT_MEASURES)])


def dominant_country_by_app(clean: DataFrame) -> DataFrame:
    """Per app, the country with the most events (ties to the lowest id), its
    percentage of the app's events and the app's event count."""
    counted = dominant_value(clean.transform(with_country_geo).select("crystal_id", "country_geo_id"),
                             "crystal_id", "country_geo_id")
    return counted.select("crystal_id", "country_geo_id", "percent",
                          F.col("size").alias("events"))


def country_set(raw: DataFrame) -> DataFrame:
    """Distinct country ids of all events with a geo id (no cleaning)."""
    return (raw.where(F.col("geo_id").isNotNull())
            .select(country_geo_id("geo_id").alias("country_geo_id")).distinct())


# ---- jobs over a folder of tables ------------------------------------------

def clean_ad_events_job(spark: SparkSession, root: str, dst: str | None = None) -> DataFrame:
    """Clean the whole log and write it as a Parquet table; returns the table."""
    clean = clean_events(read_event_table(spark, root))
    out = dst or scratch_path(spark, "clean_ad_events")
    clean.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def ad_request_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Requests per app, country and placement over the whole cleaned log."""
    return request_report_from_raw(read_event_table(spark, root))


def ad_request_report_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    """The request report where a whole-number slot counts as that many requests."""
    return request_report_from_raw(read_event_table(spark, root), count_numeric=True)


def ad_result_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Requests and delivered results per app, country and placement."""
    return ad_result_report(read_event_table(spark, root))


def ad_request_report_self_merged_job(spark: SparkSession, root: str) -> DataFrame:
    """The request report merged with itself, every count doubled.

    Hourly reports that were produced by merging a report with itself carry
    doubled counts; this gives the same figures for reconciling with them.
    """
    report = request_report_from_raw(read_event_table(spark, root))
    return merge_reports(report, report)


def hourly_ad_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """One request report per hour folder, each hour cleaned on its own."""
    return request_report_from_raw(read_event_table(spark, root), per_hour=True)


def merge_hourly_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """The hourly reports added up key by key into one report."""
    hourly = request_report_from_raw(read_event_table(spark, root), per_hour=True)
    return merge_reports(hourly.drop("log_hour"))


def country_set_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct country ids of all events with a geo id."""
    return country_set(read_event_table(spark, root, columns=["geo_id"]))


def dominant_country_by_app_job(spark: SparkSession, root: str) -> DataFrame:
    """Per app, the country sending the most cleaned events, with its share."""
    raw = read_event_table(spark, root, columns=["crystal_id", "device_id", "geo_id", "st", "time", "type"])
    return dominant_country_by_app(clean_events(raw))


# ---- expected-result SQL (DuckDB dialect, over the raw tables as views) ------------------

_CLEAN_CTE = """
clean AS (
  SELECT *, coalesce(geo_id, -321) AS geo
  FROM ad_events
  WHERE crystal_id IS NOT NULL AND device_id IS NOT NULL AND st IS NOT NULL
    AND time IS NOT NULL AND type IS NOT NULL {type_filter}
  QUALIFY row_number() OVER (
    PARTITION BY {within} crystal_id, device_id, time, type, coalesce(geo_id, -321)
    ORDER BY st, {order}) = 1
)"""

_REPORT_TAIL = """,
payload AS (
  SELECT {within} crystal_id, geo - geo % 1000000 AS country_geo_id,
         try_cast(props['requests'] AS JSON) AS r
  FROM clean
), placements AS (
  SELECT {within} crystal_id, country_geo_id,
         unnest(map_entries(CAST(r AS MAP(VARCHAR, JSON)))) AS e
  FROM payload
  WHERE r IS NOT NULL AND json_type(r) = 'OBJECT'
    AND list_bool_and(list_transform(map_values(CAST(r AS MAP(VARCHAR, JSON))),
                                     lambda v: coalesce(json_type(v) = 'OBJECT', false))) IS NOT false
)
SELECT {within} crystal_id, country_geo_id, e.key AS placement,
       CAST(sum(coalesce(list_sum(list_transform(
           map_values(CAST(e.value AS MAP(VARCHAR, JSON))),
           lambda v: CASE WHEN json_type(v) = 'ARRAY' THEN json_array_length(v)
                          {numeric} ELSE 0 END)), 0)) AS BIGINT) AS request_count,
       CAST(0 AS BIGINT) AS result_count
FROM placements GROUP BY ALL
"""
_NUMERIC = "WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN CAST(v AS BIGINT)"

# Copies tied on the lowest st: first filed, then filled values first.
_ALL_TIES = ("log_hour, cat NULLS LAST, version NULLS LAST, nt NULLS LAST, "
             "app_version NULLS LAST, sdk_version NULLS LAST, coalesce(cardinality(props), -1) DESC")

CLEAN_AD_EVENTS_SQL = "WITH " + _CLEAN_CTE.format(type_filter="", within="", order=_ALL_TIES) + """
SELECT timezone('UTC', log_hour) AS log_hour, crystal_id, device_id, geo AS geo_id, cat, version,
       nt, st * 1000 AS st,
       time, type, type AS event_type, app_version, sdk_version, props
FROM clean
"""

AD_REQUEST_REPORT_SQL = ("WITH " + _CLEAN_CTE.format(type_filter="AND type = 'ad_request'", within="", order=_ALL_TIES)
                         + _REPORT_TAIL.format(within="", numeric=""))

AD_REQUEST_REPORT_NUMERIC_SQL = ("WITH " + _CLEAN_CTE.format(type_filter="AND type = 'ad_request'", within="", order=_ALL_TIES)
                                 + _REPORT_TAIL.format(within="", numeric=_NUMERIC))

_PAYLOAD_CLEAN = "WITH " + _CLEAN_CTE.format(
    type_filter="AND type = 'ad_request'", within="",
    order="log_hour, props['requests'] NULLS LAST, props['results'] NULLS LAST")
_COUNTED_TAIL = _REPORT_TAIL.format(within="", numeric=_NUMERIC)

AD_RESULT_REPORT_SQL = """
SELECT crystal_id, country_geo_id, placement, CAST(sum(requests) AS BIGINT) AS request_count,
       CAST(sum(results) AS BIGINT) AS result_count
FROM (
  SELECT crystal_id, country_geo_id, placement, request_count AS requests, 0 AS results
  FROM (""" + _PAYLOAD_CLEAN + _COUNTED_TAIL + """) requested
  UNION ALL
  SELECT crystal_id, country_geo_id, placement, 0, request_count
  FROM (""" + _PAYLOAD_CLEAN + _COUNTED_TAIL.replace("props['requests']", "props['results']") + """) delivered
) both_sides
GROUP BY ALL
"""

_HOURLY_REPORTS = ("WITH " + _CLEAN_CTE.format(type_filter="AND type = 'ad_request'", within="log_hour,",
                                               order=_ALL_TIES)
                   + _REPORT_TAIL.format(within="log_hour,", numeric=""))

# The hour as a plain UTC timestamp, the way Spark returns it.
HOURLY_AD_REPORTS_SQL = """
SELECT timezone('UTC', log_hour) AS log_hour, crystal_id, country_geo_id, placement, request_count,
       result_count
FROM (""" + _HOURLY_REPORTS + """) hourly
"""

AD_REQUEST_REPORT_SELF_MERGED_SQL = """
SELECT crystal_id, country_geo_id, placement, 2 * request_count AS request_count,
       2 * result_count AS result_count
FROM (""" + AD_REQUEST_REPORT_SQL + """) report
"""

MERGE_HOURLY_REPORTS_SQL = """
SELECT crystal_id, country_geo_id, placement,
       CAST(sum(request_count) AS BIGINT) AS request_count,
       CAST(sum(result_count) AS BIGINT) AS result_count
FROM (""" + _HOURLY_REPORTS + """) hourly
GROUP BY ALL
"""

COUNTRY_SET_SQL = """
SELECT DISTINCT geo_id - geo_id % 1000000 AS country_geo_id
FROM ad_events WHERE geo_id IS NOT NULL
"""

DOMINANT_COUNTRY_BY_APP_SQL = "WITH " + _CLEAN_CTE.format(type_filter="", within="", order=_ALL_TIES) + """,
per_country AS (
  SELECT crystal_id, geo - geo % 1000000 AS country_geo_id, count(*) AS n
  FROM clean GROUP BY ALL
)
SELECT crystal_id, arg_min(country_geo_id, (-n, country_geo_id)) AS country_geo_id,
       100.0 * max(n) / sum(n) AS percent, CAST(sum(n) AS BIGINT) AS events
FROM per_country GROUP BY crystal_id
"""
