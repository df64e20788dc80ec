"""Reconciliation of per-device app-open and ad-request count exports.

An export is the rows of one platform and kind.  Ids are normalized (trimmed,
unquoted once, lower-cased) and counts typed before any comparison; rows are
counted as rows, so a device listed twice counts twice.  The audit counts rows
per (platform, id) first, which also tells membership, and then adds them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plinth.operators.relational import missing_keys
from plinth.sources.csv import normalize_exports, read_device_exports
from plinth.sources.tables import read_table

OPENS, REQUESTS = "app_open", "ad_request"
HEAVY_THRESHOLD = 20
OPTED_OUT_ID = "00000000-0000-0000-0000-000000000000"  # idfa of opted-out devices


def export(rows: DataFrame, kind: str) -> DataFrame:
    return rows.where(F.col("kind") == kind)


def device_presence(rows: DataFrame) -> DataFrame:
    """One row per (platform, id): whether it occurs in the opens and in the
    requests export."""
    return rows.groupBy("platform", "idfa").agg(
        F.bool_or(F.col("kind") == OPENS).alias("in_opens"),
        F.bool_or(F.col("kind") == REQUESTS).alias("in_requests"))


def heavy_devices(rows: DataFrame, threshold: int = HEAVY_THRESHOLD) -> DataFrame:
    """App-open rows whose known count is strictly above the threshold."""
    return (export(rows, OPENS).where(F.col("count") > threshold)
            .select("platform", "idfa", "count"))


def requesters_without_opens(rows: DataFrame) -> DataFrame:
    """Request rows whose id is absent from the same platform's opens."""
    return missing_keys(export(rows, REQUESTS),
                        export(rows, OPENS).select("platform", "idfa").distinct(),
                        ["platform", "idfa"]).select("platform", "idfa", "count")


def device_lookup(rows: DataFrame, ids: list[str]) -> DataFrame:
    """Rows of every export for the given ids (compared after normalization)."""
    wanted = [i.strip().strip('"').lower() for i in ids]
    return rows.where(F.col("idfa").isin(wanted)).select("platform", "kind", "idfa", "count")


def devices_in_either(rows: DataFrame) -> DataFrame:
    p = device_presence(rows)
    return p.where(F.col("in_opens") | F.col("in_requests")).select("platform", "idfa")


def devices_in_both(rows: DataFrame) -> DataFrame:
    p = device_presence(rows)
    return p.where(F.col("in_opens") & F.col("in_requests")).select("platform", "idfa")


def device_audit(rows: DataFrame, threshold: int = HEAVY_THRESHOLD) -> DataFrame:
    """Per platform: export sizes, requesters missing from opens, heavy openers
    and heavy openers missing from requests, from one scan without a join."""
    kind = F.col("kind")
    per_device = rows.where(kind.isin(OPENS, REQUESTS)).groupBy("platform", "idfa").agg(
        F.count_if(kind == OPENS).alias("o"), F.count_if(kind == REQUESTS).alias("r"),
        F.count_if((kind == OPENS) & (F.col("count") > threshold)).alias("h"))

    def only(n: str, missing: str):
        return F.sum(F.when(F.col(missing) == 0, F.col(n)).otherwise(0))

    return per_device.groupBy("platform").agg(
        F.sum("o").alias("opens"), F.sum("r").alias("requests"),
        only("r", "o").alias("requesters_without_opens"),
        F.sum("h").alias("heavy_openers"), only("h", "r").alias("heavy_without_requests"))


# ---- jobs ----------------------------------------------------------------------

def _rows(spark: SparkSession, root: str) -> DataFrame:
    return normalize_exports(read_table(spark, root, "device_counts"))


def device_audit_job(spark, root):
    """Per platform: export sizes, requesters without opens, heavy openers without requests."""
    return device_audit(_rows(spark, root))


def device_audit_from_exports(spark: SparkSession, exports_root: str) -> DataFrame:
    """The audit over quoted CSV exports stored as ``platform=/kind=`` folders."""
    return device_audit(read_device_exports(spark, exports_root))


def heavy_devices_job(spark, root):
    """App-open rows whose count is above 20."""
    return heavy_devices(_rows(spark, root))


def requesters_without_opens_job(spark, root):
    """Ad-request rows whose device never appears among the platform's opens."""
    return requesters_without_opens(_rows(spark, root))


def device_lookup_job(spark, root):
    """Every export row of the opted-out (all-zero) device id."""
    return device_lookup(_rows(spark, root), [OPTED_OUT_ID])


def devices_in_either_export_job(spark, root):
    """Distinct devices per platform in the open or the request export."""
    return devices_in_either(_rows(spark, root))


def devices_in_both_exports_job(spark, root):
    """Distinct devices per platform in both exports."""
    return devices_in_both(_rows(spark, root))


# ---- expected-result SQL (DuckDB dialect, over the raw export table) ---------------------

_ROWS = r"""
rows AS (
  SELECT platform, kind,
         lower(regexp_replace(regexp_replace(idfa, '^\s+|\s+$', '', 'g'), '^"(.*)"$', '\1')) AS idfa,
         CASE WHEN regexp_full_match(regexp_replace(_col1, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN try_cast(regexp_replace(_col1, '^\s+|\s+$', '', 'g') AS BIGINT) END AS count
  FROM device_counts
),
opens AS (SELECT * FROM rows WHERE kind = 'app_open'),
requests AS (SELECT * FROM rows WHERE kind = 'ad_request'),
heavy AS (SELECT * FROM opens WHERE count > 20)"""

HEAVY_DEVICES_SQL = "WITH" + _ROWS + "\nSELECT platform, idfa, count FROM heavy\n"

REQUESTERS_WITHOUT_OPENS_SQL = "WITH" + _ROWS + """
SELECT platform, idfa, count FROM requests r
WHERE NOT EXISTS (SELECT 1 FROM opens o WHERE o.platform = r.platform AND o.idfa = r.idfa)
"""

DEVICE_LOOKUP_SQL = "WITH" + _ROWS + """
SELECT platform, kind, idfa, count FROM rows
WHERE idfa IN ('00000000-0000-0000-0000-000000000000')
"""

DEVICES_IN_EITHER_EXPORT_SQL = "WITH" + _ROWS + """
SELECT DISTINCT platform, idfa FROM rows WHERE kind IN ('app_open', 'ad_request')
"""

DEVICES_IN_BOTH_EXPORTS_SQL = "WITH" + _ROWS + """
SELECT platform, idfa FROM opens INTERSECT SELECT platform, idfa FROM requests
"""

DEVICE_AUDIT_SQL = "WITH" + _ROWS + """,
platforms AS (SELECT DISTINCT platform FROM rows WHERE kind IN ('app_open', 'ad_request'))
SELECT p.platform,
  (SELECT count(*) FROM opens o WHERE o.platform = p.platform) AS opens,
  (SELECT count(*) FROM requests r WHERE r.platform = p.platform) AS requests,
  (SELECT count(*) FROM requests r WHERE r.platform = p.platform AND NOT EXISTS
      (SELECT 1 FROM opens o WHERE o.platform = r.platform AND o.idfa = r.idfa)) AS requesters_without_opens,
  (SELECT count(*) FROM heavy h WHERE h.platform = p.platform) AS heavy_openers,
  (SELECT count(*) FROM heavy h WHERE h.platform = p.platform AND NOT EXISTS
      (SELECT 1 FROM requests r WHERE r.platform = h.platform AND r.idfa = h.idfa)) AS heavy_without_requests
FROM platforms p
"""
