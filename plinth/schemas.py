"""Declared schemas.  Sources read with these; nothing is inferred by sampling."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
PROPS = T.MapType(T.StringType(), T.StringType())

# One raw ad SDK log line, as the converter declares it.
AD_EVENT_FIELDS = [
    ("crystal_id", _S), ("device_id", _S), ("geo_id", _L), ("cat", _S),
    ("version", _I), ("nt", _I), ("st", _L), ("time", _L), ("type", _S),
    ("app_version", _S), ("sdk_version", _S), ("idfa", _S), ("creative_id", _L),
    ("total_file_size", _L), ("audience_tags", _S), ("props", PROPS),
]
AD_EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in AD_EVENT_FIELDS])

# The stored event table adds the hour directory each line was filed under.
AD_EVENT_TABLE_SCHEMA = T.StructType(
    [T.StructField("log_hour", T.TimestampType(), True)] + list(AD_EVENT_SCHEMA.fields))

# Columns the request report and the cleaning step work on.
REPORT_EVENT_COLUMNS = [
    "log_hour", "crystal_id", "device_id", "geo_id", "cat", "version", "nt", "st",
    "time", "type", "app_version", "sdk_version", "props",
]

# Converter output: the raw fields with the country id after geo_id.
CONVERTED_COLUMNS = [
    "crystal_id", "device_id", "geo_id", "country_geo_id", "cat", "version", "nt",
    "st", "time", "type", "app_version", "sdk_version", "idfa", "creative_id",
    "total_file_size", "audience_tags", "props",
]
HOUR_PARTITIONS = ["year", "month", "day", "hour"]
HOUR_PARTITION_SCHEMA = T.StructType(
    list(AD_EVENT_SCHEMA.fields) + [T.StructField(p, _S, True) for p in HOUR_PARTITIONS])

# Headerless Q&A postings export.
POSTING_SCHEMA = T.StructType([
    T.StructField("posting_type", _I), T.StructField("id", _L),
    T.StructField("accepted_answer", _L), T.StructField("parent_id", _L),
    T.StructField("score", _I), T.StructField("tags", _S),
])

# Per-device count export: the device id and the count as exported text.
DEVICE_EXPORT_SCHEMA = T.StructType([T.StructField("idfa", _S), T.StructField("_col1", _S)])

# One record of a post feed file; ``seq`` is optional (array position otherwise).
POST_RECORD_SCHEMA = T.StructType([
    T.StructField("user", _S), T.StructField("text", _S),
    T.StructField("retweets", _D), T.StructField("retweet_count", _D),
    T.StructField("seq", _L),
])
