"""Conversion of hour directories of JSON event lines into Parquet.

``convert_hour`` handles one hour and refuses to overwrite it.
``backfill_hours`` converts an inclusive hour range as one job: a single scan
whose partition filter prunes the source folders, written with dynamic
partition overwrite so only the hours in range are replaced.  No cleaning or
deduplication happens here; rows pass through with the country id added.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from plinth.functions.geo import country_geo_id
from plinth.functions.timeparts import HOUR_FIRST, YEAR_FIRST, hour_key, partition_hour_key
from plinth.schemas import (AD_EVENT_SCHEMA, CONVERTED_COLUMNS, HOUR_PARTITION_SCHEMA,
                            HOUR_PARTITIONS)
from pyspark.sql import types as T
from plinth.sources.adlogs import read_hourly_json, write_hourly_parquet


def converted(events: DataFrame) -> DataFrame:
    """Raw event fields plus ``country_geo_id``, in converter column order."""
    extra = [c for c in events.columns if c in HOUR_PARTITIONS]
    return events.withColumn("country_geo_id", country_geo_id("geo_id")).select(
        *CONVERTED_COLUMNS, *extra)


def converted_schema(with_partitions: bool = True) -> T.StructType:
    """Schema of the converted table; hour partition values stay zero-padded text."""
    by_name = {f.name: f for f in AD_EVENT_SCHEMA.fields}
    fields = [by_name.get(c, T.StructField(c, T.LongType(), True)) for c in CONVERTED_COLUMNS]
    if with_partitions:
        fields += [T.StructField(p, T.StringType(), True) for p in HOUR_PARTITIONS]
    return T.StructType(fields)


def read_converted(spark: SparkSession, path: str, with_partitions: bool = True) -> DataFrame:
    """Read a converted table (or one hour folder with ``with_partitions=False``)
    without letting partition values such as ``month=03`` turn into numbers."""
    return spark.read.schema(converted_schema(with_partitions)).parquet(path)


def refuse_stream_folder(spark: SparkSession, dst: str) -> None:
    """Fail if a streaming conversion owns ``dst``: readers of such a folder see
    only what the stream wrote, so batch output in it would be lost."""
    try:
        spark.read.text(f"{dst.rstrip('/')}/_spark_metadata/*")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        raise ValueError(f"{dst} belongs to a streaming conversion; choose another folder")


def convert_all_hours(spark: SparkSession, src: str, dst: str, order=HOUR_FIRST) -> None:
    """Convert every source hour into folders nested in ``order``, in one job.

    Hour first, one hour of the day is read across all days from one folder.  The
    job fails if ``dst`` exists, so no hour is ever converted twice.
    """
    events = spark.read.schema(HOUR_PARTITION_SCHEMA).option("basePath", src).json(src)
    converted(events).write.mode("errorifexists").partitionBy(*order).parquet(dst)


def convert_hour(spark: SparkSession, src: str, dst: str, hour: datetime | str,
                 shift_hours: int = 0, order=YEAR_FIRST) -> str:
    """Convert one hour; the output goes to the same hour (``shift_hours``
    moves it) under ``dst``.  The job fails, and writes nothing, if that hour
    already exists or the source hour does not.  Returns the written hour path."""
    refuse_stream_folder(spark, dst)
    events = read_hourly_json(spark, src, hour, order=order, missing_ok=False)
    return write_hourly_parquet(converted(events), dst, hour, order, shift_hours)


def read_hour_range(spark: SparkSession, src: str, start: datetime | str,
                    end: datetime | str) -> DataFrame:
    """All source hours from ``start`` (floored to the hour) to ``end``,
    inclusive, with their text partition values; only the files of those
    folders are read."""
    events = (spark.read.schema(HOUR_PARTITION_SCHEMA)
              .option("basePath", src).json(src))
    key = partition_hour_key()
    return events.where((key >= F.lit(hour_key(start))) & (key <= F.lit(hour_key(end))))


def backfill_hours(spark: SparkSession, src: str, dst: str, start: datetime | str,
                   end: datetime | str) -> None:
    """Convert an inclusive range of hours into one hour-partitioned table.

    Only the hours present in the range are rewritten; reruns give the same
    table.  There is no shuffle: source splits come from one hour folder
    each, so every task writes into one or two hour folders.
    """
    refuse_stream_folder(spark, dst)
    out = converted(read_hour_range(spark, src, start, end))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*HOUR_PARTITIONS).parquet(dst))

