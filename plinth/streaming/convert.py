"""Incremental conversion of newly arrived hourly JSON log files.

A file stream source lists the hour folders, remembers the files it has
processed in the checkpoint, and hands only new files to each micro-batch.
The Parquet file sink commits every batch in its own log, so a stop at any
point followed by a restart on the same checkpoint neither repeats nor loses
rows.  ``availableNow`` processes everything present, then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plinth.plans.convert import converted
from plinth.schemas import HOUR_PARTITION_SCHEMA, HOUR_PARTITIONS

# By default Spark passes over files a week older than the newest one.
ANY_AGE = "36500d"


def arriving_events(spark: SparkSession, src: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The hourly JSON log files under ``src`` as a stream of events.

    ``max_files_per_trigger`` bounds a micro-batch (a backlog of many hours is
    worked off in slices).  Files count however old their time stamps are: copied
    logs often keep their original ones.
    """
    reader = spark.readStream.schema(HOUR_PARTITION_SCHEMA).option("basePath", src).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(src)


def start_incremental_conversion(spark: SparkSession, src: str, dst: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True,
                                 processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; the caller decides how long it runs.

    The folder ``dst`` belongs to the stream; batch converters refuse it.
    """
    events = arriving_events(spark, src, max_files_per_trigger)
    writer = (converted(events).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint)
              .partitionBy(*HOUR_PARTITIONS).outputMode("append"))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(dst)


def convert_incremental(spark: SparkSession, src: str, dst: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Convert every file not yet processed, then stop."""
    query = start_incremental_conversion(spark, src, dst, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
