"""Hourly event counts that stay current while log files arrive.

What tells events apart is kept of every log line, with the time it was received.
Each micro-batch compares its lines with those kept before: a late or re-delivered
copy changes nothing, or moves its event to the hour in which it was first received.
So a batch passes on only what it changed: +1 for the hour an event now belongs to,
-1 for the one it leaves.

The changes are added up per hour, app and type and appended under the number of
their batch.  A batch that is repeated after a stop appends a second attempt with
the same changes, of which readers take the last, so none is lost or counted twice.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F

from plinth.functions.geo import UNKNOWN_GEO
from plinth.operators.cleaning import EVENT_IDENTITY, drop_incomplete
from plinth.streaming.convert import arriving_events

COUNT_KEYS = ["hour", "crystal_id", "type"]
CHANGES = "hour long, crystal_id string, type string, change long"
LINES = "crystal_id string, device_id string, time long, type string, geo_id long, st long, batch long, attempt long"


def event_lines(events: DataFrame) -> DataFrame:
    """Identity and receive time of raw log lines.

    Incomplete lines are dropped, and a missing geo id is the unknown one, as in
    the cleaned log.
    """
    return (drop_incomplete(events)
            .withColumn("geo_id", F.coalesce("geo_id", F.lit(UNKNOWN_GEO).cast("long")))
            .select(*EVENT_IDENTITY, "st"))


def hourly_changes(lines: DataFrame, batch: int) -> DataFrame:
    """What ``batch`` changes in the number of events per hour since the epoch, app and type.

    ``lines`` holds the event lines of this batch and of all before it.
    """
    now = F.col("batch") == batch
    moved = (lines.groupBy(*EVENT_IDENTITY)
             .agg(F.min(F.when(now, F.col("st"))).alias("lowest"), F.min(F.when(~now, F.col("st"))).alias("known"))
             .where("lowest < known OR (lowest IS NOT NULL AND known IS NULL)"))
    steps = F.array(F.struct(F.col("lowest").alias("st"), F.lit(1).cast("long").alias("change")),
                    F.struct(F.col("known").alias("st"), F.lit(-1).cast("long").alias("change")))
    return (moved.select("crystal_id", "type", F.inline(steps)).where("st IS NOT NULL")
            .withColumn("hour", F.expr("st div 3600 - if(st % 3600 < 0, 1, 0)"))
            .groupBy(*COUNT_KEYS).agg(F.sum("change").alias("change")).where("change != 0"))


def count_arrived(spark: SparkSession, src: str, dst: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Count the hourly JSON log files under ``src`` not yet processed, then stop.

    ``dst`` and ``checkpoint`` belong together and to this stream alone.  Event lines
    are kept for good, in the folder ``lines`` of the checkpoint, because a copy counts
    once however late it comes.  Every batch reads them, so few large batches are faster.
    """
    kept = f"{checkpoint.rstrip('/')}/lines"

    def add(events: DataFrame, batch: int) -> None:
        attempt = time.time_ns()

        def append(rows: DataFrame, path: str) -> None:
            (rows.withColumns({"batch": F.lit(batch).cast("long"), "attempt": F.lit(attempt)})
             .write.mode("append").partitionBy("batch", "attempt").parquet(path))

        append(event_lines(events), kept)
        lines = spark.read.schema(LINES).parquet(kept).where((F.col("batch") < batch) | (F.col("attempt") == attempt))
        append(hourly_changes(lines, batch), dst)

    query = (arriving_events(spark, src, max_files_per_trigger)
             .writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_hourly_counts(spark: SparkSession, dst: str) -> DataFrame:
    """The current counts: hour, crystal_id, type and events, at least one each."""
    changes = spark.read.schema(f"{CHANGES}, batch long, attempt long").parquet(dst)
    last = changes.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return (changes.join(last, ["batch", "attempt"], "left_semi")
            .groupBy(*COUNT_KEYS).agg(F.sum("change").alias("events")).where("events > 0")
            .select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "crystal_id", "type", "events"))
