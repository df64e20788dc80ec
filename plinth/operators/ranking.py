"""Global ranking without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the sort key (sampled bounds keep the
partitions balanced even when many rows share a leading key value), each row
gets its position inside its partition, and a tiny table of partition sizes
turns that into a global position (the same scheme as ``RDD.zipWithIndex``:
only one count per partition reaches the driver).  The positioned rows are
checkpointed once so both uses read the same partition numbering, and the rows
stay in order.  Spark removes the checkpoint with the result if
``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from plinth.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id = partition index << 33 | row within partition


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order over the rows (end it with a unique
    column) for the positions to be reproducible.
    """
    spark = df.sparkSession
    # Without an explicit count, adaptive execution sizes the range partitions
    # (merging neighbours keeps them in order).
    ranged = (df.repartitionByRange(*order) if num_partitions is None
              else df.repartitionByRange(num_partitions, *order))
    positioned = (ranged.sortWithinPartitions(*order)
                  .select("*", F.spark_partition_id().alias("_pid"),
                          F.monotonically_increasing_id().alias("_mid")))
    checkpoint_root(spark)
    stored = positioned.checkpoint().withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS))
    # One count per partition: bounded by the partition count, safe to collect
    # and broadcast.
    sizes = sorted((r["_pid"], r["_n"]) for r in
                   stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, total = [], 0
    for pid, n in sizes:
        offsets.append((pid, total))
        total += n
    offset_df = spark.createDataFrame(offsets, "_pid int, _off long")
    ranked = stored.join(F.broadcast(offset_df), on="_pid", how="inner")
    return ranked.withColumn(name, F.col("_off") + F.col("_local") + F.lit(1)).drop(
        "_pid", "_mid", "_local", "_off")


def rank_small(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Rank a table known to be small (a fixed term list, a few dozen clusters)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
