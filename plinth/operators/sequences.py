"""Ordered running counts that stay balanced when one series is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def running_count(df: DataFrame, series: str, order: str, flag: Column,
                  name: str = "running", block: int = 1 << 16) -> DataFrame:
    """Add ``name`` = number of rows with ``flag`` true at or before each row of
    its series, in ``order`` (an integer position such as a line number).

    Rows are cut into blocks of ``block`` consecutive positions.  Flag counts
    per block are prefix-summed over the (much smaller) block table, and only
    the rows of one block are sorted together, so a series of any length is
    spread over many tasks.
    """
    marked = df.withColumns({
        "_blk": F.floor(F.col(order) / F.lit(block)).cast("long"),
        "_f": F.when(flag, 1).otherwise(0).cast("long"),
    })
    per_block = marked.groupBy(series, "_blk").agg(F.sum("_f").alias("_bf"))
    before = (Window.partitionBy(series).orderBy("_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_block.select(series, "_blk",
                               F.coalesce(F.sum("_bf").over(before), F.lit(0)).alias("_boff"))
    inside = (Window.partitionBy(series, "_blk").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, 0))
    local = marked.withColumn("_lf", F.sum("_f").over(inside))
    return (local.join(offsets, on=[series, "_blk"], how="inner")
            .withColumn(name, F.col("_boff") + F.col("_lf"))
            .drop("_blk", "_f", "_lf", "_boff"))
