"""As-of join: for each row the latest earlier row of the same key, within a time limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def latest_before(rows: DataFrame, earlier: DataFrame, keys: Sequence[str], within: int,
                  time: str = "time", ties: Sequence[str] = (), name: str = "match") -> DataFrame:
    """Add ``name``: the latest row of ``earlier`` (a struct of ``time`` and ``ties``) at or up to ``within``
    before each row of ``rows``, or null.  Of rows at that time, the one with the highest ``ties`` counts.

    Both sides lie on one time line, cut into stretches of ``within``.  An earlier row
    stands in its own stretch and the next, so a stretch holds all that its rows can
    match, and a key with a long history is spread over many tasks.
    """
    start = F.col(time) - F.pmod(F.col(time), F.lit(within))
    match = F.struct(time, *ties)
    line = (rows.select(F.struct(*rows.columns).alias("_row"), *keys, start.alias("_stretch"), F.col(time).alias("_at"),
                        F.lit(None).cast(earlier.select(match.alias("m")).schema["m"].dataType).alias("_earlier"))
            .unionByName(earlier.select(F.lit(None).cast(rows.select(F.struct(*rows.columns).alias("r")).schema["r"].dataType).alias("_row"), *keys,
                                        F.explode(F.array(start, start + within)).alias("_stretch"), F.col(time).alias("_at"), match.alias("_earlier"))))
    so_far = (Window.partitionBy(*keys, "_stretch").orderBy("_at", F.col("_earlier").isNull(), "_earlier")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.last("_earlier", ignorenulls=True).over(so_far)
    return (line.withColumn("_last", last).where(F.col("_row").isNotNull())
            .select("_row.*", F.when(F.col("_at") - F.col("_last")[time] <= within, F.col("_last")).alias(name)))
