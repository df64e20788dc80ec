"""Seeded sampling without replacement, reproducible for a given seed.

A row's draw order is the MD5 digest of ``"<seed>:<id>"``, which behaves as a
random permutation; the same seed always draws the same rows, and any engine
with MD5 can reproduce the draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def draw_key(seed: int, id_col: str):
    """The draw key of a row: hex MD5 of ``"<seed>:<id>"``."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string")))


def _draw_order(seed: int, id_col: str):
    return [draw_key(seed, id_col), F.col(id_col)]


def sample_uniform(points: DataFrame, n: int, seed: int = 42, id_col: str = "id") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows.  Plans as a per-partition top-n
    followed by a merge of those candidates (``TakeOrderedAndProject``)."""
    return points.orderBy(*_draw_order(seed, id_col)).limit(n)


def sample_per_group(points: DataFrame, key: str, n: int, seed: int = 42,
                     id_col: str = "id") -> DataFrame:
    """Exactly ``min(n, group size)`` distinct rows of every group.

    ``row_number() <= n`` plans as a partial ``WindowGroupLimit`` ahead of the
    shuffle, so even a group holding most rows ships only ``n`` per map task.
    """
    w = Window.partitionBy(key).orderBy(*_draw_order(seed, id_col))
    return (points.withColumn("_draw", F.row_number().over(w))
            .where(F.col("_draw") <= n).drop("_draw"))
