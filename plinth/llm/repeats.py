"""Rows that are repeated under one id with one text, as after loading a batch twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows of the broadcast table of hashed rows that may be repeated.
SLOTS = 1 << 21


def drop_repeats(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each id and text; null counts as a value.

    Only rows that may be repeated are moved.
    """
    key = F.xxhash64(F.col(ident), F.col(text))
    slot = F.pmod(key, F.lit(SLOTS))
    repeated = (docs.select(key.alias("key")).groupBy("key").count().filter("count > 1")
                .select(F.pmod("key", F.lit(SLOTS)).alias("_slot")).distinct())
    single = docs.join(F.broadcast(repeated), slot == repeated["_slot"], "left_anti")
    several = docs.join(F.broadcast(repeated), slot == repeated["_slot"], "left_semi")
    return single.unionByName(several.dropDuplicates([ident, text]))
