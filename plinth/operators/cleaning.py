"""Cleaning of raw ad events: completeness, normalization, re-delivery removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

from plinth.functions.geo import UNKNOWN_GEO

REQUIRED_EVENT_FIELDS = ("crystal_id", "device_id", "st", "time", "type")
EVENT_IDENTITY = ("crystal_id", "device_id", "time", "type", "geo_id")


def drop_incomplete(events: DataFrame, required: Sequence[str] = REQUIRED_EVENT_FIELDS) -> DataFrame:
    """Drop rows with a null in any required field (pushed into the scan)."""
    complete = F.lit(True)
    for name in required:
        complete = complete & F.col(name).isNotNull()
    return events.where(complete)


def normalize_events(events: DataFrame) -> DataFrame:
    """Null ``geo_id`` becomes -321, ``event_type`` copies ``type`` and ``st``
    turns from seconds into milliseconds (null if that overflows, instead of
    failing the job on one corrupt value)."""
    out = events.withColumns({
        "geo_id": F.coalesce(F.col("geo_id"), F.lit(UNKNOWN_GEO).cast("long")),
        "st": F.try_multiply(F.col("st"), F.lit(1000).cast("long")),
    })
    cols = []
    for name in out.columns:
        cols.append(F.col(name))
        if name == "type":
            cols.append(F.col("type").alias("event_type"))
    return out.select(*cols)


def tie_values(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Values whose ascending order (nulls last) decides between copies that
    tie otherwise, so a re-run or a retried task keeps the same one: scalar
    columns, fuller maps and arrays first, then a 64-bit hash of the nested
    values.  Nested values are sized and hashed rather than sorted on, so the
    shuffle never carries a second copy of a large map."""
    cols, nested = [], []
    for field in df.schema.fields:
        if field.name in exclude:
            continue
        if isinstance(field.dataType, (T.MapType, T.ArrayType, T.StructType)):
            nested.append(field)
        else:
            cols.append(F.col(field.name))
    hashed = []
    for field in nested:
        c = F.col(field.name)
        if isinstance(field.dataType, T.MapType):
            cols.append(-F.coalesce(F.size(c), F.lit(-1)))
            hashed.append(F.map_entries(c))
        else:
            if isinstance(field.dataType, T.ArrayType):
                cols.append(-F.coalesce(F.size(c), F.lit(-1)))
            hashed.append(c)
    if hashed:
        cols.append(F.xxhash64(*hashed))
    return cols


def dedup_earliest(events: DataFrame, keys: Sequence[str] = EVENT_IDENTITY,
                   order: Sequence[str] = ("st",), within: Sequence[str] = (),
                   ties: Sequence[Column] | None = None) -> DataFrame:
    """Keep one row per key: the lowest ``order`` value, ties broken by ``ties``,
    by default by the other columns (see ``tie_values``).

    ``row_number() == 1`` plans as a partial ``WindowGroupLimit`` before the
    shuffle, so a group with many re-deliveries is cut to one row per map task
    before it moves; no group is ever buffered whole.  ``within`` adds
    partition keys, e.g. ``log_hour`` to clean each hour on its own.
    """
    part = list(within) + list(keys)
    if ties is None:
        ties = tie_values(events, exclude=part + list(order) + ["event_type"])
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_last() for c in order],
                                          *[c.asc_nulls_last() for c in ties])
    return (events.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def events_of_type(events: DataFrame, kind: str, column: str = "type") -> DataFrame:
    """Rows of one event type, compared exactly."""
    return events.where(F.col(column) == F.lit(kind))


def clean_events(raw: DataFrame, within: Sequence[str] = (),
                 ties: Sequence[Column] | None = None) -> DataFrame:
    """Completeness filter, normalization, then removal of re-delivered copies.

    Among copies with the same lowest ``st`` the one filed first (lowest
    ``log_hour``) is kept, when the hour is known.
    """
    order = ["st"] + (["log_hour"] if "log_hour" in raw.columns and "log_hour" not in within else [])
    return (raw.transform(drop_incomplete)
            .transform(normalize_events)
            .transform(lambda df: dedup_earliest(df, order=order, within=within, ties=ties)))
