"""Geo id arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

CITY_TO_COUNTRY = 1_000_000  # a city geo id is country id + city number below one million
UNKNOWN_GEO = -321           # stand-in for a missing geo id in cleaned events


def country_geo_id(geo_id: Column | str = "geo_id") -> Column:
    """``geo_id - geo_id % 1000000`` with the remainder taking the sign of
    ``geo_id`` (Spark's ``%``), so the unknown geo -321 maps to country 0.
    Null stays null."""
    g = F.col(geo_id) if isinstance(geo_id, str) else geo_id
    return g - g % F.lit(CITY_TO_COUNTRY)
