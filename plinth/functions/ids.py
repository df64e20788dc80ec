"""Normalization of exported device ids and counts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from plinth.functions.text import strip_space, unquote_once

_INTEGER = r"^[+-]?[0-9]+$"


def normalize_device_id(idfa: Column) -> Column:
    """Trimmed of white space, one pair of surrounding quotes removed, lower-cased."""
    return F.lower(unquote_once(strip_space(idfa)))


def parse_count(text: Column) -> Column:
    """The trimmed text as a long if it is a base-10 integer, else null."""
    t = strip_space(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("long"))
