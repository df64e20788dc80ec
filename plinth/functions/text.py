"""String helpers that stay inside Spark's expression engine."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_EDGE_SPACE = r"^\s+|\s+$"


def code_points(s: Column) -> Column:
    """Array of the code points of a string, in order; [] for an empty string.

    Splitting on the empty pattern cuts between code points (a surrogate pair
    stays whole); it yields one empty piece for an empty string, hence the
    guard."""
    return F.when(s == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(s, ""))


def lower_code_points(s: Column) -> Column:
    """Each code point lower-cased on its own (no context-dependent rules)."""
    return F.transform(code_points(s), lambda c: F.lower(c))


def letter_signature(word: Column) -> Column:
    """Lower-cased code points sorted by code point and joined; anagrams share it.
    Non-letters are kept."""
    return F.array_join(F.array_sort(lower_code_points(word)), "")


def char_counts(chars: Column) -> Column:
    """Map from character to its number of occurrences in an array of characters."""
    distinct = F.array_distinct(chars)
    return F.map_from_arrays(
        distinct,
        F.transform(distinct, lambda c: F.size(F.filter(chars, lambda x: x == c))))


def space_tokens(text: Column) -> Column:
    """Pieces of a text split on single spaces (runs of spaces give empty pieces)."""
    return F.split(text, " ")


def strip_space(s: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(s, _EDGE_SPACE, "")


def unquote_once(s: Column) -> Column:
    """Remove one pair of surrounding double quotes, if present."""
    return F.regexp_replace(s, r'^"(.*)"$', "$1")
