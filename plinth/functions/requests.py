"""Decoding of the ``props['requests']`` payload.

The payload is JSON text: an object from placement to an object from slot to a
value.  It is parsed once into ``map<string, map<string, variant>>``; a payload
that is missing, not strictly valid JSON or not an object of objects parses to
null and so yields no placements.  So does one that names a key twice: which of
the two values is meant can't be told.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

REQUESTS_TYPE = "map<string,map<string,variant>>"


def parse_requests(payload: Column) -> Column:
    """Placement -> slot -> value map, or null for an unusable payload."""
    # The parser stops after one value.  Text behind the payload can complete a list or an
    # object around it, but not both.
    listed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))).try_cast(f"array<{REQUESTS_TYPE}>")
    keyed = F.try_parse_json(F.concat(F.lit('{"":'), payload, F.lit("}")))
    return F.when(keyed.isNotNull(), F.get(F.filter(
        listed, lambda placements: ~F.exists(F.map_values(placements), lambda slots: slots.isNull())), 0))


def slot_requests(count_numeric: bool = False):
    """Per-slot request count as a lambda over a variant value.

    A JSON array counts its length; anything else counts 0, except that with
    ``count_numeric`` a JSON integer (no fraction or exponent) counts its value.
    """
    def count(v: Column) -> Column:
        arr = F.coalesce(F.array_size(v.try_cast("array<variant>")), F.lit(0)).cast("long")
        if not count_numeric:
            return arr
        whole = F.when(F.schema_of_variant(v) == F.lit("BIGINT"),
                       F.try_variant_get(v, "$", "bigint")).otherwise(F.lit(0).cast("long"))
        return arr + whole
    return count


def placement_request_count(slots: Column, count_numeric: bool = False) -> Column:
    """Sum of the slot counts of one placement; an empty placement counts 0."""
    per_slot = slot_requests(count_numeric)
    return F.aggregate(F.map_values(slots), F.lit(0).cast("long"),
                       lambda acc, v: acc + per_slot(v))
