"""Joins, unions, set algebra and grouped aggregates over whole tables.

All of these are single declarative plans: joins let the optimizer (and AQE at
run time) pick broadcast or sort-merge strategies, aggregates combine map-side
before their shuffle, and no operator gathers a table on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


# ---- joins -----------------------------------------------------------------

def match_and_append(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows matching a right row on all ``keys`` (once per matching right
    row), followed by every right row, matched by column name.

    This is an inner join then a union, not an upsert: both versions of a
    matched row survive and repeated right keys repeat left rows.
    """
    keys = _cols(keys)
    matched = left.join(right.select(*keys), on=keys, how="inner").select(*left.columns)
    return matched.unionByName(right.select(*left.columns))


def cogroup_values(left: DataFrame, right: DataFrame, key: str,
                   left_value: str, right_value: str,
                   left_name: str = "left_values", right_name: str = "right_values") -> DataFrame:
    """For each key on either side, both sorted value lists (repeats kept).

    Each side is aggregated to one row per key before the full outer join, so
    the join sees unique keys; a missing side gives an empty list.
    """
    lg = left.groupBy(key).agg(F.collect_list(left_value).alias(left_name))
    rg = right.groupBy(key).agg(F.collect_list(right_value).alias(right_name))
    empty = F.array().cast(f"array<{left.schema[left_value].dataType.simpleString()}>")
    empty_r = F.array().cast(f"array<{right.schema[right_value].dataType.simpleString()}>")
    return (lg.join(rg, on=key, how="full")
            .select(key,
                    F.array_sort(F.coalesce(F.col(left_name), empty)).alias(left_name),
                    F.array_sort(F.coalesce(F.col(right_name), empty_r)).alias(right_name)))


def missing_keys(left: DataFrame, right: DataFrame, keys: str | Sequence[str],
                 right_keys: str | Sequence[str] | None = None) -> DataFrame:
    """Left rows whose key does not occur on the right; duplicates kept."""
    lk, rk = _cols(keys), _cols(right_keys or keys)
    r = right.select(*[F.col(b).alias(a) for a, b in zip(lk, rk)])
    return left.join(r, on=lk, how="left_anti")


def present_keys(probes: DataFrame, table: DataFrame, keys: str | Sequence[str],
                 table_keys: str | Sequence[str] | None = None) -> DataFrame:
    """Probe rows whose key occurs in the table (membership for a whole table)."""
    lk, rk = _cols(keys), _cols(table_keys or keys)
    t = table.select(*[F.col(b).alias(a) for a, b in zip(lk, rk)])
    return probes.join(t, on=lk, how="left_semi")


# ---- unions and sets --------------------------------------------------------

def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name of any number of tables."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def keyed_union(dfs: Sequence[DataFrame], key: str | Sequence[str],
                order: str | None = None) -> DataFrame:
    """One row per key, the row from the latest table winning.

    With ``order``, ties inside one table go to the lowest ``order`` value.
    Tables are tagged with their position and reduced by one aggregate, which
    combines map-side, so a hot key never gathers in one task.
    """
    keys = _cols(key)
    tagged = union_all(*[d.withColumn("_pos", F.lit(i)) for i, d in enumerate(dfs)])
    values = [c for c in dfs[0].columns if c not in keys]
    rank = [F.col("_pos")] + ([-F.col(order)] if order else [])
    best = F.max_by(F.struct(*values), F.struct(*rank)).alias("_best")
    return tagged.groupBy(*keys).agg(best).select(*keys, "_best.*")


def set_union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows found in either table."""
    return a.unionByName(b).distinct()


def set_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows found in both tables."""
    return a.intersect(b)


def set_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not found in ``b``."""
    return a.subtract(b)


def set_image(df: DataFrame, expr: Column, where: Column | None = None,
              name: str = "value") -> DataFrame:
    """Filter a set, map it through an expression; collisions collapse."""
    src = df.where(where) if where is not None else df
    return src.select(expr.alias(name)).distinct()


# ---- grouped aggregates ------------------------------------------------------

def mean_by_key(df: DataFrame, keys: str | Sequence[str], measure: str,
                name: str | None = None) -> DataFrame:
    """Unrounded mean of a measure per key."""
    return df.groupBy(*_cols(keys)).agg(F.avg(measure).alias(name or measure))


def rounded_means(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                  scale: int = 0) -> DataFrame:
    """Group means rounded half away from zero, sorted by key (nulls first)."""
    keys = _cols(keys)
    aggs = [F.round(F.avg(m), scale).alias(m) for m in measures]
    return df.groupBy(*keys).agg(*aggs).orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def group_values(df: DataFrame, key: str | Sequence[str], value: str,
                 name: str | None = None) -> DataFrame:
    """All values per key, repeats kept, sorted ascending."""
    return df.groupBy(*_cols(key)).agg(F.array_sort(F.collect_list(value)).alias(name or value))


def group_median(df: DataFrame, key: str | Sequence[str], value: str,
                 name: str = "median") -> DataFrame:
    """Exact median per group, truncated toward zero to a whole number: an
    even count gives the truncated mean of the two middle values.

    ``percentile`` keeps one counter per distinct value and merges map-side,
    so its memory follows the number of distinct values, not the group size.
    """
    return df.groupBy(*_cols(key)).agg(
        F.median(value).cast("long").alias(name), F.count(F.lit(1)).alias("n"))


def dominant_value(df: DataFrame, key: str | Sequence[str], value: str,
                   tie_order: Column | None = None) -> DataFrame:
    """Most frequent value per group, its share and the group size.

    Returns ``key..., value, percent, size``.  Ties go to the lowest value, or
    to the lowest ``tie_order`` (an expression over ``value``) when given.
    Two aggregations: counts per (group, value), then a ``max_by`` per group.
    """
    keys = _cols(key)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    tie = tie_order if tie_order is not None else F.col(value)
    best = F.min_by(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")),
                    F.struct((-F.col("_n")).alias("neg_n"), tie.alias("tie")))
    out = counts.groupBy(*keys).agg(best.alias("_best"), F.sum("_n").alias("size"))
    return out.select(*keys, F.col("_best.v").alias(value),
                      (F.lit(100.0) * F.col("_best.n") / F.col("size")).alias("percent"),
                      F.col("size"))


def group_quantifiers(df: DataFrame, key: str | Sequence[str], all_pred: Column,
                      any_pred: Column, all_name: str = "all", any_name: str = "any") -> DataFrame:
    """Whether every row, and whether any row, satisfies a predicate.

    Null predicate values are ignored; a group with no decisive rows gives
    true for ``all`` and false for ``any``.
    """
    return df.groupBy(*_cols(key)).agg(
        F.coalesce(F.bool_and(all_pred), F.lit(True)).alias(all_name),
        F.coalesce(F.bool_or(any_pred), F.lit(False)).alias(any_name))


def merge_counts(dfs: Sequence[DataFrame], keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Add partial count tables key by key (order-independent)."""
    return union_all(*dfs).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
