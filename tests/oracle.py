"""Compare a Spark result with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["ad_events", "survey", "postings", "wiki_dump", "device_counts", "hourly_counts",
          "posts", "posts_later", "vocab", "staff", "staff_changes"]


def duck_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        t = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return t.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    rows = sdf.collect()
    cols = sdf.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in rows]


def assert_matches(sdf, sql: str, root: str, ordered: bool = False) -> None:
    cols, got = spark_rows(sdf)
    ref = duck_frame(sql, root)
    assert list(ref.columns) == cols, f"columns differ: {list(ref.columns)} vs {cols}"
    want = rows_of(ref, cols)
    if not ordered:
        key = lambda r: repr(r)
        got, want = sorted(got, key=key), sorted(want, key=key)
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (
            f"spark {len(got)} rows, sql {len(want)}; {sum(missing.values())} sql rows missing, "
            f"first {list(missing)[:2]}; {sum(extra.values())} extra, first {list(extra)[:2]}")
        return
    assert got == want, f"ordered rows differ: {[(g, w) for g, w in zip(got, want) if g != w][:3]}"
