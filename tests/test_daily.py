"""Hourly counts rolled into days."""

import datetime as dt
import os

from pyspark.sql import functions as F

from plinth.operators.sequences import running_count
from plinth.plans.daily import marker_day_totals, shifted_day_totals, write_day_reports

LINES = "series string, line_no long, day string, hour int, count long"


def test_marker_days_follow_file_order(spark):
    data = [("s", i + 1, "2027-03-01", h, c) for i, (h, c) in enumerate([(21, 5), (22, 7), (23, 1), (0, 2), (22, 4)])]
    out = {r["day"]: r["count"] for r in marker_day_totals(spark.createDataFrame(data, LINES)).collect()}
    assert out == {21: 5, 22: 10, 23: 4}


def test_running_count_across_blocks(spark):
    import random
    rnd = random.Random(3)
    data = [("a" if i % 3 else "b", i, rnd.random() < 0.3) for i in range(500)]
    df = spark.createDataFrame(data, "s string, pos long, f boolean")
    got = {(r["s"], r["pos"]): r["running"] for r in running_count(df, "s", "pos", F.col("f"), block=16).collect()}
    want, seen = {}, {}
    for s, pos, f in sorted(data, key=lambda t: t[1]):
        seen[s] = seen.get(s, 0) + (1 if f else 0)
        want[(s, pos)] = seen[s]
    assert got == want


def test_shifted_days_and_report(spark, tmp_dir):
    data = [("s", 1, ' "2027-03-01" ', 21, 1), ("s", 2, "2027-03-01", 22, 2), ("s", 3, "2027-03-02", 0, None),
            ("s", 4, "2027-03-02", 5, 4), ("s", 5, "2027-03-02", 23, None)]
    totals = shifted_day_totals(spark.createDataFrame(data, LINES))
    got = {r["day"]: r["count"] for r in totals.collect()}
    assert got == {dt.date(2027, 3, 1): 1, dt.date(2027, 3, 2): 6, dt.date(2027, 3, 3): 0}
    path = os.path.join(tmp_dir, "reports")
    write_day_reports(totals, path)
    files = [f for f in os.listdir(os.path.join(path, "series=s")) if f.endswith(".csv")]
    text = "".join(open(os.path.join(path, "series=s", f)).read() for f in sorted(files))
    lines = [l for l in text.splitlines() if l != "day,count"]
    assert text.startswith("day,count") and lines == ["2027-03-01,1", "2027-03-02,6", "2027-03-03,0"]


def test_unreadable_dates_belong_to_no_day(spark):
    data = [("s", 1, "not a date", 3, 5), ("s", 2, "2027-03-01", 3, 2)]
    got = [(r["day"], r["count"]) for r in shifted_day_totals(spark.createDataFrame(data, LINES)).collect()]
    assert got == [(dt.date(2027, 3, 1), 2)]
