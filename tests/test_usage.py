"""Visits, reach, as-of matches, published hours and series against plain Python on made-up events."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from plinth.operators.asof import latest_before
from plinth.plans import publish, traffic, usage
from plinth.schemas import AD_EVENT_TABLE_SCHEMA
from tests.oracle import duck_frame


def test_latest_before_matches_search(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice("ab"), rnd.randint(-60, 60), i) for i in range(150)]
    earlier = sorted({(rnd.choice("abc"), rnd.randint(-60, 60), rnd.randint(0, 2)) for _ in range(60)})
    got = latest_before(spark.createDataFrame(rows, "k string, time long, n int"), spark.createDataFrame(earlier, "k string, time long, geo int"),
                        ["k"], 10, ties=["geo"]).collect()
    want = {n: max(((t, g) for j, t, g in earlier if j == k and at - 10 <= t <= at), default=None) for k, at, n in rows}
    assert {r.n: r.match and tuple(r.match) for r in got} == want
    assert len(got) == len(rows)


def test_sessions_end_after_more_than_the_pause(spark):
    times = [0, 1_800_000, 3_600_001, 3_600_002, 90_000_000, 91_800_001]
    events = spark.createDataFrame([(f"app{i % 2}", "d", t, "ad_request" if i else "x") for i, t in enumerate(times)],
                                   "crystal_id string, device_id string, time long, type string")
    got = sorted(tuple(r)[3:] for r in usage.device_sessions(events).collect())
    assert got == [(1, 1, 1), (1, 1, 1), (2, 2, 1), (2, 2, 2)]


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid"])
def test_reach_is_close_to_the_exact_number(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = {(r.crystal_id, r.day.date()): (r.devices, r.devices_7d) for r in duck_frame(usage.EXACT_REACH_SQL, root).itertuples()}
    got = {(r.crystal_id, r.day): (r.devices, r.devices_7d) for r in usage.app_reach_job(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(a - b) <= max(1, 0.05 * b) for key in exact for a, b in zip(got[key], exact[key]))


def test_reach_over_any_hours(spark):
    events = spark.range(60_000).select(F.lit("a").alias("crystal_id"), (F.col("id") % 20_000).cast("string").alias("device_id"),
                                        (F.col("id") % 10 * 3600).alias("st"))
    summaries = usage.hourly_reach(events)
    assert summaries.count() == 10
    got = usage.reach_between(summaries, "1970-01-01 02:00:00", "1970-01-01 05:00:00").first().devices
    assert abs(got - 6000) <= 300


def test_published_hours_are_replaced_and_checked(spark, tmp_dir):
    hour = dt.datetime(2027, 3, 1, 5, tzinfo=dt.timezone.utc)
    second = int(hour.timestamp())
    blank = dict.fromkeys(AD_EVENT_TABLE_SCHEMA.names)
    event = blank | {"log_hour": hour, "crystal_id": "a", "device_id": "d", "st": second - 1, "time": 5, "type": "x"}
    lines = [event, event | {"st": second + 9}, event | {"device_id": None, "idfa": "kept"}]
    raw = spark.createDataFrame([tuple(line[n] for n in AD_EVENT_TABLE_SCHEMA.names) for line in lines], AD_EVENT_TABLE_SCHEMA)
    for _ in range(2):
        counts = publish.publish_event_hours(raw, f"{tmp_dir}/events", f"{tmp_dir}/quarantine").orderBy("hour").collect()
        assert [tuple(r)[1:] for r in counts] == [(0, 0, 1), (3, 1, 0)]
    aside = spark.read.parquet(f"{tmp_dir}/quarantine").collect()
    assert [(r.idfa, r.lacking) for r in aside] == [("kept", ["device_id"])]
    stale = spark.createDataFrame([tuple((event | {"st": 0})[n] for n in AD_EVENT_TABLE_SCHEMA.names)], AD_EVENT_TABLE_SCHEMA)
    with pytest.raises(RuntimeError, match="account"):
        publish.publish_event_hours(stale, f"{tmp_dir}/events", f"{tmp_dir}/quarantine")


def test_missing_hours_and_exact_limit_of_outliers(spark):
    start = dt.date(2027, 3, 1)
    counts = [10, 12, None, 14, 12 + 6, 99]  # mean 12, deviation 2: 18 is the limit itself
    lines = [("s", 0, str(start + dt.timedelta(days=i)), 3, n) for i, n in enumerate(counts) if n is not None]
    got = traffic.traffic_outliers(traffic.hourly_series(spark.createDataFrame(lines, "series string, line_no long, day string, hour int, count long")))
    assert got.count() == 5 * 24 + 1
    rows = got.where(F.hour("hour") == 3).orderBy("hour").collect()
    assert [(r["count"], r.expected, r.value, r.outlier) for r in rows] == [
        (10, None, 10, False), (12, 10, 12, False), (None, 11, 11, False), (14, 11, 14, False), (18, 12, 18, False), (99, 13.5, 99, True)]
