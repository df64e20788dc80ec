"""Hourly JSON conversion: one hour, a range, and the incremental stream."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plinth.functions.timeparts import hour_dir, hour_partition_columns
from plinth.plans.convert import backfill_hours, convert_hour, read_converted
from plinth.sources.adlogs import read_hourly_json
from plinth.sources.tables import read_table
from plinth.streaming.convert import convert_incremental

PARTS = ["year", "month", "day", "hour"]


def stage(spark, src_root, dst, where=None, mode="errorifexists"):
    lines = read_table(spark, src_root, "ad_events")
    lines = lines.withColumns(hour_partition_columns("log_hour")).drop("log_hour")
    if where is not None:
        lines = lines.where(where)
    lines.write.mode(mode).partitionBy(*PARTS).option("compression", "gzip").json(dst)
    return lines


def expected(spark, src_root, hour=None):
    ev = read_table(spark, src_root, "ad_events")
    if hour:
        ev = ev.where(F.col("log_hour") == F.lit(hour).cast("timestamp"))
    return ev.count()


def test_hour_dir_is_zero_padded_and_utc():
    assert hour_dir("2027-03-05 07:59:59") == "year=2027/month=03/day=05/hour=07"
    assert hour_dir("2027-03-05 23:00", shift_hours=2) == "year=2027/month=03/day=06/hour=01"


def test_convert_hour_and_refuse_overwrite(spark, sf_small, tmp_dir):
    src, dst = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "dst")
    stage(spark, sf_small, src)
    path = convert_hour(spark, src, dst, "2027-03-05 13:00")
    assert path.endswith("year=2027/month=03/day=05/hour=13")
    out = read_converted(spark, path, with_partitions=False)
    assert out.count() == expected(spark, sf_small, "2027-03-05 13:00:00")
    bad = out.where(F.col("geo_id").isNotNull() &
                    (F.col("country_geo_id") != F.col("geo_id") - F.col("geo_id") % 1000000))
    assert bad.count() == 0
    assert out.where(F.col("geo_id").isNull() & F.col("country_geo_id").isNotNull()).count() == 0
    with pytest.raises(Exception):
        convert_hour(spark, src, dst, "2027-03-05 13:00")


def test_shifted_output_and_missing_hour(spark, sf_small, tmp_dir):
    src, dst = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "dst")
    stage(spark, sf_small, src)
    path = convert_hour(spark, src, dst, "2027-03-05 13:00", shift_hours=2)
    assert path.endswith("hour=15")
    assert read_hourly_json(spark, src, "2030-01-01 00:00").count() == 0


def test_backfill_replaces_only_range_and_reruns_same(spark, sf_small, tmp_dir):
    src, dst = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "dst")
    stage(spark, sf_small, src)
    backfill_hours(spark, src, dst, "2027-03-01 00:00:00", "2027-03-16 00:00:00")
    full = read_converted(spark, dst)
    assert full.count() == expected(spark, sf_small)
    assert full.where(F.length("month") != 2).count() == 0
    rows = lambda df: Counter(tuple(r) for r in df.withColumn("props", F.to_json("props")).collect())
    before = rows(full)
    # A narrower rerun rewrites its hours and leaves the others untouched.
    backfill_hours(spark, src, dst, "2027-03-02 05:30:00", "2027-03-02 08:00:00")
    assert rows(read_converted(spark, dst)) == before


def test_backfill_range_is_inclusive_and_floored(spark, sf_small, tmp_dir):
    src, dst = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "dst")
    stage(spark, sf_small, src)
    backfill_hours(spark, src, dst, "2027-03-02 05:30:00", "2027-03-02 08:00:00")
    hours = sorted(r[0] for r in read_converted(spark, dst).select("hour").distinct().collect())
    ev = read_table(spark, sf_small, "ad_events")
    want = sorted(r[0] for r in ev.where((F.col("log_hour") >= F.lit("2027-03-02 05:00:00").cast("timestamp")) &
                                         (F.col("log_hour") <= F.lit("2027-03-02 08:00:00").cast("timestamp")))
                  .select(F.date_format("log_hour", "HH")).distinct().collect())
    assert hours == want


def test_stream_restart_neither_repeats_nor_loses(spark, sf_small, tmp_dir):
    src, dst, ckpt, full = (os.path.join(tmp_dir, n) for n in ("src", "dst", "ckpt", "full"))
    stage(spark, sf_small, src, where=F.col("day") < "06")
    convert_incremental(spark, src, dst, ckpt, max_files_per_trigger=7)
    first = read_converted(spark, dst).count()
    # Restart with nothing new: nothing is added.
    convert_incremental(spark, src, dst, ckpt, max_files_per_trigger=7)
    assert read_converted(spark, dst).count() == first
    stage(spark, sf_small, src, where=F.col("day") >= "06", mode="append")
    convert_incremental(spark, src, dst, ckpt, max_files_per_trigger=7)
    streamed = read_converted(spark, dst)
    backfill_hours(spark, src, full, "2027-03-01 00:00:00", "2027-03-16 00:00:00")
    batch = read_converted(spark, full)
    flat = lambda df: df.withColumn("props", F.to_json("props"))
    assert streamed.count() == batch.count() == expected(spark, sf_small)
    assert flat(streamed).exceptAll(flat(batch)).count() == 0


def test_with_hour_partition(spark):
    import datetime as dt
    from plinth.functions.timeparts import HOUR_FIRST, with_hour_partition
    df = spark.createDataFrame([(dt.datetime(2027, 3, 5, 7),)], "log_hour timestamp")
    r = with_hour_partition(df, order=HOUR_FIRST).first()
    assert (r["year"], r["month"], r["day"], r["hour"]) == ("2027", "03", "05", "07")
    assert r["hour_path"] == "hour=07/day=05/month=03/year=2027"


def test_malformed_line_becomes_nulls_and_cleaning_drops_it(spark, tmp_dir):
    from plinth.operators.cleaning import clean_events
    folder = os.path.join(tmp_dir, "logs", "year=2027", "month=03", "day=01", "hour=00")
    os.makedirs(folder)
    # Made-up log lines; the second one is cut off on purpose.
    good = {"crystal_id": "app1", "device_id": "d1", "geo_id": 1076000123, "st": 1700000100,
            "time": 1700000000000, "type": "ad_request", "props": {"requests": "{}"}}
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write(__import__("json").dumps(good) + "\n" + '{"crystal_id": "app1", "device_id": "d2", "st": 17\n')
    rows = read_hourly_json(spark, os.path.join(tmp_dir, "logs"), "2027-03-01 00:00")
    got = rows.collect()
    assert len(got) == 2
    assert sum(1 for r in got if all(v is None for v in r)) == 1
    raw = rows.withColumn("log_hour", F.lit("2027-03-01 00:00:00").cast("timestamp"))
    assert [r["device_id"] for r in clean_events(raw).collect()] == ["d1"]


def test_hour_parts_ignore_session_zone(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.datetime(2027, 3, 5, 23, 30),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        local = df.select(*[c.alias(n) for n, c in hour_partition_columns("t").items()]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = df.select(*[c.alias(n) for n, c in hour_partition_columns("t").items()]).first()
    assert tuple(local) == tuple(utc) == ("2027", "03", "05", "23")


def test_hour_first_layout(spark, sf_small, tmp_dir):
    from plinth.functions.timeparts import HOUR_FIRST
    src, dst = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "dst")
    lines = read_table(spark, sf_small, "ad_events")
    lines = lines.withColumns(hour_partition_columns("log_hour")).drop("log_hour")
    lines.write.partitionBy("hour", "day", "month", "year").json(src)
    path = convert_hour(spark, src, dst, "2027-03-05 13:00", order=HOUR_FIRST)
    assert path.endswith("hour=13/day=05/month=03/year=2027")
    assert read_converted(spark, path, with_partitions=False).count() == expected(spark, sf_small, "2027-03-05 13:00:00")


def test_stream_stopped_mid_run_then_finished(spark, sf_small, tmp_dir):
    import time
    from plinth.streaming.convert import start_incremental_conversion
    src, dst, ckpt, full = (os.path.join(tmp_dir, n) for n in ("src", "dst", "ckpt", "full"))
    stage(spark, sf_small, src)
    query = start_incremental_conversion(spark, src, dst, ckpt, max_files_per_trigger=5,
                                         available_now=False, processing_time="200 milliseconds")
    deadline = time.time() + 120
    while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 2):
        time.sleep(0.2)
    query.stop()
    partial = read_converted(spark, dst).count()
    assert 0 < partial < expected(spark, sf_small)
    convert_incremental(spark, src, dst, ckpt, max_files_per_trigger=50)
    backfill_hours(spark, src, full, "2027-03-01 00:00:00", "2027-03-16 00:00:00")
    rows = lambda df: Counter(tuple(r) for r in df.withColumn("props", F.to_json("props")).collect())
    assert rows(read_converted(spark, dst)) == rows(read_converted(spark, full))


def test_stream_takes_files_with_old_time_stamps(spark, sf_small, tmp_dir):
    import time
    src, dst, ckpt = (os.path.join(tmp_dir, n) for n in ("src", "dst", "ckpt"))
    stage(spark, sf_small, src, where=F.col("day") < "06")
    convert_incremental(spark, src, dst, ckpt)
    before = {os.path.join(d, n) for d, _, names in os.walk(src) for n in names}
    stage(spark, sf_small, src, where=F.col("day") >= "06", mode="append")
    old = time.time() - 10 * 86400
    for d, _, names in os.walk(src):
        for n in names:
            if os.path.join(d, n) not in before:
                os.utime(os.path.join(d, n), (old, old))
    convert_incremental(spark, src, dst, ckpt)
    assert read_converted(spark, dst).count() == expected(spark, sf_small)


def test_batch_converters_refuse_a_stream_folder(spark, sf_small, tmp_dir):
    src, dst, ckpt = (os.path.join(tmp_dir, n) for n in ("src", "dst", "ckpt"))
    stage(spark, sf_small, src, where=F.col("day") == "05")
    convert_incremental(spark, src, dst, ckpt)
    with pytest.raises(ValueError):
        backfill_hours(spark, src, dst, "2027-03-05 00:00", "2027-03-05 05:00")
    with pytest.raises(ValueError):
        convert_hour(spark, src, dst, "2027-03-05 13:00")


def test_missing_source_hour_fails_and_can_be_retried(spark, sf_small, tmp_dir):
    src, dst = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "dst")
    stage(spark, sf_small, src, where=F.col("day") == "04")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        convert_hour(spark, src, dst, "2027-03-05 13:00")
    assert not os.path.exists(dst)
    stage(spark, sf_small, src, where=F.col("day") == "05", mode="append")
    path = convert_hour(spark, src, dst, "2027-03-05 13:00")
    assert read_converted(spark, path, with_partitions=False).count() == expected(spark, sf_small, "2027-03-05 13:00:00")
