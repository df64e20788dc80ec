"""Ad event cleaning, payload decoding and the request report."""

import json

from pyspark.sql import functions as F

from plinth.operators.cleaning import clean_events, dedup_earliest
from plinth.plans.adreport import ad_request_report, country_set, dominant_country_by_app, merge_reports
from plinth.schemas import AD_EVENT_TABLE_SCHEMA, REPORT_EVENT_COLUMNS

# Invented events in the SDK log shape; ids and payloads are made up for the test.
PAYLOAD = {"requests": json.dumps({"A": {"1": ["t1", "t2"], "2": 3}, "B": {}}),
           "results": json.dumps({"A": {"9": 1}}), "elapsed_time": "300"}


def event(**kw):
    base = dict(log_hour=None, crystal_id="app1", device_id="d1", geo_id=1076000123, cat="ADREQ",
                version=1, nt=1, st=1700000100, time=1700000000000, type="ad_request",
                app_version="1.0", sdk_version="30190000", idfa=None, creative_id=None,
                total_file_size=None, audience_tags=None, props=PAYLOAD)
    base.update(kw)
    return base


def frame(spark, rows):
    import datetime as dt
    h = dt.datetime(2027, 3, 1, 0)
    rows = [dict(r, log_hour=r["log_hour"] or h) for r in rows]
    return spark.createDataFrame(rows, AD_EVENT_TABLE_SCHEMA).select(*REPORT_EVENT_COLUMNS)


def report_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_report_on_invented_record(spark):
    raw = frame(spark, [event()])
    rep = ad_request_report(clean_events(raw))
    assert report_rows(rep) == [("app1", 1076000000, "A", 2, 0), ("app1", 1076000000, "B", 0, 0)]


def test_numeric_slots_count_their_value(spark):
    rep = ad_request_report(clean_events(frame(spark, [event()])), count_numeric=True)
    assert dict(((r[2], r[3]) for r in rep.collect())) == {"A": 5, "B": 0}


def test_self_merge_doubles(spark):
    rep = ad_request_report(clean_events(frame(spark, [event()])))
    merged = merge_reports(rep, rep)
    assert dict(((r["placement"], r["request_count"]) for r in merged.collect())) == {"A": 4, "B": 0}


def test_copies_incomplete_and_unknown_geo(spark):
    rows = [event(), event(st=1700000200),            # re-received later: removed
            event(device_id=None),                    # incomplete: removed
            event(device_id="d2", geo_id=None)]       # unknown geo: country 0
    clean = clean_events(frame(spark, rows))
    assert clean.count() == 2
    rep = {(r["country_geo_id"], r["placement"]): r["request_count"]
           for r in ad_request_report(clean).collect()}
    assert rep == {(1076000000, "A"): 2, (1076000000, "B"): 0, (0, "A"): 2, (0, "B"): 0}


def test_earliest_copy_kept_and_st_in_ms(spark):
    rows = [event(st=20, cat="late"), event(st=10, cat="early")]
    kept = clean_events(frame(spark, rows)).collect()
    assert [(r["cat"], r["st"], r["event_type"]) for r in kept] == [("early", 10000, "ad_request")]


def test_bad_payloads_add_nothing(spark):
    bad = ['{"A":{"1":["x"]', '{"A":5}', "[1,2]", '"text"', None]
    odd = {"P": {"s1": "[1,2]", "s2": 2.0, "s3": None, "s4": {"k": [1]}, "s5": [1, 2, 3], "s6": -1}}
    rows = [event(device_id=f"d{i}", props={"requests": b} if b is not None else {})
            for i, b in enumerate(bad)]
    rows.append(event(device_id="dz", props={"requests": json.dumps(odd)}))
    clean = clean_events(frame(spark, rows))
    plain = report_rows(ad_request_report(clean))
    numeric = report_rows(ad_request_report(clean, count_numeric=True))
    assert plain == [("app1", 1076000000, "P", 3, 0)]
    assert numeric == [("app1", 1076000000, "P", 2, 0)]


def test_placement_case_kept_and_other_types_ignored(spark):
    payload = {"requests": json.dumps({"Banner": {"1": ["a"]}, "banner": {"1": ["a", "b"]}})}
    rows = [event(props=payload), event(device_id="d9", type="AD_REQUEST", props=payload)]
    rep = dict(((r["placement"], r["request_count"]) for r in ad_request_report(clean_events(frame(spark, rows))).collect()))
    assert rep == {"Banner": 1, "banner": 2}


def test_dedup_is_idempotent(spark, sf_small):
    from plinth.sources.adlogs import read_event_table
    once = clean_events(read_event_table(spark, sf_small))
    twice = dedup_earliest(once)
    flat = lambda df: df.withColumn("props", F.to_json("props"))
    assert once.count() == twice.count()
    assert flat(once).subtract(flat(twice)).count() == 0


def test_merge_of_split_equals_whole(spark, sf_small):
    from plinth.sources.adlogs import read_event_table
    clean = clean_events(read_event_table(spark, sf_small)).cache()
    left = clean.where(F.col("device_id") < "8")
    right = clean.where(~(F.col("device_id") < "8"))
    whole = ad_request_report(clean)
    merged = merge_reports(ad_request_report(left), ad_request_report(right))
    assert whole.exceptAll(merged).count() == 0 and merged.exceptAll(whole).count() == 0
    clean.unpersist()


def test_report_unchanged_by_repartitioning(spark, sf_small):
    from plinth.sources.adlogs import read_event_table
    raw = read_event_table(spark, sf_small)
    a = ad_request_report(clean_events(raw))
    b = ad_request_report(clean_events(raw.repartition(7, "st")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dominant_country_ties_to_lowest(spark):
    rows = [event(device_id="a", geo_id=2000000001), event(device_id="b", geo_id=1000000001),
            event(device_id="c", geo_id=3000000001), event(device_id="e", geo_id=3000000002)]
    out = dominant_country_by_app(clean_events(frame(spark, rows))).collect()
    assert [(r["country_geo_id"], r["percent"], r["events"]) for r in out] == [(3000000000, 50.0, 4)]


def test_country_set_skips_null_geo(spark):
    rows = [event(geo_id=None), event(geo_id=-321), event(geo_id=1076000001)]
    got = sorted(r[0] for r in country_set(frame(spark, rows)).collect())
    assert got == [0, 1076000000]


def test_overflowing_st_does_not_fail(spark):
    rows = [event(st=2 ** 62), event(device_id="d2")]
    kept = clean_events(frame(spark, rows)).collect()
    assert sorted((r["device_id"], r["st"]) for r in kept) == [("d1", None), ("d2", 1700000100000)]


def test_reports_use_the_copies_that_cleaning_keeps(spark):
    import os
    from plinth.plans.adreport import request_report_from_raw
    from plinth.sources.adlogs import read_event_table
    payload = {k: json.dumps({"A": {"1": ["t"] * n}}) for k, n in (("small", 1), ("large", 5))}
    # Copies that tie on st and hour: the one with a filled version stays, though its payload sorts last.
    tied = frame(spark, [event(version=None, props={"requests": payload["large"]}), event(props={"requests": payload["small"]}),
                         event(device_id="d2", props={"requests": payload["large"]}), event(device_id="d2", props={"requests": payload["small"], "results": "{}"})])
    stored = [read_event_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))]
    for raw in [tied, *stored]:
        for numeric in (False, True):
            assert report_rows(request_report_from_raw(raw, numeric)) == report_rows(ad_request_report(clean_events(raw), numeric))
    assert [r[3] for r in report_rows(request_report_from_raw(tied))] == [2]


def test_hourly_reports_worked_by_hand(spark):
    import datetime as dt
    from plinth.plans.adreport import request_report_from_raw
    hours = [dt.datetime(2027, 3, 1, h) for h in (0, 1)]
    # One event, sent again within the hour and once more in the next one.
    raw = frame(spark, [event(log_hour=hours[0]), event(log_hour=hours[0], st=1700000200), event(log_hour=hours[1], st=1700000300)])
    hourly = request_report_from_raw(raw, per_hour=True)
    assert sorted((r["log_hour"], r["placement"], r["request_count"]) for r in hourly.collect()) == [
        (hours[0], "A", 2), (hours[0], "B", 0), (hours[1], "A", 2), (hours[1], "B", 0)]
    merged = merge_reports(hourly.drop("log_hour"))
    assert report_rows(merged) == [("app1", 1076000000, "A", 4, 0), ("app1", 1076000000, "B", 0, 0)]
