"""Device export normalization and reconciliation."""

import os

from plinth.plans.devices import (device_audit, device_audit_from_exports, device_lookup,
                                  devices_in_both, devices_in_either, heavy_devices,
                                  requesters_without_opens)
from plinth.sources.csv import normalize_exports

RAW = "platform string, kind string, idfa string, _col1 string"


def rows(spark):
    # Made-up device ids and counts.
    data = [("IOS", "app_open", "AA", "21"), ("IOS", "app_open", "bb", "20"), ("IOS", "app_open", "cc", "30"),
            ("IOS", "ad_request", "aa", "1"), ("IOS", "ad_request", "dd", "2"), ("IOS", "ad_request", "DD", "3")]
    return normalize_exports(spark.createDataFrame(data, RAW))


def test_audit_counts(spark):
    r = device_audit(rows(spark)).first().asDict()
    assert r == {"platform": "IOS", "opens": 3, "requests": 3, "requesters_without_opens": 2,
                 "heavy_openers": 2, "heavy_without_requests": 1}


def test_normalization_and_counts(spark):
    data = [("IOS", "app_open", ' "AbC" ', " 12 "), ("IOS", "app_open", "\tabc", "12.0"),
            ("IOS", "app_open", '""', "n/a"), ("IOS", "app_open", "x", ""), ("IOS", "app_open", "y", "-3")]
    got = [(r["idfa"], r["count"]) for r in normalize_exports(spark.createDataFrame(data, RAW)).collect()]
    assert got == [("abc", 12), ("abc", None), ("", None), ("x", None), ("y", -3)]


def test_lists(spark):
    r = rows(spark)
    assert sorted(x["idfa"] for x in heavy_devices(r).collect()) == ["aa", "cc"]
    assert sorted(x["idfa"] for x in requesters_without_opens(r).collect()) == ["dd", "dd"]
    assert sorted(x["idfa"] for x in devices_in_either(r).collect()) == ["aa", "bb", "cc", "dd"]
    assert [x["idfa"] for x in devices_in_both(r).collect()] == ["aa"]
    assert [x["kind"] for x in device_lookup(r, [' "AA" ']).collect()] == ["app_open", "ad_request"]


def test_quoted_csv_exports_round_trip(spark, tmp_dir):
    root = os.path.join(tmp_dir, "exports")
    for plat, kind, lines in [("IOS", "app_open", ['"AA","21"', '"bb","20"', '"cc","30"']),
                              ("IOS", "ad_request", ['"aa","1"', '"dd","2"', '" DD ","3"'])]:
        d = os.path.join(root, f"platform={plat}", f"kind={kind}")
        os.makedirs(d)
        with open(os.path.join(d, "export.csv"), "w") as f:
            f.write('"idfa","_col1"\n' + "\n".join(lines) + "\n")
    r = device_audit_from_exports(spark, root).first()
    assert (r["opens"], r["requests"], r["requesters_without_opens"], r["heavy_without_requests"]) == (3, 3, 2, 1)


def test_generic_count_csv(spark, tmp_dir):
    from plinth.sources.csv import read_count_csv
    path = os.path.join(tmp_dir, "counts.csv")
    with open(path, "w") as f:
        f.write('"idfa","_col1"\n" AbC ","7"\n"x","12.0"\n')
    got = [(r["idfa"], r["count"]) for r in read_count_csv(spark, path).collect()]
    assert got == [("abc", 7), ("x", None)]
